"""Numbering rows in time order."""

from unittest.mock import Mock

import pytest

from tests.support import day, to_sorted_tuples
from tickerloom import storage
from tickerloom.learning import time_order


@pytest.mark.parametrize("task_rows, is_copied", [(100, False), (3, True)])
def test_rows_are_copied_only_if_a_date_outgrows_a_task(
    spark, monkeypatch, task_rows, is_copied
):
    keys = [
        (on, ticker)
        for on in (None, day(0), day(4))
        for ticker in (None, "A", "B", "B", "a")
    ]
    rows = spark.createDataFrame(keys[::-1], "trade_date date, ticker string")
    monkeypatch.setattr(time_order, "TASK_ROWS", task_rows)
    monkeypatch.setattr(storage, "write_table", Mock(wraps=storage.write_table))
    assert to_sorted_tuples(time_order.with_ordinal(rows)) == [
        (n, *key) for n, key in enumerate(keys)
    ]
    stored = [call.args[0].columns for call in storage.write_table.call_args_list]
    assert any("ticker" in columns for columns in stored) == is_copied
