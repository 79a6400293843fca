"""Dates too wide for a task are numbered in slices whose number follows the rows."""

from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tickerloom import storage
from tickerloom.learning import time_order
from tickerloom.operators import ordering


def test_more_rows_make_more_slices_and_not_larger_ones(spark, monkeypatch):
    stored = []

    def materialize(rows):
        stored.append(storage.materialize(rows))
        return stored[-1]

    monkeypatch.setattr(ordering, "materialize", materialize)
    for module in (storage, time_order):
        monkeypatch.setattr(module, "TASK_ROWS", 100)
    rows = spark.range(3_200).selectExpr(
        "id",
        "DATE '2024-01-01' + int(id div 800) AS trade_date",
        "string(100 + id % 800) AS ticker",
    )
    numbered = time_order.with_ordinal(rows)
    assert to_sorted_tuples(numbered.select("id", "ordinal")) == [
        (n, n) for n in range(3_200)
    ]
    assert stored[0].groupBy("_slice").count().agg(F.max("count")).first()[0] <= 200
