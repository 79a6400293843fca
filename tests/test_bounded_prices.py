"""Tests that price cleaning sizes its partitions by row count rather than by session config."""

import pytest
from pyspark.sql.functions import col

from tests.support import to_sorted_tuples
from tickerloom import storage
from tickerloom.columns import KEY_COLUMNS, STUDY_PERIOD
from tickerloom.market import TableMarket
from tickerloom.panel import cleaning
from tickerloom.panel.assembly import forward_fill_attributes


def test_cleaning_and_forward_fill_share_one_shuffle_into_small_partitions(
    spark, market_dir, monkeypatch, capsys
):
    monkeypatch.setattr(storage, "TASK_ROWS", 300)
    filled_df = forward_fill_attributes(
        TableMarket(spark, market_dir).quotes("adj_close", "volume")
    )
    filled_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert filled_df.rdd.getNumPartitions() >= filled_df.count() / 300 > 8


@pytest.mark.parametrize("by", [["ticker"], KEY_COLUMNS])
def test_skewed_keys_are_deduplicated_before_repartitioning(spark, monkeypatch, by):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 100)
    lines_df = spark.range(2_000).selectExpr(
        "id AS line_no",
        "CASE WHEN id >= 60 THEN 'flood' WHEN id >= 5 THEN string(id % 7) END AS ticker",
        "DATE '2024-01-01' + int(id % 3) AS trade_date",
        "IF(id % 2 = 0, double(id), NULL) AS adj_close",
    )
    repartitioned_df = cleaning.repartition_lines(lines_df, STUDY_PERIOD, by)
    assert repartitioned_df.filter(col("ticker") == "flood").count() == 3
    assert to_sorted_tuples(
        cleaning.deduplicate_prices(repartitioned_df)
    ) == to_sorted_tuples(cleaning.deduplicate_prices(lines_df))
