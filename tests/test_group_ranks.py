"""Tests that ranking groups that fit in one task matches the range-partitioned ranking."""

from pyspark.sql.functions import col

from tests.support import to_sorted_tuples
from tickerloom.operators import ranking


def test_small_groups_use_one_shuffle_and_match_range_partitioned_ranks(
    spark, monkeypatch, capsys
):
    df = spark.range(300).selectExpr(
        "nullif(id % 280, 7) AS name",
        "nullif(id % 4, 3) AS peers",
        "nullif(id * id % 11, 0) AS x",
        "nullif(id % 5, 0) AS y",
        "1 + id % 3 AS copies",
    )
    args = df, "name", {"x": col("x"), "down": -col("y")}, ["peers"], "copies"
    single_shuffle_df = ranking.mean_ranks(*args)
    single_shuffle_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    monkeypatch.setattr(ranking, "TASK_ROWS", 10)
    assert to_sorted_tuples(single_shuffle_df) == to_sorted_tuples(
        ranking.mean_ranks(*args)
    )
