"""The general operators against pandas, on rows with a hot group, heavy ties and nulls."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, spark_partition_id

from tests.support import column, day, to_sorted_tuples
from tickerloom.operators import sampling
from tickerloom.operators.bands import is_single_value_band, with_balanced_bands
from tickerloom.operators.dedup import keep_first, keep_last
from tickerloom.operators.joins import asof_join, join_salted, left_join_suffixed
from tickerloom.operators.ordering import number_rows
from tickerloom.operators.quantiles import daily_quantiles
from tickerloom.operators.ranking import mean_ranks, aggregate_by_value
from tickerloom.operators.series import forward_fill
from tickerloom.operators.zscores import compute_group_moments, with_zscores
from tickerloom.storage import materialize

N_ROWS = 6_000


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    ties = rng.choice([0.0, -0.0, 1.0, np.nan], N_ROWS, p=[0.4, 0.4, 0.1, 0.1])
    offsets = np.where(rng.random(N_ROWS) < 0.5, 0, rng.geometric(0.3, N_ROWS))
    return pd.DataFrame(
        {
            "id": np.arange(N_ROWS),
            "trade_date": [day(int(offset)) for offset in offsets],
            "x": np.where(rng.random(N_ROWS) < 0.45, ties, rng.standard_cauchy(N_ROWS)),
            "copies": rng.integers(1, 4, N_ROWS),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    """The frame on Spark, with small partitions left unmerged so that slices really split it."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield materialize(spark.createDataFrame(pa.Table.from_pandas(frame)).repartition(5))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_whole_rows_are_kept_with_their_nulls(spark):
    lines = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, None)], "k string, seq int, v int"
    )
    assert to_sorted_tuples(keep_last(lines, ["k"], "seq", n=count("*"))) == [
        ("a", 2, None, 2)
    ]
    assert to_sorted_tuples(keep_first(lines, ["k"], "seq")) == [("a", 1, 10)]


def test_fill_stays_within_a_ticker_and_looks_back_only(spark):
    values = [
        ("A", day(0), None),
        ("A", day(1), 0),
        ("A", day(2), None),
        ("B", day(3), None),
    ]
    panel = spark.createDataFrame(values, "ticker string, trade_date date, v int")
    assert column(forward_fill(panel, ["v"]), "v") == [None, 0, 0, None]


def test_only_the_asof_join_sees_a_weekend_figure(spark):
    schema = "ticker string, trade_date date, v int"
    friday_and_monday = spark.createDataFrame(
        [("A", day(4), 1), ("A", day(7), 2)], schema
    )
    saturday = spark.createDataFrame([("A", day(5), 7), ("B", day(0), 8)], schema)
    exact = left_join_suffixed(friday_and_monday, saturday, ["ticker", "trade_date"])
    assert (column(exact, "v_x"), column(exact, "v_y")) == ([1, 2], [None, None])
    assert to_sorted_tuples(
        asof_join(friday_and_monday.drop("v"), saturday, "known_on")
    ) == [
        ("A", day(4), None, None),
        ("A", day(7), day(5), 7),
    ]


@pytest.mark.parametrize("by", [[], ["trade_date"]])
def test_row_numbers_follow_the_sort_order(rows, frame, by):
    numbered = number_rows(rows, [desc("x"), "id"], by)
    ordered = frame.sort_values(["x", "id"], ascending=[False, True])
    groups = ordered.groupby(by or np.zeros(N_ROWS))["id"]
    assert column(numbered, "position", ["id"]) == list(
        (groups.cumcount() + 1).sort_index()
    )
    assert column(numbered, "n_rows", ["id"]) == list(
        groups.transform("size").sort_index()
    )


def test_one_group_of_tied_rows_is_numbered_by_many_tasks(rows):
    numbered = number_rows(rows.withColumn("x", lit(1.0)), ["x", "id"])
    sizes = column(numbered.groupBy(spark_partition_id()).count(), "count", ["count"])
    assert max(sizes) <= N_ROWS * 0.6


def test_no_band_of_distinct_values_is_large(rows):
    banded = with_balanced_bands(rows.dropna(), "x")
    spans = banded.groupBy("band").agg(
        F.min("x"), F.max("x"), count_if(~is_single_value_band())
    )
    _, lows, highs, sizes = zip(*to_sorted_tuples(spans))
    assert all(high < low for high, low in zip(highs, lows[1:]))
    assert max(sizes) < N_ROWS / 12


def test_tally_accumulates_across_bands(rows, frame):
    levels = aggregate_by_value(
        rows.dropna(), "x", ["trade_date"], {"n": F.sum("copies")}
    )
    expected = frame.groupby(["trade_date", "x"], as_index=False)["copies"].sum()
    per_date = expected.groupby("trade_date")["copies"]
    expected["below"] = per_date.cumsum() - expected["copies"]
    expected["total"] = per_date.transform("sum")
    actual = to_sorted_tuples(
        levels.select("trade_date", "x", "n", "n_below", "n_total")
    )
    assert actual == list(expected.itertuples(index=False, name=None))


def test_ties_share_their_mean_rank(rows, frame):
    ranks = mean_ranks(
        rows, "id", {"up": col("x"), "down": -col("x")}, by=["trade_date"]
    )
    per_date = frame.dropna().groupby("trade_date")["x"]
    assert column(ranks, "up", ["id"]) == list(per_date.rank())
    assert column(ranks, "down", ["id"]) == list(per_date.rank(ascending=False))


def test_a_weight_ranks_like_that_many_copies(rows, frame):
    ranks = mean_ranks(rows, "id", {"up": col("x")}, weight="copies")
    expected = (
        frame["x"].repeat(frame["copies"]).rank().dropna().groupby(level=0).first()
    )
    assert column(ranks, "up", ["id"]) == list(expected)


def test_daily_quantiles_are_exact(rows, frame):
    percents = [0, 37, 50, 90, 100]
    quantiles = (
        daily_quantiles(rows, ["x"], percents).toPandas().sort_values("trade_date")
    )
    for percent in percents:
        expected = frame.dropna().groupby("trade_date")["x"].quantile(percent / 100)
        np.testing.assert_allclose(
            quantiles[f"quantile_{percent}"], expected, atol=1e-9
        )


def test_zscores_need_a_group_and_two_distinct_values(spark):
    values = [
        (0, "a", 1.0),
        (1, "a", 3.0),
        (2, "b", 0.1),
        (3, "b", 0.1),
        (4, None, 5.0),
    ]
    table = spark.createDataFrame(
        [*values, (5, None, 6.0)], "id int, g string, x double"
    )
    scored = with_zscores(
        table, compute_group_moments(table, ["g"], ["x"]), ["g"], {"z": "x"}
    )
    assert column(scored, "z", ["id"]) == pytest.approx(
        [-(0.5**0.5), 0.5**0.5, *[None] * 4]
    )


def test_samples_are_exact_uniform_and_repeatable(rows, monkeypatch):
    def draw(source, size=1_000, seed=42):
        return column(sampling.sample_exact(source, ["id"], size, seed), "id", ["id"])

    drawn = draw(rows)
    assert len(set(drawn)) == len(drawn) == 1_000
    assert np.mean(drawn) == pytest.approx(N_ROWS / 2, rel=0.06)
    assert draw(rows.repartition(3)) == drawn != draw(rows, seed=43)
    assert len(draw(rows, size=N_ROWS + 1)) == N_ROWS
    monkeypatch.setattr(sampling, "SPARE_DEVIATIONS", -10)
    assert draw(rows) == drawn


def test_a_salted_join_keeps_every_row_and_spreads_a_hot_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.range(3_000).selectExpr(
        "id", "IF(id < 2000, -1, id % 100) AS `group key`"
    )
    summary = rows.groupBy("group key").agg(count("*").alias("n_rows"))
    joined = join_salted(rows, summary, ["group key"], spread=["id"])
    found = to_sorted_tuples(joined.select("id", "n_rows", spark_partition_id()))
    assert [row[:2] for row in found] == [
        (n, 2_000 if n < 2_000 else 10) for n in range(3_000)
    ]
    assert np.bincount([task for _, _, task in found[:2_000]]).max() < 1_000


def test_a_salted_join_of_no_rows_is_empty(spark):
    rows = spark.range(0)
    summary = rows.groupBy("id").agg(count("*").alias("n_rows"))
    assert join_salted(rows, summary, ["id"], spread=["id"]).isEmpty()
