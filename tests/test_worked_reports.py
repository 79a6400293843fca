"""Reports on cases small enough to work by hand, each with ties, nulls and a one-row group."""

import math

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, when

from tests.support import day, to_sorted_tuples
from tickerloom.audits.coverage import compute_attrition, compute_member_coverage
from tickerloom.audits.signals import compute_drift_per_feature
from tickerloom.columns import FEATURE_PERIOD, KEY_COLUMNS
from tickerloom.evaluation.over_time import (
    compute_paired_auc_ttest,
    compute_rank_correlation,
)
from tickerloom.evaluation.scored import get_labelled_rows
from tickerloom.features.dataset import DATASET_COLUMNS
from tickerloom.features.jobs import member_labels
from tickerloom.learning.folds import Fold
from tickerloom.panel.membership import compute_membership_changes
from tickerloom.sources.tables import table_path

BY_MODEL = ["model_name"]
MEMBERSHIP_SCHEMA = "ticker string, added_on date, removed_on date"


def create_scored_df(spark, rows):
    """Scored rows from (model, day, ticker, score, label, return)."""
    return get_labelled_rows(
        spark.createDataFrame(
            [("target", model, day(offset), *rest) for model, offset, *rest in rows],
            "target_name string, model_name string, trade_date date, ticker string,"
            " score double, true_label int, realized_return double",
        ).coalesce(1)
    )


def assert_rows(actual, expected):
    assert to_sorted_tuples(actual) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def scored(spark):
    """Five usable rows of one model, two of them tied at the threshold, and one of another."""
    rows = [
        ("many", 0, "A", 0.9, 1, 0.04),
        ("many", 0, "B", 0.5, 0, 0.01),
        ("many", 0, "C", 0.5, 1, 0.03),
        ("many", 0, "D", 0.2, 1, 0.02),
        ("many", 0, "E", 0.1, 0, None),
        ("many", 0, "F", None, 1, 0.5),
        ("many", 0, "G", 0.7, None, None),
        ("one", 0, "A", 0.9, 0, 0.04),
    ]
    return create_scored_df(spark, rows).cache()


def test_rank_correlation_gives_ties_their_mean_rank(scored):
    # About their means, the ranks are (1.5, 0, 0, -1.5) and (1.5, -1.5, 0.5, -0.5).
    expected = [("many", 4, 3 / math.sqrt(4.5 * 5)), ("one", 1, None)]
    assert_rows(
        compute_rank_correlation(scored).drop("target_name", "trade_date"), expected
    )


def test_models_are_compared_on_the_dates_on_which_both_have_an_auc(spark):
    # The scores of one positive and one negative row, by model and day.
    pairs = {
        ("a", 0): (0.9, 0.1),
        ("a", 1): (0.5, 0.5),
        ("a", 2): (0.9, None),
        ("b", 0): (0.5, 0.5),
        ("b", 1): (0.3, 0.3),
        ("b", 2): (0.9, 0.1),
        ("c", 1): (0.9, 0.1),
    }
    rows = [
        (*group, ticker, score, label, None)
        for group, scores in pairs.items()
        for ticker, score, label in zip("AB", scores, (1, 0))
    ]
    expected = [
        ("a", "b", 2, 1, 0, 0.25, 1),
        ("a", "c", 1, 0, 1, -0.5, None),
        ("b", "c", 1, 0, 1, -0.5, None),
    ]
    assert_rows(
        compute_paired_auc_ttest(create_scored_df(spark, rows)).drop("target_name"),
        expected,
    )


def test_drift_is_the_widest_gap_between_the_distributions(spark):
    values = [1.0, 1.0, 2.0, 3.0, 2.0, 3.0, 3.0, None]
    rows = spark.createDataFrame(
        list(enumerate(values)), "n int, moving double"
    ).coalesce(1)
    folds = [Fold(1, "n < 4", "n >= 4"), Fold(2, "n = 0", "n = 3")]
    drift = compute_drift_per_feature(
        rows.withColumn("flat", lit(7.0)), folds, ["flat", "moving"]
    )
    assert_rows(
        drift, [(1, "flat", 0), (1, "moving", 0.5), (2, "flat", 0), (2, "moving", 1)]
    )


def test_outsiders_do_not_move_the_bar_of_members(spark, tmp_path):
    closes = {"A": [10, 11, 12], "B": [10, 10], "C": [5, 5], "X": [1, 2], "Y": [1, 3]}
    lines = [
        (day(offset), ticker, float(close))
        for ticker, series in closes.items()
        for offset, close in enumerate(series)
    ]
    numbers = ("open_price", "high_price", "low_price", "close_price", "volume")
    prices = spark.createDataFrame(
        [(number, *line) for number, line in enumerate(lines)],
        "line_no long, trade_date date, ticker string, adj_close double",
    ).withColumns(dict.fromkeys(numbers, lit(1.0)) | {"feed": lit("daily")})
    prices.write.parquet(table_path(str(tmp_path), "daily_prices"))
    spells = [
        ("A", None, None),
        ("B", day(0), day(1)),
        ("C", None, day(1)),
        ("X", None, day(0)),
    ]
    members = spark.createDataFrame(spells, MEMBERSHIP_SCHEMA)
    members.write.parquet(table_path(str(tmp_path), "index_membership"))

    labelled = member_labels(spark, str(tmp_path)).select(
        *KEY_COLUMNS, "ret_1d_ahead", "target_1d_top50"
    )
    expected = [
        ("A", day(0), 1 / 10, 1),
        ("A", day(1), 1 / 11, 0),
        ("A", day(2), None, 0),
        ("B", day(0), 0, 0),
        ("C", day(0), 0, 0),
    ]
    assert_rows(labelled, expected)


def test_coverage_counts_overlapping_spells_once(spark):
    spells = [
        ("A", None, None),
        ("A", day(0), day(1)),
        ("B", day(0), day(1)),
        ("C", None, None),
        ("X", day(1), day(0)),
        (None, None, None),
    ]
    changes = compute_membership_changes(
        spark.createDataFrame(spells, MEMBERSHIP_SCHEMA), FEATURE_PERIOD
    )
    priced = spark.createDataFrame(
        [("A", day(0)), ("B", day(0)), ("X", day(0)), ("A", day(1))], list(KEY_COLUMNS)
    )
    coverage = compute_member_coverage(
        priced, changes, spark.createDataFrame([("A",)], ["ticker"])
    )
    assert to_sorted_tuples(coverage) == [
        (day(0), 3, 1, 1, 1, 1),
        (day(1), 2, 1, 0, 1, 0),
    ]


def test_each_lost_row_has_one_reason(spark):
    sizes = [("BAD", 70), ("GAP", 70), ("ONE", 1), ("SHORT", 63), ("UNLISTED", 70)]
    known_where = {
        "ret_1d_ahead": "n > 60 AND NOT (ticker = 'GAP' AND n = 62)",
        "ret_5d_ahead": "n <= size - 5",
        "div_yield": "ticker NOT IN ('BAD', 'UNLISTED')",
    }
    candidates = (
        spark.createDataFrame(sizes, "ticker string, size int")
        .withColumn("n", explode(sequence(lit(1), "size")))
        .withColumns({name: lit(1.0) for name in DATASET_COLUMNS if name != "ticker"})
        .withColumns(
            {name: when(expr(known), 1.0) for name, known in known_where.items()}
        )
    )
    companies = spark.createDataFrame(sizes[:-1], "ticker string, size int")
    assert to_sorted_tuples(compute_attrition(candidates, companies)) == [
        ("BAD", 70, 0, 0, 60, 5, 5, 0),
        ("GAP", 70, 4, 0, 60, 5, 0, 1),
        ("ONE", 1, 0, 0, 1, 0, 0, 0),
        ("SHORT", 63, 0, 0, 60, 3, 0, 0),
        ("UNLISTED", 70, 0, 70, 0, 0, 0, 0),
    ]
