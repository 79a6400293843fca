"""Split the dataset for walk-forward validation.

A fold is a pair of predicates on one materialized table, so folds never copy or sort rows. If the
table is partitioned by date, the predicates also filter on the partition columns to enable
partition pruning.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    when,
)

from tickerloom.columns import FEATURES, KEY_COLUMNS, OUTCOMES
from tickerloom.learning.time_order import TimeOrderIndex
from tickerloom.operators.shape import record
from tickerloom.sources.dated_tables import SPAN_COLUMNS, before_date_sql

N_FOLDS = 3


@dataclass(frozen=True)
class Fold:
    """SQL predicates that select a fold's training, test and purged rows."""

    number: int
    train: str
    test: str
    purged: str = "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the distinct SQL conditions with OR, returning ``false`` if there are none."""
    return " OR ".join(f"({sql})" for sql in dict.fromkeys(conditions)) or "false"


def feature_columns(dataset: DataFrame) -> tuple[str, ...]:
    """Return all column names except keys, forward returns, targets and partition columns."""
    return tuple(
        name
        for name in dataset.columns
        if name not in KEY_COLUMNS + OUTCOMES + SPAN_COLUMNS
    )


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles named ``features``."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in features)})").alias(
        "features"
    )


def row_folds(dataset: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding-window folds by row position in a materialized table.

    The test sets are equally sized and cover the latest rows; each fold trains on all earlier
    rows. A date can appear on both sides of a split. The result is empty if there are too few rows.
    """
    time_index = TimeOrderIndex(dataset)
    test_ranges = _compute_test_ranges(time_index.n_rows, n_folds)
    prefix_sql = time_index.first_rows(
        {bound for span in test_ranges for bound in (span.start, span.stop)}
    )
    return [
        Fold(
            number,
            prefix_sql[span.start],
            f"{prefix_sql[span.stop]} AND NOT {prefix_sql[span.start]}",
        )
        for number, span in enumerate(test_ranges, start=1)
    ]


def purged_folds(dataset: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding-window folds over whole dates.

    Training rows whose ``label_date`` is on or after the first test date are purged.
    """
    # Safe to collect: there is only one row per date.
    dates = sorted(
        row.trade_date for row in dataset.select("trade_date").distinct().collect()
    )
    folds = []
    for number, span in enumerate(_compute_test_ranges(len(dates), n_folds), start=1):
        before_test = before_date_sql(dataset, dates[span.start])
        label_known = f"label_date < DATE '{dates[span.start]}'"
        folds.append(
            Fold(
                number,
                train=f"{before_test} AND {label_known}",
                test=f"{before_date_sql(dataset, dates[span[-1]], 'true')} AND NOT {before_test}",
                purged=f"{before_test} AND NOT {label_known}",
            )
        )
    return folds


def with_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``fold`` and ``fold_role``."""
    roles = [
        record(
            fold=lit(fold.number),
            fold_role=when(expr(fold.train), "train")
            .when(expr(fold.test), "test")
            .when(expr(fold.purged), "purged"),
        )
        for fold in folds
    ]
    roles_array = array(*roles).cast("array<struct<fold: int, fold_role: string>>")
    return df.select("*", inline(roles_array)).filter(col("fold_role").isNotNull())


def get_held_out_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the test rows of all folds, with a ``fold`` column."""
    test_df = df.filter(any_of(fold.test for fold in folds))
    return (
        with_fold_roles(test_df, folds)
        .filter(col("fold_role") == "test")
        .drop("fold_role")
    )


def summarize_fold_ranges(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the date range, row count and distinct ticker count for each fold and role."""
    return (
        with_fold_roles(df, folds)
        .groupBy("fold", "fold_role")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("n_rows"),
            count_distinct("ticker").alias("n_tickers"),
        )
    )


def _compute_test_ranges(n_items: int, n_folds: int) -> list[range]:
    test_size = n_items // (n_folds + 1)
    starts = [n_items - test_size * remaining for remaining in range(n_folds, 0, -1)]
    return [range(start, start + test_size) for start in starts] if test_size else []
