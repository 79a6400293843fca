"""Tests for date-partitioned tables: written contents and partition pruning by period or fold."""

from datetime import date

import pytest

from tests.support import to_sorted_tuples
from tickerloom.columns import Period
from tickerloom.learning.experiment import Experiment
from tickerloom.learning.folds import purged_folds, row_folds, with_fold_roles
from tickerloom.sources.dated_tables import (
    SPAN_COLUMNS,
    scan_period,
    write_date_partitioned,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame of three tickers over 301 days, starting on 1 January 2024."""
    return spark.range(0, 903, numPartitions=2).selectExpr(
        "DATE '2024-01-01' + int(id div 3) AS trade_date",
        "string(id % 3) AS ticker",
        "trade_date + 5 AS label_date",
    )


def corrupt_other_months(table_dir, months):
    """Overwrite the files of partitions outside ``months`` so that reading them fails."""
    for file in table_dir.glob("span_start=*/*/*.parquet"):
        if (
            date.fromisoformat(file.parts[-3].removeprefix("span_start=")).month
            not in months
        ):
            file.write_bytes(b"?" * file.stat().st_size)


def test_partitioning_preserves_rows_and_folds(spark, rows, tmp_path):
    write_date_partitioned(rows, str(tmp_path), "quarter")
    assert (tmp_path / "span_start=2024-04-01" / "span_end=2024-06-30").is_dir()
    partitioned_df = spark.read.parquet(str(tmp_path))
    for make_folds in (row_folds, purged_folds):
        actual_df, expected_df = (
            with_fold_roles(df, make_folds(df)).drop(*SPAN_COLUMNS)
            for df in (partitioned_df, rows)
        )
        assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_fold_and_period_filters_prune_partitions(rows, tmp_path):
    experiment = Experiment.over(
        write_date_partitioned(rows.drop("label_date"), str(tmp_path), "month")
    )
    fold = experiment.folds[1]
    assert experiment.features == ()
    corrupt_other_months(tmp_path, range(1, 9))
    assert len(experiment.rows.filter(f"{fold.train} OR {fold.test}").collect()) == 678
    corrupt_other_months(tmp_path, [5, 6, 7, 8])
    assert len(experiment.rows.filter(fold.test).collect()) == 225
    corrupt_other_months(tmp_path, [6, 7])
    assert (
        len(
            scan_period(
                experiment.rows, Period(date(2024, 6, 30), date(2024, 7, 1))
            ).collect()
        )
        == 6
    )


def test_write_overwrites_entire_table_even_with_empty_input(spark, rows, tmp_path):
    write_date_partitioned(rows, str(tmp_path), "quarter")
    assert (
        write_date_partitioned(
            rows.filter("month(trade_date) = 2"), str(tmp_path), "quarter"
        ).count()
        == 87
    )
    write_date_partitioned(rows.filter("ticker = 'none'"), str(tmp_path))
    reloaded_df = spark.read.parquet(str(tmp_path))
    assert (
        reloaded_df.columns == [*rows.columns, *SPAN_COLUMNS] and reloaded_df.isEmpty()
    )
    with pytest.raises(ValueError, match="unknown span"):
        write_date_partitioned(rows, str(tmp_path), "week")
