"""Date-partitioned Parquet tables, so that reading a period or fold scans only the relevant files.

Each partition covers a calendar span, and its path contains the span's first and last day. Readers
can therefore prune partitions without knowing the writer's granularity. Files are sorted by month,
so Parquet statistics can skip the other months. Input order is preserved within a month, because a
ticker's repeated values compress well when adjacent. All helpers also accept unpartitioned tables.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, date_sub, trunc

from tickerloom.columns import Period
from tickerloom.storage import PANEL_COMPRESSION, list_folder, write_table

SPAN_COLUMNS = ("span_start", "span_end")
MONTHS_PER_SPAN = {"year": 12, "quarter": 3, "month": 1}
DEFAULT_SPAN = "year"


def write_date_partitioned(
    df: DataFrame, path: str, span: str = DEFAULT_SPAN
) -> DataFrame:
    """Write ``df`` partitioned by ``trade_date`` span, and read it back with ``SPAN_COLUMNS``.

    Any existing table is fully overwritten. There is no shuffle: each task writes one file per span
    it has rows for, so a skewed span is still written in parallel by all tasks.
    """
    if span not in MONTHS_PER_SPAN:
        raise ValueError(
            f"unknown span '{span}'; choose from {', '.join(MONTHS_PER_SPAN)}"
        )
    start = trunc("trade_date", span)
    end = date_sub(add_months(start, MONTHS_PER_SPAN[span]), 1)
    with_spans_df = df.drop(*SPAN_COLUMNS).withColumns(
        dict(zip(SPAN_COLUMNS, (start, end)))
    )
    sorted_df = with_spans_df.sortWithinPartitions(
        *SPAN_COLUMNS, trunc("trade_date", "month")
    )
    writer = sorted_df.write.partitionBy(*SPAN_COLUMNS).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", compression=PANEL_COMPRESSION)
    if not any(
        name.startswith(SPAN_COLUMNS) for name in list_folder(df.sparkSession, path)
    ):
        # An empty DataFrame writes no partitions, so write an empty table to preserve the schema.
        return write_table(with_spans_df.limit(0), path)
    return df.sparkSession.read.schema(with_spans_df.schema).parquet(path)


def scan_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter to the period, pruning partitions that do not overlap it."""
    if _has_span_columns(df):
        df = df.filter(col("span_end") >= period.first)
        df = df.filter(col("span_start") <= period.last)
    return df.filter(period.covers())


def before_date_sql(df: DataFrame, cutoff: date, tie_condition: str = "false") -> str:
    """Build a SQL predicate for rows before ``cutoff``, or on it and matching ``tie_condition``.

    Both the predicate and its negation support partition pruning.
    """
    cutoff_sql = f"DATE '{cutoff}'"
    row_predicate = f"(trade_date < {cutoff_sql} OR (trade_date = {cutoff_sql} AND {tie_condition}))"
    if not _has_span_columns(df):
        return row_predicate
    return (
        f"(span_end < {cutoff_sql} OR (span_start <= {cutoff_sql} AND {row_predicate}))"
    )


def _has_span_columns(df: DataFrame) -> bool:
    return set(SPAN_COLUMNS) <= set(df.columns)
