"""Clean the raw inputs and deduplicate them to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, zeroifnull

from tickerloom.columns import (
    KEY_COLUMNS,
    QUOTE_COLUMNS,
    SNAPSHOT_COLUMNS,
    STUDY_PERIOD,
    Period,
)
from tickerloom.functions.numeric import finite_or_null
from tickerloom.functions.text import parse_money
from tickerloom.operators.dedup import keep_first, keep_last
from tickerloom.operators.series import forward_fill
from tickerloom.operators.shape import require_columns
from tickerloom.storage import TASK_ROWS, choose_partition_count


def filter_to_period(rows: DataFrame, period: Period) -> DataFrame:
    """Keep rows with a non-null ticker and a date within the period."""
    return rows.filter(col("ticker").isNotNull() & period.covers())


def nullify_non_finite_quotes(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    return rows.withColumns(
        {name: finite_or_null(name) for name in rows.columns if name in QUOTE_COLUMNS}
    )


def repartition_lines(lines: DataFrame, period: Period, by: Sequence[str]) -> DataFrame:
    """Filter lines to the period and repartition them into task-sized partitions.

    ``by`` is the ticker or the full key. Later deduplication, windows and joins on those columns
    need no further shuffle. Only skewed tickers, with more than ``TASK_ROWS`` lines, are
    deduplicated first. There are fewer of them than partitions, which bounds the driver collect.
    """
    lines = filter_to_period(lines, period)
    line_count = col("count")
    aggregates = zeroifnull(F.sum(line_count)), collect_list(
        when(line_count > TASK_ROWS, col("ticker"))
    )
    n_lines, skewed_tickers = lines.groupBy("ticker").count().agg(*aggregates).first()
    if skewed_tickers:
        is_skewed = col("ticker").isin(skewed_tickers)
        lines = lines.filter(~is_skewed).unionByName(
            keep_last(lines.filter(is_skewed), KEY_COLUMNS, "line_no")
        )
    return lines.repartition(choose_partition_count(lines.sparkSession, n_lines), *by)


def deduplicate_prices(lines: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Keep the last line per ticker and date in the period, including any nulls it contains.

    Tickers are matched exactly. Zero, negative and inconsistent prices are not filtered out.
    """
    return nullify_non_finite_quotes(
        keep_last(filter_to_period(lines, period), KEY_COLUMNS, "line_no")
    )


def deduplicate_statements(pit_df: DataFrame) -> DataFrame:
    """Keep the last point-in-time line per ticker and date, and drop its price columns."""
    return keep_last(
        pit_df.dropna(subset=KEY_COLUMNS).drop(*QUOTE_COLUMNS), KEY_COLUMNS, "line_no"
    )


def build_attribute_history(pit_df: DataFrame) -> DataFrame:
    """Return each company's forward-filled attributes, with one row per statement date.

    Every column that is neither a key nor a price is treated as an attribute.
    """
    statements = deduplicate_statements(pit_df).drop("line_no")
    return forward_fill(
        statements, [name for name in statements.columns if name not in KEY_COLUMNS]
    )


def parse_company_snapshot(snapshot: DataFrame) -> DataFrame:
    """Parse the first snapshot row per symbol into ``ticker``, ``sector`` and numeric columns."""
    required = ["line_no", "symbol", "sector", *SNAPSHOT_COLUMNS]
    require_columns(snapshot, required, "the company snapshot")
    parsed = snapshot.filter(col("symbol").isNotNull()).select(
        "line_no",
        col("symbol").alias("ticker"),
        "sector",
        *(parse_money(name).alias(name) for name in SNAPSHOT_COLUMNS),
    )
    return keep_first(parsed, ["ticker"], "line_no").drop("line_no")
