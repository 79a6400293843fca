"""Schemas and readers for the raw tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import QUOTE_COLUMNS, SNAPSHOT_COLUMNS
from tickerloom.operators.shape import require_columns

_PRICE_COLUMN_TYPES = {
    "trade_date": "date",
    "ticker": "string",
    **dict.fromkeys(QUOTE_COLUMNS, "double"),
    "feed": "string",
}

COLUMN_TYPES = {
    "daily_prices": {"line_no": "bigint", **_PRICE_COLUMN_TYPES},
    "price_corrections": {
        "correction_id": "bigint",
        "received_at": "timestamp",
        **_PRICE_COLUMN_TYPES,
    },
    "price_file_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "pit_file_lines": {"line_no": "bigint", "line_text": "string"},
    "company_snapshot": {
        "line_no": "bigint",
        **dict.fromkeys(("symbol", "sector", *SNAPSHOT_COLUMNS), "string"),
    },
    "index_membership": {"ticker": "string", "added_on": "date", "removed_on": "date"},
    "archived_scores": {
        "row_no": "bigint",
        "target_name": "string",
        "model_name": "string",
        "fold": "int",
        "trade_date": "date",
        "ticker": "string",
        "true_label": "int",
        "score": "double",
        "realized_return": "double",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, ignoring any extra columns.

    Raises ``ValueError`` for a missing column, which Spark would otherwise read as all nulls.
    """
    path = table_path(data_dir, name)
    column_types = COLUMN_TYPES[name]
    require_columns(spark.read.parquet(path), column_types, name)
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    return spark.read.schema(schema).parquet(path)
