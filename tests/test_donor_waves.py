"""Tests that feature permutation keeps peak disk usage low."""

from pathlib import Path

from tests.support import day
from tickerloom.columns import KEY_COLUMNS
from tickerloom.learning import jobs
from tickerloom.storage import scratch_scope


def test_intermediate_price_tables_are_deleted_after_dataset_is_materialized(
    spark, market_dir
):
    with scratch_scope(spark):
        df = jobs._build_experiment(spark, market_dir, *KEY_COLUMNS).rows
        table_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        remaining_schemas = [
            spark.read.parquet(str(path)).columns for path in table_dir.parent.iterdir()
        ]
        assert list(KEY_COLUMNS) in remaining_schemas and not any(
            "adj_close" in columns for columns in remaining_schemas
        )
