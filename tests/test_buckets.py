"""Tests that bucket size stays bounded regardless of the number of cores."""

from pyspark.sql.functions import input_file_name

from tickerloom.storage import materialize_bucketed


def test_bucket_size_stays_bounded_as_row_count_grows(spark):
    n_cores = spark.sparkContext.defaultParallelism
    bucketed_df = materialize_bucketed(
        spark.range(300_000 * n_cores), "id", lambda df: df
    )
    sizes = [
        row["count"] for row in bucketed_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(sizes) == 300_000 * n_cores
    assert max(sizes) <= 250_000 and len(sizes) % n_cores == 0
