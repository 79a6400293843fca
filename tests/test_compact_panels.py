"""Tests that date-partitioned tables are sorted by month and compress repeated values well."""

import pyarrow.parquet as pq

from tickerloom.sources.dated_tables import write_date_partitioned


def test_repeated_ticker_values_compress_to_under_half_a_byte_per_row(spark, tmp_path):
    n_rows = 700 * 300
    df = spark.range(0, n_rows, numPartitions=1).selectExpr(
        "string(id div 300) AS ticker",
        "DATE '2024-01-01' + int(id % 300) AS trade_date",
        "hash(id div 300) / 7 AS pe",
    )
    written_df = write_date_partitioned(
        df.filter("pmod(hash(ticker, trade_date), 10) > 0"), str(tmp_path)
    )
    (file,) = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    months = [day.month for day in file.read()["trade_date"].to_pylist()]
    assert (
        months == sorted(months) and len(months) == written_df.count() > 0.85 * n_rows
    )
    pe_metadata = file.metadata.row_group(0).column(2)
    assert (
        pe_metadata.total_compressed_size < len(months) / 2
        and pe_metadata.compression == "ZSTD"
    )
