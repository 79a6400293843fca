"""Parquet storage helpers for persistent tables and for scratch tables that truncate lineage."""

import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickerloom.concurrency import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Target rows per task. Even with dozens of added columns, sorting needs only a few hundred MB.
TASK_ROWS = 250_000
# Compression codec for the large panel tables (one row per ticker and date).
PANEL_COMPRESSION = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write the rows to ``path`` as Parquet, overwriting any existing table, and read it back."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a scratch table that survives executor loss.

    Later reads benefit from column pruning, and the planner sees the table's actual size, so
    it broadcasts the table only if that size is below the session's broadcast threshold.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def materialize_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Materialize the union of ``parts``, writing each part in a separate concurrent job.

    In a plain union, every task carries the plans of all parts, which is slow if they embed models.
    """
    spark = parts[0].sparkSession
    paths = [scratch_path(spark, "part") for _ in parts]
    run_concurrently(
        spark, [partial(part.write.parquet, path) for part, path in zip(parts, paths)]
    )
    return spark.read.schema(parts[0].schema).parquet(*paths)


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps partitions within ``TASK_ROWS``."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (n_cores * TASK_ROWS)))


def materialize_bucketed(
    rows: DataFrame, key: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition materialized rows by ``key``, apply ``step``, and write a bucketed scratch table.

    Later windows and joins on that key avoid a shuffle. Spark reads bucketing metadata only from
    the catalog, so the table is registered there just long enough to load it.
    """
    spark = rows.sparkSession
    table_name = f"tickerloom_{uuid4().hex}"
    target_partitions = choose_partition_count(spark, rows.count())
    n_buckets = min(
        target_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = step(rows.repartition(n_buckets, key)).write.bucketBy(n_buckets, key)
    path = qualify_path(spark, scratch_path(spark, "buckets"))
    writer.saveAsTable(table_name, "parquet", path=path, compression=PANEL_COMPRESSION)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def checkpointed(
    spark: SparkSession, source_rdd: RDD, partition_func: Callable
) -> Iterator[RDD]:
    """Apply ``partition_func`` to each partition and yield the cached, checkpointed RDD.

    Checkpointing to the shared folder truncates the lineage to ``source_rdd``. The cache and the
    new checkpoint are removed on exit.
    """
    get_shared_folder(spark)
    mapped_rdd = source_rdd.mapPartitions(partition_func).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    mapped_rdd.checkpoint()
    try:
        mapped_rdd.count()
        yield mapped_rdd
    finally:
        mapped_rdd.unpersist()
        if checkpoint_path := mapped_rdd.getCheckpointFile():
            file_system, folder = _get_fs_and_path(spark.sparkContext, checkpoint_path)
            file_system.delete(folder, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system's scheme and authority."""
    file_system, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_and_resolve_folder(spark: SparkSession, path: str) -> str:
    """Create the folder and return its fully qualified path, with mount points resolved."""
    file_system, folder = _get_fs_and_path(spark.sparkContext, path)
    file_system.mkdirs(folder)
    return file_system.resolvePath(file_system.makeQualified(folder)).toString()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` commit marker. Data files alone do not count."""
    file_system, marker = _get_fs_and_path(spark.sparkContext, f"{path}/_SUCCESS")
    return file_system.exists(marker)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or an empty list if it does not exist."""
    file_system, folder = _get_fs_and_path(spark.sparkContext, path)
    if not file_system.exists(folder):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(folder)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, folder = _get_fs_and_path(spark.sparkContext, path)
    return file_system.getContentSummary(folder).getLength()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder.

    It is deleted when the active ``scratch_scope`` exits, or at application exit if there is none.
    """
    parent = _scope_folder.get() or _get_run_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in a new folder that is deleted on exit.

    To keep a result after the block, write it to a path allocated before entering the block.
    """
    path = scratch_path(spark, "scope")
    token = _scope_folder.set(path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, folder = _get_fs_and_path(spark.sparkContext, path)
        file_system.delete(folder, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if unset.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickerloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


@cache
def _get_run_folder(context: SparkContext, parent: str) -> str:
    path = f"{parent.rstrip('/')}/tickerloom-{uuid4().hex}"
    file_system, folder = _get_fs_and_path(context, path)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def _get_fs_and_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which work on any storage Spark can write to."""
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
