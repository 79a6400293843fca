"""Binned training data for the tree learners, cached once and shared by all fits.

Each trial has its own bin edges, computed only from its training rows. A stored row encodes each
feature against the union of all trials' edges, and a small lookup table maps that code to any
trial's bin. Targets, folds and nested prefixes therefore share one copy of a row, at a cost of one
label byte per trial. Blocks are kept in an RDD because they are NumPy arrays that are read
hundreds of times.

Random values are hashes of the row key, so they do not depend on ordering, partitioning or retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit, xxhash64

from tickerloom.columns import KEY_COLUMNS
from tickerloom.functions.numeric import deterministic_uniform
from tickerloom.learning.folds import feature_vector
from tickerloom.learning.learners import (
    TrialCounts,
    Trial,
    to_column_major,
    get_shared_features,
    filter_training_rows,
)
from tickerloom.learning.trials import get_num_tasks
from tickerloom.storage import checkpointed

MAX_BINS = 256
# Bin edges are quantiles of a sample with roughly this many of the trial's training rows per bin.
SAMPLE_ROWS_PER_BIN = 125
PARTITION_BYTES = 128 << 20
# Rows are shuffled in chunks, then combined into blocks small enough to fit in the CPU cache.
ROWS_PER_CHUNK = 128
CHUNKS_PER_BLOCK = 512
NOT_TRAINING = -1


def row_seed(seed: int) -> Column:
    """Hash the row key into a ``seed`` column that determines the row's random values."""
    return xxhash64(lit(seed), *KEY_COLUMNS).alias("seed")


def tree_draws(seeds: np.ndarray, tree: int) -> np.ndarray:
    """Return a uniform random value for each row seed, independent across trees."""
    hashed = seeds + np.uint64(tree)
    hashed *= np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> 32
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed >>= 11
    return hashed.view(np.int64) * 2.0**-53


class TrialRows(NamedTuple):
    """One trial's training rows within a block. ``bins`` is indexed by (feature, row)."""

    bins: np.ndarray
    labels: np.ndarray
    seeds: np.ndarray

    def draws(self, tree: int) -> np.ndarray:
        """Return each row's uniform random value for the tree; see ``tree_draws``."""
        return tree_draws(self.seeds, tree)


class Block(NamedTuple):
    """A column-major block of encoded training rows.

    ``codes`` is indexed by (feature, row), ``labels`` by (trial, row) and ``bin_of`` by
    (trial, feature, code). During boosting, ``margins`` holds the current log-odds of each trial's
    training rows.
    """

    codes: np.ndarray
    labels: np.ndarray
    seeds: np.ndarray
    bin_of: np.ndarray
    margins: Sequence[np.ndarray] = ()

    def members(self, trial: int) -> np.ndarray | slice:
        """Return the indices of the trial's training rows, as a slice if they form a prefix."""
        indices = np.flatnonzero(self.labels[trial] != NOT_TRAINING)
        return (
            indices
            if len(indices) and indices[-1] >= len(indices)
            else slice(len(indices))
        )

    def are_alike(self, trial_a: int, trial_b: int) -> bool:
        """Check whether two trials share rows and bins in this block, as one fold's targets do."""
        excluded = self.labels[[trial_a, trial_b]] == NOT_TRAINING
        return np.array_equal(*excluded) and np.array_equal(
            self.bin_of[trial_a], self.bin_of[trial_b]
        )

    def of(self, trial: int) -> TrialRows:
        """Return the trial's training rows, with codes mapped to the trial's bins."""
        indices = self.members(trial)
        bins = [
            _looked_up(table, codes[indices])
            for table, codes in zip(self.bin_of[trial], self.codes)
        ]
        return TrialRows(
            np.array(bins), self.labels[trial, indices], self.seeds[indices]
        )


class TrainingBlocks:
    """Context manager that caches and checkpoints the training rows of all trials.

    Work on a block can be split into up to ``max_shares`` shards that read the same cached copy.
    This lets a small dataset use every core without extra partitions that each emit histograms.
    """

    def __init__(
        self,
        dataset: DataFrame,
        trials: Mapping[Trial, TrialCounts],
        n_bins: int,
        seed: int,
        max_shares: int,
    ) -> None:
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"bins must be from 2 to {MAX_BINS}")
        self._spark = dataset.sparkSession
        self._held = ExitStack()
        labels_sql = ", ".join(
            f"coalesce({trial.training_label}, {NOT_TRAINING})" for trial in trials
        )
        training_df = filter_training_rows(dataset, trials).select(
            feature_vector(get_shared_features(trials)),
            expr(f"array({labels_sql})").cast("array<tinyint>").alias("labels"),
            row_seed(seed),
            deterministic_uniform(seed + 1, *KEY_COLUMNS).alias("draw"),
        )
        train_sizes = [counts.n_train for counts in trials.values()]
        # Upper bin edges, indexed by (trial, feature, bin).
        self.edges = _compute_bin_edges(
            training_df, [n_bins * SAMPLE_ROWS_PER_BIN / n for n in train_sizes], n_bins
        )

        codec = _BlockCodec(self.edges)
        n_tasks = get_num_tasks(self._spark, sum(train_sizes))
        n_partitions = math.ceil(
            max(
                max(train_sizes) * codec.row_type.itemsize / PARTITION_BYTES,
                n_tasks / max_shares,
            )
        )
        # Give every core the same number of tasks, since the busiest core determines the runtime.
        while n_partitions % n_tasks and n_tasks % n_partitions:
            n_partitions += 1
        self._n_shares = min(max_shares, math.ceil(n_tasks / n_partitions))
        chunks_df = training_df.mapInArrow(
            codec.pack, "seed long, trials binary, rows binary"
        )
        # Cluster chunks by trial membership so that a small fold occupies a few full blocks.
        self.blocks = (
            chunks_df.repartition(n_partitions, "seed")
            .sortWithinPartitions("trials")
            .rdd
        )
        self._unpack = codec.unpack

    def __enter__(self) -> Self:
        self.replace(self._unpack)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def replace(self, transform: Callable[[Iterable], Iterable[Block]]) -> None:
        """Transform each partition and checkpoint it, so lost ones are reloaded, not recomputed."""
        with self._held.pop_all():
            self.blocks = self._held.enter_context(
                checkpointed(self._spark, self.blocks, transform)
            )

    def in_shares(self, compute: Callable[[Block, slice], Iterable]) -> RDD:
        """Flat-map ``compute`` over every block and shard, passing the shard as a work slice."""
        n_partitions = self.blocks.getNumPartitions()
        n_shards = self._n_shares

        def compute_shard(partition_index: int, blocks: Iterable[Block]) -> Iterator:
            for block in blocks:
                yield from compute(
                    block, slice(partition_index // n_partitions, None, n_shards)
                )

        repeated_rdd = self._spark.sparkContext.union([self.blocks] * n_shards)
        return repeated_rdd.mapPartitionsWithIndex(compute_shard)


class _BlockCodec:
    """Encodes rows against the union of all trials' bin edges and decodes them into blocks."""

    def __init__(self, edges: np.ndarray) -> None:
        n_trials, n_features, _ = edges.shape
        self._points = [np.unique(edges[:, feature]) for feature in range(n_features)]
        self._bin_of = np.zeros(
            (n_trials, n_features, max(map(len, self._points))), np.uint8
        )
        for trial, feature in np.ndindex(n_trials, n_features):
            points = self._points[feature]
            self._bin_of[trial, feature, : len(points)] = edges[
                trial, feature
            ].searchsorted(points)
        code_dtype = np.min_scalar_type(self._bin_of.shape[2] - 1)
        self.row_type = np.dtype(
            [
                ("codes", code_dtype, (n_features,)),
                ("labels", "i1", (n_trials,)),
                ("seeds", "u8"),
            ]
        )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = to_column_major(batch["features"])
            seeds = batch["seed"].to_numpy()
            rows = np.empty(len(batch), self.row_type)
            rows["codes"] = np.transpose(
                list(map(np.searchsorted, self._points, columns))
            )
            rows["labels"], rows["seeds"] = to_column_major(
                batch["labels"]
            ).T, seeds.view(np.uint64)
            chunks = [
                rows[i : i + ROWS_PER_CHUNK].tobytes()
                for i in range(0, len(rows), ROWS_PER_CHUNK)
            ]
            trial_masks = [
                mask.tobytes()
                for mask in rows["labels"][::ROWS_PER_CHUNK] != NOT_TRAINING
            ]
            yield pa.record_batch(
                {"seed": seeds[::ROWS_PER_CHUNK], "trials": trial_masks, "rows": chunks}
            )

    def unpack(self, chunks: Iterable[Row]) -> Iterator[Block]:
        payloads = (chunk.rows for chunk in chunks)
        while block_bytes := b"".join(islice(payloads, CHUNKS_PER_BLOCK)):
            rows = np.frombuffer(block_bytes, self.row_type)
            # Put rows used by the most trials first, so each nested training set is a prefix slice.
            rows = rows[
                (rows["labels"] == NOT_TRAINING).sum(axis=1).argsort(kind="stable")
            ]
            yield Block(
                *(rows[name].T.copy() for name in self.row_type.names), self._bin_of
            )


def _looked_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    if codes.itemsize > 1:
        return table.take(codes)
    if table.tobytes() == bytes(range(len(table))):
        return codes
    return np.frombuffer(
        codes.tobytes().translate(table.tobytes().ljust(256)), np.uint8
    )


def _compute_bin_edges(
    rows: DataFrame, fractions: Sequence[float], n_bins: int
) -> np.ndarray:
    sample_filter = " OR ".join(
        f"labels[{i}] >= 0 AND draw < {fraction}D"
        for i, fraction in enumerate(fractions)
    )
    sample = rows.filter(sample_filter).toArrow()
    columns, labels = (
        to_column_major(sample[name].combine_chunks())
        for name in ("features", "labels")
    )
    edges = np.full((len(fractions), len(columns), n_bins), np.inf)
    for trial, fraction in enumerate(fractions):
        in_sample = (labels[trial] != NOT_TRAINING) & (
            sample["draw"].to_numpy() < fraction
        )
        sorted_values = np.sort(columns[:, in_sample])
        edges[trial, :, :-1] = sorted_values[
            :, (sorted_values.shape[1] - 1) * np.arange(1, n_bins) // n_bins
        ]
    return edges
