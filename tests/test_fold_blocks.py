"""Tests that nested training sets are packed into few blocks and that a pass skips the rest."""

import numpy as np

from tickerloom.learning import blocks, trees
from tickerloom.learning.blocks import NOT_TRAINING, Block, TrainingBlocks
from tickerloom.learning.folds import Fold
from tickerloom.learning.learners import TrialCounts, Trial


def test_small_fold_is_packed_into_few_blocks(spark):
    rows_per_block = blocks.ROWS_PER_CHUNK * blocks.CHUNKS_PER_BLOCK
    df = spark.range(0, 3 * rows_per_block, numPartitions=1).selectExpr(
        "string(id) AS ticker",
        "DATE '2024-01-01' + int(id div 10000 % 4) AS trade_date",
        "double(id % 97) AS x",
        "int(id % 2) AS y",
    )
    trials = {
        Trial("y", Fold(2, "true", "false"), ("x",)): TrialCounts(
            3 * rows_per_block, 1, 0
        ),
        Trial("y", Fold(1, "trade_date = '2024-01-01'", "false"), ("x",)): TrialCounts(
            50_000, 1, 0
        ),
    }
    with TrainingBlocks(df, trials, 16, 42, max_shares=1_000) as training:
        sizes = [len(block.of(1).labels) for block in training.blocks.collect()]
    assert sum(sizes) == 50_000 and sizes[:2] == [0, 0]


def test_skips_histogram_for_trial_with_no_rows_in_block():
    labels = np.array([[0, 1], [NOT_TRAINING] * 2], np.int8)
    bin_lookup = np.tile(np.arange(16, dtype=np.uint8), (2, 1, 1))
    block = Block(
        np.array([[1, 2]], np.uint8), labels, np.arange(2, dtype=np.uint64), bin_lookup
    )
    uncached_trees = trees._UncachedTrees(0, *np.zeros((3, 2, 1, 64), int))
    histograms = trees.Boosted()._histograms(
        block, slice(None), uncached_trees, {0: (0, np.array([0]))}, [0, 0]
    )
    assert list(dict(histograms)) == [(0, 0)]
