"""Random forest and gradient-boosted tree learners, each trained on the full training set."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickerloom.learning.blocks import (
    MAX_BINS,
    Block,
    TrainingBlocks,
    TrialRows,
    tree_draws,
)
from tickerloom.learning.ensemble import (
    MAX_BITWISE_DEPTH,
    TreeModel,
    descend,
    pick,
    traverse_bitwise,
)
from tickerloom.learning.histograms import (
    TreeEnsembleBuilder,
    Splits,
    unpack_histogram,
    pack_sums,
    split_few_nodes,
    split_nodes,
)
from tickerloom.learning.learners import TrialCounts, Trial

# Poisson bootstrap: each row is sampled a Poisson(1) number of times.
BOOTSTRAP_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Gradients and hessians are scaled by this factor and summed as integers.
GRADIENT_QUANTIZATION_LEVELS = 1 << 14
# Rounds between adding finished trees to the cached margins and checkpointing them. In between,
# each pass re-evaluates those trees.
REFRESH_ROUNDS = 25
# Minimum number of block rows per histogram entry for trees to share a joint histogram.
ROWS_PER_ENTRY = 4
# Choose splits on the executors if a pass produces more sums than this across all tasks.
MAX_COLLECTED_SUMS = 3_000_000
MAX_CACHED_SPLIT_TESTS = 2_048
# Up to this many nodes, masking one column per node is faster than gathering one value per row.
MAX_MASKED_NODES = 8


class _TreeTraverser:
    """Traverses many shallow trees over the same binned rows, using one bit per row and node.

    The same split tests recur across trees, so their bitmasks are cached. With few bins, all
    bitmasks are precomputed, so evaluating a level takes a single lookup.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self._bins, self.n_rows = bins, bins.shape[1]
        self._above = lru_cache(MAX_CACHED_SPLIT_TESTS)(
            lambda feature, cut: np.packbits(bins[feature] > cut)
        )
        n_bits = int(bins.max(initial=0)).bit_length()
        self._table = (
            _build_split_bitmasks(bins, n_bits)
            if len(bins) << n_bits <= MAX_CACHED_SPLIT_TESTS
            else None
        )

    def reached(self, features: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's node like ``descend``, in the smallest dtype for the node count."""
        if depth > MAX_BITWISE_DEPTH:
            nodes = descend(self._bins, np.arange(self.n_rows), features, cuts, depth)
        else:
            nodes = traverse_bitwise(
                lambda idx: self._answers(features[idx], cuts[idx]), depth, self.n_rows
            )
        return nodes.astype(np.min_scalar_type(1 << depth), copy=False)

    def _answers(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        if self._table is None:
            return np.array(list(map(self._above, features.tolist(), cuts.tolist())))
        return self._table[features, np.minimum(cuts, self._table.shape[1] - 1)]


def _build_split_bitmasks(bins: np.ndarray, n_bits: int) -> np.ndarray:
    """Return, per feature and cut, a bitmask of the rows whose ``n_bits``-bit bin exceeds the cut.

    Built from the lowest bit up: each bit either decides a comparison or defers to the lower bits.
    """
    table = np.empty((len(bins), 1 << n_bits, math.ceil(bins.shape[1] / 8)), np.uint8)
    table[:, 0] = 0
    for feature_bins, masks in zip(bins, table):
        for value in (1 << bit for bit in range(n_bits)):
            is_set = np.packbits(feature_bins & value)
            np.bitwise_and(masks[:value], is_set, out=masks[value : 2 * value])
            masks[:value] |= is_set
    return table


def _iter_trial_rows(
    block: Block, trials: Iterable[int]
) -> Iterator[tuple[int, TrialRows, _TreeTraverser]]:
    """Yield (trial, rows, traverser). Consecutive compatible trials share bins and traverser."""
    cached_trial = None
    for trial in trials:
        if cached_trial is None or not block.are_alike(cached_trial, trial):
            rows = block.of(trial)
            members = block.members(trial)
            cached_trial = trial
            traverser = _TreeTraverser(rows.bins)
        yield trial, rows._replace(labels=block.labels[trial, members]), traverser


@dataclass(frozen=True)
class Forest:
    """Random forest of Gini trees on bootstrap samples. The score is the mean leaf positive rate.

    Split candidates are the edges of ``bins`` quantile bins, and the minimum leaf size is one row.
    The trees of all trials are grown together, one level per pass.
    """

    name: ClassVar[str] = "forest"
    trees: int = 200
    depth: int = 8
    features_per_split: int = 6
    bins: int = 16
    seed: int = 42

    def fit(
        self, dataset: DataFrame, trials: Mapping[Trial, TrialCounts]
    ) -> list[TreeModel]:
        builder = TreeEnsembleBuilder.blank(len(trials), self.trees, self.depth)
        rng = np.random.default_rng(self.seed)
        sc = dataset.sparkSession.sparkContext
        with TrainingBlocks(
            dataset, trials, self.bins, self.seed, self.trees
        ) as training:
            for level in range(self.depth):
                sort_keys = rng.random(
                    (self.trees, 1 << level, training.edges.shape[1])
                )
                candidates = sort_keys.argsort()[..., : self.features_per_split].astype(
                    np.int16
                )
                state = sc.broadcast((builder.features, builder.cuts, candidates))
                histograms = training.in_shares(
                    partial(self._histograms, state=state, level=level)
                )
                for (trial, tree), splits in split_nodes(histograms, 0, 1).items():
                    split_features = candidates[
                        tree, np.arange(1 << level), splits.candidates
                    ]
                    builder.record(trial, tree, split_features, splits)
                    if level == self.depth - 1:
                        positive_rates = splits.totals / np.maximum(splits.weights, 1)
                        builder.values[trial, tree] = (
                            positive_rates.ravel() / self.trees
                        )
                        builder.covers[trial, tree] = splits.weights.ravel()
                state.unpersist()
        return [
            builder.model(trial, edges, 0.0, False)
            for trial, edges in enumerate(training.edges)
        ]

    def cut_from(self, deeper_model: TreeModel) -> TreeModel:
        """Truncate a deeper but otherwise identical forest to the model ``fit`` would return.

        A level's splits do not depend on the levels below it, so those only need to be merged.
        """
        shape = self.trees, 1 << self.depth, -1
        positives = (
            np.rint(deeper_model.values * self.trees * deeper_model.covers)
            .reshape(shape)
            .sum(axis=2)
        )
        covers = deeper_model.covers.reshape(shape).sum(axis=2)
        upper_levels = (
            array[:, : shape[1]]
            for array in (
                deeper_model.features,
                deeper_model.thresholds,
                deeper_model.gains,
            )
        )
        return TreeModel(
            *upper_levels,
            positives / np.maximum(covers, 1) / self.trees,
            covers,
            0.0,
            False,
        )

    def _histograms(
        self, block: Block, tree_slice: slice, state: Broadcast, level: int
    ) -> Iterator[tuple]:
        """Yield this level's histograms for every trial and each tree in ``tree_slice``."""
        features, cuts, candidates = state.value
        counts_by_tree = {
            tree: _bootstrap_counts(block.seeds, tree)
            for tree in range(self.trees)[tree_slice]
        }
        for trial, rows, traverser in _iter_trial_rows(block, range(len(features))):
            members = block.members(trial)
            unit_counts = pack_sums(rows.labels, np.ones_like(rows.labels))
            for tree in counts_by_tree if len(rows.labels) else ():
                weights = counts_by_tree[tree][members]
                sample_idx = np.flatnonzero(weights > 0)
                counts = pick(unit_counts, sample_idx)
                counts *= pick(weights, sample_idx)
                row_nodes = traverser.reached(
                    features[trial, tree], cuts[trial, tree], level
                )
                sums = _build_node_histograms(
                    rows.bins,
                    self.bins,
                    candidates[tree],
                    row_nodes,
                    sample_idx,
                    counts,
                )
                yield (trial, tree), unpack_histogram(sums)


def _build_node_histograms(
    bins: np.ndarray,
    n_bins: int,
    candidates: np.ndarray,
    row_nodes: np.ndarray,
    sample_idx: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Sum the sampled rows' ``counts`` by candidate feature, node and bin.

    With few nodes and bins, candidates are aggregated in pairs using a joint histogram.
    """
    n_nodes, n_candidates = candidates.shape
    use_pairs = n_candidates % 2 == 0 and n_bins**2 <= MAX_BINS
    use_pairs = use_pairs and n_nodes * n_bins**2 * ROWS_PER_ENTRY <= len(sample_idx)
    group_size = 2 if use_pairs else 1
    width = n_bins**group_size
    groups = candidates.T.reshape(-1, group_size, n_nodes)
    sample_nodes = pick(row_nodes, sample_idx)
    if n_nodes <= MAX_MASKED_NODES:
        codes = _masked_bin_codes(bins, n_bins, groups, row_nodes, sample_idx)
    else:
        codes = _gather_bin_codes(
            bins, n_bins, groups, sample_nodes.astype(np.intp), sample_idx
        )
    offsets = sample_nodes.astype(np.min_scalar_type(width * n_nodes)) * width
    sums = np.zeros((len(groups), n_nodes, width), np.int64)
    flat_idx = np.empty_like(sample_idx)
    for group_sums, code in zip(sums, codes):
        flat_idx[:] = offsets + code
        np.add.at(group_sums.ravel(), flat_idx, counts)
    if use_pairs:
        joint = sums.reshape(len(groups), n_nodes, n_bins, n_bins)
        sums = np.stack(
            [np.einsum("gnab->gna", joint), np.einsum("gnab->gnb", joint)], axis=1
        )
    return sums.reshape(n_candidates, n_nodes, n_bins)


def _gather_bin_codes(
    bins: np.ndarray,
    n_bins: int,
    groups: np.ndarray,
    sample_nodes: np.ndarray,
    sample_idx: np.ndarray,
) -> Iterator[np.ndarray]:
    """Per group, encode each sampled row's bins for its node's candidates in base ``n_bins``."""
    flat_idx = np.empty_like(sample_idx)
    for group_offsets in groups.astype(np.intp, order="C") * bins.shape[1]:
        code = None
        for feature_offsets in group_offsets:
            pick(feature_offsets, sample_nodes, out=flat_idx)
            flat_idx += sample_idx
            code = (
                pick(bins, flat_idx)
                if code is None
                else code * n_bins + pick(bins, flat_idx)
            )
        yield code


def _masked_bin_codes(
    bins: np.ndarray,
    n_bins: int,
    groups: np.ndarray,
    row_nodes: np.ndarray,
    sample_idx: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the same codes as ``_gather_bin_codes`` by masking whole columns per node."""
    masks = [-(row_nodes == node).view(np.uint8) for node in range(groups.shape[2])]
    buffer = np.empty(len(row_nodes), np.uint8)
    for group in groups:
        code = None
        for features in group.tolist():
            code = np.zeros_like(buffer) if code is None else code * n_bins
            for feature, mask in zip(features, masks):
                code += np.bitwise_and(bins[feature], mask, out=buffer)
        yield pick(code, sample_idx)


def _bootstrap_counts(seeds: np.ndarray, tree: int) -> np.ndarray:
    """Return how many times each row appears in the tree's bootstrap sample."""
    draws = tree_draws(seeds, tree)
    counts = np.zeros(len(seeds), np.uint8)
    for threshold in BOOTSTRAP_POISSON_CDF[BOOTSTRAP_POISSON_CDF < draws.max()]:
        counts += (draws > threshold).view(np.uint8)
    return counts


class _UncachedTrees(NamedTuple):
    """Trees from round ``first`` onward that are not yet included in the cached margins."""

    first: int
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with log loss, Newton steps and an L2 ``leaf_penalty``.

    Rounds are pipelined: each pass computes one tree's last level and leaf values from the
    gradients after all preceding trees, and grows the next ``depth - 1`` trees by one upper level
    each from the same gradients. Upper splits therefore use slightly stale gradients, but a fit
    takes about one pass per round instead of one per round and level.
    """

    name: ClassVar[str] = "boosted"
    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    leaf_penalty: float = 100.0
    bins: int = 16
    seed: int = 42

    def fit(
        self, dataset: DataFrame, trials: Mapping[Trial, TrialCounts]
    ) -> list[TreeModel]:
        builder = TreeEnsembleBuilder.blank(len(trials), self.trees, self.depth)
        bases = [
            math.log(counts.positive_share / (1 - counts.positive_share))
            for counts in trials.values()
        ]
        arrays = (builder.features, builder.cuts, builder.values)

        def slice_trees(start: int, stop: int) -> _UncachedTrees:
            return _UncachedTrees(start, *(array[:, start:stop] for array in arrays))

        # The trials can be split into this many slices with equal row counts.
        n_balanced_slices = math.gcd(
            *Counter(counts.n_train for counts in trials.values()).values()
        )
        with TrainingBlocks(
            dataset, trials, self.bins, self.seed, n_balanced_slices
        ) as training:
            n_features, n_cached = training.edges.shape[1], 0
            shuffled_features = (
                np.random.default_rng(self.seed)
                .random((self.trees, n_features))
                .argsort()
            )
            candidates = shuffled_features[
                :, : max(1, round(self.feature_share * n_features))
            ]
            n_sums = (2 * len(trials) * candidates.shape[1] * self.bins) << self.depth
            fits_on_driver = (
                n_sums * training.blocks.getNumPartitions() <= MAX_COLLECTED_SUMS
            )
            find_splits = split_few_nodes if fits_on_driver else split_nodes
            penalty = self.leaf_penalty * GRADIENT_QUANTIZATION_LEVELS
            for step in range(self.trees + self.depth - 1):
                active_trees = range(
                    max(0, step + 1 - self.depth), min(step + 1, self.trees)
                )
                if active_trees.start - n_cached == REFRESH_ROUNDS:
                    finished, n_cached = (
                        slice_trees(n_cached, active_trees.start),
                        active_trees.start,
                    )
                    training.replace(partial(self._with_margins, finished=finished))
                build_histograms = partial(
                    self._histograms,
                    recent=slice_trees(n_cached, active_trees.stop),
                    work={
                        tree: (step - tree, candidates[tree]) for tree in active_trees
                    },
                    bases=bases,
                )
                best_splits = find_splits(
                    training.in_shares(build_histograms), penalty, min_weight=1
                )
                for (trial, tree), splits in best_splits.items():
                    self._grow(builder, trial, tree, candidates[tree], splits)
        return [
            builder.model(trial, edges, bases[trial], True)
            for trial, edges in enumerate(training.edges)
        ]

    def _grow(
        self,
        builder: TreeEnsembleBuilder,
        trial: int,
        tree: int,
        candidates: np.ndarray,
        splits: Splits,
    ) -> None:
        splits = Splits(
            *splits[:2], *(stat / GRADIENT_QUANTIZATION_LEVELS for stat in splits[2:])
        )
        builder.record(trial, tree, candidates[splits.candidates], splits)
        if splits.totals.size == 1 << self.depth:
            hessians = np.maximum(
                splits.weights + self.leaf_penalty, 1 / GRADIENT_QUANTIZATION_LEVELS
            )
            builder.values[trial, tree] = (
                self.learning_rate * (splits.totals / hessians).ravel()
            )
            builder.covers[trial, tree] = splits.weights.ravel()

    def _with_margins(
        self, blocks: Iterable[Block], finished: _UncachedTrees
    ) -> Iterator[Block]:
        n_trials, n_trees, _ = finished.values.shape
        for block in blocks:
            margins = [
                self._margins(block, trial, traverser, finished, n_trees)
                for trial, _, traverser in _iter_trial_rows(block, range(n_trials))
            ]
            yield block._replace(margins=margins)

    def _margins(
        self,
        block: Block,
        trial: int,
        traverser: _TreeTraverser,
        recent: _UncachedTrees,
        n_finished: int,
    ) -> np.ndarray:
        margins = (
            block.margins[trial].copy() if block.margins else np.zeros(traverser.n_rows)
        )
        for features, cuts, values in zip(
            *(array[trial, :n_finished] for array in recent[1:])
        ):
            margins += pick(values, traverser.reached(features, cuts, self.depth))
        return margins

    def _histograms(
        self,
        block: Block,
        trial_slice: slice,
        recent: _UncachedTrees,
        work: dict,
        bases: list[float],
    ) -> Iterator[tuple]:
        """Yield histograms for ``trial_slice``. ``work`` maps active trees to (level, candidates).

        Active trees share their gradients, so several are aggregated in one joint histogram indexed
        by their node combination. In each tree, node 0 holds the out-of-sample rows.
        """
        levels = {tree: level for tree, (level, _) in work.items()}
        in_sample = {
            tree: tree_draws(block.seeds, tree) < self.row_share for tree in work
        }
        for trial, rows, traverser in _iter_trial_rows(
            block, range(len(bases))[trial_slice]
        ):
            if not traverser.n_rows:
                continue
            members = block.members(trial)
            margins = self._margins(
                block, trial, traverser, recent, min(work) - recent.first
            )
            probs = 1 / (1 + np.exp(-bases[trial] - margins))
            gradients = np.rint(GRADIENT_QUANTIZATION_LEVELS * (rows.labels - probs))
            grad_hess = pack_sums(
                gradients, np.ceil(GRADIENT_QUANTIZATION_LEVELS * probs * (1 - probs))
            )
            for group in _group_trees(
                levels, len(grad_hess) // (ROWS_PER_ENTRY * self.bins)
            ):
                shape = (*group.values(), self.bins)
                offsets = np.zeros(len(grad_hess), np.min_scalar_type(math.prod(shape)))
                for tree, next_dim in zip(group, shape[1:]):
                    tree_idx = trial, tree - recent.first
                    nodes = traverser.reached(
                        recent.features[tree_idx], recent.cuts[tree_idx], levels[tree]
                    )
                    offsets += (nodes + 1) * in_sample[tree][members]
                    offsets *= next_dim
                joint = np.zeros((len(rows.bins), math.prod(shape)), np.int64)
                flat_idx = np.empty(len(grad_hess), np.intp)
                for feature in set().union(*(work[tree][1].tolist() for tree in group)):
                    flat_idx[:] = offsets + rows.bins[feature]
                    np.add.at(joint[feature], flat_idx, grad_hess)
                for tree, n_nodes in group.items():
                    joint = joint.reshape(len(joint), n_nodes, -1, self.bins)
                    sums = np.einsum("fnob->fnb", joint[:, 1:])
                    yield (trial, tree), unpack_histogram(sums[work[tree][1]])
                    joint = joint.sum(axis=1)


def _group_trees(
    levels: Mapping[int, int], max_combinations: int
) -> list[dict[int, int]]:
    """Bin-pack trees, first-fit decreasing. Each group maps a tree to its node count plus one."""
    groups = []
    for tree in sorted(levels, key=levels.get, reverse=True):
        n_nodes = (1 << levels[tree]) + 1
        eligible_groups = [
            group
            for group in groups
            if math.prod(group.values()) * n_nodes <= max_combinations
        ]
        if eligible_groups:
            eligible_groups[0][tree] = n_nodes
        else:
            groups.append({tree: n_nodes})
    return groups
