"""Train gradient-boosted trees for several hyperparameter settings in shared passes over the data.

Boosting needs one pass per level of each tree, so a search that fits its settings sequentially is dominated
by task launch overhead. Here each pass advances all settings by one level. The trees match MLlib's:
the first is fitted to labels of -1 and 1, and each later one to the gradient of the log loss.
"""

import sys
from collections.abc import Generator, Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskframe.models.histograms import (
    BINS,
    DESERIALIZED_STORAGE,
    BinnedRows,
    Router,
    create_leaves,
    split_nodes,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row's margins are cached, and tasks add the outputs of trees completed since the last cache update.
_PASSES_PER_UPDATE = 12
_UPDATES_PER_CHECKPOINT = 10
_MAX_TALLIES_TO_DRIVER = 64


class _BoostingState:
    """One setting's completed trees. `question` routes rows to the current tree's nodes that need histograms next."""

    def __init__(self, stages: int, learning_rate: float, depth: int, width: int):
        self.rate = learning_rate
        self.trees = []
        self.cached_trees = 0
        self._steps = self._grow(stages, depth, width)
        self.question = next(self._steps)

    def answer(self, histograms: np.ndarray) -> None:
        self.question = self._steps.send(histograms)

    def new_trees(self) -> list[tuple[Router, np.ndarray]]:
        """Return the router and leaf values of each tree not yet included in the cached margins."""
        pending = []
        for stage, tree in enumerate(
            self.trees[self.cached_trees :], self.cached_trees
        ):
            leaves = tree[tree["feature"] < 0]
            means = leaves["total"] / leaves["row_count"]
            pending.append(
                (Router(tree, leaves["node_no"]), means * (self.rate if stage else 1.0))
            )
        return pending

    def _grow(
        self, stages: int, depth: int, width: int
    ) -> Generator[Router | None, np.ndarray, None]:
        for _ in range(stages):
            completed, level = [], create_leaves([1])
            histograms = yield Router(level, level["node_no"])
            for remaining in reversed(range(depth)):
                nodes, level = split_nodes(
                    level["node_no"],
                    np.tile(np.arange(width), (len(level), 1)),
                    histograms,
                )
                completed.append(nodes)
                if not remaining or not len(level):
                    break
                # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
                parent_hists = histograms[:, nodes["feature"] >= 0]
                smaller = np.arange(0, len(level), 2) + level["row_count"].reshape(
                    -1, 2
                ).argmin(axis=1)
                child_hists = yield Router(
                    np.concatenate([*completed, level]), level["node_no"][smaller]
                )
                histograms = np.empty((2, len(level), width, BINS))
                histograms[:, smaller], histograms[:, smaller ^ 1] = (
                    child_hists,
                    parent_hists - child_hists,
                )
            self.trees.append(np.concatenate([*completed, level]))
        yield None


def fit_boosted_trees(
    data: BinnedRows, settings: Sequence[tuple[int, float, int]]
) -> list[DataFrame]:
    """Fit each (stages, learning rate, depth) in `settings` and return its node table. Outputs sum to the log-odds."""
    if not all(
        stages >= 1 and 0 < learning_rate <= 1 and depth >= 1
        for stages, learning_rate, depth in settings
    ):
        raise ValueError(
            "Boosting needs at least one stage and level, and a learning rate above 0 and up to 1"
        )
    runs = [_BoostingState(*setting, len(data.features)) for setting in settings]
    num_runs = len(settings)
    # Gradients are at most 4. Quantizing them to multiples of this unit makes their sums exact.
    unit = 2.0 ** (data.row_count.bit_length() - 50)
    blocks = data.blocks.map(lambda block: (*block[:2], dict.fromkeys(range(num_runs))))
    passes = 0
    try:
        while active := {
            run_id: run for run_id, run in enumerate(runs) if run.question
        }:
            passes += 1
            if passes % _PASSES_PER_UPDATE == 0:
                blocks = _update_cached_margins(
                    blocks,
                    active,
                    passes % (_PASSES_PER_UPDATE * _UPDATES_PER_CHECKPOINT) == 0,
                )
            for run, histograms in zip(
                active.values(), _tallies(blocks, active, unit), strict=True
            ):
                run.answer(histograms)
    finally:
        blocks.unpersist()

    def build_node_table(run: _BoostingState) -> DataFrame:
        tree_weight = when(col("tree_id") == 0, 1.0).otherwise(run.rate)
        trees = data.blocks.context.parallelize(list(enumerate(run.trees)), 1)
        return data.node_table(
            trees, 2 * tree_weight * (col("total") / col("row_count"))
        )

    return list(map(build_node_table, runs))


def _update_cached_margins(
    blocks: RDD, runs: dict[int, _BoostingState], checkpoint: bool
) -> RDD:
    """Return `blocks` re-cached with margins that include all completed trees."""
    new_trees = {run_id: run.new_trees() for run_id, run in runs.items()}

    def update_block(block: tuple) -> tuple:
        bins, labels, margins = block
        return (
            bins,
            labels,
            {
                run_id: _add_tree_outputs(margins[run_id], bins, trees)
                for run_id, trees in new_trees.items()
            },
        )

    updated = blocks.map(update_block).persist(DESERIALIZED_STORAGE)
    if checkpoint:
        updated.checkpoint()
    updated.count()
    blocks.unpersist()
    for run in runs.values():
        run.cached_trees = len(run.trees)
    return updated


def _add_tree_outputs(
    margin: np.ndarray | None, bins: np.ndarray, trees: Sequence[tuple]
) -> np.ndarray | None:
    """Add the outputs of `trees` to each row's `margin` (half its log-odds), which is None before the first tree."""
    for router, leaf_values in trees:
        margin = leaf_values.take(router(bins)[1]) + (0 if margin is None else margin)
    return margin


def _tallies(
    blocks: RDD, runs: dict[int, _BoostingState], unit: float
) -> list[np.ndarray]:
    """Compute every run's histograms in one pass: row counts and target sums by requested node, feature and bin."""
    requests = [(run_id, run.new_trees(), run.question) for run_id, run in runs.items()]

    def build_histograms(
        bins: np.ndarray,
        labels: np.ndarray,
        margin: np.ndarray | None,
        trees: list,
        router: Router,
    ):
        node_offsets = np.intp(0)
        if router.depth:
            rows, node_indices = router(bins)
            bins = bins.take(rows, axis=1)
            labels = labels.take(rows)
            node_offsets = node_indices * BINS
            margin = None if margin is None else margin.take(rows)
        targets = 2.0 * labels - 1
        margin = _add_tree_outputs(margin, bins, trees)
        if margin is not None:
            targets = (
                np.rint(
                    4
                    / unit
                    * targets
                    / (1 + np.exp(np.minimum(2 * targets * margin, 700)))
                )
                * unit
            )
        histograms = np.empty((2, len(bins), router.size * BINS))
        for counts, totals, column in zip(*histograms, bins):
            indices = node_offsets + column
            counts[:], totals[:] = np.bincount(indices, None, len(counts)), np.bincount(
                indices, targets, len(totals)
            )
        return histograms.reshape(2, len(bins), router.size, BINS).swapaxes(1, 2)

    def build_partition_histograms(
        partition: Iterable[tuple],
    ) -> Iterator[list[np.ndarray]]:
        for bins, labels, margins in partition:
            yield [
                build_histograms(bins, labels, margins[run_id], *request)
                for run_id, *request in requests
            ]

    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_TALLIES_TO_DRIVER else 2
    return blocks.mapPartitions(build_partition_histograms).treeReduce(
        lambda a, b: list(map(np.add, a, b)), reduce_depth
    )
