"""Random forests, trained level by level from histograms of binned rows.

MLlib caches a bootstrap count and a node id for every row and tree, many times the size of the data. Here
bootstrap counts are derived from a hash of the row key and node assignments are recomputed, so nothing
is cached per tree.

Large nodes are split using histograms shuffled by tree id. For a small node, the rows take fewer bytes
than the histograms of its subtree would, so the rows are shuffled instead and a single task grows the
subtree. Both strategies produce the same tree.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from riskframe.models.bitmaps import MAX_DEPTH
from riskframe.models.bundles import SplitBitmaps, BundledRows, ShallowRouter
from riskframe.models.histograms import (
    BINS,
    BinnedRows,
    Router,
    create_leaves,
    split_nodes,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_NODE_ROWS = 4_096
_ROWS_PER_GROUP = 65_536
_BYTES_PER_TASK = 64 * 2**20
# Bundled histograms are computed per node, which is only efficient for large blocks with many rows per node.
_BLOCKS_PER_BUNDLING = 6
_MIN_BUNDLED_ROWS_PER_NODE = 400


@dataclass(frozen=True)
class _TreeSampler:
    """Deterministic row and feature sampling for one tree."""

    seed: int
    tree_id: int

    @property
    def factor(self) -> np.uint64:
        """The multiplier applied to a row's hash to derive its bootstrap count."""
        return np.random.SeedSequence(
            [self.seed % 2**64, self.tree_id]
        ).generate_state(1, np.uint64)[0] | np.uint64(1)

    def features(self, node_ids: np.ndarray, width: int) -> np.ndarray:
        """Sample `ceil(sqrt(width))` candidate split features for each node."""
        hashes = node_ids.astype(np.uint64)[:, None] * self.factor + np.arange(
            width, dtype=np.uint64
        )
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : math.ceil(math.sqrt(width))]


def grow_trees(
    data: BinnedRows,
    tree_ids: Sequence[int],
    depth: int,
    weights: Sequence[float],
    seed: int,
) -> DataFrame:
    """Train the trees in `tree_ids` with the given class `weights` and return their node table."""
    top_trees = _split_large_nodes(data, tree_ids, depth, weights, seed)
    small_nodes = {
        tree_id: (tree, nodes)
        for tree_id, tree in top_trees.items()
        if len(nodes := _get_splittable_nodes(tree, depth, False))
    }
    small_nodes_bc = data.blocks.context.broadcast(small_nodes)
    for tree_id, (tree, nodes) in small_nodes.items():
        top_trees[tree_id] = _drop_nodes(tree, nodes)
    subtrees = _grow_small_nodes(data, small_nodes_bc, depth, weights, seed)
    positive_weight = weights[1] * col("total")
    # A tree with an empty bootstrap sample predicts 0.5.
    probability = coalesce(
        try_divide(
            positive_weight,
            positive_weight + weights[0] * (col("row_count") - col("total")),
        ),
        lit(0.5),
    )
    nodes_df = data.node_table(
        subtrees.union(data.blocks.context.parallelize(list(top_trees.items()), 1)),
        probability,
    )
    small_nodes_bc.unpersist()
    _release_shuffle_files(subtrees)
    return nodes_df


def _release_shuffle_files(rdd: RDD) -> None:
    """Delete the shuffle files of a computed RDD without waiting for JVM garbage collection."""
    rdd.cleanShuffleDependencies(blocking=True)


def _split_large_nodes(
    data: BinnedRows,
    tree_ids: Sequence[int],
    depth: int,
    weights: Sequence[float],
    seed: int,
) -> dict[int, np.ndarray]:
    """Grow each tree until only small nodes remain to be split, using one pass over the data per level."""
    trees = {tree_id: create_leaves([1]) for tree_id in tree_ids}
    growing = {tree_id: (tree, tree) for tree_id, tree in trees.items()}
    while growing:
        growing_bc = data.blocks.context.broadcast(growing)
        growing = {}
        for tree_id, (nodes, children) in _split_level(data, growing_bc, weights, seed):
            tree = np.concatenate([_drop_nodes(trees[tree_id], nodes), nodes, children])
            trees[tree_id] = tree[tree["node_no"].argsort()]
            if len(large_nodes := _get_splittable_nodes(children, depth, True)):
                growing[tree_id] = trees[tree_id], large_nodes
        growing_bc.destroy()
    return trees


def _split_level(
    data: BinnedRows, growing: Broadcast, weights: Sequence[float], seed: int
) -> list[tuple]:
    """Split one level in a single pass. `growing` maps tree ids to (partial tree, nodes to split)."""
    width = len(data.features)

    def compute_histograms(
        partition: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if blocks := list(partition):
            yield from _compute_tree_histograms(blocks, growing.value, width, seed)

    def find_splits(tree_histograms: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        tree_id, histograms = tree_histograms
        node_ids = growing.value[tree_id][1]["node_no"]
        return tree_id, split_nodes(
            node_ids,
            _TreeSampler(seed, tree_id).features(node_ids, width),
            histograms,
            weights,
        )

    num_partitions = min(
        data.blocks.getNumPartitions(),
        data.blocks.context.defaultParallelism,
        len(growing.value),
    )
    histograms_rdd = data.blocks.mapPartitions(compute_histograms).reduceByKey(
        lambda a, b: np.add(a, b, dtype=np.int64), num_partitions
    )
    splits = histograms_rdd.map(find_splits).collect()
    _release_shuffle_files(histograms_rdd)
    return splits


def _compute_tree_histograms(
    blocks: Sequence[tuple], growing: dict, width: int, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the histograms of one partition's `blocks` for each tree in `growing`."""
    sample_rows, row_count, bundled = (
        _make_bootstrap_sampler(),
        sum(len(labels) for _, labels, _ in blocks),
        [],
    )
    for tree_id, (tree, nodes) in growing.items():
        sampler = _TreeSampler(seed, tree_id)
        node_ids = nodes["node_no"]
        factor, features = sampler.factor, sampler.features(node_ids, width)
        if _are_shallow(nodes) and row_count >= _MIN_BUNDLED_ROWS_PER_NODE * len(
            nodes
        ) * _count_block_groups(blocks):
            bundled, router = bundled or list(_bundle_blocks(blocks)), ShallowRouter(
                tree, node_ids
            )
            block_histograms = (
                rows.tally(*sample_rows(bitmaps, hashes * factor, router), features)
                for rows, bitmaps, hashes in bundled
            )
        else:
            router = Router(tree, node_ids)
            samples = (
                (bins, labels, *sample_rows(bins, hashes * factor, router))
                for bins, labels, hashes in blocks
            )
            block_histograms = (_tally(*sample, features) for sample in samples)
        yield tree_id, sum(block_histograms).astype(np.uint32)


def _count_block_groups(blocks: Sequence[tuple]) -> int:
    return math.ceil(len(blocks) / _BLOCKS_PER_BUNDLING)


def _bundle_blocks(
    blocks: Sequence[tuple],
) -> Iterator[tuple[BundledRows, SplitBitmaps, np.ndarray]]:
    num_groups = _count_block_groups(blocks)
    for offset in range(num_groups):
        bins, labels, hashes = map(np.hstack, zip(*blocks[offset::num_groups]))
        yield BundledRows(bins, labels), SplitBitmaps(bins), hashes


def _are_shallow(nodes: np.ndarray) -> bool:
    return nodes["node_no"][-1] < 2 ** (MAX_DEPTH + 1)


def _grow_small_nodes(
    data: BinnedRows,
    small_nodes_bc: Broadcast,
    depth: int,
    weights: Sequence[float],
    seed: int,
) -> RDD:
    """Return an RDD of (tree id, subtree nodes). `small_nodes_bc` maps tree ids to (partial tree, small nodes)."""
    width = len(data.features)

    def key_by_node_group(partition: Iterable[tuple]) -> Iterator[tuple]:
        blocks = list(partition)
        sample_rows = _make_bootstrap_sampler()
        all_shallow = all(
            _are_shallow(nodes) for _, nodes in small_nodes_bc.value.values()
        )
        router_inputs = [
            SplitBitmaps(bins) if all_shallow else bins for bins, _, _ in blocks
        ]
        for tree_id, (tree, nodes) in small_nodes_bc.value.items():
            factor = _TreeSampler(seed, tree_id).factor
            router = (ShallowRouter if all_shallow else Router)(tree, nodes["node_no"])
            group_ids = nodes["row_count"].cumsum() // _ROWS_PER_GROUP
            for (bins, labels, hashes), block in zip(blocks, router_inputs):
                rows, node_indices, sample_counts = sample_rows(
                    block, hashes * factor, router
                )
                node_indices = node_indices.astype(np.min_scalar_type(len(nodes)))
                order = node_indices.argsort(kind="stable")
                for segment in filter(
                    len,
                    np.split(
                        order,
                        1 + np.flatnonzero(np.diff(group_ids[node_indices[order]])),
                    ),
                ):
                    chunk = (
                        bins.take(rows[segment], axis=1),
                        labels[rows[segment]],
                        node_indices[segment],
                        sample_counts[segment],
                    )
                    yield (tree_id, int(group_ids[node_indices[segment[0]]])), chunk

    def grow_node_group(group: tuple) -> tuple[int, np.ndarray]:
        (tree_id, _), chunks = group
        bins, labels, node_indices, sample_counts = map(np.hstack, zip(*chunks))
        unique_indices, node_indices = np.unique(node_indices, return_inverse=True)
        nodes = small_nodes_bc.value[tree_id][1][unique_indices]
        return tree_id, _grow_subtrees(
            nodes,
            bins,
            labels,
            node_indices,
            sample_counts,
            depth,
            weights,
            _TreeSampler(seed, tree_id),
        )

    sampled_row_count = sum(
        int(nodes["row_count"].sum()) for _, nodes in small_nodes_bc.value.values()
    )
    parallelism = min(
        data.blocks.context.defaultParallelism,
        sampled_row_count // (4 * _ROWS_PER_GROUP),
    )
    num_partitions = max(
        1, parallelism, sampled_row_count * (width + 4) // _BYTES_PER_TASK
    )
    return (
        data.blocks.mapPartitions(key_by_node_group)
        .groupByKey(num_partitions)
        .map(grow_node_group)
    )


def _grow_subtrees(
    nodes,
    bins,
    labels,
    places,
    times,
    depth: int,
    weights: Sequence[float],
    sampler: _TreeSampler,
) -> np.ndarray:
    """Grow the subtrees rooted at `nodes`, given each row's node index (`places`) and bootstrap count (`times`)."""
    bins = np.ascontiguousarray(bins)
    rows = np.arange(len(labels))
    finished_nodes = []
    while len(nodes):
        features = sampler.features(nodes["node_no"], len(bins))
        histograms = _tally(bins, labels, rows, places, times, features)
        nodes, children = split_nodes(nodes["node_no"], features, histograms, weights)
        is_split = nodes["feature"] >= 0
        is_splittable = _can_split(children, depth)
        finished_nodes += [nodes, children[~is_splittable]]
        child_indices = np.full((len(nodes), 2), -1)
        child_indices[is_split] = np.where(
            is_splittable, is_splittable.cumsum() - 1, -1
        ).reshape(-1, 2)
        feature_bins = bins.take(
            (nodes["feature"].astype(np.intp) * len(labels)).take(places) + rows
        )
        places = child_indices.take(
            2 * places + (feature_bins > nodes["bin"].take(places))
        )
        active = np.flatnonzero(places >= 0)
        nodes = children[is_splittable]
        rows = rows.take(active)
        places = places.take(active)
        times = times.take(active)
    return np.concatenate(finished_nodes)


def _make_bootstrap_sampler() -> Callable:
    """Build a function that returns the sampled rows a router selects, their node indices and Poisson(1) counts."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(16)]
    )
    count_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    min_sampled_hash = np.uint64(int(np.count_nonzero(count_lookup == 0)) << 48)

    def sample_rows(
        block: np.ndarray | SplitBitmaps,
        hashes: np.ndarray,
        router: Router | ShallowRouter,
    ) -> tuple[np.ndarray, ...]:
        rows, node_indices = router(block, hashes >= min_sampled_hash)
        return (
            rows,
            node_indices,
            count_lookup.take((hashes.take(rows) >> 48).view(np.int64)),
        )

    return sample_rows


def _tally(bins, labels, rows, places, times, features: np.ndarray) -> np.ndarray:
    """Build histograms of all sampled rows and of class 1 rows, by node, candidate feature and bin."""
    shape, times = (2, len(features), BINS), times.astype(float)
    histogram_offsets = (labels.take(rows) * np.intp(len(features)) + places) * BINS
    feature_bins = (
        bins.take(feature_offsets.take(places) + rows)
        for feature_offsets in features.T * bins.shape[1]
    )
    histograms = np.stack(
        [
            np.bincount(histogram_offsets + x, times, math.prod(shape)).reshape(shape)
            for x in feature_bins
        ],
        axis=2,
    )
    histograms[0] += histograms[1]
    return histograms


def _can_split(nodes: np.ndarray, depth: int) -> np.ndarray:
    is_impure = (nodes["total"] > 0) & (nodes["total"] < nodes["row_count"])
    return (nodes["feature"] < 0) & is_impure & (nodes["node_no"] < 2**depth)


def _get_splittable_nodes(nodes: np.ndarray, depth: int, large: bool) -> np.ndarray:
    return nodes[
        _can_split(nodes, depth) & ((nodes["row_count"] > SMALL_NODE_ROWS) == large)
    ]


def _drop_nodes(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return tree[~np.isin(tree["node_no"], nodes["node_no"])]
