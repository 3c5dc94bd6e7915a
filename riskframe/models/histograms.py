"""Feature binning (one byte per value), split finding and row routing shared by forests and boosting.

Rows stay in their partitions. For each tree level, tasks build histograms by node, feature and bin,
and Spark aggregates them. All sums are exact, so a fit is independent of both partitioning and task
completion order.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get, lit, pmod, posexplode, when, xxhash64

from riskframe.execution import get_histogram_partition_count
from riskframe.sources import storage

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, use 32 bins with edges fitted on a sample of about 10,000 rows. Every row is still binned and counted.
BINS = 32
_EDGE_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 60_000
# Within this many levels of the root, comparing whole columns is cheaper than a per-row node lookup.
_TOP_LEVELS = 4
DESERIALIZED_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# A tree is an array of nodes sorted by `node_no`. Node n routes rows with a bin <= `bin` to node 2n, others to 2n + 1.
# Leaves have feature -1. `total` is the sum of the targets of the node's rows.
NODE_DTYPE = np.dtype(
    [
        ("node_no", "i8"),
        ("feature", "i4"),
        ("bin", "u1"),
        ("row_count", "i8"),
        ("total", "f8"),
        ("gain", "f8"),
    ]
)


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data in cached `blocks`, each with a feature-by-row bin matrix, labels and 64-bit row hashes."""

    spark: SparkSession
    blocks: RDD
    features: Sequence[str]
    edges: np.ndarray
    row_count: int

    def node_table(self, trees: RDD, output: Column) -> DataFrame:
        """Convert (tree id, node subset) pairs to a `TreeEnsemble` node table and stage it."""
        edges = self.edges

        def deserialize_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in (record for batch in batches for record in batch.to_pylist()):
                nodes = np.frombuffer(record["nodes"], NODE_DTYPE)
                columns = {
                    name: nodes[name].copy()
                    for name in NODE_DTYPE.names
                    if name != "bin"
                }
                threshold = edges[nodes["feature"], nodes["bin"]]
                tree_id = np.full(len(nodes), record["tree_id"], np.int32)
                yield pa.record_batch(
                    columns | {"threshold": threshold, "tree_id": tree_id}
                )

        schema = "node_no long, feature int, row_count long, total double, gain double, threshold double, tree_id int"
        serialized_df = self.spark.createDataFrame(
            trees.mapValues(np.ndarray.tobytes), "tree_id int, nodes binary"
        )
        is_split = col("feature") >= 0
        nodes_df = serialized_df.mapInArrow(deserialize_nodes, schema).select(
            "tree_id",
            "node_no",
            get(lit(list(self.features)), col("feature")).alias("feature"),
            when(is_split, col("threshold")).alias("threshold"),
            (is_split & (col("threshold") >= 0)).alias("missing_left"),
            when(is_split, 2 * col("node_no")).otherwise(-1).alias("left_no"),
            when(is_split, 2 * col("node_no") + 1).otherwise(-1).alias("right_no"),
            output.alias("output"),
            "row_count",
            "gain",
        )
        return storage.stage(nodes_df)


@contextmanager
def binned(
    rows: DataFrame, features: Sequence[str], row_count: int, seed: int
) -> Iterator[BinnedRows]:
    """Bin `rows` (columns `key`, `values`, `label` and `weight`) and cache the result until the context exits."""
    if not features:
        raise ValueError("Trees need at least one feature")
    spark, width = rows.sparkSession, len(features)
    edges = _fit_bin_edges(rows, width, row_count, seed)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["values"].flatten().to_numpy().reshape(len(batch), width).T
            bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
            arrays = {
                "bins": bins,
                "labels": batch["label"].to_numpy(),
                "bits": batch["bits"].to_numpy(),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def to_blocks(records: Iterable[Row]) -> Iterator[tuple]:
        buffer = []
        for record in records:
            bins, labels, hashes = map(
                np.frombuffer, record, (np.uint8, np.uint8, np.uint64)
            )
            buffer.append((bins.reshape(width, -1), labels, hashes))
            if sum(len(labels) for _, labels, _ in buffer) >= _BLOCK_ROWS:
                yield tuple(map(np.hstack, zip(*buffer)))
                buffer = []
        if buffer:
            yield tuple(map(np.hstack, zip(*buffer)))

    row_hash = xxhash64(lit("draws"), lit(seed), "key").alias("bits")
    input_df = rows.select("values", col("label").cast("tinyint"), row_hash)
    binned_df = input_df.mapInArrow(to_bins, "bins binary, labels binary, bits binary")
    # Checkpoint to truncate the lineage, which would otherwise be serialized on every pass.
    checkpointed_df = storage.checkpoint(
        binned_df.repartition(get_histogram_partition_count(spark, row_count))
    )
    blocks = checkpointed_df.rdd.mapPartitions(to_blocks).persist(DESERIALIZED_STORAGE)
    try:
        yield BinnedRows(spark, blocks, features, edges, row_count)
    finally:
        blocks.unpersist()


def _fit_bin_edges(
    rows: DataFrame, width: int, row_count: int, seed: int
) -> np.ndarray:
    """Compute each feature's upper bin edges at approximate weighted quantiles, midway between adjacent values."""

    def compute_edges(feature_pdf: pd.DataFrame) -> pd.DataFrame:
        weights = feature_pdf.groupby("value")["weight"].sum()
        values = weights.index.to_numpy()
        cum_weights = weights.cumsum().to_numpy()
        edges = []
        for edge, cum_weight in zip(
            values[:-1] / 2 + values[1:] / 2, (cum_weights[:-1] + cum_weights[1:]) / 2
        ):
            if (
                len(values) <= BINS
                or cum_weight > (len(edges) + 1) * cum_weights[-1] / BINS
            ):
                edges.append(edge)
        return pd.DataFrame(
            {
                "feature": feature_pdf["feature"].iloc[0],
                "edges": [edges + [np.inf] * (BINS - len(edges))],
            }
        )

    sample_df = rows.where(
        pmod(xxhash64(lit("edges"), lit(seed), "key"), lit(row_count))
        < _EDGE_SAMPLE_ROWS
    )
    by_feature = sample_df.select(
        posexplode("values").alias("feature", "value"), "weight"
    ).groupBy("feature")
    edges = np.full((width, BINS), np.inf)
    for row in by_feature.applyInPandas(
        compute_edges, "feature int, edges array<double>"
    ).collect():
        edges[row.feature] = row.edges
    return edges


def create_leaves(node_ids: Sequence[int]) -> np.ndarray:
    """Create leaf nodes with the given ids. The root has id 1."""
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["node_no"], nodes["feature"] = node_ids, -1
    return nodes


def split_nodes(
    node_ids: np.ndarray,
    features: np.ndarray,
    histograms: np.ndarray,
    weights: Sequence[float] = (1.0, 1.0),
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node to maximize the reduction in squared error, and return the nodes and their children.

    `histograms` holds row counts followed by target sums, indexed by node, candidate feature and bin. For
    binary targets with the given class `weights`, the squared error is half the Gini impurity.
    """
    left = histograms.cumsum(axis=3, dtype=float).reshape(2, len(node_ids), -1)
    child_stats = left, left[:, :, -1:] - left
    left_weight, right_weight = (
        weights[0] * count + (weights[1] - weights[0]) * total
        for count, total in child_stats
    )
    gains = (child_stats[0][1] * right_weight - child_stats[1][1] * left_weight) ** 2
    gains /= np.maximum(left_weight * right_weight, np.finfo(float).tiny)
    best = gains.argmax(axis=1)
    to_split = np.flatnonzero(gains[np.arange(len(node_ids)), best] > 0)
    best = best[to_split]

    nodes = create_leaves(node_ids)
    children = create_leaves((2 * node_ids[to_split, None] + [0, 1]).ravel())
    nodes["row_count"], nodes["total"] = left[:, :, -1]
    nodes["feature"][to_split], nodes["bin"][to_split] = (
        features[to_split, best // BINS],
        best % BINS,
    )
    nodes["gain"][to_split] = (
        weights[1] ** 2 * gains[to_split, best] / left_weight[to_split, -1]
    )
    children["row_count"], children["total"] = np.dstack(
        [stats[:, to_split, best] for stats in child_stats]
    ).reshape(2, -1)
    return nodes, children


class Router:
    """Routes rows through a tree to the target leaves in `leaf_ids`, which must be in ascending order."""

    def __init__(self, tree: np.ndarray, leaf_ids: np.ndarray):
        node_ids = tree["node_no"].copy()
        is_split = tree["feature"] >= 0
        self.size = len(leaf_ids)
        self.depth = int(leaf_ids[-1]).bit_length() - 1
        self.top = np.flatnonzero(is_split & (node_ids < 2**_TOP_LEVELS)).tolist()
        self.feature = np.maximum(tree["feature"], 0).astype(np.intp)
        self.bin = np.where(is_split, tree["bin"], BINS)
        self.left = np.where(
            is_split, np.searchsorted(node_ids, 2 * node_ids), np.arange(len(tree))
        )
        self.on_the_way = np.isin(
            node_ids, leaf_ids[:, None] >> np.arange(self.depth + 1)
        )
        self.place = np.searchsorted(leaf_ids, node_ids)

    def __call__(
        self, bins: np.ndarray, row_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in `row_mask` that reach a target leaf, and each row's index into `leaf_ids`."""
        row_count = bins.shape[1]
        node_indices = np.zeros(row_count, np.uint8)
        for node in self.top:
            goes_right = (bins[self.feature[node]] > self.bin[node]).view(np.uint8)
            node_indices += (node_indices == node).view(np.uint8) * (
                goes_right + np.uint8(self.left[node] - node)
            )
        rows = np.flatnonzero(self.on_the_way.take(node_indices) & row_mask)
        node_indices = node_indices.take(rows).astype(np.intp)
        feature_offsets = self.feature * row_count
        for remaining_levels in reversed(range(self.depth - _TOP_LEVELS)):
            node_indices = self.left.take(node_indices) + (
                bins.take(feature_offsets.take(node_indices) + rows)
                > self.bin.take(node_indices)
            )
            if remaining_levels % 3 == 0:
                active = np.flatnonzero(self.on_the_way.take(node_indices))
                rows = rows.take(active)
                node_indices = node_indices.take(active)
        return rows, self.place.take(node_indices)
