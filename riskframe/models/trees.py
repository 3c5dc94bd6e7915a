"""Fitted random forests and gradient-boosted trees, represented as a table of nodes.

The same representation covers imported forests and models trained here with MLlib. It also lets one
trained ensemble be scored as any pruned version of itself (see `PruningParams`), which makes tuning cheap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from riskframe.columns import PROBABILITY, require_columns
from riskframe.functions.numbers import snap_to_zero
from riskframe.functions.risk import sigmoid
from riskframe.models.bitmaps import ShallowEnsemble
from riskframe.models.inputs import feature_values
from riskframe.sources import storage
from riskframe.sources.small import TooLargeError, collect_at_most, create_small_df

# A node takes about 40 bytes in a broadcast. Larger ensembles are applied in several passes.
MAX_BROADCAST_NODES = 4_000_000
MAX_TREES = 100_000
MAX_FEATURES = 100_000

SCORES = "scores"

# The maximum depth that 64-bit heap indices can address. MLlib's own limit is much lower.
_DEEPEST = 63
# Contributions within this floating-point tolerance are treated as tied.
_TIE = 1e-12
# For smaller batches, the cost of building bitmaps outweighs the speedup.
_MIN_ROWS_FOR_BITMAPS = 1_000
# Fits run concurrently, but the driver holds the nodes of only one broadcast at a time.
_COLLECTING = threading.Lock()


class PruningParams(NamedTuple):
    """Limits that define a pruned version of a trained ensemble.

    Only the first `trees` trees are used. Nodes at `depth` and nodes with fewer than `min_split`
    training rows are treated as leaves.
    """

    trees: int = MAX_TREES
    depth: int = _DEEPEST
    min_split: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose leaf outputs are averaged into a probability or, if `boosted`, summed into log-odds.

    `nodes` has the columns `tree_id`, `node_no` (lowest at the root), `feature` (null for a leaf), `threshold`,
    `missing_left`, `left_no`, `right_no` and `output`, plus the training statistics `row_count` and `gain`.
    """

    features: Sequence[str]
    nodes: DataFrame
    boosted: bool = False

    @classmethod
    def from_heap_table(cls, heap_df: DataFrame) -> "TreeEnsemble":
        """Load a heap-indexed forest, where node n has children 2n and 2n + 1 and outputs `risk_share`."""
        common_cols = ["tree_id", "node_no", "feature", "threshold", "missing_left"]
        require_columns(heap_df, [*common_cols, "risk_share"], "The forest")
        left_child = when(col("feature").isNotNull(), 2 * col("node_no"))
        nodes_df = heap_df.select(
            *common_cols, col("risk_share").alias("output")
        ).withColumns(
            {
                "left_no": left_child,
                "right_no": left_child + 1,
                "row_count": lit(0),
                "gain": lit(0.0),
            }
        )
        feature_rows = collect_at_most(
            heap_df.select("feature").dropna().distinct(), MAX_FEATURES, "features"
        )
        return cls(sorted(row.feature for row in feature_rows), nodes_df)

    @classmethod
    def from_mllib(
        cls,
        spark: SparkSession,
        model: RandomForestClassificationModel | GBTClassificationModel,
        features: Sequence[str],
    ) -> "TreeEnsemble":
        """Convert an MLlib model fitted on zero-filled `features` by saving it and reading back its Parquet data."""
        model_path = storage.new_scratch_path(spark, "trees")
        model.save(model_path)
        mllib_df = spark.read.parquet(f"{model_path}/data").select(
            col("treeID").alias("tree_id"), "nodeData.*"
        )
        boosted = isinstance(model, GBTClassificationModel)
        stats = col("impurityStats")
        if boosted:
            # MLlib's boosting margin is half the log-odds, and the first tree has a weight of 1.
            tree_weight = when(col("tree_id") == 0, 1.0).otherwise(model.getStepSize())
            node_weight = stats[0]
            output = 2 * tree_weight * col("prediction")
        else:
            node_weight = stats[0] + stats[1]
            output = try_divide(stats[1], stats[0] + stats[1])
        threshold = get("split.leftCategoriesOrThreshold", 0)
        nodes_df = mllib_df.select(
            "tree_id",
            col("id").alias("node_no"),
            get(lit(list(features)), col("split.featureIndex")).alias("feature"),
            threshold.alias("threshold"),
            coalesce(threshold >= 0, lit(False)).alias("missing_left"),
            col("leftChild").alias("left_no"),
            col("rightChild").alias("right_no"),
            # A tree with an empty bootstrap sample predicts a neutral 0.5.
            coalesce(output, lit(0.5)).alias("output"),
            col("rawCount").alias("row_count"),
            (col("gain") * node_weight).alias("gain"),
        )
        return cls(features, nodes_df, boosted)

    @classmethod
    def constant(
        cls, spark: SparkSession, features: Sequence[str], probability: float
    ) -> "TreeEnsemble":
        """Build a single-leaf ensemble that always predicts `probability`, for degenerate training data."""
        schema = "tree_id int, node_no int, feature string, threshold double, missing_left boolean, risk_share double"
        leaf_df = create_small_df(
            spark, [(0, 1, None, None, False, probability)], schema
        )
        return replace(cls.from_heap_table(leaf_df), features=features)

    def without_splits_under(self, min_split: int) -> "TreeEnsemble":
        """Turn nodes with fewer than `min_split` training rows into leaves."""
        feature = when(col("row_count") >= min_split, col("feature"))
        return replace(self, nodes=self.nodes.withColumn("feature", feature))

    def cut_to_depth(self, depth: int) -> "TreeEnsemble":
        """Turn the nodes at `depth` into leaves and drop their descendants."""

        def prune_tree(tree_pdf: pd.DataFrame) -> pd.DataFrame:
            levels = [tree_pdf.nsmallest(1, "node_no")]
            for _ in range(depth):
                children = (
                    levels[-1]
                    .dropna(subset="feature")[["left_no", "right_no"]]
                    .to_numpy()
                    .ravel()
                )
                levels.append(tree_pdf[tree_pdf["node_no"].isin(children)])
            return pd.concat([*levels[:-1], levels[-1].assign(feature=None)])

        nullable_schema = ", ".join(map(" ".join, self.nodes.dtypes))
        return replace(
            self,
            nodes=storage.stage(
                self.nodes.groupBy("tree_id").applyInPandas(prune_tree, nullable_schema)
            ),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `risk_probability`. At each split, values at or below the threshold go to the left child."""
        scored_df = self.score_cuts(rows, self._values(rows), [PruningParams()])
        return scored_df.withColumn(PROBABILITY, col(SCORES)[0]).drop(SCORES)

    def score_cuts(
        self, rows: DataFrame, values: Column, param_grid: Sequence[PruningParams]
    ) -> DataFrame:
        """Score the feature array `values`, adding the array `SCORES` with one probability per `param_grid` entry."""

        def sum_leaf_outputs(
            broadcast_nodes: Broadcast, trees_processed: int
        ) -> Column:
            remaining_grid = [
                (params.trees - trees_processed, params.depth, params.min_split)
                for params in param_grid
            ]
            return _make_leaf_sum_udf(
                broadcast_nodes, len(self.features), remaining_grid
            )(values)

        summed_df, tree_count = self._summed(rows, sum_leaf_outputs)
        sums = [col(SCORES)[index] for index in range(len(param_grid))]
        means = (
            total / min(params.trees, tree_count)
            for params, total in zip(param_grid, sums)
        )
        return summed_df.withColumn(
            SCORES, array(*(map(sigmoid, sums) if self.boosted else means))
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add a forest's `base_probability`, `risk_probability`, and the `contributions` that sum to their difference.

        Each split on a row's decision path attributes the change in output to the split feature.
        There is one contribution for each of `features`. `main_reason` is the feature that increases
        risk the most, with ties broken by feature order, or null if no feature increases it.
        """
        if self.boosted:
            raise ValueError("Only the scores of a forest are sums of contributions")
        width = len(self.features)
        contributions = col("contributions")
        summed_df, tree_count = self._summed(
            rows,
            lambda broadcast_nodes, _: _make_contribution_sum_udf(
                broadcast_nodes, width
            )(self._values(rows)),
        )
        explained_df = summed_df.withColumns(
            {
                "base_probability": col(SCORES)[width] / tree_count,
                PROBABILITY: col(SCORES)[width + 1] / tree_count,
                "contributions": transform(
                    F.slice(SCORES, 1, width),
                    lambda total: snap_to_zero(total / tree_count),
                ),
            }
        )
        is_top = transform(contributions, lambda x: (x > 0) & (x >= col(SCORES) - _TIE))
        reason = get(
            lit(list(self.features)).cast("array<string>"),
            array_position(is_top, True).cast("int") - 1,
        )
        return (
            explained_df.withColumn(SCORES, array_max(contributions))
            .withColumn("main_reason", reason)
            .drop(SCORES)
        )

    def importances(self, top: int = 15) -> DataFrame:
        """Return the `top` features ranked by normalised impurity decrease.

        Forest trees are weighted equally. Boosting stages are weighted by their gain, which falls in later stages.
        """
        splits_df = self.nodes.where(col("feature").isNotNull())
        gains_df = splits_df.groupBy("tree_id", "feature").agg(
            F.sum("gain").alias("gain")
        )
        if not self.boosted:
            gains_df = gains_df.withColumn(
                "gain",
                try_divide("gain", F.sum("gain").over(Window.partitionBy("tree_id"))),
            )
        feature_gains = dict(
            collect_at_most(
                gains_df.groupBy("feature").sum("gain").dropna(),
                len(self.features),
                "features",
            )
        )
        feature_gains = feature_gains or dict.fromkeys(self.features, 1.0)
        total = sum(feature_gains.values())
        top_features = sorted(
            self.features,
            key=lambda name: (-feature_gains.get(name, 0.0) / total, name),
        )[:top]
        rows = [
            (rank, name, feature_gains.get(name, 0.0) / total)
            for rank, name in enumerate(top_features, start=1)
        ]
        return create_small_df(
            self.nodes.sparkSession,
            rows,
            "place int, feature_name string, importance double",
        )

    def _values(self, rows: DataFrame) -> Column:
        return array(*feature_values(rows, self.features)).cast("array<double>")

    def _summed(
        self, rows: DataFrame, sum_batch: Callable[[Broadcast, int], Column]
    ) -> tuple[DataFrame, int]:
        """Accumulate the `sum_batch` array of each tree batch in `SCORES`; return the result and the tree count.

        Each batch is checkpointed and its broadcast destroyed before the next, so only one is held at a time.
        """
        batches, trees_processed = self._passes(), 0
        for tree_ids in batches:
            with _COLLECTING:
                broadcast_nodes = rows.sparkSession.sparkContext.broadcast(
                    self.as_arrays(tree_ids)
                )
            sums = sum_batch(broadcast_nodes, trees_processed)
            rows = rows.withColumn(
                SCORES,
                zip_with(SCORES, sums, lambda a, b: a + b) if trees_processed else sums,
            )
            trees_processed += len(tree_ids)
            if len(batches) > 1:
                rows = storage.checkpoint(rows)
                broadcast_nodes.destroy()
        return rows, trees_processed

    def _passes(self) -> list[list[int]]:
        """Split the sorted tree ids into batches that each fit in one broadcast."""
        batches, remaining_capacity = [], 0
        for tree_id, node_count in sorted(
            collect_at_most(self.nodes.groupBy("tree_id").count(), MAX_TREES, "trees")
        ):
            if node_count > MAX_BROADCAST_NODES:
                raise TooLargeError(
                    f"Tree {tree_id} alone has over {MAX_BROADCAST_NODES:,} nodes; limit the depth"
                )
            if node_count > remaining_capacity:
                batches.append([])
                remaining_capacity = MAX_BROADCAST_NODES
            batches[-1].append(tree_id)
            remaining_capacity -= node_count
        if not batches:
            raise ValueError("The model has no trees")
        return batches

    def as_arrays(self, tree_ids: Sequence[int]) -> dict[str, np.ndarray]:
        """Collect a contiguous range of trees as flat arrays. Children are array indices; a leaf points to itself."""
        batch_df = self.nodes.where(col("tree_id").between(tree_ids[0], tree_ids[-1]))
        nodes = batch_df.drop("gain").fillna(-1, ["left_no", "right_no"]).toArrow()
        encoded_features = pc.index_in(
            nodes["feature"], pa.array(self.features, nodes["feature"].type)
        ).fill_null(-1)
        nodes = nodes.drop_columns("feature").append_column("feature", encoded_features)
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        node_tree_ids, node_ids, feature_indices = (
            nodes[name].to_numpy() for name in ("tree_id", "node_no", "feature")
        )
        roots = np.flatnonzero(np.append(True, node_tree_ids[1:] != node_tree_ids[:-1]))
        children = np.arange(len(nodes), dtype=np.int32).repeat(2).reshape(-1, 2)
        for start, end in pairwise([*roots, len(nodes)]):
            ids_in_tree = node_ids[start:end]
            is_split = feature_indices[start:end] >= 0
            child_ids = np.column_stack(
                [nodes[side][start:end].to_numpy() for side in ("right_no", "left_no")]
            )[is_split]
            child_offsets = np.searchsorted(ids_in_tree, child_ids)
            if (ids_in_tree[1:] == ids_in_tree[:-1]).any():
                raise ValueError("The model has two nodes with one number")
            if (ids_in_tree.take(child_offsets, mode="clip") != child_ids).any():
                raise ValueError("The model has a split that lacks a child node")
            children[start:end][is_split] = start + child_offsets
        return {
            "roots": roots,
            "children": children,
            "feature": np.maximum(feature_indices, 0),
            "threshold": nodes["threshold"].cast(pa.float64()).to_numpy(),
            **{
                name: nodes[name].to_numpy()
                for name in ("missing_left", "output", "row_count")
            },
        }


def _make_leaf_sum_udf(
    broadcast_nodes, width: int, param_grid: Sequence[tuple[int, int, int]]
):
    """Build an Arrow UDF that sums each row's leaf outputs for every (trees, depth, min_split) in `param_grid`.

    A single expression with thousands of branches would exceed Spark's codegen limits. The UDF is
    serialised with the code it needs from this package, so executors need only NumPy and Arrow.
    """
    bitmap_cache = {}

    @arrow_udf("array<double>")
    def leaf_sums(values: pa.Array) -> pa.Array:
        nodes = broadcast_nodes.value
        batch_size = len(values)
        children = nodes["children"]
        thresholds = nodes["threshold"]
        flat_values = values.flatten().to_numpy(zero_copy_only=False)
        has_missing = np.isnan(flat_values).any()
        flat_values = flat_values.reshape(batch_size, width).T.ravel()
        offsets = np.arange(batch_size + 1, dtype=np.int32) * len(param_grid)
        if width and batch_size >= _MIN_ROWS_FOR_BITMAPS:
            if not bitmap_cache:
                bitmap_cache["shallow"] = ShallowEnsemble.of(nodes, param_grid)
            if shallow := bitmap_cache["shallow"]:
                return pa.ListArray.from_arrays(
                    offsets,
                    shallow.leaf_sums(flat_values.reshape(width, batch_size)).T.ravel(),
                )

        def traverse(
            start_nodes: np.ndarray, rows: np.ndarray, levels: int, min_split: int = 0
        ) -> np.ndarray:
            end_nodes = start_nodes.copy()
            current = start_nodes
            active_indices = np.arange(len(rows))
            for level in range(1, levels + 1 if width else 0):
                x = flat_values.take(
                    nodes["feature"].take(current) * np.intp(batch_size) + rows
                )
                goes_left = x <= thresholds.take(current)
                if has_missing:
                    missing_indices = np.flatnonzero(np.isnan(x))
                    goes_left[missing_indices] = nodes["missing_left"].take(
                        current.take(missing_indices)
                    )
                parents = current
                current = children.take(2 * current + goes_left).astype(np.intp)
                if min_split:
                    current = np.where(
                        nodes["row_count"].take(parents) >= min_split, current, parents
                    )
                if level % 4 == 3 and level + 2 < levels:
                    end_nodes[active_indices], still_active = current, np.flatnonzero(
                        current != parents
                    )
                    current = current.take(still_active)
                    rows = rows.take(still_active)
                    active_indices = active_indices.take(still_active)
                    if not len(current):
                        break
            end_nodes[active_indices] = current
            return end_nodes

        def predict_tree(root: int, limits: set[tuple[int, int]]) -> Iterator[tuple]:
            """Yield outputs for all limits from one traversal, redoing only rows in nodes smaller than `min_split`."""
            current = np.full(batch_size, root)
            current_depth = 0
            for depth, min_split in sorted(limits):
                current = traverse(
                    current, np.arange(batch_size), depth - current_depth
                )
                current_depth = depth
                output = nodes["output"].take(current)
                if min_split and len(
                    small_node_rows := np.flatnonzero(
                        nodes["row_count"].take(current) < min_split
                    )
                ):
                    output[small_node_rows] = nodes["output"].take(
                        traverse(
                            np.full(len(small_node_rows), root),
                            small_node_rows,
                            depth,
                            min_split,
                        )
                    )
                yield (depth, min_split), output

        sums = np.zeros((len(param_grid), batch_size))
        for tree_index, root in enumerate(nodes["roots"]):
            outputs = dict(
                predict_tree(
                    root,
                    {params[1:] for params in param_grid if tree_index < params[0]},
                )
            )
            for total, (max_trees, *limits) in zip(sums, param_grid):
                if tree_index < max_trees:
                    total += outputs[tuple(limits)]
        return pa.ListArray.from_arrays(offsets, sums.T.ravel())

    return leaf_sums


def _make_contribution_sum_udf(broadcast_nodes: Broadcast, width: int):
    """Build an Arrow UDF that returns [*feature contributions, root output, leaf output], summed over the trees."""

    @arrow_udf("array<double>")
    def contribution_sums(values: pa.Array) -> pa.Array:
        nodes = broadcast_nodes.value
        batch_size = len(values)
        matrix = (
            values.flatten().to_numpy(zero_copy_only=False).reshape(batch_size, width)
        )
        sums = np.zeros((batch_size, width + 2))
        rows = np.arange(batch_size)
        for root in nodes["roots"]:
            current = np.full(batch_size, root)
            while (nodes["children"][current, 0] != current).any():
                feature_indices = nodes["feature"][current]
                x = matrix[rows, feature_indices]
                goes_left = np.where(
                    np.isnan(x),
                    nodes["missing_left"][current],
                    x <= nodes["threshold"][current],
                )
                next_nodes = nodes["children"][current, goes_left.astype(np.intp)]
                sums[rows, feature_indices] += (
                    nodes["output"][next_nodes] - nodes["output"][current]
                )
                current = next_nodes
            sums[:, width] += nodes["output"][root]
            sums[:, width + 1] += nodes["output"][current]
        return pa.ListArray.from_arrays(
            np.arange(batch_size + 1, dtype=np.int32) * (width + 2), sums.ravel()
        )

    return contribution_sums
