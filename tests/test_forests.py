"""Tests for histogram-based random forest training."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskframe.models import forests, learners, trees
from riskframe.models.learners import Forest
from riskframe.operators.evaluation import Ranking
from riskframe.operators.sampling import split_rows
from tests.comparing import assert_rows_equal

FEATURES = ["a", "b", "c", "flag", "same"]


def make_noisy_split(spark, row_count, partitions=3, **split_options):
    """Build a synthetic train/test split whose label depends on three features plus noise."""
    random_exprs = [
        f"pmod(hash(id, '{name}'), 1000) / 500 - 1 AS {name}"
        for name in ("a", "b", "c", "chance")
    ]
    df = spark.range(0, row_count, 1, partitions).selectExpr(
        "id AS row_no", *random_exprs, "id % 2 AS flag", "7 AS same"
    )
    label_expr = "int(a + b * flag + chance > 0.5) AS is_high_risk"
    return split_rows(df.selectExpr("row_no", *FEATURES, label_expr), **split_options)


def test_forest_cache_is_bounded_per_row_with_no_per_tree_overhead(spark, monkeypatch):
    def get_cached_bytes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark._jsc.sc().getRDDStorageInfo()
        }

    def split_and_record_cache_size(*args, split_level=forests._split_level):
        result = split_level(*args)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes().items()
                if rdd_id not in already_cached
            )
        )
        return result

    cache_sizes = []
    already_cached = get_cached_bytes()
    monkeypatch.setattr(forests, "_split_level", split_and_record_cache_size)
    learners.fit(Forest(50, 3), make_noisy_split(spark, 20_000, test_share=0), FEATURES)
    assert 0 < max(cache_sizes) < 60 * 20_000


def test_every_split_maximises_gain_for_sampled_rows_and_features(spark, monkeypatch):
    monkeypatch.setattr(forests, "SMALL_NODE_ROWS", 100)
    with learners.training_set(
        make_noisy_split(spark, 4_000, test_share=0), FEATURES
    ) as data, data.binned(True) as binned:
        class_weights = data.class_weights(True)
        nodes = {
            node.node_no: node
            for node in forests.grow_trees(
                binned, [3], 8, class_weights, seed=42
            ).collect()
        }
        bins, labels, random_bits = map(np.hstack, zip(*binned.blocks.collect()))
    sampler = forests._TreeSampler(42, 3)
    root = forests.create_leaves([1])
    sample_indices, _, sample_counts = forests._make_bootstrap_sampler()(
        bins, random_bits * sampler.factor, forests.Router(root, root["node_no"])
    )
    assert len(labels) == 4_000 and (
        len(sample_indices) / 4_000,
        sample_counts.sum() / 4_000,
    ) == pytest.approx((0.632, 1), abs=0.05)
    bins, labels, weights = (
        bins[:, sample_indices],
        labels[sample_indices],
        sample_counts * np.take(class_weights, labels[sample_indices]),
    )

    def impurity(mask):
        return (
            weights[mask]
            @ labels[mask]
            * (weights[mask] @ (1 - labels[mask]))
            / (weights[mask].sum() or 1)
        )

    def check_subtree(node_no, mask):
        node = nodes.pop(node_no)
        assert node.row_count == sample_counts[mask].sum()
        assert node.output == pytest.approx(
            np.average(labels[mask], weights=weights[mask])
        )
        left_masks = [
            bins[feature] <= split_bin
            for feature in sampler.features(np.array([node_no]), 5)[0]
            for split_bin in range(32)
        ]
        best_gain = max(
            impurity(mask) - impurity(mask & left) - impurity(mask & ~left)
            for left in left_masks
        )
        assert node.gain == pytest.approx(best_gain if node_no < 2**8 else 0, abs=1e-9)
        if node.feature:
            feature = FEATURES.index(node.feature)
            left = binned.edges[feature][bins[feature]] <= node.threshold
            check_subtree(node.left_no, mask & left)
            check_subtree(node.right_no, mask & ~left)

    check_subtree(1, np.full(len(sample_indices), True))
    assert not nodes


def test_forest_is_invariant_to_partitioning_batch_size_and_small_node_threshold(
    spark, monkeypatch
):
    expected = learners.fit(Forest(4, 7), make_noisy_split(spark, 3_000), FEATURES)
    monkeypatch.setattr(forests, "SMALL_NODE_ROWS", 40)
    monkeypatch.setattr(forests, "_ROWS_PER_GROUP", 50)
    monkeypatch.setattr("riskframe.execution._MIN_ROWS_PER_TALLY_TASK", 500)
    actual = learners.fit(
        Forest(4, 7, batch_size=3),
        make_noisy_split(spark, 3_000, partitions=7),
        FEATURES,
    )
    assert_rows_equal(actual.nodes, expected.nodes)


def test_forest_holdout_auc_matches_or_exceeds_mllib(spark):
    split = make_noisy_split(spark, 15_000)
    models = (
        learners.fit(Forest(30, 6, solver=solver), split, FEATURES)
        for solver in ("histograms", "mllib")
    )
    histogram_auc, mllib_auc = (
        Ranking.of(model.score(split.test)).roc_auc().first().roc_auc
        for model in models
    )
    assert histogram_auc >= mllib_auc


def test_pruning_configs_share_one_traversal_per_tree():
    class LookupCountingArray(np.ndarray):
        def take(self, indices):
            lookup_counts.append(len(indices))
            return np.asarray(self).take(indices)

        __getitem__ = take

    # A perfect binary tree of depth 10. Every row goes left, through nodes 0, 1, 3, 7 and so on.
    node_ids, lookup_counts = np.arange(2**11 - 1), []
    nodes = {
        "roots": node_ids[:1],
        "children": np.where(
            node_ids[:, None] < 2**10 - 1,
            2 * node_ids[:, None] + [2, 1],
            node_ids[:, None],
        ),
        "feature": 0 * node_ids,
        "threshold": np.ones(len(node_ids)).view(LookupCountingArray),
        "output": node_ids.astype(float),
        "row_count": np.full(len(node_ids), 9),
    }
    sum_leaves = trees._make_leaf_sum_udf(
        SimpleNamespace(value=nodes), 1, [(1, 5, 2), (1, 5, 5), (1, 10, 2), (1, 10, 5)]
    ).func
    assert sum_leaves(pa.array([[0.0]])).to_pylist() == [[31, 31, 1023, 1023]]
    assert sum(lookup_counts) == 10
    nodes["row_count"][255:] = 4
    assert sum_leaves(pa.array([[0.0]])).to_pylist() == [[31, 31, 1023, 255]]


def test_shallow_refit_skips_deeper_levels_and_matches_pruned_forest(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "SMALL_NODE_ROWS", 100)
    monkeypatch.setattr(forests, "_split_level", Mock(wraps=forests._split_level))
    with learners.training_set(make_noisy_split(spark, 3_000), FEATURES) as data:
        shallow = Forest(3, 2, grown_to=5).fit(data)
        assert forests._split_level.call_count == 2
        pruned = Forest(3, 5).fit(data).cut_to_depth(2)
    assert_rows_equal(
        *(
            model.nodes.select("tree_id", "node_no", "feature", "output")
            for model in (shallow, pruned)
        )
    )
