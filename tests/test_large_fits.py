"""Check that the fast paths for large datasets do less work per row and give identical results."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskframe.models import forests, learners, trees
from riskframe.models.learners import Forest
from riskframe.operators.evaluation import Ranking
from riskframe.queries.inputs import location
from tests.test_forests import FEATURES, make_noisy_split


def test_bundled_histograms_match_unbundled_at_upper_tree_levels(monkeypatch):
    rng, row_count = np.random.default_rng(1), 150_000
    one_hot = rng.integers(12, size=row_count) == np.arange(12)[:, None]
    monotonic_feature = np.arange(row_count) * 32 // row_count
    bins = np.vstack(
        [
            rng.integers(32, size=(3, row_count)),
            monotonic_feature,
            one_hot,
            0 * monotonic_feature,
        ]
    ).astype(np.uint8)
    labels = (bins[:5].sum(axis=0) > rng.integers(120, size=row_count)).view(np.uint8)
    random_bits = rng.integers(2**64, size=row_count, dtype=np.uint64)
    sampler = forests._TreeSampler(42, 0)
    compute_unbundled = forests._tally
    monkeypatch.setattr(forests, "_tally", Mock(side_effect=AssertionError))
    monkeypatch.setattr(forests, "_MIN_BUNDLED_ROWS_PER_NODE", 1)
    monkeypatch.setattr(forests, "_BLOCKS_PER_BUNDLING", 1)
    # The first block has no rows in the upper bins of the monotonic feature.
    blocks = [
        (bins[:, row_slice], labels[row_slice], random_bits[row_slice])
        for row_slice in (slice(10_001), slice(10_001, row_count))
    ]
    tree = frontier = forests.create_leaves([1])
    for _ in range(13):
        features = sampler.features(frontier["node_no"], len(bins))
        router = forests.Router(tree, frontier["node_no"])
        expected = compute_unbundled(
            bins,
            labels,
            *forests._make_bootstrap_sampler()(
                bins, random_bits * sampler.factor, router
            ),
            features,
        )
        ((_, histograms),) = forests._compute_tree_histograms(
            blocks, {0: (tree, frontier)}, len(bins), seed=42
        )
        assert np.array_equal(histograms, expected)
        parents, children = forests.split_nodes(
            frontier["node_no"], features, histograms
        )
        tree = np.sort(
            np.concatenate([forests._drop_nodes(tree, parents), parents, children]),
            order="node_no",
        )
        frontier = children[
            forests._can_split(children, 30) & (children["row_count"] > 20)
        ]
    assert len(features) > 256


def test_large_batch_scoring_avoids_per_row_node_lookups(spark):
    class LookupCountingArray(np.ndarray):
        def take(self, indices):
            lookup_counts.append(len(indices))
            return np.asarray(self).take(indices)

        __getitem__ = take

    forest = learners.fit(Forest(8, 10), make_noisy_split(spark, 3_000), FEATURES)
    nodes = forest.as_arrays(range(8))
    lookup_counts = []
    rng = np.random.default_rng(1)
    edge_values = [np.nan] * 100 + [np.inf, -np.inf, *np.unique(nodes["threshold"])]
    values = pa.array(
        rng.choice([*edge_values, *rng.uniform(-1, 1, 300)], (5_003, 5)).tolist()
    )
    nodes["threshold"] = nodes["threshold"].view(LookupCountingArray)
    pruning_configs = [(100, 63, 0), (4, 5, 2), (8, 10, 40), (8, 0, 0), (-2, 10, 2)]
    sum_leaves = trees._make_leaf_sum_udf(
        SimpleNamespace(value=nodes), 5, pruning_configs
    ).func
    full_batch_sums = sum_leaves(values).to_pylist()
    assert sum(lookup_counts) < len(nodes["threshold"])
    assert full_batch_sums == [
        sums
        for offset in range(0, 5_003, 500)
        for sums in sum_leaves(values[offset : offset + 500]).to_pylist()
    ]


@pytest.mark.parametrize(
    ("by", "row_count"), [(["run"], 20_000), ([], 20_000), (["run"], 0), ([], 0)]
)
def test_sliced_and_unsliced_rankings_have_identical_auc(
    spark, monkeypatch, by, row_count
):
    size_overrides = {
        "_ROWS_PER_SORT": 1,
        "_ENTRIES_PER_RUN": 700,
        "_ENTRIES_PER_MARK": 50,
        "_MARKS_PER_SLICE": 7,
    }
    for name, size in size_overrides.items():
        monkeypatch.setattr(f"riskframe.operators.score_runs.{name}", size)
    edge_case_expr = "get(array(-0.0D, 0.0D, 0.25D, double('nan'), double('inf'), NULL), int(id % 17))"
    scored_df = spark.range(0, row_count, 1, 3).selectExpr(
        "CASE WHEN id < 5 THEN 'one class' WHEN id % 3 > 0 THEN 'large' END AS run",
        "CASE WHEN id < 5 THEN 1 WHEN id % 31 > 0 THEN int(hash(id) > hash(id, 1)) END AS is_high_risk",
        f"coalesce({edge_case_expr}, round(hash(id) / 2e9, 4)) AS risk_probability",
    )
    actual, expected = (
        set(Ranking.of(scored_df, by=by, sliced=sliced).roc_auc().collect())
        for sliced in (True, False)
    )
    assert actual == expected
