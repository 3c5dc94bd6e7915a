"""Tests for training multiple gradient boosting configurations in shared passes over the data."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from riskframe.models import boosting, learners
from riskframe.models.learners import Boosting
from tests.test_forests import FEATURES, make_noisy_split


def test_jointly_trained_configs_match_individual_mllib_fits(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 5)
    monkeypatch.setattr(boosting, "_UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_tallies", Mock(wraps=boosting._tallies))
    monkeypatch.setattr("riskframe.execution._MIN_ROWS_PER_TALLY_TASK", 1_500)
    configs = [
        Boosting(*params, solver="histograms")
        for params in ((6, 0.5, 3), (3, 0.1, 5), (2, 0.5, 3))
    ]
    split = make_noisy_split(spark, 3_000, test_share=0)
    with learners.training_set(split, FEATURES) as data:
        joint_rows = (
            configs[0].score_group(configs, data, data.rows).orderBy("key").collect()
        )
        assert boosting._tallies.call_count == 6 * 3
        for index, config in enumerate(configs):
            mllib_rows = (
                replace(config, solver="mllib")
                .fit(data)
                .score(split.rows)
                .orderBy("row_no")
                .collect()
            )
            diffs = [
                abs(actual.scores[index] - expected.risk_probability)
                for actual, expected in zip(joint_rows, mllib_rows, strict=True)
            ]
            # At depth 5, a 52-row node has two splits with equal gain, and floating-point rounding breaks the tie.
            assert max(diffs) < 1e-3 and sum(diff > 1e-7 for diff in diffs) <= (
                52 if config.max_depth == 5 else 0
            )
