"""Shared fixtures for the corpus tests."""

import pytest

from riskframe.llm.pii import Detector
from riskframe.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def detector(spark) -> Detector:
    return Detector.fit(generate_synthetic_examples(spark))
