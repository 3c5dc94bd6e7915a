"""Test that text classifiers make the same predictions after a save/load round trip, using synthetic texts."""

import pytest

from riskframe.llm.language import Encoder, LanguageModel
from riskframe.llm.toxicity import ToxicityModel
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

ROWS = [("you blockhead", "en", 1), ("good morning", "en", 0), ("доброе утро", "ru", 0)]


@pytest.fixture(params=[ROWS, []], ids=["fitted", "without_rows"])
def labelled(spark, request):
    return create_small_df(spark, request.param, "text string, lang string, toxic int")


@pytest.fixture
def docs(spark):
    return create_documents_df(spark, ["blockheads", "утро", *EDGE_CASE_TEXTS])


def test_toxicity_model_round_trip_preserves_scores(spark, labelled, docs, tmp_path):
    model = ToxicityModel.fit(labelled)
    model.save(spark, f"{tmp_path}/model.json")
    assert_rows_equal(
        ToxicityModel.load(spark, f"{tmp_path}/model.json").score(docs),
        model.score(docs),
    )


def test_language_model_round_trip_preserves_encoder(spark, labelled, docs, tmp_path):
    model = LanguageModel.fit(labelled, Encoder(dimensions=256, seed=7))
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model.json")
    assert_rows_equal(
        *(
            classifier.identify(docs).select("doc_id", "language.*")
            for classifier in (loaded_model, model)
        )
    )
