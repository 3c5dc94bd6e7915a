"""Test held-out accuracy and edge cases for toxicity classification and language identification."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, explode, lit

from riskframe.llm import queries
from riskframe.llm.documents import sample_labelled_documents
from riskframe.llm.language import Encoder, LanguageModel
from riskframe.llm.toxicity import ToxicityModel
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    create_dirty_documents_df,
)


@pytest.fixture(scope="module")
def insults(spark):
    """Return synthetic training data in which every fourth text contains a mild insult."""
    rng = random.Random(8)
    rows = [
        (
            f"{generate_text(rng, 40)} {rng.choice(['blockhead', 'nincompoop']) if toxic else 'neighbour'}",
            int(toxic),
        )
        for toxic in (i % 4 == 0 for i in range(400))
    ]
    return create_small_df(
        spark,
        [*rows, (None, 0), ("unlabelled", None), ("mislabelled", 5)],
        "text string, toxic int",
    )


@pytest.fixture(scope="module")
def toxicity(insults):
    return ToxicityModel.fit(insults, max_rows=200)


def scores(model, docs):
    return [row.toxicity for row in model.score(docs).orderBy("doc_id").collect()]


def test_detects_unseen_misspellings_at_any_position(spark, toxicity):
    filler = generate_text(random.Random(9), 30)
    toxic_texts = [
        f"{filler} BLOCKHEEAD!",
        f"nincomp00p, {filler}",
        f"{filler} " * 5_000 + "blockhead " * 5_000,
    ]
    actual = scores(
        toxicity,
        create_documents_df(
            spark, [*toxic_texts, f"{filler} neighbour", *EDGE_CASE_TEXTS]
        ),
    )
    assert min(actual[:3]) > 0.5 > max(actual[3:]) and min(actual) >= 0


def test_toxicity_model_is_independent_of_partitioning(insults, toxicity):
    refitted_model = ToxicityModel.fit(insults.repartition(5), max_rows=200)
    assert np.array_equal(refitted_model.buckets, toxicity.buckets) and np.allclose(
        refitted_model.embeddings, toxicity.embeddings
    )


def test_every_training_subword_affects_score(spark):
    # Each synthetic word is one ideograph with two subwords, itself and "<word>". No subword is shared.
    words = [chr(0x4E00 + i) for i in range(3_000)]
    rows = [(" ".join(words[start::30]), start % 2) for start in range(30)]
    model = ToxicityModel.fit(create_small_df(spark, rows, "text string, toxic int"))
    empty_text_score, *word_scores = scores(
        model, create_documents_df(spark, ["", *words])
    )
    assert (
        len(model.buckets) > 5_900
        and model.embeddings.any(axis=1).all()
        and empty_text_score not in word_scores
    )


def test_duplicate_training_rows_do_not_change_model(insults, toxicity):
    duplicates_df = (
        insults.filter("toxic = 1")
        .orderBy("text")
        .limit(1)
        .withColumn("n", explode(lit(list(range(200)))))
    )
    refitted_model = ToxicityModel.fit(
        insults.union(duplicates_df.drop("n")), max_rows=200
    )
    assert all(
        np.array_equal(values, getattr(toxicity, name))
        for name, values in vars(refitted_model).items()
    )


@pytest.mark.parametrize("edits", [0, 10], ids=["exact", "near"])
def test_heavily_duplicated_toxic_text_does_not_mask_other_insults(spark, edits):
    # The synthetic texts use several mild insults; the duplicated text contains only one of them.
    rng = random.Random(10)
    mild_insults = ["blockhead", "nincompoop", "dimwit", "numskull", "twerp"]
    rows = [
        (f"{generate_text(rng, 60)} {rng.choice(mild_insults) * toxic}", toxic)
        for toxic in [1, 0, 0, 0] * 300
    ]
    train_rows = rows[:800]
    test_rows = rows[800:]
    duplicated_text = f"{generate_text(rng, 400, vocabulary=10**5)} blockhead"
    train_rows += [
        (make_near_duplicate(rng, duplicated_text, edits), 1) for _ in range(400)
    ]
    model = ToxicityModel.fit(
        create_small_df(spark, train_rows, "text string, toxic int"), max_rows=600
    )
    test_scores = scores(
        model, create_documents_df(spark, [text for text, _ in test_rows])
    )
    confusion_matrix = Counter(
        (toxic, score >= 0.5) for (_, toxic), score in zip(test_rows, test_scores)
    )
    assert confusion_matrix[1, True] >= 95 and confusion_matrix[0, True] <= 3


def test_predicts_base_rate_when_training_texts_have_no_words(spark):
    train_df = create_small_df(
        spark, [(None, 0), ("", 0), ("?", 0), ("!", 1)], "text string, toxic int"
    )
    assert scores(
        ToxicityModel.fit(train_df), create_documents_df(spark, ["words"])
    ) == pytest.approx([0.25], abs=0.02)


def test_predicts_base_rate_when_a_class_is_missing(spark, insults):
    docs = create_documents_df(spark, ["blockhead", None])
    assert scores(ToxicityModel.fit(insults.limit(0)), docs) == pytest.approx(
        [0.25] * 2
    )
    assert scores(
        ToxicityModel.fit(insults.filter("toxic = 1")), docs
    ) == pytest.approx([101 / 104] * 2)


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_documents_df(spark, map(str, range(1_000)))
    rows = [(doc_id, doc_id % 2) for doc_id in range(900)]
    labels_df = create_small_df(spark, [*rows, (None, 1)], "doc_id long, toxic int")
    sample_df = sample_labelled_documents(docs, labels_df, max_labels=50)
    assert sample_df.count() == 50
    assert_rows_equal(
        sample_labelled_documents(docs, labels_df.repartition(7), max_labels=50),
        sample_df,
    )
    assert_rows_equal(
        sample_labelled_documents(docs, labels_df).select("doc_id", "toxic"), rows
    )
    assert sample_labelled_documents(docs, labels_df.limit(0)).collect() == []


def test_detects_held_out_toxic_documents(spark, medium_data):
    labels_df = queries.table(spark, medium_data, "labels")
    test_df = (
        queries.toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in test_df.collect())
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_profiles_preserve_trigram_cosine_similarity_and_letter_order():
    texts = ["abc abd", "ABC, 12 abd!", "cba dba", "abc xyz"]
    profiles = Encoder(dimensions=8_000).bundle(pa.array(texts))
    similarities = (
        profiles
        @ profiles[0]
        / np.linalg.norm(profiles, axis=1)
        / np.linalg.norm(profiles[0])
    )
    assert similarities == pytest.approx([1, 1, 0, 3 / (6 * 7) ** 0.5], abs=0.04)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        ("the weather is fine this week", "en"),
        ("сегодня хорошая погода", "ru"),
        ("今日は天気がいい", "ja"),
    ]
    invalid_rows = [("123", "digits"), (None, "none"), ("no label", None)]
    return LanguageModel.fit(
        create_small_df(
            spark,
            [*rows, (rows[0][0], "twin"), *invalid_rows],
            "text string, lang string",
        )
    )


def test_identifies_any_script_and_marks_texts_without_letters_undetermined(
    spark, languages
):
    texts = [
        "THIS WEATHER",
        "Погода!",
        "天気が",
        "the " * 5 + "хорошая погода " * 100_000,
        None,
        "",
        "12 ?! 😀",
    ]
    predictions = [
        row.language
        for row in languages.identify(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert languages.languages == ["en", "ja", "ru", "twin"]
    assert [lang for lang, _ in predictions] == [
        "en",
        "ru",
        "ja",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(
        0 < score <= 1 if lang != "und" else score == 0 for lang, score in predictions
    )


def test_language_is_undetermined_without_training_rows(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert model.identify(create_documents_df(spark, ["words"])).first().language == (
        "und",
        0,
    )


def test_identifies_language_of_held_out_documents(spark, medium_data):
    docs = queries.table(spark, medium_data, "documents")
    test_df = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        test_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_classifiers_preserve_dirty_rows_and_handle_empty_input(
    spark, toxicity, languages
):
    docs = create_dirty_documents_df(spark, "fine weather")
    for predict, output_col in (
        (toxicity.score, "toxicity"),
        (languages.identify, "language"),
    ):
        assert_rows_equal(
            [
                row[:-1]
                for row in predict(docs.withColumn(output_col, lit("mine"))).collect()
            ],
            docs,
        )
        assert predict(create_documents_df(spark, [])).collect() == []
        # Deliberately invalid UTF-8.
        assert (
            predict(spark.sql("SELECT string(X'61FF62') AS text"))
            .select(output_col)
            .first()[0]
            is not None
        )
