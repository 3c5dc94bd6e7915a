"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating each letter
vector by its position and multiplying the results (binding). A text vector is the sum of its n-gram
vectors (bundling), and a language prototype is the sum of its text vectors. Random vectors are nearly
orthogonal, so cosine similarity approximates the similarity of n-gram counts with a fixed-size model.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from riskframe.columns import require_columns
from riskframe.llm.batches import HASH_FACTOR, mix, slice_by_bytes, make_text_udf
from riskframe.sources.small import collect_at_most
from riskframe.sources.storage import read_json, write_json

LANGUAGE = "language"
UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = "name string, score double"
# A trigram of 21-bit code points packs into one 64-bit integer.
_GRAM, _LETTER_BITS = 3, 21
_SLICE_BYTES = 2**20
# Block sizes, in texts and n-grams, for multiplying the weight and vector matrices.
_TEXTS_AT_ONCE, _GRAMS_AT_ONCE = 512, 1024


@dataclass(frozen=True)
class Encoder:
    """Text encoder whose random letter vectors are derived from the seed and code point, for any script."""

    dimensions: int = 1024
    seed: int = 42

    def bundle(
        self, texts: pa.Array, group_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one vector per text, or one sum per group given `group_mask` (a 0/1 membership row per group).

        Each n-gram is weighted by the rounded square root of its count in the text, so repeated words
        do not dominate. All values are integers, so the result does not depend on summation order.
        """
        vectors = np.zeros(
            (len(texts if group_mask is None else group_mask), self.dimensions),
            np.float32,
        )
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            rows = slice(start, start + _TEXTS_AT_ONCE)
            for ngrams, weights in _extract_weighted_ngrams(texts[rows]):
                if group_mask is None:
                    vectors[rows] += weights @ self._bind(ngrams)
                else:
                    vectors += group_mask[:, rows] @ weights @ self._bind(ngrams)
        return vectors

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode n-grams as vectors. On packed bits, multiplication is XOR and rotation is by 64-bit words."""
        word_count = -(-self.dimensions // 64)
        bits = np.zeros((len(ngrams), word_count), np.uint64)
        for pos in range(_GRAM):
            letters, letter_idx = np.unique(
                ngrams >> pos * _LETTER_BITS & 2**_LETTER_BITS - 1, return_inverse=True
            )
            counters = letters[:, None] * word_count + np.arange(
                word_count, dtype=np.uint64
            )
            bits ^= np.roll(
                mix(counters * HASH_FACTOR + np.uint64(self.seed)), pos, axis=1
            )[letter_idx]
        sign_bits = np.unpackbits(
            bits.view(np.uint8), axis=1, count=self.dimensions
        ).view(np.int8)
        return (1 - sign_bits - sign_bits).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit vector for each of the sorted `languages`."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, encoder: Encoder = Encoder()
    ) -> "LanguageModel":
        """Fit on rows with a non-null `lang` and letters in `text`. Each task emits one partial sum per language."""
        require_columns(labelled_df, ["text", "lang"], "The labelled table")
        train_df = labelled_df.select(
            make_valid_utf8("text").alias("text"), col("lang").cast("string")
        ).dropna()
        partial_sums_df = train_df.mapInArrow(
            partial(_sum_vectors_by_language, encoder=encoder),
            "lang string, sums array<long>",
        )
        totals_df = (
            partial_sums_df.select("lang", posexplode("sums"))
            .groupBy("lang", "pos")
            .sum("col")
        )
        vector_agg = sort_array(
            collect_list(struct("pos", col("sum(col)").alias("total")))
        )["total"]
        rows = sorted(
            collect_at_most(
                totals_df.groupBy("lang").agg(vector_agg), MAX_LANGUAGES, "languages"
            )
        )
        prototypes = np.array([sums for _, sums in rows], np.float64).reshape(
            len(rows), encoder.dimensions
        )
        return cls(
            encoder, [language for language, _ in rows], _normalize_vectors(prototypes)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        prototypes = dict(zip(self.languages, self.prototypes.tolist()))
        write_json(
            spark, path, {"encoder": asdict(self.encoder), "prototypes": prototypes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        payload = read_json(spark, path)
        encoder = Encoder(**payload["encoder"])
        prototypes = payload["prototypes"]
        return cls(
            encoder,
            list(prototypes),
            np.array(list(prototypes.values())).reshape(-1, encoder.dimensions),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a `language` struct with the nearest prototype's `name` and its cosine similarity as `score`.

        Negative scores are clipped to 0, and ties resolve to the first language. Null or letterless text
        gets `und` with score 0, as does all text if the model is empty. Each row is classified
        independently on its full text, and empty input returns an empty result.
        """
        require_columns(docs, ["text"], "The document table")
        model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.prototypes)
        )
        predict_udf = make_text_udf(
            partial(_predict_languages, encoder=self.encoder, model=model),
            _PREDICTION_SCHEMA,
            _SLICE_BYTES,
        )
        return docs.withColumn(LANGUAGE, predict_udf(make_valid_utf8("text")))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter code points, with a single 0 around and between words, and their text indices."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_idx = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    letter_lookup = np.zeros(code_points.max() + 1, np.uint64)
    letters = [
        cp
        for cp in np.flatnonzero(np.bincount(code_points)).tolist()
        if chr(cp).isalpha()
    ]
    letter_lookup[letters] = letters
    code_points = letter_lookup[code_points]
    keep_mask = code_points != 0
    keep_mask[1:] |= keep_mask[:-1] | (text_idx[1:] != text_idx[:-1])
    keep_mask[0] = True
    return code_points[keep_mask], text_idx[keep_mask]


def _extract_weighted_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of the distinct n-grams in `texts`, each with its text-by-n-gram weight matrix."""
    code_points, text_idx = _extract_letters(texts)
    count = max(0, len(code_points) - _GRAM + 1)
    ngrams = sum(
        code_points[pos : pos + count] << pos * _LETTER_BITS for pos in range(_GRAM)
    )
    within_text = text_idx[:count] == text_idx[_GRAM - 1 :]
    encoded = pa.array(ngrams[within_text]).dictionary_encode()
    idx_dtype = np.min_scalar_type(len(encoded.dictionary) * len(texts) + len(texts))
    flat_idx = encoded.indices.to_numpy().astype(idx_dtype) * len(texts) + text_idx[
        :count
    ][within_text].astype(idx_dtype)
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    for start in range(0, len(encoded.dictionary), _GRAMS_AT_ONCE):
        block = encoded.dictionary[start : start + _GRAMS_AT_ONCE].to_numpy()
        block_slice = slice(
            *np.searchsorted(
                flat_idx, np.array([start, start + len(block)], idx_dtype) * len(texts)
            )
        )
        weights = np.zeros((len(block), len(texts)), np.float32)
        weights.ravel()[flat_idx[block_slice] - start * len(texts)] = np.rint(
            np.sqrt(counts[block_slice])
        )
        yield block, weights.T


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            languages = batch["lang"][rows].dictionary_encode()
            group_mask = (
                np.arange(len(languages.dictionary))[:, None]
                == languages.indices.to_numpy()
            )
            vectors = encoder.bundle(batch["text"][rows], group_mask.astype(np.float32))
            for language, vector in zip(
                languages.dictionary.to_pylist(), vectors.astype(np.int64)
            ):
                if vector.any():
                    sums[language] = sums.get(language, 0) + vector
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _predict_languages(texts: pa.Array, encoder: Encoder, model: Broadcast) -> pa.Array:
    languages, prototypes = model.value
    labels = np.array([*languages, UNDETERMINED])
    results = []
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        vectors = encoder.bundle(texts[start : start + _TEXTS_AT_ONCE]).astype(
            np.float64
        )
        similarities = np.column_stack(
            [_normalize_vectors(vectors) @ prototypes.T, np.full(len(vectors), -np.inf)]
        )
        best_idx = np.where(
            vectors.any(axis=1), similarities.argmax(axis=1), len(languages)
        )
        scores = similarities.max(axis=1).clip(0, 1).round(12)
        results.append(
            pa.StructArray.from_arrays(
                [pa.array(labels[best_idx]), scores], ["name", "score"]
            )
        )
    return pa.concat_arrays(results)
