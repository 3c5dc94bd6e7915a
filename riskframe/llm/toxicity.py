"""Text toxicity classifier based on a bag of subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by itself and its character n-grams, and each text by the subwords of all its words.
The subword embeddings are averaged and fed to a linear softmax, and both layers are trained jointly. An
unseen misspelling shares most of its n-grams with the original word, so it gets a similar vector.

Spark deduplicates the texts, downweights near-duplicates, measures each hashed subword's association with the
label over all labelled texts, and draws a bounded sample. NumPy fits an embedding for every subword in that sample.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode_outer,
    first,
    greatest,
    lit,
    make_valid_utf8,
    median,
    pmod,
    xxhash64,
)

from riskframe.columns import require_columns
from riskframe.execution import broadcast_if_small
from riskframe.llm.batches import (
    HASH_FACTOR,
    PUNCTUATION_TABLE,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_bytes,
    split_words,
    make_text_udf,
)
from riskframe.llm.shingles import shingle_sets
from riskframe.sources.storage import read_json, stage, write_json

TOXICITY = "toxicity"

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
_BUCKET_BITS = 21
_SLICE_BYTES = 2**21
# A subword that makes up this fraction of a bag, about one word in 200, counts as fully present.
_INFORMATIVE_FRACTION = 2e-4
# Weights are summed as fixed-point integers at this scale, so the result does not depend on row order.
_WEIGHT_SCALE = 2**30
_SHINGLE_WORDS, _MIN_HASHES = 4, 15
_MINIBATCH_SIZE = 256
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-4


@dataclass(frozen=True)
class ToxicityModel:
    """One `embeddings` row per entry of the sorted `buckets`, plus the softmax layer. Unseen subwords embed to 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = 12_000,
        dimensions: int = 16,
        steps: int = 600,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Train on the `text` of the rows whose `toxic` label is 0 or 1.

        Exact duplicates with the same label count once, and a group of near-duplicates weighs about as much
        as one text. The layers are fitted on a seeded sample of at most `max_rows` whole texts, up to half of
        them from the minority class; memory scales with the sample's word count. If either class is missing,
        the model predicts the smoothed fraction of toxic texts, or 0.25 if there are no labelled rows.
        """
        require_columns(labelled, ["text", "toxic"], "The labelled table")
        if max_rows < 2:
            raise ValueError("The sample needs a row of each class; raise max_rows")
        rows = labelled.select(_valid_utf8_text(), col("toxic").cast("int")).filter(
            col("toxic").isin(0, 1)
        )
        rows = rows.withColumn("key", xxhash64("text", "toxic"))
        distinct = _weight_distinct_texts(rows)
        class_counts = np.zeros(2, np.int64)
        class_weights = np.zeros(2)
        for label, count, weight in (
            distinct.groupBy("toxic").agg(F.count("*"), F.sum("weight")).collect()
        ):
            class_counts[label], class_weights[label] = count, weight / _WEIGHT_SCALE
        if not class_counts.all():
            prior = np.log(class_weights + [3, 1])
            return cls(
                np.zeros(0, np.int64),
                np.zeros((0, dimensions)),
                np.zeros((dimensions, 2)),
                prior,
            )

        feature_scales = _compute_feature_scales(
            *_compute_bucket_presence(_attach_distinct_text(rows, distinct)),
            class_weights,
        )
        bags, labels, text_weights = _sample_training_data(
            rows, distinct, class_counts, max_rows, seed
        )
        scale = feature_scales[bags.buckets] / _INFORMATIVE_FRACTION
        embeddings, weights, bias = _train(
            bags, scale, labels, text_weights, dimensions, steps, seed
        )
        embeddings *= scale[:, None]
        return cls(
            bags.buckets,
            embeddings,
            weights,
            bias + np.log(class_weights / np.bincount(labels, text_weights)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the softmax layer as a JSON file, and the embeddings as a new Parquet table beside it."""
        suffix = f".embeddings-{uuid.uuid4().hex[:12]}"
        offsets = np.arange(len(self.buckets) + 1) * len(self.weights)
        vectors = pa.ListArray.from_arrays(
            offsets, pa.array(self.embeddings.ravel(), pa.float32())
        )
        spark.createDataFrame(
            pa.table({"bucket": self.buckets, "vector": vectors})
        ).write.parquet(path + suffix)
        write_json(
            spark,
            path,
            {
                "table_suffix": suffix,
                "weights": self.weights.tolist(),
                "bias": self.bias.tolist(),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`, or a JSON file with inline `buckets` and `embeddings`."""
        saved = read_json(spark, path)
        if "table_suffix" in saved:
            table = (
                spark.read.parquet(path + saved["table_suffix"])
                .toArrow()
                .sort_by("bucket")
            )
            saved |= {
                "buckets": table["bucket"].to_numpy(),
                "embeddings": pc.list_flatten(table["vector"]).to_numpy(),
            }
        weights = np.array(saved["weights"], np.float32)
        embeddings = np.asarray(saved["embeddings"], np.float32).reshape(
            -1, len(weights)
        )
        return cls(
            np.array(saved["buckets"], np.int64),
            embeddings,
            weights,
            np.array(saved["bias"]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxicity`, the probability that each whole text is toxic.

        A null or wordless text embeds to the zero vector, so its score depends only on the bias. Each row is
        scored independently from its text, and empty input gives an empty result.
        """
        require_columns(docs, ["text"], "The document table")
        # Averaging is linear, so each embedding can be projected through the softmax weights in advance.
        margins = np.zeros(2**_BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        predict = partial(
            _predict_probabilities, margins=margins, offset=self.bias[1] - self.bias[0]
        )
        return docs.withColumn(
            TOXICITY, make_text_udf(predict, "double", _SLICE_BYTES)(_valid_utf8_text())
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text").alias("text")


def _predict_probabilities(
    texts: pa.Array, margins: np.ndarray, offset: float
) -> pa.Array:
    bags = _SubwordBags(texts)
    margin_sums = bags.text_sums(
        np.bincount(bags.word_of, margins[bags.buckets], bags.word_count)
    )
    return pa.array(_logistic(margin_sums / bags.sizes + offset))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _SubwordBags:
    """Subword bags for a batch of texts: the hashed subwords of each distinct word, and the words of each text."""

    def __init__(self, texts: pa.Array):
        encoded, offsets = _encode_words(texts)
        self._words = encoded.indices.to_numpy()
        self._text_of = owners(offsets)
        self._text_count = len(texts)
        self.word_count = len(encoded.dictionary)
        self.word_of, self.buckets = _hash_subwords(encoded.dictionary.to_numpy(False))
        self.sizes = np.maximum(
            self.text_sums(np.bincount(self.word_of, minlength=self.word_count)), 1
        )

    def text_sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over the words of each text."""
        return np.bincount(self._text_of, word_values[self._words], self._text_count)

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, bucket, relative frequency within the text) arrays for all subwords."""
        buckets_by_word = (
            np.sort(self.word_of << _BUCKET_BITS | self.buckets) & 2**_BUCKET_BITS - 1
        )
        subword_counts = np.bincount(self.word_of, minlength=self.word_count)
        lengths = subword_counts[self._words]
        occurrences = buckets_by_word[
            concat_ranges(lengths_to_offsets(subword_counts)[self._words], lengths)
        ]
        keys, counts = np.unique(
            np.repeat(self._text_of << _BUCKET_BITS, lengths) | occurrences,
            return_counts=True,
        )
        text_ids = keys >> _BUCKET_BITS
        return text_ids, keys & 2**_BUCKET_BITS - 1, counts / self.sizes[text_ids]


def _encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lower-cased, dictionary-encoded words of all texts, and each text's start offset."""
    tokens, offsets, *_ = split_words(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    return tokens.dictionary_encode(), offsets


def _hash_subwords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, hash bucket) arrays for each whole word and every character n-gram of "<word>"."""
    delimited = b"<" + b"><".join(words) + b">" if len(words) else b""
    code_points = np.frombuffer(
        delimited.decode(errors="replace").encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_word_ids = np.cumsum(code_points == ord("<")) - 1
    word_ids = [np.arange(len(words))]
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)]
    ngram_hashes = code_points * HASH_FACTOR
    for shift in range(1, _LONGEST_GRAM):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[shift:]) * HASH_FACTOR
        if shift + 1 >= _SHORTEST_GRAM:
            within_word = np.flatnonzero(
                char_word_ids[shift:] == char_word_ids[:-shift]
            )
            word_ids.append(char_word_ids[within_word])
            hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_ids), (np.concatenate(hashes) >> 64 - _BUCKET_BITS).view(
        np.int64
    )


def _weight_distinct_texts(rows: DataFrame) -> DataFrame:
    """Return the `key`, label, number of `copies` and `weight` of each distinct labelled text.

    Texts in a class that share a MinHash value share a random shingle. Each text's weight is divided by the median
    size of its MinHash groups, which is 1 for a mostly unique text and roughly its near-duplicate count otherwise.
    """
    hashes = make_text_udf(_min_hashes, "array<long>", _SLICE_BYTES)("text").alias(
        "hashes"
    )
    by_text = rows.select("key", "toxic", hashes).groupBy("key", "toxic")
    signatures = stage(
        by_text.agg(F.count("*").alias("copies"), first("hashes").alias("hashes"))
    )
    exploded = signatures.select(
        "key", "toxic", "copies", explode_outer("hashes").alias("hash")
    )
    shared_hashes = stage(exploded.groupBy("toxic", "hash").count().filter("count > 1"))
    with_group_sizes = exploded.join(
        broadcast_if_small(shared_hashes), ["toxic", "hash"], "left"
    )
    weight = ceil(_WEIGHT_SCALE / median(coalesce("count", lit(1))))
    return stage(
        with_group_sizes.groupBy("key", "toxic", "copies").agg(weight.alias("weight"))
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash signature of each text's shingles, or null for a text with no words."""
    salts = np.arange(1, _MIN_HASHES + 1, dtype=np.uint64)[:, None] * HASH_FACTOR
    sets = shingle_sets(texts, _SHINGLE_WORDS)
    signatures = [
        mix(shingles ^ salts).min(axis=1).view(np.int64) if len(shingles) else None
        for shingles in sets
    ]
    return pa.array(signatures, pa.list_(pa.int64()))


def _attach_distinct_text(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Join `text` back onto the `distinct` rows. Only texts with duplicates are shuffled for deduplication."""
    joined = rows.select("key", "text").join(broadcast_if_small(distinct), "key")
    return joined.filter("copies = 1").union(joined.filter("copies > 1").distinct())


def _compute_bucket_presence(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in `texts` and their weighted document frequency per class."""
    partial_sums = texts.mapInArrow(
        _sum_bucket_presence, "bucket long, clean long, toxic long"
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic")))
        .toArrow()
    )
    buckets, *by_class = (column.to_numpy() for column in totals.columns)
    return buckets, np.array(by_class) / _WEIGHT_SCALE


def _sum_bucket_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each bucket's presence times the text weight over a partition, separately for clean and toxic texts."""
    sums = np.zeros((2, 2**_BUCKET_BITS), np.int64)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES // 4):
            text_ids, buckets, frequencies = _SubwordBags(batch["text"][rows]).shares()
            presence = (
                np.ceil(128 * np.minimum(frequencies / _INFORMATIVE_FRACTION, 1)) / 128
            )
            weighted = np.ceil(
                presence * batch["weight"][rows].to_numpy()[text_ids]
            ).astype(np.int64)
            labels = batch["toxic"][rows].to_numpy().astype(np.int64)
            np.add.at(
                sums.ravel(), (labels << _BUCKET_BITS)[text_ids] | buckets, weighted
            )
    seen = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": sums[0, seen], "toxic": sums[1, seen]}
    )


def _compute_feature_scales(
    buckets: np.ndarray, observed: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return a positive input scale for each of `buckets`. Weight decay penalizes those with a small scale most.

    The squared scale is proportional to the probability that the subword is associated with the label beyond
    chance. That probability saturates, so very strong evidence for some subwords does not suppress others
    with good evidence.
    """
    expected = np.outer(class_weights / class_weights.sum(), observed.sum(axis=0))
    log_likelihood_ratio = (
        observed * np.log(np.where(observed > 0, observed / expected, 1))
    ).sum(axis=0)
    probability = _logistic(log_likelihood_ratio - np.log1p(len(buckets)))
    scales = np.zeros(2**_BUCKET_BITS, np.float32)
    scales[buckets] = np.sqrt(probability / probability.max(initial=0))
    return scales


class _Lists(NamedTuple):
    """A ragged array of integers: list i is `items[offsets[i]:offsets[i + 1]]`."""

    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, items: list[np.ndarray], lengths: list[np.ndarray]) -> "_Lists":
        empty = np.zeros(0, np.int32)
        return cls(
            np.concatenate([empty, *items]),
            lengths_to_offsets(np.concatenate([empty, *lengths])),
        )

    def take(self, indices: np.ndarray) -> tuple["_Lists", np.ndarray]:
        """Return the lists at `indices`, dictionary-encoded, and the sorted distinct items their codes refer to."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        items = self.items[concat_ranges(starts, lengths)].astype(np.intp)
        codes = np.zeros(items.max(initial=0) + 1, np.int32)
        codes[items] = 1
        distinct = np.flatnonzero(codes > 0)
        codes[distinct] = np.arange(len(distinct))
        return (
            _Lists(codes[items].astype(np.intp), lengths_to_offsets(lengths)),
            distinct,
        )

    def sums(self, item_values: np.ndarray) -> np.ndarray:
        """Sum `item_values` over the items of each list."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty] = np.add.reduceat(
            item_values[self.items], self.offsets[non_empty]
        )
        return sums

    def spread(self, list_values: np.ndarray) -> np.ndarray:
        """Scatter-add each list's value to its items, once per occurrence."""
        return np.bincount(self.items, np.repeat(list_values, np.diff(self.offsets)))


class _SparseSubwordBags:
    """Memory-efficient subword bags: the `words` of each text and the `subwords` of each distinct word.

    Subwords are stored as indices into `buckets`, the sorted array of observed hash buckets.
    """

    def __init__(self, texts: pa.ChunkedArray):
        parts = [
            _encode_words(chunk[rows])
            for chunk in texts.chunks
            for rows in slice_by_bytes(chunk, _SLICE_BYTES)
        ]
        encoded = pa.chunked_array([words for words, _ in parts]).combine_chunks()
        self.words = _Lists.joined(
            [encoded.indices.to_numpy()], [np.diff(offsets) for _, offsets in parts]
        )
        buckets_by_word = []
        lengths = []
        seen = np.zeros(2**_BUCKET_BITS, bool)
        for words in slice_by_bytes(encoded.dictionary, _SLICE_BYTES // 16):
            word_ids, buckets = _hash_subwords(
                encoded.dictionary[words].to_numpy(False)
            )
            buckets_by_word.append(
                buckets[np.argsort(word_ids, kind="stable")].astype(np.int32)
            )
            lengths.append(np.bincount(word_ids))
            seen[buckets] = True
        self.buckets = np.flatnonzero(seen)
        bucket_to_index = np.cumsum(seen, dtype=np.int32) - 1
        for buckets in buckets_by_word:
            buckets[:] = bucket_to_index[buckets]
        self.subwords = _Lists.joined(buckets_by_word, lengths)


def _sample_training_data(
    rows: DataFrame, distinct: DataFrame, texts: np.ndarray, max_rows: int, seed: int
) -> tuple[_SparseSubwordBags, np.ndarray, np.ndarray]:
    """Sample the `distinct` texts and return their bags, labels and weights. `texts` is the text count per class.

    Each class uses priority sampling (Duffield et al., 2007), so near-duplicates cannot crowd out other texts.
    Weights are normalized to a mean of 1 within each class.
    """
    priority = col("weight") * (2.0**53 / (pmod(xxhash64("key", lit(seed)), 2**53) + 1))
    toxic_rows = int(min(texts[1], max(max_rows // 2, max_rows - texts[0])))
    class_samples = []
    for label, size in enumerate([max_rows - toxic_rows, toxic_rows]):
        ranked = distinct.filter(col("toxic") == label).orderBy(priority.desc(), "key")
        threshold = (
            ranked.limit(size + 1).agg(F.min(priority)).first()[0]
            if size < texts[label]
            else 0.0
        )
        class_samples.append(
            ranked.limit(size).withColumn("weight", greatest("weight", lit(threshold)))
        )
    sample = (
        _attach_distinct_text(rows, stage(class_samples[0].union(class_samples[1])))
        .toArrow()
        .sort_by("key")
    )
    labels = sample["toxic"].to_numpy()
    weights = sample["weight"].to_numpy()
    return (
        _SparseSubwordBags(sample["text"]),
        labels,
        weights * (np.bincount(labels) / np.bincount(labels, weights))[labels],
    )


def _train(
    bags: _SparseSubwordBags,
    scale: np.ndarray,
    labels: np.ndarray,
    text_weights: np.ndarray,
    dimensions: int,
    steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit embeddings, softmax weights and bias on subword frequencies times `scale`, minimizing cross-entropy.

    The softmax layer uses Adam. Embeddings use sparse RMSprop with one mean squared gradient each: a step updates
    only those in its minibatch, and lazily applies the weight decay for the steps that skipped them.
    """
    rng = np.random.default_rng(seed)
    signs = np.array([-1, 1], np.float32)
    weights = rng.normal(0, 0.3, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    embeddings = rng.standard_normal((len(scale), dimensions), np.float32)
    embeddings *= 0.01
    first_moments, second_moments = (
        [np.zeros_like(weights), np.zeros_like(bias)] for _ in range(2)
    )
    embedding_mean_sq = np.zeros(len(scale), np.float32)
    last_updated = np.full(len(scale), -1, np.float32)
    batches = rng.choice(
        len(labels), (steps, _MINIBATCH_SIZE), p=text_weights / text_weights.sum()
    )
    for step, batch in enumerate(batches):
        words, distinct_words = bags.words.take(batch)
        subwords, active = bags.subwords.take(distinct_words)
        sizes = np.maximum(words.sums(np.diff(subwords.offsets)), 1)
        vectors = embeddings.take(active, axis=0)
        input_scales = scale[active]
        weight_diff = weights @ signs
        margins = (
            words.sums(
                subwords.sums(input_scales * np.einsum("ij,j->i", vectors, weight_diff))
            )
            / sizes
        )
        error = (_logistic(margins + bias @ signs) - labels[batch]) / _MINIBATCH_SIZE
        subword_grad = input_scales * subwords.spread(
            words.spread(error / sizes)
        ).astype(np.float32)
        learning_rate = _LEARNING_RATE * (1 - step / steps)

        weight_diff_grad = np.einsum("i,ij->j", subword_grad, vectors)
        gradients = [
            np.outer(weight_diff_grad, signs) + _WEIGHT_DECAY * weights,
            error.sum() * signs,
        ]
        for param, gradient, mean, mean_sq in zip(
            (weights, bias), gradients, first_moments, second_moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-6)

        gradient = np.einsum("i,j->ij", subword_grad, weight_diff)
        gradient += (_WEIGHT_DECAY * (step - last_updated[active]))[:, None] * vectors
        grad_sq = np.einsum("ij,ij->i", gradient, gradient) / dimensions
        mean_sq = np.where(
            last_updated[active] < 0,
            grad_sq,
            0.99 * embedding_mean_sq[active] + 0.01 * grad_sq,
        )
        gradient *= (learning_rate / (np.sqrt(mean_sq) + 1e-6))[:, None]
        vectors -= gradient
        embeddings[active], embedding_mean_sq[active], last_updated[active] = (
            vectors,
            mean_sq,
            step,
        )
    return embeddings, weights, bias
