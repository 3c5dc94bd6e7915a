"""Benchmark decontamination: find test set passages in training text with an FM-index per corpus shard.

A *window* is a word n-gram of a benchmark item, or the whole item if it has fewer than n words. Each task
builds a word-level index over a shard of its documents, runs a batched backward search for all windows,
locates the matches and merges them into spans. If the benchmark fits in one broadcast block, the corpus is
never shuffled. A larger benchmark is searched block by block, and the matches are joined back to the documents.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from riskframe.columns import require_columns
from riskframe.llm.batches import (
    PUNCTUATION_TABLE,
    byte_offsets,
    run_end_mask,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_words,
    make_text_udf,
)
from riskframe.llm.bwt import FmIndex
from riskframe.llm.expressions import let, merge_spans, unique_column_name
from riskframe.sources.storage import stage

OVERLAP = "overlap"

_SPANS = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"struct<n_words: long, word_spans: {_SPANS}, byte_spans: {_SPANS}, item_ids: array<string>>"
_ARRAY_FIELDS = ("word_spans", "byte_spans", "item_ids")
_BYTES_PER_ITEM = 64


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    block_bytes: int = 2**24,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Add an `overlap` struct column with each document's matches against `benchmark` (`item_id`, `text`).

    The struct has these fields:

    - `n_words`: the number of words in the text.
    - `n_hit`: the number of words covered by a matching window.
    - `word_spans`, `byte_spans`: the merged word spans and the byte spans to remove (end-exclusive).
    - `item_ids`: the distinct ids of the matching items, sorted as strings.
    - `contaminated`: true if matches cover at least `min_percent` of the words.

    `block_bytes` limits the benchmark text per broadcast and `shard_bytes` limits the text per index.
    Neither affects the result.

    Null texts and texts without words never match, on either side. An item with a null id still matches
    but is omitted from `item_ids`. Each row is evaluated independently and in full, regardless of its
    other columns. An empty benchmark flags no rows, and empty input returns an empty result.
    """
    require_columns(docs, ["text"], "The document table")
    require_columns(benchmark, ["item_id", "text"], "The benchmark")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    block_count = math.ceil(total_bytes / block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), block_count) == block_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _build_windows(block_items.toArrow(), window_words)
        )

    def search(windows: Broadcast) -> Column:
        return make_text_udf(
            partial(_search_shard, block=windows), _MATCHES_SCHEMA, shard_bytes
        )("text")

    def search_block(block_id: int) -> DataFrame:
        windows = broadcast_block(block_id)
        search_results = docs.select(
            sha2("text", 256).alias("digest"), search(windows).alias("found")
        )
        matches = stage(search_results.filter(size("found.word_spans") > 0).distinct())
        windows.destroy()
        return matches

    result = docs.withColumn(OVERLAP, search(broadcast_block(0)))
    if block_count > 1:
        result = _append_matches(
            result,
            reduce(lambda a, b: a.union(b), map(search_block, range(1, block_count))),
        )
    return result.withColumn(OVERLAP, _summarize_overlap(col(OVERLAP), min_percent))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows that `find_overlaps` flags as contaminated, leaving all columns unchanged."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        find_overlaps(rows, benchmark, **kwargs)
        .filter(~col(OVERLAP)["contaminated"])
        .select("row.*")
    )


def remove_overlaps(df: DataFrame) -> DataFrame:
    """Remove the `byte_spans` from each text in the output of `find_overlaps`, leaving everything else unchanged."""
    spans = col(OVERLAP)["byte_spans"]
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length("text").cast("long"))

    def extract_unmatched_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    cleaned_text = concat_ws(
        "", let(col("text").cast("binary"), extract_unmatched_segments)
    )
    return df.withColumn(
        "text", when(size(spans) > 0, cleaned_text).otherwise(col("text"))
    )


def _append_matches(result: DataFrame, matches: DataFrame) -> DataFrame:
    """Append the matches from additional benchmark blocks, using the text digest as the join key."""
    temp_col = unique_column_name(result, "more")
    agg_exprs = (
        flatten(collect_list(col("found")[field])).alias(field)
        for field in _ARRAY_FIELDS
    )
    matches_by_digest = (
        matches.groupBy("digest").agg(*agg_exprs).select(struct("*").alias(temp_col))
    )
    base, extra = col(OVERLAP), col(temp_col)
    combined = (
        coalesce(concat(base[field], extra[field]), base[field]).alias(field)
        for field in _ARRAY_FIELDS
    )
    joined = result.join(
        matches_by_digest, sha2("text", 256) == extra["digest"], "left"
    )
    return joined.withColumn(
        OVERLAP, struct(base["n_words"].alias("n_words"), *combined)
    ).drop(temp_col)


def _summarize_overlap(matches: Column, min_percent: int) -> Column:
    def build_summary(spans: Column) -> Column:
        n_hit = aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )
        return struct(
            matches["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            spans.alias("word_spans"),
            merge_spans(matches["byte_spans"]).alias("byte_spans"),
            sort_array(array_distinct(array_compact(matches["item_ids"]))).alias(
                "item_ids"
            ),
            ((n_hit > 0) & (100 * n_hit >= min_percent * matches["n_words"])).alias(
                "contaminated"
            ),
        )

    return let(merge_spans(matches["word_spans"]), build_summary)


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Encode a block of items as one sequence of 1-based token ids, with each window's start, length and item."""
    tokens, offsets, *_ = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
    encoded = tokens.dictionary_encode()
    word_counts = np.diff(offsets)
    lengths = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy() + 1,
        "starts": concat_ranges(offsets[:-1], window_counts).astype(np.int32),
        "lengths": np.repeat(lengths, window_counts).astype(np.int32),
        "item_no": owners(lengths_to_offsets(window_counts)).astype(np.int32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(texts: pa.Array, block: Broadcast) -> pa.Array:
    """Return the matches for each text. Out-of-vocabulary words cannot match, so they are indexed as separators."""
    windows = block.value
    words = split_words(texts, PUNCTUATION_TABLE)
    token_ids = (
        pc.index_in(words.tokens, windows["vocabulary"]).fill_null(-1).to_numpy() + 1
    )
    index = FmIndex(np.insert(token_ids, words.offsets[1:], 0))
    position_to_text = owners(words.offsets + np.arange(len(words.offsets)))

    first_rows, counts = index.search(
        windows["words"], windows["starts"], windows["lengths"]
    )
    matched = np.flatnonzero(counts)
    matches = np.column_stack(
        [first_rows[matched], counts[matched], windows["lengths"][matched]]
    )
    phrases, window_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, lengths = phrases.T
    starts = index.locate(concat_ranges(first_rows, counts))
    hit_to_phrase = owners(lengths_to_offsets(counts))

    span_starts, span_ends = _merge_overlapping_spans(
        starts, starts + lengths[hit_to_phrase]
    )
    text_indices = position_to_text[span_starts]
    span_starts = span_starts - text_indices
    span_ends = span_ends - text_indices
    list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
        np.int32
    )

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        relative_bounds = [
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
        ]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        )

    phrase_items = _group_by_key(
        window_to_phrase,
        windows["item_ids"].take(windows["item_no"][matched]).to_pylist(),
    )
    text_phrases = _group_by_key(position_to_text[starts], hit_to_phrase.tolist())
    item_ids = [
        set().union(*(phrase_items[phrase] for phrase in text_phrases[i]))
        for i in range(len(texts))
    ]
    fields = [
        pa.array(np.diff(words.offsets)),
        build_spans(span_starts, span_ends, words.offsets),
        build_spans(
            words.starts[span_starts], words.ends[span_ends - 1], byte_offsets(texts)
        ),
        pa.array(item_ids, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", *_ARRAY_FIELDS])


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans by start and merge those that overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_run_start], max_ends[run_end_mask(is_run_start)]


def _group_by_key(keys: np.ndarray, values: list) -> defaultdict[int, set]:
    groups = defaultdict(set)
    for key, value in zip(keys.tolist(), values):
        groups[key].add(value)
    return groups
