"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of `min_length` bytes. It is a repeat if an identical window starts earlier, either
in a document with a smaller id or in the same document. The corpus is too large for one suffix array, so it
is partitioned such that identical windows always land in the same shard:

1. Every window has an *anchor*, a substring selected by content alone. Adjacent windows usually
   share an anchor and form a *segment*. A segment whose anchor occurs once contains no repeats.
2. All other segments get a *route*, a partition key derived from their anchor's first occurrence. Segments
   of a duplicated passage share a route and are merged, so its text is shuffled only once.
3. Routes are packed into shards. Interval expansion on a shard's Burrows-Wheeler transform groups the
   suffixes that share a `min_length`-byte prefix, and emits the first occurrence in each group.
4. Any routed window that is not emitted is a repeat, and the bytes it covers are removed.

To handle skew, each frequent anchor gets a dedicated route, whose segments are deduplicated before the
shuffle. If the distinct segments still exceed one shard, they are split into windows and redistributed.
Hashes are used only for partitioning; removal is based on exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from riskframe.execution import get_parallelism
from riskframe.llm.batches import (
    HASH_FACTOR,
    run_start_mask,
    run_end_mask,
    flatten_to_bytes,
    mix,
    lengths_to_offsets,
    slice_by_bytes,
    find_true_runs,
)
from riskframe.llm.bwt import bounded_lcp, suffix_array
from riskframe.llm.documents import select_id_and_text, deduplicate_by_id
from riskframe.llm.joins import disable_broadcast, skew_safe_join
from riskframe.llm.postings import (
    POSTINGS_SCHEMA,
    build_posting_batch,
    find_shared_postings,
)

# Anchors that first occur in the same `_ROUTE_SPAN`-byte block share a route, provided each occurs at most
# `_MAX_OCCURRENCES` times. Together, these limits bound the size of the route.
_ROUTE_SPAN = 2048
_MAX_OCCURRENCES = 16
# Texts are hashed in chunks that fit in the CPU cache.
_SLICE_BYTES = 2**16
# A segment is packed into one integer: its window count in these low bits and its start offset in the high bits.
_WINDOW_BITS = 8
_MAX_ANCHOR_CHOICES = 2**_WINDOW_BITS - 1

_PASSAGE_ARROW_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "passage": pa.binary(),
    }
)
_PASSAGE_SCHEMA = "route long, doc_id long, start long, passage binary"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove all bytes covered by a `min_length`-byte substring that also occurs earlier in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal `removed` byte spans (end exclusive) and the `kept` bytes.
    Texts are UTF-8 and a span may split a character; use `decode_deduplicated_text` to decode the result. Repeats
    are detected on the original input, may overlap their earlier occurrence and never cross documents. `shard_bytes`
    sets the suffix array size, at about 80 bytes of memory per input byte, and does not affect the result.

    Null text is treated as empty, and texts shorter than `min_length` are unchanged. Among identical texts, the one
    with the smallest id is kept. Rows are deduplicated by id, keeping the greatest text, and rows with a
    null id are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = select_id_and_text(deduplicate_by_id(docs))
    shared_postings = find_shared_postings(
        texts.mapInArrow(
            partial(_build_anchor_postings, length=min_length), POSTINGS_SCHEMA
        )
    )

    is_frequent = col("occurrences") > _MAX_OCCURRENCES
    first_occurrence_key = xxhash64(
        "first_id", floor(shiftright("first_detail", _WINDOW_BITS) / _ROUTE_SPAN)
    )
    route = when(is_frequent, col("key")).otherwise(first_occurrence_key)
    segment = struct("detail", route.alias("route"), is_frequent.alias("is_frequent"))
    segments = shared_postings.groupBy("doc_id").agg(
        collect_list(segment).alias("segments")
    )
    with_segments = texts.join(disable_broadcast(segments), "doc_id", "left")

    rare_passages, frequent_passages = (
        with_segments.mapInArrow(
            partial(_extract_passages, length=min_length, frequent=frequent),
            _PASSAGE_SCHEMA,
        )
        for frequent in (False, True)
    )
    passages = rare_passages.unionByName(
        _rebalance_frequent_passages(frequent_passages, min_length, shard_bytes)
    )
    first_occurrences = (
        passages.repartition(get_parallelism(docs.sparkSession), "route")
        .sortWithinPartitions("route", "doc_id", "start")
        .mapInArrow(
            partial(
                _find_first_occurrence_runs, length=min_length, shard_bytes=shard_bytes
            ),
            "doc_id long, run array<long>",
        )
        .groupBy("doc_id")
        .agg(flatten(collect_list("run")).alias("originals"))
    )
    with_first_occurrences = with_segments.join(
        disable_broadcast(first_occurrences), "doc_id", "left"
    )
    return with_first_occurrences.mapInArrow(
        partial(_remove_repeated_spans, length=min_length), _RESULT_SCHEMA
    )


def decode_deduplicated_text(result: DataFrame) -> DataFrame:
    """Decode the result of `remove_repeats` into `doc_id` and `text`. Partial UTF-8 characters become U+FFFD."""
    return result.select(
        "doc_id", make_valid_utf8(col("kept").cast("string")).alias("text")
    )


def _rebalance_frequent_passages(
    passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate the passages of frequent anchors and split oversized routes so that each fits in a shard."""
    deduplicated = _deduplicate_passages(passages.filter(col("route").isNotNull()))
    route_sizes = deduplicated.groupBy("route").agg(count("start").alias("passages"))
    oversized_routes = route_sizes.filter(col("passages") * 2 * length > shard_bytes)
    flagged = skew_safe_join(deduplicated, oversized_routes, "route", "left")

    is_oversized = col("passages").isNotNull()
    offset = explode(
        sequence(lit(0), when(is_oversized, F.length("passage") - length).otherwise(0))
    )
    window = substring("passage", col("offset") + 1, length)
    rebalanced = flagged.withColumn("offset", offset).select(
        when(is_oversized, xxhash64(window)).otherwise(col("route")).alias("route"),
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        when(is_oversized, window).otherwise(col("passage")).alias("passage"),
    )
    return _deduplicate_passages(rebalanced)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    first_occurrences = passages.groupBy("route", "passage").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    return first_occurrences.select("route", "first.doc_id", "first.start", "passage")


def _build_anchor_postings(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, texts = batch["doc_id"].to_numpy(), batch["text"]
        segments = [
            _find_segments(doc_ids[rows], *flatten_to_bytes(texts[rows]), length)
            for rows in slice_by_bytes(texts, _SLICE_BYTES)
        ]
        yield build_posting_batch(*map(np.concatenate, zip(*segments)))


def _find_segments(
    doc_ids: np.ndarray, data: bytes, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, document id and packed extent of every segment in the given texts.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): they start at the position of a window's smallest
    short n-gram, modulo the number of candidate positions. They are over half a window long, yet change rarely.
    """
    gram_length = min(7, length)
    n_grams = length - gram_length + 1
    n_candidates = max(1, min(n_grams // 2, _MAX_ANCHOR_CHOICES))
    anchor_length = length - n_candidates + 1
    uint64_view = np.ndarray(
        len(data) + length, "<u8", data + bytes(length + 8), strides=(1,)
    )

    positions = np.arange(len(uint64_view), dtype=np.uint64)
    minimizers = (
        uint64_view * (HASH_FACTOR << 8 * (8 - gram_length)) & 2**64 - 2**32 | positions
    )
    width = 1
    while width < n_grams:
        step = min(width, n_grams - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    window_starts = np.arange(len(data), dtype=np.uint32)
    minimizer_offsets = minimizers[: len(data)].astype(np.uint32) - window_starts
    anchor_starts = (
        window_starts
        + minimizer_offsets
        - minimizer_offsets // n_candidates * n_candidates
    )

    is_segment_start = run_start_mask(anchor_starts)
    is_segment_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_segment_start)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.minimum(
        np.diff(starts, append=len(data)), offsets[text_idx + 1] - length + 1 - starts
    )
    starts = starts[counts > 0]
    text_idx = text_idx[counts > 0]
    counts = counts[counts > 0]

    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_length, 8):
        excess_bytes = max(0, offset + 8 - anchor_length)
        hashes = mix(
            hashes ^ uint64_view[anchor_starts[starts] + offset] << 8 * excess_bytes
        )
    return (
        hashes,
        doc_ids[text_idx],
        (starts - offsets[text_idx]) << _WINDOW_BITS | counts,
    )


def _unpack_extent(extents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack segment extents into start and end window offsets (end exclusive)."""
    starts = extents >> _WINDOW_BITS
    return starts, starts + (extents & _MAX_ANCHOR_CHOICES)


def _segments_by_row(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield each row's segments as one array per struct field."""
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in batch["segments"].flatten().flatten()
    ]
    offsets = lengths_to_offsets(
        batch["segments"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        [field[start:end] for field in fields]
        for start, end in zip(offsets, offsets[1:])
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int, frequent: bool
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of segments with either `frequent` or rare anchors, merging adjacent rare ones on the same route."""
    for input_batch in batches:
        for batch in (
            input_batch[rows]
            for rows in slice_by_bytes(input_batch["text"], 32 * _SLICE_BYTES)
        ):
            passages = []
            for row, (extents, routes, is_frequent) in enumerate(
                _segments_by_row(batch)
            ):
                selected = np.flatnonzero(is_frequent == frequent)
                if not len(selected):
                    continue
                selected = selected[np.argsort(extents[selected])]
                (starts, ends), routes = (
                    _unpack_extent(extents[selected]),
                    routes[selected],
                )
                is_start = run_start_mask(routes) | frequent
                is_start[1:] |= starts[1:] != ends[:-1]
                doc_id, text = (
                    batch["doc_id"][row].as_py(),
                    batch["text"][row].as_buffer().to_pybytes(),
                )
                merged = zip(
                    routes[is_start].tolist(),
                    starts[is_start].tolist(),
                    ends[run_end_mask(is_start)].tolist(),
                )
                first_starts = {}
                for route, start, end in merged:
                    first_starts.setdefault(
                        (route, text[start : end + length - 1]), start
                    )
                passages += [
                    (route, doc_id, start, passage)
                    for (route, passage), start in first_starts.items()
                ]
            if passages:
                yield pa.record_batch(
                    list(map(list, zip(*passages))), schema=_PASSAGE_ARROW_SCHEMA
                )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup passages sorted by route into batches of about `shard_bytes`, without splitting a route."""
    pending = []
    for batch in batches:
        for rows in slice_by_bytes(batch["passage"], shard_bytes):
            shard = pa.concat_batches([*pending, batch[rows]])
            routes = shard["route"].to_numpy()
            last_route_start = int(np.searchsorted(routes, routes[-1]))
            pending = [shard[last_route_start:]]
            if last_route_start:
                yield shard[:last_route_start]
    yield from pending


def _find_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs [start, end) of consecutive windows that are first occurrences."""
    for shard in _rebatch_into_shards(batches, shard_bytes):
        _, first_indices = np.unique(
            shard["passage"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        shard = shard.take(first_indices)
        data, offsets = flatten_to_bytes(shard["passage"])
        byte_values = np.frombuffer(data, np.uint8)
        dense_ranks = np.cumsum(np.bincount(byte_values) > 0, dtype=np.uint16)
        symbols = np.insert(dense_ranks[byte_values], offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))

        suffixes = suffix_array(symbols)
        group_starts = np.flatnonzero(
            bounded_lcp(symbols[suffixes - 1], length) < length
        )
        is_first_occurrence = np.zeros(len(symbols), bool)
        is_first_occurrence[np.minimum.reduceat(suffixes, group_starts)] = True
        is_first_occurrence[offsets[1:, None] - np.arange(1, length + 1)] = False

        starts, ends = find_true_runs(is_first_occurrence)
        passage_idx = np.searchsorted(offsets, starts, side="right") - 1
        shift = shard["start"].to_numpy()[passage_idx] - offsets[passage_idx]
        runs = pa.FixedSizeListArray.from_arrays(
            np.column_stack([starts + shift, ends + shift]).ravel(), 2
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(passage_idx),
                "run": runs.cast(pa.list_(pa.int64())),
            }
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        sizes = list(map(len, texts))
        removed = [[]] * len(texts)
        for row, (extents, *_) in enumerate(_segments_by_row(batch)):
            if len(extents):
                first_occurrences = np.array(
                    batch["originals"][row].as_py() or [], np.int64
                )
                starts, ends = _find_repeated_spans(
                    np.concatenate([*_unpack_extent(extents), first_occurrences]),
                    length,
                )
                removed[row] = list(zip(starts, ends))
                texts[row] = b"".join(
                    texts[row][start:end]
                    for start, end in zip([0, *ends], [*starts, None])
                )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(removed, _SPANS),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def _find_repeated_spans(
    boundaries: np.ndarray, length: int
) -> tuple[list[int], list[int]]:
    """Return the byte spans covered by repeated windows, given the `boundaries` of routed and first-occurrence runs.

    First occurrences lie inside routed runs, so a run of repeats starts or ends wherever the boundary count is odd.
    """
    positions, counts = np.unique(boundaries, return_counts=True)
    positions = positions[counts % 2 == 1]
    starts = positions[::2]
    ends = positions[1::2] + length - 1
    is_span_start = starts > np.concatenate([[-1], ends[:-1]])[: len(starts)]
    return starts[is_span_start].tolist(), ends[run_end_mask(is_span_start)].tolist()
