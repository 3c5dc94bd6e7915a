"""Mix corpus sources to target weights, sampling in fixed-size blocks of words.

1. The word budget is allocated by weight. Each source is capped at `max_epochs` times its size, and the
   excess is redistributed among the others.
2. Sainte-Laguë apportionment converts these targets into an integer block count per source, then
   splits each source's blocks into an integer quota per shard.
3. Each shard concatenates its documents in seeded order. Its quota is filled by full epochs, then by a
   contiguous range of blocks from a seeded offset, so at most two documents per shard are truncated.

Sources are hash-partitioned into shards. Shard count and shard size both grow with the square root of the
corpus size, which keeps the quota table small and prevents skew from a dominant source.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    call_function,
    col,
    concat_ws,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sign,
    struct,
    when,
    xxhash64,
)

from riskframe.columns import require_columns
from riskframe.llm.expressions import WORD, index_range, unique_column_name, words
from riskframe.sources.small import collect_at_most, create_small_df

MIX = "mix"
# Weights are configured per source, so few sources are expected. MAX_SHARDS allows about a trillion documents.
MAX_SOURCES = 100_000
MAX_SHARDS = 1_100_000
_MIN_SHARD_DOCUMENTS = 128

type Source = str | None


def allocate_sainte_lague(
    votes: Sequence[Fraction | int], seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate each seat to the highest quotient votes / (2 * allocated + 1), breaking ties by lowest index.

    No party exceeds its limit, and parties with no votes get no seats. Guaranteed seats are allocated up front.
    """
    total = sum(votes) or 1
    initial_seats = max(0, seats - len(votes))
    allocated = [
        min(limit, (2 * vote * initial_seats + total) // (2 * total))
        for vote, limit in zip(votes, limits)
    ]

    def build_heap_entries(parties) -> list[tuple[Fraction, int]]:
        return [
            (-Fraction(votes[p], 2 * allocated[p] + 1), p)
            for p in parties
            if votes[p] and allocated[p] < limits[p]
        ]

    heap = sorted(build_heap_entries(range(len(votes))))
    for _ in range(seats - sum(allocated)):
        if not heap:
            break
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        for entry in build_heap_entries([party]):
            heapq.heappush(heap, entry)
    return allocated


def allocate_capped_targets(
    weights: Sequence[float], limits: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate `budget` by weight, redistributing any excess over `limits` until none remains or all are capped."""
    targets = [Fraction(0)] * len(weights)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: limits[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(limits[i]), budget * positive_weights[i] / remaining_weight
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling through `pattern`, with sources sorted by code point and null last."""
    return dict(zip(_count_documents_by_source(docs), cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Add a `mix` struct with each row's sampling plan for a budget of `budget_share` times the corpus word count.

    The fields are `size`, the row's word count; `source_size` and `target` for its source; `epochs`, the
    number of full copies; `part_start` and `part_words`, the word offset and length of one extra partial
    copy; and `taken`, the total words sampled. Each source's total is within one block of its target,
    plus one block per exhausted shard.

    Null is treated as a regular source, and sources without a weight are not sampled. Null text has
    zero words. Duplicate rows and rows with a null id all count, and other columns are ignored. The
    result is deterministic for the same rows and seed; empty input returns an empty result.
    """
    require_columns(docs, ["doc_id", "text", "source"], "The document table")
    spark, (row_col, lookup_col) = docs.sparkSession, (
        unique_column_name(docs, prefix) for prefix in ("own", "joined")
    )

    def broadcast_lookup(rows: list[tuple], schema: str) -> DataFrame:
        return broadcast(
            create_small_df(spark, rows, schema).select(struct("*").alias(lookup_col))
        )

    shards = _assign_shards_to_sources(_count_documents_by_source(docs))
    ranges_df = broadcast_lookup(
        [(name, ids.start, len(ids)) for name, ids in shards.items()],
        "source string, first int, n int",
    )
    row, lookup = col(row_col), col(lookup_col)
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    shard_assignment = struct(
        (lookup["first"] + pmod(F.hash(doc_hash), lookup["n"])).alias("shard"),
        doc_hash.alias("draw"),
        F.size(words(col("text"))).cast("long").alias("size"),
    )
    sharded_df = docs.join(
        ranges_df, _source_column().eqNullSafe(lookup["source"]), "left"
    )
    sharded_df = sharded_df.withColumn(
        row_col, explode_outer(array(shard_assignment))
    ).drop(lookup_col)

    shard_sizes = dict(
        collect_at_most(
            sharded_df.groupBy(row["shard"]).agg(F.sum(row["size"])),
            MAX_SHARDS,
            "shards",
        )
    )
    quotas_df = broadcast_lookup(
        _compute_shard_quotas(
            shards, shard_sizes, weights, budget_share, max_epochs, block_words
        ),
        "shard int, size long, quota long, source_size long, target double",
    )
    window = (
        Window.partitionBy(row["shard"])
        .orderBy(row["draw"], "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = sharded_df.withColumn(
        row_col, row.withField("end", F.sum(row["size"]).over(window))
    )
    plan_df = offsets_df.join(quotas_df, row["shard"] == lookup["shard"], "left")
    return plan_df.withColumn(
        MIX, _compute_row_selection(row, lookup, block_words, seed)
    ).drop(row_col, lookup_col)


def mix_documents(
    docs: DataFrame, weights: Mapping[Source, float], **plan_kwargs
) -> DataFrame:
    """Apply `plan_mix`, returning one copy of each row per zero-based `epoch` that samples words from it.

    For a partial copy, `text` holds only the sampled words. An existing `epoch` column is replaced.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("row")
    )
    plan_df = plan_mix(packed_df, weights, **plan_kwargs)
    mix = col(MIX)
    exploded_df = plan_df.withColumn(
        "epoch",
        explode(index_range((mix["epochs"] + sign(mix["part_words"])).cast("int"))),
    )
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"{WORD}[\x20\x09-\x0D]*"), 0
    )
    partial_text = concat_ws(
        "", F.slice(words_with_whitespace, mix["part_start"] + 1, mix["part_words"])
    )
    is_full_copy = (col("epoch") < mix["epochs"]) | (mix["part_words"] == mix["size"])
    text = when(is_full_copy, col("text")).otherwise(
        btrim(partial_text, lit(" \t\n\v\f\r"))
    )
    output_cols = (name for name in docs.columns if name.lower() != "epoch")
    return exploded_df.select(
        *(
            (text if name == "text" else col("row")[name]).alias(name)
            for name in output_cols
        ),
        "epoch",
    )


def _source_column() -> Column:
    return col("source").cast("string")


def _count_documents_by_source(docs: DataFrame) -> dict[Source, int]:
    counts = collect_at_most(
        docs.groupBy(_source_column()).count(), MAX_SOURCES, "sources"
    )
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))


def _assign_shards_to_sources(doc_counts: Mapping[Source, int]) -> dict[Source, range]:
    docs_per_shard = max(_MIN_SHARD_DOCUMENTS, math.isqrt(sum(doc_counts.values())))
    bounds = [
        0,
        *accumulate(math.ceil(count / docs_per_shard) for count in doc_counts.values()),
    ]
    return dict(zip(doc_counts, map(range, bounds, bounds[1:])))


def _compute_shard_quotas(
    shards: Mapping[Source, range],
    shard_sizes: Mapping[int, int],
    weights: Mapping[Source, float],
    budget_share: float,
    max_epochs: int,
    block_words: int,
) -> list[tuple]:
    """Return (shard id, size, quota, source size, source target) for each shard, measured in words."""

    def compute_block_limits(word_counts: Sequence[int]) -> list[int]:
        return [-(-max_epochs * count // block_words) for count in word_counts]

    sizes_by_source = [
        [shard_sizes.get(shard, 0) for shard in ids] for ids in shards.values()
    ]
    totals = list(map(sum, sizes_by_source))
    limits = [max_epochs * total for total in totals]
    budget = Fraction(budget_share) * sum(totals)
    targets = allocate_capped_targets(
        [weights.get(source, 0) for source in shards], limits, budget
    )
    source_blocks = allocate_sainte_lague(
        targets, round(sum(targets) / block_words), compute_block_limits(totals)
    )
    return [
        (shard, size, min(quota * block_words, max_epochs * size), total, float(target))
        for ids, sizes, total, target, blocks in zip(
            shards.values(), sizes_by_source, totals, targets, source_blocks
        )
        for shard, size, quota in zip(
            ids,
            sizes,
            allocate_sainte_lague(sizes, blocks, compute_block_limits(sizes)),
        )
    ]


def _compute_row_selection(
    row: Column, shard: Column, block_words: int, seed: int
) -> Column:
    """Build a row's `mix` struct from its shard's quota and `row.end`, its ending word offset in the shard."""
    epochs = call_function("div", shard["quota"], greatest(shard["size"], lit(1)))
    remainder = shard["quota"] - epochs * shard["size"]
    first_block = pmod(
        xxhash64(lit(seed), shard["shard"]),
        floor((shard["size"] - remainder) / block_words) + 1,
    )
    range_start = first_block * block_words - (row["end"] - row["size"])
    start, end = (
        least(greatest(pos, lit(0)), row["size"])
        for pos in (range_start, range_start + remainder)
    )
    return struct(
        row["size"].alias("size"),
        shard["source_size"].alias("source_size"),
        shard["target"].alias("target"),
        when(row["size"] > 0, epochs).otherwise(0).alias("epochs"),
        start.alias("part_start"),
        (end - start).alias("part_words"),
        (epochs * row["size"] + end - start).alias("taken"),
    )
