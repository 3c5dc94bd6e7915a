"""Exact Jaccard similarity join and near-duplicate grouping on word shingles.

1. Generate blocking keys for each document within set-size bands, such that similar documents always share
   a key (`JaccardThreshold.keys`). Only keys are shuffled, and most documents share none and are pruned here.
2. Assign documents that share a key to a *bucket*, identified by the key's band and the first document
   with that key. Documents with identical shingle sets are represented by the first of them.
3. Split buckets into blocks of bounded size. A *tile* compares one block with itself or another: popcounts
   on hashed bitmaps give an upper bound on each overlap, and sorted arrays verify the remaining pairs exactly.

For grouping, a tile emits only enough edges to connect its documents, and two blocks are compared only if
they are not already known to be in the same component. A million near-duplicates of one text therefore cost
a million comparisons. Candidates are never capped: large sets of texts that are similar but below the
threshold are compared exhaustively, in tiles distributed across the cluster.

Shingles are compared as 64-bit hashes, so two sets of 10,000 shingles have a collision probability of 1e-11.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from riskframe.execution import get_parallelism
from riskframe.llm.batches import make_text_udf
from riskframe.llm.components import connected_components
from riskframe.llm.documents import select_id_and_text, deduplicate_by_id
from riskframe.llm.expressions import index_range
from riskframe.llm.joins import disable_broadcast, skew_safe_join
from riskframe.llm.postings import (
    POSTINGS_SCHEMA,
    build_posting_batch,
    find_shared_postings,
)
from riskframe.llm.shingles import (
    JaccardThreshold,
    Tile,
    band_upper_bound,
    shingle_sets,
)
from riskframe.sources.storage import checkpoint, stage

# Approximate number of shingles per block, including a fixed overhead for each document.
BLOCK_SHINGLES = 2**18
_SHINGLES_PER_MEMBER = 256
_SLICE_BYTES = 2**22
_LINKS_PER_BATCH = 50_000

_BUCKET_KEYS = ["band_top", "first_id"]
_TILE_KEYS = [*_BUCKET_KEYS, "left", "right"]

# Takes a tile, the candidate indices for each left member and the member count; yields (i, j, similarity).
type _Comparison = Callable[
    [Tile, list[np.ndarray], int], Iterator[tuple[int, int, float]]
]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their `shingle_sets` is at least `min_percent`
    (inclusive). A null or blank text has no shingles and forms a singleton group. Texts are never
    truncated. Rows are deduplicated by id, keeping the lexicographically greatest text, and rows with a
    null id are dropped. Other columns are ignored, and empty input returns an empty result.
    `block_shingles` limits memory per task and does not affect the result.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    duplicates = _SimilarityJoin(
        texts, shingle_words, JaccardThreshold(min_percent), block_shingles
    ).components()
    count_udf = make_text_udf(
        partial(_count_shingles, width=shingle_words), "long", _SLICE_BYTES
    )
    counts = texts.select("doc_id", count_udf("text").alias("n_shingles"))
    return counts.join(disable_broadcast(duplicates), "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Rows with a null id are kept without being compared. At most one row is kept for each non-null id.
    """
    deduped = deduplicate_by_id(docs)
    duplicates = _SimilarityJoin(
        select_id_and_text(deduped),
        shingle_words,
        JaccardThreshold(min_percent),
        BLOCK_SHINGLES,
    ).components()
    return deduped.join(
        disable_broadcast(duplicates),
        deduped["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the edges behind `find_near_duplicate_groups`: `doc_id`, the smaller `other_id` and `similarity`.

    Documents with identical shingle sets are represented by the smallest id: the others have a single edge
    to it, with similarity 1. All edges between distinct sets are returned, so n near-duplicates can produce
    n * n / 2 rows.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    return _SimilarityJoin(
        texts, shingle_words, JaccardThreshold(min_percent), block_shingles
    ).pairs()


class _SimilarityJoin:
    """A similarity self-join whose buckets and candidate shingle sets are staged in shared storage."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: JaccardThreshold,
        block_shingles: int,
    ):
        self._threshold = threshold
        self._block_size = ceil(
            block_shingles / (col("band_top") + _SHINGLES_PER_MEMBER)
        )

        postings = find_shared_postings(
            texts.mapInArrow(
                partial(_build_key_postings, width=width, threshold=threshold),
                POSTINGS_SCHEMA,
            )
        )
        is_exact_duplicate = (col("detail") < 0) & (
            col("detail") == col("first_detail")
        )
        exact_duplicates = postings.filter(is_exact_duplicate).select(
            "doc_id", col("first_id").alias("other_id")
        )
        self._copies = checkpoint(exact_duplicates.filter("doc_id != other_id"))

        bucketed = postings.filter("detail > 0").select(
            col("detail").alias("band_top"), "first_id", "doc_id"
        )
        members = checkpoint(
            bucketed.distinct().join(self._copies, "doc_id", "left_anti")
        )
        self._members = stage(
            skew_safe_join(
                members,
                members.groupBy(_BUCKET_KEYS).count().filter("count > 1"),
                _BUCKET_KEYS,
            )
        )
        candidates = texts.join(
            disable_broadcast(self._members.select("doc_id")), "doc_id", "left_semi"
        )
        serialize_udf = make_text_udf(
            partial(_serialize_shingle_sets, width=width), "binary", _SLICE_BYTES
        )
        self._sets = stage(
            candidates.select("doc_id", serialize_udf("text").alias("shingles"))
        )

    def pairs(self) -> DataFrame:
        """Return all distinct edges."""
        tiles = self._across_blocks(self._members.withColumn("is_settled", lit(False)))
        edges = self._compare(tiles, _find_all_edges).distinct()
        return edges.unionByName(self._copies.withColumn("similarity", lit(1.0)))

    def components(self) -> DataFrame:
        """Return each document's component id, omitting the document with the smallest id in each component."""
        members = self._members.withColumn(
            "blocks", self._blocks_for(col("count"))
        ).drop("count")
        block = _assign_block(col("blocks"))
        diagonal_tiles = members.withColumns(
            {"left": block, "right": block, "is_left": lit(True)}
        )
        groups = connected_components(
            self._spanning_links(diagonal_tiles).union(self._copies)
        )

        multi_block = members.filter("blocks > 1").drop("blocks")
        if multi_block.isEmpty():
            return groups
        multi_block = multi_block.join(groups, "doc_id", "left").withColumn(
            "group", coalesce("component_id", "doc_id")
        )
        group_sizes = multi_block.groupBy(*_BUCKET_KEYS, "group").count()
        largest_groups = group_sizes.groupBy(_BUCKET_KEYS).agg(
            F.max(struct("count", "group"))["group"].alias("largest")
        )
        flagged = stage(
            skew_safe_join(multi_block, largest_groups, _BUCKET_KEYS).withColumn(
                "is_settled", col("group") == col("largest")
            )
        )
        return connected_components(
            self._spanning_links(self._across_blocks(flagged)).union(groups)
        )

    def _blocks_for(self, member_count: Column) -> Column:
        return ceil(member_count / self._block_size).cast("int")

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles covering every pair in a bucket where at least one member is not `is_settled`.

        Unsettled (`open`) blocks are numbered before settled (`closed`) ones, so a tile's left block is
        always unsettled.
        """
        settled = col("is_settled")
        block_counts = members.groupBy(_BUCKET_KEYS).agg(
            self._blocks_for(count_if(~settled)).alias("open"),
            self._blocks_for(count_if(settled)).alias("closed"),
        )
        block = col("block")
        n_open = col("open")
        n_closed = col("closed")
        block_expr = when(settled, n_open + _assign_block(n_closed)).otherwise(
            _assign_block(n_open)
        )
        partners = index_range(when(settled, n_open).otherwise(n_open + n_closed))
        exploded = (
            skew_safe_join(members, block_counts, _BUCKET_KEYS)
            .withColumn("block", block_expr)
            .withColumn("partner", explode(partners))
        )
        partner = col("partner")
        return exploded.withColumns(
            {
                "left": least(block, partner),
                "right": greatest(block, partner),
                "is_left": block <= partner,
            }
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        return self._compare(tiles, _find_spanning_edges).drop("similarity")

    def _compare(self, tiles: DataFrame, comparison: _Comparison) -> DataFrame:
        """Repartition the shingle sets by tile and compare them, returning `doc_id`, `other_id` and `similarity`."""
        tile_sets = (
            disable_broadcast(tiles)
            .join(self._sets, "doc_id")
            .select(*_TILE_KEYS, "is_left", "doc_id", "shingles")
        )
        ordered = tile_sets.repartition(
            get_parallelism(tiles.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, desc("is_left"), "doc_id")
        compare = partial(
            _compare_tiles, threshold=self._threshold, comparison=comparison
        )
        return ordered.mapInArrow(
            compare, "doc_id long, other_id long, similarity double"
        )


def _assign_block(block_count: Column) -> Column:
    return pmod(F.hash("first_id", "doc_id"), block_count)


def _count_shingles(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(map(len, shingle_sets(texts, width)), pa.int64())


def _serialize_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [shingles.tobytes() for shingles in shingle_sets(texts, width)], pa.binary()
    )


def _build_key_postings(
    batches: Iterator[pa.RecordBatch], width: int, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield postings for each shingle set's blocking keys and its 127-bit digest.

    `detail` is the band's upper bound for a blocking key, and negative for a digest.
    """
    for batch in batches:
        postings = []
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)
        ):
            if len(shingles):
                high, low = divmod(xxhash.xxh3_128_intdigest(shingles), 2**64)
                postings.append((np.array([high], np.uint64), doc_id, -1 - low // 2))
                postings += [
                    (keys, doc_id, band_upper_bound(band))
                    for band, keys in threshold.keys(shingles)
                ]
        if postings:
            keys, doc_ids, details = zip(*postings)
            counts = list(map(len, keys))
            yield build_posting_batch(
                np.concatenate(keys),
                np.repeat(doc_ids, counts),
                np.repeat(details, counts),
            )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold, comparison
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in each tile. Input rows must be contiguous per tile, with left members first."""

    def iter_edges() -> Iterator[tuple[int, int, float]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (*_, left, right), members in groupby(rows, itemgetter(*_TILE_KEYS)):
            left_flags, ids, serialized_sets = zip(
                *map(itemgetter("is_left", "doc_id", "shingles"), members)
            )
            if len(ids) > 1:
                tile = Tile(
                    [
                        np.frombuffer(shingles, np.uint64)
                        for shingles in serialized_sets
                    ],
                    threshold,
                )
                indices, n_left = np.arange(len(ids)), sum(left_flags)
                partners = [
                    indices[i + 1 if left == right else n_left :] for i in range(n_left)
                ]
                for i, j, similarity in comparison(tile, partners, len(ids)):
                    yield max(ids[i], ids[j]), min(ids[i], ids[j]), similarity

    for edge_batch in batched(iter_edges(), _LINKS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*edge_batch))),
            names=["doc_id", "other_id", "similarity"],
        )


def _find_all_edges(
    tile: Tile, partners: list[np.ndarray], size: int
) -> Iterator[tuple[int, int, float]]:
    for i, others in enumerate(partners):
        for j, similarity in zip(*tile.matches(i, tile.may_match(i, others))):
            yield i, j, similarity


def _find_spanning_edges(
    tile: Tile, partners: list[np.ndarray], size: int
) -> Iterator[tuple[int, int, float]]:
    """Return the edges of one star graph per connected component. Members already connected are not compared."""
    roots = np.arange(size)
    for i, others in enumerate(partners):
        candidates = tile.may_match(i, others[roots[others] != roots[i]])
        batch_size = 4
        while len(candidates):
            matched, _ = tile.matches(i, candidates[:batch_size])
            if len(matched):
                roots_to_merge = np.append(roots[matched], roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            candidates = candidates[roots[candidates] != roots[i]]
    return (
        (member, root, np.nan)
        for member, root in enumerate(roots.tolist())
        if member != root
    )
