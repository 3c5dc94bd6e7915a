"""Word shingle sets, and the signatures used to generate candidate pairs for comparison."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from riskframe.llm.batches import (
    HASH_FACTOR,
    WHITESPACE_TABLE,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    split_words,
)

_SLICE_BYTES = 2**21
# Set sizes within a band differ by up to this factor.
_BAND_RATIO = 1.6
# Over-partition each set by this factor so that the smallest partitions can be skipped.
_SPARE_PARTS = 1.25
_BITS_PER_SHINGLE = 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    produces one shingle containing all of them, and a text with no words produces none.
    """
    for rows in slice_by_bytes(texts, _SLICE_BYTES):
        tokens, offsets, *_ = split_words(texts[rows], WHITESPACE_TABLE)
        encoded = tokens.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        hashes_by_width = [word_hashes]
        for extra_words in range(1, width):
            hashes_by_width.append(
                hashes_by_width[-1][:-1] * HASH_FACTOR + word_hashes[extra_words:]
            )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            extra_words = max(0, min(width, end - start) - 1)
            hashes = np.sort(hashes_by_width[extra_words][start : end - extra_words])
            yield hashes[run_start_mask(hashes)]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity as a whole `percent`, so that comparisons use exact integer arithmetic."""

    percent: int

    def __post_init__(self):
        if not 1 <= self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent")

    def is_met(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a set's blocking keys for each band that may hold a match of equal or smaller size. Similar sets share a key.

        All sets in a band use the same hash partitioning, and a key identifies one partition and its full
        contents. Sets that differ in d shingles differ in at most d partitions, so with partitions ordered by
        content alone, largest first, the first d + 1 of each set have one in common. Unrelated texts
        often share individual shingles, but rarely every shingle of a large partition.
        """
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        for band in range(band_for_size(min_match_size), band_for_size(size) + 1):
            upper_bound = band_upper_bound(band)
            n_partitions = math.ceil(
                _SPARE_PARTS
                * (
                    self._max_difference(upper_bound, upper_bound * 100 // self.percent)
                    + 1
                )
            )
            partition_ids = ((shingles >> 32) * n_partitions >> 32).astype(np.intp)
            keys = (
                np.arange(band << 32, (band << 32) + n_partitions, dtype=np.uint64)
                * HASH_FACTOR
            )
            np.add.at(keys, partition_ids, shingles)
            partition_order = np.lexsort(
                (keys, -np.bincount(partition_ids, minlength=n_partitions))
            )
            max_match_size = (
                size * 100 // self.percent if size <= upper_bound else upper_bound
            )
            yield band, keys[
                partition_order[: self._max_difference(size, max_match_size) + 1]
            ]

    def _max_difference(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def band_upper_bound(band: int) -> int:
    """Return the largest set size in a band."""
    return int(_BAND_RATIO**band)


def band_for_size(size: int) -> int:
    """Return the first band whose upper bound is at least `size`."""
    band = int(math.log(size, _BAND_RATIO))
    while band_upper_bound(band) < size:
        band += 1
    return band


class Tile:
    """A block of similarly sized shingle sets, each with a hashed bitmap for filtering candidate pairs."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: JaccardThreshold):
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)
        self._shingles = np.concatenate(sets)
        words_per_bitmap = -(-_BITS_PER_SHINGLE * int(self._sizes.max()) // 64)
        word_idx = (
            np.repeat(np.arange(len(sets)) * words_per_bitmap, self._sizes)
            + (self._shingles >> 32).astype(np.intp) % words_per_bitmap
        )
        self._bitmaps = np.zeros((len(sets), words_per_bitmap), np.uint64)
        np.bitwise_xor.at(
            self._bitmaps.ravel(), word_idx, np.uint64(1) << (self._shingles & 63)
        )

    def may_match(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass the bitmap filter (Sandes, Teodoro and Melo, 2020), likeliest match first.

        Each shingle flips one bit, so the bitmaps' Hamming distance is at most the size of the sets' symmetric difference.
        """
        sizes = self._sizes[candidates]
        size_sums = sizes + self._sizes[query_idx]
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query_idx]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes, self._sizes[query_idx]),
        )
        passes_filter = self._threshold.is_met(max_overlap, size_sums)
        return candidates[passes_filter][np.argsort(hamming_distances[passes_filter])]

    def matches(
        self, query_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that match the query set and their Jaccard similarities, by intersecting the sorted arrays."""
        query_shingles = self._sets[query_idx]
        sizes = self._sizes[candidates]
        candidate_shingles = self._shingles[
            concat_ranges(self._starts[candidates], sizes)
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlap = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
        is_match = self._threshold.is_met(overlap, sizes + len(query_shingles))
        return (
            candidates[is_match],
            (overlap / (sizes + len(query_shingles) - overlap))[is_match],
        )
