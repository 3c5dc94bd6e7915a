"""Burrows-Wheeler transform (BWT) of a text shard, with LCP array construction and FM-index search.

A shard is an array of symbols in which 0 terminates each text. Every terminator is treated as a distinct
symbol, smaller than all others, so matches never span texts. Rows are the suffixes in sorted order.
"""

import numpy as np

from riskframe.llm.batches import run_start_mask, run_end_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    is_unterminated = np.ones(size, bool)
    for offset in range(prefix_length):
        is_unterminated &= padded[offset : offset + size] != 0
        keys <<= symbol_bits
        keys |= padded[offset : offset + size] * is_unterminated

    rows = np.arange(size)
    rank = np.empty(size, np.int32)
    keys, positions = _sort_pairs(keys, rows, position_bits)
    is_group_start = run_start_mask(keys) | ~is_unterminated[positions]
    while len(rows):
        group_start_rows = np.maximum.accumulate(rows * is_group_start)
        rank[positions] = group_start_rows
        tied = np.flatnonzero(~(is_group_start & run_end_mask(is_group_start)))
        rows, positions = rows[tied], positions[tied]
        keys = group_start_rows[tied] << position_bits | rank[positions + prefix_length]
        keys, positions = _sort_pairs(keys, positions, position_bits)
        is_group_start = run_start_mask(keys)
        prefix_length = 2 * prefix_length

    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then position. Pairs are packed into int64 values if they fit, which is several times faster."""
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (2**position_bits - 1)


class WaveletTree:
    """Wavelet tree for rank queries on the BWT, stored level by level with the least significant bit first.

    The bottom level is therefore the sorted first column, so descending from a row along the bits of a
    symbol gives the row reached by backward extension with that symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._ones_before = []
        for level in range(int(symbols.max()).bit_length()):
            is_bit_set = (symbols >> level & 1).astype(bool)
            ones_before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(is_bit_set, out=ones_before[1:])
            self._ones_before.append(ones_before)
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )
        self._zeros = [
            len(symbols) - int(ones_before[-1]) for ones_before in self._ones_before
        ]

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """For each row and symbol, return the count of smaller symbols plus its occurrences before that row."""
        for level, (ones_before, zero_count) in enumerate(
            zip(self._ones_before, self._zeros)
        ):
            ones_rank = ones_before[rows]
            rows = np.where(
                symbols >> level & 1, zero_count + ones_rank, rows - ones_rank
            )
        return np.where(symbols >> len(self._zeros), 0, rows)

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: return the rows of the suffixes that start one symbol earlier."""
        for ones_before, zero_count in zip(self._ones_before, self._zeros):
            ones_rank = ones_before[rows]
            rows = np.where(
                ones_before[rows + 1] > ones_rank,
                zero_count + ones_rank,
                rows - ones_rank,
            )
        return rows

    def all_extensions(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row intervals obtained by extending each interval backward with every symbol it contains."""
        for ones_before, zero_count in zip(self._ones_before, self._zeros):
            low, high = ones_before[starts], ones_before[ends]
            starts = np.concatenate([starts - low, zero_count + low])
            ends = np.concatenate([ends - high, zero_count + high])
            non_empty = np.flatnonzero(starts < ends)
            starts, ends = starts[non_empty], ends[non_empty]
        return starts, ends


def bounded_lcp(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row, capped at `max_length`.

    Uses the breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). The
    intervals for strings of length n + 1 are derived from those of length n by backward extension; if
    one ends at an unvisited boundary, the LCP at that boundary is n. Values are therefore found in
    increasing order, and the search stops at `max_length` regardless of how long the repeats are.
    """
    tree = WaveletTree(bwt)
    run_ids = np.cumsum(run_start_mask(bwt), dtype=np.int32)
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))

    counts = np.bincount(bwt)
    ends = np.union1d(np.arange(1, counts[0] + 1), np.cumsum(counts))
    starts = np.concatenate([[0], ends[:-1]])
    lcp = np.full(len(bwt) + 1, max_length, np.min_scalar_type(max_length))
    lcp[0] = lcp[ends] = 0
    for length in range(1, max_length):
        # Most intervals contain one distinct symbol, so they can be LF-mapped without traversing the tree.
        is_mixed = run_ids[starts] != run_ids[ends - 1]
        mixed = np.flatnonzero(is_mixed)
        uniform = np.flatnonzero(~is_mixed)
        split_starts, split_ends = tree.all_extensions(starts[mixed], ends[mixed])
        mapped_starts = lf_mapping[starts[uniform]]
        ends = np.concatenate([mapped_starts + (ends - starts)[uniform], split_ends])
        starts = np.concatenate([mapped_starts, split_starts])
        unvisited = np.flatnonzero(lcp[ends] == max_length)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


class FmIndex:
    """The full-text index of Ferragina and Manzini (2000), consisting of the BWT and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._is_sampled = (suffixes % sample_rate == 0) | (bwt == 0)
        self._sampled_rows = np.flatnonzero(self._is_sampled)
        self._sampled_positions = suffixes[self._sampled_rows]

    def search(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each `phrases[start:start + length]` and return its first row and match count."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for offset in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero((offset < lengths) & (low < high))
            symbols = phrases[starts[active] + offset]
            low[active], high[active] = self._tree.extend(
                low[active], symbols
            ), self._tree.extend(high[active], symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of `rows` by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            sample_indices = np.searchsorted(self._sampled_rows, rows[is_sampled])
            positions[pending[is_sampled]] = (
                self._sampled_positions[sample_indices] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.step_back(rows[~is_sampled])
            steps = steps + 1
        return positions
