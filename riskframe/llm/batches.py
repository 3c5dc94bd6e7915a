"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# 2**64 divided by the golden ratio: an odd multiplier that propagates every input bit into the high bits.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_SPACE = 0x20


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table for `split_words` that lowercases A-Z and maps `separators` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts. The tokens of text i are `tokens[offsets[i]:offsets[i + 1]]`.

    `starts` and `ends` are the tokens' byte offsets in the buffer returned by `flatten_to_bytes`.
    """

    tokens: pa.LargeBinaryArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the start offset of each text in the concatenated bytes, followed by the total length."""
    return lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text. An oversized text gets its own slice."""
    offsets = byte_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `compute` on slices, so that its memory use does not grow with batch size."""

    @arrow_udf(result_type)
    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[row_slice])
                for row_slice in slice_by_bytes(texts, max_bytes)
            ]
        )

    # Mark as nondeterministic, or Catalyst would re-evaluate the UDF for every filter on its result.
    return compute_in_slices.asNondeterministic()


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return bytes(data[offsets[0] : offsets[-1]]) if data else b"", offsets - offsets[0]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize `texts` into words using a table from `build_translation_table`."""
    data, offsets = flatten_to_bytes(texts)
    data = data.translate(translation_table)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(data, np.uint8) != _SPACE
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.replace(b" ", b"")),
    ]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return TokenizedTexts(tokens, np.searchsorted(starts, offsets), starts, ends)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_end_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking the last element of each run, given the mask of run starts."""
    return np.concatenate([is_run_start[1:], is_run_start[:1]])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
