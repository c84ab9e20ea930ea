"""Vectorized word splitting and hashing for Arrow batches of text."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take about 20x the text size, so batches are processed in slices of this size.
MAX_SLICE_BYTES = 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class WordBatch(NamedTuple):
    """The words of a batch of texts. Text `i` has word indices `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        load = make_uint64_loader(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            load(self.starts, lengths) ^ (lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ load(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window in a text, and the count per text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `word_indices` with single spaces into texts of `counts` words each."""
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words = to_binary_array(self.data, byte_offsets).take(2 * word_indices)
        word_lists = pa.LargeListArray.from_arrays(offsets(counts), words)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordBatch:
    """Split the texts returned by `to_utf8_buffer` into words on ASCII whitespace."""
    in_word = ~is_ascii_whitespace(data)
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
    is_start[boundaries], is_end[boundaries - 1] = (
        in_word[boundaries],
        in_word[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordBatch(
        data, starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, text_offsets)
    )


def make_uint64_loader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that loads up to eight bytes at each (start, length) as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        lambda starts, lengths: uint64_view[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = filled.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """View the bytes between consecutive `byte_offsets` as an Arrow binary array."""
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about `size` bytes, keeping each text whole."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    slice_starts = np.flatnonzero(
        run_start_mask(offsets(lengths)[:-1] // size)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) overlapping steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into a hash for each n-gram of `width` words."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * _GOLDEN_RATIO_64 + right)
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    range_offsets = offsets(counts)
    return np.repeat(starts - range_offsets[:-1], counts) + np.arange(range_offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans, returning the merged starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
