"""NumPy views of text batches, for vectorized byte- and word-level processing within tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BATCH_BYTES = 2 * 2**20
ROW_OVERHEAD_BYTES = 64
LONG_SPAN_THRESHOLD = 64
# An odd multiplier with good bit mixing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Half-open code point ranges. General, CJK and full-width punctuation:
WIDE_PUNCTUATION_RANGES = (
    (0x2000, 0x2080),
    (0x3000, 0x3040),
    (0xFF00, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF5B, 0xFF66),
)
# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han, and the rarer Han characters.
UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_to_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_column(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into slices small enough to process with several per-byte arrays in memory."""
    return slice_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def read_uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, up to `padding` past the end. The data is zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


class Texts(NamedTuple):
    """Texts concatenated into one byte buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Extract the given byte ranges as a binary column."""
        parts = [
            self.data[concat_ranges(starts[chunk], sizes[chunk])]
            for chunk in slice_by_size(sizes, BATCH_BYTES)
        ]
        return Texts(
            np.concatenate([self.data[:0], *parts]), sizes_to_offsets(sizes)
        ).to_arrow()

    def words(self, word_mask: np.ndarray, *breaks: np.ndarray) -> "Words":
        """Return the maximal runs of bytes flagged by `word_mask`, split at text boundaries and at `breaks`."""
        padded_mask = np.concatenate([[False], word_mask, [False]])
        is_boundary = padded_mask[1:] != padded_mask[:-1]
        is_boundary[np.concatenate([self.bounds, *breaks])] = True
        starts = np.flatnonzero(is_boundary & padded_mask[1:])
        ends = np.flatnonzero(is_boundary & padded_mask[:-1])
        return Words(
            self.data, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )


class Words(NamedTuple):
    """Word spans within `data`. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        windows = read_uint64_windows(self.data)
        hashes = mix64(
            (windows[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_SPAN_THRESHOLD, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                + (
                    windows[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxh64_intdigest(
                self.data[self.starts[i] : self.starts[i] + sizes[i]]
            )
        return mix64(hashes)


def decode_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offsets. Nulls are treated as empty."""
    code_points = np.frombuffer(
        str(Texts.of(column).data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(column).fill_null(0).to_numpy())


def _in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1


def plain_words(column: pa.Array) -> Words:
    """Split each text into lowercase words, dropping whitespace and punctuation.

    In scripts written without spaces, each character counts as a word.
    """
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = LETTER_OR_DIGIT[texts.data]
    # UTF-8 encodes U+0080 to U+00BF as C2 plus one byte. Lead bytes from E0 start three-byte characters; from F0, four.
    latin1_starts = np.flatnonzero(data == 0xC2)
    wide_starts = np.flatnonzero(data >= 0xE0)
    sizes = 3 + (data[wide_starts] >= 0xF0)
    code_points = np.frombuffer(
        str(data[concat_ranges(wide_starts, sizes)], "utf-8").encode("utf-32-le"), "<u4"
    )
    is_punct = _in_ranges(code_points, WIDE_PUNCTUATION_RANGES)
    is_unspaced = _in_ranges(code_points, UNSPACED_SCRIPT_RANGES)
    word_mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                concat_ranges(wide_starts[is_punct], sizes[is_punct]),
            ]
        )
    ] = False
    return texts.words(
        word_mask, wide_starts[is_unspaced], (wide_starts + sizes)[is_unspaced]
    )


class HashIndex:
    """Looks up 64-bit hashes in sorted keys. Optimized for rare matches: a bitmap prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = 2 ** min(len(keys).bit_length() + 5, 26) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in `keys`, and the index of the first matching key for each."""
        candidates = np.flatnonzero(self._occupied[hashes.view(np.int64) & self._mask])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
