"""Words of text columns as 64-bit hashes, computed over whole Arrow batches.

Words are maximal runs of bytes other than space and the controls 0x09 to 0x0D. A batch's texts
lie in one UTF-8 buffer, so numpy finds and hashes all of its words together; no Python object
is made per word. Memory is a small multiple of the texts in hand, whose size is bounded by
``GROUP_BYTES`` unless a single text is longer.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken together until they hold this many bytes; hashing then runs in blocks.
GROUP_BYTES = 2 << 20
BLOCK_BYTES = 1 << 15

_SEPARATORS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray  # the bytes of these texts
    rows: np.ndarray  # row i is data[rows[i - first]:rows[i - first + 1]]
    starts: np.ndarray  # byte position of each word in ``data``
    ends: np.ndarray
    hashes: np.ndarray  # uint64, equal for equal words
    bounds: np.ndarray  # words of row i are bounds[i - first] to bounds[i - first + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[_SEPARATORS] = True
# With punctuation as separators, words are runs of ASCII letters and digits and non-ASCII bytes.
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes over the bytes of each word, from prefix sums modulo 2**64."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers(_BASE, BLOCK_BYTES), _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)
    i = 0
    while i < len(starts):
        origin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1]) - origin
        if size > len(up):  # one word longer than a block
            up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + size]] * up[:size], out=sums[1:])
        s = starts[i:j] - origin
        hashes[i:j] = (sums[ends[i:j] - origin] - sums[s]) * down[s]
        i = j
    return mix(hashes)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the byte offsets of its rows; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def row_groups(offsets: np.ndarray, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive rows taken together up to ``group_bytes``; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def words_of(texts: pa.Array, lower: bool = False, plain: bool = False, group_bytes: int = GROUP_BYTES) -> Iterator[Words]:
    """The words of every text, a bounded group of rows at a time.

    ``lower`` folds A-Z first; ``plain`` also separates words at ASCII punctuation.
    """
    if len(texts) == 0:
        return
    buffer, offsets = text_buffer(texts)
    for first, last in row_groups(offsets, group_bytes):
        data = buffer[offsets[first] : offsets[last]]
        if lower:
            data = _LOWER[data]
        rows = offsets[first : last + 1] - offsets[first]
        inside = ~(_PUNCTUATION if plain else _SEPARATOR)[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = rows[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, last, data, rows, starts, ends, _word_hashes(data, starts, ends), np.searchsorted(starts, rows))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; the caller discards those that cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if size <= 8:
        out = hashes[:n].copy()
        for k in range(1, size):
            out = mix(out * np.uint64(_BASE) + hashes[k : k + n])
        return out
    up, down = _powers(_BASE, len(hashes)), _powers(pow(_BASE, -1, 1 << 64), n)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down)


def window_rows(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each window start over all words, its row, or -1 where the window leaves its row."""
    n = int(bounds[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    return np.where(np.arange(n) + size <= bounds[rows + 1], rows, -1)
