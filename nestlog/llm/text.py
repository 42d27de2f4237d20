"""Words and their hashes, taken from Arrow string columns without making a
Python object for each word.

A block of documents is one array of UTF-8 bytes plus the offset at which each
document starts. Words are runs of bytes of a class; a run never crosses from
one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_HASHED_AT_ONCE = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes other than white space, as in [^\x20\x09-\x0D].
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Letters, digits and everything beyond ASCII, as in
# [^\x00-\x2F\x3A-\x60\x7B-\x7F] after lower-casing.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its len + 1 offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of whole rows of about ``size`` text bytes,
    each with the bytes and offsets of its text."""
    for batch in batches:
        data, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + size, side="left"))
            end = min(max(end, row + 1), batch.num_rows)
            lo, hi = offsets[row], offsets[end]
            yield batch.slice(row, end - row), data[lo:hi], offsets[row : end + 1] - lo
            row = end


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one kind other than 0, cut where a
    document starts."""
    edge = np.zeros(len(kind) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    inside = kind != 0
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal only for equal values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, _HASHED_AT_ONCE + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, from sums over a stretch of
    the data that all its runs share."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    cuts = np.searchsorted(starts, np.arange(0, len(data), _HASHED_AT_ONCE))
    for a, b in zip(cuts, [*cuts[1:], len(starts)], strict=True):
        if a == b:
            continue
        lo, hi = starts[a], ends[a:b].max()
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * _power(_BASE, hi - lo), out=sums[1:])
        first = starts[a:b] - lo
        out[a:b] = (sums[ends[a:b] - lo] - sums[first]) * _power(_INVERSE, hi - lo)[first]
    return mix(out)


def words(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the lower-cased words of a block, and the
    index of each document's first word (one more at the end)."""
    data = LOWER[data]
    starts, ends = runs(kind[data], offsets)
    return run_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values, in order."""
    out = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + len(out)]
    return mix(out)


def inner_windows(first: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the windows of ``n`` words that stay inside one document.

    ``first`` holds the index of each document's first word, and the number
    of words at the end.
    """
    counts = np.maximum(np.diff(first) - n + 1, 0)
    return spread(first[:-1], counts)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` values from each start."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` bytes from every position."""
    out = np.empty(max(len(data) - n + 1, 0), np.uint64)
    for lo in range(0, len(out), _HASHED_AT_ONCE):
        part = data[lo : lo + _HASHED_AT_ONCE + n - 1].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _power(_BASE, len(part)))])
        m = len(part) - n + 1
        out[lo : lo + m] = (sums[n:] - sums[:-n]) * _power(_INVERSE, m)
    return mix(out)


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values, where each is found first, and the index of
    every value among them."""
    # The high bits of a value and its place share one number, which sorts
    # faster than an index does. Values that differ only in the other bits are
    # put in order afterwards.
    low = np.uint64((1 << max(len(values) - 1, 1).bit_length()) - 1)
    placed = np.sort((values & ~low) | np.arange(len(values), dtype=np.uint64))
    order = (placed & low).astype(np.int64)
    in_order = values[order]
    done = 0
    for at in np.flatnonzero(in_order[1:] < in_order[:-1]):
        if at >= done:
            begin = np.searchsorted(placed, placed[at] & ~low)
            done = np.searchsorted(placed, placed[at] | low, side="right")
            part = order[begin:done]
            order[begin:done] = part[np.argsort(values[part], kind="stable")]
            in_order[begin:done] = values[order[begin:done]]
    new = np.ones(len(values), bool)
    new[1:] = in_order[1:] != in_order[:-1]
    index = np.empty(len(values), np.int64)
    index[order] = np.cumsum(new) - 1
    return in_order[new], order[new], index
