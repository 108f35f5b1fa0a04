"""UTF-8 texts of an Arrow column as flat numpy arrays, and hashes of their words.

A whole batch of texts is one byte array plus offsets, so per-byte work is a handful of
vectorised passes. Work goes through the array in slices of bounded size, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_GAP = np.zeros(256, bool)
IS_GAP[[0x20, *range(0x09, 0x0E)]] = True

_OWN_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_BYTE_VALUES = _OWN_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xD6E8FEB86659FD93)


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another and the offset of each text plus the end. A null is
    an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = 4 * SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column of texts, each of about `most` bytes or a single text."""
    ends = flat_utf8(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end position of every word; words never reach over the end of a text."""
    inside = ~IS_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A-Z in lower case (as written, if `exact`), in text order, and
    per text the number of its first word plus the total."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    values = _OWN_VALUES if exact else _BYTE_VALUES
    first = 0
    power = inverse = np.zeros(0, np.uint64)
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        size = int(ends[last - 1] - begin)
        if len(power) < size:
            power, inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[begin : begin + size]] * power[:size], out=sums[1:])
        low, high = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = mixed((sums[high] - sums[low]) * inverse[low])
        first = last
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def shingle_hashes(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the hashes of all runs of `words` words, repeats included. A shorter text has its
    whole word sequence as its one run; a text without words has none."""
    for part in slices(column, SLICE_BYTES):
        hashes, firsts = word_hashes(*flat_utf8(part))
        count = max(0, len(hashes) - words + 1)
        runs = np.full(count, words, np.uint64)
        for k in range(words):
            runs = mixed(runs + hashes[k : k + count])
        for begin, end in zip(firsts[:-1], firsts[1:], strict=True):
            if end - begin >= words:
                yield runs[begin : end - words + 1]
            else:
                run = np.full(min(1, end - begin), end - begin, np.uint64)
                for k in range(begin, end):
                    run = mixed(run + hashes[k : k + 1])
                yield run
