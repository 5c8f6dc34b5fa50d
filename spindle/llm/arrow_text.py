"""Text columns of Arrow batches as NumPy byte arrays, and hashes of their words.

Words are runs of anything but blank, tab, line feed, vertical tab, form feed
and carriage return. A word's hash is a polynomial in its bytes modulo 2**64,
taken from one running sum over the whole batch, so no Python code runs per
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text turned into arrays at a time; arrays take about fifty times as much.
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WHITE = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), _WHITE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``PIECE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null as empty) and each row's first byte, with the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _sections(data: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut between words into sections of about ``PIECE_BYTES``, so long texts need no more memory."""
    start = 0
    while start < len(data):
        stop = start + 2 * PIECE_BYTES
        if stop < len(data):
            while stop < len(data):
                found = np.flatnonzero(space[data[stop : stop + 4096]])
                if len(found):
                    stop += int(found[0])
                    break
                stop += 4096
        stop = min(stop, len(data))
        yield start, stop
        start = stop


def words(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = IS_SPACE, stem: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of all words in order; ``bounds`` are where texts begin, with the end.

    A to Z hash like a to z. Bytes marked in ``space`` part words. ``stem`` hashes only
    so many bytes from the start of a word.
    """
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    hashes, begins, ends = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lo, hi in _sections(data, space):
        part = data[lo:hi]
        between = space[part]
        opens = ~between
        opens[1:] &= between[:-1] | first[lo + 1 : hi]
        closes = ~between
        closes[:-1] &= between[1:] | first[lo + 1 : hi]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(FOLDED_VALUES[part] * up[:-1], out=total[1:])
        hashed = np.minimum(end, start + stem) if stem else end
        hashes.append(mix((total[hashed] - total[start]) * down[start]))
        begins.append(start + lo)
        ends.append(end + lo)
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)


def word_hashes(texts: pa.Array, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row where its words begin, with the end."""
    data, bounds = utf8(texts)
    hashes, begins, _ = words(data, bounds, stem=stem)
    return hashes, np.searchsorted(begins, bounds)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    Letters A to Z count as lower case.
    """
    hashes, bounds = word_hashes(texts)
    joined = hashes[: max(0, len(hashes) - size + 1)]
    for i in range(1, size):
        joined = mix(joined * np.uint64(_BASE) + hashes[i : len(joined) + i])
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(joined[start : end - size + 1])
        elif end == start:
            yield joined[:0]
        else:
            whole = np.uint64([end - start])
            for i in range(start, end):
                whole = mix(whole * np.uint64(_BASE) + hashes[i : i + 1])
            yield whole
