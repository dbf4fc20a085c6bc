"""Word spans and hashes of many texts at once: numpy passes over the bytes of Arrow strings.

Texts are read as UTF-8 bytes, whole, in slices of some megabytes, so memory follows the
slice or the longest single text. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)

SPACE = np.zeros(256, bool)
SPACE[list(SPACE_BYTES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SHORT = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 14, _STEP, np.uint64))
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_HEADS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_slices(texts: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, bounds): row ``first + i`` is ``bytes[bounds[i]:bounds[i + 1]]``.

    A slice has at least one row and otherwise at most ``limit`` bytes; null texts are empty.
    """
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    first = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), len(chunk))
            yield first + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += len(chunk)


def runs(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of the longest runs of ``member`` bytes that stay within a row;
    row ``i`` has the runs ``first[i]`` to ``first[i + 1]``."""
    edge = np.zeros(len(member) + 1, bool)
    edge[bounds] = True
    start, end = member.copy(), member.copy()
    start[1:] &= ~member[:-1] | edge[1:-1]
    end[:-1] &= ~member[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result; distinct stay distinct."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each span; no span is empty.

    Short spans are read eight bytes at a time, all spans at once; long ones by a
    polynomial over their bytes.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mixed((eight[starts] & _HEADS[np.minimum(lengths, 8)])
                   ^ mixed(lengths.astype(np.uint64)))
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT, 8):
        if not len(rest):
            return hashes
        left = np.minimum(lengths[rest] - done, 8)
        hashes[rest] = mixed(hashes[rest] * _STEP + (eight[starts[rest] + done] & _HEADS[left]))
        rest = rest[lengths[rest] > done + 8]
    if len(rest):
        sizes = lengths[rest]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        values = data[place + np.repeat(starts[rest], sizes)].astype(np.uint64) + np.uint64(1)
        values *= _POWERS[place & (len(_POWERS) - 1)]
        values = np.add.reduceat(values, first)
        hashes[rest] = mixed(hashes[rest] * _STEP + values)
    return hashes


def window_hashes(words: np.ndarray, first: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, places) of all windows of ``size`` words, row by row; ``places`` has the
    number of each window's first word.

    A row with fewer words, but not none, has one window: all its words.
    """
    counts = np.diff(first)
    n = len(words)
    whole = np.zeros(n, np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(n)  # words from here to the row's end
    factor = np.uint64(1)
    for step in range(min(size, n)):
        part = words[step:] * factor
        if (counts < size).any():
            part = np.where(left[:n - step] > step, part, np.uint64(0))
        whole[:n - step] += part
        factor = np.uint64((int(factor) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    keep = left >= size
    keep[first[:-1][(counts > 0) & (counts < size)]] = True
    places = np.flatnonzero(keep)
    hashes = mixed(whole[places] + np.minimum(left[places], size).astype(np.uint64))
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return hashes, np.concatenate([[0], np.cumsum(windows)]), places


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def repeated(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once in their row."""
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = mixed(values + rows * np.uint64(0xA0761D6478BD642F))
    ranked = np.sort(keys)
    again = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def distinct_counts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different values each row has."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return row_sums(new, first)
