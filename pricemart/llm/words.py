"""Vectorised word and shingle hashes of whole texts, straight from Arrow buffers.

A word is a run of bytes other than white space (space and U+0009 to U+000D), compared
without regard to the case of A-Z. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together until they hold so many bytes; a longer text stands alone.
RUN_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20_240_607))


def _odd(n: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _odd(256)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[[32, 9, 10, 11, 12, 13]] = 0
_STEP = _odd(1)[0]
_PLACE = _odd(32)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(256)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs: (index of the first text, bytes, text bounds).

    ``bounds`` has one entry more than the run has texts. Null texts count as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    ends = np.frombuffer(at, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a run; also give the bounds of each text's words."""
    value = _BYTE[data]
    black = value != 0
    start = black.copy()
    start[1:] &= ~black[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    start[firsts] = black[firsts]
    begins = np.flatnonzero(start)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(begins, append=len(data))
    place = np.arange(begins[0], len(data)) - np.repeat(begins, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    sums = np.add.reduceat(value[begins[0] :] * powers[place], begins - begins[0])
    return mixed(sums), np.searchsorted(begins, bounds)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash each ``k`` words in a row; fewer words than ``k`` count as one shingle."""
    n = len(words)
    if not n:
        return words
    wide = min(n, k)
    out = np.full(n - wide + 1, wide, dtype=np.uint64)
    for i in range(wide):
        out += words[i : n - wide + 1 + i] * _PLACE[i % len(_PLACE)] * np.uint64(2 * (i // len(_PLACE)) + 1)
    return mixed(out)


def rows_of_longs(rows: list[np.ndarray]) -> pa.Array:
    """A list column of 64-bit integers, one list for each array."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))
