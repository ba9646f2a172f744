"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``
in UTF-8), with A to Z lower-cased. Hashing works on the Arrow buffer of a
string column, so no Python string is made per text or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 18

_SPACES = np.array([9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), _SPACES)
_BASE = 0x5851F42D4C957F2D


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def text_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, rows, row + 60_000)
        yield row, end
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of each word, number of words before each text); ``data`` begins at ``offsets[0]``."""
    bounds = offsets - offsets[0]
    space = _IS_SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[heads] = ~space[heads]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash per word, equal for equal lower-cased bytes."""
    out = np.zeros(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # in blocks that fit the processor's cache
        begin = starts[word]
        end = max(word + 1, int(np.searchsorted(starts, begin + _BLOCK_BYTES)))
        stop = starts[end] if end < len(starts) else len(data)
        own = starts[word:end] - begin
        lengths = np.diff(own, append=stop - begin)
        place = np.arange(stop - begin, dtype=np.int64)
        place -= np.repeat(own, lengths)
        powers = np.full(int(lengths.max()), _BASE, np.uint64)
        powers[0] = 1
        values = _VALUES[data[begin:stop]]
        values *= np.cumprod(powers, dtype=np.uint64)[place]
        out[word:end] = np.add.reduceat(values, own)
        word = end
    return mix(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, words before each text) of rows ``first`` to ``last``."""
    part = data[offsets[first] : offsets[last]]
    starts, before = word_spans(part, offsets[first : last + 1])
    return word_hashes(part, starts), before
