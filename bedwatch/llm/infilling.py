"""Fill-in-the-middle training texts, cut at units found in a wavelet matrix.

Every byte of a chunk of texts has a class: inside a character, or the start of
a character, a word or a line. A wavelet matrix over the classes counts those
before any byte, so a text's length in units is a difference of two counts, and
a cut after k units is found by bisection on the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.words import text_buffers, text_chunks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Classes of bytes, and the ones that begin each kind of unit.
_INSIDE, _CHARACTER, _WORD, _LINE, _LINE_AND_WORD = range(5)
UNITS = {
    "characters": (_CHARACTER, _WORD, _LINE, _LINE_AND_WORD),
    "words": (_WORD, _LINE_AND_WORD),
    "lines": (_LINE, _LINE_AND_WORD),
}
CHUNK_BYTES = 1 << 20
_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Bits:
    """Bits with a count of the ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.packed = np.append(np.packbits(bits), np.uint8(0))
        self.before = np.cumsum(_ONES[self.packed], dtype=np.int64) - _ONES[self.packed]

    def ones(self, at: np.ndarray) -> np.ndarray:
        byte = at >> 3
        return self.before[byte] + _ONES[self.packed[byte].astype(np.int64) >> (8 - (at & 7))]


class WaveletMatrix:
    """Small numbers with a count of each before any place."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bit = (values >> level & 1).astype(bool)
            self.levels.append((level, _Bits(bit), int(len(bit) - bit.sum())))
            values = np.concatenate((values[~bit], values[bit]))

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each place in ``at``."""
        begin, end = np.zeros(1, np.int64), at
        for level, bits, zeros in self.levels:
            if value >> level & 1:
                begin, end = zeros + bits.ones(begin), zeros + bits.ones(end)
            else:
                begin, end = begin - bits.ones(begin), end - bits.ones(end)
        return end - begin


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that begin at ``offsets`` (the last one is the end)."""
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    space = _IS_SPACE[data]
    word, line = ~space, np.zeros(len(data), bool)
    word[1:] &= space[:-1]
    line[1:] = data[:-1] == 10
    word[heads], line[heads] = ~space[heads], True
    return np.where(data & 0xC0 == 0x80, _INSIDE, _CHARACTER + word + 2 * line).astype(np.uint8)


class Cuts:
    """Units of the texts in a chunk: how many there are, and where a number of them ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, units: str):
        self.matrix, self.classes = WaveletMatrix(byte_classes(data, offsets), 3), UNITS[units]
        self.start, self.end = offsets[:-1], offsets[1:]
        self.first = self.begun(self.start)
        self.sizes = self.begun(self.end) - self.first

    def begun(self, at: np.ndarray, classes: tuple[int, ...] | None = None) -> np.ndarray:
        """How many units begin before each place."""
        return sum(self.matrix.rank(c, at) for c in classes or self.classes)

    def characters(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.begun(end, UNITS["characters"]) - self.begun(begin, UNITS["characters"])

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place where each text's first ``units`` units end and the next one begins."""
        low, high = self.start.copy(), self.end.copy()  # fewer than units + 1 begin before low; at least as many before high + 1
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.begun(middle + 1) - self.first > units
            high = np.where(enough & (low < high), middle, high)
            low = np.where(enough | (low >= high), low, middle + 1)
        return np.where(units == 0, self.start, np.where(units >= self.sizes, self.end, low))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, units: str = "characters", seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every text of (doc_id, text) cut in three, with the middle moved to the end.

    Both cuts fall between ``units`` (characters, words or lines) and depend on the seed and doc_id only. ``rate``
    percent of the texts are cut, ``suffix_first`` percent of those with the suffix first. Columns: ``doc_id``, ``n``
    (units), ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: as it was),
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output``.

    One row per input row, repeated rows included; rows without an id share their draws. A null text counts as empty.
    Empty texts, and those that hold one of the marks, stay plain. Texts are never shortened; no documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            numbers = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for first, last in text_chunks(offsets, CHUNK_BYTES):
                yield _moved(batch.column(0).slice(first, last - first), data[offsets[first] : offsets[last]],
                             offsets[first : last + 1] - offsets[first], numbers[:, first:last])

    def _moved(doc_id: pa.Array, data: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        cuts, raw = Cuts(data, offsets, units), data.tobytes()
        one, two = numbers[0] % (cuts.sizes + 1), numbers[1] % (cuts.sizes + 1)
        left, right = cuts.after(np.minimum(one, two)), cuts.after(np.maximum(one, two))
        plain = (numbers[2] % 100 >= rate) | (cuts.start == cuts.end)
        swapped = numbers[3] % 100 < suffix_first
        p, s, m = (x.encode() for x in MARKS)
        form, output = [], []
        for a, b, c, d, same, swap in zip(*(x.tolist() for x in (cuts.start, left, right, cuts.end, plain, swapped))):
            text = raw[a:d]
            if same or p in text or s in text or m in text:
                form.append("plain")
                output.append(text)
            else:
                form.append("spm" if swap else "psm")
                before = (s, raw[c:d], p, raw[a:b]) if swap else (p, raw[a:b], s, raw[c:d])
                output.append(b"".join((*before, m, raw[b:c])))
        cut = np.array([x != "plain" for x in form], bool)
        sizes = [pa.array(x, mask=~cut) for x in (cuts.characters(cuts.start, left), cuts.characters(left, right))]
        texts = pa.array(output, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([doc_id, pa.array(cuts.sizes), pa.array(form, pa.string()), *sizes, texts], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = docs.select("doc_id", "text", *(x.alias(f"draw{k}") for k, x in enumerate(draws(F.col("doc_id"), seed))))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(*(F.get(part, F.lit(k)) for k in (1, 3, 2))))
            .when(form == "spm", F.concat(*(F.get(part, F.lit(k)) for k in (2, 3, 1))))
            .otherwise(output))
