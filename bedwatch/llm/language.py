"""Language identification by unigrams of word pieces, summed over all segmentations.

The pieces are the letter entries of a public vocabulary. Each language has a
probability for every piece. A run of letters can be cut into pieces in many
ways; its probability is the sum over all of them, worked out from left to
right. A text's language is the one that makes its runs most probable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.bpe import Vocabulary, byte_letters
from bedwatch.llm.words import text_buffers, text_chunks, word_hashes, word_spans

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 8 << 20
#: Words whose probability is worked out together.
_WORDS = 20_000
#: Forward values are brought back to one after so many letters, so that a run of any length has a probability.
_RESCALE = 8


def letter_pieces(vocabulary: Vocabulary) -> list[str]:
    """All entries made of letters only, in lower case and without marks of a word's end."""
    byte = {ord(x): b for b, x in enumerate(byte_letters())}
    found = set()
    for entry in vocabulary.texts:
        try:
            text = bytes(byte[ord(x)] for x in entry.removesuffix("</w>")).decode().lower()
        except (KeyError, UnicodeDecodeError):
            continue
        if regex.fullmatch(r"\p{L}+", text):
            found.add(text)
    return sorted(found)


def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    table = np.zeros(0x110000, bool)
    table[[ord(x) for x in regex.findall(r"\p{L}", "".join(map(chr, range(0x110000))))]] = True
    return table


class Pieces:
    """Finds pieces in many words at once; number 0 is any single letter that is not a piece."""

    def __init__(self, pieces: list[str]):
        self.is_letter, self.tables = _letter_table(), []
        self.longest, self.count = max(map(len, pieces), default=1), len(pieces) + 1
        for size in range(1, self.longest + 1):
            own = [i for i, x in enumerate(pieces) if len(x) == size]
            hashes = np.zeros(len(own), np.uint64)
            for k in range(size):
                hashes = self._longer(hashes, np.array([ord(pieces[i][k]) for i in own], np.uint64))
            order = np.argsort(hashes)
            self.tables.append((hashes[order], np.array(own, np.int64)[order] + 1))

    @staticmethod
    def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (hashes + letters + np.uint64(1)) * _FACTOR

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(word of each run of letters, its length; run of each piece found anywhere, where in the run it ends, its length, its number)."""
        text = (b"\n".join(words) + b"\n").decode("utf-8", "replace").lower()
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.flatnonzero(np.diff(self.is_letter[letters], prepend=False))  # a line break comes last
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        word = np.searchsorted(np.flatnonzero(letters == 10), starts)
        run = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, left, value = starts[run] + place, sizes[run] - place, np.zeros(len(run), np.uint64)
        found = []
        for size, (hashes, numbers) in enumerate(self.tables, 1):
            if size > 1:
                enough = left >= size
                run, place, at, left, value = (x[enough] for x in (run, place, at, left, value))
            value = self._longer(value, letters[at + (size - 1)].astype(np.uint64))
            if size > 1 and not len(hashes):
                continue
            number = np.zeros(len(value), np.int64)
            if len(hashes):
                slot = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                number = np.where(hashes[slot] == value, numbers[slot], 0)
            here = np.flatnonzero(number) if size > 1 else slice(None)
            found.append((run[here], place[here] + size, np.full(len(run[here]), size), number[here]))
        return word, sizes, *(np.concatenate(x) for x in zip(*found))


class LanguageModel:
    """``chances`` has a row per piece and a column per language."""

    def __init__(self, pieces: Pieces, languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances
        self.known: dict[int, int] = {}
        self.logs = np.zeros((0, len(languages) + 1))

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word per language, all segmentations of its runs summed, and its number of letters."""
        word, sizes, run, end, length, number = self.pieces.find(words)
        out = np.zeros((len(words), len(self.languages) + 1))
        if not len(sizes):
            return out
        order = np.lexsort((run, end))
        run, end, length, number = run[order], end[order], length[order], number[order]
        heads = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(end, prepend=0) != 0))  # a run's first piece that ends there
        steps = np.searchsorted(end[heads], np.arange(1, sizes.max() + 2))
        heads = np.append(heads, len(run))
        kept = self.pieces.longest  # the last so many places of each run are enough
        ways, logs = np.zeros((kept, len(sizes), len(self.languages))), np.zeros((len(sizes), len(self.languages)))
        ways[0] = 1
        for k in range(1, len(steps)):
            own = heads[steps[k - 1] : steps[k]]
            a, b = own[0], heads[steps[k]]
            live = run[own]
            now = np.add.reduceat(ways[(k - length[a:b]) % kept, run[a:b]] * self.chances[number[a:b]], own - a)
            ways[k % kept, live] = now
            if k % _RESCALE == 0:
                ways[:, live] /= now
                logs[live] += np.log(now)
        logs += np.log(ways[sizes % kept, np.arange(len(sizes))])
        np.add.at(out, word, np.column_stack((logs, sizes)))
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of each text per language, and its number of letters."""
        code, found, words, before = distinct_words(data, offsets)
        if len(self.known) > 1_000_000:
            self.known, self.logs = {}, self.logs[:0]
        hashes = found.tolist()
        index = np.fromiter((self.known.get(h, -1) for h in hashes), np.int64, len(hashes))
        new = np.flatnonzero(index < 0)
        if len(new):
            index[new] = len(self.logs) + np.arange(len(new))
            self.known.update(zip(found[new].tolist(), index[new].tolist()))
            self.logs = np.concatenate([self.logs, *(self.word_logs(words(new[k : k + _WORDS])) for k in range(0, len(new), _WORDS))])
        total = np.zeros((len(offsets) - 1, self.logs.shape[1]))
        full = np.flatnonzero(np.diff(before))
        if len(full):
            total[full] = np.add.reduceat(self.logs[index[code]], before[full])
        return total


def distinct_words(data: np.ndarray, offsets: np.ndarray):
    """(number of each word, hashes by number, a function from numbers to words, words before each text)."""
    starts, before = word_spans(data, offsets)
    code, found = pd.factorize(word_hashes(data, starts))
    first = np.zeros(len(found), np.int64)
    first[code[::-1]] = np.arange(len(code) - 1, -1, -1)
    bounds, own = np.append(starts, len(data)), offsets - offsets[0]

    def words(numbers: np.ndarray) -> list[bytes]:
        at = first[numbers]
        ends = np.minimum(bounds[at + 1], own[np.searchsorted(before, at, "right")])
        return [data[a:b].tobytes().rstrip(b" \t\n\v\f\r") for a, b in zip(starts[at].tolist(), ends.tolist())]

    return code, found, words, before


def train(docs: DataFrame, vocabulary: Vocabulary) -> LanguageModel:
    """Piece probabilities per language from every text of ``docs`` (text, lang) with a language."""
    pieces = Pieces(letter_pieces(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            langs, names = pd.factorize(batch.column(1).to_pandas())
            for first, last in text_chunks(offsets, CHUNK):
                code, found, words, before = distinct_words(data[offsets[first] : offsets[last]], offsets[first : last + 1])
                own = np.repeat(langs[first:last], np.diff(before))
                languages = np.unique(own).tolist()
                times = [np.bincount(code[own == k], minlength=len(found)).astype(float) for k in languages]
                for block in range(0, len(found), _WORDS):
                    some = np.arange(block, min(block + _WORDS, len(found)))
                    word, _, run, _, _, number = shared.value.find(words(some))
                    for k, often in zip(languages, times):
                        sums = total.setdefault(names[k], np.zeros(shared.value.count))
                        sums += np.bincount(number, often[some][word[run]], len(sums))
        for name, sums in total.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(sums[at])], ["lang", "piece", "times"])

    rows = docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, piece long, times double")
    table = rows.groupBy("lang", "piece").agg(F.sum("times").alias("times")).toPandas()  # languages times pieces at most
    languages = sorted(table["lang"].unique())
    chances = np.full((pieces.count, len(languages)), 0.5)
    chances[table["piece"], np.searchsorted(languages, table["lang"])] += table["times"]
    return LanguageModel(pieces, languages, chances / chances.sum(0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the chance of that language among those learnt. A null text, or one without a letter, is ``und`` with 0, and
    so is every text when no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, "und"], object)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in text_chunks(offsets, CHUNK):
                total = own.scores(data[offsets[first] : offsets[last]], offsets[first : last + 1])
                logs, letters = total[:, :-1], total[:, -1]
                if not own.languages:
                    logs, letters = np.zeros((len(total), 1)), np.zeros(len(total))
                best, some = logs.argmax(1), letters > 0
                score = np.where(some, 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1), 0.0)
                columns = [batch.column(0).slice(first, last - first), pa.array(names[np.where(some, best, -1)], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
