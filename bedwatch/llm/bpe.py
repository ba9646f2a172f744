"""Byte-pair encoding of whole columns of text, with a pair occurrence index.

Texts are cut at white space, and every distinct piece of a batch is encoded
once. All new pieces are merged together: an index maps each adjacent pair
that has a merge rank to all its positions, the lowest active rank is applied
everywhere at once, and only the pairs next to a merge are looked up anew.

The vocabulary is a ``tokenizers`` JSON file of a word-level BPE model: NFC,
lower case, a split into letters, single digits and other signs, bytes shown
as letters, and a suffix that marks the end of a word.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from bedwatch.llm.words import text_buffers, text_chunks, word_hashes, word_spans

#: Text that a task holds as tokens at a time; a longer text is encoded by itself.
ENCODE_BYTES = 1 << 20

#: White space as Unicode defines it; the split pattern of the vocabulary removes it.
_WHITE = r"\t-\r \x85\xa0  -     　"
_SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+|\n")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """What encoding and decoding need of a tokenizer file."""

    def __init__(self, path: str):
        self.key = uuid.uuid4().hex
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.final = np.array([ids[x + suffix] for x in letters], np.int32)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.left, self.right = left.astype(np.int32), right.astype(np.int32)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        texts = {i: x for x, i in [*ids.items(), *self.special.items()]}
        self.texts = [texts.get(i, "") for i in range(max(texts) + 1)]


class Encoder:
    """Encodes and decodes texts; keeps the ids of pieces it has met, up to ``keep`` of them."""

    def __init__(self, vocabulary: Vocabulary, keep: int = 200_000):
        self.v, self.keep = vocabulary, keep
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)).encode() or rb"(?!)")
        shown = [x.encode() + b" " for x in vocabulary.texts]
        self.shown, self.shown_length = np.frombuffer(b"".join(shown), np.uint8), np.array([len(x) for x in shown])
        self.shown_start = np.cumsum(self.shown_length) - self.shown_length
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text's ids begin and end) for UTF-8 ``data`` that begins at ``offsets[0]``."""
        starts, before = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        piece, found = pd.factorize(word_hashes(data, starts))
        first = np.zeros(len(found), np.int64)
        first[piece[::-1]] = np.arange(len(piece) - 1, -1, -1)
        if len(self.known) > self.keep:
            self._forget()
        get, hashes = self.known.get, found.tolist()
        index = np.array([get(h, -1) for h in hashes])
        new = np.flatnonzero(index < 0)
        if len(new):
            bounds = np.append(starts, len(data))
            ends = np.minimum(bounds[first[new] + 1], (offsets - offsets[0])[np.searchsorted(before, first[new], "right")])
            raw = data.tobytes()
            self._learn([raw[a:b].rstrip(b" \t\n\v\f\r") for a, b in zip(starts[first[new]].tolist(), ends.tolist())])
            index[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip([hashes[i] for i in new.tolist()], index[new].tolist()))
        piece = index[piece]
        lengths = self.length[piece]
        total = np.concatenate(([0], np.cumsum(lengths)))
        take = np.repeat(self.start[piece] - total[:-1], lengths)
        take += np.arange(total[-1])
        return self.ids[take], total[before]

    def decode(self, ids: np.ndarray) -> bytes:
        """The ids' entries with a space between them, as decoding without a decoder gives them, in UTF-8."""
        if not len(ids):
            return b""
        lengths = self.shown_length[ids]
        total = np.cumsum(lengths)
        take = np.repeat(self.shown_start[ids] - (total - lengths), lengths)
        take += np.arange(total[-1])
        return self.shown[take].tobytes()[:-1]

    def _learn(self, pieces: list[bytes]) -> None:
        """Appends the ids of ``pieces`` to what is known."""
        total, owner, fixed = len(pieces), None, None
        if any(b"<|" in x for x in pieces):
            pieces, owner, fixed = self._cut_specials(pieces)
        text = (b"\n".join(pieces) + b"\n").decode("utf-8", "replace")
        if not text.isascii():
            # a capital sigma at a word's end is lower-cased as an inner one
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        # every part with a space after it; a part that is a line break ends a piece
        data = np.frombuffer((" ".join(_SPLIT.findall(text.lower())) + " ").encode(), np.uint8)
        letter = (data != 32) & (data != 10)
        piece = np.cumsum(data == 10)[letter]
        last = np.flatnonzero((data[1:] == 32)[letter[:-1]])
        data = data[letter]
        symbols = self.v.inner[data]
        symbols[last] = self.v.final[data[last]]
        self._merge(symbols, last)
        if owner is not None:
            symbols = np.where(fixed[piece] >= 0, fixed[piece], symbols)
            piece = owner[piece]
        left = symbols >= 0
        counts = np.bincount(piece[left], minlength=total)
        begin = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate((self.ids, symbols[left]))
        self.start, self.length = np.concatenate((self.start, begin)), np.concatenate((self.length, counts))

    def _cut_specials(self, pieces: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Pieces cut around special entries, each one's original piece, and the id that replaces it (or -1)."""
        cut: list[tuple[bytes, int, int]] = []
        for k, raw in enumerate(pieces):
            at = 0
            for m in self.special.finditer(raw):
                cut += [(raw[at : m.start()], k, -1), (b"a", k, self.v.special[m[0].decode()])]
                at = m.end()
            cut.append((raw[at:], k, -1))
        texts, owner, fixed = zip(*cut)
        return list(texts), np.array(owner), np.array(fixed, np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.v.keys, keys), len(self.v.keys) - 1)
        return np.where(self.v.keys[at] == keys, self.v.ranks[at], -1)

    def _merge(self, symbols: np.ndarray, last: np.ndarray) -> None:
        """Merges pairs in place; a symbol taken into the one before it becomes -1."""
        size = len(symbols)
        after = np.arange(1, size + 1)
        before = np.arange(-1, size - 1)
        after[last] = size  # no pair crosses the end of a part
        before[last[:-1] + 1] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            """Indexes the pairs that begin at ``at``."""
            ranks = self._rank(symbols[at], symbols[after[at]])
            ranked = ranks >= 0
            at, ranks = at[ranked], ranks[ranked]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, where in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts)):
                if rank in places:
                    places[rank].append(where)
                else:
                    places[rank] = [where]
                    heapq.heappush(active, rank)

        note(np.flatnonzero(after < size))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            a, b = self.v.left[rank], self.v.right[rank]
            at = np.sort(np.concatenate(found)) if len(found) > 1 or a == b else found[0]
            if len(found) > 1 or a == b:
                at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbols[at] == a) & (after[at] < size)]
            at = at[symbols[after[at]] == b]
            if a == b and len(at) > 1:  # in a run of one symbol, every other pair, from the left
                new_run = np.concatenate(([True], after[at[:-1]] != at[1:]))
                runs = np.flatnonzero(new_run)
                at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.v.merged[rank], -1
            following = after[gone]
            after[at] = following
            inside = following < size
            before[following[inside]] = at[inside]
            ahead = before[at]
            ahead = ahead[ahead >= 0]
            note(np.concatenate((ahead, at[inside])))


_ENCODERS: dict[str, Encoder] = {}


def encoder(vocabulary: Vocabulary) -> Encoder:
    """This Python process's encoder for ``vocabulary``, with the pieces it has met in earlier tasks."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary of a tokenizer file (by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``), sent to every executor.

    The file holds a few megabytes however much text there is.
    """
    return spark.sparkContext.broadcast(Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def encoded_chunks(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, where each row's ids begin and end) over a string column; a null text has no ids."""
    data, offsets = text_buffers(texts)
    for first, last in text_chunks(offsets, ENCODE_BYTES):
        ids, bounds = encoder(vocabulary).encode(data[offsets[first] : offsets[last]], offsets[first : last + 1])
        yield first, last, ids, bounds


def encode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, ids) of (doc_id, text): the ids as little-endian unsigned 32-bit integers in a binary column.

    One row per input row, repeated rows and null keys included. A null, empty or blank text has no ids; text that
    looks like a special entry becomes that entry's id. Texts of any length are encoded whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, bounds in encoded_chunks(vocabulary.value, batch.column(1)):
                sizes = pa.py_buffer((bounds * 4).astype("<i4"))
                blob = pa.Array.from_buffers(pa.binary(), last - first, [None, sizes, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), blob], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, ids, text) of what ``encode`` returns: the entries of the ids with a space between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = encoder(vocabulary.value)
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = [known.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """What ``decode(encode(docs))`` returns, in one step: a task then holds one copy of the vocabulary, not two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, bounds in encoded_chunks(vocabulary.value, batch.column(1)):
                known, ids = encoder(vocabulary.value), ids.astype("<u4")
                own = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                texts = pa.array([known.decode(x) for x in own], pa.binary()).cast(pa.string())
                columns = [batch.column(0).slice(first, last - first), pa.array([x.tobytes() for x in own], pa.binary()), texts]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, text string")
