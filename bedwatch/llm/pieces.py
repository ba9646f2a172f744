"""SentencePiece byte-pair encoding of whole columns of text, from a table of last tokens.

Merging pairs of highest score first gives every prefix of a text exactly one
encoding, and that encoding without its last token is the encoding of a shorter
prefix. So one token per prefix is enough. An automaton finds the pieces that
end at a position; the piece that belongs there is the one that was merged in
full before anything could join it to the last token of the prefix before it.
The ids are then read off backwards from the end.

No piece of the model has white space after another sign, so a text is cut
before each gap and every distinct cut is encoded once.
"""

from __future__ import annotations

import codecs
import os
import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from bedwatch.llm.words import text_buffers, text_chunks

SPACE = "▁"
_UNKNOWN = " ⁇ "
_NEVER = 1 << 60
#: Text that a task holds as tokens at a time; a longer text is encoded by itself.
CHUNK_BYTES = 1 << 19
#: Cuts and pairs of tokens that a Python process remembers, and the longest cut among them.
_KEPT, _KEPT_LENGTH = 200_000, 64

codecs.register_error("each byte", lambda error: ("�", error.start + 1))


class PieceVocabulary:
    """The pieces of a SentencePiece model file: byte-pair encoding with a piece for every byte."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        self.key = uuid.uuid4().hex
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError(f"{path} has no piece for every byte")
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in special}
        #: Pieces merge in order of score, the highest first; equal scores from left to right.
        order = {score: k for k, score in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: order[model.get_score(i)] for piece, i in self.ids.items()}
        shown = [b""] * len(every)
        for piece, i in self.ids.items():
            shown[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            shown[i] = bytes([b])
        shown[model.unk_id()] = _UNKNOWN.encode()
        self.shown = shown
        self.separable = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)


class PieceEncoder:
    """Encodes and decodes texts; remembers cuts and pairs it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.v = vocabulary
        self.pieces = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.cuts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if vocabulary.separable else "(?s).+")
        self.known: dict[str, bytes] = {}
        self.merges: dict[str, list[tuple[int, str, str]] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.length = np.array([len(x) for x in vocabulary.shown])
        self.start = np.cumsum(self.length) - self.length
        self.shown = np.frombuffer(b"".join(vocabulary.shown), np.uint8)
        self.spaced = np.zeros(len(self.length), bool)
        self.spaced[[i for piece, i in vocabulary.ids.items() if piece[0] == SPACE]] = True

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        if not text:
            return b""
        found, known = [], self.known
        for cut in self.cuts.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(cut)
            if ids is None:
                ids = np.array(self._ids(cut), np.int32).tobytes()
                if len(cut) <= _KEPT_LENGTH:
                    if len(known) >= _KEPT:
                        known.clear()
                    known[cut] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before a text."""
        ids = ids[self.length[ids] > 0]
        if not len(ids):
            return ""
        lengths = self.length[ids]
        total = np.cumsum(lengths)
        take = np.repeat(self.start[ids] - (total - lengths), lengths)
        take += np.arange(total[-1])
        return self.shown[take].tobytes()[int(self.spaced[ids[0]]) :].decode("utf-8", "each byte")

    def _ids(self, text: str) -> list[int]:
        """The ids of one cut, from the last token of each of its prefixes."""
        last = [""] * (len(text) + 1)
        for end, piece in self.pieces.iter(text):
            end += 1
            if not last[end] and self._follows(last[end - len(piece)] or text[max(0, end - len(piece) - 1) : end - len(piece)], piece):
                last[end] = piece
        ids, end = [], len(text)
        while end:
            piece = last[end] or text[end - 1]  # a sign that no piece has stands alone
            known = self.v.ids.get(piece)
            ids += [known] if known is not None else [self.v.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _history(self, piece: str) -> list[tuple[int, str, str]] | None:
        """How merging builds ``piece``: the rank of the next merge and the outer parts before it, then at the end.

        None if merging its signs does not give the piece.
        """
        if piece not in self.merges:
            parts, steps = list(piece), []
            while True:
                ranks = [self.v.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                best = min(ranks, default=_NEVER)
                steps.append((best, parts[0], parts[-1]))
                if best == _NEVER:
                    break
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.merges[piece] = steps if len(parts) == 1 else None
        return self.merges[piece]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can be a token right after the token ``before`` (empty: at the start)."""
        right = self._history(piece)
        if right is None or not before:
            return right is not None
        found = self.pairs.get((before, piece))
        if found is None:
            if len(self.pairs) >= _KEPT:
                self.pairs.clear()
            found = self.pairs[before, piece] = self._stay_apart(self._history(before), right)
        return found

    def _stay_apart(self, left: list, right: list) -> bool:
        """Whether all merges inside two neighbours come before any merge across them."""
        i = j = 0
        while True:
            (next_left, _, a), (next_right, b, _) = left[i], right[j]
            across = self.v.ranks.get(a + b, _NEVER)
            if across < next_left and across <= next_right:  # of equal ranks, the leftmost merges first
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(vocabulary: PieceVocabulary) -> PieceEncoder:
    """This Python process's encoder for ``vocabulary``."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = PieceEncoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def shared_pieces(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The pieces of a model file (by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``), sent to every executor."""
    return spark.sparkContext.broadcast(PieceVocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def encode(docs: DataFrame, vocabulary: Broadcast, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of (doc_id, text); with ``decoded``, also the ``text`` that the ids stand for.

    One row per input row, repeated rows and null keys included. A null or empty text has no ids. Names of special
    pieces in a text are ordinary text. Texts of any length are encoded whole; no documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(vocabulary.value)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in text_chunks(offsets, CHUNK_BYTES):
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
                ids = [np.frombuffer(known.encode(x), np.int32) for x in texts]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))]
                if decoded:
                    columns.append(pa.array([known.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, text) of (doc_id, ids): control ids say nothing, and null ids stand for no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(vocabulary.value)
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                texts = [known.decode(np.array(x.values, np.int64)) if x.is_valid else "" for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
