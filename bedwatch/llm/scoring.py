"""Language-model scores of documents, with a word-count model beside them.

Both models learn from all training documents and score every document. Both
grow with the text, so neither is ever in one place. Texts are taken in chunks.
The distinct words and grams (a byte with those before it, see ``context_tree``)
of a chunk are dealt out as packed arrays. Each share adds up what it gets from
all chunks and sends back, per chunk, what its words add to each document's
score, and the cost of each gram. The number of shares follows the size of the
text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.llm import context_tree
from bedwatch.llm.storage import staged
from bedwatch.llm.words import hashed_words, mix, text_buffers, text_chunks

CHUNK_BYTES = 8 << 20
#: There is a share of grams for so much text, and one of words for twice as much.
SHARE_BYTES = 16 << 20
#: What is sent takes more room than the texts themselves, so it is worth some time to make it small.
_SMALL = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))


def _sent(table: pa.RecordBatch) -> bytes:
    """A compressed copy of some columns."""
    with (sink := pa.BufferOutputStream(), pa.ipc.new_stream(sink, table.schema, options=_SMALL))[1] as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, their second bytes together, and so on, which compresses well."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    return _sent(pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in planes], [str(k) for k in range(len(planes))]))


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = [x.to_numpy() for x in pa.ipc.open_stream(data).read_all().columns]
    return np.stack(planes, 1).view(kind).reshape(-1)


def _deal_grams(keys: np.ndarray, times: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """(share, places of its grams in ``keys``); the parts of the tree stay whole."""
    share = (mix((keys >> 8 * (context_tree.DEPTH + 1 - context_tree.TOP)).astype(np.uint64)) % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(shares + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, order[cuts[k] : cuts[k + 1]]


def _top_of_tree(tops: DataFrame) -> list[np.ndarray]:
    """The top of the tree from each chunk's grams of ``TOP`` bytes; there are 2 ** 24 of these at most."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for own, often in zip(*batch.columns):
                own, often = (_unpacked(x.as_py(), "<i8") for x in (own, often))
                keys, times = context_tree.added(np.concatenate((keys, np.cumsum(own))), np.concatenate((times, often)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["gram", "times"])

    found = tops.mapInArrow(add, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toPandas()
    return context_tree.top_of_tree(found["gram"].to_numpy(np.int64), found["times"].to_numpy(np.int64))


def _deal_words(words: np.ndarray, before: np.ndarray, shares: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """(share, its distinct words, in how many texts each is, those texts, how often there) for one chunk."""
    if not len(words):
        return
    code, found = pd.factorize(words)
    key = np.sort(code.astype(np.int64) << 16 | np.repeat(np.arange(len(before) - 1), np.diff(before)))
    heads = np.flatnonzero(np.diff(key, prepend=-1))
    times, key = np.diff(heads, append=len(key)), key[heads]
    word, text = key >> 16, key & 0xFFFF
    texts = np.bincount(word, minlength=len(found))
    share = (found % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(shares + 1))
    pairs = np.argsort(share[word], kind="stable")
    pair_cuts = np.searchsorted(share[word][pairs], np.arange(shares + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        own, at = order[cuts[k] : cuts[k + 1]], pairs[pair_cuts[k] : pair_cuts[k + 1]]
        yield k, found[own].tobytes(), *(_packed(x) for x in (texts[own].astype("<u2"), text[at].astype("<u2"), times[at].astype("<u4")))


def _weigh_words(share: pd.DataFrame) -> pd.DataFrame:
    """What one share's words add to each document, by chunk."""
    words = [np.frombuffer(x, "<u8") for x in share["words"]]
    code, found = pd.factorize(np.concatenate(words))
    code = np.repeat(code, np.concatenate([_unpacked(x, "<u2") for x in share["texts"]]))
    text, times = ([_unpacked(x, kind) for x in share[name]] for name, kind in (("text", "<u2"), ("times", "<u4")))
    learnt = np.concatenate([np.frombuffer(x, np.bool_)[t] for x, t in zip(share["train"], text)])
    count = np.bincount(code, np.concatenate(times) * learnt, len(found))
    gain, known = np.log10(count + 1)[code], (count > 0)[code]
    rows, at = [], 0
    for chunk, who, often in zip(share["chunk"], text, times):
        end = at + len(who)
        present = np.flatnonzero(np.bincount(who))
        sums = [np.bincount(who, often * x[at:end])[present] for x in (gain, known)]
        rows.append((chunk, present.astype("<u2").tobytes(), sums[0].tobytes(), sums[1].astype("<i8").tobytes()))
        at = end
    rows = pd.DataFrame(rows, columns=["chunk", "who", "gain", "known"])
    rows.loc[0, ["tokens", "distinct"]] = [int(count.sum()), int((count > 0).sum())]
    return rows.reindex(columns=["chunk", "who", "gain", "known", "tokens", "distinct"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, held_out), learnt from rows that are not held out.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training documents
    have), ``train_tokens``, ``base_score`` (log10 under add-one word counts), ``score`` (log10 under the context tree,
    over the lower-cased bytes and an end) and ``bits_per_byte``. A null text is an empty one; repeated rows count each time.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    shares = 1 + size // SHARE_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        names = ["share", "chunk", "words", "texts", "text", "times", "train", "grams", "seen", "about"]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 8]
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in text_chunks(offsets, CHUNK_BYTES):
                words, before = hashed_words(data, offsets, first, last)
                own = [x.slice(first, last - first) for x in batch.columns]
                about = pa.RecordBatch.from_arrays([*own, pa.array(np.diff(before))], ["doc_id", "text", "held_out", "words"])
                train = ~own[2].to_numpy(zero_copy_only=False)
                keys, times = context_tree.distinct_grams(data[offsets[first] : offsets[last]], offsets[first : last + 1], train)
                top, often = context_tree.added(context_tree.shortened(keys), times)
                rows = [(None, chunk, *[None] * 5, _packed(np.diff(top, prepend=0)), _packed(often), _sent(about))]
                rows += [(k, chunk, *arrays, train.tobytes(), None, None, None) for k, *arrays in _deal_words(words, before, 1 + shares // 2)]
                rows += [(k, chunk, *[None] * 5, _packed(np.diff(keys[at], prepend=0)), _packed(times[at].astype("<u4")), None) for k, at in _deal_grams(keys, times, shares)]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                chunk += 1

    packed = "words binary, texts binary, text binary, times binary, train binary, grams binary, seen binary, about binary"
    dealt = staged(docs.mapInArrow(deal, f"share long, chunk long, {packed}"), "dealt-texts")
    chunks, shared = dealt.where("share IS NULL"), dealt.where("share IS NOT NULL")
    by_word = shared.where("words IS NOT NULL").select("share", "chunk", "words", "texts", "text", "times", "train")
    weighed = staged(
        by_word.groupBy("share").applyInPandas(_weigh_words, "chunk long, who binary, gain binary, known binary, tokens long, distinct long"), "word-scores"
    )
    tokens, distinct = weighed.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    top = docs.sparkSession.sparkContext.broadcast(_top_of_tree(chunks.select("grams", "seen")))

    def weigh_grams(share: pd.DataFrame) -> pd.DataFrame:
        own = [np.cumsum(_unpacked(x, "<i8")) for x in share["grams"]]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        times = np.bincount(at, np.concatenate([_unpacked(x, "<u4") for x in share["seen"]]), len(keys))
        costs = context_tree.gram_costs(keys, times, top.value).astype("<f4")[at]
        parts = np.split(costs, np.cumsum([len(x) for x in own])[:-1])
        return pd.DataFrame({"chunk": share["chunk"], "share": share["share"], "costs": [_packed(x) for x in parts]})

    by_gram = shared.where("grams IS NOT NULL").select("share", "chunk", "grams", "seen")
    costs = by_gram.groupBy("share").applyInPandas(weigh_grams, "chunk long, share long, costs binary")

    def finish(chunk: pd.DataFrame) -> pd.DataFrame:
        about = pa.ipc.open_stream(chunk["about"].dropna().iloc[0]).read_all().combine_chunks()
        ids, text, held, words = (about.column(k).combine_chunks() for k in range(4))
        gain, known = np.full(len(ids), math.log10(ends + 1)), np.full(len(ids), int(ends > 0))
        for who, g, k in chunk.loc[chunk["who"].notna(), ["who", "gain", "known"]].itertuples(index=False):
            who = np.frombuffer(who, "<u2")
            gain[who] += np.frombuffer(g, "<f8")
            known[who] += np.frombuffer(k, "<i8")
        data, offsets = text_buffers(text)
        data, held = data[offsets[0] : offsets[-1]], held.to_numpy(zero_copy_only=False)
        keys, times = context_tree.distinct_grams(data, offsets, ~held)
        costs, found = np.zeros(len(keys)), chunk[chunk["costs"].notna()].set_index("share")["costs"]
        for k, at in _deal_grams(keys, times, shares):
            costs[at] = _unpacked(found[k], "<f4")
        score = np.zeros(len(ids))
        for who, gram in context_tree.grams(data, offsets):
            own, at = np.unique(gram, return_inverse=True)
            score += np.bincount(who, costs[np.searchsorted(keys, own)][at], len(ids))
        n = words.to_numpy() + 1
        return pd.DataFrame({
            "doc_id": ids.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get), "held_out": held, "n_tokens": n, "n_known": known,
            "train_tokens": tokens, "base_score": gain - n * math.log10(tokens + distinct + 1), "score": score,
            "bits_per_byte": -score / math.log10(2) / (np.diff(offsets) + 1),
        })

    parts = chunks.select("chunk", "about").unionByName(weighed.drop("tokens", "distinct"), True).unionByName(costs, True)
    return parts.groupBy("chunk").applyInPandas(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )
