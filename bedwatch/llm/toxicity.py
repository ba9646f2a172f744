"""A toxicity classifier: linear weights on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the sequences of five and of eight bytes in it,
lower-cased, with a space for any white space: that one occurs, that it occurs
twice, and three times. Every feature has the log ratio of its frequency in
toxic and in other labelled texts. The features that tell
the classes apart best are kept, scaled by that ratio, and weighted by logistic
regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bedwatch.llm.storage import staged
from bedwatch.llm.words import text_buffers, text_chunks

#: Labelled rows of each class that the classifier learns from at most.
TRAINING_ROWS = 8000
FEATURES = 4096
_SPACE_BITS = 20
_GRAMS = (5, 8)
_TIMES = 3
#: Text whose n-grams a task holds at a time: each byte takes about 130 bytes of memory.
_CHUNK_BYTES = 1 << 18

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashed n-grams, one row per length, and where each text's begin); texts have spaces around them."""
    starts, gap = offsets - offsets[0], b" " * _GRAMS[-1]
    raw = data.tobytes()
    texts = [raw[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
    return _hashed_grams(np.frombuffer(b" " + gap.join([*texts, b""]), np.uint8)), starts[:-1] + len(gap) * np.arange(len(starts) - 1)


def _hashed_grams(text: np.ndarray) -> np.ndarray:
    """The hashed n-gram that begins at each byte with a longest n-gram after it, one row per length."""
    stream = _FOLD[text]
    size = len(stream) - _GRAMS[-1] + 1
    gram, found = np.zeros(size, np.uint64), []
    for k in range(_GRAMS[-1]):
        gram |= stream[k : k + size] << np.uint64(8 * k)
        if k + 1 in _GRAMS:
            mixed = (gram ^ gram >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
            found.append((mixed >> np.uint64(64 - _SPACE_BITS)).astype(np.int32))
    return np.stack(found)


def _long_text(data: np.ndarray) -> np.ndarray:
    """The features of one long text, counted over stretches of it."""
    text = np.concatenate(([32], data, np.full(_GRAMS[-1], 32))).astype(np.uint8)
    times = np.zeros(1 << _SPACE_BITS, np.int32)
    for begin in range(0, len(text) - _GRAMS[-1] + 1, _CHUNK_BYTES):
        for own in _hashed_grams(text[begin : begin + _CHUNK_BYTES + _GRAMS[-1] - 1]):
            times += np.bincount(own, minlength=len(times)).astype(np.int32)
    return np.concatenate([np.flatnonzero(times > k) + (k << _SPACE_BITS) for k in range(_TIMES)])


def _present(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) once for every feature that a text has; ``kept`` numbers the features that count, others are -1."""
    if len(offsets) == 2 and len(data) > _CHUNK_BYTES:
        feature = _long_text(data) if kept is None else kept[_long_text(data)]
        feature = feature[feature >= 0]
        return np.zeros(len(feature), np.int64), feature
    grams, starts = _grams(data, offsets)
    useful = None if kept is None else (kept.reshape(_TIMES, -1) >= 0).any(0)
    keys = []
    for own in grams:
        at = np.arange(len(own)) if kept is None else np.flatnonzero(useful[own])
        keys.append((np.searchsorted(starts, at, "right") - 1 << _SPACE_BITS) | own[at])
    key = np.sort(np.concatenate(keys))
    found = [key[: len(key) - k][(key[k:] == key[: len(key) - k]) & (np.diff(key[: len(key) - k], prepend=-1) > 0)] for k in range(_TIMES)]
    text = np.concatenate(found) >> _SPACE_BITS
    feature = np.concatenate([(x & ((1 << _SPACE_BITS) - 1)) + (k << _SPACE_BITS) for k, x in enumerate(found)])
    if kept is not None:
        feature = kept[feature]
        text, feature = text[feature >= 0], feature[feature >= 0]
    order = np.argsort(text, kind="stable")
    return text[order], feature[order]


class Classifier:
    """``kept`` numbers the hashed n-grams with a weight; the score is the chance of a toxic text."""

    def __init__(self, kept: np.ndarray, weights: np.ndarray, bias: float):
        self.kept, self.weights, self.bias = kept, weights, bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, feature = _present(data, offsets, self.kept)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, self.weights[feature], len(offsets) - 1), -500, 500)))


def _regression(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps, with a small penalty on large weights."""
    weights, bias, momentum = np.zeros(width), 0.0, np.zeros(width + 1)
    norm = max(1.0, float(np.bincount(rows, values**2, len(labels)).max(initial=0)) + 1)
    for step in range(400):
        ahead = weights + momentum[:-1], bias + momentum[-1]
        margin = ahead[1] + np.bincount(rows, values * ahead[0][columns], len(labels))
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        slope = np.append(np.bincount(columns, values * error[rows], width) / len(labels) + 1e-4 * ahead[0], error.mean())
        new = np.append(*ahead) - 4 / norm * slope
        momentum = (new - np.append(weights, bias)) * (step / (step + 3))
        weights, bias = new[:-1], float(new[-1])
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> Classifier:
    """Learns from up to ``rows`` texts of each class in ``labels`` (doc_id, toxic), chosen by a hash of their id.

    The chosen labels, at most ``2 * rows`` short rows, are sent to every executor, so the texts are not shuffled.
    Without labels, or with one class only, every text scores as that class or one half.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    texts = staged(texts, "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _TIMES << _SPACE_BITS), np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            toxic = batch.column(1).to_numpy()
            for first, last in text_chunks(offsets, _CHUNK_BYTES):
                text, feature = _present(data[offsets[first] : offsets[last]], offsets[first : last + 1], None)
                for k in (0, 1):
                    total[k] += np.bincount(feature[toxic[first:last][text] == k], minlength=total.shape[1])
        at = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, total[0, at], total[1, at])], ["feature", "clean", "toxic"])

    found = texts.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    feature, clean, toxic = (found.column(k).to_numpy().astype(np.int64) for k in range(3))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    ratio = np.log((toxic + 1) / (sizes.get(1, 0) + 2)) - np.log((clean + 1) / (sizes.get(0, 0) + 2))
    best = np.argsort(-np.abs(ratio) * np.sqrt(clean + toxic), kind="stable")[:features]
    kept = np.full(_TIMES << _SPACE_BITS, -1, np.int32)
    kept[feature[best]] = np.arange(len(best))
    ratio = ratio[best]

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for first, last in text_chunks(offsets, _CHUNK_BYTES):
                text, feature = _present(data[offsets[first] : offsets[last]], offsets[first : last + 1], kept)
                cuts = np.searchsorted(text, np.arange(1, last - first))
                own = [x.astype("<i2").tobytes() for x in np.split(feature, cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(own), batch.column(1).slice(first, last - first)], ["features", "toxic"])

    rows_ = texts.mapInArrow(list_features, "features binary, toxic int").toArrow()
    own = [np.frombuffer(x.as_buffer(), "<i2") for x in rows_.column(0)]
    if len(sizes) < 2:
        return Classifier(kept, np.zeros(max(1, len(best))), {0: -20.0, 1: 20.0}.get(next(iter(sizes), -1), 0.0))
    columns, owner = np.concatenate(own).astype(np.int64), np.repeat(np.arange(len(own)), [len(x) for x in own])
    weights, bias = _regression(owner, columns, ratio[columns], rows_.column(1).to_numpy(), len(best))
    return Classifier(kept, weights * ratio, bias)


def classify(docs: DataFrame, classifier: Classifier, into: str = "toxicity") -> DataFrame:
    """``docs`` with the score (0 to 1) in one more column, ``into``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField(into, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(place))
            scores = [shared.value.scores(data[offsets[a] : offsets[b]], offsets[a : b + 1]) for a, b in text_chunks(offsets, _CHUNK_BYTES)]
            columns = [*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.mapInArrow(run, schema)
