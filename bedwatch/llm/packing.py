"""Packing of token sequences into fixed windows with little padding.

Every document is encoded and ended with one more id. Full windows are cut off
its front; the rest, shorter than a window, is packed with others:

1. The lengths of all rests form a histogram over ``BINS`` length classes.
2. Every combination of up to ``DEPTH`` classes that fills a window exactly is
   enumerated, and non-negative least squares finds how often to use each so
   that the combinations together use up the histogram.
3. The counts are rounded down, and what they leave is packed greedily, the
   largest class first.

The driver sees only the histogram. A rest finds its place from its number
within its class, which is counted per task first and then added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwatch.llm.bpe import encoded_chunks
from bedwatch.llm.storage import staged

WINDOW = 2048
BINS = 128
DEPTH = 4
END_ID = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, bin int, place long"


def cut_pieces(docs: DataFrame, vocabulary: Broadcast, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Full windows and one shorter rest per document, with each piece's length class and its number there within its task."""
    width = window // BINS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), np.zeros(BINS + 1, np.int64)
        for batch in batches:
            for first, last, ids, bounds in encoded_chunks(vocabulary.value, batch.column(1)):
                tokens = np.diff(bounds) + 1
                pieces = -(-tokens // window)
                row = np.repeat(np.arange(last - first), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, tokens[row] - start)
                data, begin = memoryview(ids.astype("<u4")).cast("B"), (bounds[row] + start) * 4
                end = np.minimum(begin + length * 4, bounds[row + 1] * 4)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
                closing = end_id.to_bytes(4, "little")
                for i in np.flatnonzero(start + length == tokens[row]).tolist():
                    crc[i] = zlib.crc32(closing, crc[i])
                bins = -(-length // width)
                order = np.argsort(bins, kind="stable")
                counts = np.bincount(bins, minlength=BINS + 1)
                place = np.empty(len(row), np.int64)
                place[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(used, counts)
                used += counts
                columns = [batch.column(0).slice(first, last - first).take(pa.array(row)), start, length, np.array(crc, np.int64), tokens[row]]
                columns += [np.full(len(row), part, np.int32), bins.astype(np.int32), place]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def combinations(total: int = BINS, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of 2 to ``depth`` classes, largest first."""

    def parts(left: int, most: int, room: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif room:
            for x in range(min(left, most), -(-left // room) - 1, -1):
                yield from ((x, *rest) for rest in parts(left - x, x, room - 1))

    return [x for x in parts(total, total - 1, depth)]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, passive = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[passive] = 0
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        passive[best] = True
        while True:
            at = np.flatnonzero(passive)
            target = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (target > 0).all():
                x[:], x[at] = 0, target
                break
            low = target <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - target[low], 1e-300))
            x[at] += step * (target - x[at])
            gone = at[low & (x[at] <= 1e-12)]
            if not len(gone):
                gone = at[low][:1]
            x[gone], passive[gone] = 0, False
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(length classes, how many windows to fill with them), together using every piece of ``histogram`` once."""
    left = histogram.astype(np.int64).copy()
    plan = [((BINS,), int(left[BINS]))] if left[BINS] else []
    left[BINS] = 0
    if left.sum():
        shapes = combinations()
        a = np.zeros((BINS, len(shapes)))
        for k, shape in enumerate(shapes):
            a[:, k] = np.bincount(shape, minlength=BINS)
        use = nonnegative_least_squares(a, left[:BINS] / left.sum()) * left.sum()
        for k in np.argsort(-use, kind="stable")[: int((use >= 1).sum())].tolist():
            need = a[:, k].astype(np.int64)
            times = min(int(use[k]), int((left[:BINS][need > 0] // need[need > 0]).min()))
            if times:
                plan.append((shapes[k], times))
                left[:BINS] -= times * need
    while left.any():
        shape, room, spare = [], BINS, left.copy()
        while room and (fits := np.flatnonzero(spare[: room + 1])).size:
            shape.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= shape[-1]
        need = np.bincount(shape, minlength=len(left))
        times = int((left[need > 0] // need[need > 0]).min())
        plan.append((tuple(shape), times))
        left -= times * need
    return plan


def pack(docs: DataFrame, vocabulary: Broadcast, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    Columns: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens`` (with the closing id), ``sequence_id`` and ``offset``
    (its place in that sequence, without gaps). A null or empty text has the closing id alone. Repeated rows and null
    keys are packed like any other; no documents give no rows.
    """
    pieces = staged(cut_pieces(docs, vocabulary, window, end_id), "packing-pieces")
    counts = pieces.groupBy("bin", "part").agg(F.count("*").alias("pieces"))
    histogram = np.zeros(BINS + 1, np.int64)
    for row in counts.groupBy("bin").agg(F.sum("pieces").alias("pieces")).collect():  # at most BINS rows
        histogram[row["bin"]] = row["pieces"]

    slots, used, sequence = [], np.zeros(BINS + 1, np.int64), 0
    for shape, times in plan_windows(histogram):
        for slot, size in enumerate(shape):
            slots.append((size, int(used[size]), sequence, slot))
            used[size] += times
        sequence += times
    slots.sort()
    sizes, begins, sequences, order = (np.array([x[k] for x in slots], np.int64) for k in range(4))
    keys = sizes << 48 | begins

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, place = (batch.column(k).to_numpy().astype(np.int64) for k in (5, 6))
            at = np.searchsorted(keys, size << 48 | place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + place - begins[at]), pa.array(order[at])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "slot"],
            )

    running = Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("bin", "part", F.coalesce(F.sum("pieces").over(running), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["bin", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "bin", (F.col("place") + F.col("before")).alias("place")
    )
    placed = numbered.mapInArrow(
        assign, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, slot long"
    )
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("slot")
