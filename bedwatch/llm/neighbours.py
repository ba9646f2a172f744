"""Approximate nearest neighbours by cosine, with balanced posting lists.

The space is cut into lists of about equal size around centroids that are
fitted on a sample. Every vector goes into its nearest list, and, when it lies
near a boundary, into the next lists too. A query finds the nearest centroids
by walking a graph that links each centroid with its neighbours, and searches
the lists whose distance is not much more than the nearest one's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwatch.llm.storage import staged

SAMPLE = 20_000
MAX_LISTS = 8192
LINKS = 24
#: A vector goes into further lists up to this ratio of its nearest distance, and a query searches lists up to its own.
STORE_RATIO, STORE_LISTS = 1.1, 6
SEARCH_RATIO = 1.4
#: Scores, and pairs of vectors, that are worked on at a time.
_SCORES, _PAIRS = 1 << 21, 1 << 16


def _rounding(size: int) -> float:
    """By how much a single-precision product of two unit vectors can be off."""
    return (size + 4) * 2.0**-24


class ListIndex:
    """Centroids of balanced lists, and a graph over them."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(7)
        cells = [np.arange(len(sample))]
        while len(cells) < lists:  # halve every cell along the line between two far points in it
            halves = []
            for cell in cells:
                if len(cell) < 2:
                    halves.append(cell)
                    continue
                own = sample[cell]
                a = own[np.argmin(own @ own[rng.integers(len(own))])]
                side = own @ (a - own[np.argmin(own @ a)])
                order = np.argsort(side, kind="stable")
                halves += [cell[order[: len(cell) // 2]], cell[order[len(cell) // 2 :]]]
            if len(halves) == len(cells):
                break
            cells = halves
        centres = np.stack([sample[c].mean(0) for c in cells])
        self.centres = (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        near = min(LINKS, len(centres))
        links = [np.argpartition(-(c @ self.centres.T), near - 1, axis=1)[:, :near] for c in np.array_split(self.centres, -(-len(centres) // 512))]
        self.links = np.concatenate([np.concatenate(links), rng.integers(len(centres), size=(len(centres), 4))], 1)  # a few far ones keep it connected

    def nearest(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, list, order by distance) for lists within ``ratio`` of the nearest distance, by walking the graph."""
        rows, total = np.arange(len(vectors)), len(self.centres)
        slack = 2 * _rounding(vectors.shape[1]) ** 0.5  # nearer ones than this cannot be told apart
        distance = np.full((len(vectors), total), np.inf, np.float32)  # of the centroids seen
        todo = np.full((len(vectors), total), np.inf, np.float32)  # of those whose links are not followed yet
        first = np.zeros(len(vectors), np.int64)
        distance[:, 0] = todo[:, 0] = np.sqrt(np.maximum(0, 2 - 2 * vectors @ self.centres[0]))
        while len(rows):
            links = self.links[first]
            new = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ikj->ik", vectors[rows], self.centres[links])))
            fresh = np.isinf(distance[rows[:, None], links])
            at, which = np.nonzero(fresh)
            distance[rows[at], links[at, which]] = todo[rows[at], links[at, which]] = new[at, which]
            todo[rows, first] = np.inf
            first = np.argmin(todo[rows], 1)
            best = distance[rows].min(1)
            more = todo[rows, first] <= ratio * best + slack
            rows, first = rows[more], first[more]
        row, found = np.nonzero(distance <= ratio * distance.min(1, keepdims=True) + slack)
        order = np.lexsort((distance[row, found], row))
        row, found = row[order], found[order]
        return row, found, np.arange(len(row)) - np.searchsorted(row, row)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _best_pairs(asking: np.ndarray, held: np.ndarray, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``asking``, row of ``held``, cosine) of the ``most`` best pairs of each asking row, ties to the smaller point.

    Single precision only rules out pairs that cannot be among the best; all others are compared in double precision.
    Cosines that differ by less than the rounding error of that are ties.
    """
    most = min(most, len(held))
    sizes = [np.sqrt((x * x).sum(1)) for x in (asking, held)]
    a, b = ((x / size[:, None]).astype(np.float32) for x, size in zip((asking, held), sizes))
    found = []
    step = max(1, _SCORES // len(held))
    for first in range(0, len(a), step):
        near = a[first : first + step] @ b.T
        least = np.partition(near, len(held) - most, axis=1)[:, len(held) - most, None]
        row, at = np.nonzero(near >= least - 2 * _rounding(a.shape[1]))
        row += first
        score = np.empty(len(row))
        for k in range(0, len(row), _PAIRS):
            x, y = row[k : k + _PAIRS], at[k : k + _PAIRS]
            score[k : k + _PAIRS] = (asking[x] * held[y]).sum(1) / (sizes[0][x] * sizes[1][y])
        score = score.round(14)
        order = np.lexsort((points[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < most
        found.append((row[best], at[best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``vectors`` (vec_id, embedding) for which ``is_query`` holds.

    Returns (query_id, rank, vec_id, score): nearest first, ties to the smaller id; fewer rows if there are fewer
    candidates. Rows with one ``vec_id`` are one vector, and a null one takes no part, nor does an embedding that is null,
    zero, of unusual length or with a null or non-finite part. Equal vectors are searched once, and each stands for its
    ``k + 1`` smallest ids, which is all that a result can name.
    """
    spark = vectors.sparkSession
    good = "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(good)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == sizes[0]["n"])
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    firsts = rows.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    points = staged(firsts.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.get("ids", F.lit(0)).alias("point"), "ids", "embedding"), "points")
    asked = staged(rows.where(is_query).distinct().join(points.select("embedding", "point"), "embedding").select(F.col("vec_id").alias("query_id"), "point"), "queries")

    total = points.count()
    part = int(min(1.0, SAMPLE / max(1, total)) * 1_000_000)
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < part).select("embedding").limit(2 * SAMPLE).toArrow().column(0).combine_chunks()
    if not len(sample):
        sample = points.select("embedding").limit(1).toArrow().column(0).combine_chunks()
    index = spark.sparkContext.broadcast(ListIndex(_unit(_matrix(sample)), min(MAX_LISTS, max(1, int(total**0.5)))))

    def place_in_lists(ratio: float, most: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.slice(at, 1000)
                    row, found, order = index.value.nearest(_unit(_matrix(part.column(1))).astype(np.float32), ratio)
                    if most:
                        row, found = row[order < most], found[order < most]
                    columns = [pa.array(found.astype(np.int64)), *(x.take(pa.array(row)) for x in part.columns)]
                    yield pa.RecordBatch.from_arrays(columns, ["list", "point", "embedding"])

        return run

    kind = "list long, point long, embedding array<double>"
    postings = points.select("point", "embedding").mapInArrow(place_in_lists(STORE_RATIO, STORE_LISTS), kind)
    wanted = points.join(asked.select("point").distinct(), "point", "left_semi").select("point", "embedding")
    probes = wanted.mapInArrow(place_in_lists(SEARCH_RATIO, None), kind)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query": [], "point": [], "score": []})
        points = held["point"].to_numpy()
        row, at, score = _best_pairs(_matrix(asking["embedding"]), _matrix(held["embedding"]), points, k + 1)
        return pd.DataFrame({"query": asking["point"].to_numpy()[row], "point": points[at], "score": score})

    found = probes.groupBy("list").cogroup(postings.groupBy("list")).applyInPandas(search, "query long, point long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    found = found.groupBy("query", "point").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ids = found.join(points.select("point", "ids"), "point").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = ids.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = ids.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    own = asked.join(lists, asked["point"] == lists["query"]).select("query_id", F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("near"))
    out = own.select("query_id", F.posexplode("near").alias("rank", "x"))
    return out.select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")
