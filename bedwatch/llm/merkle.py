"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of the
tree above. Three neighbours make a node; the last ones of a level may be fewer.

A tree is built in aligned blocks of ``BLOCK`` leaves. Each block's builder
appends a node to the block's log once all below it is there, so the log is in
postorder and its last entry is the block's top. The tops are the leaves of the
next pass, until every tree is one block. Where a node lies in its log follows
from the sizes of the subtrees before it, so siblings are read by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwatch.llm.storage import staged

WIDTH, LEVELS = 3, 8
BLOCK = WIDTH**LEVELS
_PROOF = "array<struct<before: string, after: string>>"


def digest(*fields: Column) -> Column:
    """SHA-256, as hex, of a row's fields: each as its length in bytes, a colon and its text, or ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings, level by level."""
    return F.aggregate(proof, leaf, lambda below, x: F.sha2(F.concat(x["before"], below, x["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), "")


class Log:
    """Nodes of one block in the order in which they are complete."""

    def __init__(self):
        self.nodes: list[bytes] = []
        self.waiting: list[list[bytes]] = [[] for _ in range(LEVELS + 1)]

    def append(self, node: bytes, level: int = 0) -> None:
        self.nodes.append(node)
        self.waiting[level].append(node)
        if len(self.waiting[level]) == WIDTH:
            self._join(level)

    def close(self, height: int) -> bytes:
        """Completes the last node of each level below ``height``; returns the log."""
        for level in range(height):
            if self.waiting[level]:
                self._join(level)
        return b"".join(self.nodes)

    def _join(self, level: int) -> None:
        run = "".join(x.hex() for x in self.waiting[level])
        self.waiting[level].clear()
        self.append(hashlib.sha256(run.encode()).digest(), level + 1)


def height(size: int) -> int:
    """Levels above the leaves of a block in a tree of ``size`` leaves."""
    levels = 0
    while levels < LEVELS and WIDTH**levels < size:
        levels += 1
    return levels


def positions(leaves: int, top: int, level: int) -> np.ndarray:
    """Where each node of a level lies in the log of a block with ``leaves`` leaves and ``top`` levels above them.

    Ahead of a node are its own subtree and all that was complete when its first leaf came.
    """
    node = np.arange(-(-leaves // WIDTH**level))
    end = np.minimum((node + 1) * WIDTH**level, leaves)
    own = sum(-(-end // WIDTH**k) for k in range(level + 1))
    return own + sum(node // WIDTH ** (k - level) for k in range(level + 1, top + 1)) - 1


def _steps(log: bytes, leaves: int, top: int) -> list[list[tuple[str, str]]]:
    """For each level below the top, each node's siblings before and after it."""
    text, found = log.hex(), []
    for level in range(top):
        nodes = [text[64 * p : 64 * p + 64] for p in positions(leaves, top, level).tolist()]
        runs = (nodes[k : k + WIDTH] for k in range(0, len(nodes), WIDTH))
        found.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
    return found


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Rows are dealt out by ranges of (tree, order), so a large tree is spread over many tasks; only the number of each
    tree's rows in each task is added up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = staged(dealt.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    counts = dealt.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = dealt.withColumn("part", part).join(shifts, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _logs(nodes: DataFrame) -> DataFrame:
    """The log of every block of (tree, size, place, node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, log = None, Log()
        for batch in batches:
            done = []
            for *own, node in zip(*(column.to_pylist() for column in batch.columns)):
                if own != key:
                    done += [(*key, log.close(height(key[2])))] if key else []
                    key, log = own, Log()
                log.append(node)
            yield rows(done)
        if key:
            yield rows([(*key, log.close(height(key[2])))])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        types = pa.string(), pa.int64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["tree", "block", "size", "log"])

    block = F.floor(F.col("place") / BLOCK).alias("block")
    dealt = nodes.select("tree", block, "size", "node", "place").repartition("tree", "block")
    ordered = dealt.sortWithinPartitions("tree", "block", "place").drop("place")
    return ordered.mapInArrow(run, "tree string, block long, size long, log binary")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Logs of all passes over the trees of ``nodes``; in the last one, every tree is one block."""
    passes = []
    while True:
        logs = staged(_logs(nodes), "merkle-logs")
        passes.append(logs)
        if (logs.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return passes
        nodes = logs.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), _top().alias("node"))


def _top() -> Column:
    return F.substring("log", -32, 32)


@dataclass
class Manifest:
    """``leaves`` (tree, place, size, node and the row's other columns), the logs of all passes over the groups' trees
    and over the tree above them, each group's place in that one, and the root (None without rows)."""

    leaves: DataFrame
    groups: list[DataFrame]
    places: DataFrame
    above: list[DataFrame]
    root: str | None


def build(rows: DataFrame, group: str, key: str, leaf: str) -> Manifest:
    """The manifest of ``rows``: in each group, leaves (hex digests in column ``leaf``) ascend by ``key``.

    Groups ascend by their UTF-8 bytes, null first. Rows with equal or null keys are leaves of their own, ordered by
    their digest; null keys come first. Other columns are kept.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.unhex(leaf).alias("node"), F.struct(*rows.columns).alias("row"), F.col(key).alias("key"))
    leaves = _numbered(staged(nodes, "merkle-leaves"), ["key", "node"], "merkle-ordered").drop("key")
    groups = _climb(leaves)
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), _top().alias("node"))
    places = staged(_numbered(tops, ["group"], "merkle-groups"), "merkle-places")
    above = _climb(places)
    last = above[-1].select(F.lower(F.hex(_top()))).first()
    return Manifest(leaves, groups, places.select("group", "place"), above, last and last[0])


def _opened(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """(row, proof, subroot) of (tree, place, row): the siblings in the block's log, then those above the block.

    ``logs`` has the ``proof`` and ``subroot`` of each block's top. A block's log comes to a task ahead of its nodes.
    """
    row = nodes.schema["row"].dataType
    block = F.floor(F.col("place") / BLOCK).alias("block")
    both = logs.select("tree", "block", F.lit(-1).cast("long").alias("place"), "size", "log", "proof", "subroot", F.lit(None).cast(row).alias("row"))
    empty = (F.lit(None).cast(t).alias(c) for c, t in (("size", "long"), ("log", "binary"), ("proof", _PROOF), ("subroot", "string")))
    both = both.unionByName(nodes.select("tree", block, "place", *empty, "row"))
    dealt = both.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").drop("tree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, above, subroot, begin = [], [], None, 0
        for batch in batches:
            block, place, size, log, proof, top, _ = batch.columns
            places = place.to_numpy()
            before, after, lengths, tops = [], [], [], []
            for k, at in enumerate(places.tolist()):
                if at < 0:
                    begin, leaves = block[k].as_py() * BLOCK, size[k].as_py()
                    steps = _steps(log[k].as_py(), min(BLOCK, leaves - begin), height(leaves))
                    above, subroot = [(x["before"], x["after"]) for x in proof[k].as_py()], top[k].as_py()
                    continue
                at -= begin
                path = [level[at // WIDTH**k] for k, level in enumerate(steps)] + above
                before += [x[0] for x in path]
                after += [x[1] for x in path]
                lengths.append(len(path))
                tops.append(subroot)
            pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            proofs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pairs)
            rows = batch.column(6).filter(pa.array(places >= 0))
            yield pa.RecordBatch.from_arrays([rows, proofs, pa.array(tops, pa.string())], ["row", "proof", "subroot"])

    return dealt.mapInArrow(run, f"row {row.simpleString()}, proof {_PROOF}, subroot string")


def prove(manifest: Manifest) -> DataFrame:
    """(row, proof, subroot, root) of every row.

    ``proof`` lists, from the leaf up to the root, the siblings before and after the node on the way; ``subroot`` is the
    root of the row's group. No rows give no rows.
    """
    nothing = F.array().cast(_PROOF).alias("proof")
    logs = manifest.above[-1].select("*", nothing, F.lit(None).cast("string").alias("subroot"))
    for below in reversed(manifest.above[:-1]):
        logs = _descend(below.select("*", F.col("tree").alias("up"), F.col("block").alias("place")), logs)
    tops = manifest.groups[-1].join(manifest.places, F.col("tree") == F.col("group")).drop("group")
    logs = _descend(tops.withColumn("up", F.lit("")), logs).withColumn("subroot", F.lower(F.hex(_top())))
    for below in reversed(manifest.groups[:-1]):
        logs = _descend(below.select("*", F.col("tree").alias("up"), F.col("block").alias("place")), logs)
    return _opened(manifest.leaves.select("tree", "place", "row"), logs).select("*", F.lit(manifest.root).alias("root"))


def _descend(logs: DataFrame, above: DataFrame) -> DataFrame:
    """``logs`` with the proofs of their tops, which are the nodes at (up, place) in the blocks of ``above``."""
    nodes = logs.select(F.col("up").alias("tree"), "place", F.struct("tree", "block", "size", "log").alias("row"))
    return _opened(nodes, above).select("row.*", "proof", "subroot")
