"""Groups of near-duplicate documents: a set-similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches the threshold. Candidates come from prefixes: with
all shingles in one global order, rarest first, similar sets must share
shingles near the front. A document's prefix is lengthened while its shingles
are common, and a pair must then share correspondingly more of them.

1. Copies (equal sets) become one node.
2. Shingles are dealt out by hash as packed arrays, and each share finds which
   occur in more than one node. The others count, but never make a candidate;
   a node whose set is mostly such shingles has no partner.
3. In every group of nodes with a common prefix shingle, all are compared with
   the most typical one. Nodes found linked form components.
4. What is left are links between a node x that its group's most typical node t
   is not linked with, and another node y of the group. Either x and y share a
   shingle that t lacks, and are found by it, or all they share is in t, which
   their sizes seldom allow. So a large group of loosely similar nodes is not
   paired out, pairs within a component are never built, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.llm.components import connected_components
from bedwatch.llm.storage import staged
from bedwatch.llm.words import hashed_words, mix, text_buffers, text_chunks

SHINGLE = 5
PERCENT = 75

_PLACES = mix(np.arange(1, SHINGLE + 2, dtype=np.uint64)) | np.uint64(1)
#: A prefix may be this many shingles longer than the shortest that is safe.
EXTRA = 3


def shingle_sets(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each text in ascending order, where each text's begin and end)."""
    words, before = hashed_words(data, offsets, first, last)
    counts = np.diff(before)
    found = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        found[: len(words) - k] += words[k:] * _PLACES[k]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)).tolist():  # fewer words: all of them as one
        own = words[before[i] : before[i + 1]]
        found[before[i]] = np.append(own * _PLACES[: len(own)], _PLACES[SHINGLE:] * np.uint64(len(own))).sum(dtype=np.uint64)
    found = mix(found)
    sizes = np.where(counts < SHINGLE, np.minimum(counts, 1), counts - SHINGLE + 1)
    keep = np.zeros(len(words), bool)
    for begin, size in zip(before[:-1].tolist(), sizes.tolist()):
        own = found[begin : begin + size]
        own.sort()
        keep[begin : begin + size] = True
        keep[begin + 1 : begin + size] = own[1:] != own[:-1]
    return found[keep], np.concatenate(([0], np.cumsum(keep)))[before]


def _fingerprints(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One value per set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ _PLACES[0]), dtype=np.uint64)))[bounds]
    return mix(np.diff(total) + np.diff(bounds).astype(np.uint64))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node): equal sets have equal nodes; an empty set has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in text_chunks(offsets):
                sets, bounds = shingle_sets(data, offsets, first, last)
                sizes = np.diff(bounds)
                node = pa.array(_fingerprints(sets, bounds).view(np.int64), mask=sizes == 0)
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), node], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def shared_shingles(docs: DataFrame, shares: int) -> DataFrame:
    """(node, size, token, nodes): the shingles that more than one node has, with how many have them.

    Shingles travel as arrays, one row per share and text chunk, five bytes a shingle: the share and 40 bits tell
    them apart.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for first, last in text_chunks(offsets):
                sets, bounds = shingle_sets(data, offsets, first, last)
                nodes, own = np.unique(_fingerprints(sets, bounds), return_index=True)  # a copy adds nothing
                sizes = np.diff(bounds)[own]
                nodes, own, sizes = nodes[sizes > 0], own[sizes > 0], sizes[sizes > 0]
                if not len(own):
                    continue
                tokens = np.concatenate([sets[bounds[i] : bounds[i + 1]] for i in own.tolist()])
                holder = np.repeat(np.arange(len(own)), sizes)
                share = (tokens & np.uint64(0xFFFFFF)).astype(np.int64) % shares
                order = np.argsort(share.astype(np.uint16 if shares < 65536 else np.int64), kind="stable")
                tokens, holder = tokens[order] >> np.uint64(24), holder[order]
                cuts = np.searchsorted(share[order], np.arange(shares + 1))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    part, held = tokens[cuts[k] : cuts[k + 1]], holder[cuts[k] : cuts[k + 1]]
                    heads = np.flatnonzero(np.diff(held, prepend=-1))
                    who = held[heads]
                    arrays = (nodes[who], sizes[who].astype("<i4"), np.diff(heads, append=len(held)).astype("<i4"))
                    arrays += (part.astype("<u4"), (part >> np.uint64(32)).astype(np.uint8))
                    rows.append((k, *(x.tobytes() for x in arrays)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["share", "nodes", "sizes", "counts", "low", "high"])

    def find(share: pd.DataFrame) -> pd.DataFrame:
        low, high, counts, nodes, sizes = (
            np.concatenate([np.frombuffer(x, kind) for x in share[name]])
            for name, kind in (("low", "<u4"), ("high", np.uint8), ("counts", "<i4"), ("nodes", "<i8"), ("sizes", "<i4"))
        )
        tokens = high.astype(np.int64) << 32 | low
        order = np.argsort(tokens)
        tokens, holder = tokens[order], np.repeat(np.arange(len(counts)), counts)[order]
        same = np.concatenate(([False], tokens[1:] == tokens[:-1], [False]))
        often = same[1:] | same[:-1]
        found = pd.DataFrame({"node": nodes[holder[often]], "size": sizes[holder[often]], "token": tokens[often]})
        found = found.drop_duplicates(["token", "node"])
        found["nodes"] = found.groupby("token")["node"].transform("size")
        found["token"] += int(share["share"].iloc[0]) << 40
        return found[found["nodes"] > 1]

    dealt = docs.select("text").mapInArrow(deal, "share long, nodes binary, sizes binary, counts binary, low binary, high binary")
    return dealt.groupBy("share").applyInPandas(find, "node long, size int, token long, nodes long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that share enough of their prefixes, and then enough of their sets."""
    for x in "ab":
        own = ("size", "level", "prefix", "tokens")
        pairs = pairs.join(sets.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in own]), x)
    heads = [F.slice(f"tokens_{x}", 1, F.col(f"prefix_{x}")) for x in "ab"]
    likely = pairs.where(F.size(F.array_intersect(*heads)) >= F.least("level_a", "level_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return likely.where((100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _may_match(percent: int, most: str) -> str:
    """Whether two set sizes, and the most that the sets can have in common, leave room for a link."""
    return (
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) AND "
        f"{100 + percent} * ({most}) >= {percent} * (x.size + y.size)"
    )


def _links_past_typical(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) in different components, one of them not linked with the typical node of their group.

    ``groups`` (lead, lead_root, node, root) lists the nodes that share a prefix shingle with the typical node
    ``lead``. A node's shingles are split into those that ``lead`` has (``inside``) and the rest, rarest first.
    """
    open_groups = groups.where("root <> lead_root").select("lead").distinct()
    least = F.ceil(F.col("size") * percent / 100)
    members = (
        groups.join(open_groups, "lead", "left_semi")
        .join(sets.select("node", "size", "tokens"), "node")
        .join(sets.select(F.col("node").alias("lead"), F.col("tokens").alias("lead_tokens")), "lead")
        .withColumn("rest", F.array_except("tokens", "lead_tokens"))
        .withColumn("outside", F.size("rest"))
        .withColumn("inside", F.size("tokens") - F.col("outside"))
        # a partner shares at least this many of the rest, so one of them is near the front
        .withColumn("needed", F.greatest(F.lit(1), least - F.col("inside")).cast("int"))
        .withColumn("rest", F.slice("rest", 1, F.greatest(F.lit(0), F.col("outside") - F.col("needed") + 1)))
        .select("lead", "node", "root", (F.col("root") != F.col("lead_root")).alias("apart"), "size", "inside", "outside", "rest")
    )
    members = staged(members, "members")
    found = members.withColumn("token", F.explode("rest")).drop("rest")
    once = "x.apart AND x.root <> y.root AND (NOT y.apart OR x.node < y.node)"
    ends = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    most = "least(x.inside, y.inside) + least(x.outside, y.outside)"
    by_rest = found.alias("x").join(found.alias("y"), ["lead", "token"]).where(once).where(_may_match(percent, most))
    members = members.drop("rest")
    by_lead = members.alias("x").join(members.alias("y"), "lead").where(once).where(_may_match(percent, "least(x.inside, y.inside)"))
    return by_rest.select(*ends).union(by_lead.select(*ends)).distinct()


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's own included. A text
    with fewer than five words has them all as one shingle; one without words has an empty set and no links. Rows
    may repeat, and a null ``doc_id`` is a document like others but never names a component.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = staged(fingerprints(docs), "fingerprints")

    least = F.ceil(F.col("size") * percent / 100).cast("int")
    sets = (
        shared_shingles(docs, shares)
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("nodes", "token"))).alias("order"))
        .withColumn("shared", F.size("order"))
        .where(F.col("shared") >= least)
        .withColumn("safe", F.col("shared") - least + 1)
        # one more shingle for each factor of 16 in the number of nodes that the prefix leads to
        .withColumn("cost", F.aggregate(F.slice("order", 1, F.col("safe")), F.lit(0).cast("long"), lambda s, x: s + x["nodes"]))
        .withColumn("level", F.least(F.lit(1 + EXTRA), F.col("safe"), 1 + (F.log2(F.col("cost") + 1) / 4).cast("int")))
        .select("node", "size", "shared", "level", (F.col("safe") + F.col("level") - 1).alias("prefix"), F.col("order.token").alias("tokens"))
    )
    sets = staged(sets, "shingle-sets")
    entries = sets.select("node", "size", "shared", F.explode(F.slice("tokens", 1, F.col("prefix"))).alias("token"))

    typical = entries.groupBy("token").agg(F.min(F.struct(F.expr("size - shared").alias("own"), "node", "size", "shared")).alias("y"), F.count("*").alias("members"))
    typical = staged(typical.where("members > 1").select("token", "members", "y.node", "y.size", "y.shared"), "typical")
    stars = (
        entries.alias("x").join(typical.alias("y"), "token").where("x.node <> y.node").where(_may_match(percent, "least(x.shared, y.shared)"))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    )
    links = staged(_similar(stars, sets, percent), "star-links")
    roots = connected_components(links)

    rooted = sets.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    leads = typical.where("members > 2").join(rooted, "node").select("token", F.col("node").alias("lead"), F.col("root").alias("lead_root"))
    groups = entries.join(leads, "token").where("node <> lead").select("lead", "lead_root", "node").distinct().join(rooted, "node")
    more = staged(_similar(_links_past_typical(staged(groups, "groups"), sets, percent), sets, percent), "other-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    nodes = prints.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc"))
    linked = nodes.join(roots, "node")
    names = linked.groupBy("root").agg(F.min("doc").alias("name"))
    named = nodes.join(linked.join(names, "root").select("node", "name"), "node", "left")
    named = named.select("node", F.coalesce("name", "doc").alias("component_id"))
    return prints.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
