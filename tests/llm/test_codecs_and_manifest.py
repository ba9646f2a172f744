"""Infilling texts, SentencePiece ids and the Merkle manifest against plain versions, on made-up rows with odd ones among them."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from bedwatch.llm import infilling, merkle, pieces

DOCS = "doc_id long, text string, text_of_row string"


def made_up_texts() -> list:
    rng = random.Random(11)
    texts = ["".join(rng.choices(["a", "b", "word", " ", "  ", "\n", "é", "日本", "𝄞", "▁", "<S", ">"], k=rng.randint(1, 60))) for _ in range(120)]
    return texts + [None, "", " ", "\n", "x" * 5000, "word " * 9000, "has <M> in it", "<s> <0x41> ﬁ"] + texts[:5]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 40 else None, t, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + rows[3:5], DOCS).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilling_equals_a_plain_version(docs):
    got = infilling.fill_in_middle(docs).withColumn("again", infilling.restored(F.col("form"), F.col("output"))).collect()
    want = []
    for row in docs.collect():
        text, key = row.text or "", "" if row.doc_id is None else str(row.doc_id)
        draw = [int(sha(f"1:{key}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in draw[:2])
        if not text or any(m in text for m in infilling.MARKS) or draw[2] % 100 >= 90:
            want.append((row.doc_id, len(text), "plain", None, None, text, text))
        elif draw[3] % 100 < 20:
            want.append((row.doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text))
        else:
            want.append((row.doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {"psm", "spm", "plain"} == {x[2] for x in want}


@pytest.mark.parametrize("units", infilling.UNITS)
def test_cuts_fall_between_units(units):
    texts = [x or "" for x in made_up_texts()]

    def begins(text: str, k: int) -> bool:
        if units == "lines":
            return k == 0 or text[k - 1] == "\n"
        return units == "characters" or (text[k] not in " \t\n\v\f\r" and (k == 0 or text[k - 1] in " \t\n\v\f\r"))

    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(x.encode()) for x in texts)])
    cuts = infilling.Cuts(data, offsets, units)
    starts = [[k for k in range(len(x)) if begins(x, k)] for x in texts]
    assert cuts.sizes.tolist() == [len(x) for x in starts]
    for share in (0, 0.3, 0.9, 1):
        take = (cuts.sizes * share).astype(np.int64)
        place = (cuts.after(take) - offsets[:-1]).tolist()
        want = [0 if not k else len((t if k == len(s) else t[: s[k]]).encode()) for t, s, k in zip(texts, starts, take.tolist())]
        assert place == want


def test_piece_ids_and_text_equal_the_library(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = pieces.shared_pieces(spark)
    got = pieces.encode(docs, vocabulary, decoded=True)
    want = [(r.doc_id, library.encode(r.text or ""), library.decode(library.encode(r.text or ""))) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, pieces.decode(got, vocabulary).collect()), key=str) == sorted(((i, t) for i, _, t in want), key=str)


def test_any_ids_decode_as_the_library_does(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.PieceEncoder(pieces.shared_pieces(spark).value)
    rng = random.Random(1)
    space = library.piece_to_id(pieces.SPACE)
    for _ in range(3000):
        ids = [rng.choice([0, space, rng.randrange(3, 259), rng.randrange(259, 32_000)]) for _ in range(rng.randint(1, 5))]
        assert encoder.decode(np.array(ids)) == library.decode(ids), ids


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """(root, each leaf's siblings before and after it, level by level)."""
    proofs, owners, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    proofs[leaf].append(("".join(level[j] for j in run if j < k), "".join(level[j] for j in run if j > k)))
        level, owners = [sha("".join(level[k] for k in run)) for run in runs], [sum((owners[k] for k in run), []) for run in runs]
    return level[0], proofs


def test_siblings_lie_where_subtree_sizes_say():
    leaves = [sha(str(k)) for k in range(100)]
    for size in range(1, 101):
        log, top = merkle.Log(), merkle.height(size)
        for leaf in leaves[:size]:
            log.append(bytes.fromhex(leaf))
        steps = merkle._steps(log.close(top), size, top)
        assert [[level[k // 3**n] for n, level in enumerate(steps)] for k in range(size)] == plain_tree(leaves[:size])[1]


def test_manifest_equals_a_plain_tree(spark):
    rows = [("big", k) for k in range(70)] + [(None, k) for k in range(4)] + [("a", 5), ("é", 1), ("é", None), ("é", 1), ("Z", 0), ("", 9)] + [("nine", k) for k in range(9)]
    data = spark.createDataFrame([(s, k, "x\n") for s, k in rows], "source string, doc_id long, tree string").repartition(3)
    nodes = data.withColumn("leaf", merkle.digest(F.col("source"), F.col("doc_id"), F.col("tree")))
    assert nodes.where("source = 'é' AND doc_id IS NULL").first().leaf == sha("2:é-2:x\n")
    manifest = merkle.build(nodes, "source", "doc_id", "leaf")
    got = merkle.prove(manifest).withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("proof"))).collect()
    order = sorted(nodes.collect(), key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, r.leaf))
    groups = [(s, [r.leaf for r in g]) for s, g in itertools.groupby(order, lambda r: r.source)]
    roots = [plain_tree(leaves) for _, leaves in groups]
    root, above = plain_tree([x[0] for x in roots])
    want = [(s, leaf, proof + up, top, root) for (s, leaves), (top, proofs), up in zip(groups, roots, above) for leaf, proof in zip(leaves, proofs)]
    assert sorted(((r.row.source, r.row.leaf, [tuple(x) for x in r.proof], r.subroot, r.root) for r in got), key=str) == sorted(want, key=str)
    assert {r.folded for r in got} == {root}


def test_large_trees_take_several_passes(spark):
    """More leaves than a block holds, in one group: every proof leads to the root of a plain tree."""
    size = 2 * merkle.BLOCK + 5
    rows = spark.range(size).select(F.col("id").alias("doc_id"), F.lit("all").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = merkle.prove(merkle.build(rows, "source", "doc_id", "leaf"))
    root, proofs = plain_tree([sha(str(k)) for k in range(size)])
    assert proved.groupBy("root", "subroot", merkle.folded(F.col("row.leaf"), F.col("proof"))).count().collect() == [(root, root, root, size)]
    some = {r.row.doc_id: [tuple(x) for x in r.proof] for r in proved.where("row.doc_id % 997 = 0 OR row.doc_id > 13120").collect()}
    assert all(proofs[k] == x for k, x in some.items())


def test_no_rows_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert infilling.fill_in_middle(none).count() == 0
    assert pieces.encode(none, pieces.shared_pieces(spark), decoded=True).count() == 0
    leaves = none.withColumn("leaf", merkle.digest(F.col("doc_id")))
    assert merkle.prove(merkle.build(leaves, "text", "doc_id", "leaf")).count() == 0
