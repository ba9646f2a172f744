"""Jobs over the tables of a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm import bpe, chat, extraction, infilling, language, merkle, neighbours, packing, pieces, quality, scoring, similarity, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, folder, "documents"), bpe.shared_vocabulary(spark)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training windows."""
    return packing.pack(table(spark, folder, "documents"), bpe.shared_vocabulary(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.similar_groups(table(spark, folder, "documents"))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether the CRC-32 of a document's id, as text, leaves ``remainder``; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models of the six sevenths that they learn from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return scoring.score_documents(docs.withColumn("held_out", held_out(7, 2)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    apart = held_out(4, 2)
    model = language.train(docs.where(~apart), bpe.shared_vocabulary(spark).value)
    return language.identify(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select("row.doc_id", *judged.drop("row").columns)


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    apart = held_out(5, 0)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    classifier = toxicity.train(docs, table(spark, folder, "labels").where(~apart))
    scored = toxicity.classify(docs, classifier)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"), predicted)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text rebuilt from it."""
    moved = infilling.fill_in_middle(table(spark, folder, "documents"))
    again = infilling.restored(F.col("form"), F.col("output"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = pieces.encode(table(spark, folder, "documents"), pieces.shared_pieces(spark), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest of all, checked against texts of which half may have lost their line breaks."""
    docs = table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, claimed = (merkle.digest(*fields, text) for text in (F.col("text"), changed))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed"))
    proved = merkle.prove(merkle.build(rows, "source", "doc_id", "leaf"))
    again = proved.withColumn("folded_root", merkle.folded(F.col("row.claimed"), F.col("proof")))
    return again.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
