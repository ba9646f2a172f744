"""Repair of stored tables: hospitals split in two by their ids, and ratings stored more than once.

A spreadsheet that takes ids for numbers drops their leading zeros, and the next
load inserts the shortened id as a new hospital. Ids that are equal without
leading zeros name one hospital; the longest is the true one. The repaired tables
are new ones in a folder of their own, from which a ``Warehouse`` can go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.operators.merge import last_non_null
from bedwatch.sources import tables as tb

FORMER_ID_SCHEMA = "former_id string, hospital_pk string"


def merge_hospitals(hospital: DataFrame) -> DataFrame:
    """One row per true hospital, with the ids that it loses as ``former_ids``.

    Each attribute is the value of the longest id that has one. Ids of one hospital differ in length, so there are no ties.
    """
    size = F.length("hospital_pk")
    attributes = [c for c in S.HOSPITAL_COLUMNS if c != "hospital_pk"]
    merged = hospital.groupBy(F.regexp_replace("hospital_pk", "^0+", "").alias("bare_id")).agg(
        F.max_by("hospital_pk", size).alias("hospital_pk"),
        F.collect_set("hospital_pk").alias("ids"),
        *(last_non_null(c, size, F.lit(True), c) for c in attributes),
    )
    former = F.array_sort(F.array_remove("ids", F.col("hospital_pk")))
    return merged.select(*S.HOSPITAL_COLUMNS, former.alias("former_ids"))


def _true_id() -> Column:
    return F.coalesce("hospital_pk", "hospital")


def _moves(former: DataFrame) -> DataFrame:
    return former.withColumnRenamed("former_id", "hospital")


def move_beds(beds: DataFrame, former: DataFrame) -> DataFrame:
    """Weekly facts under their true hospital; where several ids hold a week, the longest id's row stays, whole.

    Only hospitals with former ids are grouped. All other facts pass through as they are.
    """
    split = _moves(former).select("hospital", "hospital_pk").unionByName(
        former.select(F.col("hospital_pk").alias("hospital"), "hospital_pk").distinct())
    fact = F.struct(F.length("hospital").alias("size"), *S.MEASURES)
    moved = (beds.join(split, "hospital").groupBy("hospital_pk", "collection_week").agg(F.max(fact).alias("fact"))
             .select(F.col("hospital_pk").alias("hospital"), "collection_week", *(f"fact.{m}" for m in S.MEASURES)))
    return beds.join(split, "hospital", "left_anti").select(*S.BEDS_COLUMNS).unionByName(moved)


def move_ratings(rating: DataFrame, former: DataFrame) -> DataFrame:
    """One rating per true hospital and day, the one with the greatest id.

    A hospital's repeated ratings are reduced to one a day before they are joined, so one that was loaded very often does
    no harm.
    """
    last = F.max(F.struct("id", "rating")).alias("last")
    daily = rating.groupBy("hospital", "day").agg(last).select("hospital", "day", "last.*")
    moved = daily.join(_moves(former), "hospital", "left").groupBy(_true_id().alias("hospital"), "day").agg(last)
    return moved.select("last.id", "day", "last.rating", "hospital")


def repair_tables(hospital: DataFrame, beds: DataFrame, rating: DataFrame, folder: str) -> DataFrame:
    """Write the repaired tables to ``folder``, which must not hold them yet, and describe each hospital left.

    Beside the three tables, ``former_id`` keeps which hospital an id that is gone belongs to. Repairing the repaired
    tables again gives the same three tables.
    """
    spark = hospital.sparkSession
    merged = merge_hospitals(hospital)
    former_path = tb.table_path(folder, "former_id")
    merged.select(F.explode("former_ids").alias("former_id"), "hospital_pk").write.parquet(former_path)
    former = spark.read.schema(FORMER_ID_SCHEMA).parquet(former_path)
    merged.select(*S.HOSPITAL_COLUMNS).write.parquet(tb.table_path(folder, "hospital"))
    for name, table, part in (("hospital_beds", move_beds(beds, former), "collection_week"), ("rating", move_ratings(rating, former), "day")):
        table.hint("rebalance", part).write.partitionBy(part).parquet(tb.table_path(folder, name))
    return repaired_hospitals(tb.read_hospital(spark, folder), tb.read_beds(spark, folder), tb.read_rating(spark, folder), former)


def repaired_hospitals(hospital: DataFrame, beds: DataFrame, rating: DataFrame, former: DataFrame) -> DataFrame:
    """Every hospital with its former ids, its number of stored weeks and ratings, and its latest rating."""
    ids = former.groupBy("hospital_pk").agg(F.array_sort(F.collect_list("former_id")).alias("former_ids"))
    weeks = beds.groupBy(F.col("hospital").alias("hospital_pk")).agg(F.count("*").alias("weeks"))
    ratings = rating.groupBy(F.col("hospital").alias("hospital_pk")).agg(
        F.count("*").alias("ratings"), F.max(F.struct("day", "rating")).getField("rating").alias("latest_rating"))
    joined = hospital.join(ids, "hospital_pk", "left").join(weeks, "hospital_pk", "left").join(ratings, "hospital_pk", "left")
    return joined.select(
        *S.HOSPITAL_COLUMNS, F.coalesce("former_ids", F.array().cast("array<string>")).alias("former_ids"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("weeks", "ratings")), "latest_rating",
    )
