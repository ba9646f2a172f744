"""Corrected re-sends applied to the stored weekly facts.

The capacity load keeps the first line of a hospital and week and refuses later
ones as duplicates. Restating takes their values after all: each measure on its
own becomes the last value that a line gives, so a missing value never erases
one. Only the weeks that lines speak of are read and written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.operators.merge import last_non_null
from bedwatch.plans import capacity, loading
from bedwatch.plans.loading import KEY, line_order

FACT = ["hospital", "collection_week"]


def corrections(lines: DataFrame, hospital: DataFrame) -> DataFrame:
    """One row per hospital and week of capacity lines (see ``loading.stage_lines``), with each measure's last value.

    Lines count if they have a key, a valid week and no bad measure, and their hospital is in the dimension or would be
    inserted by a load of these lines. They are added up before anything is joined, so a busy submitter does no harm.
    """
    keyed = lines.where(F.col(KEY).isNotNull())
    known = loading.first_units(hospital, [capacity.unit_summary(keyed)]).where("stored OR entered IS NOT NULL")
    sound = keyed.where(F.col("collection_week").isNotNull() & ~F.array_contains("reasons", S.BAD_MEASURE))
    latest = sound.groupBy(KEY, "collection_week").agg(*(last_non_null(m, line_order(), F.lit(True), m) for m in S.MEASURES))
    return latest.join(known, KEY, "left_semi").select(F.col(KEY).alias("hospital"), "collection_week", *S.MEASURES)


def write_by_week(beds: DataFrame, path: str) -> None:
    """Weekly facts as a table with one folder per week; a week that is there already is replaced, others stay."""
    (beds.select(*S.BEDS_COLUMNS).hint("rebalance", "collection_week").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("collection_week").parquet(path))


def read_by_week(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.BEDS_SCHEMA).parquet(path).select(*S.BEDS_COLUMNS)


def restate(spark: SparkSession, path: str, corrected: DataFrame, work: str) -> DataFrame:
    """Merge ``corrected`` facts into the table at ``path`` (see ``write_by_week``), rewriting only their weeks.

    The new weeks are complete under ``work`` before the first old one goes. A run that stops while replacing them can
    be repeated: merging the same facts again changes nothing. One writer at a time is assumed.
    """
    run = f"{work}/{uuid.uuid4().hex}"
    corrected.write.parquet(f"{run}/corrections")
    corrected = read_by_week(spark, f"{run}/corrections")
    weeks = [r[0] for r in corrected.select("collection_week").distinct().collect()]  # bounded by the calendar
    stored = read_by_week(spark, path).where(F.col("collection_week").isin(weeks))
    new = [F.coalesce(F.col(f"n.{m}"), F.col(f"o.{m}")).alias(m) for m in S.MEASURES]
    merged = stored.alias("o").join(corrected.alias("n"), FACT, "full_outer").select(*FACT, *new)
    merged.write.parquet(f"{run}/weeks")
    if weeks:
        write_by_week(read_by_week(spark, f"{run}/weeks"), path)
    return read_by_week(spark, path)
