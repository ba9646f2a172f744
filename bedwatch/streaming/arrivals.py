"""Streaming monitor of capacity arrivals per collection week.

Per valid collection week: lines, distinct reporting hospitals and late
lines (file week after the collection week), kept current as drop files
arrive. Every line counts however late it arrives: there is no watermark,
so state is kept per week (a calendar-bounded key) and per distinct
(week, hospital) pair for the exact hospital count.

Spark cannot combine a plain count and a distinct count in one streaming
aggregation, so two queries share the source: one counts lines and late
lines per week, the other keeps the first line of each (week, hospital)
with ``dropDuplicates`` and counts those per week. Both write their full
current result at every trigger; :func:`arrivals_result` joins them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedwatch import schemas as S
from bedwatch.functions import text as T
from bedwatch.plans.staging import stage_capacity


def _staged_stream(spark: SparkSession, landing: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(S.CAPACITY_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    staged = stage_capacity(reader.parquet(landing))
    return staged.where(F.col("collection_week").isNotNull()).select(
        "collection_week", "hospital_pk", (T.file_date(F.col("file_name")) > F.col("collection_week")).alias("late")
    )


def _snapshot_writer(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch}"))
        batch.sparkSession.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(
            os.path.join(path, "_committed"))
    return write


def start_arrivals_stream(spark: SparkSession, landing: str, out: str,
                          files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two monitor queries; results and checkpoints live under ``out``."""
    staged = _staged_stream(spark, landing, files_per_trigger)
    lines = staged.groupBy("collection_week").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines")
    )
    hospitals = (
        staged.where(F.col("hospital_pk").isNotNull())
        .dropDuplicates(["collection_week", "hospital_pk"])
        .groupBy("collection_week").agg(F.count(F.lit(1)).alias("hospitals"))
    )
    queries = []
    for name, df in (("lines", lines), ("hospitals", hospitals)):
        q = (df.writeStream.outputMode("complete")
             .foreachBatch(_snapshot_writer(os.path.join(out, name)))
             .option("checkpointLocation", os.path.join(out, "checkpoints", name)).start())
        queries.append(q)
    return queries


def _latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        epochs = spark.read.parquet(os.path.join(path, "_committed"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    latest = epochs.agg(F.max("epoch")).first()[0]
    return spark.read.schema(schema).parquet(os.path.join(path, f"epoch={latest}"))


def arrivals_result(spark: SparkSession, out: str) -> DataFrame:
    """The monitor's current result: one row per valid collection week."""
    lines = _latest_snapshot(spark, os.path.join(out, "lines"), "collection_week date, lines bigint, late_lines bigint")
    hospitals = _latest_snapshot(spark, os.path.join(out, "hospitals"), "collection_week date, hospitals bigint")
    return lines.join(hospitals, "collection_week", "left").select(
        "collection_week", "lines", F.coalesce("hospitals", F.lit(0)).alias("hospitals"), "late_lines"
    )
