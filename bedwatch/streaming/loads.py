"""Continuous loads: drop files are loaded as they arrive.

A landing folder has two parts: ``lines``, the feed lines of drop files, and
``complete``, the names of the files whose lines have all landed. The stream
follows the names, and ``foreachBatch`` reads each named file whole, so a drop
file may arrive in any number of pieces. Named files that are not yet in the
warehouse ledger are applied as load units in file-name order, with exactly the
per-file semantics of the batch loaders (they share the same code). Late lines
are loaded like any other; nothing is dropped for lateness.

Exactly once: the stream's checkpoint replays an unfinished micro-batch
after a restart, the ledger makes it skip files already committed, and an
uncommitted attempt is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bedwatch import schemas as S
from bedwatch.plans import capacity, incremental, quality
from bedwatch.sources.warehouse import Warehouse


def land_files(lines: DataFrame, names: list[str], landing: str) -> None:
    """Land the lines of the named drop files, then mark the files complete."""
    lines.where(F.col("file_name").isin(names)).write.mode("append").parquet(f"{landing}/lines")
    mark_complete(lines.sparkSession, names, landing)


def mark_complete(spark: SparkSession, names: list[str], landing: str) -> None:
    """Tell the streams that all lines of the named drop files have landed."""
    spark.createDataFrame([(n,) for n in names], "file_name string").coalesce(1).write.mode("append").text(f"{landing}/complete")


def _completed(spark: SparkSession, landing: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(f"{landing}/complete")


def _pending(wh: Warehouse, batch: DataFrame, landing: str, schema: StructType, feed: str) -> DataFrame | None:
    """All lines of the files named in ``batch``, but for those already loaded; None if there are none."""
    named = batch.select(F.col("value").alias("file_name")).distinct()
    todo = [r["file_name"] for r in wh.not_loaded(named, feed).collect()]
    return wh.spark.read.schema(schema).parquet(f"{landing}/lines").where(F.col("file_name").isin(todo)) if todo else None


def start_capacity_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                          files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading capacity drop files (Parquet feed lines) from ``landing``."""

    def apply(batch: DataFrame, epoch: int) -> None:
        todo = _pending(wh, batch, landing, S.CAPACITY_FEED_SCHEMA, capacity.FEED)
        if todo is None or todo.isEmpty():
            return
        capacity.load_capacity(wh, todo, F.col("file_name"), f"capacity-stream-{epoch}")

    stream = _completed(spark, landing, files_per_trigger)
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def start_quality_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading quality release files (Parquet feed lines) from ``landing``.

    Release dates are checked per micro-batch before anything is written; a
    bad date stops the stream at that file.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        todo = _pending(wh, batch, landing, S.QUALITY_FEED_SCHEMA, quality.FEED)
        if todo is None or todo.isEmpty():
            return
        incremental.load_quality_files(wh, todo)

    stream = _completed(spark, landing, files_per_trigger)
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def capacity_results(wh: Warehouse) -> DataFrame:
    return incremental.capacity_file_results(wh)


def quality_results(wh: Warehouse) -> DataFrame:
    return incremental.quality_file_results(wh)
