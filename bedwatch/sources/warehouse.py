"""A folder of stored tables with per-load commits and a progress ledger.

Layout under ``root``::

    hospital/version=<n>/                  full dimension, one folder per version (n >= 1)
    hospital_beds/attempt=<id>/collection_week=<d>/   facts appended by one load attempt
    rating/attempt=<id>/day=<d>/           ratings appended by one load attempt
    rejects/<feed>/<load>/                 reject CSV of one load
    ledger/                                one row per committed load
    work/<name>/                           staged intermediate tables

A load writes its dimension version first, then its facts under a new
``attempt`` folder, then its reject CSV, and finally appends its ledger row,
which names the attempt and is the commit point. Readers only see the
dimension version and the attempts named by ledger rows, so what a stopped
load has written stays invisible, whatever is loaded after it. One writer at
a time is assumed.

The tables that existed before the first load (version 0 of the dimension,
the stored facts and ratings) are read in place from ``base_folder``, which
holds ``hospital.parquet``, ``hospital_beds.parquet`` and ``rating.parquet``;
they are never copied or modified.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from bedwatch import schemas as S
from bedwatch.sources import tables as tb

LEDGER_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("feed", StringType()),
        StructField("load_id", StringType()),
        StructField("file_name", StringType()),
        StructField("day", StringType()),
        StructField("hospital_version", LongType()),
        StructField("hospitals_inserted", LongType()),
        StructField("hospitals_updated", LongType()),
        StructField("facts_inserted", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("broken_lines", LongType()),
        StructField("max_rating_id", LongType()),
        StructField("attempt", StringType()),
        StructField("committed_at", TimestampType()),
    ]
)


# Reject files keep text exactly as received: no trimming, '"' escapes a
# quote. A NULL is written as nothing and an empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Spark reads compressed CSV files like plain ones. Repeated text is short even at the fastest level.
CSV_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class Warehouse:
    """Stored hospital, hospital_beds and rating tables under one root."""

    def __init__(self, spark: SparkSession, root: str, base_folder: str):
        self.spark = spark
        self.root = root
        self.base_folder = base_folder

    # ------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # ------------------------------------------------------------ ledger
    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger"))
        except Exception as err:  # no load committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def ledger_rows(self, feed: str | None = None) -> list:
        """Committed loads in commit order (one row per load; a small table)."""
        df = self.ledger()
        if feed is not None:
            df = df.where(F.col("feed") == feed)
        return df.orderBy("seq").collect()

    def not_loaded(self, files: DataFrame, feed: str) -> DataFrame:
        """The rows of ``files`` (column ``file_name``) whose file has no committed load."""
        done = self.ledger().where(F.col("feed") == feed).select("file_name").distinct()
        return files.join(done, "file_name", "left_anti")

    def _state(self) -> tuple[int, int, int | None]:
        """(last seq, current dimension version, largest rating id of a load), from the ledger."""
        last = self.ledger().agg(F.max("seq"), F.max_by("hospital_version", "seq"), F.max("max_rating_id")).first()
        return last[0] or 0, last[1] or 0, last[2]

    def next_seq(self) -> int:
        return self._state()[0] + 1

    def record_loads(self, rows: list[dict]) -> None:
        """Append ledger rows, one per load, in one write.

        This is the commit point of the loads it names: their outputs must
        be fully written before it is called.
        """
        if not rows:
            return
        columns = [f for f in LEDGER_SCHEMA.fields if f.name != "committed_at"]
        out = self.spark.createDataFrame([tuple(r[f.name] for f in columns) for r in rows], StructType(columns))
        out.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("ledger"))

    # ------------------------------------------------------------ dimension
    def max_rating_id(self) -> int:
        """The largest rating id stored: from the ledger when a quality load
        has committed (no scan of the ratings), else from the base table."""
        from_ledger = self._state()[2]
        if from_ledger is not None:
            return int(from_ledger)
        base = tb.read_rating(self.spark, self.base_folder).agg(F.max("id")).first()[0]
        return int(base or 0)

    def hospital_version(self) -> int:
        return self._state()[1]

    def hospital(self, version: int | None = None) -> DataFrame:
        v = self.hospital_version() if version is None else version
        if v == 0:
            return tb.read_hospital(self.spark, self.base_folder)
        return self.spark.read.schema(S.HOSPITAL_SCHEMA).parquet(self.path("hospital", f"version={v}"))

    def write_hospital(self, df: DataFrame, version: int) -> DataFrame:
        """Write a full dimension version (overwriting a version left by a
        stopped run) and return it read back from storage."""
        path = self.path("hospital", f"version={version}")
        df.select(*S.HOSPITAL_COLUMNS).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(S.HOSPITAL_SCHEMA).parquet(path)

    # ------------------------------------------------------------ facts
    def _appended(self, table: str, schema: StructType, attempt: str | None) -> DataFrame:
        """Rows written by one attempt, or by all that the ledger names."""
        full = StructType([*schema.fields, StructField("attempt", StringType())])
        try:
            rows = self.spark.read.schema(full).parquet(self.path(table))
        except Exception as err:  # no load has written this table yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise
        if attempt is None:
            rows = rows.join(self.ledger().select("attempt").distinct(), "attempt", "left_semi")
        else:
            rows = rows.where(F.col("attempt") == attempt)
        return rows.select(*schema.fieldNames())

    def new_beds(self, attempt: str | None = None) -> DataFrame:
        """Weekly facts appended by committed loads, or by one attempt."""
        return self._appended("hospital_beds", S.BEDS_SCHEMA, attempt)

    def new_rating(self, attempt: str | None = None) -> DataFrame:
        """Ratings appended by committed loads, or by one attempt."""
        return self._appended("rating", S.RATING_SCHEMA, attempt)

    def beds(self) -> DataFrame:
        """Stored weekly facts: the base table plus committed loads."""
        return tb.read_beds(self.spark, self.base_folder).unionByName(self.new_beds())

    def rating(self) -> DataFrame:
        """Stored ratings: the base table plus committed loads."""
        return tb.read_rating(self.spark, self.base_folder).unionByName(self.new_rating())

    def _append(self, df: DataFrame, table: str, cols: list[str], part: str) -> str:
        """Write rows under a new attempt and return its id.

        Rebalancing gathers a week's rows in few files, and splits a week that
        is large over several tasks.
        """
        attempt = uuid.uuid4().hex
        (df.select(*cols, F.lit(attempt).alias("attempt")).hint("rebalance", part)
         .write.mode("append").partitionBy("attempt", part).parquet(self.path(table)))
        return attempt

    def write_beds(self, df: DataFrame) -> str:
        """Facts of one batch of loads, by week; returns the attempt's id for the ledger."""
        return self._append(df, "hospital_beds", S.BEDS_COLUMNS, "collection_week")

    def write_rating(self, df: DataFrame) -> str:
        """Ratings of one batch of loads, by day; returns the attempt's id for the ledger."""
        return self._append(df, "rating", S.RATING_COLUMNS, "day")

    # ------------------------------------------------------------ rejects
    def write_rejects(self, df: DataFrame, feed: str, empty_load_ids: list[str]) -> None:
        """Reject sets of loads (column ``load_id``) as headered CSV (gzip), reasons
        joined by ';', one folder per load, each replacing the previous one.

        ``empty_load_ids`` names the loads without rejects; they get a
        header-only file, so an old reject file never survives a clean reload.
        """
        text = df.select(*df.drop("reasons", tb.BROKEN_LINE).columns, F.array_join("reasons", ";").alias("reasons"), tb.BROKEN_LINE)
        path = self.path("rejects", feed)
        writer = text.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS, **CSV_COMPRESSION)
        writer.partitionBy("load_id").csv(path)
        if empty_load_ids:
            header = ",".join(text.drop("load_id").columns)
            rows = self.spark.createDataFrame([(i, header) for i in empty_load_ids], "load_id string, value string")
            rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").text(path)

    def rejects_of(self, feed: str, load_ids: list[str], schema: StructType) -> DataFrame:
        """Reject rows of the given loads read back from their CSV files,
        typed by ``schema`` (the feed's columns) with ``reasons`` as an array."""
        text = StructType([StructField(c, StringType()) for c in (*schema.fieldNames(), "reasons", tb.BROKEN_LINE, "load_id")])
        empty = "\x01"  # keeps "" apart from a NULL while reading
        found = (self.spark.read.schema(text).options(**CSV_OPTIONS).option("multiLine", True).option("emptyValue", empty)
                 .csv(self.path("rejects", feed)) if load_ids else self.spark.createDataFrame([], text))
        return found.where(F.col("load_id").isin(load_ids)).select(
            *[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields],
            F.split("reasons", ";").alias("reasons"),
        )

    # ------------------------------------------------------------ staging
    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table and return it read back, cutting the
        lineage so later writes to the stored tables cannot change it."""
        path = self.path("work", name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)
