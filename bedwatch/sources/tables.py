"""Readers for stored tables and raw feeds.

Stored tables are Parquet with fixed schemas; reading with an explicit
schema lets Catalyst prune columns and push filters to the scan. Raw feeds
are read as text only: either a Parquet table of feed lines, or headered CSV
drop files whose columns are picked by header name.
"""

from __future__ import annotations

import os
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bedwatch import schemas
from bedwatch.operators.sequence import number_in_order


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder holding ``<name>.parquet`` entries."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored table with its declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


#: Session setting: how many partitions to deal feed lines to before they are cleaned. Unset, the scan's own splits
#: are kept. Set it where a feed comes in few, large row groups, which a scan cannot split.
FEED_PARTITIONS = "spark.bedwatch.feedPartitions"


def spread_lines(df: DataFrame) -> DataFrame:
    """Feed lines dealt by line number to as many partitions as the session asks for."""
    wanted = df.sparkSession.conf.get(FEED_PARTITIONS, None)
    return df.repartition(int(wanted), "line_no") if wanted else df


def create_tables(spark: SparkSession, folder: str) -> None:
    """Create the three stored tables, empty and typed, in ``folder``."""
    for name, schema in (("hospital", schemas.HOSPITAL_SCHEMA), ("hospital_beds", schemas.BEDS_SCHEMA),
                         ("rating", schemas.RATING_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(folder, name))


def read_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "hospital"), schemas.HOSPITAL_SCHEMA)


def read_beds(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "hospital_beds"), schemas.BEDS_SCHEMA)


def read_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The attempts to load drop files into a long-lived warehouse."""
    return spark.read.parquet(table_path(folder, "load_ledger"))


def read_rating(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "rating"), schemas.RATING_SCHEMA)


def read_capacity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw capacity feed table: one row per CSV line, every field text."""
    return spread_lines(
        read_parquet_table(spark, table_path(folder, "capacity_feed"), schemas.CAPACITY_FEED_SCHEMA))


def read_quality_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw quality feed table: one row per CSV line, every field text."""
    return read_parquet_table(spark, table_path(folder, "quality_feed"), schemas.QUALITY_FEED_SCHEMA)


#: Text of a CSV line whose fields do not match its header; NULL for all other lines.
BROKEN_LINE = "broken_line"

# Every field as text; '"' escapes a doubled quote inside a quoted field.
_CSV_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN_LINE}
_HEADER_READERS = 16


def csv_files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """The files under ``path``, in order of their paths."""
    return sorted(unquote(f) for f in spark.read.text(path).inputFiles())


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The CSV files under ``path`` with their column names.

    Each header is read by a small task that stops after the first line; several run at a time.
    """
    files = csv_files(spark, path)

    def header(file: str) -> list[str]:
        names = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(file).columns
        return [c.removeprefix("\ufeff") for c in names if c != BROKEN_LINE]

    with ThreadPool(_HEADER_READERS) as pool:
        return dict(zip(files, pool.map(header, files)))


#: A drop file may arrive compressed. Its name is the same without this, so no file is loaded in both forms.
_GZIP = ".gz"


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1].removesuffix(_GZIP)


def missing_column(header: list[str], columns: dict[str, str], needed: str) -> str | None:
    """What is wrong with a header that names neither ``needed`` nor its published form; None if nothing is."""
    return None if {needed, *(h for h, c in columns.items() if c == needed)} & set(header) else f"no column for {needed}"


def _csv_lines(spark: SparkSession, headers: dict[str, list[str]], multi_line: bool, columns: dict[str, str], key: str) -> DataFrame:
    """CSV lines with each column taken by name from the file's own header.

    A line with more or fewer fields than its header is broken: all its fields are NULL, and ``broken_line`` has its
    text. ``line_no`` is unique and grows with the lines of a file. With ``multi_line``, quoted line breaks are part of
    the text and each file is read by one task.
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers.items():
        if problem := missing_column(header, columns, key):
            raise ValueError(f"{problem} in {file}")
        alike.setdefault(tuple(header), []).append(file)
    if not alike:
        raise ValueError("no CSV file with a header")
    parts = []
    for header, files in alike.items():
        places = [f"_c{k}" for k in range(len(header))]
        schema = StructType([StructField(c, StringType()) for c in (*places, BROKEN_LINE)])
        raw = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=multi_line).csv(files)
        at = {name: place for place, name in reversed(list(zip(places, header)))}
        taken = {name: at.get(published, at.get(name)) for published, name in columns.items()}
        parts.append(raw.select(
            *(F.when(F.col(BROKEN_LINE).isNull(), F.col(c) if c else F.lit(None).cast("string")).alias(name) for name, c in taken.items()),
            BROKEN_LINE,
            F.regexp_replace("_metadata.file_name", rf"\{_GZIP}\z", "").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        ))
    lines = reduce(DataFrame.unionByName, parts)
    if multi_line:  # one task reads a file from its start
        return lines.withColumn("line_no", F.monotonically_increasing_id()).drop("_split")
    # Splits sort by where they start, and ids grow within a split.
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    return number_in_order(lines, ["file_name", "_split", "_id"], [F.col("file_name"), F.col("_split")], out="line_no").drop("_split", "_id")


CAPACITY_CSV_COLUMNS = {c: c for c in schemas.CAPACITY_FEED_TEXT_COLUMNS}


def read_capacity_csv(spark: SparkSession, path: str | dict[str, list[str]], multi_line: bool = True) -> DataFrame:
    """Capacity drop files (headered CSV) as feed lines; ``path`` may be what ``csv_headers`` found.

    Columns are taken by each file's own header; extra columns are ignored and missing ones become NULL, but the
    hospital id must be there. ``received_at`` is the file's modification time. Broken lines keep their text in
    ``broken_line``. Set ``multi_line`` to False where no field holds a line break: Spark can then split large files.
    """
    headers = path if isinstance(path, dict) else csv_headers(spark, path)
    df = _csv_lines(spark, headers, multi_line, CAPACITY_CSV_COLUMNS, "hospital_pk")
    return df.select(*schemas.CAPACITY_FEED_COLUMNS, BROKEN_LINE)


def read_quality_csv(spark: SparkSession, path: str | dict[str, list[str]], release: str | None = None,
                     multi_line: bool = True) -> DataFrame:
    """Quality release files (headered CSV, headers with spaces) as feed lines; otherwise as ``read_capacity_csv``.

    Headers may also be the feed's column names, as reject files have them.
    ``release`` is the load's date argument; when omitted it is taken from the
    ``YYYY-MM-DD`` in each file name.
    """
    headers = path if isinstance(path, dict) else csv_headers(spark, path)
    df = _csv_lines(spark, headers, multi_line, schemas.QUALITY_CSV_HEADERS, "facility_id")
    named = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return df.withColumn("release", named if release is None else F.lit(release)).select(*schemas.QUALITY_FEED_COLUMNS, BROKEN_LINE)
