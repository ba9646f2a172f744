"""Relational database tables as sources and sinks, through JDBC.

Stored tables can be published to, or read back from, a relational
database. Reads are split into parallel range queries on a numeric or date
column so a large table does not come through one connection; writes use
batched inserts from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
                batch_size: int = 10000, partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table``, split into ``partitions`` range queries on
    ``partition_column`` when given (its bounds are read first)."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo_bound, MAX({partition_column}) AS hi_bound FROM {table}) b"
    row = spark.read.jdbc(url, bounds_query, properties=props).first()
    if row is None or row[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=row[0], upperBound=row[1],
                           numPartitions=partitions, properties=props)
