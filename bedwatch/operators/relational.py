"""Generic relational steps used by the reports.

Each function takes column names as parameters and returns a lazy
DataFrame; none collects data to the driver. "Latest" and "previous" are
table-wide values computed as scalar subqueries, so a filter on a partition
column prunes partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combined_sum(a: str, b: str) -> Column:
    """SUM(a) + SUM(b): a NULL in one row still lets the row contribute, but
    a group whose a or b is all NULL gives NULL. Not SUM(a + b)."""
    return F.sum(F.col(a)) + F.sum(F.col(b))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or den is 0."""
    return F.try_divide(num, F.when(den != F.lit(0), den))


def latest_value(df: DataFrame, col: str) -> Column:
    """The table-wide maximum of ``col`` as a scalar subquery expression."""
    return df.select(F.max(col)).scalar()


def latest_snapshot(df: DataFrame, time: str) -> DataFrame:
    """Rows at the table-wide latest value of ``time``."""
    return df.where(F.col(time) == latest_value(df, time))


def previous_value(df: DataFrame, time: str) -> Column:
    """The greatest value of ``time`` below the table-wide latest."""
    return df.where(F.col(time) < latest_value(df, time)).select(F.max(time)).scalar()


def previous_snapshot(df: DataFrame, time: str) -> DataFrame:
    """Rows at the second-latest distinct value of ``time``; empty if only one."""
    return df.where(F.col(time) == previous_value(df, time))


def period_change(df: DataFrame, key: str, time: str, value: str, out: str = "changes") -> DataFrame:
    """abs(value at latest - value at previous) per key present at both.

    Both periods come from one pass over the two latest periods and one
    aggregation per key, instead of a self-join of two scans.
    """
    latest = latest_value(df, time)
    prev = previous_value(df, time)
    two = df.where((F.col(time) == latest) | (F.col(time) == prev)).select(
        key, F.col(time) == latest, value
    ).toDF(key, "_is_new", "_v")
    per_key = two.groupBy(key).agg(
        F.max(F.when(F.col("_is_new"), F.lit(1))).alias("_has_new"),
        F.max(F.when(~F.col("_is_new"), F.lit(1))).alias("_has_old"),
        F.max(F.when(F.col("_is_new"), F.col("_v"))).alias("_new"),
        F.max(F.when(~F.col("_is_new"), F.col("_v"))).alias("_old"),
    )
    return per_key.where(F.col("_has_new").isNotNull() & F.col("_has_old").isNotNull()).select(
        key, F.abs(F.col("_new") - F.col("_old")).alias(out)
    )


def max_with_ties(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the maximum non-null value."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def count_by(df: DataFrame, keys: list[str], out: str = "records") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
