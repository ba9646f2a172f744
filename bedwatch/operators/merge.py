"""Dimension merges without MERGE or UPDATE: aggregates, a join, a union.

Parquet tables cannot be updated in place, so a merge computes the next
version of the dimension as a DataFrame. "First row wins" and "last
non-null value wins" are expressed as ``min_by`` / ``max_by`` aggregates over
an order column, never as a window: the aggregates combine map-side, so a
key that holds a large share of the lines is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(cols: list[str], order: Column, where: Column, out: str) -> Column:
    """Aggregate: struct of ``cols`` from the earliest row meeting ``where``."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.when(where, order)).alias(out)


def last_by_key(cols: list[str], order: Column, where: Column, out: str) -> Column:
    """Aggregate: struct of ``cols`` from the latest row meeting ``where``."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.when(where, order)).alias(out)


def last_non_null(col: str, order: Column, where: Column, out: str) -> Column:
    """Aggregate: the latest non-null value of ``col`` among rows meeting ``where``."""
    return F.max_by(F.col(col), F.when(where & F.col(col).isNotNull(), order)).alias(out)


def merge_dimension(
    dim: DataFrame,
    per_key: DataFrame,
    key: str,
    all_cols: list[str],
    owned: list[str],
    insert_struct: str,
    update_cols: dict[str, Column],
    do_insert: Column,
    do_update: Column,
) -> DataFrame:
    """Next dimension version from the stored one and a per-key change table.

    ``per_key`` has one row per key seen in the batch. Keys flagged by
    ``do_update`` (stored keys) take ``update_cols`` for the owned columns;
    keys flagged by ``do_insert`` (new keys) are added from the struct
    ``insert_struct``, other columns NULL. Everything else is unchanged.
    """
    stored = dim.withColumn("_stored", F.lit(True))
    joined = stored.join(per_key, key, "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    out = []
    for c in all_cols:
        if c == key:
            out.append(F.col(key))
            continue
        if c in owned:
            new_val = F.col(f"{insert_struct}.{c}")
            upd = update_cols[c]
            expr = (
                F.when(is_stored & F.coalesce(do_update, F.lit(False)), upd)
                .when(is_stored, F.col(c))
                .otherwise(new_val)
            )
        else:
            expr = F.when(is_stored, F.col(c))
        out.append(expr.alias(c))
    keep = is_stored | F.coalesce(do_insert, F.lit(False))
    return joined.where(keep).select(*out)
