"""Quarantine and skew-safe joins of lines to per-key tables.

Feed lines are keyed by hospital, and one submitter can send a large share
of all lines. Anything that needs a per-key answer on every line (is the key
known, did the key fail) is computed as a per-key aggregate first, then joined
back with :func:`join_keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(lines: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """All lines, each with the row of ``per_key`` (one per key) that it has, if any.

    A small table goes to every task as it is; beside a large one, adaptive
    execution splits a hot key's lines over several tasks. The table is never
    multiplied by salts: its copies may all be broadcast through the driver.
    """
    return lines.join(per_key, key, "left")


def group_reasons(lines: DataFrame, keys: list[str], reasons: str = "reasons") -> DataFrame:
    """Failing groups with the sorted distinct reasons over all their lines.

    Reasons are exploded before grouping, so the partial aggregate holds at
    most one entry per distinct code; a NULL key is a group of its own.
    """
    exploded = lines.where(F.size(reasons) > 0).select(*keys, F.explode(reasons).alias("_reason"))
    return exploded.groupBy(*keys).agg(F.array_sort(F.collect_set("_reason")).alias("group_reasons"))
