"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bedwatch.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder, and read back.

    Cuts the lineage: a lost executor costs a read, not the steps before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
