"""The dashboard's tables, published after a load together with their control totals."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bedwatch.plans import reports

_AT_A_TIME = 3


def dashboard_reports(hospital: DataFrame, beds: DataFrame, rating: DataFrame) -> dict[str, DataFrame]:
    """The nine tables behind the dashboard's pages."""
    return {
        "records_per_week": reports.records_per_week(beds),
        "recent_beds_available": reports.recent_beds_available(beds),
        "recent_beds_used": reports.recent_beds_used(beds),
        "recent_beds_covid": reports.recent_beds_covid(beds),
        "occupancy_by_rating_complete": reports.occupancy_by_rating_complete(beds, rating),
        "bed_usage_trend": reports.bed_usage_trend(beds),
        "covid_bed_days_by_state": reports.covid_bed_days_by_state(beds, hospital),
        "top_covid_changes": reports.top_covid_changes(beds, hospital),
        "utilization_share_by_state": reports.utilization_share_by_state(beds, hospital),
    }


def publish(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table under its name in ``folder``, in place of the last one, and return the control totals.

    One row per table and measure (every bigint or double column): the table's rows and the column's sum, NULL where
    there is nothing to add. Both are gathered while the table is written, so they speak of what was published.
    """
    def write(item: tuple[str, DataFrame]) -> list[tuple]:
        name, table = item
        measures = [c for c, kind in table.dtypes if kind in ("bigint", "double")]
        seen = Observation(name)
        totals = (F.sum(F.col(c).cast("double")).alias(f"total_{k}") for k, c in enumerate(measures))
        table.observe(seen, F.count(F.lit(1)).alias("rows"), *totals).write.mode("overwrite").parquet(f"{folder}/{name}")
        found = seen.get  # empty if Spark found out beforehand that there are no rows
        return [(name, c, found.get("rows", 0), found.get(f"total_{k}")) for k, c in enumerate(measures)]

    spark = next(iter(tables.values())).sparkSession
    with ThreadPool(_AT_A_TIME) as pool:
        rows = sum(pool.map(write, tables.items()), [])
    return spark.createDataFrame(rows, "report string, column_name string, row_count bigint, total double")
