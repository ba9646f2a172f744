"""Each job that has reference SQL returns the same rows as DuckDB does."""

import datetime as dt
import math
import os

import duckdb
import pytest

from bedwatch import jobs
from bedwatch.plans import sql

TABLES = ["hospital", "hospital_beds", "rating", "capacity_feed", "quality_feed", "load_ledger"]
QUERIES = sql.all_queries()
# Queries whose row order is part of the result.
ORDERED = {
    "records_per_week", "weekly_bed_summary", "recent_bed_summary", "recent_beds_available",
    "recent_beds_used", "recent_beds_covid", "bed_usage_trend", "occupancy_by_rating",
    "occupancy_by_rating_complete", "utilization_by_state", "utilization_by_ownership",
    "utilization_share_by_state", "reporting_states", "utilization_series", "top_covid_changes",
    "busiest_submitters", "weekly_icu_summary",
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(folder, text):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(text).fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = duck(folder, QUERIES[name])
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
