"""Plan shape: no Python in the hot path, no cartesian products, pruned scans."""

import io
import contextlib

import pytest

from bedwatch import jobs
from bedwatch.plans import sql

LAZY_JOBS = sorted(sql.all_queries()) + [
    "capacity_staging", "quality_staging", "late_capacity_rows", "feed_file_summary", "feed_missing_values",
    "unparseable_weeks", "capacity_duplicate_weeks", "quality_profile_conflicts",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_weekly_summary_reads_only_its_columns(spark, sf001):
    plan = plan_text(jobs.weekly_bed_summary(spark, sf001))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines
    for line in schema_lines:
        assert "icu_beds" not in line and "hospital:" not in line


def test_latest_week_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.top_covid_changes(spark, sf001))
    assert "PushedFilters" in plan
    assert "collection_week" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0] or "DataFilters" in plan
