"""Withdrawn files and revised totals, against the line-by-line model and made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

import sequential_model as model
from bedwatch import jobs
from bedwatch import schemas as S
from bedwatch.plans import history
from bedwatch.sources import tables as tb

W1, W2 = dt.date(2022, 1, 7), dt.date(2022, 1, 14)


def facts(lines, dim, weeks, leave_out=None):
    """(hospital, week) to measures of the rows that the files append one after another."""
    found = {}
    for name in sorted({r["file_name"] for r in lines} - {leave_out}):
        loaded = model.capacity_load([r for r in lines if r["file_name"] == name], dim, weeks | set(found))
        dim = loaded["dim"]
        found |= {(f["hospital_pk"], f["collection_week"]): tuple(f[m] for m in S.MEASURES) for f in loaded["facts"]}
    return found


def test_revisions_of_a_week(spark):
    def beds(*rows):
        return spark.createDataFrame([(*r, *[None] * (len(S.MEASURES) + 2 - len(r))) for r in rows], S.BEDS_SCHEMA)

    stored = beds(("a", W1, None, 1.0))
    added = beds(("b", W1, 5.0, None, 2.0, None)).withColumn("file_name", F.lit("1")).unionByName(
        beds(("c", W1, None, 3.0, 1.0, 4.0), ("d", W2, None), ("e", W2, None)).withColumn("file_name", F.lit("2")))
    got = history.weekly_total_revisions(stored, added).orderBy("collection_week", "revision").collect()
    assert [tuple(r) for r in got] == [
        (W1, "1", 1, 1, 2, 5.0, 1.0, 2.0, None, None, None),
        (W1, "2", 2, 1, 3, 5.0, 4.0, 3.0, 4.0, 7.0, None),
        (W2, "2", 1, 2, 2, None, None, None, None, None, None),
    ]


def test_last_revision_is_the_final_total(spark, odd_dir):
    got = jobs.weekly_total_revisions(spark, odd_dir).collect()
    stored = {r["collection_week"]: r["count"] for r in tb.read_beds(spark, odd_dir).groupBy("collection_week").count().collect()}
    for week in {r.collection_week for r in got}:
        own = sorted((r for r in got if r.collection_week == week), key=lambda r: r.file_name)
        assert [r.revision for r in own] == list(range(1, len(own) + 1))
        assert own[-1].records == stored.get(week, 0) + sum(r.records_added for r in own)
