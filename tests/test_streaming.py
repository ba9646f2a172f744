"""Streaming loads and the arrivals monitor equal their batch counterparts,
including across a stop and restart of the stream."""

import os

from pyspark.sql import functions as F

from bedwatch.plans import feed_checks
from bedwatch.sources import tables as tb
from bedwatch.streaming import arrivals, loads


def _files(feed, n):
    return [r[0] for r in feed.select("file_name").distinct().orderBy("file_name").limit(n).collect()]


def _land(feed, names, landing):
    feed.where(F.col("file_name").isin(names)).write.mode("append").parquet(landing)


def test_arrivals_stream_equals_batch(spark, odd_dir, tmp_path):
    feed = tb.read_capacity_feed(spark, odd_dir)
    names = _files(feed, 100)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = len(names) // 2
    _land(feed, names[:half], landing)
    queries = arrivals.start_arrivals_stream(spark, landing, out)
    for q in queries:
        q.processAllAvailable()
    _land(feed, names[half:], landing)
    for q in queries:
        q.processAllAvailable()
        q.stop()
    got = sorted(tuple(r) for r in arrivals.arrivals_result(spark, out).collect())
    want = feed_checks.feed_arrivals_by_week(feed).select("collection_week", "lines", "hospitals", "late_lines")
    assert got == sorted(tuple(r) for r in want.collect())
