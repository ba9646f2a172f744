"""Results do not depend on how many shuffle partitions the session uses."""

from pyspark.sql import functions as F

from bedwatch import jobs
from bedwatch.plans import capacity
from bedwatch.sources import tables as tb
from bedwatch.sources.warehouse import Warehouse


def _rounded(rows):
    # Sums of doubles may differ in the last bits when the summing order changes.
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


def _load(spark, odd_dir, root):
    wh = Warehouse(spark, root, odd_dir)
    batch = capacity.load_capacity(wh, tb.read_capacity_feed(spark, odd_dir), F.lit("whole_feed"), "whole")
    return (
        sorted(tuple(r) for r in batch.hospital.collect()),
        sorted(tuple(r) for r in batch.facts.collect()),
        sorted((r["line_no"], tuple(r["reasons"])) for r in batch.rejects.collect()),
        tuple(batch.results.first()),
    )


def test_load_and_report_independent_of_partitions(spark, odd_dir, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _load(spark, odd_dir, str(tmp_path / "one"))
        report_one = _rounded(jobs.utilization_by_state(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _load(spark, odd_dir, str(tmp_path / "many"))
        report_many = _rounded(jobs.utilization_by_state(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
    assert report_one == report_many
