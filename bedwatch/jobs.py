"""Runnable jobs: each reads the tables in a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the stored tables
(``hospital``, ``hospital_beds``, ``rating``) and the raw feeds
(``capacity_feed``, ``quality_feed``) as ``<name>.parquet``. Report jobs are
lazy plans. Load jobs write: they start a fresh warehouse in the shared
folder named by ``spark.checkpoint.dir``, whose base is the stored tables of
``data_dir`` (read in place, never modified), run the load there and return
what it produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.plans import capacity, feed_checks, history, incremental, loading, quality, reloads, reports, restatement, staging, withdrawal
from bedwatch.plans.loading import Loaded
from bedwatch.session import new_run_dir
from bedwatch.sources import tables as tb
from bedwatch.sources.warehouse import Warehouse


# ------------------------------------------------------------------ reports
def records_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.records_per_week(tb.read_beds(spark, data_dir))


def records_vs_previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.records_vs_previous_week(tb.read_beds(spark, data_dir))


def weekly_bed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_bed_summary(tb.read_beds(spark, data_dir))


def recent_bed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_bed_summary(tb.read_beds(spark, data_dir))


def recent_beds_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_beds_available(tb.read_beds(spark, data_dir))


def recent_beds_used(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_beds_used(tb.read_beds(spark, data_dir))


def recent_beds_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_beds_covid(tb.read_beds(spark, data_dir))


def bed_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bed_usage_trend(tb.read_beds(spark, data_dir))


def weekly_icu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_icu_summary(tb.read_beds(spark, data_dir))


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reporting_period(tb.read_beds(spark, data_dir))


def occupancy_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.occupancy_by_rating(tb.read_beds(spark, data_dir), tb.read_rating(spark, data_dir))


def occupancy_by_rating_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.occupancy_by_rating_complete(tb.read_beds(spark, data_dir), tb.read_rating(spark, data_dir))


def latest_hospital_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_hospital_snapshot(tb.read_beds(spark, data_dir), tb.read_rating(spark, data_dir))


def ratings_at_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratings_at_latest_day(tb.read_rating(spark, data_dir))


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_changes(tb.read_rating(spark, data_dir))


def duplicate_rating_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_rating_loads(tb.read_rating(spark, data_dir))


def covid_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.covid_by_state(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def covid_bed_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.covid_bed_days_by_state(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def covid_by_state_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.covid_by_state_week(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def state_weekly_bed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_weekly_bed_summary(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def utilization_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_by_state(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def utilization_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_by_ownership(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def utilization_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_share_by_state(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def reporting_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reporting_states(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def utilization_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_series(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def largest_covid_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.largest_covid_change(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def top_covid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_covid_changes(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def hospitals_missing_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hospitals_missing_latest_week(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir))


def negative_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_measure_rows(tb.read_beds(spark, data_dir), S.MEASURES)


# ------------------------------------------------------------ feed checks
def late_capacity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.late_capacity_rows(tb.read_capacity_feed(spark, data_dir))


def feed_arrivals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, reporting hospitals and late lines per valid week, whole feed at once."""
    return feed_checks.feed_arrivals_by_week(tb.read_capacity_feed(spark, data_dir)).select(
        "collection_week", "lines", "hospitals", "late_lines")


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.feed_file_summary(tb.read_capacity_feed(spark, data_dir))


def feed_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.feed_missing_values(tb.read_capacity_feed(spark, data_dir))


def unparseable_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.unparseable_weeks(tb.read_capacity_feed(spark, data_dir))


def capacity_duplicate_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.capacity_duplicate_weeks(tb.read_capacity_feed(spark, data_dir))


def quality_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.quality_profile_conflicts(tb.read_quality_feed(spark, data_dir))


def busiest_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.busiest_submitters(tb.read_capacity_feed(spark, data_dir))


def hospital_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.hospital_source_coverage(tb.read_hospital(spark, data_dir))


def stored_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.stored_constraint_violations(
        tb.read_hospital(spark, data_dir), tb.read_rating(spark, data_dir), tb.read_beds(spark, data_dir)
    )


def capacity_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capacity line cleaned, typed and tagged with its row reasons."""
    return staging.stage_capacity(tb.read_capacity_feed(spark, data_dir))


def quality_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality line cleaned, typed and tagged with its row reasons."""
    return staging.stage_quality(tb.read_quality_feed(spark, data_dir))


# ----------------------------------------------------------------- history
def capacity_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.capacity_load_history(tb.read_load_ledger(spark, data_dir))


def hospital_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hospital_reporting_gaps(tb.read_beds(spark, data_dir))


def hospital_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hospital_profile_history(tb.read_quality_feed(spark, data_dir))


# ------------------------------------------------------------------- loads
WHOLE_FEED = "whole_feed"


def _warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, name), data_dir)


def _capacity_whole_feed(spark: SparkSession, data_dir: str) -> Loaded:
    """The whole capacity feed loaded as one file into a fresh warehouse."""
    wh = _warehouse(spark, data_dir, "capacity-load")
    feed = tb.read_capacity_feed(spark, data_dir)
    return capacity.load_capacity(wh, feed, F.lit(WHOLE_FEED), WHOLE_FEED)


def capacity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of loading the whole capacity feed as one file."""
    return capacity.counts_frame(_capacity_whole_feed(spark, data_dir).results)


def capacity_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hospital dimension after the whole capacity feed is loaded as one file."""
    return _capacity_whole_feed(spark, data_dir).hospital


def capacity_new_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly facts appended by loading the whole capacity feed as one file."""
    return _capacity_whole_feed(spark, data_dir).facts


def capacity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject set of loading the whole capacity feed as one file."""
    return _capacity_whole_feed(spark, data_dir).rejects


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.reject_reason_counts(_capacity_whole_feed(spark, data_dir).rejects)


def capacity_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = _capacity_whole_feed(spark, data_dir).hospital
    return capacity.dimension_changes(tb.read_hospital(spark, data_dir), merged, S.CAPACITY_DIM_COLUMNS)


def capacity_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of loading every capacity drop file in arrival order."""
    wh = _warehouse(spark, data_dir, "capacity-incremental")
    return incremental.load_capacity_files(wh, tb.read_capacity_feed(spark, data_dir))


def _quality_all_files(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = _warehouse(spark, data_dir, "quality-load")
    results = incremental.load_quality_files(wh, tb.read_quality_feed(spark, data_dir))
    return wh, results


def quality_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of loading every quality release file in order."""
    return _quality_all_files(spark, data_dir)[1]


def quality_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality_all_files(spark, data_dir)[0].hospital()


def quality_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = _quality_all_files(spark, data_dir)[0].hospital()
    return capacity.dimension_changes(tb.read_hospital(spark, data_dir), merged, S.QUALITY_DIM_COLUMNS)


def rating_append(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _quality_all_files(spark, data_dir)[0]
    return wh.new_rating()


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _quality_all_files(spark, data_dir)[0]
    loads = [r["load_id"] for r in wh.ledger_rows(quality.FEED)]
    return wh.rejects_of(quality.FEED, loads, S.QUALITY_FEED_SCHEMA)


# ------------------------------------------------- corrections and reloads
def restated_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weekly facts with the feed's corrected re-sends applied, written as a table by week."""
    run = new_run_dir(spark, "restated-beds")
    wh = Warehouse(spark, f"{run}/warehouse", data_dir)
    rules = capacity.feed()
    lines = wh.stage(loading.stage_lines(rules, tb.read_capacity_feed(spark, data_dir), F.lit(WHOLE_FEED)).drop("raw"), "lines")
    table = f"{run}/hospital_beds"
    restatement.write_by_week(wh.beds(), table)
    return restatement.restate(spark, table, restatement.corrections(lines, wh.hospital()), f"{run}/work")


def capacity_reject_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly facts recovered by correcting the reject file of the whole capacity feed and loading it again."""
    wh = _warehouse(spark, data_dir, "capacity-reload")
    capacity.load_capacity(wh, tb.read_capacity_feed(spark, data_dir), F.lit(WHOLE_FEED), WHOLE_FEED)
    return reloads.reload_rejects(wh, capacity.feed(), WHOLE_FEED).facts


def quality_reject_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quality file, what loading its corrected rejects right after it recovered."""
    wh = _warehouse(spark, data_dir, "quality-reload")
    return reloads.load_quality_with_reloads(wh, tb.read_quality_feed(spark, data_dir))


def capacity_file_withdrawal(spark: SparkSession, data_dir: str, file_name: str = "capacity_2022-06-03.csv") -> DataFrame:
    """Weekly facts that change when a capacity file is taken back."""
    feed = tb.read_capacity_feed(spark, data_dir)
    before = _warehouse(spark, data_dir, "with-file")
    incremental.load_capacity_files(before, feed)
    after = _warehouse(spark, data_dir, "without-file")
    withdrawal.load_without(after, feed, file_name)
    return withdrawal.changed_beds(before.new_beds(), after.new_beds())  # the tables from before are the same


# -------------------------------------------------------------- publications
def weekly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each week's totals changed with every capacity file that added to it."""
    wh = _warehouse(spark, data_dir, "revisions")
    loaded = capacity.load_capacity(wh, tb.read_capacity_feed(spark, data_dir), F.col("file_name"), "files")
    return history.weekly_total_revisions(tb.read_beds(spark, data_dir), loaded.lines.where("accepted").select("file_name", "collection_week", *S.MEASURES))


def hospital_week_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospital's weeks with its attributes and the rating in force, written as a table by week."""
    panel = reports.hospital_week_panel(tb.read_beds(spark, data_dir), tb.read_hospital(spark, data_dir), tb.read_rating(spark, data_dir))
    path = new_run_dir(spark, "hospital-week-panel")
    panel.hint("rebalance", "collection_week").write.partitionBy("collection_week").parquet(path)
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)
