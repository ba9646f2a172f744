"""How loads, reporting and profiles went over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.plans.staging import stage_quality


def capacity_load_history(ledger: DataFrame) -> DataFrame:
    """Every committed capacity load, with its run number and how often it had been stopped.

    ``run`` counts the commits of one file in time order. ``restarts`` counts the stopped attempts since the run
    before. One file may have been stopped very often, so stopped attempts are matched to the file's few commit
    times and counted, never windowed.
    """
    attempts = ledger.where("feed = 'capacity'")
    in_order = Window.partitionBy("file_name").orderBy("committed_at", "load_id")
    commits = attempts.where("committed_at IS NOT NULL").withColumn("run", F.row_number().over(in_order).cast("bigint"))
    times = commits.groupBy("file_name").agg(F.sort_array(F.collect_list("committed_at")).alias("times"))
    stopped = attempts.where("committed_at IS NULL").join(times, "file_name")
    earlier = F.size(F.filter("times", lambda t: t <= F.col("started_at"))).cast("bigint")
    restarts = stopped.select("file_name", (earlier + 1).alias("run")).groupBy("file_name", "run").agg(F.count("*").alias("restarts"))
    return commits.join(restarts, ["file_name", "run"], "left").select(
        "load_id", "file_name", "committed_at", "hospitals_inserted", "hospitals_updated", "facts_inserted",
        "rows_rejected", "run", F.coalesce("restarts", F.lit(0)).cast("bigint").alias("restarts"),
    )


def hospital_reporting_gaps(beds: DataFrame) -> DataFrame:
    """Per hospital, the stored weeks without a row between its first and last report.

    The list of stored weeks grows with the calendar only, and is looked up as one value.
    """
    stored = beds.select(F.array_sort(F.collect_set("collection_week"))).scalar()
    reports = beds.groupBy("hospital").agg(
        F.min("collection_week").alias("first_week"),
        F.max("collection_week").alias("last_week"),
        F.collect_set("collection_week").alias("_reported"),
    )
    between = F.filter("_stored", lambda w: (w > F.col("first_week")) & (w < F.col("last_week")))
    gaps = reports.withColumn("_stored", stored).withColumn("skipped_weeks", F.array_except(between, "_reported"))
    return gaps.where(F.size("skipped_weeks") > 0).select(
        "hospital", "first_week", "last_week", F.size("skipped_weeks").cast("bigint").alias("skipped"), "skipped_weeks"
    )


def hospital_profile_history(feed: DataFrame) -> DataFrame:
    """The periods in which a hospital's quality profile stayed the same, over the releases that list it.

    A release's profile is the hospital's last line there with a readable emergency flag, missing values included.
    """
    profile = F.struct(*S.QUALITY_DIM_COLUMNS)
    lines = stage_quality(feed).where(F.col("hospital_pk").isNotNull() & F.col("day").isNotNull())
    releases = (
        lines.where(~F.array_contains("reasons", S.BAD_FLAG))
        .groupBy("hospital_pk", "day").agg(F.max_by(profile, F.struct("file_name", "line_no")).alias("profile"))
    )
    by_hospital = Window.partitionBy("hospital_pk").orderBy("day")
    before = F.lag("profile").over(by_hospital)
    starts = releases.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("profile"))).where("NOT _same")
    return starts.select(
        "hospital_pk", F.col("day").alias("valid_from"), F.lead("day").over(by_hospital).alias("valid_to"), "profile.*"
    )


def weekly_total_revisions(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """A week's totals after every drop file that added rows to it.

    ``stored`` holds the weekly facts before the first file, ``appended`` those that files added, with their
    ``file_name``; files count in order of their names. Facts are added up per week and file first, so the running
    totals go over one row per week and file. A total is NULL as long as all its values are.
    """
    sums = {"total_adult": "adult_beds", "total_pediatric": "pediatric_beds", "used_adult": "adult_occupied",
            "used_pediatric": "pediatric_occupied", "used_covid": "covid_beds"}
    facts = stored.withColumn("file_name", F.lit(None).cast("string")).unionByName(appended, allowMissingColumns=True)
    per_file = facts.groupBy("collection_week", "file_name").agg(
        F.count("*").alias("records_added"), *(F.sum(m).alias(name) for name, m in sums.items())
    )
    week = Window.partitionBy("collection_week").orderBy(F.col("file_name").asc_nulls_first())
    so_far = per_file.select(
        "collection_week", "file_name", "records_added",
        F.count("file_name").over(week).alias("revision"),
        F.sum("records_added").over(week).alias("records"),
        *(F.sum(name).over(week).alias(name) for name in sums),
    )
    return so_far.where("file_name IS NOT NULL").select(
        "collection_week", "file_name", "revision", "records_added", "records", "total_adult", "total_pediatric",
        "used_adult", "used_pediatric", (F.col("used_adult") + F.col("used_pediatric")).alias("used"), "used_covid",
    )
