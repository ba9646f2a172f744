"""Weekly bed, COVID, occupancy and utilization reports over the stored tables.

Every report is a single lazy plan over ``hospital_beds`` (weekly facts,
partitioned by week when written by the loads), ``hospital`` (dimension) and
``rating`` (snapshots). Facts are aggregated before anything is joined where
the grouping allows it, so the join sees one row per hospital (or per
hospital and week) rather than per fact row.

Sum rules: a SUM skips NULLs and is NULL over only NULLs; "used" and
"total" are sums of two sums, so a group whose one term is all NULL gives
NULL. Nothing is replaced by 0. Ratios are NULL for a NULL part or a zero
denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.operators.relational import (
    combined_sum,
    count_by,
    latest_value,
    max_with_ties,
    period_change,
    previous_value,
    safe_ratio,
    top_k,
)

WEEKLY_TOTALS = ["total_adult", "total_pediatric", "used_adult", "used_pediatric", "used", "used_covid"]


def _weekly_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("adult_beds").alias("total_adult"),
        F.sum("pediatric_beds").alias("total_pediatric"),
        F.sum("adult_occupied").alias("used_adult"),
        F.sum("pediatric_occupied").alias("used_pediatric"),
        combined_sum("adult_occupied", "pediatric_occupied").alias("used"),
        F.sum("covid_beds").alias("used_covid"),
    )


def records_per_week(beds: DataFrame) -> DataFrame:
    """Rows loaded per collection week, newest first."""
    return count_by(beds, ["collection_week"]).orderBy(F.col("collection_week").desc())


def records_vs_previous_week(beds: DataFrame) -> DataFrame:
    """The latest week's row count beside the previous stored week's.

    Both weeks are table-wide scalars; the counts come from one aggregate
    over the two weeks. Previous columns are NULL when only one week exists.
    """
    latest = latest_value(beds, "collection_week")
    prev = previous_value(beds, "collection_week")
    two = beds.where((F.col("collection_week") == latest) | (F.col("collection_week") == prev))
    counts = two.agg(
        F.max("collection_week").alias("week"),
        F.count_if(F.col("collection_week") == latest).alias("records"),
        F.min(F.when(F.col("collection_week") < latest, F.col("collection_week"))).alias("previous_week"),
        F.count_if(F.col("collection_week") < latest).alias("previous_records"),
    )
    return counts.where(F.col("week").isNotNull()).select(
        "week",
        "records",
        "previous_week",
        F.when(F.col("previous_week").isNotNull(), F.col("previous_records")).alias("previous_records"),
    )


def weekly_bed_summary(beds: DataFrame) -> DataFrame:
    """Beds available, used and used by COVID patients per week, newest first."""
    return _weekly_totals(beds, ["collection_week"]).select("collection_week", *WEEKLY_TOTALS).orderBy(
        F.col("collection_week").desc()
    )


def _recent_weeks(beds: DataFrame, weeks: int) -> DataFrame:
    """The ``weeks`` greatest distinct weeks (a small top-k over distinct weeks)."""
    return beds.select("collection_week").distinct().orderBy(F.col("collection_week").desc()).limit(weeks)


def recent_bed_summary(beds: DataFrame, weeks: int = 5) -> DataFrame:
    """The weekly summary for the latest ``weeks`` weeks only, newest first.

    The week list is a tiny top-k; joined back as a semi join it becomes a
    filter on the fact scan instead of aggregating every week.
    """
    recent = _recent_weeks(beds, weeks)
    return weekly_bed_summary(beds.join(F.broadcast(recent), "collection_week", "left_semi"))


def recent_beds_available(beds: DataFrame, weeks: int = 5) -> DataFrame:
    return recent_bed_summary(beds, weeks).select("collection_week", "total_adult", "total_pediatric")


def recent_beds_used(beds: DataFrame, weeks: int = 5) -> DataFrame:
    return recent_bed_summary(beds, weeks).select("collection_week", "used_adult", "used_pediatric", "used")


def recent_beds_covid(beds: DataFrame, weeks: int = 5) -> DataFrame:
    return recent_bed_summary(beds, weeks).select("collection_week", "used_covid")


def bed_usage_trend(beds: DataFrame) -> DataFrame:
    """All beds used and COVID beds used per week, oldest first."""
    return (
        beds.groupBy("collection_week")
        .agg(
            combined_sum("adult_occupied", "pediatric_occupied").alias("all_used"),
            F.sum("covid_beds").alias("used_covid"),
        )
        .orderBy("collection_week")
    )


def weekly_icu_summary(beds: DataFrame) -> DataFrame:
    """ICU beds, ICU beds used and adult ICU COVID patients per week, with
    the ICU utilization (used over beds, NULL for a NULL sum or zero beds),
    newest first."""
    g = beds.groupBy("collection_week").agg(
        F.sum("icu_beds").alias("icu_beds"),
        F.sum("icu_used").alias("icu_used"),
        F.sum("covid_icu_patients").alias("covid_icu_patients"),
    )
    return g.select("*", safe_ratio(F.col("icu_used"), F.col("icu_beds")).alias("icu_utilization")).orderBy(
        F.col("collection_week").desc()
    )


def reporting_period(beds: DataFrame) -> DataFrame:
    return beds.agg(F.min("collection_week").alias("first_week"), F.max("collection_week").alias("last_week"))


# ---------------------------------------------------------------- ratings


def latest_hospital_snapshot(beds: DataFrame, rating: DataFrame) -> DataFrame:
    """Each rating row at the latest day paired with the hospital's beds at
    the latest week; the two dates are independent table-wide maxima."""
    r = rating.where(F.col("day") == latest_value(rating, "day")).select("id", "hospital", "rating")
    b = beds.where(F.col("collection_week") == latest_value(beds, "collection_week")).select(
        "hospital",
        (F.col("adult_occupied") + F.col("pediatric_occupied")).alias("used"),
        (F.col("adult_beds") + F.col("pediatric_beds")).alias("total"),
    )
    return r.join(b, "hospital", "inner").select("id", "hospital", "rating", "used", "total")


def occupancy_by_rating(beds: DataFrame, rating: DataFrame) -> DataFrame:
    """Fraction of beds in use at the latest week, by rating at the latest day.

    A rating stored twice pairs twice and doubles the sums. The NULL rating
    is its own group, sorted last.
    """
    r = rating.where(F.col("day") == latest_value(rating, "day")).select("hospital", "rating")
    b = beds.where(F.col("collection_week") == latest_value(beds, "collection_week")).select(
        "hospital", "adult_beds", "pediatric_beds", "adult_occupied", "pediatric_occupied"
    )
    g = r.join(b, "hospital", "inner").groupBy("rating").agg(
        combined_sum("adult_occupied", "pediatric_occupied").alias("used"),
        combined_sum("adult_beds", "pediatric_beds").alias("total"),
    )
    return g.select("rating", "used", "total", safe_ratio(F.col("used"), F.col("total")).alias("fraction")).orderBy(
        F.col("rating").asc_nulls_last()
    )


def occupancy_by_rating_complete(beds: DataFrame, rating: DataFrame) -> DataFrame:
    return occupancy_by_rating(beds, rating).na.drop().orderBy("rating")


def ratings_at_latest_day(rating: DataFrame) -> DataFrame:
    """Rating distribution in the latest release; rows exceed hospitals when a
    release was stored twice."""
    latest = rating.where(F.col("day") == latest_value(rating, "day"))
    return latest.groupBy("rating").agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count_distinct("hospital").alias("hospitals")
    )


def rating_changes(rating: DataFrame) -> DataFrame:
    """Distinct (previous, latest) rating pairs that differ, per hospital
    present in both of the two latest releases. NULLs compare equal."""
    latest = latest_value(rating, "day")
    prev = previous_value(rating, "day")
    new = rating.where(F.col("day") == latest).select("hospital", F.col("rating").alias("latest_rating")).distinct()
    old = rating.where(F.col("day") == prev).select("hospital", F.col("rating").alias("previous_rating")).distinct()
    pairs = old.join(new, "hospital", "inner")
    return pairs.where(~F.col("previous_rating").eqNullSafe(F.col("latest_rating"))).select(
        "hospital", "previous_rating", "latest_rating"
    )


def duplicate_rating_loads(rating: DataFrame) -> DataFrame:
    """(hospital, day) snapshots stored more than once."""
    return (
        rating.groupBy("hospital", "day")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("rating").alias("ratings"))
        .where(F.col("copies") > 1)
    )


# ------------------------------------------------------- state and change


def _beds_with(beds: DataFrame, hospital: DataFrame, attrs: list[str]) -> DataFrame:
    """Facts with dimension attributes; unmatched facts drop out."""
    dim = hospital.select(F.col("hospital_pk").alias("hospital"), *attrs)
    return beds.join(dim, "hospital", "inner")


def covid_by_state(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    """COVID beds summed over all weeks per state, NULL state kept.

    Facts are first summed per hospital (one row per hospital), so the join
    to the dimension and the final aggregate see few rows.
    """
    per_hospital = beds.groupBy("hospital").agg(F.sum("covid_beds").alias("covid_beds"))
    return _beds_with(per_hospital, hospital, ["state"]).groupBy("state").agg(
        F.sum("covid_beds").alias("covid_beds")
    )


def covid_bed_days_by_state(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    """Seven times the summed weekly averages per state; incomplete rows dropped."""
    return covid_by_state(beds, hospital).select(
        "state", (F.col("covid_beds") * F.lit(7.0)).alias("covid_bed_days")
    ).na.drop()


def covid_by_state_week(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    return _beds_with(beds, hospital, ["state"]).groupBy("state", "collection_week").agg(
        F.count(F.lit(1)).alias("records"), F.sum("covid_beds").alias("covid_beds")
    )


def state_weekly_bed_summary(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    return _weekly_totals(_beds_with(beds, hospital, ["state"]), ["state", "collection_week"]).select(
        "state", "collection_week", *WEEKLY_TOTALS
    )


def _used_and_total(beds: DataFrame, hospital: DataFrame, group: str) -> DataFrame:
    return _beds_with(beds, hospital, [group]).groupBy(group, "collection_week").agg(
        combined_sum("adult_occupied", "pediatric_occupied").alias("used"),
        combined_sum("adult_beds", "pediatric_beds").alias("total"),
    )


def utilization_by(beds: DataFrame, hospital: DataFrame, group: str) -> DataFrame:
    """used / total per (group, week); NULL group kept and sorted last."""
    g = _used_and_total(beds, hospital, group)
    return g.select(group, "collection_week", safe_ratio(F.col("used"), F.col("total")).alias("utilization")).orderBy(
        F.col(group).asc_nulls_last(), "collection_week"
    )


def utilization_by_state(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    return utilization_by(beds, hospital, "state")


def utilization_by_ownership(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    return utilization_by(beds, hospital, "ownership")


def utilization_share_by_state(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    """Dashboard variant: used / (used + total); rows with a NULL dropped."""
    g = _used_and_total(beds, hospital, "state")
    util = safe_ratio(F.col("used"), F.col("used") + F.col("total"))
    return (
        g.select("state", "collection_week", util.alias("utilization"))
        .na.drop(subset=["state", "utilization"])
        .orderBy("state", "collection_week")
    )


def reporting_states(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    return utilization_share_by_state(beds, hospital).select("state").distinct().orderBy("state")


DEFAULT_STATES = ("CA", "NY", "TX")


def utilization_series(beds: DataFrame, hospital: DataFrame, states=DEFAULT_STATES) -> DataFrame:
    """Dashboard utilization for the chosen states, each in week order.

    The state filter is applied to the dimension before the join, so only the
    chosen states' hospitals reach the aggregate.
    """
    states = list(states)
    if not states:
        return utilization_share_by_state(beds, hospital).limit(0)
    chosen = hospital.where(F.col("state").isin(states))
    return utilization_share_by_state(beds, chosen).orderBy("state", "collection_week")


def largest_covid_change(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    """Hospitals tied for the largest change in COVID beds between the two
    latest weeks (table-wide), with names and locations."""
    changes = period_change(beds, "hospital", "collection_week", "covid_beds")
    joined = _beds_with(changes, hospital, ["hospital_name", "longitude", "latitude", "address", "city", "state"])
    return max_with_ties(joined, "changes").select(
        "hospital_name", "longitude", "latitude", "address", "city", "state", "changes"
    )


def top_covid_changes(beds: DataFrame, hospital: DataFrame, k: int = 10) -> DataFrame:
    """The k largest non-null changes, ties broken by hospital key."""
    changes = period_change(beds, "hospital", "collection_week", "covid_beds").where(
        F.col("changes").isNotNull()
    )
    joined = _beds_with(changes, hospital, ["hospital_name", "city", "state"])
    return top_k(joined, [F.col("changes").desc(), F.col("hospital").asc()], k).select(
        "hospital_name", "city", "state", "changes"
    )


def hospitals_missing_latest_week(beds: DataFrame, hospital: DataFrame) -> DataFrame:
    """Hospitals with a row at the previous stored week and none at the latest."""
    latest = latest_value(beds, "collection_week")
    prev = previous_value(beds, "collection_week")
    two = beds.where((F.col("collection_week") == latest) | (F.col("collection_week") == prev))
    per = two.groupBy("hospital").agg(
        F.max(F.when(F.col("collection_week") == latest, F.lit(1))).alias("_new"),
        F.max(F.when(F.col("collection_week") == prev, F.lit(1))).alias("_old"),
        F.max(F.when(F.col("collection_week") == prev, F.col("covid_beds"))).alias("covid_beds_previous"),
    )
    gone = per.where(F.col("_old").isNotNull() & F.col("_new").isNull())
    dim = hospital.select(F.col("hospital_pk").alias("hospital"), "hospital_name", "state")
    return gone.join(dim, "hospital", "left").select("hospital", "hospital_name", "state", "covid_beds_previous")


def negative_measure_rows(beds: DataFrame, measures: list[str]) -> DataFrame:
    """One row per stored measure value below zero, unpivoted in one pass."""
    long = beds.unpivot(["hospital", "collection_week"], measures, "column_name", "value")
    return long.where(F.col("value") < 0)


# ------------------------------------------------------------------- panel
def hospital_week_panel(beds: DataFrame, hospital: DataFrame, rating: DataFrame) -> DataFrame:
    """Every stored week of every hospital with the hospital's attributes and the rating in force that week.

    In force is the rating of the hospital's latest release day up to the week, also if that one is NULL; of a release
    stored more than once, the row with the greatest id. A hospital's releases are few, so they are gathered into one
    row and searched there: the facts are joined by hospital only, and stay one row each.
    """
    latest = rating.groupBy("hospital", "day").agg(F.max(F.struct("id", "rating")).alias("last"))
    releases = latest.groupBy("hospital").agg(F.collect_list(F.struct("day", F.col("last.rating").alias("rating"))).alias("releases"))
    in_force = F.array_max(F.filter("releases", lambda r: r["day"] <= F.col("collection_week")))
    attributes = [c for c in S.HOSPITAL_COLUMNS if c != "hospital_pk"]
    joined = beds.join(hospital.withColumnRenamed("hospital_pk", "hospital"), "hospital", "left").join(releases, "hospital", "left")
    return joined.withColumn("in_force", in_force).select(
        "hospital", "collection_week", *attributes, *S.MEASURES,
        F.col("in_force.day").alias("rating_day"), F.col("in_force.rating").alias("rating"),
    )
