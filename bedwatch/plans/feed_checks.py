"""Profiles and audits of the raw feeds and the stored tables.

These answer operational questions about ingestion (late lines, per-file
volume, missing-value markers, unparseable weeks, duplicate submissions,
flooding submitters) and about the health of the stored tables (declared
keys, references and ranges). Each is a single aggregate plan; wide checks
over many columns are computed in one pass with an unpivot or one ``agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.functions import text as T
from bedwatch.plans.staging import stage_capacity, stage_quality


def _with_file_week(feed: DataFrame) -> DataFrame:
    """Staged lines plus the raw key, arrival time and the drop file's week."""
    staged = stage_capacity(feed.withColumn("raw_pk", F.col("hospital_pk")), carry=("received_at", "raw_pk"))
    return staged.withColumn("file_week", T.file_date(F.col("file_name")))


def late_capacity_rows(feed: DataFrame) -> DataFrame:
    """Lines whose valid week is earlier than the week of their drop file."""
    s = _with_file_week(feed)
    late = s.where(F.col("collection_week") < F.col("file_week"))
    return late.select(
        "line_no",
        "file_name",
        F.col("raw_pk").alias("hospital_pk"),
        "collection_week",
        F.floor(F.datediff("file_week", "collection_week") / F.lit(7)).cast("int").alias("weeks_late"),
    )


def arrivals_by_week(staged: DataFrame) -> DataFrame:
    """Lines, distinct hospitals and late lines per valid collection week.

    ``staged`` holds staged capacity lines with a ``file_week`` column.
    """
    s = staged.where(F.col("collection_week").isNotNull())
    return s.groupBy("collection_week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("hospital_pk").alias("hospitals"),
        F.count_if(F.col("file_week") > F.col("collection_week")).alias("late_lines"),
    )


def feed_arrivals_by_week(feed: DataFrame) -> DataFrame:
    return arrivals_by_week(_with_file_week(feed))


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Volume, hospitals, arrival window, late and undated lines per file."""
    s = _with_file_week(feed)
    return s.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("hospital_pk").alias("hospitals"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_if(F.col("collection_week") < F.col("file_week")).alias("late_lines"),
        F.count_if(F.col("collection_week").isNull()).alias("bad_week_lines"),
    )


def feed_missing_values(feed: DataFrame) -> DataFrame:
    """Per text column: lines, NULLs, NA tokens and numeric sentinels.

    One unpivot of the text columns and one aggregate, so the feed is read
    once whatever the number of columns.
    """
    cols = S.CAPACITY_FEED_TEXT_COLUMNS
    long = feed.select(*cols).unpivot([], cols, "column_name", "value")
    v = F.col("value")
    is_token = T.is_missing_token(v)
    is_sentinel = ~is_token & T.is_sentinel_number(v)
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v.isNotNull() & is_token).alias("token_values"),
        F.count_if(v.isNotNull() & is_sentinel).alias("sentinel_values"),
    )


def unparseable_weeks(feed: DataFrame) -> DataFrame:
    """Raw week texts that are present but not a valid date, with counts."""
    raw = F.col("collection_week")
    present = ~T.is_missing_capacity(raw)
    bad = present & T.parse_week(raw).isNull()
    return feed.where(bad).groupBy(raw.alias("raw_week")).agg(F.count(F.lit(1)).alias("lines"))


def capacity_duplicate_weeks(feed: DataFrame) -> DataFrame:
    """Hospital-weeks sent more than once, and how many distinct versions.

    Versions are counted over the struct of the eight cleaned measures;
    ``count_distinct`` on a struct treats NULL fields as equal.
    """
    s = stage_capacity(feed).where(F.col("hospital_pk").isNotNull() & F.col("collection_week").isNotNull())
    measures = F.struct(*[F.col(m) for m in S.MEASURES])
    return (
        s.groupBy("hospital_pk", "collection_week")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(measures).alias("versions"))
        .where(F.col("lines") > 1)
    )


def quality_profile_conflicts(feed: DataFrame) -> DataFrame:
    """(file, hospital) pairs whose lines carry more than one profile."""
    s = stage_quality(feed).where(F.col("hospital_pk").isNotNull())
    profile = F.struct(*[F.col(c) for c in S.QUALITY_DIM_COLUMNS])
    return (
        s.groupBy("file_name", "hospital_pk")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(profile).alias("versions"))
        .where(F.col("versions") > 1)
    )


def busiest_submitters(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with the most lines and their share of all lines.

    Per-key counts are a partial aggregate; the total is a scalar subquery;
    the top k is a TakeOrderedAndProject over the per-key counts.
    """
    total = feed.select(F.count(F.lit(1))).scalar()
    key = F.col("hospital_pk")
    per_key = feed.where(key.isNotNull() & (key != F.lit(""))).groupBy("hospital_pk").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return (
        per_key.select("hospital_pk", "lines", (F.col("lines") / total).alias("share"))
        .orderBy(F.col("lines").desc(), F.col("hospital_pk").asc())
        .limit(k)
    )


def hospital_source_coverage(hospital: DataFrame) -> DataFrame:
    """Stored hospitals by which feed has filled their columns."""
    def any_filled(cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNotNull()
        return cond

    return hospital.groupBy(
        any_filled(S.CAPACITY_DIM_COLUMNS).alias("has_capacity"),
        any_filled(S.QUALITY_DIM_COLUMNS).alias("has_quality"),
    ).agg(F.count(F.lit(1)).alias("hospitals"))


def stored_constraint_violations(hospital: DataFrame, rating: DataFrame, beds: DataFrame) -> DataFrame:
    """Violations of the stored tables' declared constraints, per check.

    Every check is always reported (0 when clean). Duplicate counts come
    from per-key aggregates; reference checks are anti joins to the
    dimension's keys, computed over distinct fact keys only.
    """
    h_dups = hospital.where(F.col("hospital_pk").isNotNull()).groupBy("hospital_pk").agg(
        F.count(F.lit(1)).alias("n")
    )
    h_checks = hospital.agg(
        F.count_if(F.col("hospital_pk").isNull()).alias("null_key"),
        F.count_if(~((F.col("longitude") > -180) & (F.col("longitude") < 180))).alias("bad_longitude"),
        F.count_if(~((F.col("latitude") > -90) & (F.col("latitude") < 90))).alias("bad_latitude"),
    )
    h_dup_rows = h_dups.where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_key"))

    r_dups = rating.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    r_dup_rows = r_dups.where("n > 1 OR id IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_key"))
    r_bad = rating.agg(F.count_if(F.col("rating") <= 0).alias("bad_rating"))

    keys = hospital.where(F.col("hospital_pk").isNotNull()).select(F.col("hospital_pk").alias("hospital")).distinct()

    def orphans(facts: DataFrame) -> DataFrame:
        per = facts.groupBy("hospital").agg(F.count(F.lit(1)).alias("n"))
        return per.join(keys, "hospital", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_hospital")
        )

    b_dups = beds.groupBy("hospital", "collection_week").agg(F.count(F.lit(1)).alias("n"))
    b_dup_rows = b_dups.where("n > 1 OR hospital IS NULL OR collection_week IS NULL").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_key")
    )

    def rows(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                                   F.col(c).cast("bigint").alias("violations")) for c in checks])
            ).alias("r")
        ).select("r.*")

    parts = [
        rows(h_checks, "hospital", ["null_key", "bad_longitude", "bad_latitude"]),
        rows(h_dup_rows, "hospital", ["duplicate_key"]),
        rows(r_dup_rows, "rating", ["duplicate_key"]),
        rows(r_bad, "rating", ["bad_rating"]),
        rows(orphans(rating), "rating", ["unknown_hospital"]),
        rows(b_dup_rows, "hospital_beds", ["duplicate_key"]),
        rows(orphans(beds), "hospital_beds", ["unknown_hospital"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Reject lines and distinct keys per reason code; all missing keys
    (NULL, blank, NA markers) count as one key."""
    key = F.col("hospital_pk")
    k = F.when(T.is_missing_capacity(key), F.lit("missing")).otherwise(F.concat(F.lit("k:"), key))
    e = rejects.select(k.alias("_k"), F.explode("reasons").alias("reason"))
    return e.groupBy("reason").agg(F.count(F.lit(1)).alias("reject_lines"),
                                   F.count_distinct("_k").alias("hospitals"))
