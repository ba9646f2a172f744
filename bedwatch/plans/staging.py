"""Cleaning and row-level validation of the raw feeds.

Staging is one narrow projection per feed: no shuffle, no Python. Each line
keeps its identity (``file_name``, ``line_no``) and gains typed columns plus
``reasons``, the sorted distinct codes of the checks it failed. Missing
markers become NULL without a reason; invalid values become NULL with one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.functions import text as T

_TEXT_FIELDS = ["collection_week", "geocoded_hospital_address", "zip", "hospital_name", "address", "city", "fips_code"]


def stage_capacity(feed: DataFrame, adult_occupied_source: str | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean and type every capacity line and tag its row-level reasons.

    ``adult_occupied_source`` names the feed column read into
    ``adult_occupied``; by default the 7-day coverage column, as stored.
    ``carry`` names input columns passed through unchanged.

    The work is split into projections (missing-value text, parsed values,
    reasons) so every intermediate value is computed once and referenced by
    name. Rules for text are applied to arrays: written out per field, they make
    one generated method that the JVM refuses to compile. A measure is parsed
    first, and only text that is no number is compared with the missing markers.
    """
    sources = dict(S.MEASURE_SOURCES)
    if adult_occupied_source:
        sources["adult_occupied"] = adult_occupied_source

    # 1. every text field, NULL when missing; every measure that is a number, and the text of the others.
    text_fields = F.transform(F.array(*_TEXT_FIELDS), lambda c: T.null_if(c, T.is_missing_capacity(c)))
    numbers = {m: T.decimal(F.col(sources[m])) for m in S.MEASURES}
    unread = F.array(*(F.when(number.isNull(), F.col(sources[m])) for m, number in numbers.items()))
    key = F.col("hospital_pk")  # apart from the array, so that steps that need only the key clean nothing else
    s1 = feed.select("line_no", "file_name", T.null_if(key, T.is_missing_capacity(key)).alias("hospital_pk"), text_fields.alias("_text"),
                     *(number.alias(f"_{m}") for m, number in numbers.items()), unread.alias("_unread"), *carry)

    # 2. parsed values, and the two parts of the point.
    text = {c: F.col("_text")[k] for k, c in enumerate(_TEXT_FIELDS)}
    point = text["geocoded_hospital_address"]
    finite = {m: T.is_finite(F.col(f"_{m}")) for m in S.MEASURES}
    too_large = reduce(Column.__or__, (F.coalesce(~ok, F.lit(False)) for ok in finite.values()))
    s2 = s1.select(
        "line_no", "file_name", "hospital_pk", *(text[c].alias(c) for c in ("hospital_name", "address", "city", "fips_code")),
        T.parse_week(text["collection_week"]).alias("collection_week"),
        T.whole_number(text["zip"]).alias("zip"),
        text["zip"].isNotNull().alias("_zip_present"),
        point.isNotNull().alias("_point_present"),
        T.point_part(point, 1).alias("_lon"), T.point_part(point, 2).alias("_lat"),
        *(F.when(ok & (F.col(f"_{m}") != T.NUMERIC_SENTINEL), F.col(f"_{m}")).alias(m) for m, ok in finite.items()),
        (too_large | F.exists("_unread", lambda c: ~T.is_missing_text(c))).alias("_bad_measure"),
        *carry,
    )

    # 3. reasons.
    lon, lon_bad = T.coordinate(F.col("_lon"), 180.0)
    lat, lat_bad = T.coordinate(F.col("_lat"), 90.0)
    reasons = T.reasons_array(
        (F.col("hospital_pk").isNull(), S.NULL_KEY),
        (F.col("collection_week").isNull(), S.BAD_WEEK),
        (F.col("_point_present") & lon_bad, S.BAD_LONGITUDE),
        (F.col("_point_present") & lat_bad, S.BAD_LATITUDE),
        (F.col("_zip_present") & F.col("zip").isNull(), S.BAD_ZIP),
        (F.col("_bad_measure"), S.BAD_MEASURE),
    )
    values = {"longitude": lon, "latitude": lat}
    names = [f.name for f in S.CAPACITY_STAGED_SCHEMA.fields if f.name != "reasons"]
    return s2.select(*(values.get(c, F.col(c)).alias(c) for c in names), reasons.alias("reasons"), *carry)


def _quality_field(name: str) -> tuple[Column, Column]:
    c = F.col(name)
    missing = T.is_missing_quality(c)
    return F.when(~missing, c), missing


def stage_quality(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean and type every quality line and tag its row-level reasons.

    ``carry`` names input columns passed through unchanged.
    """
    key, key_missing = _quality_field("facility_id")
    flag_txt, flag_missing = _quality_field("emergency_services")
    flag = T.parse_flag(flag_txt)
    rating_txt, rating_missing = _quality_field("hospital_overall_rating")
    rating_int = T.whole_number(rating_txt)
    rating_ok = rating_int.isNotNull() & (rating_int > 0)
    reasons = T.reasons_array(
        (key_missing, S.NULL_KEY),
        (~flag_missing & flag.isNull(), S.BAD_FLAG),
        (~rating_missing & ~rating_ok, S.BAD_RATING),
    )
    return feed.select(
        "line_no",
        "file_name",
        F.try_to_date(F.col("release"), "yyyy-MM-dd").alias("day"),
        key.alias("hospital_pk"),
        _quality_field("hospital_type")[0].alias("type"),
        _quality_field("hospital_ownership")[0].alias("ownership"),
        flag.alias("emergency_services"),
        _quality_field("county_name")[0].alias("county_name"),
        _quality_field("state")[0].alias("state"),
        F.when(rating_ok, rating_int).alias("rating"),
        reasons.alias("reasons"),
        *carry,
    )
