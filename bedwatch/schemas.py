"""Stored table schemas, feed column names and reason codes.

The three stored tables form a small star: the ``hospital`` dimension, the
weekly ``hospital_beds`` facts and the dated ``rating`` snapshots. Raw feeds
arrive as text; every field is read as a string and selected by header name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOSPITAL_SCHEMA = StructType(
    [
        StructField("hospital_pk", StringType()),
        StructField("hospital_name", StringType()),
        StructField("type", StringType()),
        StructField("ownership", StringType()),
        StructField("emergency_services", BooleanType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("fips_code", StringType()),
        StructField("county_name", StringType()),
        StructField("state", StringType()),
        StructField("zip", IntegerType()),
    ]
)
HOSPITAL_COLUMNS = [f.name for f in HOSPITAL_SCHEMA.fields]

# Dimension columns owned by each feed. The capacity feed patches its columns
# with non-null values; the quality feed overwrites its columns wholesale.
CAPACITY_DIM_COLUMNS = ["hospital_name", "address", "city", "zip", "fips_code", "longitude", "latitude"]
QUALITY_DIM_COLUMNS = ["type", "ownership", "emergency_services", "county_name", "state"]

MEASURES = [
    "adult_beds",
    "pediatric_beds",
    "adult_occupied",
    "pediatric_occupied",
    "icu_beds",
    "icu_used",
    "covid_beds",
    "covid_icu_patients",
]

BEDS_SCHEMA = StructType(
    [StructField("hospital", StringType()), StructField("collection_week", DateType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)
BEDS_COLUMNS = [f.name for f in BEDS_SCHEMA.fields]

RATING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("day", DateType()),
        StructField("rating", IntegerType()),
        StructField("hospital", StringType()),
    ]
)
RATING_COLUMNS = [f.name for f in RATING_SCHEMA.fields]

# Capacity feed header for each stored measure. Adult occupancy is read from
# the 7-day *coverage* column, as the stored table has always held it; the
# ``adult_occupied_source`` option of the staging step can point elsewhere.
MEASURE_SOURCES = {
    "adult_beds": "all_adult_hospital_beds_7_day_avg",
    "pediatric_beds": "all_pediatric_inpatient_beds_7_day_avg",
    "adult_occupied": "all_adult_hospital_inpatient_bed_occupied_7_day_coverage",
    "pediatric_occupied": "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "icu_beds": "total_icu_beds_7_day_avg",
    "icu_used": "icu_beds_used_7_day_avg",
    "covid_beds": "inpatient_beds_used_covid_7_day_avg",
    "covid_icu_patients": "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
}

# Raw capacity feed: bookkeeping columns, then the CSV fields in file order.
CAPACITY_FEED_TEXT_COLUMNS = [
    "hospital_pk",
    "collection_week",
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    "geocoded_hospital_address",
    "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_coverage",
    "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "total_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
]
CAPACITY_FEED_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in CAPACITY_FEED_TEXT_COLUMNS]
)
CAPACITY_FEED_COLUMNS = [f.name for f in CAPACITY_FEED_SCHEMA.fields]

QUALITY_FEED_TEXT_COLUMNS = [
    "facility_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "phone_number",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "hospital_overall_rating",
    "hospital_overall_rating_footnote",
]
QUALITY_FEED_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file_name", StringType()),
        StructField("release", StringType()),
    ]
    + [StructField(c, StringType()) for c in QUALITY_FEED_TEXT_COLUMNS]
)
QUALITY_FEED_COLUMNS = [f.name for f in QUALITY_FEED_SCHEMA.fields]

# Published CSV headers of the quality release files, which contain spaces,
# mapped to the feed's column names.
QUALITY_CSV_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Phone Number": "phone_number",
    "Hospital Type": "hospital_type",
    "Hospital Ownership": "hospital_ownership",
    "Emergency Services": "emergency_services",
    "Hospital overall rating": "hospital_overall_rating",
    "Hospital overall rating footnote": "hospital_overall_rating_footnote",
}

# Reason codes attached to rejected lines.
NULL_KEY = "null_key"
BAD_WEEK = "bad_week"
BAD_LONGITUDE = "bad_longitude"
BAD_LATITUDE = "bad_latitude"
BAD_ZIP = "bad_zip"
BAD_MEASURE = "bad_measure"
BAD_FLAG = "bad_flag"
BAD_RATING = "bad_rating"
UNKNOWN_HOSPITAL = "unknown_hospital"
DUPLICATE_KEY = "duplicate_key"
BAD_LINE = "bad_line"
LOCATION_REASONS = [BAD_LONGITUDE, BAD_LATITUDE, BAD_ZIP]

CAPACITY_STAGED_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file_name", StringType()),
        StructField("hospital_pk", StringType()),
        StructField("collection_week", DateType()),
        StructField("hospital_name", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("zip", IntegerType()),
        StructField("fips_code", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
    ]
    + [StructField(m, DoubleType()) for m in MEASURES]
    + [StructField("reasons", ArrayType(StringType()))]
)
