"""Restated facts, reloaded rejects and published tables against the line-by-line model and made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import sequential_model as model
from bedwatch import schemas as S
from bedwatch.plans import capacity, loading, publication, restatement

W1, W2 = dt.date(2022, 1, 7), dt.date(2022, 1, 14)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def feed_rows(spark, schema, rows):
    """Made-up feed lines: the given fields, everything else missing."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({"line_no": i, "file_name": "made up"}.get(c, r.get(c)) for c in names) for i, r in enumerate(rows)], schema)


def test_each_measure_takes_its_last_value(spark, tmp_path):
    adult, icu = S.MEASURE_SOURCES["adult_beds"], S.MEASURE_SOURCES["icu_beds"]
    lines = feed_rows(spark, S.CAPACITY_FEED_SCHEMA, [
        {"hospital_pk": "a", "collection_week": "1/7/22", adult: "5", icu: "1"},
        {"hospital_pk": "a", "collection_week": "1/7/22", adult: "-999999", icu: "2"},  # a missing value erases nothing
        {"hospital_pk": "a", "collection_week": "1/7/22", adult: "many", icu: "3"},  # a bad measure: the line does not count
        {"hospital_pk": "b", "collection_week": "1/14/22", adult: "6"},
        {"hospital_pk": "c", "collection_week": "1/14/22", "zip": "?", adult: "7"},  # c is never inserted
        {"hospital_pk": None, "collection_week": "1/14/22", adult: "8"},
    ])
    staged = loading.stage_lines(capacity.feed(), lines, F.lit("x"))
    hospital = spark.createDataFrame([("a",)], "hospital_pk string")
    stored = spark.createDataFrame([("a", W1, 4.0, 9.0), ("a", W2, 1.0, None), ("z", dt.date(2022, 1, 21), 2.0, None)],
                                   "hospital string, collection_week date, adult_beds double, pediatric_beds double")
    stored = stored.select("*", *(F.lit(None).cast("double").alias(m) for m in S.MEASURES[2:]))
    path = str(tmp_path / "beds")
    restatement.write_by_week(stored, path)
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "beds" / "collection_week=2022-01-21").iterdir()}
    corrected = restatement.corrections(staged, hospital)
    once = ordered(restatement.restate(spark, path, corrected, str(tmp_path / "work")).select("hospital", "collection_week", "adult_beds", "pediatric_beds", "icu_beds").collect())
    assert once == ordered([("a", W1, 5.0, 9.0, 2.0), ("a", W2, 1.0, None, None), ("b", W2, 6.0, None, None), ("z", dt.date(2022, 1, 21), 2.0, None, None)])
    again = restatement.restate(spark, path, corrected, str(tmp_path / "work"))
    assert ordered(again.select("hospital", "collection_week", "adult_beds", "pediatric_beds", "icu_beds").collect()) == once
    assert untouched == {f: f.stat().st_mtime_ns for f in (tmp_path / "beds" / "collection_week=2022-01-21").iterdir()}


@pytest.mark.parametrize("weeks", [0, 2])
def test_control_totals_speak_of_the_published_tables(spark, tmp_path, weeks):
    hospital = spark.createDataFrame([("a", "A", "MA")][:weeks], "hospital_pk string, hospital_name string, state string").selectExpr("*", "'x' AS city")
    beds = spark.createDataFrame([("a", w, *[float(k + n) for k in range(8)]) for n, w in enumerate([W1, W2][:weeks])], S.BEDS_SCHEMA)
    rating = spark.createDataFrame([(1, W1, 3, "a")][:weeks], S.RATING_SCHEMA)
    for _ in range(2):  # the second time in place of the first
        totals = publication.publish(publication.dashboard_reports(hospital, beds, rating), str(tmp_path)).collect()
    assert len(totals) == 15
    for r in totals:
        table = spark.read.parquet(str(tmp_path / r.report))
        assert (r.row_count, r.total) == tuple(table.agg(F.count("*"), F.sum(F.col(r.column_name).cast("double"))).first())
    found = {(r.report, r.column_name): (r.row_count, r.total) for r in totals}
    assert found["recent_beds_used", "used"] == ((2, 12.0) if weeks else (0, None))
