"""Repaired tables: made-up rows with hand-written results, and a plain version over loaded tables."""

import datetime as dt
from collections import defaultdict

from bedwatch import schemas as S
from bedwatch.plans import repair
from bedwatch.sources import tables as tb

W1, W2 = dt.date(2022, 1, 7), dt.date(2022, 1, 14)


def tables(spark, folder):
    return tb.read_hospital(spark, folder), tb.read_beds(spark, folder), tb.read_rating(spark, folder)


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def frame(spark, schema, made_up):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in made_up], schema)


def test_split_hospitals_become_one(spark, tmp_path):
    hospital = frame(spark, S.HOSPITAL_SCHEMA, [
        {"hospital_pk": "0010", "city": "Ames"}, {"hospital_pk": "010", "state": "IA", "city": "Wrong"}, {"hospital_pk": "10", "state": "XX", "zip": 5},
        {"hospital_pk": "100", "city": "Else"}, {"hospital_pk": "0A1"}, {"hospital_pk": "0a1"}, {"hospital_pk": "0"}, {"hospital_pk": "00"},
    ])
    beds = frame(spark, S.BEDS_SCHEMA, [
        {"hospital": "010", "collection_week": W1, "adult_beds": 1.0},
        {"hospital": "10", "collection_week": W1, "adult_beds": 2.0, "icu_beds": 3.0},  # 010's row stays, with its missing values
        {"hospital": "10", "collection_week": W2, "adult_beds": 4.0},
        {"hospital": "100", "collection_week": W1, "adult_beds": 5.0},
    ])
    rating = spark.createDataFrame([
        (1, W1, 3, "0010"), (4, W1, 5, "10"), (3, W1, 2, "010"), (5, W2, None, "10"), (6, W1, 1, "100"), (7, W1, 2, "100"),
    ], S.RATING_SCHEMA)
    first = repair.repair_tables(hospital, beds, rating, str(tmp_path / "first"))
    found = {r.hospital_pk: (r.city, r.state, r.zip, r.former_ids, r.weeks, r.ratings, r.latest_rating) for r in first.collect()}
    assert found == {
        "0010": ("Ames", "IA", 5, ["010", "10"], 2, 2, None), "100": ("Else", None, None, [], 1, 1, 2),
        "0A1": (None, None, None, [], 0, 0, None), "0a1": (None, None, None, [], 0, 0, None), "00": (None, None, None, ["0"], 0, 0, None),
    }
    once = tables(spark, str(tmp_path / "first"))
    assert rows(once[1].select("hospital", "collection_week", "adult_beds", "icu_beds")) == rows(spark.createDataFrame(
        [("0010", W1, 1.0, None), ("0010", W2, 4.0, None), ("100", W1, 5.0, None)], "a string, b date, c double, d double"))
    assert rows(once[2]) == [(4, W1, 5, "0010"), (5, W2, None, "0010"), (7, W1, 2, "100")]
    again = repair.repair_tables(*once, str(tmp_path / "second"))
    assert all(not r.former_ids for r in again.collect())
    assert [rows(t) for t in tables(spark, str(tmp_path / "second"))] == [rows(t) for t in once]


def test_empty_tables(spark, tmp_path):
    tb.create_tables(spark, str(tmp_path / "empty"))
    assert repair.repair_tables(*tables(spark, str(tmp_path / "empty")), str(tmp_path / "repaired")).collect() == []
