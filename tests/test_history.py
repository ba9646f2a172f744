"""Profile periods on made-up release lines."""

import datetime as dt

from bedwatch import schemas as S
from bedwatch.plans.history import hospital_profile_history


def test_profile_periods(spark):
    def line(no, release, key, kind, flag="Yes", file=None):
        own = {"line_no": no, "file_name": file or f"quality_{release}.csv", "release": release, "facility_id": key,
               "hospital_type": kind, "emergency_services": flag}
        return tuple(own.get(f.name) for f in S.QUALITY_FEED_SCHEMA.fields)

    rows = [
        line(1, "2021-01-01", "A", "Acute"), line(2, "2021-01-01", "A", "Children"),  # the last line wins
        line(3, "2021-04-01", "A", "Children"), line(4, "2021-04-01", "A", "Acute", "Maybe"),  # bad flag: no line
        line(5, "2021-07-01", "A", "Not Available"), line(6, "2021-10-01", "A", None),  # missing equals missing
        line(7, "2022-01-01", "A", "Children"),  # comes back: a new period
        line(8, "2021-02-30", "A", "Acute"), line(9, "2021-01-01", None, "Acute"),
        line(10, "2021-01-01", "B", None),
    ]
    got = hospital_profile_history(spark.createDataFrame(rows, S.QUALITY_FEED_SCHEMA)).collect()
    day = dt.date
    assert sorted((r.hospital_pk, r.valid_from, r.valid_to, r.type) for r in got if r.hospital_pk == "A") == [
        ("A", day(2021, 1, 1), day(2021, 7, 1), "Children"),
        ("A", day(2021, 7, 1), day(2022, 1, 1), None),
        ("A", day(2022, 1, 1), None, "Children"),
    ]
    assert [(r.valid_from, r.valid_to, r.type) for r in got if r.hospital_pk == "B"] == [(day(2021, 1, 1), None, None)]
