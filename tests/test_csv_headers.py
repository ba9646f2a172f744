"""CSV drop files are read by their own headers, and received text is judged exactly."""

import pytest
from pyspark.sql import functions as F

from bedwatch.functions import text
from bedwatch.sources import tables as tb


def test_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "capacity_1.csv").write_text("hospital_pk,collection_week,zip\n001,1/7/22,02134\n")
    (tmp_path / "capacity_2.csv").write_text("zip,new_column,hospital_pk,collection_week\n90210,x,002,1/14/22\n90211,y,003,1/14/22\n")
    got = tb.read_capacity_csv(spark, str(tmp_path)).select("file_name", "hospital_pk", "collection_week", "zip", "line_no").collect()
    assert sorted(r[:4] for r in got) == [
        ("capacity_1.csv", "001", "1/7/22", "02134"), ("capacity_2.csv", "002", "1/14/22", "90210"), ("capacity_2.csv", "003", "1/14/22", "90211"),
    ]
    assert len({r.line_no for r in got}) == 3


def test_corrected_quality_rejects_can_be_read_again(spark, tmp_path):
    (tmp_path / "quality_2022-01-01.csv").write_text("state,facility_id,hospital_overall_rating\nMA,010001,4\n")
    row = tb.read_quality_csv(spark, str(tmp_path)).first()
    assert (row.facility_id, row.state, row.hospital_overall_rating, row.release) == ("010001", "MA", "4", "2022-01-01")


def test_file_without_the_key_column_is_refused(spark, tmp_path):
    (tmp_path / "capacity_1.csv").write_text("zip,collection_week\n02134,1/7/22\n")
    with pytest.raises(ValueError, match="hospital_pk"):
        tb.read_capacity_csv(spark, str(tmp_path))


def test_final_line_break_is_part_of_the_text(spark):
    rows = spark.createDataFrame([("9/16/22",), ("9/16/22\n",)], "week string")
    assert [r[0] is None for r in rows.select(text.parse_week(F.col("week"))).collect()] == [False, True]
