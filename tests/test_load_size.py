"""What a load computes and stores per line stays small."""

import re

from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.functions.text import parse_week
from bedwatch.operators.sequence import line_blocks, line_positions, mark_positions, number_in_order, pick_lines
from bedwatch.plans import capacity, loading
from bedwatch.plans.staging import stage_capacity
from bedwatch.sources.warehouse import Warehouse

COMPILED_UP_TO = 8000  # bytes: the JVM interprets longer methods


def _lines(spark, schema, **values):
    row = {"line_no": 1, "file_name": "drop_2022-01-07.csv"} | values
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema)


def _empty_warehouse(spark, folder):
    from bedwatch.sources.tables import create_tables

    create_tables(spark, f"{folder}/base")
    return Warehouse(spark, f"{folder}/warehouse", f"{folder}/base")


def test_cleaning_code_can_be_compiled(spark, capsys):
    lines = _lines(spark, S.CAPACITY_FEED_SCHEMA, hospital_pk="010001")
    loading.stage_lines(capacity.feed(), lines, F.col("file_name")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED_UP_TO


def test_text_as_received_is_stored_only_in_rejects(spark, scratch_dir):
    wh = _empty_warehouse(spark, scratch_dir)
    lines = _lines(spark, S.CAPACITY_FEED_SCHEMA, hospital_pk="010001", collection_week="1/7/22", zip="none", state="AL")
    loaded = capacity.load_capacity(wh, lines, F.col("file_name"), "one")
    assert "raw" not in spark.read.parquet(wh.path("work", "one", "capacity-lines")).columns
    assert [(r["zip"], r["state"], r["reasons"]) for r in loaded.rejects.collect()] == [("none", "AL", [S.BAD_ZIP, S.UNKNOWN_HOSPITAL])]


def test_measures_are_parsed_by_compiled_code(spark):
    lines = _lines(spark, S.CAPACITY_FEED_SCHEMA, hospital_pk="010001")
    plan = stage_capacity(lines).select(*S.MEASURES)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # lambdas are interpreted


def test_only_text_of_failing_lines_is_moved(spark):
    lines = spark.createDataFrame([(f, n, f"{f}{n}") for f in "ab" for n in (0, 1, 7, 8, 9, 32768, 32769, 1 << 40)], "file_name string, line_no long, text string")
    chosen = lines.where("(file_name = 'a' AND line_no IN (0, 8, 32768, 1099511627776)) OR (file_name = 'b' AND line_no IN (1, 9, 32769))")
    picked = pick_lines(lines, chosen)
    assert sorted(picked.collect()) == sorted(chosen.collect())
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange") and "SortMergeJoin" not in plan


def test_line_positions_sort_as_files_and_lines(spark):
    rows = [("b", 3), ("a", 7), ("b", 1), ("a", 1 << 40), ("c", 0), ("a", 7)]
    placed = line_positions(spark.createDataFrame(rows, "file_name string, line_no long"), "place").collect()
    assert [(r["file_name"], r["line_no"]) for r in sorted(placed, key=lambda r: r["place"])] == sorted(rows)
    assert len({r["place"] for r in placed}) == 5


def test_marked_positions(spark):
    lines = spark.createDataFrame([(n,) for n in (0, 7, 8, 32767, 32768, 1 << 40)], "place long")
    marked = mark_positions(lines, lines.where("place IN (0, 8, 32768)"), "place", "chosen")
    assert {r["place"]: r["chosen"] for r in marked.collect()} == {0: True, 7: False, 8: True, 32767: False, 32768: True, 1 << 40: False}


def test_names_and_addresses_are_not_gathered_per_file(spark, scratch_dir):
    wh = _empty_warehouse(spark, scratch_dir)
    lines = _lines(spark, S.CAPACITY_FEED_SCHEMA, hospital_pk="010001", collection_week="1/7/22", hospital_name="North", city="Mobile")
    hospital = capacity.load_capacity(wh, lines, F.col("file_name"), "one").hospital
    kinds = dict(spark.read.parquet(wh.path("work", "one", "capacity-units")).dtypes)
    assert {c for c, kind in kinds.items() if kind not in ("boolean", "bigint")} == {"hospital_pk", "load_id"}
    assert [(r["hospital_name"], r["address"], r["city"]) for r in hospital.collect()] == [("North", None, "Mobile")]


def test_the_earlier_file_takes_a_week_whatever_its_name(spark, scratch_dir):
    wh = _empty_warehouse(spark, scratch_dir)
    line = {"hospital_pk": "010001", "collection_week": "1/7/22"}
    late = _lines(spark, S.CAPACITY_FEED_SCHEMA, file_name="a_2022-01-14.csv", total_icu_beds_7_day_avg="2", city="Mobile", **line)
    early = _lines(spark, S.CAPACITY_FEED_SCHEMA, file_name="b_2022-01-07.csv", total_icu_beds_7_day_avg="1", city="Selma", **line)
    loaded = capacity.load_capacity(wh, late.unionByName(early), F.col("file_name"), "two")
    assert [r["icu_beds"] for r in loaded.facts.collect()] == [1.0]
    assert [r["city"] for r in loaded.hospital.collect()] == ["Mobile"]


def test_numbering_sorts_few_lines_at_a_time(spark):
    lines = spark.range(0, 1 << 18, 1, 4).selectExpr("'a' AS file_name", "id AS line_no")
    numbered = number_in_order(lines, ["file_name", "line_no"], line_blocks(), out="id", start=5)
    assert numbered.where("id != line_no + 5").isEmpty()
    assert max(r["count"] for r in lines.groupBy(*line_blocks()).count().collect()) <= 1 << 16
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_weeks_are_checked_by_one_pattern(spark):
    weeks = spark.createDataFrame([(w,) for w in ("1/7/22", "01/07/2022", "2022/1/7", "2022-1-7", "2/30/22", "1/7", "1/7/22/1", "1/7/022")], "week string")
    parsed = weeks.select(parse_week(F.col("week")).cast("string").alias("day"))
    assert [r["day"] for r in parsed.collect()] == ["2022-01-07"] * 4 + [None] * 4
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_rejects_are_stored_compressed(spark, scratch_dir):
    wh = _empty_warehouse(spark, scratch_dir)
    lines = _lines(spark, S.CAPACITY_FEED_SCHEMA, hospital_pk="010001", collection_week="1/7/22", zip="no\n\"zip\"", address="")
    rejects = capacity.load_capacity(wh, lines, F.col("file_name"), "one").rejects
    assert all(f.endswith(".csv.gz") for f in rejects.inputFiles())
    assert [(r["zip"], r["address"], r["city"]) for r in rejects.collect()] == [("no\n\"zip\"", "", None)]
