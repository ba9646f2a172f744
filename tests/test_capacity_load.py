"""The capacity loads against a line-by-line model, on tables with nulls,
repeated lines and repeated keys."""

import pytest
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.plans import capacity
from bedwatch.sources import tables as tb
from bedwatch.sources.warehouse import Warehouse

from sequential_model import capacity_load as model_load
from sequential_model import missing_capacity


def _model_inputs(spark, folder):
    feed = [r.asDict() for r in tb.read_capacity_feed(spark, folder).orderBy("file_name", "line_no").collect()]
    dim = {r["hospital_pk"]: r.asDict() for r in tb.read_hospital(spark, folder).collect()}
    weeks = {(r["hospital"], r["collection_week"]) for r in tb.read_beds(spark, folder).collect()}
    return feed, dim, weeks


def _dim_tuples(rows):
    return sorted(tuple(r.get(c) for c in S.HOSPITAL_COLUMNS) for r in rows)


def _fact_tuples(rows, key):
    return sorted((r[key], r["collection_week"], *[r[m] for m in S.MEASURES]) for r in rows)


@pytest.fixture(scope="module")
def odd_load(spark, odd_dir, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")), odd_dir)
    batch = capacity.load_capacity(wh, tb.read_capacity_feed(spark, odd_dir), F.lit("whole_feed"), "whole")
    lines, dim, weeks = _model_inputs(spark, odd_dir)
    return wh, batch, model_load(lines, dim, weeks)


def test_counts_match_model(odd_load):
    _, batch, model = odd_load
    row = batch.results.first().asDict()
    assert {k: row[k] for k in model["counts"]} == model["counts"]


def test_dimension_matches_model(odd_load):
    _, batch, model = odd_load
    assert _dim_tuples([r.asDict() for r in batch.hospital.collect()]) == _dim_tuples(model["dim"].values())


def test_new_facts_match_model(odd_load):
    _, batch, model = odd_load
    assert _fact_tuples(batch.facts.collect(), "hospital") == _fact_tuples(model["facts"], "hospital_pk")


def test_rejects_match_model(odd_load):
    _, batch, model = odd_load
    got = {r["line_no"]: list(r["reasons"]) for r in batch.rejects.collect()}
    assert got == model["rejects"]


def test_reject_csv_round_trips(spark, odd_load, odd_dir):
    wh, batch, model = odd_load
    back = wh.rejects_of("capacity", ["whole_feed"], S.CAPACITY_FEED_SCHEMA)
    reasons = spark.createDataFrame(list(model["rejects"].items()), "line_no long, reasons array<string>")
    want = tb.read_capacity_feed(spark, odd_dir).join(reasons, "line_no")

    def blank_as_null(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])

    assert back.count() == want.count()
    assert blank_as_null(back).exceptAll(blank_as_null(want)).count() == 0


def test_reload_appends_nothing(spark, odd_load, odd_dir):
    wh, _, _ = odd_load
    again = capacity.load_capacity(wh, tb.read_capacity_feed(spark, odd_dir), F.lit("again"), "again")
    row = again.results.first()
    assert row["facts_inserted"] == 0
    assert row["hospitals_inserted"] == 0


def _model_per_file(spark, folder, files):
    lines, dim, weeks = _model_inputs(spark, folder)
    out = []
    for name in files:
        result = model_load([r for r in lines if r["file_name"] == name], dim, weeks)
        dim = result["dim"]
        weeks = weeks | {(f["hospital_pk"], f["collection_week"]) for f in result["facts"]}
        out.append((name, result))
    return out


def test_dimension_changes_and_reason_counts(spark, odd_load, odd_dir):
    from bedwatch.plans import feed_checks

    _, batch, model = odd_load
    before = {r["hospital_pk"]: r.asDict() for r in tb.read_hospital(spark, odd_dir).collect()}
    got = sorted(tuple(r) for r in capacity.dimension_changes(
        tb.read_hospital(spark, odd_dir), batch.hospital, S.CAPACITY_DIM_COLUMNS).collect())
    want = sorted((k, c) for k, row in before.items() for c in S.CAPACITY_DIM_COLUMNS
                  if model["dim"][k].get(c) != row.get(c))
    assert got == want

    counts = {r["reason"]: (r["reject_lines"], r["hospitals"]) for r in
              feed_checks.reject_reason_counts(batch.rejects).collect()}
    keys = {r["line_no"]: r["hospital_pk"] for r in tb.read_capacity_feed(spark, odd_dir).collect()}
    want_counts = {}
    for line_no, reasons in model["rejects"].items():
        key = None if missing_capacity(keys[line_no]) else keys[line_no]
        for reason in reasons:
            entry = want_counts.setdefault(reason, [0, set()])
            entry[0] += 1
            entry[1].add(key)
    assert counts == {k: (v[0], len(v[1])) for k, v in want_counts.items()}
