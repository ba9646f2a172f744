"""Staging and the feed audits against plain-Python versions of their rules,
on tables with nulls, repeated lines and repeated keys."""

import collections
import datetime as dt
import re

import pytest

from bedwatch import schemas as S
from bedwatch.plans import feed_checks, staging
from bedwatch.sources import tables as tb

import sequential_model as M


@pytest.fixture(scope="module")
def capacity_lines(spark, odd_dir):
    return [r.asDict() for r in tb.read_capacity_feed(spark, odd_dir).collect()]


@pytest.fixture(scope="module")
def quality_lines(spark, odd_dir):
    return [r.asDict() for r in tb.read_quality_feed(spark, odd_dir).collect()]


def _file_week(name):
    m = re.search(r"([0-9]{4}-[0-9]{2}-[0-9]{2})", name)
    return dt.date.fromisoformat(m.group(1)) if m else None


def test_capacity_staging(spark, odd_dir, capacity_lines):
    got = {r["line_no"]: r.asDict() for r in staging.stage_capacity(tb.read_capacity_feed(spark, odd_dir)).collect()}
    assert len(got) == len(capacity_lines)
    for raw in capacity_lines:
        want = M.stage_capacity_line(raw)
        row = got[raw["line_no"]]
        for c, v in want.items():
            assert row[c] == v, (raw["line_no"], c, row[c], v)


def test_quality_staging(spark, odd_dir, quality_lines):
    got = {r["line_no"]: r.asDict() for r in staging.stage_quality(tb.read_quality_feed(spark, odd_dir)).collect()}
    for raw in quality_lines:
        want = M.stage_quality_line(raw)
        row = got[raw["line_no"]]
        for c, v in want.items():
            assert row[c] == v, (raw["line_no"], c, row[c], v)
        assert row["day"] == dt.date.fromisoformat(raw["release"])


def test_late_rows_and_file_summary(spark, odd_dir, capacity_lines):
    feed = tb.read_capacity_feed(spark, odd_dir)
    late = {r["line_no"]: (r["collection_week"], r["weeks_late"], r["hospital_pk"])
            for r in feed_checks.late_capacity_rows(feed).collect()}
    want_late, files = {}, collections.defaultdict(list)
    for raw in capacity_lines:
        s = M.stage_capacity_line(raw)
        fw = _file_week(raw["file_name"])
        if s["collection_week"] is not None and s["collection_week"] < fw:
            want_late[raw["line_no"]] = (s["collection_week"], (fw - s["collection_week"]).days // 7, raw["hospital_pk"])
        files[raw["file_name"]].append((raw, s, fw))
    assert late == want_late
    summary = {r["file_name"]: tuple(r)[1:] for r in feed_checks.feed_file_summary(feed).collect()}
    for name, items in files.items():
        want = (
            len(items),
            len({s["hospital_pk"] for _, s, _ in items if s["hospital_pk"] is not None}),
            min(r["received_at"] for r, _, _ in items),
            max(r["received_at"] for r, _, _ in items),
            sum(1 for _, s, fw in items if s["collection_week"] is not None and s["collection_week"] < fw),
            sum(1 for _, s, _ in items if s["collection_week"] is None),
        )
        assert summary[name] == want, name


def test_missing_values_profile(spark, odd_dir, capacity_lines):
    got = {r["column_name"]: tuple(r)[1:] for r in
           feed_checks.feed_missing_values(tb.read_capacity_feed(spark, odd_dir)).collect()}
    assert sorted(got) == sorted(S.CAPACITY_FEED_TEXT_COLUMNS)
    for c in S.CAPACITY_FEED_TEXT_COLUMNS:
        values = [raw[c] for raw in capacity_lines]
        nulls = sum(v is None for v in values)
        tokens = sum(v is not None and v in M.TOKENS for v in values)
        sentinels = sum(v is not None and v not in M.TOKENS and M.missing_capacity(v) for v in values)
        assert got[c] == (len(values), nulls, tokens, sentinels), c


def test_unparseable_weeks(spark, odd_dir, capacity_lines):
    got = {r["raw_week"]: r["lines"] for r in feed_checks.unparseable_weeks(tb.read_capacity_feed(spark, odd_dir)).collect()}
    want = collections.Counter(raw["collection_week"] for raw in capacity_lines
                               if not M.missing_capacity(raw["collection_week"])
                               and M.stage_capacity_line(raw)["collection_week"] is None)
    assert got == dict(want)


def test_duplicate_weeks(spark, odd_dir, capacity_lines):
    got = {(r["hospital_pk"], r["collection_week"]): (r["lines"], r["versions"]) for r in
           feed_checks.capacity_duplicate_weeks(tb.read_capacity_feed(spark, odd_dir)).collect()}
    groups = collections.defaultdict(list)
    for raw in capacity_lines:
        s = M.stage_capacity_line(raw)
        if s["hospital_pk"] is not None and s["collection_week"] is not None:
            groups[(s["hospital_pk"], s["collection_week"])].append(tuple(s[m] for m in S.MEASURES))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    assert got == want


def test_profile_conflicts(spark, odd_dir, quality_lines):
    got = {(r["file_name"], r["hospital_pk"]): (r["lines"], r["versions"]) for r in
           feed_checks.quality_profile_conflicts(tb.read_quality_feed(spark, odd_dir)).collect()}
    groups = collections.defaultdict(list)
    for raw in quality_lines:
        s = M.stage_quality_line(raw)
        if s["hospital_pk"] is not None:
            groups[(raw["file_name"], s["hospital_pk"])].append(tuple(s[c] for c in M.QUALITY))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(set(v)) > 1}
    assert got == want


def test_arrivals_by_week(spark, odd_dir, capacity_lines):
    from bedwatch import jobs

    got = {r["collection_week"]: tuple(r)[1:] for r in jobs.feed_arrivals_by_week(spark, odd_dir).collect()}
    weeks = collections.defaultdict(lambda: [0, set(), 0])
    for raw in capacity_lines:
        s = M.stage_capacity_line(raw)
        if s["collection_week"] is None:
            continue
        w = weeks[s["collection_week"]]
        w[0] += 1
        if s["hospital_pk"] is not None:
            w[1].add(s["hospital_pk"])
        if _file_week(raw["file_name"]) > s["collection_week"]:
            w[2] += 1
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in weeks.items()}
