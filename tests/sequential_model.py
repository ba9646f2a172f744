"""A slow, line-by-line model of the loads, used only to check the Spark jobs.

It walks the lines in file order with plain Python dictionaries, the way a
row-at-a-time loader would, and re-implements the cleaning rules with
Python's ``re`` and ``datetime`` instead of Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import math
import re

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0)?")
POINT = re.compile(r"POINT ?\(([^ ()]+) ([^ ()]+)\)")
WEEKS = [
    (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"), (3, 1, 2), True),
    (re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), (3, 1, 2), False),
    (re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"), (1, 2, 3), False),
    (re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"), (1, 2, 3), False),
]
MEASURE_SOURCES = [
    ("adult_beds", "all_adult_hospital_beds_7_day_avg"),
    ("pediatric_beds", "all_pediatric_inpatient_beds_7_day_avg"),
    ("adult_occupied", "all_adult_hospital_inpatient_bed_occupied_7_day_coverage"),
    ("pediatric_occupied", "all_pediatric_inpatient_bed_occupied_7_day_avg"),
    ("icu_beds", "total_icu_beds_7_day_avg"),
    ("icu_used", "icu_beds_used_7_day_avg"),
    ("covid_beds", "inpatient_beds_used_covid_7_day_avg"),
    ("covid_icu_patients", "staffed_icu_adult_patients_confirmed_covid_7_day_avg"),
]
LOCATION = ["hospital_name", "address", "city", "zip", "fips_code", "longitude", "latitude"]
QUALITY = ["type", "ownership", "emergency_services", "county_name", "state"]


def _trim(v: str) -> str:
    return v.strip(" ")


def _decimal(v: str):
    t = _trim(v)
    if not DECIMAL.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def missing_capacity(v) -> bool:
    if v is None or v in TOKENS:
        return True
    x = _decimal(v)
    return x is not None and x == -999999.0


def _week(v):
    for pattern, (yi, mi, di), short in WEEKS:
        m = pattern.fullmatch(v)
        if m:
            y = int(m.group(yi)) + (2000 if short else 0)
            try:
                return dt.date(y, int(m.group(mi)), int(m.group(di)))
            except ValueError:
                return None
    return None


def _coord(part: str, bound: float):
    if part == "NA":
        return None, False
    if DECIMAL.fullmatch(part):
        x = float(part)
        if -bound < x < bound:
            return x, False
    return None, True


def stage_capacity_line(raw: dict) -> dict:
    def val(c):
        v = raw.get(c)
        return None if missing_capacity(v) else v

    reasons = set()
    key = val("hospital_pk")
    if key is None:
        reasons.add("null_key")
    week_txt = val("collection_week")
    week = _week(week_txt) if week_txt is not None else None
    if week is None:
        reasons.add("bad_week")
    lon = lat = None
    point = val("geocoded_hospital_address")
    if point is not None:
        m = POINT.fullmatch(point)
        if m:
            lon, bad_lon = _coord(m.group(1), 180.0)
            lat, bad_lat = _coord(m.group(2), 90.0)
        else:
            bad_lon = bad_lat = True
        if bad_lon:
            reasons.add("bad_longitude")
        if bad_lat:
            reasons.add("bad_latitude")
    zip_txt = val("zip")
    zip_int = None
    if zip_txt is not None:
        t = _trim(zip_txt)
        if WHOLE.fullmatch(t):
            n = int(t[:-2] if t.endswith(".0") else t)
            zip_int = n if -(2**31) <= n < 2**31 else None
        if zip_int is None:
            reasons.add("bad_zip")
    out = {
        "line_no": raw["line_no"], "file_name": raw["file_name"], "hospital_pk": key,
        "collection_week": week, "hospital_name": val("hospital_name"), "address": val("address"),
        "city": val("city"), "zip": zip_int, "fips_code": val("fips_code"),
        "longitude": lon, "latitude": lat,
    }
    for name, src in MEASURE_SOURCES:
        t = val(src)
        x = _decimal(t) if t is not None else None
        if t is not None and x is None:
            reasons.add("bad_measure")
        out[name] = x
    out["reasons"] = sorted(reasons)
    return out


def capacity_load(lines: list[dict], dim: dict, stored_weeks: set) -> dict:
    """One capacity load over ``lines`` (raw dicts, already in file order).

    ``dim`` maps key -> dimension row dict; ``stored_weeks`` holds the
    stored (hospital, week) pairs. Returns the new dimension, accepted facts,
    per-line reasons, rejected line numbers and counts.
    """
    staged = [stage_capacity_line(r) for r in lines]
    loc_bad = {"bad_longitude", "bad_latitude", "bad_zip"}
    invalid_keys, seen_keys, inserted = set(), set(), {}
    for s in staged:
        k = s["hospital_pk"]
        if k is None:
            continue
        seen_keys.add(k)
        if loc_bad & set(s["reasons"]):
            invalid_keys.add(k)
        elif k not in dim and k not in inserted:
            inserted[k] = {c: s[c] for c in LOCATION}
    new_dim = {k: dict(v) for k, v in dim.items()}
    updated = set()
    for s in staged:
        k = s["hospital_pk"]
        if k is None or k not in dim or k in invalid_keys:
            continue
        updated.add(k)
        for c in LOCATION:
            if s[c] is not None:
                new_dim[k][c] = s[c]
    for k, cols in inserted.items():
        row = {c: None for c in QUALITY}
        row.update(cols)
        row["hospital_pk"] = k
        new_dim[k] = row
    known = set(new_dim)
    taken = set(stored_weeks)
    facts, reasons = [], {}
    for s in staged:
        k = s["hospital_pk"]
        r = set(s["reasons"])
        if k is not None and k not in known:
            r.add("unknown_hospital")
        if k is not None and s["collection_week"] is not None and "bad_measure" not in r and k in known:
            pair = (k, s["collection_week"])
            if pair in taken:
                r.add("duplicate_key")
            else:
                taken.add(pair)
                facts.append(s)
        reasons[s["line_no"]] = r
    key_reasons: dict = {}
    for s in staged:
        key_reasons.setdefault(s["hospital_pk"], set()).update(reasons[s["line_no"]])
    rejects = {s["line_no"]: sorted(key_reasons[s["hospital_pk"]])
               for s in staged if key_reasons[s["hospital_pk"]]}
    return {
        "dim": new_dim,
        "facts": facts,
        "rejects": rejects,
        "counts": {
            "hospitals_inserted": len(inserted),
            "hospitals_updated": len(updated),
            "facts_inserted": len(facts),
            "rows_rejected": len(rejects),
        },
    }


def missing_quality(v) -> bool:
    return v is None or v == "Not Available" or v in TOKENS


FLAGS = {"yes": True, "y": True, "true": True, "t": True, "1": True,
         "no": False, "n": False, "false": False, "f": False, "0": False}


def stage_quality_line(raw: dict) -> dict:
    def val(c):
        v = raw.get(c)
        return None if missing_quality(v) else v

    reasons = set()
    key = val("facility_id")
    if key is None:
        reasons.add("null_key")
    flag_txt = val("emergency_services")
    flag = None
    if flag_txt is not None:
        flag = FLAGS.get(_trim(flag_txt).lower())
        if flag is None:
            reasons.add("bad_flag")
    rating_txt = val("hospital_overall_rating")
    rating = None
    if rating_txt is not None:
        t = _trim(rating_txt)
        if WHOLE.fullmatch(t):
            n = int(t[:-2] if t.endswith(".0") else t)
            rating = n if 0 < n < 2**31 else None
        if rating is None:
            reasons.add("bad_rating")
    return {
        "line_no": raw["line_no"], "file_name": raw["file_name"], "hospital_pk": key,
        "type": val("hospital_type"), "ownership": val("hospital_ownership"),
        "emergency_services": flag, "county_name": val("county_name"), "state": val("state"),
        "rating": rating, "reasons": sorted(reasons),
    }


def quality_load(lines: list[dict], dim: dict, day: dt.date, next_id: int) -> dict:
    """One quality load of one file's lines (raw dicts in line order)."""
    staged = [stage_quality_line(r) for r in lines]
    new_dim = {k: dict(v) for k, v in dim.items()}
    inserted, updated = set(), set()
    for s in staged:
        k = s["hospital_pk"]
        if k is None or "bad_flag" in s["reasons"]:
            continue
        if k not in dim:
            if k not in inserted:
                row = {c: None for c in LOCATION}
                row.update({c: s[c] for c in QUALITY})
                row["hospital_pk"] = k
                new_dim[k] = row
                inserted.add(k)
        else:
            updated.add(k)
            new_dim[k].update({c: s[c] for c in QUALITY})
    ratings, reasons = [], {}
    for s in staged:
        k = s["hospital_pk"]
        r = set(s["reasons"])
        if k is not None and k not in new_dim:
            r.add("unknown_hospital")
        if k is not None and k in new_dim and "bad_rating" not in r:
            ratings.append({"id": next_id, "day": day, "rating": s["rating"], "hospital": k})
            next_id += 1
        reasons[s["line_no"]] = r
    key_reasons: dict = {}
    for s in staged:
        key_reasons.setdefault(s["hospital_pk"], set()).update(reasons[s["line_no"]])
    rejects = {s["line_no"]: sorted(key_reasons[s["hospital_pk"]])
               for s in staged if key_reasons[s["hospital_pk"]]}
    return {
        "dim": new_dim,
        "ratings": ratings,
        "rejects": rejects,
        "next_id": next_id,
        "counts": {
            "hospitals_inserted": len(inserted),
            "hospitals_updated": len(updated),
            "ratings_inserted": len(ratings),
            "rows_rejected": len(rejects),
        },
    }
