"""One pass over load units of both feeds: what the capacity and the quality loads share.

A *load unit* is one drop file (or a whole feed treated as one file). Units apply
in order of the date in their name, then of their name, each against the tables
the one before it left. The feeds own different columns of the dimension, so all
they have to know of each other is which hospitals exist. That is one date per
key: the unit that first brought it. With it, all units of a batch are computed
at once, whatever feed they belong to:

* ``summarize`` gives one row per (key, unit): whether the unit could insert the
  key (``_enters``), whether it would update it (``_applies``), and its values.
  These aggregates combine map-side, so one busy submitter does no harm;
* the earliest unit that could insert a key did so, unless it was stored. A key is
  known to all later units, and to that one;
* ``merge`` and ``classify`` then need nothing but comparisons with that unit.

A line that could not be split into its header's fields (``broken_line``) is set
aside with the reason ``bad_line``. It has no key, so it makes no other line fail.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedwatch import schemas as S
from bedwatch.functions.text import file_date
from bedwatch.operators.keys import group_reasons
from bedwatch.operators.sequence import file_shifts, line_positions, pick_lines
from bedwatch.sources.tables import BROKEN_LINE
from bedwatch.sources.warehouse import Warehouse

KEY = "hospital_pk"
UNIT = "load_id"
#: A unit's place among all units, where it is needed more than once (see ``unit_order``).
AT = "_at"
#: A line's place among all lines of a feed's batch: by unit, then file, then line number.
PLACE = "_place"
#: What names a line: numbers may start anew in every file.
LINE = ["file_name", "line_no"]
#: Lines that fail together: those of one key in one unit. Broken lines are apart from lines without a key.
_GROUP = [UNIT, KEY, "_broken"]


@dataclass(frozen=True)
class Feed:
    """What is particular to one feed."""

    name: str
    schema: StructType
    stage: Callable[..., DataFrame]  # (lines, carry) -> cleaned lines with reasons
    summarize: Callable[[DataFrame], DataFrame]  # lines -> one row per (key, unit)
    merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]  # (dimension, unit status, lines) -> dimension
    classify: Callable[[Warehouse, DataFrame, DataFrame], DataFrame]  # (.., lines, late hospitals) -> LINE, reasons, accepted
    append: Callable[[Warehouse, DataFrame], tuple[str, int | None]]  # -> attempt, largest rating id before


@dataclass
class Loaded:
    """What a batch of load units of one feed produced, read back from storage."""

    load_ids: list[str]
    hospital: DataFrame
    facts: DataFrame
    rejects: DataFrame
    results: DataFrame
    lines: DataFrame  # cleaned lines with all their reasons, and whether each was ``accepted`` as a fact


def unit_order(unit: Column | str = UNIT) -> Column:
    """Load units sort by the date in their name, then by name."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    return F.struct(file_date(unit).alias("day"), unit.alias("unit"))


def unit_date(unit: str) -> str:
    """The date in a load unit's name, or empty text: with the name, it sorts as ``unit_order`` does."""
    found = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", unit)
    return found[0] if found else ""


def line_order() -> Column:
    return F.struct(*LINE)


def stage_lines(feed: Feed, lines: DataFrame, unit: Column) -> DataFrame:
    """Cleaned lines with their load unit, and the line as received in a ``raw`` struct."""
    broken = F.col(BROKEN_LINE) if BROKEN_LINE in lines.columns else F.lit(None).cast("string")
    raw = F.struct(*feed.schema.fieldNames(), broken.alias(BROKEN_LINE))
    staged = feed.stage(lines.select("*", raw.alias("raw"), unit.alias(UNIT)), carry=("raw", UNIT))
    bad = F.col(f"raw.{BROKEN_LINE}").isNotNull()
    reasons = F.when(bad, F.array(F.lit(S.BAD_LINE))).otherwise(F.col("reasons"))
    return staged.withColumn("reasons", reasons).withColumn("_broken", bad)


def first_units(dim: DataFrame, summaries: list[DataFrame]) -> DataFrame:
    """(key, stored, entered, late): whether a key was there before the batch, else the unit that inserts it.

    ``late`` says that a unit before that one, or without it any unit, has lines of the key.
    """
    seen = reduce(DataFrame.unionByName, [s.select(KEY, "_enters", unit_order().alias("at")) for s in summaries])
    stored = dim.select(KEY, F.lit(True).alias("stored"))
    units = seen.groupBy(KEY).agg(F.min(F.when(F.col("_enters"), F.col("at"))).alias("entered"), F.min("at").alias("since"))
    new = F.col("stored").isNull()
    late = new & F.coalesce(F.col("since") < F.col("entered"), F.lit(True))
    return units.join(stored, KEY, "left").select(
        KEY, (~new).alias("stored"), F.when(new, F.col("entered")).alias("entered"), late.alias("late"))


def unit_status(summary: DataFrame, known: DataFrame) -> DataFrame:
    """One row per (key, unit) with its place and what it does to the key: ``_insert``, ``_update`` or neither."""
    at = F.col(AT)
    before = F.col("stored") | F.coalesce(F.col("entered") < at, F.lit(False))
    return summary.withColumn(AT, unit_order()).join(known, KEY).select(
        *summary.columns, AT, F.coalesce(F.col("entered") == at, F.lit(False)).alias("_insert"), (before & F.col("_applies")).alias("_update")
    )


def is_known() -> Column:
    """Whether a line's hospital exists after the line's unit (lines left-joined to ``first_units``, or to its late ones).

    Few hospitals are late, so as a rule they are sent to every task and no line is moved.
    """
    return F.when(F.col("stored").isNull(), F.lit(True)).otherwise(F.coalesce(F.col("stored") | (F.col("entered") <= unit_order()), F.lit(False)))


def _shifts(lines: DataFrame) -> DataFrame:
    return file_shifts(lines, [UNIT, "file_name"], [unit_order(), F.col("file_name")])


def placed(lines: DataFrame) -> DataFrame:
    """Lines with their ``PLACE``."""
    return lines if PLACE in lines.columns else line_positions(lines, PLACE, _shifts(lines))


def reject_set(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of a failing (unit, key), as received, with all reasons found there.

    ``lines`` come from the feed itself (see ``stage_lines``), so the text is never stored a second time. Which lines
    fail is found from their numbers and keys alone; the text of all others stays where it is read.
    """
    failing = group_reasons(classified, _GROUP).select(*(F.col(c).alias(f"f{c}") for c in _GROUP), "group_reasons")
    match = [F.col(c).eqNullSafe(F.col(f"f{c}")) for c in _GROUP]
    failed = classified.select(*LINE, *_GROUP).join(failing, match, "left_semi")
    text = pick_lines(lines.select(*LINE, *_GROUP, "raw"), failed, *LINE)
    return text.join(failing, match).select(UNIT, "raw.*", F.col("group_reasons").alias("reasons"))


def unit_results(status: DataFrame, classified: DataFrame) -> DataFrame:
    """Per unit: hospitals inserted and updated, facts inserted, rows rejected and broken lines among them."""
    groups = classified.groupBy(*_GROUP).agg(
        F.count_if("accepted").alias("facts"),
        F.count("*").alias("lines"),
        F.max(F.size("reasons") > 0).alias("failed"),
    )
    counts = groups.groupBy(UNIT).agg(
        F.sum("facts").alias("facts_inserted"),
        F.sum(F.when(F.col("failed"), F.col("lines")).otherwise(0)).alias("rows_rejected"),
        F.sum(F.when(F.col("_broken"), F.col("lines")).otherwise(0)).alias("broken_lines"),
    )
    # Names are text: a smallest text is found by sorting, so it is taken from one row per file.
    day = F.min("day") if "day" in classified.columns else F.min(F.lit(None).cast("date"))
    files = classified.groupBy(UNIT, "file_name").agg(day.alias("day"))
    names = files.groupBy(UNIT).agg(F.min("file_name").alias("file_name"), F.min("day").cast("string").alias("day"))
    units = counts.join(names, UNIT)
    keys = status.groupBy(UNIT).agg(
        F.count_if("_insert").alias("hospitals_inserted"),
        F.count_if("_update").alias("hospitals_updated"),
    )
    return units.join(keys, UNIT, "left").select(
        UNIT, "file_name", "day",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hospitals_inserted", "hospitals_updated")),
        "facts_inserted", "rows_rejected", "broken_lines",
    )


def load_units(wh: Warehouse, name: str, feeds: list[tuple[Feed, DataFrame]]) -> list[Loaded]:
    """Apply load units of one or both feeds (staged lines, see ``stage_lines``) against the warehouse.

    Commit order: staged lines, dimension version, facts, rejects, then one ledger row per unit, all in one write. Until
    then none of it is visible; a stopped attempt is never read.
    """
    seq, dim = wh.next_seq(), wh.hospital()
    lines = [wh.stage(staged.drop("raw"), f"{name}/{feed.name}-lines") for feed, staged in feeds]
    lines = [line_positions(own, PLACE, wh.stage(_shifts(own), f"{name}/{feed.name}-files")) for (feed, _), own in zip(feeds, lines)]
    summaries = [wh.stage(feed.summarize(own.where(F.col(KEY).isNotNull())), f"{name}/{feed.name}-units") for (feed, _), own in zip(feeds, lines)]
    known = wh.stage(first_units(dim, summaries), f"{name}/hospitals")
    late = wh.stage(known.where("late").select(KEY, "stored", "entered"), f"{name}/late-hospitals")
    status = [unit_status(summary, known) for summary in summaries]
    merged = dim.select(*S.HOSPITAL_COLUMNS)
    for (feed, _), own, effects in zip(feeds, lines, status):
        merged = feed.merge(merged, effects, own)
    hospital = wh.write_hospital(merged, seq)

    loaded, ledger = [], []
    for (feed, received), own, effects in zip(feeds, lines, status):
        classified = wh.stage(feed.classify(wh, own, late), f"{name}/{feed.name}-classified")
        attempt, last_id = feed.append(wh, classified)
        results = unit_results(effects, classified)
        units = sorted((r.asDict() for r in results.collect()), key=lambda r: r[UNIT])  # one row per drop file
        load_ids = [r[UNIT] for r in units]
        wh.write_rejects(reject_set(classified, received), feed.name, [r[UNIT] for r in units if not r["rows_rejected"]])
        if last_id is not None:
            last_id += sum(r["facts_inserted"] for r in units)
        ledger += [r | {"feed": feed.name, "attempt": attempt, "max_rating_id": last_id, "hospital_version": seq} for r in units]
        facts = wh.new_beds(attempt) if last_id is None else wh.new_rating(attempt)
        results = wh.spark.createDataFrame([tuple(r.values()) for r in units], results.schema)
        loaded.append(Loaded(load_ids, hospital, facts, wh.rejects_of(feed.name, load_ids, feed.schema), results, classified))
    ledger.sort(key=lambda r: (unit_date(r[UNIT]), r[UNIT], r["feed"]))
    wh.record_loads([r | {"seq": seq + k} for k, r in enumerate(ledger)])
    return loaded
