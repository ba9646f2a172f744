"""The capacity load: weekly bed-capacity lines into the dimension and facts.

A *load unit* is one drop file (or a whole feed treated as one file). Units
apply in order, each against the tables the previous one left, lines in
``(file_name, line_no)`` order. Within a unit:

* a line is *location-valid* when it has a key and none of bad_longitude,
  bad_latitude, bad_zip;
* a key absent from the dimension is inserted from its first
  location-valid line; a key present before the unit with no
  location-invalid line there is patched: each location column takes the
  last non-null value (NULL never erases); otherwise it keeps its row;
* a line is a fact candidate when it has a key, a valid week, no bad measure
  and a key known after the unit's merge; per (hospital, week) the first
  candidate is appended unless the week is already stored, the others are
  ``duplicate_key``. Location problems never block facts;
* the reject set of the unit is every line of a key that failed anything
  in the unit, once, with all of that key's reasons there.

All units of a batch are computed in one set-based pass, see ``loading``. One
submitter may send a large share of all lines: adaptive execution splits such a
key where lines are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch import schemas as S
from bedwatch.operators.keys import join_keys
from bedwatch.operators.merge import merge_dimension
from bedwatch.operators.sequence import mark_positions
from bedwatch.plans import loading
from bedwatch.plans.loading import KEY, LINE, PLACE, UNIT, Loaded
from bedwatch.plans.staging import stage_capacity
from bedwatch.sources.warehouse import Warehouse

FEED = "capacity"


def unit_summary(lines: DataFrame) -> DataFrame:
    """One row per (key, unit): the places of its first location-valid line and of the last one with each value."""
    invalid = F.arrays_overlap(F.col("reasons"), F.array(*[F.lit(r) for r in S.LOCATION_REASONS]))
    valid, place = F.col("_valid"), F.col(PLACE)
    return loading.placed(lines).withColumn("_valid", ~invalid).groupBy(KEY, UNIT).agg(
        F.max(valid).alias("_enters"),
        F.min(valid).alias("_applies"),
        F.min(F.when(valid, place)).alias("_first"),
        *[F.max(F.when(valid & F.col(c).isNotNull(), place)).alias(f"_last_{c}") for c in S.CAPACITY_DIM_COLUMNS],
    )


def merge_capacity_dimension(dim: DataFrame, status: DataFrame, lines: DataFrame) -> DataFrame:
    """The dimension after all units of a batch.

    Per column the value is the last non-null one from the latest unit that
    patched the key, else the stored value, or for a key inserted in the
    batch the value of its inserting line. Only the places of these lines are
    compared; names and addresses are then taken from the few lines chosen.
    """
    sources = {c: f"_from_{c}" for c in S.CAPACITY_DIM_COLUMNS}
    places = status.groupBy(KEY).agg(
        F.max(F.col("_insert") | F.col("_update")).alias("_touched"),
        F.max(F.when(F.col("_insert"), F.col("_first"))).alias("_first"),
        *[F.max(F.when(F.col("_update"), F.col(f"_last_{c}"))).alias(f"_patch_{c}") for c in sources],
    )
    # A key inserted in the batch, by either feed, may be patched by later units of it.
    places = places.where("_touched").select(KEY, "_touched", *[F.coalesce(f"_patch_{c}", "_first").alias(s) for c, s in sources.items()])
    chosen = places.select(F.explode(F.array_distinct(F.array(*sources.values()))).alias(PLACE)).where(F.col(PLACE).isNotNull())
    values = mark_positions(lines.select(KEY, PLACE, *sources), chosen, PLACE, "_chosen").where("_chosen").select(
        F.col(KEY).alias("_key"), PLACE, *[F.col(c).alias(f"_new_{c}") for c in sources])
    per_key = places.join(values, F.col(KEY) == F.col("_key"), "left").groupBy(KEY).agg(
        F.max("_touched").alias("_touched"),
        F.struct(*[F.max(F.when(F.col(PLACE) == F.col(s), F.col(f"_new_{c}"))).alias(c) for c, s in sources.items()]).alias("_row"),
    )
    updates = {c: F.coalesce(F.col(f"_row.{c}"), F.col(c)) for c in S.CAPACITY_DIM_COLUMNS}
    return merge_dimension(
        dim, per_key, KEY, S.HOSPITAL_COLUMNS, S.CAPACITY_DIM_COLUMNS, "_row", updates, F.col("_touched"), F.col("_touched"),
    )


def classify_lines(wh: Warehouse, lines: DataFrame, late: DataFrame) -> DataFrame:
    """Add ``unknown_hospital``, ``duplicate_key`` and the ``accepted`` flag.

    A line is accepted if it is the one that its hospital and week take. Only
    places are gathered by hospital and week; the lines stay where they are read.
    """
    has_key = F.col(KEY).isNotNull()
    sound = has_key & F.col("collection_week").isNotNull() & ~F.array_contains("reasons", S.BAD_MEASURE)
    narrow = loading.placed(lines).select(*LINE, PLACE, KEY, UNIT, "_broken", "collection_week", "reasons", *S.MEASURES)
    tagged = join_keys(narrow, late, KEY).withColumn("_known", loading.is_known()).drop("stored", "entered")
    new = first_lines(tagged.where(sound & F.col("_known"))).join(
        restrict_to_weeks(wh.beds(), lines).select(F.col("hospital").alias(KEY), "collection_week"),
        [KEY, "collection_week"], "left_anti")
    flagged = mark_positions(tagged, new, PLACE, "accepted")
    extra = F.when(has_key & ~F.col("_known"), F.lit(S.UNKNOWN_HOSPITAL)).when(sound & ~F.col("accepted"), F.lit(S.DUPLICATE_KEY))
    reasons = F.when(extra.isNull(), F.col("reasons")).otherwise(F.array_sort(F.array_append("reasons", extra)))
    return flagged.select(*LINE, KEY, UNIT, "_broken", "collection_week", *S.MEASURES, reasons.alias("reasons"), "accepted")


def first_lines(lines: DataFrame) -> DataFrame:
    """The place of the first line of each hospital and week.

    Lines are reduced to one per hospital and week before they are shuffled,
    so a busy submitter does no harm.
    """
    return lines.groupBy(KEY, "collection_week").agg(F.min(PLACE).alias(PLACE))


def restrict_to_weeks(beds: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored facts limited to the weeks a batch mentions.

    The distinct weeks of a batch are a short list bounded by the calendar,
    so the filter is a static partition filter on the fact table instead of
    a scan of every stored week.
    """
    weeks = [r[0] for r in lines.where(F.col("collection_week").isNotNull())
             .select("collection_week").distinct().collect()]
    return beds.where(F.col("collection_week").isin(weeks))


def append_beds(wh: Warehouse, classified: DataFrame) -> tuple[str, None]:
    """Write the accepted weekly facts; returns the attempt for the ledger."""
    new_beds = classified.where("accepted").select(F.col(KEY).alias("hospital"), "collection_week", *S.MEASURES)
    return wh.write_beds(new_beds), None


def feed(adult_occupied_source: str | None = None) -> loading.Feed:
    """The capacity feed's rules; adult occupancy may be read from another column."""
    def stage(lines: DataFrame, carry: tuple[str, ...]) -> DataFrame:
        return stage_capacity(lines, adult_occupied_source, carry)

    return loading.Feed(FEED, S.CAPACITY_FEED_SCHEMA, stage, unit_summary, merge_capacity_dimension, classify_lines, append_beds)


def load_capacity(wh: Warehouse, lines: DataFrame, unit: F.Column, name: str,
                  adult_occupied_source: str | None = None) -> Loaded:
    """Apply the load units of ``lines`` (``unit`` gives each line's unit) against the warehouse."""
    rules = feed(adult_occupied_source)
    return loading.load_units(wh, name, [(rules, loading.stage_lines(rules, lines, unit))])[0]


def counts_frame(results: DataFrame) -> DataFrame:
    """The counts of a one-unit load as one row."""
    return results.select("hospitals_inserted", "hospitals_updated", "facts_inserted", "rows_rejected")


def dimension_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """(key, column) pairs of stored keys whose value differs after a merge.

    NULL and a value differ, two NULLs are equal; inserted keys give no rows.
    """
    b = before.select(KEY, *[F.col(c).alias(f"_b_{c}") for c in columns])
    a = after.select(KEY, *[F.col(c).alias(f"_a_{c}") for c in columns])
    j = b.join(a, KEY, "inner")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in columns])
    )
    return j.select(KEY, F.explode(changed).alias("column_name"))
