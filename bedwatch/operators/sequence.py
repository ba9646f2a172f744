"""Dense, gap-free numbering of rows in a total order, without a global sort.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead rows are cut into blocks by a coarse prefix of the order (for
feed lines: the file and a range of line numbers). Each block is counted with
a partial aggregate, a running total over the small table of block counts
gives each block its offset, and a window bounded by one block numbers the
rows inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame,
    order: list[str],
    blocks: list[Column],
    out: str = "seq",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    ``blocks`` are expressions whose values sort in the same order as the
    rows and cut them into bounded groups; ``order`` must be a total order.
    ``start`` may be a literal or a scalar column expression.
    """
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    counts = tagged.groupBy(*block_names).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block_names, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*block_names).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), block_names, "inner")  # one row per block
        .withColumn(out, (F.col("_off") + F.row_number().over(within) - 1 + start_col).cast("bigint"))
        .drop(*block_names, "_off")
    )


def line_blocks(file_col: str = "file_name", line_col: str = "line_no", lines_per_block: int = 1 << 16) -> list[Column]:
    """Block expressions for feed lines: the file and a range of line numbers, few enough to be sorted in little memory."""
    return [F.col(file_col), F.floor(F.col(line_col) / F.lit(lines_per_block))]


def file_shifts(lines: DataFrame, files: list[str], order: list[Column], line_col: str = "line_no") -> DataFrame:
    """One row per file (columns ``files``) with ``_shift``, which ``line_positions`` adds to the file's line numbers.

    Files follow each other by ``order``. Only each file's range of line numbers is looked up.
    """
    ranges = lines.groupBy(*files).agg(F.min(line_col).alias("_from"), F.max(line_col).alias("_to"))
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum(F.col("_to") - F.col("_from") + 1).over(before), F.lit(0)) - F.col("_from")
    return ranges.select(*files, shift.alias("_shift"))


def line_positions(lines: DataFrame, out: str, shifts: DataFrame | None = None, line_col: str = "line_no") -> DataFrame:
    """Add ``out``, one number from 0 that sorts as files and their line numbers do; it may have gaps.

    Numbers are compared and sent at less cost than file names. Without ``shifts`` (see ``file_shifts``), files follow
    each other by ``file_name``.
    """
    if shifts is None:
        shifts = file_shifts(lines, ["file_name"], [F.col("file_name")], line_col)
    files = [c for c in shifts.columns if c != "_shift"]
    placed = lines.join(F.broadcast(shifts), files)  # one row per file
    return placed.select(*lines.columns, (F.col(line_col) + F.col("_shift")).alias(out))


def pick_lines(lines: DataFrame, chosen: DataFrame, file_col: str = "file_name", line_col: str = "line_no") -> DataFrame:
    """The rows of ``lines`` whose file and line number are in ``chosen``, found without moving the others.

    The chosen numbers become bitmaps of one bit per line, small enough to send to every task (20 MB for 160 million
    lines). Line numbers are not negative.
    """
    bitmaps = _bitmaps(chosen, line_col, F.col(file_col).alias("_file"))
    here = (F.col(file_col) == F.col("_file")) & (F.bitmap_bucket_number(F.col(line_col)) == F.col("_bucket"))
    return lines.join(F.broadcast(bitmaps), here & _has_bit(line_col), "left_semi")


def mark_positions(lines: DataFrame, chosen: DataFrame, position: str, out: str) -> DataFrame:
    """Add ``out``: whether a line's ``position`` (see ``line_positions``) is in ``chosen``, found as in ``pick_lines``."""
    here = F.bitmap_bucket_number(F.col(position)) == F.col("_bucket")
    marked = lines.join(F.broadcast(_bitmaps(chosen, position)), here, "left")
    return marked.select(*lines.columns, F.coalesce(_has_bit(position), F.lit(False)).alias(out))


def _bitmaps(chosen: DataFrame, number: str, *files: Column) -> DataFrame:
    place = F.col(number)
    return chosen.groupBy(*files, F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))


def _has_bit(number: str) -> Column:
    place = F.bitmap_bit_position(F.col(number))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.pow(F.lit(2), place % 8).cast("int").bitwiseAND(byte) != 0
