"""Column expressions that clean and validate raw feed text.

Everything here builds JVM-side ``Column`` expressions, so cleaning runs
inside whole-stage codegen with no Python per row. Checks look at the raw
text before any cast: with ANSI casts a bad value would raise, and with
``try_cast`` it would silently become a NULL that passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the feeds use for "no value": blanks and the usual NA spellings.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]
# Numeric placeholder for suppressed or missing values in the capacity feed.
NUMERIC_SENTINEL = -999999.0
# Text placeholder for missing values in the quality feed.
TEXT_SENTINEL = "Not Available"

# Patterns end with \z: $ would also match before a final line break.
#
# A plain decimal: optional sign, digits with an optional point, optional
# exponent. Rejects hex floats, 'inf', '1d', thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number that may end in '.0'.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"

_WEEK_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

POINT_PATTERN = r"^POINT ?\(([^ ()]+) ([^ ()]+)\)\z"

FLAG_TRUE = ["yes", "y", "true", "t", "1"]
FLAG_FALSE = ["no", "n", "false", "f", "0"]


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (no trimming)."""
    return c.rlike(DECIMAL_PATTERN)


def is_sentinel_number(c: Column, value: float = NUMERIC_SENTINEL) -> Column:
    """True when the trimmed text is a plain decimal equal to ``value``.

    A cheap substring test guards the regex and cast, which then run only
    for the few values that can match (a negative number has a minus sign).
    """
    t = F.trim(c)
    exact = is_decimal_text(t) & (t.try_cast("double") == F.lit(value))
    if value < 0:
        exact = F.when(c.contains("-"), exact)
    return F.coalesce(exact, F.lit(False))


def is_missing_token(c: Column, extra: list[str] | None = None) -> Column:
    """True when the text is exactly one of the missing-value tokens."""
    tokens = MISSING_TOKENS + list(extra or [])
    return F.coalesce(c.isin(tokens), F.lit(False))


def is_missing_text(c: Column) -> Column:
    """True for NULL and the missing-value tokens."""
    return c.isNull() | is_missing_token(c)


def is_missing_capacity(c: Column) -> Column:
    """Capacity-feed rule: NULL, an NA token, or the numeric sentinel."""
    return is_missing_text(c) | is_sentinel_number(c)


def is_missing_quality(c: Column) -> Column:
    """Quality-feed rule: NULL, 'Not Available' or an NA token."""
    return c.isNull() | is_missing_token(c, [TEXT_SENTINEL])


def null_if(c: Column, missing: Column) -> Column:
    return F.when(~missing, c)


def decimal(c: Column) -> Column:
    """Trimmed text as a double when it is a plain decimal, else NULL; infinite when it is too large.

    Only text that is a decimal is cast: on other text a cast is slow, as it fails by an exception.
    """
    t = F.trim(c)
    return F.when(is_decimal_text(t), t.try_cast("double"))


def is_finite(d: Column) -> Column:
    return F.abs(d) < F.lit(float("inf"))


def finite_decimal(c: Column) -> Column:
    """Trimmed text as a double when it is a finite plain decimal, else NULL."""
    return F.when(is_finite(decimal(c)), decimal(c))


def whole_number(c: Column) -> Column:
    """Trimmed text as an int when it is a whole number (optionally '.0')."""
    t = F.trim(c)
    digits = F.regexp_replace(t, r"\.0$", "")
    return F.when(t.rlike(WHOLE_PATTERN), digits.try_cast("int"))


def parse_week(c: Column) -> Column:
    """Parse a week in M/d/yy (20yy), M/d/yyyy, yyyy-M-d or yyyy/M/d.

    The text is brought to ``yyyy-M-d`` and cast, so impossible dates such as
    2/30/22 give NULL. It is cut at its slashes, and one pattern checks the outcome.
    """
    first, last = F.substring_index(c, "/", 1), F.substring_index(c, "/", -1)
    middle = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    three_parts = F.length(first) + F.length(middle) + F.length(last) + 2 == F.length(c)
    year_last = F.concat_ws("-", last, first, middle)
    dashed = (
        F.when(~c.contains("/"), c)
        .when(three_parts & (F.length(first) == 4), F.concat_ws("-", first, middle, last))
        .when(three_parts & (F.length(last) == 4), year_last)
        .when(three_parts & (F.length(last) == 2), F.concat(F.lit("20"), year_last))
    )
    return F.when(dashed.rlike(_WEEK_PATTERN), dashed.try_cast("date"))


def point_part(c: Column, index: int) -> Column:
    """The longitude (1) or latitude (2) text of a 'POINT (lon lat)' value; empty for other text."""
    return F.regexp_extract(c, POINT_PATTERN, index)


def coordinate(part: Column, bound: float) -> tuple[Column, Column]:
    """(value, bad) for one coordinate text: 'NA' is NULL; otherwise it must
    be a plain decimal strictly inside (-bound, bound)."""
    d = F.when(is_decimal_text(part), part.try_cast("double"))
    inside = F.coalesce(F.abs(d) < F.lit(bound), F.lit(False))
    is_na = part == F.lit("NA")
    bad = F.coalesce(~is_na & ~inside, F.lit(True))
    return F.when(inside, d), bad


def parse_flag(c: Column) -> Column:
    """Yes/no text as a boolean; NULL for anything else."""
    t = F.lower(F.trim(c))
    return F.when(t.isin(FLAG_TRUE), F.lit(True)).when(t.isin(FLAG_FALSE), F.lit(False))


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """Sorted reason codes whose condition holds; each code is given once."""
    flagged = [F.when(cond, F.lit(code)) for cond, code in sorted(pairs, key=lambda pair: pair[1])]
    return F.array_compact(F.array(*flagged))


def file_date(file_name: Column) -> Column:
    """The YYYY-MM-DD date embedded in a drop file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
