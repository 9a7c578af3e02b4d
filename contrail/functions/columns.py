"""Column expressions shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional sign followed by ASCII digits and nothing else.
# \A and \z anchor the whole value (Java's $ would also accept a final line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Values that stand for "missing" in text fields of the on-time files.
MISSING_TEXT = "NA"


def strict_int(col: Column) -> Column:
    """Parse a text field as an int, or null when it is not sign-and-digits.

    Spark's own cast accepts ``' 7'`` and ``'7.0'``; the feeds treat those as
    unparsable, so the pattern guards the cast.  Values out of the int range are
    null too."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def int_or(col: Column, default: int) -> Column:
    """An integer column with nulls replaced by ``default``."""
    return F.coalesce(col, F.lit(default))


def flag(col: Column) -> Column:
    """A 0/1 text field as a boolean: true only when it parses to 1."""
    return F.coalesce(strict_int(col) == 1, F.lit(False))


def clean_text(col: Column) -> Column:
    """Trim surrounding spaces; ``NA`` and empty become null.  Case is kept."""
    trimmed = F.trim(col)
    return F.when((trimmed != "") & (trimmed != MISSING_TEXT), trimmed)


def zero_pad(col: Column, width: int) -> Column:
    """Left-pad the text of ``col`` with zeros to ``width`` characters.

    ``lpad`` alone would cut longer values, so they are returned unchanged."""
    text = col.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def date_text(year: Column, month: Column, day: Column) -> Column:
    """``MM/dd/yyyy`` with month and day zero-padded to two characters."""
    return F.concat_ws("/", zero_pad(month, 2), zero_pad(day, 2), year.cast("string"))


def time_key(year: Column, month: Column, day: Column, hhmm: Column) -> Column:
    """Sortable ``yyyyMMddHHmm`` text built from the row's own date and a clock
    value; null when any part is null."""
    return F.concat(zero_pad(year, 4), zero_pad(month, 2), zero_pad(day, 2), zero_pad(hhmm, 4))


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of an ``HHmm`` clock value (2400 gives 1440)."""
    return F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))


def na_text(col: Column) -> Column:
    """The text of a value, or ``NA`` when it is null."""
    return F.coalesce(col.cast("string"), F.lit(MISSING_TEXT))


def to_line(cols: list[Column], sep: str = ",") -> Column:
    """Join values into one delimited line, writing nulls as ``NA``.

    ``concat_ws`` skips nulls, which would shift later fields; every value is
    therefore made non-null first."""
    return F.concat_ws(sep, *[na_text(c) for c in cols])


def from_na(col: Column) -> Column:
    """Read back a text field written by :func:`to_line`."""
    return F.when(col != MISSING_TEXT, col)


def trim_blank(col: Column) -> Column:
    """Trim spaces and tabs from both ends (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(col, r"\A[ \t]+|[ \t]+\z", "")


def join_key(col: Column) -> Column:
    """Case- and padding-insensitive code: spaces and tabs trimmed, lower-cased."""
    return F.lower(trim_blank(col))


def folded_code(col: Column) -> Column:
    """A code without outer white space, upper-cased; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(col, r"\A\s+|\s+\z", "")), F.lit(""))


def display_name(col: Column) -> Column:
    """A description trimmed of spaces and tabs and upper-cased."""
    return F.upper(trim_blank(col))


def strip_commas(col: Column) -> Column:
    """Remove every comma, so the value can sit in a comma-separated line."""
    return F.regexp_replace(col, ",", "")


def share(count: Column, total: Column) -> Column:
    """An unrounded ratio in double precision."""
    return count.cast("double") / total.cast("double")
