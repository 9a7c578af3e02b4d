"""Line and token counting over text columns.

Splitting and exploding are narrow; each count is one aggregate whose partial
step merges repeated lines or tokens (boilerplate, hot words) before the
shuffle, so a very frequent key costs one row per map task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed only.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# A line of Unicode letters and decimal digits only, holding at least one digit.
ALPHANUMERIC = r"\A[\p{L}\p{Nd}]+\z"
HAS_DIGIT = r"\p{Nd}"


def text_lines(text: Column) -> Column:
    """The lines of a text: pieces between line feeds, where a final line feed
    adds no empty line.  A null text has no lines."""
    return F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1)


def text_tokens(text: Column) -> Column:
    """Whitespace-separated tokens of a text, empty tokens dropped."""
    return F.filter(F.split(text, TOKEN_SEPARATORS, -1), lambda t: t != "")


def lines_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per line occurrence."""
    return docs.where(F.col(text).isNotNull()).select(F.explode(text_lines(F.col(text))).alias("line"))


def line_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each distinct whole line with its number of occurrences."""
    return lines_of(docs, text).groupBy("line").agg(F.count(F.lit(1)).alias("count"))


def alphanumeric_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Line counts of lines made only of letters and digits with at least one
    digit.  The filter runs before the aggregate."""
    lines = lines_of(docs, text).where(F.col("line").rlike(ALPHANUMERIC) & F.col("line").rlike(HAS_DIGIT))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("count"))


def tokens_of(docs: DataFrame, text: str = "text") -> DataFrame:
    return docs.select(F.explode(text_tokens(F.col(text))).alias("token"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each distinct token (case and punctuation kept) with its count."""
    return tokens_of(docs, text).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def first_letter_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Token occurrences summed by the lower-cased first character of the token.

    Grouping the tokens directly by letter gives the same sums as grouping the
    word counts, with one aggregate instead of two."""
    letter = F.lower(F.substring(F.col("token"), 1, 1))
    return tokens_of(docs, text).groupBy(letter.alias("letter")).agg(F.count(F.lit(1)).alias("count"))


def flat_map_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per token occurrence with its 0-based position in the document."""
    return docs.select(key, F.posexplode(text_tokens(F.col(text))).alias("position", "token"))


def line_offsets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each line of each document with the UTF-8 byte offset where it starts.

    The offset is a running sum of the byte lengths (plus one line feed) of the
    earlier lines of the same row; rows with the same key are counted apart."""
    rows = docs.where(F.col(text).isNotNull()).select(key, F.monotonically_increasing_id().alias("row_no"), text)
    lines = rows.select(key, "row_no", F.posexplode(text_lines(F.col(text))).alias("line_no", "line"))
    w = Window.partitionBy("row_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    size = (F.octet_length("line") + 1).cast("long")
    return lines.select(key, F.coalesce(F.sum(size).over(w), F.lit(0)).alias("offset"), "line")
