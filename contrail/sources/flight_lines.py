"""Raw on-time lines: validation, parsing and de-duplication.

A landed line is 29 comma-separated, unquoted fields.  Lines are classified
before anything else so that header, blank, short and badly dated lines can be
counted or quarantined, and the rest parsed with the explicit schema below.

De-duplication is keyed by ``(source_file, byte_offset)``: a file delivered again
carries the same lines at the same offsets.  The key is high-cardinality, so the
shuffle it needs spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import clean_text, flag, strict_int

# The 29 positional fields of an on-time line, in file order, with their types.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("crs_dep_time", T.IntegerType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("crs_arr_time", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_number", T.IntegerType()),
    T.StructField("tail_number", T.StringType()),
    T.StructField("actual_elapsed", T.IntegerType()),
    T.StructField("crs_elapsed", T.IntegerType()),
    T.StructField("air_time", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("taxi_in", T.IntegerType()),
    T.StructField("taxi_out", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("diverted", T.BooleanType()),
    T.StructField("carrier_delay", T.IntegerType()),
    T.StructField("weather_delay", T.IntegerType()),
    T.StructField("nas_delay", T.IntegerType()),
    T.StructField("security_delay", T.IntegerType()),
    T.StructField("late_aircraft_delay", T.IntegerType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
#: What tells landed lines apart.
KEY = ["source_file", "byte_offset"]
FIELD_COUNT = len(FLIGHT_SCHEMA.fields)
DATE_FIELDS = ["year", "month", "day_of_month", "day_of_week"]

# Validation outcomes, in the order they are tested.
BLANK, HEADER, SHORT, BAD_DATE, VALID = "blank", "header", "short", "bad_date", "valid"

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def line_fields(text: Column) -> Column:
    """Split on every comma, keeping empty fields (no quoting)."""
    return F.split(text, ",", -1)


def _field(fields: Column, name: str) -> Column:
    return F.get(fields, FLIGHT_COLUMNS.index(name))


def line_status(text: Column, fields: Column) -> Column:
    """One of blank, header, short, bad_date or valid for a line's text."""
    first = F.lower(F.regexp_replace(F.get(fields, 0), r'[ "]', ""))
    dates_parse = None
    for name in DATE_FIELDS:
        ok = strict_int(_field(fields, name)).isNotNull()
        dates_parse = ok if dates_parse is None else dates_parse & ok
    return (
        F.when(F.trim(text) == "", F.lit(BLANK))
        .when(first == "year", F.lit(HEADER))
        .when(F.size(fields) < FIELD_COUNT, F.lit(SHORT))
        .when(~dates_parse, F.lit(BAD_DATE))
        .otherwise(F.lit(VALID))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (carriage return removed), ``fields`` and ``status``.

    ``text`` and ``fields`` are computed once in a projection and ``status`` by
    a one-row generator over them.  Without the generator Catalyst would copy
    the whole status expression, with a fresh split of the line for every field
    it reads, into each filter on ``status``."""
    with_text = lines.withColumn("text", line_text(F.col("line")))
    with_fields = with_text.withColumn("fields", line_fields(F.col("text")))
    status = F.struct(line_status(F.col("text"), F.col("fields")).alias("status"))
    return with_fields.select("*", F.inline(F.array(status)))


def parsed_columns(fields: Column) -> list[Column]:
    """The 29 typed flight columns from a split line, per :data:`FLIGHT_SCHEMA`."""
    out = []
    for i, field in enumerate(FLIGHT_SCHEMA.fields):
        raw = F.get(fields, i)
        if isinstance(field.dataType, T.IntegerType):
            value = strict_int(raw)
        elif isinstance(field.dataType, T.BooleanType):
            value = flag(raw)
        else:
            value = clean_text(raw)
        out.append(value.alias(field.name))
    return out


def first_delivery(rows: DataFrame) -> DataFrame:
    """One row for each landed line: that of its earliest ``ingested_at``."""
    delivery = F.row_number().over(Window.partitionBy(*KEY).orderBy("ingested_at"))
    return rows.withColumn("delivery", delivery).where(F.col("delivery") == 1).drop("delivery")


def parse_flights(lines: DataFrame) -> DataFrame:
    """The typed, de-duplicated flight table from raw landed lines.

    Columns: source_file, byte_offset, the 29 schema fields, first_ingested_at.
    A line delivered more than once counts as its earliest delivery has it.  Lines
    are parsed where they are read, so only the fields that a query uses are moved
    to find the repeats."""
    valid = classify_lines(lines).where(F.col("status") == VALID)
    return first_delivery(valid.select(*KEY, *parsed_columns(F.col("fields")), "ingested_at")).withColumnRenamed(
        "ingested_at", "first_ingested_at")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line but blanks and headers with its ``status``, its typed columns, and ``line`` if it is not valid.

    For jobs that store valid and invalid lines alike, so that each line is parsed once."""
    used = classify_lines(lines).where(F.col("status").isin(VALID, SHORT, BAD_DATE))
    return used.select(*KEY, *parsed_columns(F.col("fields")), "ingested_at", "status",
                       F.when(F.col("status") != VALID, F.col("line")).alias("line"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, nor headers, nor valid, once per key, with
    the reason (short or bad_date) and the original line."""
    bad = classify_lines(lines).where(F.col("status").isin(SHORT, BAD_DATE))
    return (
        bad.groupBy("source_file", "byte_offset")
        .agg(F.min_by(F.struct("line", "status"), "ingested_at").alias("first"))
        .select("source_file", "byte_offset",
                F.col("first.line").alias("line"), F.col("first.status").alias("reason"))
    )


def parse_line_column(text: Column) -> tuple[Column, list[Column]]:
    """Status and typed columns for a bare line column (no keys or delivery
    times), for lines found in other containers such as zip archives."""
    fields = line_fields(line_text(text))
    return line_status(line_text(text), fields), parsed_columns(fields)
