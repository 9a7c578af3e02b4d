"""Inputs shared by the jobs, and the DuckDB statement of the flight table that
the jobs' reference SQL builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.flight_lines import FLIGHT_SCHEMA, parse_flights
from contrail.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed on-time lines table."""
    return read_table(spark, data_dir, "flight_lines")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, de-duplicated flights parsed from the landed lines."""
    return parse_flights(raw_lines(spark, data_dir))


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def _sql_column(i: int, field: T.StructField) -> str:
    raw = f"f[{i + 1}]"
    if isinstance(field.dataType, T.IntegerType):
        return f"{_sql_int(raw)} AS {field.name}"
    if isinstance(field.dataType, T.BooleanType):
        return f"coalesce({_sql_int(raw)} = 1, false) AS {field.name}"
    return f"CASE WHEN trim({raw}) NOT IN ('', 'NA') THEN trim({raw}) END AS {field.name}"


_DATES_PARSE = " AND ".join(f"({_sql_int(f'f[{i}]')}) IS NOT NULL" for i in range(1, 5))

# DuckDB: every landed line with its text, split fields and validation status.
CLASSIFIED_LINES_SQL = f"""
classified AS (
  SELECT source_file, byte_offset, ingested_at, line, text, f,
    CASE
      WHEN trim(text) = '' THEN 'blank'
      WHEN lower(regexp_replace(f[1], '[ "]', '', 'g')) = 'year' THEN 'header'
      WHEN len(f) < 29 THEN 'short'
      WHEN NOT ({_DATES_PARSE}) THEN 'bad_date'
      ELSE 'valid'
    END AS status
  FROM (SELECT *, string_split(text, ',') AS f
        FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM flight_lines))
)"""

# DuckDB: the typed, de-duplicated flight table (one row per file and offset).
FLIGHTS_SQL = f"""WITH {CLASSIFIED_LINES_SQL.strip()},
valid AS (
  SELECT source_file, byte_offset, min(ingested_at) AS first_ingested_at,
         arg_min(text, ingested_at) AS text
  FROM classified WHERE status = 'valid' GROUP BY source_file, byte_offset
),
flights AS (
  SELECT source_file, byte_offset,
    {", ".join(_sql_column(i, fld) for i, fld in enumerate(FLIGHT_SCHEMA.fields))},
    first_ingested_at
  FROM (SELECT *, string_split(text, ',') AS f FROM valid)
)"""

# DuckDB: delay records (missing delays read 0) over the flight table.
DELAY_RECORDS_SQL = FLIGHTS_SQL + """,
delay_records AS (
  SELECT source_file, byte_offset, year, month, day_of_month, day_of_week,
         coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay,
         origin, dest, carrier
  FROM flights
)"""
