"""Row-wise projections and filters of the flight table (narrow, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import date_text, int_or, zero_pad

FLIGHT_ID = ["source_file", "byte_offset"]

DELAY_RECORD_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "dep_delay",
                        "arr_delay", "origin", "dest", "carrier"]


def select_flights(flights: DataFrame) -> DataFrame:
    """Ten display columns per flight: ``MM/dd/yyyy`` date, 4-character padded
    departure and arrival times, airports, distance, elapsed times and delays."""
    return flights.select(
        *FLIGHT_ID,
        date_text(F.col("year"), F.col("month"), F.col("day_of_month")).alias("flight_date"),
        zero_pad(F.col("dep_time"), 4).alias("dep_time"),
        zero_pad(F.col("arr_time"), 4).alias("arr_time"),
        "origin", "dest", "distance", "actual_elapsed", "crs_elapsed", "dep_delay", "arr_delay",
    )


def delayed_flights(flights: DataFrame, minutes: int = 1) -> DataFrame:
    """Display rows of flights late by at least ``minutes`` on either side.

    ``delay_type`` is B (both late), O (departure only) or D (arrival only); a
    missing delay counts as 0 and a delay equal to the threshold is late."""
    dep_late = int_or(F.col("dep_delay"), 0) >= minutes
    arr_late = int_or(F.col("arr_delay"), 0) >= minutes
    return (
        select_flights(flights.where(dep_late | arr_late))
        .withColumn("delay_type",
                    F.when(dep_late & arr_late, "B").when(dep_late, "O").otherwise("D"))
    )


def delay_records(flights: DataFrame) -> DataFrame:
    """The nine-field delay record (missing delays read as 0) with the flight id."""
    return flights.select(
        *FLIGHT_ID, "year", "month", "day_of_month", "day_of_week",
        int_or(F.col("dep_delay"), 0).alias("dep_delay"),
        int_or(F.col("arr_delay"), 0).alias("arr_delay"),
        "origin", "dest", "carrier",
    )
