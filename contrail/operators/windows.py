"""Ordered, per-group analytics (previous row within a group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import clock_minutes, time_key


def previous_in_order(rows: DataFrame, group: str, order: list[str], carry: list[str],
                      bucket_chars: int = 10, sort_key: str | None = None) -> DataFrame:
    """For each row, the ``carry`` columns of the previous row of the same
    ``group`` in ``order``, prefixed ``prev_`` (null for the first row).

    A plain ``lag`` over ``partitionBy(group)`` would put a whole hub airport in
    one task.  Instead the order is cut into buckets by a prefix of the leading
    text sort key (``bucket_chars`` characters of ``yyyyMMddHHmm`` is one hour):
    the lag runs inside (group, bucket), and the first row of each bucket takes
    the last row of the nearest earlier bucket, found from one summary row per
    bucket.  Prefixes keep the text order, so the result equals the plain lag."""
    sort_key = sort_key or order[0]
    bucketed = rows.withColumn("_bucket", F.substring(F.col(sort_key), 1, bucket_chars))
    inner = Window.partitionBy(group, "_bucket").orderBy(*order)
    lagged = bucketed
    for c in carry:
        lagged = lagged.withColumn(f"prev_{c}", F.lag(c).over(inner))
    lagged = lagged.withColumn("_first", F.row_number().over(inner) == 1)

    # Last row of every bucket, then the previous bucket's last row per bucket.
    last = (
        bucketed.groupBy(group, "_bucket")
        .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    )
    by_bucket = Window.partitionBy(group).orderBy("_bucket")
    handoff = last.select(group, "_bucket", F.lag("_last").over(by_bucket).alias("_handoff"))

    firsts = lagged.where(F.col("_first")).drop(*[f"prev_{c}" for c in carry]).join(
        handoff, [group, "_bucket"], "left")
    firsts = firsts.select(*rows.columns, *[F.col(f"_handoff.{c}").alias(f"prev_{c}") for c in carry])
    rest = lagged.where(~F.col("_first")).select(*rows.columns, *[f"prev_{c}" for c in carry])
    return rest.unionByName(firsts)


def consecutive_arrival_delays(flights: DataFrame, bucket_chars: int = 10) -> DataFrame:
    """Each late arrival (arr_delay > 0, known arrival time and destination) with
    the previous late arrival at the same destination.

    Arrival order is the ``yyyyMMddHHmm`` key of the flight's own date and arrival
    time (an overnight arrival sorts on its departure date), then source file and
    byte offset.  Previous rows never cross airports."""
    late = flights.where((F.col("arr_delay") > 0) & F.col("arr_time").isNotNull()
                         & F.col("dest").isNotNull()).select(
        "dest", "source_file", "byte_offset",
        time_key(F.col("year"), F.col("month"), F.col("day_of_month"), F.col("arr_time"))
        .alias("arrival_key"),
        "arr_delay")
    return previous_in_order(
        late, "dest", ["arrival_key", "source_file", "byte_offset"],
        ["source_file", "byte_offset", "arrival_key", "arr_delay"], bucket_chars)


def tail_turnarounds(flights: DataFrame) -> DataFrame:
    """For each aircraft and day, each flight after the first with the ground time
    since the previous flight's arrival and whether it left from the airport the
    previous flight landed at.

    Flights are in order of scheduled departure.  Cancelled flights and those
    without a tail number take no part; a missing time or airport gives null.
    Groups are one aircraft-day, a handful of rows."""
    flown = flights.where(F.col("tail_number").isNotNull() & ~F.col("cancelled"))
    w = (Window.partitionBy("tail_number", "year", "month", "day_of_month")
         .orderBy("crs_dep_time", "source_file", "byte_offset"))
    prev = flown.select(
        "tail_number", "source_file", "byte_offset", "origin", "dep_time",
        F.lag(F.struct("source_file", "byte_offset", "dest", "arr_time")).over(w).alias("prev"))
    return prev.where(F.col("prev").isNotNull()).select(
        "tail_number", "source_file", "byte_offset", F.col("prev.source_file").alias("prev_source_file"),
        F.col("prev.byte_offset").alias("prev_byte_offset"),
        (clock_minutes(F.col("dep_time")) - clock_minutes(F.col("prev.arr_time"))).cast("int").alias("ground_minutes"),
        (F.col("origin") == F.col("prev.dest")).alias("same_airport"),
    )


def late_aircraft_chains(flights: DataFrame) -> DataFrame:
    """Per aircraft and day, runs of consecutive flights in which every flight
    after the first carries late-aircraft delay (``late_aircraft_delay > 0``)
    from the one before.  One row per run of two or more flights: the run's
    first flight, its length and the carried minutes (late-aircraft delay of
    the flights after the first).

    A running count of run starts numbers the runs inside each aircraft-day
    window (a handful of rows); one aggregate then summarises them."""
    day = ["tail_number", "year", "month", "day_of_month"]
    flown = flights.where(F.col("tail_number").isNotNull() & ~F.col("cancelled") & F.col("dep_time").isNotNull())
    order = Window.partitionBy(*day).orderBy("dep_time", "source_file", "byte_offset")
    carried = F.coalesce(F.col("late_aircraft_delay"), F.lit(0)) > 0
    runs = flown.select(
        *day, "source_file", "byte_offset", "dep_time", "late_aircraft_delay",
        F.row_number().over(order).alias("_pos"),
        F.sum(F.when(carried, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    return (
        runs.groupBy(*day, "_run")
        .agg(F.min_by(F.struct("source_file", "byte_offset"), "_pos").alias("first"),
             F.count(F.lit(1)).alias("flights"),
             F.sum(F.coalesce(F.col("late_aircraft_delay"), F.lit(0)).cast("long")).alias("_all"),
             F.min_by(F.coalesce(F.col("late_aircraft_delay"), F.lit(0)).cast("long"), "_pos").alias("_head"))
        .where(F.col("flights") >= 2)
        .select(*day, F.col("first.source_file").alias("first_source_file"),
                F.col("first.byte_offset").alias("first_byte_offset"), "flights",
                (F.col("_all") - F.col("_head")).alias("carried_minutes"))
    )


def airport_delay_anomalies(flights: DataFrame, days: int = 28, min_days: int = 14, spreads: float = 3.0) -> DataFrame:
    """Each airport's daily mean departure delay beside that of the ``days`` calendar days before.

    A day is ``unusual`` if it lies more than ``spreads`` standard deviations above the earlier days' mean; with fewer
    than ``min_days`` earlier days it has no baseline.  Flights are reduced to one row per airport and day before the
    window, which then holds one airport's days."""
    date = F.format_string("%04d-%02d-%02d", "year", "month", "day_of_month").try_cast("date")
    daily = (flights.where("origin is not null and dep_delay is not null")
             .groupBy("origin", date.alias("flight_date"))
             .agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("avg_dep_delay"))
             .where("flight_date is not null"))
    before = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    value = F.col("avg_dep_delay")
    enough = F.col("baseline_days") >= min_days
    return (daily.withColumns({"baseline_days": F.count(value).over(before), "mean": F.avg(value).over(before),
                               "spread": F.stddev_samp(value).over(before)})
            .select("origin", "flight_date", "flights", "avg_dep_delay", "baseline_days",
                    F.when(enough, F.col("mean")).alias("baseline_avg"),
                    F.coalesce(enough & (value > F.col("mean") + spreads * F.col("spread")), F.lit(False)).alias("unusual")))
