"""Grouped summaries of the flight table.

Every summary is one ``groupBy`` with built-in aggregates, so Spark runs a
partial aggregate before the shuffle and a final one after it: the shuffle
carries one row per group and map task, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import int_or, share, zero_pad

PUNCTUALITY_SHARES = ["on_time_arrivals", "delayed_arrivals", "on_time_departures",
                      "delayed_departures", "cancelled", "diverted"]

# Names of the four punctuality categories, by (departure late, arrival late).
CATEGORY_NAMES = {
    (False, False): "OnTimeDepOnTimeArr",
    (True, False): "DelayedDepOnTimeArr",
    (False, True): "OnTimeDepDelayedArr",
    (True, True): "DelayedDepDelayedArr",
}


def punctuality_counts(flights: DataFrame, *keys) -> DataFrame:
    """Counts behind the punctuality shares, per ``keys`` (columns).

    Delayed means delay > 0, a missing delay reads 0 (so cancelled and diverted
    flights count as on time).  Counts, unlike shares, add across batches, so
    incremental jobs store these and derive the shares when read."""
    arr = int_or(F.col("arr_delay"), 0)
    dep = int_or(F.col("dep_delay"), 0)
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(arr <= 0).alias("on_time_arrivals"),
        F.count_if(arr > 0).alias("delayed_arrivals"),
        F.count_if(dep <= 0).alias("on_time_departures"),
        F.count_if(dep > 0).alias("delayed_departures"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.count_if(F.col("diverted")).alias("diverted"),
    )


def shares_from_counts(counts: DataFrame, key: str) -> DataFrame:
    """Turn punctuality counts into unrounded shares of ``total``."""
    return counts.select(
        key, F.col("total").cast("long").alias("total"),
        *[share(F.col(c), F.col("total")).alias(c) for c in PUNCTUALITY_SHARES])


def monthly_punctuality(flights: DataFrame) -> DataFrame:
    """Per calendar month (two-digit text, years pooled): flights and the shares
    of on-time and delayed arrivals and departures, cancellations, diversions."""
    counts = punctuality_counts(flights, zero_pad(F.col("month"), 2).alias("month"))
    return shares_from_counts(counts, "month")


def weekday_punctuality(flights: DataFrame) -> DataFrame:
    """The monthly punctuality summary keyed by weekday (1 = Monday) instead."""
    counts = punctuality_counts(flights.where(F.col("day_of_week").isNotNull()),
                                F.col("day_of_week"))
    return shares_from_counts(counts, "day_of_week")


def count_by_month(flights: DataFrame) -> DataFrame:
    """Flights per month number, years pooled."""
    return flights.groupBy("month").agg(F.count(F.lit(1)).alias("flights"))


def punctuality_category(dep_delay, arr_delay):
    """The category name of a flight from its (null-read-as-0) delays."""
    dep_late = int_or(dep_delay, 0) > 0
    arr_late = int_or(arr_delay, 0) > 0
    expr = None
    for (dep, arr), name in CATEGORY_NAMES.items():
        cond = (dep_late if dep else ~dep_late) & (arr_late if arr else ~arr_late)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def counter_names(flights: DataFrame) -> DataFrame:
    """One row per (flight, counter it increments): its category, and for flights
    delayed on either side ``MONTH_n`` and ``DAY_OF_WEEK_n``."""
    delayed = (int_or(F.col("dep_delay"), 0) > 0) | (int_or(F.col("arr_delay"), 0) > 0)
    names = F.array(
        punctuality_category(F.col("dep_delay"), F.col("arr_delay")),
        F.when(delayed, F.concat(F.lit("MONTH_"), F.col("month").cast("string"))),
        F.when(delayed, F.concat(F.lit("DAY_OF_WEEK_"), F.col("day_of_week").cast("string"))),
    )
    return flights.select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias("counter"))


def delay_counters(flights: DataFrame) -> DataFrame:
    """Global counters with a nonzero value: the four punctuality categories and
    delayed flights per month and per weekday."""
    return counter_names(flights).groupBy("counter").agg(F.count(F.lit(1)).alias("value"))


def counter_metrics() -> list:
    """The same counters as aggregate expressions, for ``DataFrame.observe`` so
    that a write can deliver them from its own pass over the data."""
    dep = int_or(F.col("dep_delay"), 0)
    arr = int_or(F.col("arr_delay"), 0)
    delayed = (dep > 0) | (arr > 0)
    metrics = []
    for (d, a), name in CATEGORY_NAMES.items():
        cond = ((dep > 0) if d else (dep <= 0)) & ((arr > 0) if a else (arr <= 0))
        metrics.append(F.count_if(cond).alias(name))
    for m in range(1, 13):
        metrics.append(F.count_if(delayed & (F.col("month") == m)).alias(f"MONTH_{m}"))
    for d in range(1, 8):
        metrics.append(F.count_if(delayed & (F.col("day_of_week") == d)).alias(f"DAY_OF_WEEK_{d}"))
    return metrics


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour: flights, share departing late (missing delay
    reads 0) and mean of the known departure delays."""
    return (
        flights.where(F.col("crs_dep_time").isNotNull())
        .groupBy(F.floor(F.col("crs_dep_time") / 100).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("flights"),
             F.avg((int_or(F.col("dep_delay"), 0) > 0).cast("double")).alias("late_share"),
             F.avg("dep_delay").alias("avg_dep_delay"))
    )


def cancellations_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier and cancellation code: cancelled flights and their share of all
    the carrier's flights.  A null carrier is a group of its own.

    One aggregate gives counts per (carrier, cancelled, code); the carrier totals
    are then a window over that small result, not a second pass over flights."""
    per_code = flights.groupBy(
        "carrier", "cancelled",
        F.when(F.col("cancelled"), F.col("cancellation_code")).alias("cancellation_code"),
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("carrier"))
    return (
        per_code.withColumn("carrier_flights", total)
        .where(F.col("cancelled"))
        .select("carrier", "cancellation_code", F.col("n").alias("cancelled"),
                share(F.col("n"), F.col("carrier_flights")).alias("share"))
    )


CAUSE_COLUMNS = [("carrier_delay", "carrier_minutes"), ("weather_delay", "weather_minutes"),
                 ("nas_delay", "nas_minutes"), ("security_delay", "security_minutes"),
                 ("late_aircraft_delay", "late_aircraft_minutes")]


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per carrier and year, total minutes attributed to each delay cause (0 when
    none is known) and the number of flights that carry cause values."""
    return flights.groupBy("carrier", "year").agg(
        *[F.coalesce(F.sum(F.col(src).cast("long")), F.lit(0)).alias(dst)
          for src, dst in CAUSE_COLUMNS],
        F.count("carrier_delay").alias("with_causes"),
    )


def routes_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: distinct routes, distinct origins and flights."""
    return (
        flights.where(F.col("carrier").isNotNull() & F.col("origin").isNotNull()
                      & F.col("dest").isNotNull())
        .groupBy("carrier")
        .agg(F.count_distinct("origin", "dest").alias("routes"),
             F.count_distinct("origin").alias("origins"),
             F.count(F.lit(1)).alias("flights"))
    )


DELIVERY_PATTERN = r"ontime/([0-9]{4})/([0-9]{2})/"


def late_rows_report(flights: DataFrame) -> DataFrame:
    """Per delivery month (from the ``YYYY/MM`` folder of ``source_file``), flights
    by how many months after their flight month they were delivered."""
    dy = F.regexp_extract("source_file", DELIVERY_PATTERN, 1)
    dm = F.regexp_extract("source_file", DELIVERY_PATTERN, 2)
    with_delivery = flights.select(
        F.when(dy != "", dy.cast("int")).alias("delivery_year"),
        F.when(dm != "", dm.cast("int")).alias("delivery_month"), "year", "month")
    lag = (F.col("delivery_year") * 12 + F.col("delivery_month")) - (F.col("year") * 12 + F.col("month"))
    return (
        with_delivery.groupBy("delivery_year", "delivery_month", lag.alias("lag_months"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def taxi_out_stats(flights: DataFrame) -> DataFrame:
    """Per origin airport: taxi-out minimum, maximum, mean and median (the smallest
    value that at least half of the values do not exceed).

    The median aggregate keeps a value-to-count map per group, so its memory is
    bounded by the distinct taxi times, not by the number of flights."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("taxi_out").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.min("taxi_out").alias("min_taxi_out"),
             F.max("taxi_out").alias("max_taxi_out"),
             F.avg("taxi_out").alias("avg_taxi_out"),
             F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY taxi_out)").cast("int")
             .alias("median_taxi_out"))
    )


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Per airport and date: departures and (not diverted) arrivals flown.

    Each flight becomes a departure event at its origin and an arrival event at
    its destination, so one aggregate covers both sides."""
    flown = flights.where(~F.col("cancelled"))
    events = flown.select(
        "year", "month", "day_of_month",
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"),
                     F.when(F.col("diverted"), 0).otherwise(1).alias("arr")),
        )).alias("e"))
    return (
        events.where(F.col("e.airport").isNotNull())
        .groupBy(F.col("e.airport").alias("airport"), "year", "month", "day_of_month")
        .agg(F.sum("e.dep").cast("long").alias("departures"),
             F.sum("e.arr").cast("long").alias("arrivals"))
    )


def carrier_monthly_scorecard(named_flights: DataFrame) -> DataFrame:
    """Per carrier name, year and month: flights, late-arrival share (missing
    delay reads 0), cancellations and mean of the known arrival delays."""
    return named_flights.groupBy("carrier_name", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((int_or(F.col("arr_delay"), 0) > 0).cast("double")).alias("late_share"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def route_delay_ranking(flights: DataFrame, min_flights: int = 50, n: int = 20) -> DataFrame:
    """The ``n`` routes with the largest mean arrival delay among routes with at
    least ``min_flights`` flights; rank 1 is the worst, ties by origin, dest.

    The limit is the report itself; Spark plans it as a per-partition top-n
    followed by a merge of ``n`` rows per partition."""
    routes = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                      & F.col("arr_delay").isNotNull())
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("avg_arr_delay"))
        .where(F.col("flights") >= min_flights)
    )
    order = [F.col("avg_arr_delay").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = routes.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "dest", "flights", "avg_arr_delay")


def top_tails_by_delay(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` aircraft (tail numbers) with the largest total arrival delay,
    a missing delay counting 0, ties by tail number; rank 1 is the largest."""
    totals = (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy("tail_number")
        .agg(F.sum(F.coalesce(F.col("arr_delay"), F.lit(0)).cast("long")).alias("total"))
    )
    order = [F.col("total").desc(), F.col("tail_number").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tail_number", "total")


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year and month: flights and an estimate of distinct tail numbers.

    HyperLogLog++ sketches merge in the partial aggregate, so memory per group
    is fixed; ``rsd`` 0.01 keeps the error well inside 5 percent."""
    return (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.approx_count_distinct("tail_number", rsd).alias("tails"))
    )


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: arrival-delay count and approximate 50th, 90th and 99th
    percentiles; the rank error is at most n / ``accuracy``."""
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("carrier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def airport_hourly_congestion(flights: DataFrame) -> DataFrame:
    """Per airport and scheduled hour: departures scheduled from it and arrivals
    scheduled into it, the share of each that ran late (a missing delay reads
    0; null where there are none), and mean taxi-out and taxi-in minutes.

    Every flight becomes a departure event at its origin and an arrival event at
    its destination, so one aggregate (merged map-side) covers both."""
    dep = F.struct(F.col("origin").alias("airport"), F.floor(F.col("crs_dep_time") / 100).cast("int").alias("hour"),
                   F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                   (int_or(F.col("dep_delay"), 0) > 0).cast("int").alias("late"),
                   F.col("taxi_out").alias("taxi_out"), F.lit(None).cast("int").alias("taxi_in"))
    arr = F.struct(F.col("dest").alias("airport"), F.floor(F.col("crs_arr_time") / 100).cast("int").alias("hour"),
                   F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                   (int_or(F.col("arr_delay"), 0) > 0).cast("int").alias("late"),
                   F.lit(None).cast("int").alias("taxi_out"), F.col("taxi_in").alias("taxi_in"))
    events = flights.select(F.explode(F.array(dep, arr)).alias("e")).select("e.*") \
        .where(F.col("airport").isNotNull() & F.col("hour").isNotNull())
    return events.groupBy("airport", "hour").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.when(F.sum("dep") > 0, share(F.sum(F.col("late") * F.col("dep")), F.sum("dep"))).alias("dep_late_share"),
        F.when(F.sum("arr") > 0, share(F.sum(F.col("late") * F.col("arr")), F.sum("arr"))).alias("arr_late_share"),
        F.avg("taxi_out").alias("avg_taxi_out"),
        F.avg("taxi_in").alias("avg_taxi_in"))


def carrier_on_time_trend(flights: DataFrame) -> DataFrame:
    """Per carrier, year and month: flights, on-time arrival share (a missing
    delay reads 0) and its change from the same month one year earlier (null
    when that month has no flights).  The year-earlier value comes from a join
    of the monthly summary with itself, a table of carriers x months."""
    monthly = (flights.where(F.col("carrier").isNotNull())
               .groupBy("carrier", "year", "month")
               .agg(F.count(F.lit(1)).alias("flights"),
                    F.avg((int_or(F.col("arr_delay"), 0) <= 0).cast("double")).alias("on_time_share")))
    before = monthly.select("carrier", (F.col("year") + 1).alias("year"), "month",
                            F.col("on_time_share").alias("prior_share"))
    return monthly.join(before, ["carrier", "year", "month"], "left").select(
        "carrier", "year", "month", "flights", "on_time_share", "prior_share",
        (F.col("on_time_share") - F.col("prior_share")).alias("change"))


def delay_cube(flights: DataFrame) -> DataFrame:
    """Flights and delays by carrier, origin and month (years pooled), with every subtotal, from one pass.

    ``all_carriers``, ``all_origins`` and ``all_months`` tell a subtotal from the group of flights without the code."""
    arr = int_or(F.col("arr_delay"), 0)
    return flights.cube("carrier", "origin", "month").agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}s") for c in ("carrier", "origin", "month")],
        F.count(F.lit(1)).alias("flights"), F.count_if(int_or(F.col("dep_delay"), 0) > 0).alias("late_departures"),
        F.count_if(arr > 0).alias("late_arrivals"), F.sum(arr.cast("long")).alias("arr_delay_minutes"))
