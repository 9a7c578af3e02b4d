"""Stored summaries that answer later questions without the flights: frequent routes, and aircraft that carriers share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Routes that a frequent-items sketch follows.  Its counts are off by at most 3.5 / TRACKED of all flights.
TRACKED = 1 << 14
#: A route is frequent from one flight in so many.
FREQUENT = 1000
#: Base-2 logarithm of the hashes that a distinct-count sketch keeps; its usual error is one in the root of their number.
SKETCH_SIZE = 16


def route_summaries(flights: DataFrame) -> DataFrame:
    """One row for each ``delivery`` (first receipt of its flights) with their number and a sketch of their routes."""
    route = F.concat_ws(":", F.length("origin").cast("string"), F.concat("origin", "dest"))
    return (flights.where("origin is not null and dest is not null").withColumn("route", route)
            .groupBy(F.col("first_ingested_at").alias("delivery"))
            .agg(F.count(F.lit(1)).alias("flights"), F.expr(f"approx_top_k_accumulate(route, {TRACKED})").alias("routes")))


def frequent_routes(summaries: DataFrame) -> DataFrame:
    """``origin``, ``dest`` and the approximate number of ``flights`` of the busiest routes of all summaries together.

    Every route with at least 1 / ``FREQUENT`` of the flights is there, and none with less than that by more than the
    sketch's error."""
    # Grouping by a constant keeps tasks without a summary from adding an empty one, which Spark can't merge.
    total = summaries.groupBy(F.lit(1)).agg(F.sum("flights").alias("total"), F.expr(f"approx_top_k_combine(routes, {TRACKED})").alias("routes"))
    found = (total.where("total > 0")
             .select("total", F.explode(F.expr(f"approx_top_k_estimate(routes, {2 * FREQUENT})")).alias("found"))
             .where(F.col("found.count") * FREQUENT >= F.col("total")))
    letters = F.substring_index("found.item", ":", 1)
    route = F.expr("substring(found.item, length(substring_index(found.item, ':', 1)) + 2)")
    return found.select(route.alias("route"), letters.cast("int").alias("n"), F.col("found.count").alias("flights")).select(
        F.expr("substring(route, 1, n)").alias("origin"), F.expr("substring(route, n + 1)").alias("dest"), "flights")


def aircraft_summaries(flights: DataFrame) -> DataFrame:
    """One row for each ``year``, ``month`` and ``carrier`` with a sketch of its distinct aircraft."""
    return (flights.where("carrier is not null and tail_number is not null").groupBy("year", "month", "carrier")
            .agg(F.expr(f"theta_sketch_agg(tail_number, {SKETCH_SIZE})").alias("aircraft")))


def shared_aircraft(summaries: DataFrame) -> DataFrame:
    """For each month and two carriers, about how many aircraft each has and how many both have.

    Several rows of one carrier and month, from summaries made at different times, count together."""
    merged = summaries.groupBy("year", "month", "carrier").agg(
        F.expr(f"theta_union_agg(aircraft, {SKETCH_SIZE})").alias("aircraft"))
    side = lambda s: merged.select("year", "month", F.col("carrier").alias(f"carrier_{s}"), F.col("aircraft").alias(f"sketch_{s}"))
    size = lambda sketch: F.expr(f"theta_sketch_estimate({sketch})")
    return (side("a").join(side("b"), ["year", "month"]).where("carrier_a < carrier_b")
            .select("year", "month", "carrier_a", "carrier_b", size("sketch_a").alias("aircraft_a"),
                    size("sketch_b").alias("aircraft_b"), size("theta_intersection(sketch_a, sketch_b)").alias("shared")))
