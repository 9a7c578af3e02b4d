"""Tables about single aircraft that follow the streamed flight table: last positions, and rotations between long breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import fleet
from contrail.streaming.ingest import (FLIGHT_TABLE_SCHEMA, KEY, SUPERSEDED_SCHEMA, read_stored, _write_batch,
                                       read_flight_table)

DATE = ["year", "month", "day_of_month", "crs_dep_time"]
POSITION_SCHEMA = ("tail_number string, airport string, year int, month int, day_of_month int, crs_dep_time int, "
                   "carrier string, flight_number int, source_file string, byte_offset bigint, batch bigint")
POSITION_COLUMNS = [c.split()[0] for c in POSITION_SCHEMA.split(", ")][:-1]


def latest(positions: DataFrame) -> DataFrame:
    """The position after the latest flight of each aircraft."""
    return (positions.groupBy("tail_number").agg(F.max_by(F.struct(*POSITION_COLUMNS[1:]), F.struct(*DATE, *KEY)).alias("p"))
            .select("tail_number", "p.*"))


def last_positions(flights: DataFrame) -> DataFrame:
    """Per aircraft, the destination of its latest flight that was not cancelled, null if it was diverted."""
    flown = flights.where("not cancelled and tail_number is not null")
    return latest(flown.withColumn("airport", F.when(~F.col("diverted"), F.col("dest"))).select(*POSITION_COLUMNS))


def current_positions(stored: DataFrame) -> DataFrame:
    """Per aircraft, what the last batch that touched it has stored; rows without a flight say that it has none left."""
    return (stored.groupBy("tail_number").agg(F.max_by(F.struct(*POSITION_COLUMNS[1:]), "batch").alias("p"))
            .select("tail_number", "p.*").where("source_file is not null"))


def update_positions(spark: SparkSession, batch_id: int, root: str) -> None:
    """Store the positions of all aircraft that batch ``batch_id`` of the flight table touches.

    A position changes only for a later flight, so old flights that arrive late change nothing.  If the batch replaced a
    stored flight by an earlier delivery of its line, that flight's aircraft is looked up again in the flight table."""
    stored = read_stored(spark, f"{root}/positions", POSITION_SCHEMA).where(F.col("batch") < batch_id)
    added = last_positions(read_stored(spark, f"{root}/flights", FLIGHT_TABLE_SCHEMA).where(F.col("batch") == batch_id)).checkpoint()
    again = (read_stored(spark, f"{root}/superseded", SUPERSEDED_SCHEMA)
             .where((F.col("batch") == batch_id) & F.col("tail_number").isNotNull()).select("tail_number").distinct().checkpoint())
    before = current_positions(stored).join(added, "tail_number", "left_semi")
    changed = latest(added.unionByName(before))
    if not again.isEmpty():
        looked_up = last_positions(read_flight_table(spark, root).join(again, "tail_number", "left_semi"))
        changed = changed.join(again, "tail_number", "left_anti").unionByName(again.join(looked_up, "tail_number", "left"))
    _write_batch(changed.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/positions", ["batch"])


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each aircraft was last flown to."""
    return current_positions(read_stored(spark, f"{root}/positions", POSITION_SCHEMA))


def late_flights(timed: DataFrame, max_lateness_hours: int) -> DataFrame:
    """The flights of a ``fleet.timeline`` that were received too long after their departure to join a rotation."""
    return timed.where(F.col("first_ingested_at") > F.col("sched_dep") + F.make_dt_interval(hours=F.lit(max_lateness_hours)))


def rotations(timed: DataFrame, break_hours: int) -> DataFrame:
    """Runs of each aircraft's flights whose scheduled departures follow each other within less than ``break_hours``."""
    order = Window.partitionBy("tail_number").orderBy("sched_dep", *KEY)
    gap = F.unix_timestamp("sched_dep") - F.unix_timestamp(F.lag("sched_dep").over(order))
    numbered = (timed.withColumn("begins", F.coalesce(gap >= 3600 * break_hours, F.lit(True)).cast("int"))
                .withColumn("rotation", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    place = F.struct("sched_dep", *KEY)
    return (numbered.groupBy("tail_number", "rotation").agg(
        F.min("sched_dep").alias("first_dep"), F.max("sched_dep").alias("last_dep"), F.count(F.lit(1)).alias("flights"),
        F.min_by("origin", place).alias("start_airport"),
        F.max_by(F.when(~F.col("diverted"), F.col("dest")), place).alias("end_airport")).drop("rotation"))


def write_rotations(spark: SparkSession, root: str, path: str, max_lateness_hours: int, break_hours: int) -> None:
    """Store the rotations of the flights under ``root`` in ``path/rotations`` and late flights in ``path/late``.

    Whether a flight is late depends on its earliest delivery, and a flight can join two rotations into one.  Both are
    settled from the stored flights, so the order in which files arrived leaves no trace."""
    timed = (fleet.timeline(read_flight_table(spark, root))
             .where("not cancelled and tail_number is not null and sched_dep is not null").checkpoint())
    late = late_flights(timed, max_lateness_hours)
    late.write.parquet(f"{path}/late")
    rotations(timed.join(late.select(*KEY), KEY, "left_anti"), break_hours).write.parquet(f"{path}/rotations")
