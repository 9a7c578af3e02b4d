"""Per-delivery merges into stored tables (batch upserts).

A delivery is the set of landed rows sharing one ``ingested_at``.  All deliveries
that are waiting are applied in one job; the merge rules (earliest, latest,
distinct deliveries, first-delivery counts) do not depend on how they are grouped.

The target of :func:`merge_deliveries` keeps, per key, the sorted set of its
delivery times; merging is a set union, so applying a delivery twice changes
nothing.  The target is partitioned by the delivery month folder of its
source file, so a merge rewrites only the partitions its deliveries touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import aggregates
from contrail.operators.aggregates import DELIVERY_PATTERN
from contrail.sources import flight_lines as fl
from contrail.streaming.ingest import KEY, read_stored, _write_batch, stored_keys

TARGET_SCHEMA = ("source_file string, byte_offset bigint, line string, delivered array<timestamp>, "
                 "delivery_month string")


def delivery_month(source_file) -> F.Column:
    """The ``YYYY-MM`` delivery folder of a landed file ('' when absent)."""
    y = F.regexp_extract(source_file, DELIVERY_PATTERN, 1)
    m = F.regexp_extract(source_file, DELIVERY_PATTERN, 2)
    return F.concat_ws("-", y, m)


def merge_deliveries(lines: DataFrame, target: str, staging_root: str) -> None:
    """Upsert landed rows into the target table at ``target``.

    New keys are inserted; existing keys gain the new delivery times.  The
    partitions touched are computed into a staging folder first and then
    replace their old versions, so the table is never read and written by the
    same step."""
    spark = lines.sparkSession
    incoming = (lines.groupBy(*KEY).agg(F.min_by("line", "ingested_at").alias("line"),
                                        F.array_sort(F.collect_set("ingested_at")).alias("delivered"),
                                        F.min("ingested_at").alias("_first"))
                .withColumn("delivery_month", delivery_month(F.col("source_file"))))
    incoming = incoming.checkpoint(eager=True)
    # Delivery months touched: one value per month folder, a short list.
    months = [r["delivery_month"] for r in incoming.select("delivery_month").distinct().collect()]
    existing = read_stored(spark, target, TARGET_SCHEMA).where(F.col("delivery_month").isin(months))
    old = existing.select(*KEY, F.col("line").alias("old_line"), F.col("delivered").alias("old_delivered"),
                          F.col("delivery_month").alias("old_month"))
    merged = old.join(incoming, KEY, "full").select(
        *KEY,
        F.when(F.col("old_delivered").isNull(), F.col("line"))
        .when(F.col("delivered").isNull(), F.col("old_line"))
        .when(F.col("_first") < F.array_min("old_delivered"), F.col("line"))
        .otherwise(F.col("old_line")).alias("line"),
        F.array_sort(F.array_union(F.coalesce("old_delivered", F.array().cast("array<timestamp>")),
                                   F.coalesce("delivered", F.array().cast("array<timestamp>")))).alias("delivered"),
        F.coalesce("delivery_month", "old_month").alias("delivery_month"))
    staging = f"{staging_root}/merge-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy("delivery_month").parquet(staging)
    _write_batch(spark.read.parquet(staging), target, ["delivery_month"])


def read_deliveries_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged target: line, first and last receipt and delivery count per key."""
    t = spark.read.parquet(target)
    return t.select(*KEY, "line", F.array_min("delivered").alias("first_ingested_at"),
                    F.array_max("delivered").alias("last_ingested_at"),
                    F.size("delivered").cast("long").alias("deliveries"))


COUNTED_SCHEMA = "source_file string, byte_offset bigint, delivery timestamp, year int, month int"
COUNTS_SCHEMA = "delivery timestamp, month int, " + ", ".join(
    f"{c} bigint" for c in ["total", *aggregates.PUNCTUALITY_SHARES])


def apply_punctuality_deliveries(lines: DataFrame, root: str) -> None:
    """Add the deliveries in ``lines`` that are not yet applied to the stored month counts, in one job.

    A flight counts once, under its first delivery.  ``counted`` lists the flights counted, and ``month_counts`` holds
    each delivery's own counts, with a row of no month for a delivery that brought no new flight.  A delivery is applied
    once its counts are stored; they are written last, in one file, so a stopped run is made good by the next one.
    Lines of applied deliveries are neither parsed nor counted again."""
    spark = lines.sparkSession
    applied = read_stored(spark, f"{root}/month_counts", COUNTS_SCHEMA).select(F.col("delivery").alias("ingested_at"))
    waiting = lines.select("ingested_at").distinct().join(applied, "ingested_at", "left_anti").checkpoint()
    span = waiting.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).first()
    if span.first is None:
        return
    arrived = lines.where(F.col("ingested_at").between(span["first"], span["last"])).join(
        waiting, "ingested_at", "left_semi")
    flights = fl.parse_flights(arrived).withColumnRenamed("first_ingested_at", "delivery").checkpoint()
    counted = stored_keys(spark, f"{root}/counted", COUNTED_SCHEMA, flights).join(
        applied.withColumnRenamed("ingested_at", "delivery"), "delivery", "left_semi")
    new = flights.join(counted.select(*KEY), KEY, "left_anti").checkpoint()
    (new.select(*KEY, "delivery", "year", "month").hint("rebalance", "year", "month")
     .sortWithinPartitions("year", "month", "source_file").write.mode("append").partitionBy("year", "month").parquet(f"{root}/counted"))
    counts = aggregates.punctuality_counts(new, "delivery", "month")
    (waiting.withColumnRenamed("ingested_at", "delivery").join(counts, "delivery", "left")
     .select(*[c.split()[0] for c in COUNTS_SCHEMA.split(", ")])
     .coalesce(1).write.mode("append").parquet(f"{root}/month_counts"))
