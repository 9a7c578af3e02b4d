"""Jobs that store small summaries of flights and answer from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import summaries
from contrail.plans.common import flights
from contrail.session import work_dir
from contrail.streaming.ingest import path_exists


def frequent_routes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The busiest routes, from one stored summary for each delivery.

    Deliveries that have a summary under ``out_dir`` are left out before flights are counted, so a rerun adds only new
    ones."""
    path = f"{out_dir or work_dir(spark, 'frequent_routes')}/routes"
    new = flights(spark, data_dir)
    if path_exists(spark, path):
        done = spark.read.parquet(path).select("delivery")
        new = new.join(done, new.first_ingested_at == done.delivery, "left_anti")
    summaries.route_summaries(new).write.mode("append").parquet(path)
    return summaries.frequent_routes(spark.read.parquet(path))


def shared_aircraft(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many aircraft two carriers share in a month, from one stored summary for each carrier and month."""
    path = f"{out_dir or work_dir(spark, 'shared_aircraft')}/aircraft"
    summaries.aircraft_summaries(flights(spark, data_dir)).write.mode("append").parquet(path)
    return summaries.shared_aircraft(spark.read.parquet(path))
