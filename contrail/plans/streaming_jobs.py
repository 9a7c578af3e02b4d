"""Streaming and incremental jobs over the landed tables.

The streams read a stored table as a file source and run until they have
caught up (``availableNow``); rerunning one with the same ``out_dir`` resumes
from its checkpoint.  Each job returns the state of its output table once all
rows are in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.plans.common import CLASSIFIED_LINES_SQL, FLIGHTS_SQL, raw_lines
from contrail.plans.fleet_jobs import TIMELINE_SQL
from contrail.session import work_dir
from contrail.sources import formats
from contrail.sources.tables import stream_path
from contrail.streaming import aircraft, ingest, merge


def streaming_flight_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously parse landed lines into the de-duplicated flight table."""
    root = out_dir or work_dir(spark, "streaming_flight_ingest")
    ingest.stream_flight_lines(spark, stream_path(data_dir, "flight_lines"), root)
    return ingest.read_flight_table(spark, root)


def streaming_monthly_punctuality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep monthly punctuality current as landed lines stream in; each flight
    counts once, in the batch that first stored it."""
    root = out_dir or work_dir(spark, "streaming_monthly_punctuality")
    ingest.stream_flight_lines(spark, stream_path(data_dir, "flight_lines"), root)
    return ingest.read_monthly_punctuality(spark, root)


def streaming_aircraft_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep a current table of where each aircraft was last flown to, whatever the order in which lines arrive."""
    root = out_dir or work_dir(spark, "streaming_aircraft_positions")
    ingest.stream_flight_lines(spark, stream_path(data_dir, "flight_lines"), root, files_per_batch, aircraft.update_positions)
    return aircraft.read_positions(spark, root)


STREAMING_AIRCRAFT_POSITIONS_SQL = FLIGHTS_SQL + """
SELECT tail_number, CASE WHEN NOT diverted THEN dest END AS airport, year, month, day_of_month, crs_dep_time, carrier,
       flight_number, source_file, byte_offset
FROM flights WHERE NOT cancelled AND tail_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY year DESC, month DESC, day_of_month DESC,
                           crs_dep_time DESC NULLS LAST, source_file DESC, byte_offset DESC) = 1"""


def streaming_aircraft_rotations(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_lateness_hours: int = 48,
                                 break_hours: int = 6, files_per_batch: int | None = None) -> DataFrame:
    """Group each aircraft's streamed fleet flights into rotations split by long breaks.

    Flights received more than ``max_lateness_hours`` after their scheduled departure are stored apart, in a table ``late``
    beside the ``rotations`` of each run."""
    root = out_dir or work_dir(spark, "streaming_aircraft_rotations")
    ingest.stream_flight_lines(spark, stream_path(data_dir, "fleet_lines"), root, files_per_batch)
    path = f"{root}/run-{uuid.uuid4().hex[:12]}"
    aircraft.write_rotations(spark, root, path, max_lateness_hours, break_hours)
    return spark.read.parquet(f"{path}/rotations")


STREAMING_AIRCRAFT_ROTATIONS_SQL = TIMELINE_SQL + """,
timely AS (
  SELECT *, sched_dep - lag(sched_dep) OVER w < INTERVAL 6 HOUR AS goes_on
  FROM timeline WHERE NOT cancelled AND tail_number IS NOT NULL AND sched_dep IS NOT NULL
    AND first_ingested_at <= sched_dep + INTERVAL 48 HOUR
  WINDOW w AS (PARTITION BY tail_number ORDER BY sched_dep, source_file, byte_offset)
),
numbered AS (
  SELECT *, count_if(goes_on IS NOT TRUE) OVER (PARTITION BY tail_number ORDER BY sched_dep, source_file, byte_offset) AS n
  FROM timely
)
SELECT tail_number, min(sched_dep) AS first_dep, max(sched_dep) AS last_dep, count(*) AS flights,
       first(origin ORDER BY sched_dep, source_file, byte_offset) AS start_airport,
       last(CASE WHEN NOT diverted THEN dest END ORDER BY sched_dep, source_file, byte_offset) AS end_airport
FROM numbered GROUP BY tail_number, n"""


def streaming_dedupe_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries of raw lines as they stream in."""
    root = out_dir or work_dir(spark, "streaming_dedupe_lines")
    ingest.stream_distinct_deliveries(spark, stream_path(data_dir, "flight_lines"), root)
    return ingest.read_deduplicated_lines(spark, root)


STREAMING_DEDUPE_LINES_SQL = """
SELECT source_file, byte_offset, arg_min(line, ingested_at) AS line, min(ingested_at) AS first_ingested_at,
       count(DISTINCT ingested_at)::BIGINT AS deliveries
FROM flight_lines GROUP BY source_file, byte_offset"""


def hourly_ingest_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per hour of receipt: lines received, valid flight lines and files seen."""
    root = out_dir or work_dir(spark, "hourly_ingest_counts")
    ingest.stream_hourly_counts(spark, stream_path(data_dir, "flight_lines"), root)
    return ingest.read_hourly_counts(spark, root)


HOURLY_INGEST_COUNTS_SQL = f"""WITH {CLASSIFIED_LINES_SQL.strip()}
SELECT date_trunc('hour', ingested_at) AS window_start, count(*)::BIGINT AS lines,
       count_if(status = 'valid')::BIGINT AS valid, count(DISTINCT source_file)::BIGINT AS files
FROM classified GROUP BY 1"""


def streaming_xml_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest XML delay files continuously into a Parquet table through the
    exactly-once file sink; the records equal those of the batch reader.  Files
    that are not well-formed are listed in a table of their own."""
    root = out_dir or work_dir(spark, "streaming_xml_ingest")
    docs = spark.readStream.schema("file_name string, content string").parquet(stream_path(data_dir, "delay_xml"))
    for name, rows in (("records", formats.parse_xml_documents(docs)),
                       ("malformed", formats.malformed_xml_documents(docs))):
        writer = rows.writeStream.format("parquet").option("path", f"{root}/{name}")
        ingest.run_until_caught_up(writer, f"{root}/_checkpoint_{name}")
    return spark.read.parquet(f"{root}/records")


def streaming_archive_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Ingest the flight lines of zip archives as the archives land, each archive once."""
    root = out_dir or work_dir(spark, "streaming_archive_ingest")
    ingest.stream_archives(spark, stream_path(data_dir, "delay_archives"), root, files_per_batch)
    return ingest.read_archived_lines(spark, root)


def merge_flight_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every delivery of landed lines into a target
    keyed by file and offset; returns first and last receipt and deliveries."""
    root = out_dir or work_dir(spark, "merge_flight_deliveries")
    lines = raw_lines(spark, data_dir).select("source_file", "byte_offset", "line", "ingested_at")
    merge.merge_deliveries(lines, f"{root}/target", f"{root}/staging")
    return merge.read_deliveries_table(spark, f"{root}/target")


MERGE_FLIGHT_DELIVERIES_SQL = """
SELECT source_file, byte_offset, arg_min(line, ingested_at) AS line, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, count(DISTINCT ingested_at)::BIGINT AS deliveries
FROM flight_lines GROUP BY source_file, byte_offset"""


def incremental_monthly_punctuality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain stored monthly punctuality counts delivery by delivery."""
    root = out_dir or work_dir(spark, "incremental_monthly_punctuality")
    merge.apply_punctuality_deliveries(raw_lines(spark, data_dir), root)
    return ingest.read_monthly_punctuality(spark, root)

