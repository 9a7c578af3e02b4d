"""Continuous and incremental ingest of landed on-time lines.

Every step here writes only partitions tagged with its own batch id, under
dynamic partition overwrite.  Replaying a batch (after a restart, or applying
the same delivery again) rewrites exactly those partitions, so a replay can
never add a row twice.  New flights are found with an anti-join against what
earlier batches stored: the stored table is the de-duplication state, pruned
to the batch's source files, rather than an ever-growing state store.

Layout under a root folder:

* ``flights/year=/month=/batch=`` - the flight table, one row per (file, offset)
* ``superseded/batch=``            - stored copies replaced by an earlier delivery
* ``quarantine/batch=``            - invalid lines with their reason
* ``positions/batch=``           - where the aircraft of each batch were last flown to
* ``month_counts/batch=``          - punctuality counts of the flights each batch added
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import aggregates
from contrail.sources import archives
from contrail.sources import flight_lines as fl

KEY = ["source_file", "byte_offset"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table read with its known schema (partition columns included),
    so an empty or not yet written table reads as no rows."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored_keys(spark: SparkSession, path: str, schema: str, batch: DataFrame) -> DataFrame:
    """Stored rows of the source files that ``batch`` may repeat.

    A line is known by its file and offset alone, as a later delivery may change anything else, its month included.
    Stored files are sorted by ``source_file``, so the range of names lets the Parquet scan skip most of the table."""
    span = batch.agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).first()
    return read_stored(spark, path, schema).where(F.col("source_file").between(span["first"], span["last"]))


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


FLIGHT_TABLE_SCHEMA = ("source_file string, byte_offset bigint, "
                       + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fl.FLIGHT_SCHEMA.fields)
                       + ", first_ingested_at timestamp, batch bigint")


def add_flights(flights: DataFrame, path: str) -> None:
    """Append the flights that the table at ``path`` lacks, partitioned by year and month.

    Rows are grouped by month before the write, and Spark splits large months,
    so the number of files follows the size of the data."""
    flights = flights.checkpoint()
    stored = stored_keys(flights.sparkSession, path, FLIGHT_TABLE_SCHEMA, flights).select(*KEY)
    (flights.join(stored, KEY, "left_anti").select(flights.columns)
     .hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "source_file")
     .write.mode("append").partitionBy("year", "month").parquet(path))


def add_quarantined(lines: DataFrame, path: str) -> None:
    """Append the invalid lines that the table at ``path`` lacks."""
    stored = read_stored(lines.sparkSession, path, "source_file string, byte_offset bigint, line string, reason string")
    lines.join(stored.select(*KEY), KEY, "left_anti").write.mode("append").parquet(path)


SUPERSEDED_SCHEMA = "source_file string, byte_offset bigint, tail_number string, old_batch bigint, batch bigint"
QUARANTINE_SCHEMA = "source_file string, byte_offset bigint, line string, reason string, batch bigint"


def apply_flight_batch(lines: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Add one batch of landed lines to the flight table under ``root``.

    A flight whose (file, offset) an earlier batch stored with the same or an
    earlier receipt time is left alone, so a repeat delivered later creates no
    second row and does not change the first, whatever it says.  If a batch brings an earlier
    delivery of a stored flight (arrival out of order), that copy is stored and
    the later one is listed in ``superseded``, which readers skip; the month counts
    take it back.  An invalid line is stored once.  Returns the flights this batch
    added for the first time."""
    spark = lines.sparkSession
    batch = F.lit(batch_id).cast("long")
    typed = fl.typed_lines(lines).checkpoint()
    valid = typed.where(F.col("status") == fl.VALID).drop("status", "line")
    parsed = fl.first_delivery(valid).withColumnRenamed("ingested_at", "first_ingested_at")
    stored = stored_keys(spark, f"{root}/flights", FLIGHT_TABLE_SCHEMA, typed).where(F.col("batch") != batch_id)
    old = F.struct("month", "arr_delay", "dep_delay", "cancelled", "diverted", "tail_number", F.col("batch").alias("old_batch"))
    earliest = stored.groupBy(*KEY).agg(F.min_by(old, "first_ingested_at").alias("old"),
                                        F.min("first_ingested_at").alias("stored_first"))
    matched = parsed.join(earliest, KEY, "left").checkpoint()
    new = matched.where(F.col("stored_first").isNull()).drop("old", "stored_first")
    earlier = matched.where(F.col("first_ingested_at") < F.col("stored_first"))
    keep = new.unionByName(earlier.drop("old", "stored_first"))
    _write_batch(keep.withColumn("batch", batch).sortWithinPartitions("year", "month", "source_file"), f"{root}/flights",
                 ["year", "month", "batch"])
    _write_batch(earlier.select(*KEY, "old.tail_number", "old.old_batch").withColumn("batch", batch), f"{root}/superseded",
                 ["batch"])

    known = stored_keys(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, typed).where(F.col("batch") != batch_id)
    bad = (typed.where(F.col("status") != fl.VALID).groupBy(*KEY)
           .agg(F.min_by(F.struct("line", F.col("status").alias("reason")), "ingested_at").alias("first")))
    _write_batch(bad.join(known, KEY, "left_anti").select(*KEY, "first.*").withColumn("batch", batch), f"{root}/quarantine",
                 ["batch"])

    added = aggregates.punctuality_counts(keep, "month")
    taken_back = aggregates.punctuality_counts(earlier.select("old.*"), "month")
    names = ["total", *aggregates.PUNCTUALITY_SHARES]
    counts = added.unionByName(taken_back.select("month", *[(-F.col(c)).alias(c) for c in names]))
    _write_batch(counts.withColumn("batch", batch).coalesce(1), f"{root}/month_counts", ["batch"])
    return new


def read_flight_table(spark: SparkSession, root: str) -> DataFrame:
    """The flight table stored under ``root``, columns in schema order; copies
    replaced by an earlier delivery are skipped."""
    t = read_stored(spark, f"{root}/flights", FLIGHT_TABLE_SCHEMA)
    gone = read_stored(spark, f"{root}/superseded", SUPERSEDED_SCHEMA).select(*KEY, F.col("old_batch").alias("batch"))
    return t.join(gone, [*KEY, "batch"], "left_anti").select(*KEY, *fl.FLIGHT_COLUMNS, "first_ingested_at")


def read_monthly_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly punctuality from the per-batch counts stored under ``root``."""
    counts = spark.read.parquet(f"{root}/month_counts").where(F.col("month").isNotNull())
    summed = counts.groupBy("month").agg(*[F.sum(c).alias(c) for c in ["total"] + aggregates.PUNCTUALITY_SHARES])
    return aggregates.shares_from_counts(summed.where("total > 0").withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0")),
                                         "month")


def _line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    stream = spark.readStream.schema(fl.RAW_LINE_SCHEMA)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source)


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; a rerun
    with the same checkpoint resumes after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_flight_lines(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
                        then: Callable[[SparkSession, int, str], None] | None = None) -> None:
    """Continuously ingest landed lines from ``source`` into the tables under
    ``root``; progress is checkpointed in ``root/_checkpoint``.

    ``files_per_batch`` limits a batch, so that a backlog is worked off in steps.  ``then`` gets (session, batch id,
    ``root``) after each batch, to keep tables that follow from the flights up to date."""
    def step(batch: DataFrame, batch_id: int) -> None:
        apply_flight_batch(batch, batch_id, root)
        if then:
            then(batch.sparkSession, batch_id, root)

    writer = _line_stream(spark, source, files_per_batch).writeStream.foreachBatch(step)
    run_until_caught_up(writer, f"{root}/_checkpoint")


def stream_archives(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> None:
    """Continuously store the flight lines of arriving zip archives in ``root/lines``, and unreadable archives with their
    error in ``root/unreadable``.  Each batch of archives is expanded once and only replaces its own rows."""
    stream = spark.readStream.schema("archive_name string, content binary")
    stream = stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream

    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        expanded = archives.expand_archives(batch).checkpoint()
        _write_batch(archives.flight_lines(expanded).withColumn("batch", number), f"{root}/lines", ["batch"])
        _write_batch(archives.unreadable(expanded).withColumn("batch", number), f"{root}/unreadable", ["batch"])

    run_until_caught_up(stream.parquet(source).writeStream.foreachBatch(write), f"{root}/_checkpoint")


def read_archived_lines(spark: SparkSession, root: str) -> DataFrame:
    """The flight lines of all archives ingested under ``root``."""
    return read_stored(spark, f"{root}/lines", f"{archives.LINE_SCHEMA}, batch bigint").drop("batch")


def stream_distinct_deliveries(spark: SparkSession, source: str, root: str) -> None:
    """Stream raw lines, dropping exact repeats of (file, offset, delivery time)
    with checkpointed de-duplication state, into an append-only delivery log."""
    deduped = _line_stream(spark, source).dropDuplicates([*KEY, "ingested_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/deliveries", ["batch"])

    run_until_caught_up(deduped.writeStream.foreachBatch(write), f"{root}/_checkpoint")


def read_deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per (file, offset): the line, first delivery time and number of
    distinct deliveries, from the delivery log."""
    log = spark.read.parquet(f"{root}/deliveries")
    return log.groupBy(*KEY).agg(
        F.min_by("line", "ingested_at").alias("line"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count_distinct("ingested_at").alias("deliveries"))


def stream_hourly_counts(spark: SparkSession, source: str, root: str) -> None:
    """Per micro-batch, lines and valid lines per (receipt hour, file); no
    watermark, so no row is ever dropped as late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = fl.classify_lines(batch)
        partial = classified.groupBy(F.date_trunc("hour", "ingested_at").alias("window_start"), "source_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == fl.VALID).alias("valid"))
        _write_batch(partial.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/hourly", ["batch"])

    run_until_caught_up(_line_stream(spark, source).writeStream.foreachBatch(write), f"{root}/_checkpoint")


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt hour: lines, valid lines and distinct files."""
    partial = spark.read.parquet(f"{root}/hourly")
    return partial.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("valid").cast("long").alias("valid"),
        F.count_distinct("source_file").alias("files"))

