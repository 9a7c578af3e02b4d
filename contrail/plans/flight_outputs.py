"""Jobs that filter, route, order and store flights.

Jobs that write take their output folder from ``out_dir`` or, when it is not
given, make a new folder under the session's ``spark.checkpoint.dir``.  Each
returns what it wrote, read back where the written format keeps the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import from_na, strict_int, to_line, zero_pad
from contrail.operators import aggregates, clustering, ordering, sets, warehouse
from contrail.operators.flights import DELAY_RECORD_COLUMNS, FLIGHT_ID, delay_records
from contrail.plans.common import CLASSIFIED_LINES_SQL, DELAY_RECORDS_SQL, FLIGHTS_SQL, flights, raw_lines
from contrail.session import work_dir
from contrail.sources import flight_lines as fl
from contrail.sources.tables import read_table
from contrail.streaming import ingest

# Carrier codes used by the filter jobs when none are given.
DEFAULT_CARRIERS = ("KL", "U4")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_records(flights(spark, data_dir))


def _dealt(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows made of the landed lines, dealt out evenly to the tasks that write them."""
    return sets.dealt_to_writers(rows, raw_lines(spark, data_dir).count(), FLIGHT_ID)


def filter_values(spark: SparkSession, data_dir: str,
                  values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Delay records whose carrier is one of ``values`` (exact)."""
    return sets.filter_values(_records(spark, data_dir), "carrier", values)


FILTER_VALUES_SQL = DELAY_RECORDS_SQL + "\nSELECT * FROM delay_records WHERE carrier IN ('KL', 'U4')"


def filter_with_function(spark: SparkSession, data_dir: str,
                         values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Delay records accepted by the registered ``in_set`` predicate on carrier."""
    return sets.filter_with_function(_records(spark, data_dir), "carrier", "in_set", values)


def group_any(spark: SparkSession, data_dir: str,
              values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Per origin: whether any flight's carrier is in ``values``, and flights."""
    return sets.group_any(_records(spark, data_dir), "origin", "carrier", sets.in_set(values))


GROUP_ANY_SQL = DELAY_RECORDS_SQL + """
SELECT origin, coalesce(bool_or(carrier IN ('KL', 'U4')), false) AS any_match, count(*)::BIGINT AS flights
FROM delay_records WHERE origin IS NOT NULL GROUP BY origin"""


def filter_join_count(spark: SparkSession, data_dir: str,
                      values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Filtered flights joined to airports on origin, counted per carrier."""
    kept = sets.filter_values(_records(spark, data_dir), "carrier", values)
    airports = read_table(spark, data_dir, "airports").select("iata")
    return sets.filter_join_count(kept, airports, "origin", "iata", "carrier")


FILTER_JOIN_COUNT_SQL = DELAY_RECORDS_SQL + """
SELECT d.carrier, count(*)::BIGINT AS joined
FROM delay_records d JOIN airports a ON d.origin = a.iata
WHERE d.carrier IN ('KL', 'U4') GROUP BY d.carrier"""


def union_all_rows(spark: SparkSession, data_dir: str,
                   values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """The nine record fields of flights with carrier in ``values``, followed by
    those with carrier equal to the last of them; duplicates kept."""
    records = _records(spark, data_dir).select(*DELAY_RECORD_COLUMNS)
    first = sets.filter_values(records, "carrier", values)
    second = sets.filter_values(records, "carrier", [values[-1]])
    return sets.union_all(first, second)


_UNION_SQL = DELAY_RECORDS_SQL + """,
u AS (
  SELECT year, month, day_of_month, day_of_week, dep_delay, arr_delay, origin, dest, carrier
  FROM delay_records WHERE carrier IN ('KL', 'U4')
  UNION ALL
  SELECT year, month, day_of_month, day_of_week, dep_delay, arr_delay, origin, dest, carrier
  FROM delay_records WHERE carrier = 'U4'
)"""
UNION_ALL_ROWS_SQL = _UNION_SQL + "\nSELECT * FROM u"
DISTINCT_ROWS_SQL = _UNION_SQL + "\nSELECT DISTINCT * FROM u"


def distinct_rows(spark: SparkSession, data_dir: str,
                  values: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Distinct whole rows of :func:`union_all_rows`."""
    return sets.distinct_rows(union_all_rows(spark, data_dir, values))


def split_conditions() -> dict:
    """The named routing conditions of :func:`split_rows`."""
    return {
        "long_haul": F.col("distance") >= 1500,
        "late": F.col("arr_delay") > 15,
        "early_morning": F.col("crs_dep_time") < 600,
    }


def split_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each flight to every output whose condition holds (long_haul, late,
    early_morning), else to ``other``; one folder per output name."""
    out_dir = out_dir or work_dir(spark, "split_rows")
    routed = sets.split_rows(flights(spark, data_dir), split_conditions(), "other", FLIGHT_ID)
    _dealt(routed, spark, data_dir).write.mode("overwrite").partitionBy("output").parquet(out_dir)
    return spark.read.parquet(out_dir).select("output", *FLIGHT_ID)


SPLIT_ROWS_SQL = FLIGHTS_SQL + """,
m AS (
  SELECT source_file, byte_offset, coalesce(distance >= 1500, false) AS a,
         coalesce(arr_delay > 15, false) AS b, coalesce(crs_dep_time < 600, false) AS c FROM flights
)
SELECT 'long_haul' AS output, source_file, byte_offset FROM m WHERE a
UNION ALL SELECT 'late', source_file, byte_offset FROM m WHERE b
UNION ALL SELECT 'early_morning', source_file, byte_offset FROM m WHERE c
UNION ALL SELECT 'other', source_file, byte_offset FROM m WHERE NOT (a OR b OR c)"""


def sort_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delay records with their place in month-ascending, weekday-descending order."""
    return ordering.sort_month_weekday(_records(spark, data_dir))


def sorted_range_export(spark: SparkSession, data_dir: str, n: int = 12, key_range: int = 84,
                        out_dir: str | None = None) -> DataFrame:
    """Write the month-weekday order as ``n`` ordered pieces (one folder each)."""
    out_dir = out_dir or work_dir(spark, "sorted_range_export")
    pieces = ordering.sorted_pieces(_records(spark, data_dir), n, key_range)
    pieces.write.mode("overwrite").partitionBy("piece").parquet(out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(F.col("piece").cast("int").alias("piece"), *FLIGHT_ID, *DELAY_RECORD_COLUMNS)


SORTED_RANGE_EXPORT_SQL = DELAY_RECORDS_SQL + """
SELECT CAST(least(floor(((month - 1) * 7 + (7 - day_of_week)) / 7), 11) AS INTEGER) AS piece, *
FROM delay_records"""


def keyed_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Store delay records sorted by origin (duplicates allowed); returns the path."""
    out_dir = out_dir or work_dir(spark, "keyed_store")
    ordering.write_key_sorted(_records(spark, data_dir), out_dir, "origin", FLIGHT_ID)
    return out_dir


def keyed_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One stored record per requested airport code (trimmed, upper-cased iata of
    the airports table): the one with the smallest file and offset."""
    stored = spark.read.parquet(keyed_store(spark, data_dir, out_dir))
    keys = read_table(spark, data_dir, "airports").select(F.upper(F.trim(F.col("iata"))).alias("key"))
    return ordering.first_per_key(stored, keys, "origin", "key", FLIGHT_ID)


KEYED_LOOKUP_SQL = DELAY_RECORDS_SQL + """,
k AS (SELECT DISTINCT upper(trim(iata)) AS key FROM airports)
SELECT k.key, d.* EXCLUDE (rn) FROM k JOIN (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY source_file, byte_offset) AS rn
  FROM delay_records WHERE origin IS NOT NULL) d ON d.origin = k.key AND d.rn = 1"""


def keyed_scan_from(spark: SparkSession, data_dir: str, start: str = "M",
                    out_dir: str | None = None) -> DataFrame:
    """Stored records with origin >= ``start`` in key order, with positions.
    The key filter reaches the Parquet scan, which skips files and row groups
    whose key range lies below ``start``."""
    stored = spark.read.parquet(keyed_store(spark, data_dir, out_dir))
    return ordering.with_position(stored.where(F.col("origin") >= start),
                                  [F.col("origin"), F.col("source_file"), F.col("byte_offset")])


KEYED_SCAN_FROM_SQL = DELAY_RECORDS_SQL + """
SELECT row_number() OVER (ORDER BY origin, source_file, byte_offset)::BIGINT AS position, *
FROM delay_records WHERE origin >= 'M'"""


def ingest_flight_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed lines into the flight table, partitioned by year and month,
    and store invalid lines with their reason next to it.  Flights and lines that
    an earlier run stored stay, and only new ones are added, so files can be
    ingested as they come and a rerun repeats nothing."""
    out_dir = out_dir or work_dir(spark, "ingest_flight_lines")
    lines = raw_lines(spark, data_dir)
    table = f"{out_dir}/flights"
    ingest.add_flights(fl.parse_flights(lines), table)
    ingest.add_quarantined(fl.quarantined_lines(lines), f"{out_dir}/quarantine")
    return read_flight_table(spark, table)


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored flight table, columns in schema order."""
    back = spark.read.parquet(path)
    return back.select("source_file", "byte_offset",
                       *[F.col(c).cast("int").alias(c) if c in ("year", "month") else F.col(c)
                         for c in fl.FLIGHT_COLUMNS], "first_ingested_at")


def flight_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines by validation outcome, and distinct deliveries."""
    classified = fl.classify_lines(raw_lines(spark, data_dir))
    status = F.col("status")
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == fl.HEADER).alias("headers"),
        F.count_if(status == fl.BLANK).alias("blanks"),
        F.count_if(status == fl.SHORT).alias("short"),
        F.count_if(status == fl.BAD_DATE).alias("bad_date"),
        F.count_if(status == fl.VALID).alias("valid"),
        F.count_distinct("ingested_at").alias("deliveries"),
    )


FLIGHT_LINE_QUALITY_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_SQL.strip()}
SELECT source_file, count(*)::BIGINT AS lines, count_if(status = 'header')::BIGINT AS headers,
  count_if(status = 'blank')::BIGINT AS blanks, count_if(status = 'short')::BIGINT AS short,
  count_if(status = 'bad_date')::BIGINT AS bad_date, count_if(status = 'valid')::BIGINT AS valid,
  count(DISTINCT ingested_at)::BIGINT AS deliveries
FROM classified GROUP BY source_file"""


def flight_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines, once per file and offset, with the reason."""
    return fl.quarantined_lines(raw_lines(spark, data_dir))


FLIGHT_LINE_QUARANTINE_SQL = f"""WITH {CLASSIFIED_LINES_SQL.strip()}
SELECT source_file, byte_offset, arg_min(line, ingested_at) AS line, arg_min(status, ingested_at) AS reason
FROM classified WHERE status IN ('short', 'bad_date') GROUP BY source_file, byte_offset"""


def split_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each valid line's text, unchanged, into one folder per month.

    Lines are dealt out evenly before the write, so that a large month takes no more memory than others."""
    out_dir = out_dir or work_dir(spark, "split_by_month")
    valid = fl.classify_lines(raw_lines(spark, data_dir)).where(F.col("status") == fl.VALID)
    rows = fl.first_delivery(valid.select(strict_int(F.get("fields", 1)).alias("month"), *FLIGHT_ID,
                                          F.col("text").alias("line"), "ingested_at")).drop("ingested_at")
    _dealt(rows, spark, data_dir).select("month", "line") \
        .write.mode("overwrite").partitionBy("month").text(out_dir)
    return rows


SPLIT_BY_MONTH_SQL = f"""WITH {CLASSIFIED_LINES_SQL.strip()}
SELECT CAST(arg_min(f[2], ingested_at) AS INTEGER) AS month, source_file, byte_offset,
       arg_min(text, ingested_at) AS line
FROM classified WHERE status = 'valid' GROUP BY source_file, byte_offset"""


def split_by_punctuality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write delay records into one folder per punctuality category; the
    delay counters are collected during the same write and stored beside it."""
    out_dir = out_dir or work_dir(spark, "split_by_punctuality")
    records = _records(spark, data_dir).withColumn(
        "category", aggregates.punctuality_category(F.col("dep_delay"), F.col("arr_delay")))
    observation = Observation("delay_counters")
    observed = records.observe(observation, *aggregates.counter_metrics())
    _dealt(observed, spark, data_dir).write.mode("overwrite").partitionBy("category").parquet(f"{out_dir}/records")
    counters = [(name, int(value)) for name, value in observation.get.items() if value]
    spark.createDataFrame(counters, "counter string, value bigint").coalesce(1) \
        .write.mode("overwrite").parquet(f"{out_dir}/counters")
    back = spark.read.parquet(f"{out_dir}/records")
    return back.select(*FLIGHT_ID, "category", *DELAY_RECORD_COLUMNS)


SPLIT_BY_PUNCTUALITY_SQL = DELAY_RECORDS_SQL + """
SELECT source_file, byte_offset,
  CASE WHEN dep_delay > 0 AND arr_delay > 0 THEN 'DelayedDepDelayedArr'
       WHEN dep_delay > 0 THEN 'DelayedDepOnTimeArr'
       WHEN arr_delay > 0 THEN 'OnTimeDepDelayedArr'
       ELSE 'OnTimeDepOnTimeArr' END AS category,
  year, month, day_of_month, day_of_week, dep_delay, arr_delay, origin, dest, carrier
FROM delay_records"""


def delay_line(records: DataFrame) -> DataFrame:
    """The comma-separated text line of each delay record (``NA`` for nulls)."""
    return records.select(*FLIGHT_ID, to_line([
        F.col("year"), zero_pad(F.col("month"), 2), zero_pad(F.col("day_of_month"), 2),
        F.col("day_of_week"), F.col("dep_delay"), F.col("arr_delay"),
        F.col("origin"), F.col("dest"), F.col("carrier")]).alias("line"))


DELAY_LINE_SCHEMA = ("year int, month int, day_of_month int, day_of_week int, dep_delay int, "
                     "arr_delay int, origin string, dest string, carrier string")


def parse_delay_line(line) -> list:
    """The nine typed fields of a delay line, read with a fixed schema."""
    fields = F.split(line, ",", -1)
    names = [p.split()[0] for p in DELAY_LINE_SCHEMA.split(", ")]
    out = []
    for i, name in enumerate(names):
        raw = from_na(F.get(fields, i))
        out.append((strict_int(raw) if i < 6 else raw).alias(name))
    return out


def export_delay_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write delay records as text lines; returns each record's line."""
    out_dir = out_dir or work_dir(spark, "export_delay_lines")
    lines = delay_line(_records(spark, data_dir))
    lines.select("line").write.mode("overwrite").text(out_dir)
    return lines


EXPORT_DELAY_LINES_SQL = DELAY_RECORDS_SQL + """
SELECT source_file, byte_offset,
  concat_ws(',', CAST(year AS VARCHAR), lpad(CAST(month AS VARCHAR), 2, '0'),
    lpad(CAST(day_of_month AS VARCHAR), 2, '0'), CAST(day_of_week AS VARCHAR),
    CAST(dep_delay AS VARCHAR), CAST(arr_delay AS VARCHAR),
    coalesce(origin, 'NA'), coalesce(dest, 'NA'), coalesce(carrier, 'NA')) AS line
FROM delay_records"""


def read_delay_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed delay records from text files of delay lines."""
    return spark.read.text(path).select(*parse_delay_line(F.col("value")))


def read_delay_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the delay lines, each behind its file, offset and a tab, and read the
    files back into typed records with the fixed schema."""
    out_dir = out_dir or work_dir(spark, "read_delay_lines")
    keyed = F.concat_ws("\t", *FLIGHT_ID, "line")
    delay_line(_records(spark, data_dir)).select(keyed).write.mode("overwrite").text(out_dir)
    parts = spark.read.text(out_dir).select(F.split("value", "\t", 3).alias("part"))
    return parts.select(F.col("part")[0].alias("source_file"), F.col("part")[1].cast("long").alias("byte_offset"),
                        *parse_delay_line(F.col("part")[2]))


READ_DELAY_LINES_SQL = DELAY_RECORDS_SQL + "\nSELECT * FROM delay_records"


def clustered_flight_store(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 64) -> DataFrame:
    """Store the flights so that a filter on origin, month or carrier opens few files; returns what each filter costs."""
    out_dir = out_dir or work_dir(spark, "clustered_flight_store")
    clustering.write_clustered(flights(spark, data_dir), f"{out_dir}/flights", files)
    return clustering.filter_costs(spark, f"{out_dir}/flights")


def flight_warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load flights, airports and carriers as tables linked by keys that later loads keep.

    Run it again with the same ``out_dir`` to add what is new."""
    out_dir = out_dir or work_dir(spark, "flight_warehouse")
    warehouse.load_warehouse(flights(spark, data_dir), read_table(spark, data_dir, "airports"),
                             read_table(spark, data_dir, "carriers"), out_dir)
    return warehouse.read_linked_flights(spark, out_dir)


_FOLDED_SQL = "nullif(upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')), '')"

# The linked flights without their keys, whose numbers are free.
LINKED_FLIGHTS_SQL = FLIGHTS_SQL + f""",
an AS (SELECT {_FOLDED_SQL.format('iata')} AS code, max(replace(trim(airport), ',', '')) AS name FROM airports GROUP BY 1),
cn AS (SELECT {_FOLDED_SQL.format('code')} AS folded, max(upper(regexp_replace(description, '^[ \\t]+|[ \\t]+$', '', 'g'))) AS name
       FROM carriers GROUP BY 1)
SELECT source_file, byte_offset, {_FOLDED_SQL.format('f.origin')} AS origin, coalesce(o.name, '') AS origin_name,
       {_FOLDED_SQL.format('f.dest')} AS dest, coalesce(d.name, '') AS dest_name,
       {_FOLDED_SQL.format('f.carrier')} AS carrier, coalesce(c.name, 'UNKNOWN') AS carrier_name
FROM flights f LEFT JOIN an o ON o.code = {_FOLDED_SQL.format('f.origin')}
LEFT JOIN an d ON d.code = {_FOLDED_SQL.format('f.dest')} LEFT JOIN cn c ON c.folded = {_FOLDED_SQL.format('f.carrier')}"""
