"""Format conversion jobs: XML, SequenceFile, Avro, zip archives, download plans.

Writing jobs put their files under ``out_dir`` (default: a new folder under
``spark.checkpoint.dir``) and return what a reader gets back from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import to_line
from contrail.operators.flights import delay_records
from contrail.plans.common import DELAY_RECORDS_SQL, FLIGHTS_SQL, flights
from contrail.session import work_dir
from contrail.sources import archives, downloads, formats
from contrail.sources.tables import read_table


def flights_to_xml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write delay records as one XML document per source file, keyed by byte
    offset; returns the records parsed back from the files."""
    out_dir = out_dir or work_dir(spark, "flights_to_xml")
    formats.write_xml_by_file(delay_records(flights(spark, data_dir)), out_dir)
    return formats.read_xml_records(spark, out_dir)


FLIGHTS_TO_XML_SQL = DELAY_RECORDS_SQL + """
SELECT source_file, byte_offset AS key, year, lpad(CAST(month AS VARCHAR), 2, '0') AS month,
  lpad(CAST(day_of_month AS VARCHAR), 2, '0') AS date, day_of_week AS dayofweek, dep_delay AS depdelay,
  arr_delay AS arrdelay, origin, dest AS destination, carrier
FROM delay_records"""


def xml_to_delay_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the typed delay records of the landed XML files, keyed by file and
    position, under ``out_dir``/records and the files that are not well-formed
    under ``out_dir``/malformed; returns the stored records."""
    out_dir = out_dir or work_dir(spark, "xml_to_delay_records")
    docs = read_table(spark, data_dir, "delay_xml")
    records = formats.parse_xml_documents(docs)
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    formats.malformed_xml_documents(docs).write.mode("overwrite").parquet(f"{out_dir}/malformed")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records")


def _xml_int(field: str) -> str:
    v = f"regexp_extract(x, '<{field}>\\s*([^<]*?)\\s*</{field}>', 1)"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END")


def _xml_text(field: str) -> str:
    v = f"regexp_extract(x, '<{field}>\\s*([^<]*?)\\s*</{field}>', 1)"
    return f"CASE WHEN {v} <> '' THEN {v} END"


_XML_RECORDS_SQL = f"""WITH recs AS (
  SELECT file_name, unnest(regexp_extract_all(content, '(?s)<rec(?:\\s[^>]*)?>.*?</rec>')) AS x,
         unnest(range(len(regexp_extract_all(content, '(?s)<rec(?:\\s[^>]*)?>.*?</rec>')))) AS position
  FROM delay_xml WHERE regexp_matches(content, '</recs>\\s*$')
),
xml_records AS (
  SELECT file_name, position::BIGINT AS position,
    {", ".join(f"{_xml_int(c)} AS {c}" for c in ["year", "month", "date", "dayofweek", "depdelay", "arrdelay"])},
    {", ".join(f"{_xml_text(c)} AS {c}" for c in ["origin", "destination", "carrier"])}
  FROM recs
)"""

XML_TO_DELAY_RECORDS_SQL = _XML_RECORDS_SQL + "\nSELECT * FROM xml_records"


def xml_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, record_tag: str = "rec") -> DataFrame:
    """Per XML delay file, whether it is well-formed, its records and those with unusable numbers, stored as a table."""
    out_dir = out_dir or work_dir(spark, "xml_delivery_report")
    formats.xml_report(read_table(spark, data_dir, "delay_xml"), record_tag).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def delay_records_to_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              codec: str | None = "org.apache.hadoop.io.compress.DefaultCodec") -> DataFrame:
    """Store the XML-derived records as SequenceFile pairs (key ``file:position``,
    value the record as JSON); returns the records read back."""
    out_dir = out_dir or work_dir(spark, "delay_records_to_sequence")
    formats.write_sequence(formats.record_pairs(xml_to_delay_records(spark, data_dir)), out_dir, codec)
    return formats.pairs_to_records(formats.read_sequence(spark, out_dir))


DELAY_RECORDS_TO_SEQUENCE_SQL = _XML_RECORDS_SQL + """
SELECT file_name || ':' || position AS key, year, month, date, dayofweek, depdelay, arrdelay,
       origin, destination, carrier FROM xml_records"""


def sequence_to_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the stored SequenceFile records and write them as text lines."""
    out_dir = out_dir or work_dir(spark, "sequence_to_text")
    delay_records_to_sequence(spark, data_dir, f"{out_dir}/sequence")
    records = formats.pairs_to_records(formats.read_sequence(spark, f"{out_dir}/sequence"))
    lines = formats.record_text_line(records).checkpoint(eager=True)
    lines.select("line").write.mode("overwrite").text(f"{out_dir}/text")
    return lines


SEQUENCE_TO_TEXT_SQL = _XML_RECORDS_SQL + """
SELECT file_name || ':' || position AS key,
  file_name || ':' || position || chr(9) || concat_ws(',',
    coalesce(CAST(year AS VARCHAR), 'NA'), coalesce(CAST(month AS VARCHAR), 'NA'),
    coalesce(CAST(date AS VARCHAR), 'NA'), coalesce(CAST(dayofweek AS VARCHAR), 'NA'),
    coalesce(CAST(depdelay AS VARCHAR), 'NA'), coalesce(CAST(arrdelay AS VARCHAR), 'NA'),
    coalesce(origin, 'NA'), coalesce(destination, 'NA'), coalesce(carrier, 'NA')) AS line
FROM xml_records"""


def flights_to_avro(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every flight as a key-value Avro pair (null key, delay record value);
    returns the values read back."""
    out_dir = out_dir or work_dir(spark, "flights_to_avro")
    formats.write_avro_pairs(flights(spark, data_dir), out_dir)
    return formats.read_avro_values(spark, out_dir)


FLIGHTS_TO_AVRO_SQL = FLIGHTS_SQL + """
SELECT year, month, day_of_month AS date, day_of_week AS dayOfWeek, dep_delay AS depDelay,
       arr_delay AS arrDelay, origin, dest AS destination, carrier FROM flights"""


def avro_to_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the flight Avro files and write text lines without the carrier:
    year, month, date, weekday, arrival delay, departure delay, origin, destination."""
    out_dir = out_dir or work_dir(spark, "avro_to_text")
    flights_to_avro(spark, data_dir, f"{out_dir}/avro")
    values = formats.read_avro_values(spark, f"{out_dir}/avro")
    lines = values.select(to_line([F.col(c) for c in ["year", "month", "date", "dayOfWeek", "arrDelay",
                                                      "depDelay", "origin", "destination"]]).alias("line"))
    lines.write.mode("overwrite").text(f"{out_dir}/text")
    return spark.read.text(f"{out_dir}/text").select(F.col("value").alias("line"))


AVRO_TO_TEXT_SQL = FLIGHTS_SQL + """
SELECT concat_ws(',', CAST(year AS VARCHAR), CAST(month AS VARCHAR), CAST(day_of_month AS VARCHAR),
  CAST(day_of_week AS VARCHAR), coalesce(CAST(arr_delay AS VARCHAR), 'NA'),
  coalesce(CAST(dep_delay AS VARCHAR), 'NA'), coalesce(origin, 'NA'), coalesce(dest, 'NA')) AS line
FROM flights"""


def archives_to_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expand every zip archive into named entries stored as blobs, sorted by
    (archive, entry); unreadable archives are written to a report beside them."""
    out_dir = out_dir or work_dir(spark, "archives_to_entries")
    expanded = archives.expand_archives(read_table(spark, data_dir, "delay_archives")).checkpoint(eager=True)
    archives.unreadable(expanded).write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    (archives.entries(expanded).repartitionByRange("archive_name", "entry_name")
     .sortWithinPartitions("archive_name", "entry_name")
     .write.mode("overwrite").parquet(f"{out_dir}/entries"))
    return spark.read.parquet(f"{out_dir}/entries").select("archive_name", "entry_name", "size", "content")


def archive_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flight lines found in the archives' ``.csv`` entries, parsed with the
    landed-file rules; ``line_no`` is 1-based within the entry."""
    return archives.flight_lines(archives.expand_archives(read_table(spark, data_dir, "delay_archives")))


def download_plan(spark: SparkSession, data_dir: str, present: Iterable[str] = ()) -> DataFrame:
    """Target name and fetch, present, collision or no_name status per URL."""
    return downloads.download_plan(read_table(spark, data_dir, "url_manifest"), present)


DOWNLOAD_PLAN_SQL = """
WITH u AS (
  SELECT regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url, entry_id FROM url_manifest
),
d AS (
  SELECT url, min(entry_id) AS first_entry_id, regexp_extract(url, '[^/]*$', 0) AS name
  FROM u WHERE url <> '' GROUP BY url
)
SELECT url, first_entry_id, name,
  CASE WHEN name = '' THEN 'no_name'
       WHEN url = min(url) OVER (PARTITION BY name) THEN 'fetch' ELSE 'collision' END AS status
FROM d"""
