"""Delay records in XML, SequenceFile and Avro form.

The nine-field delay record is written and read with fixed schemas; nothing is
inferred from the files."""

from __future__ import annotations

import json
import re
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import strict_int, to_line, zero_pad

# --- XML ---------------------------------------------------------------------

# Element names of a delay record inside <recs><rec>...</rec></recs>.
XML_ROOT, XML_ROW = "recs", "rec"
XML_FIELDS = ["key", "year", "month", "date", "dayofweek", "depdelay", "arrdelay", "origin", "destination", "carrier"]

XML_READ_SCHEMA = ("key bigint, year int, month string, date string, dayofweek int, depdelay int, arrdelay int, "
                   "origin string, destination string, carrier string")

# Every element as text, for lenient parsing of landed files.
XML_TEXT_FIELDS = ", ".join(f"{f}: string" for f in XML_FIELDS[1:])


def xml_records(records: DataFrame, key: str = "byte_offset") -> DataFrame:
    """Delay records in XML element form: ``key``, 2-digit month and date."""
    return records.select(
        "source_file", F.col(key).cast("long").alias("key"), "year",
        zero_pad(F.col("month"), 2).alias("month"), zero_pad(F.col("day_of_month"), 2).alias("date"),
        F.col("day_of_week").alias("dayofweek"), F.col("dep_delay").alias("depdelay"),
        F.col("arr_delay").alias("arrdelay"), "origin", F.col("dest").alias("destination"), "carrier")


def write_xml_by_file(records: DataFrame, path: str) -> None:
    """One well-formed XML document per ``source_file``, under
    ``source_file=<name>/``.  Spark's writer escapes text and leaves null values
    out of their record.  A source file's records go to one task, so each
    folder holds a single document."""
    (xml_records(records)
     .repartition("source_file").sortWithinPartitions("source_file", "key")
     .write.mode("overwrite").partitionBy("source_file").format("xml")
     .option("rootTag", XML_ROOT).option("rowTag", XML_ROW).save(path))


def read_xml_records(spark: SparkSession, path: str) -> DataFrame:
    """Delay records from XML files written by :func:`write_xml_by_file`."""
    back = (spark.read.format("xml").option("rowTag", XML_ROW).schema(XML_READ_SCHEMA).load(path))
    return back.select("source_file", *XML_FIELDS)


#: Elements of a record that hold whole numbers.
XML_NUMBERS = ["year", "month", "date", "dayofweek", "depdelay", "arrdelay"]


def _root_of(document: str | None) -> ElementTree.Element | None:
    """The root of a document that is well-formed from its first to its last sign, else none."""
    try:
        return None if document is None else ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None


@F.arrow_udf(T.BooleanType())
def well_formed(documents: pa.Array) -> pa.Array:
    """Whether a whole document is well-formed; Spark's own parser stops at the end of the root."""
    return pa.array([_root_of(d) is not None for d in documents.to_pylist()], pa.bool_())


def xml_report(docs: DataFrame, record_tag: str = XML_ROW) -> DataFrame:
    """Per document (``file_name``, ``content``): whether it is well-formed, its record elements directly under the root,
    and how many of these lack a number.

    The number is missing if an element of ``XML_NUMBERS`` is absent or not a sign and digits; of a repeated element the
    first counts.  A document that is not well-formed has no records."""
    number = re.compile(r"\s*[+-]?[0-9]+\s*").fullmatch

    def counts(document: str | None) -> tuple[bool, int, int]:
        root = _root_of(document)
        records = [] if root is None else [e for e in root if e.tag == record_tag]
        text = lambda e: "" if e is None else "".join(e.itertext())
        return root is not None, len(records), sum(not all(number(text(r.find(n))) for n in XML_NUMBERS) for r in records)

    @F.pandas_udf("well_formed boolean, records long, bad_numbers long")
    def counted(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts(d) for d in documents], columns=["well_formed", "records", "bad_numbers"])

    return docs.select("file_name", counted("content").alias("found")).select("file_name", "found.*")


def _parsed_documents(docs: DataFrame, name: str, content: str, row_tag: str) -> DataFrame:
    """``file_name``, ``content`` and the array ``records`` of each well-formed document."""
    options = {"ignoreSurroundingSpaces": "true"}
    return (docs.where(well_formed(content)).select(
        F.col(name).alias("file_name"), F.from_xml(content, f"`{row_tag}` array<struct<{XML_TEXT_FIELDS}>>", options).alias("doc"))
        .select("file_name", F.col(f"doc.`{row_tag}`").alias("records")))


def parse_xml_documents(docs: DataFrame, name: str = "file_name", content: str = "content",
                        row_tag: str = XML_ROW) -> DataFrame:
    """Typed delay records from XML document text, one row per ``row_tag`` element,
    keyed by file and 0-based record position.

    A document that is not well-formed gives no records (see
    :func:`malformed_xml_documents`).  Values are decoded and trimmed; a number
    that is not sign-and-digits (``'7.0'``) is null, and so is empty text."""
    recs = (_parsed_documents(docs, name, content, row_tag)
            .select("file_name", F.posexplode("records").alias("position", "r")))
    value = lambda c: F.trim(F.col(f"r.{c}"))
    return recs.select(
        "file_name", F.col("position").cast("long").alias("position"),
        *[strict_int(value(c)).alias(c) for c in XML_NUMBERS],
        *[F.when(value(c) != "", value(c)).alias(c) for c in ["origin", "destination", "carrier"]])


def malformed_xml_documents(docs: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """``file_name`` and ``bytes`` of the documents that are not well-formed."""
    return docs.where(~well_formed(content)).select(
        F.col(name).alias("file_name"), F.octet_length(content).cast("long").alias("bytes"))


# --- SequenceFile -------------------------------------------------------------

RECORD_VALUE_FIELDS = ["year", "month", "date", "dayofweek", "depdelay", "arrdelay", "origin", "destination", "carrier"]
RECORD_VALUE_SCHEMA = ("year int, month int, date int, dayofweek int, depdelay int, arrdelay int, "
                       "origin string, destination string, carrier string")


def write_sequence(pairs: DataFrame, path: str, codec: str | None = None) -> None:
    """Store ``(key, value)`` text pairs as Hadoop SequenceFiles (Text, Text),
    optionally block-compressed with the given Hadoop codec class."""
    pairs.select("key", "value").rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path, codec)


def read_sequence(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` text pairs from SequenceFiles."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key string, value string")


def record_pairs(records: DataFrame) -> DataFrame:
    """Keyed delay records as text pairs: key ``file:position``, value the nine
    fields as JSON (nulls kept)."""
    return records.select(
        F.concat_ws(":", F.col("file_name"), F.col("position").cast("string")).alias("key"),
        F.to_json(F.struct(*RECORD_VALUE_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def pairs_to_records(pairs: DataFrame) -> DataFrame:
    parsed = pairs.select("key", F.from_json("value", RECORD_VALUE_SCHEMA).alias("v"))
    return parsed.select("key", *[F.col(f"v.{c}").alias(c) for c in RECORD_VALUE_FIELDS])


def record_text_line(records: DataFrame) -> DataFrame:
    """``key``, a tab, then the nine fields joined by commas (``NA`` for null)."""
    return records.select("key", F.concat(F.col("key"), F.lit("\t"),
                                          to_line([F.col(c) for c in RECORD_VALUE_FIELDS])).alias("line"))


# --- Avro ---------------------------------------------------------------------

# The delay record as an Avro value.  Text fields are unions with null so that a
# flight with a missing code is stored rather than rejected.
FLIGHT_DELAY_AVRO = {
    "namespace": "contrail.avro", "type": "record", "name": "FlightDelay",
    "fields": [
        {"name": "year", "type": "int"},
        {"name": "month", "type": "int"},
        {"name": "date", "type": "int"},
        {"name": "dayOfWeek", "type": "int"},
        {"name": "depDelay", "type": ["int", "null"]},
        {"name": "arrDelay", "type": ["int", "null"]},
        {"name": "origin", "type": ["string", "null"]},
        {"name": "destination", "type": ["string", "null"]},
        {"name": "carrier", "type": ["string", "null"]},
    ],
}
PAIR_AVRO = {
    "namespace": "contrail.avro", "type": "record", "name": "FlightDelayPair",
    "fields": [{"name": "key", "type": "null"}, {"name": "value", "type": FLIGHT_DELAY_AVRO}],
}
AVRO_VALUE_FIELDS = [f["name"] for f in FLIGHT_DELAY_AVRO["fields"]]


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name: ``avro`` where it is registered, else the
    built-in module's file format class."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
    except Exception:
        return "avro"
    return "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro_pairs(flights: DataFrame, path: str) -> None:
    """Key-value Avro files: a null key and the nine-field delay record."""
    value = F.struct(
        F.col("year").alias("year"), F.col("month").alias("month"), F.col("day_of_month").alias("date"),
        F.col("day_of_week").alias("dayOfWeek"), F.col("dep_delay").alias("depDelay"),
        F.col("arr_delay").alias("arrDelay"), F.col("origin").alias("origin"),
        F.col("dest").alias("destination"), F.col("carrier").alias("carrier"))
    pairs = flights.select(F.lit(None).alias("key"), value.alias("value"))
    (pairs.write.mode("overwrite").format(avro_format(flights.sparkSession))
     .option("avroSchema", json.dumps(PAIR_AVRO)).save(path))


def read_avro_values(spark: SparkSession, path: str) -> DataFrame:
    """The record values of key-value Avro files."""
    back = spark.read.format(avro_format(spark)).load(path)
    return back.select(*[F.col(f"value.{c}").alias(c) for c in AVRO_VALUE_FIELDS])


def read_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed delay records from landed XML files under ``path``, keyed by file
    and 0-based record position, with the same lenient parsing as
    :func:`parse_xml_documents`.  One task per file."""
    docs = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    return parse_xml_documents(docs)
