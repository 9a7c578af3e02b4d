"""Text and delimited files: lines with byte offsets, landed on-time files,
dimension CSVs, and typed delimited rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import to_line

AIRPORT_SCHEMA = T.StructType([
    T.StructField("iata", T.StringType()), T.StructField("airport", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])
CARRIER_SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("description", T.StringType())])
DIMENSION_SCHEMAS = {"airports": AIRPORT_SCHEMA, "carriers": CARRIER_SCHEMA}


COMPRESSED = r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate|xz)$"


def scan_text(spark: SparkSession, path: str, offsets: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` (searched recursively) with their
    file (``source_file``).

    With ``offsets`` each line also gets ``byte_offset``, where its first byte
    sits in its file (in the unpacked text of a compressed one), and ``line_no``
    (0-based).  Large files are read in pieces by many tasks: a first pass adds up
    the lines and bytes of each piece, which says where the next one starts, and
    lines are then counted within their piece.  A final line feed adds no empty
    line; a carriage return before a line feed stays in the line.  A byte order
    mark at the start of a file is no part of its first line."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if not offsets:
        return reader.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                                        F.col("value").alias("line"))
    lines = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        (F.octet_length("value") + 1).cast("long").alias("length"))
    pieces = lines.groupBy("source_file", "file_size", "piece").agg(F.sum("length").alias("length"), F.count(F.lit(1)).alias("n"))
    file = Window.partitionBy("source_file")
    before = file.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # The reader skips a mark of three bytes, so that many are missing (the last line may lack its line feed).
    mark = (F.sum("length").over(file) - F.col("file_size")).isin(-3, -2) & ~F.col("source_file").rlike(COMPRESSED)
    starts = pieces.select("source_file", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
                           F.coalesce(F.sum("length").over(before), F.lit(0)).alias("bytes_before"),
                           F.when(mark, 3).otherwise(0).alias("mark"))
    earlier = Window.partitionBy("source_file", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("nth", F.count("place").over(earlier)).withColumn(
        "behind", F.coalesce(F.sum("length").over(earlier), F.lit(0))).join(starts, ["source_file", "piece"])
    line_no, offset = F.col("lines_before") + F.col("nth"), F.col("bytes_before") + F.col("behind")
    return counted.select("source_file", (offset + F.col("mark")).alias("byte_offset"), line_no.alias("line_no"), "line", "modified")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed on-time files as raw line rows (source_file, byte_offset, line,
    ingested_at), ready for :func:`contrail.sources.flight_lines.parse_flights`.
    The receipt time is the file's modification time."""
    rows = scan_text(spark, path, offsets=True)
    return rows.select("source_file", "byte_offset", "line", F.col("modified").alias("ingested_at"))


def read_dimension(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """An airports or carriers CSV with a header line and quoted fields (commas
    inside quotes kept), read with its fixed schema."""
    return spark.read.schema(DIMENSION_SCHEMAS[kind]).csv(path, header=True, quote='"', escape='"')


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Typed rows of delimited text without quoting, with a given schema."""
    return spark.read.schema(schema).csv(path, sep=sep, quote="", header=False)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """One text line per row: the fields joined by ``sep``, nulls as ``NA``."""
    df.select(to_line([F.col(c) for c in df.columns], sep).alias("value")).write.mode("overwrite").text(path)


def split_key_value(lines: DataFrame, col: str = "value") -> DataFrame:
    """``key`` and ``value`` of tab-separated key-value lines (split at the first tab)."""
    parts = F.split(F.col(col), "\t", 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
