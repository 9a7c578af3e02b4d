"""Linked reporting tables: flights that refer to their airports and carriers by lasting keys.

A dimension is an append-only table of ``key``, ``code``, ``name`` and ``load``.  A load adds a row for each new code, and
one for each code with a new name; the row of the latest load counts.  No key ever changes, so flights stored by earlier
loads stay valid, and a load that was stopped is made good by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import display_name, folded_code, strip_commas
from contrail.operators.ordering import with_position
from contrail.streaming.ingest import add_flights, read_stored

#: The key of flights without a code.
NO_CODE = 0
DIMENSION_SCHEMA = "key long, code string, name string, load long"
#: The dimension that each code column of a flight refers to.
REFERENCES = {"origin": "airports", "dest": "airports", "carrier": "carriers"}
#: The name of a code that its dimension does not name.
UNNAMED = {"airports": "", "carriers": "UNKNOWN"}


def dimension(spark: SparkSession, path: str) -> DataFrame:
    """The current ``key``, ``code`` and ``name`` of a stored dimension."""
    rows = read_stored(spark, path, DIMENSION_SCHEMA)
    return rows.groupBy("key").agg(F.max_by(F.struct("code", "name"), "load").alias("row")).select("key", "row.*")


def load_dimension(codes: DataFrame, path: str, unnamed: str) -> None:
    """Add the new codes and names of ``codes`` (``code``, ``name``) to the dimension at ``path``.

    A code may come in many rows; its greatest name counts, and ``unnamed`` if all are null.  Null codes share the row of
    key 0.  New codes are numbered in order after the highest key."""
    spark = codes.sparkSession
    stored = dimension(spark, path).withColumnRenamed("name", "old_name").checkpoint()
    last = read_stored(spark, path, DIMENSION_SCHEMA).agg(
        F.coalesce(F.max("key"), F.lit(NO_CODE)).alias("key"), F.coalesce(F.max("load"), F.lit(0)).alias("load")).first()
    named = (codes.where("code is not null").groupBy("code")
             .agg(F.coalesce(F.max("name"), F.lit(unnamed)).alias("name")).join(stored, "code", "left").checkpoint())
    added = with_position(named.where("key is null").select("code", "name"), [F.col("code")], "place").select(
        (F.col("place") + last["key"]).alias("key"), "code", "name")
    renamed = named.where("key is not null and name <> old_name").select("key", "code", "name")
    no_code = spark.createDataFrame([(NO_CODE, None, unnamed)], "key long, code string, name string").join(
        stored, "key", "left_anti")
    (added.unionByName(renamed).unionByName(no_code).withColumn("load", F.lit(last["load"] + 1).cast("long"))
     .hint("rebalance").write.mode("append").parquet(path))


def load_warehouse(flights: DataFrame, airports: DataFrame, carriers: DataFrame, root: str) -> None:
    """Bring the tables ``flights``, ``airports`` and ``carriers`` under ``root`` up to date.

    The dimensions hold every code that flights use, whether the dimension tables name it or not.  They are written
    first, so a stored flight always finds its keys.  Flights that are stored already stay as they are."""
    spark = flights.sparkSession
    flights = flights.checkpoint()
    named = {"airports": airports.select(folded_code(F.col("iata")).alias("code"),
                                         strip_commas(F.trim("airport")).alias("name")),
             "carriers": carriers.select(folded_code(F.col("code")).alias("code"),
                                         display_name(F.col("description")).alias("name"))}
    for column, table in REFERENCES.items():
        used = flights.select(folded_code(F.col(column)).alias("code"), F.lit(None).cast("string").alias("name")).distinct()
        named[table] = named[table].unionByName(used)
    for table, codes in named.items():
        load_dimension(codes, f"{root}/{table}", UNNAMED[table])
    linked = flights
    for column, table in REFERENCES.items():
        keys = dimension(spark, f"{root}/{table}").select(F.col("code").alias("own_code"), F.col("key").alias("own_key"))
        linked = (linked.join(keys, folded_code(F.col(column)) == F.col("own_code"), "left")
                  .withColumn(f"{column}_key", F.coalesce("own_key", F.lit(NO_CODE).cast("long")))
                  .drop("own_code", "own_key", column))
    add_flights(linked, f"{root}/flights")


def read_linked_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every stored flight with the keys, codes and names of its airports and carrier."""
    flights = spark.read.parquet(f"{root}/flights")
    columns = ["source_file", "byte_offset"]
    for column, table in REFERENCES.items():
        flights = flights.join(dimension(spark, f"{root}/{table}").toDF(f"{column}_key", column, f"{column}_name"),
                               f"{column}_key")
        columns += [f"{column}_key", column, f"{column}_name"]
    return flights.select(columns)
