"""What landed files and dimension tables lack or change between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def redelivery_audit(lines: DataFrame) -> DataFrame:
    """For each delivery of a file after its first: the lines unchanged, changed, added and removed since the last one.

    A delivery is the rows of one ``source_file`` and ``ingested_at``.  Each line is handed to its own delivery and to
    the next one of the file, so one aggregate by byte offset compares the two without a self-join."""
    order = Window.partitionBy("source_file").orderBy("ingested_at")
    schedule = lines.select("source_file", "ingested_at").distinct().select(
        "source_file", "ingested_at", F.lag("ingested_at").over(order).alias("previous"),
        F.lead("ingested_at").over(order).alias("next"))
    schedule = schedule.where("previous is not null or next is not null")
    own = F.struct(F.col("ingested_at").alias("at"), F.col("previous").alias("since"), F.col("line").alias("new"),
                   F.lit(None).cast("string").alias("old"))
    handed = F.struct(F.col("next").alias("at"), F.col("ingested_at").alias("since"),
                      F.lit(None).cast("string").alias("new"), F.col("line").alias("old"))
    both = (lines.join(schedule, ["source_file", "ingested_at"])
            .select("source_file", "byte_offset", F.inline(F.array(own, handed)))
            .where("at is not null and since is not null")
            .groupBy("source_file", "at", "since", "byte_offset").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    return (both.groupBy("source_file", F.col("at").alias("ingested_at"), F.col("since").alias("previous_ingested_at"))
            .agg(F.count_if(F.col("new") == F.col("old")).alias("unchanged"),
                 F.count_if(F.col("new") != F.col("old")).alias("changed"),
                 F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed")))


def _folded(code: Column) -> Column:
    return F.upper(F.regexp_replace(code, r"\A\s+|\s+\z", ""))


def dimension_gaps(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airport and carrier codes of flights that the dimension tables lack, with the flights and files that use them.

    Codes match without regard to case and outer white space.  A flight between two spellings of one airport counts
    once."""
    entry = lambda dimension, code: F.struct(F.lit(dimension).alias("dimension"), _folded(F.col(code)).alias("code"))
    used = (flights.select("source_file", F.explode(F.array_distinct(F.array(
                entry("airport", "origin"), entry("airport", "dest"), entry("carrier", "carrier")))).alias("use"))
            .select("source_file", "use.*").where("code != ''"))
    known = airports.select(entry("airport", "iata").alias("k")).union(
        carriers.select(entry("carrier", "code").alias("k"))).select("k.*")
    by_file = used.groupBy("dimension", "code", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (by_file.groupBy("dimension", "code").agg(F.sum("n").alias("flights"), F.count("source_file").alias("files"))
            .join(known, ["dimension", "code"], "left_anti"))
