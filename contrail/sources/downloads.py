"""Bulk download from a table of URLs: planning their file names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_NAME, PRESENT, FETCH, COLLISION = "no_name", "present", "fetch", "collision"


def download_plan(manifest: DataFrame, present: Iterable[str] = (), url: str = "url",
                  entry_id: str = "entry_id") -> DataFrame:
    """One row per distinct trimmed, non-blank URL: its first entry id, the file
    name (text after the last '/', query string kept) and a status.

    ``no_name`` when the name is empty, ``present`` when already on disk, else
    ``fetch`` for the smallest URL sharing the name and ``collision`` for the
    rest.  The winner per name comes from an aggregate (merged map-side), not a
    window, so a name shared by very many URLs costs nothing extra."""
    trimmed = manifest.select(F.regexp_replace(F.col(url), r"\A\s+|\s+\z", "").alias("url"),
                              F.col(entry_id).alias("entry_id"))
    urls = (trimmed.where(F.col("url") != "")
            .groupBy("url").agg(F.min("entry_id").alias("first_entry_id"))
            .withColumn("name", F.regexp_extract("url", r"[^/]*\z", 0)))
    winners = urls.where(F.col("name") != "").groupBy("name").agg(F.min("url").alias("winner"))
    present = list(present)
    status = (F.when(F.col("name") == "", F.lit(NO_NAME))
              .when(F.col("name").isin(present) if present else F.lit(False), F.lit(PRESENT))
              .when(F.col("url") == F.col("winner"), F.lit(FETCH))
              .otherwise(F.lit(COLLISION)))
    return urls.join(winners, "name", "left").select("url", "first_entry_id", "name", status.alias("status"))
