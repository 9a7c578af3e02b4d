"""The size of the batches in which texts go to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT, LIMIT = "67108864b", "8m"


def limit_batches(spark: SparkSession) -> None:
    """Send at most 8 MB of text at a time, so that long documents don't fill a worker's memory.

    Applies to the session; a limit that the session already sets stays."""
    if spark.conf.get(SETTING, DEFAULT) == DEFAULT:
        spark.conf.set(SETTING, LIMIT)
