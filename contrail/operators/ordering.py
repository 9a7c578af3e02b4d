"""Total orders, positions in them, ordered pieces and key-sorted stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the total ``order``.

    A window over the whole table would run in one task.  Instead the table is
    range-partitioned and sorted by ``order``; each row's place is its index
    inside its partition plus the sizes of all earlier partitions, counted from
    one row per partition.  The sorted rows are checkpointed first, so the ids
    and the counts come from the same partition contents even if a task is
    retried.  Callers should end ``order`` with a unique key so that it splits
    evenly however many rows share a sort value."""
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    staged = sorted_rows.checkpoint(eager=True)
    starts = (
        staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
        .withColumn("_start", F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    placed = staged.join(F.broadcast(starts.select("_pid", "_first", "_start")), "_pid")
    position = (F.col("_start") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return placed.select(position.alias(name), *df.columns)


def month_weekday_order(tie_breakers: Sequence[str] = ("source_file", "byte_offset")) -> list[Column]:
    """Month ascending, then weekday descending, then the given tie-breakers."""
    return [F.col("month").asc(), F.col("day_of_week").desc(), *[F.col(c).asc() for c in tie_breakers]]


def sort_month_weekday(records: DataFrame) -> DataFrame:
    """Delay records in month-ascending, weekday-descending order with positions."""
    return with_position(records, month_weekday_order())


def range_piece(month: Column, day_of_week: Column, n: int, key_range: int = 84) -> Column:
    """The piece of a record under the fixed key-range rule.

    With ``i = (month - 1) * 7 + (7 - weekday)`` the piece is
    ``min(i div (key_range div n), n - 1)``, or ``i`` when ``n > key_range``."""
    i = (month - 1) * 7 + (7 - day_of_week)
    if n > key_range:
        return i.cast("int")
    width = key_range // n
    return F.least(F.floor(i / width), F.lit(n - 1)).cast("int")


def sorted_pieces(records: DataFrame, n: int = 12, key_range: int = 84) -> DataFrame:
    """Records with their ``piece``, range-partitioned by (piece, order) and sorted
    inside partitions, so that writing with ``partitionBy('piece')`` leaves each
    piece's files in order and spreads large pieces over several tasks."""
    with_piece = records.withColumn("piece", range_piece(F.col("month"), F.col("day_of_week"), n, key_range))
    order = [F.col("piece").asc(), *month_weekday_order()]
    return with_piece.repartitionByRange(*order).sortWithinPartitions(*order)


def write_key_sorted(df: DataFrame, path: str, key: str, tie_breakers: Sequence[str]) -> None:
    """Store ``df`` range-partitioned and sorted by ``key`` (duplicates allowed), so
    each file covers a key range and Parquet min/max statistics let key filters
    skip files and row groups."""
    order = [key, *tie_breakers]
    (df.where(F.col(key).isNotNull())
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))


def first_per_key(stored: DataFrame, keys: DataFrame, key: str, key_out: str,
                  tie_breakers: Sequence[str]) -> DataFrame:
    """For each requested key present in ``stored``, the row with the smallest
    ``tie_breakers``.  ``max_by``/``min_by`` merge map-side, so a hot key costs
    one row per map task in the shuffle."""
    wanted = keys.select(F.col(key_out).alias(key)).distinct()
    matched = stored.join(wanted, key, "left_semi")
    best = matched.groupBy(key).agg(
        F.min_by(F.struct(*stored.columns), F.struct(*tie_breakers)).alias("_row"))
    return best.select(F.col(key).alias(key_out), "_row.*")


def top_n(df: DataFrame, key: str, value: str, n: int, total: str = "total") -> DataFrame:
    """The ``n`` keys with the largest summed ``value``, ties by key, ranked from 1.

    The sum is exact over all rows; the limit then runs as a per-partition
    top-n followed by a merge of at most ``n`` rows per partition."""
    sums = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()) \
        .groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(total))
    order = [F.col(total).desc(), F.col(key).asc()]
    top = sums.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, total)
