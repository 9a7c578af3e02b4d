"""A test whether a row's id may be in a table of ids, made before any row is moved.

The ids set bits of a bitmap of fixed size, which every task gets.  Rows whose bit is not set need not meet the table in a
join.  Some rows pass by chance, the more the fuller the bitmap, so a join decides in the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 8 MB, which tell some ten million ids well from others.
BITS = 1 << 26


def place(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(BITS)) + 1


def marked(rows: DataFrame, ids: DataFrame, node: str) -> DataFrame:
    """``rows`` with ``may_be_in``: whether the value of column ``node`` may be among the values of the one column of
    ``ids``; never false for one that is.

    Spark's own functions read the bitmap, so texts beside the id wait for no Python worker."""
    at = place(F.col(ids.columns[0]))
    bitmap = (ids.groupBy(F.bitmap_bucket_number(at).alias("bitmap_row"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))
    own = place(F.col(node))
    bit = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == F.col("bitmap_row"), "left")
            .select(*rows.columns, is_set.alias("may_be_in")))
