"""Dense matrix product of a row table with a column table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dot(a, b):
    """Dot product of two double arrays in index order (a missing entry is 0)."""
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def matrix_multiply(a_rows: DataFrame, b_cols: DataFrame) -> DataFrame:
    """``(row_idx, col_idx, value)`` for every row of A (``row_idx``, ``vals``) and
    column of B (``col_idx``, ``vals``): value is the dot product of the two.

    A dense product has one cell for each pair of row and column, so the two
    tables are crossed.  Spark sends B to every task while it is small, and
    otherwise pairs partitions of A with partitions of B."""
    b = b_cols.select("col_idx", F.col("vals").alias("b_vals"))
    return a_rows.select("row_idx", F.col("vals").alias("a_vals")).crossJoin(b).select(
        "row_idx", "col_idx", dot(F.col("a_vals"), F.col("b_vals")).alias("value"))
