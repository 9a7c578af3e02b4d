"""Filters, named predicates, routing to several outputs, unions and distinct."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A predicate maps a column of values to a boolean column.
Predicate = Callable[[Column], Column]

_PREDICATES: dict[str, Callable[..., Predicate]] = {}

#: Source rows whose outputs one task writes.
ROWS_PER_WRITER = 500_000


def register_predicate(name: str, factory: Callable[..., Predicate]) -> None:
    """Register a predicate factory under ``name``; factories take parameters
    (such as a value set) and return a column predicate."""
    _PREDICATES[name] = factory


def predicate(name: str, *args, **kwargs) -> Predicate:
    """The registered predicate ``name`` built with the given parameters."""
    return _PREDICATES[name](*args, **kwargs)


def in_set(values: Sequence[str]) -> Predicate:
    """True when the value is one of ``values`` (exact); null is false."""
    values = list(values)
    return lambda col: F.coalesce(col.isin(values), F.lit(False))


register_predicate("in_set", in_set)


def apply_predicate(col: Column, pred: Predicate, is_array: bool = False) -> Column:
    """The predicate on a value, or on an array: true when any element passes."""
    if is_array:
        return F.coalesce(F.exists(col, pred), F.lit(False))
    return pred(col)


def filter_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(col).isin(list(values)))


def filter_with_function(df: DataFrame, col: str, name: str, *args) -> DataFrame:
    """Rows accepted by the registered predicate ``name`` applied to ``col``."""
    return df.where(predicate(name, *args)(F.col(col)))


def group_any(df: DataFrame, key: str, col: str, pred: Predicate) -> DataFrame:
    """Per ``key`` (non-null): whether any row's ``col`` passes ``pred``, and the
    group's row count.  ``bool_or`` merges in the partial aggregate."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.bool_or(F.coalesce(pred(F.col(col)), F.lit(False))).alias("any_match"),
             F.count(F.lit(1)).alias("flights"))
    )


def filter_join_count(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      group: str, out: str = "joined") -> DataFrame:
    """Inner equi-join, then the joined rows counted per ``group`` of the left."""
    joined = left.join(right, left[left_key] == right[right_key], "inner")
    return joined.groupBy(left[group]).agg(F.count(F.lit(1)).alias(out))


def split_rows(df: DataFrame, conditions: dict[str, Column], otherwise: str = "other",
               keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, output) for every condition that holds; rows matching
    none go once to ``otherwise``.  A null condition does not hold."""
    names = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in conditions.items()]),
        lambda n: n.isNotNull())
    outputs = F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(otherwise)))
    cols = list(keep) if keep is not None else df.columns
    return df.select(F.explode(outputs).alias("output"), *cols)


def dealt_to_writers(df: DataFrame, n_rows: int, key: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``key`` for a write to one folder per output, by the number of its source rows.

    A writing task sorts its rows by output in memory.  Dealt out by output instead, most rows of a large table would
    meet in the task of the largest one."""
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_WRITER)), *key)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    return a.union(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once; nulls compare equal."""
    return df.distinct()


def register_sql_predicate(spark, name: str, fn, return_type: str = "boolean") -> None:
    """Register a Python predicate for use in SQL as ``name(value)``.

    It runs as an Arrow-batched pandas function: the slow path, for user code
    that no built-in expression can state; :func:`register_predicate` keeps
    built-in predicates on the JVM."""

    @F.pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(fn(v)) if v is not None else False)

    spark.udf.register(name, run)


def flat_map_rows(df: DataFrame, col: str, fn, element_type: str = "string", out: str = "item") -> DataFrame:
    """Apply a user function that returns zero or more values per row; one output
    row per value, beside the input columns.  Arrow-batched, for user code that
    built-in expressions (``explode`` of an expression) cannot state."""

    @F.pandas_udf(f"array<{element_type}>")
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: list(fn(v)) if v is not None else [])

    return df.select("*", F.explode(run(F.col(col))).alias(out))
