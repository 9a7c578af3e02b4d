"""A flight store whose files each cover a small part of several columns, so that a filter on any of them skips most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.flight_lines import KEY

#: Bits of each column's place that take part in the order of the files.
BITS = 8


def month_text() -> Column:
    return F.format_string("%04d-%02d", "year", "month")


#: What the store is ordered by, all at once.
FILTERS = {"origin": F.col, "month": lambda _: month_text(), "carrier": F.col}


def interleaved(places: list[Column]) -> Column:
    """The bits of several numbers in turn, the highest ones first: neighbours in this order are near in all columns."""
    bits = [F.shiftleft(F.getbit(p, F.lit(b)).cast("long"), b * len(places) + i)
            for i, p in enumerate(places) for b in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def write_clustered(flights: DataFrame, path: str, files: int) -> None:
    """Store ``flights`` in about ``files`` files along a space-filling curve through origin, month and carrier.

    A value's place in its column is the share of flights before it, so each bit halves the flights, not the values.  The
    places come from one row for each value; a missing value comes first."""
    flights = flights.withColumns({f"_{name}": of(name) for name, of in FILTERS.items()}).checkpoint()
    placed = flights
    for name in FILTERS:
        values = flights.groupBy(f"_{name}").agg(F.count(F.lit(1)).alias("n"))
        before = F.sum("n").over(Window.orderBy(F.col(f"_{name}").asc_nulls_first())) - F.col("n")
        share = (before + F.col("n") / 2) / F.sum("n").over(Window.partitionBy())
        places = values.select(F.col(f"_{name}").alias("value"), F.floor(share * (1 << BITS)).cast("int").alias(f"_{name}_place"))
        placed = placed.join(places, F.col(f"_{name}").eqNullSafe(F.col("value"))).drop("value")
    curve = placed.withColumn("_curve", interleaved([F.col(f"_{name}_place") for name in FILTERS]))
    order = ["_curve", *[f"_{name}" for name in FILTERS], *KEY]
    (curve.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*flights.columns[:-len(FILTERS)])
     .write.parquet(path))


def filter_costs(spark: SparkSession, path: str) -> DataFrame:
    """For each value of each filter column, how many files of the store hold values on both sides of it or itself.

    Those are the files that a query with this filter must open, as their least and greatest values don't rule it out."""
    stored = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), *[of(name).alias(name) for name, of in FILTERS.items()])
    long = stored.select("file", F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.col(name).alias("value"))
                                                     for name in FILTERS])).alias("f")).select("file", "f.*")
    counts = long.groupBy("filter", "file", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spans = counts.groupBy("filter", "file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    values = counts.where("value is not null").groupBy("filter", "value").agg(F.sum("n").alias("flights"))
    files = counts.agg(F.count_distinct("file").alias("files"))
    return (values.join(spans, "filter").where("value between low and high").groupBy("filter", "value", "flights")
            .agg(F.count(F.lit(1)).alias("files_read")).join(files, F.lit(True))
            .select("filter", "value", "flights", "files", "files_read"))
