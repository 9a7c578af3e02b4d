"""Graph search, matrix product, classification and regression jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph, learn, linalg
from contrail.plans.common import FLIGHTS_SQL, flights
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown routes: one (src, dst) row per route of non-cancelled flights with
    both airports, with the number of flights.  The aggregate is bounded by the
    number of airport pairs, however many flights there are."""
    f = flights(spark, data_dir)
    return (f.where(~F.col("cancelled") & F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .agg(F.count(F.lit(1)).alias("flights")))


def shortest_hops(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Hops and one shortest route from ``source`` (default: the origin with the
    most flown flights, ties by smallest code) over the flown route network."""
    edges = route_edges(spark, data_dir).checkpoint(eager=True)
    if source is None:
        source = graph.busiest_source(edges, weight="flights")
    return graph.shortest_hops(edges, source)


def route_report(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """For every airport of the dimension, whether and how it is reached."""
    paths = shortest_hops(spark, data_dir, source)
    destinations = read_table(spark, data_dir, "airports").select(
        F.upper(F.trim(F.col("iata"))).alias("destination"))
    return graph.route_report(paths, destinations)


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense product of matrix A's rows with matrix B's columns."""
    return linalg.matrix_multiply(read_table(spark, data_dir, "matrix_a"), read_table(spark, data_dir, "matrix_b"))


MATRIX_MULTIPLY_SQL = """
SELECT a.row_idx, b.col_idx, list_sum(list_transform(range(1, len(a.vals) + 1),
       lambda j: a.vals[j] * b.vals[j]))::DOUBLE AS value
FROM matrix_a a CROSS JOIN matrix_b b"""


def knn_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Label every unlabelled point by vote of its ``k`` nearest labelled points."""
    points = read_table(spark, data_dir, "labelled_points")
    checkpoint_root(spark)
    train = points.where(F.col("label").isNotNull())
    queries = points.where(F.col("label").isNull())
    return learn.knn_classify(train, queries, k)


KNN_CLASSIFY_SQL = """
WITH q AS (SELECT point_id, features FROM labelled_points WHERE label IS NULL),
t AS (SELECT point_id, features, label FROM labelled_points WHERE label IS NOT NULL),
d AS (
  SELECT q.point_id AS qid, t.point_id AS tid, t.label,
         sqrt(list_sum(list_transform(range(1, 5), lambda j: (q.features[j] - t.features[j]) ** 2))) AS dist
  FROM q CROSS JOIN t
),
nn AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY qid ORDER BY dist, tid) <= 3),
v AS (SELECT qid, label, count(*) AS votes FROM nn GROUP BY qid, label)
SELECT qid AS point_id, label, CAST(votes AS INTEGER) AS votes FROM v
QUALIFY row_number() OVER (PARTITION BY qid ORDER BY votes DESC, label) = 1"""


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled trait rows with naive Bayes trained on labelled ones."""
    rows = read_table(spark, data_dir, "trait_rows")
    train = rows.where(F.col("label").isNotNull())
    queries = rows.where(F.col("label").isNull())
    return learn.naive_bayes(train, queries, ["row_id"], "traits", "label")


def _nb_sql(train: str, queries: str, out_cols: str, width: int) -> str:
    """Naive Bayes in DuckDB: ``train`` yields (f, label), ``queries`` yields a
    unique key ``qk`` and ``f``; ``out_cols`` turns ``qk`` into the key columns."""
    return f"""
WITH train AS ({train}),
queries AS ({queries}),
classes AS (SELECT label, count(*) AS n, sum(count(*)) OVER () AS total FROM train GROUP BY label),
tv AS (SELECT label, unnest(range(1, {width + 1})) AS pos, unnest(f) AS value FROM train),
counts AS (SELECT pos, value, label, count(*) AS c FROM tv WHERE value IS NOT NULL GROUP BY ALL),
seen AS (SELECT DISTINCT pos, value FROM counts),
qv AS (SELECT qk, unnest(range(1, {width + 1})) AS pos, unnest(f) AS value FROM queries),
qs AS (SELECT qv.* FROM qv JOIN seen USING (pos, value)),
factors AS (
  SELECT qs.qk, c.label, product(coalesce(k.c, 0)::DOUBLE / c.n) AS p
  FROM qs CROSS JOIN classes c
  LEFT JOIN counts k ON k.pos = qs.pos AND k.value = qs.value AND k.label = c.label
  GROUP BY qs.qk, c.label
),
scores AS (
  SELECT q.qk, c.label, c.n::DOUBLE / c.total * coalesce(fa.p, 1.0) AS score
  FROM queries q CROSS JOIN classes c
  LEFT JOIN factors fa ON fa.qk = q.qk AND fa.label = c.label
)
SELECT {out_cols}, label, score FROM scores
QUALIFY row_number() OVER (PARTITION BY qk ORDER BY score DESC, label) = 1"""


NAIVE_BAYES_SQL = _nb_sql("SELECT traits AS f, label FROM trait_rows WHERE label IS NOT NULL",
                          "SELECT row_id AS qk, traits AS f FROM trait_rows WHERE label IS NULL",
                          "qk AS row_id", 6)


def delay_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late or on-time arrival for every (carrier, origin, month, weekday)
    combination flown, from a naive Bayes model over all flights.

    Flights are counted once by combination and outcome; the model and the
    combinations to predict both come from those counts."""
    checkpoint_root(spark)
    combination = ["carrier", "origin", "month", "day_of_week"]
    late = F.coalesce(F.col("arr_delay"), F.lit(0)) > 0
    counted = (flights(spark, data_dir).groupBy(*combination, F.when(late, "late").otherwise("on_time").alias("label"))
               .agg(F.count(F.lit(1)).alias("flights"))
               .withColumn("features", F.array(*[F.col(c).cast("string") for c in combination])).checkpoint())
    queries = counted.select(*combination, "features").dropna(subset=combination).distinct()
    return learn.naive_bayes(counted, queries, combination, "features", weight="flights")


DELAY_NAIVE_BAYES_SQL = FLIGHTS_SQL + _nb_sql(
    "SELECT [carrier, origin, CAST(month AS VARCHAR), CAST(day_of_week AS VARCHAR)] AS f, "
    "CASE WHEN coalesce(arr_delay, 0) > 0 THEN 'late' ELSE 'on_time' END AS label FROM flights",
    "SELECT DISTINCT {'carrier': carrier, 'origin': origin, 'month': month, 'day_of_week': day_of_week} AS qk, "
    "[carrier, origin, CAST(month AS VARCHAR), CAST(day_of_week AS VARCHAR)] AS f FROM flights "
    "WHERE carrier IS NOT NULL AND origin IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL",
    "qk.carrier AS carrier, qk.origin AS origin, qk.month AS month, qk.day_of_week AS day_of_week",
    4).replace("\nWITH train AS", ",\ntrain AS", 1)


def delay_model_evaluation(spark: SparkSession, data_dir: str, test_year: int | None = None) -> DataFrame:
    """Confusion table of the late-arrival classifier on ``test_year`` (default: the newest), trained on earlier years.

    Flights are counted once by year, combination and outcome; training and test both read those counts."""
    checkpoint_root(spark)
    features = F.array("carrier", "origin", F.col("month").cast("string"), F.col("day_of_week").cast("string"))
    late = F.coalesce(F.col("arr_delay"), F.lit(0)) > 0
    counted = (flights(spark, data_dir)
               .groupBy("year", features.alias("features"), F.when(late, "late").otherwise("on_time").alias("label"))
               .agg(F.count(F.lit(1)).alias("flights"))
               .withColumn("combination", F.to_json("features", {"ignoreNullFields": "false"})).checkpoint())
    if test_year is None:
        test_year = counted.agg(F.max("year")).first()[0]
    test = counted.where(F.col("year") == F.lit(test_year))
    predicted = learn.naive_bayes(counted.where(F.col("year") < F.lit(test_year)),
                                  test.select("combination", "features").dropDuplicates(["combination"]),
                                  ["combination"], "features", weight="flights")
    return (test.select("combination", F.col("label").alias("actual"), "flights")
            .join(predicted.select("combination", F.col("label").alias("predicted")), "combination")
            .where("predicted is not null").groupBy("actual", "predicted").agg(F.sum("flights").alias("flights")))


_OUTCOME_SQL = "CASE WHEN coalesce(arr_delay, 0) > 0 THEN 'late' ELSE 'on_time' END"
_FEATURES_SQL = "[carrier, origin, CAST(month AS VARCHAR), CAST(day_of_week AS VARCHAR)] AS f"
DELAY_MODEL_EVALUATION_SQL = FLIGHTS_SQL + ",\npredicted AS (" + _nb_sql(
    f"SELECT {_FEATURES_SQL}, {_OUTCOME_SQL} AS label FROM flights WHERE year < (SELECT max(year) FROM flights)",
    f"SELECT {{'file': source_file, 'at': byte_offset}} AS qk, {_FEATURES_SQL} FROM flights "
    "WHERE year = (SELECT max(year) FROM flights)", "qk.file AS source_file, qk.at AS byte_offset", 4) + f""")
SELECT {_OUTCOME_SQL} AS actual, label AS predicted, count(*) AS flights
FROM flights JOIN predicted USING (source_file, byte_offset) GROUP BY 1, 2"""


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports by their importance in the flown route network."""
    checkpoint_root(spark)
    return graph.pagerank(route_edges(spark, data_dir), "flights").withColumnRenamed("node", "airport")


REGRESSION_COEFFICIENTS = ["intercept", "dep_delay", "taxi_out"]


def _regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = flights(spark, data_dir)
    return f.where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull())


def linear_regression(spark: SparkSession, data_dir: str, alpha: float = 0.5, iterations: int = 50) -> DataFrame:
    """Arrival delay from departure delay and taxi-out time (all / 100) by
    full-batch gradient descent from zero."""
    rows = _regression_rows(spark, data_dir)
    theta = learn.linear_regression(rows, [F.col("dep_delay") / 100.0, F.col("taxi_out") / 100.0],
                                    F.col("arr_delay") / 100.0, alpha, iterations)
    return spark.createDataFrame(list(zip(REGRESSION_COEFFICIENTS, theta)), "coefficient string, value double")


def linear_regression_sharded(spark: SparkSession, data_dir: str, alpha: float = 0.5,
                              iterations: int = 10, shard_bytes: int = 1 << 22) -> DataFrame:
    """The same model fitted by per-shard sequential updates averaged per pass;
    a shard is a stretch of ``shard_bytes`` bytes of a landed file."""
    theta = learn.linear_regression_sharded(
        _regression_rows(spark, data_dir), [F.col("dep_delay") / 100.0, F.col("taxi_out") / 100.0],
        F.col("arr_delay") / 100.0, "source_file", "byte_offset", alpha, iterations, shard_bytes)
    return spark.createDataFrame(list(zip(REGRESSION_COEFFICIENTS, theta)), "coefficient string, value double")
