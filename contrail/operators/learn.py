"""Classifiers and regression trained and applied as Spark jobs.

* Naive Bayes: one aggregate builds the count table; queries look it up with a
  join and combine per-feature factors by class.
* k nearest neighbours: an exact search.  Points are split into small boxes at
  their medians, and each query only meets the points of boxes near enough.
* Linear regression: full-batch gradient descent from its sufficient statistics
  (one pass over the data), or per-shard sequential updates averaged per pass,
  gathered in one pass over the data as well.
"""

from __future__ import annotations

import functools
import math
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# --- naive Bayes -----------------------------------------------------------

def naive_bayes(train: DataFrame, queries: DataFrame, id_cols: list[str], features: str,
                label: str = "label", weight: str | None = None) -> DataFrame:
    """Categorical naive Bayes without smoothing.

    ``features`` is an array column of categorical values (text), compared
    exactly by position.  score(c) = n_c / N times the product, over positions
    whose query value occurs at that position in some training row, of
    count(position, value, c) / n_c; other positions are ignored.  The class
    with the largest score wins, ties by smallest label.  A training row counts
    ``weight`` times (once without it).  Returns ``id_cols``, ``label`` and ``score``.

    Classes and counts stay tables, however many there are.  A class that lacks
    one of the known values of a query scores 0, so only classes found at every
    known position are compared."""
    times = F.col(weight) if weight else F.lit(1)
    classes = train.groupBy(F.col(label).alias("label")).agg(F.sum(times).cast("double").alias("n_c"))
    prior = classes.agg(F.sum("n_c").alias("total"), F.min("label").alias("least"),
                        F.min_by(F.struct("label", "n_c"), F.struct(-F.col("n_c"), F.col("label"))).alias("top")).first()
    if prior.total is None:
        return queries.select(*id_cols, F.lit(None).cast("string").alias("label"),
                              F.lit(None).cast("double").alias("score"))
    counts = (train.select(F.col(label).alias("label"), times.alias("times"), F.posexplode(features).alias("pos", "value"))
              .where(F.col("value").isNotNull())
              .groupBy("pos", "value", "label").agg(F.sum("times").alias("n")))
    # One class of each known (position, value) is marked, which counts the known positions of a query.
    first = F.min("label").over(Window.partitionBy("pos", "value"))
    factors = counts.withColumn("mark", (F.col("label") == first).cast("int")).join(classes, "label").select(
        "pos", "value", "label", "mark", "n_c", (F.col("n") / F.col("n_c")).alias("factor"))
    # Factors are multiplied in order of size, so that equal factors give equal scores.
    product = F.aggregate(F.array_sort(F.collect_list("factor")), F.lit(1.0), lambda total, factor: total * factor)
    found = (queries.select(*id_cols, F.posexplode(features).alias("pos", "value")).join(factors, ["pos", "value"])
             .groupBy(*id_cols, "label")
             .agg((F.first("n_c") / prior.total * product).alias("score"), F.count("pos").alias("hits"),
                  F.sum("mark").alias("marks")))
    best = found.groupBy(*id_cols).agg(
        F.min_by(F.struct("label", "score", "hits"), F.struct(-F.col("hits"), -F.col("score"), F.col("label"))).alias("best"),
        F.sum("marks").alias("known"))
    unknown, whole = F.col("known").isNull(), F.col("best.hits") == F.col("known")
    return queries.select(*id_cols).join(best, id_cols, "left").select(
        *id_cols,
        F.when(unknown, F.lit(prior.top.label)).when(whole, F.col("best.label")).otherwise(F.lit(prior.least)).alias("label"),
        F.when(unknown, F.lit(prior.top.n_c / prior.total)).when(whole, F.col("best.score")).otherwise(0.0).alias("score"))


# --- k nearest neighbours ----------------------------------------------------

def _length(parts: list) -> F.Column:
    """The length of a vector, summed in the order of its ``parts``, so that a longer part never gives a shorter vector."""
    return F.sqrt(functools.reduce(operator.add, [p * p for p in parts]))


def points_near(train: DataFrame, queries: DataFrame, d: int, k: int, leaf_points: int = 250) -> tuple[DataFrame, DataFrame]:
    """Small boxes of training points, and for each query those boxes that may hold one of its ``k`` nearest points.

    ``train`` has ``t_id``, ``t_f`` (``d`` numbers) and ``t_label``, ``queries`` has ``q_id`` and ``q_f``.  Returns the points with the
    ``path`` of their box, and rows of ``q_id``, ``q_f``, ``path`` and ``near`` (distance to the box) with ``home`` true
    for one box that has ``k`` points, if there is any.

    All points start in one box.  Level by level, boxes of more than ``leaf_points`` points are halved in every dimension
    at their medians, so dense places get small boxes.  A query follows only boxes that are no farther than the farthest
    corner of the best box with ``k`` points, and boxes that no query follows are dropped."""
    axes = range(d)
    points = train.withColumn("path", F.lit(""))
    following = queries.select("q_id", "q_f", F.lit("").alias("parent"), F.lit(math.inf).alias("bound"))
    settled, reached = [], []
    while True:
        x = [F.col("t_f")[i] for i in axes]
        boxes = points.groupBy("path").agg(
            F.count(F.lit(1)).alias("n"), F.array(*map(F.min, x)).alias("low"), F.array(*map(F.max, x)).alias("high"),
            F.array(*[F.percentile_approx(v, 0.5) for v in x]).alias("median")).withColumn(
            "parent", F.expr(f"left(path, greatest(length(path) - {d}, 0))")).checkpoint()
        low, high, q = ([F.col(c)[i] for i in axes] for c in ("low", "high", "q_f"))
        near = _length([F.greatest(low[i] - q[i], q[i] - high[i], F.lit(0.0)) for i in axes])
        far = _length([F.greatest(F.abs(q[i] - low[i]), F.abs(q[i] - high[i])) for i in axes])
        own = Window.partitionBy("q_id")
        enough = F.when(F.col("n") >= k, F.col("far"))
        followed = (following.join(boxes, "parent").select("q_id", "q_f", "path", "n", "bound", near.alias("near"), far.alias("far"))
                    .withColumn("bound", F.least("bound", F.min(enough).over(own)))
                    .where("near <= bound").checkpoint())
        leaf = F.col("n") <= max(leaf_points, k)
        reached.append(followed.where(leaf).select("q_id", "q_f", "path", "near", enough.alias("far")))
        # A value above the cut goes to the upper half; the cut lies below the highest value, so no half is empty.
        middle = [(low[i] + high[i]) / 2 for i in axes]
        cut = F.array(*[F.when(F.col("median")[i] < high[i], F.col("median")[i]).when(middle[i] < high[i], middle[i])
                        .otherwise(low[i]) for i in axes])
        kept = boxes.join(followed.select("path").distinct(), "path").select("path", leaf.alias("leaf"), cut.alias("cut"))
        dealt = points.join(kept, "path").checkpoint()
        settled.append(dealt.where("leaf").select(points.columns))
        halves = [F.when(F.col("t_f")[i] > F.col("cut")[i], "1").otherwise("0") for i in axes]
        points = dealt.where("not leaf").withColumn("path", F.concat("path", *halves)).select(points.columns)
        following = followed.where(~leaf).select("q_id", "q_f", F.col("path").alias("parent"), "bound")
        if points.isEmpty():
            break
    first = Window.partitionBy("q_id").orderBy(F.col("far").asc_nulls_last(), "path")
    found = functools.reduce(DataFrame.unionByName, reached).withColumn(
        "home", (F.row_number().over(first) == 1) & F.col("far").isNotNull())
    return functools.reduce(DataFrame.unionByName, settled), found.drop("far").checkpoint()


def knn_classify(train: DataFrame, queries: DataFrame, k: int = 3, id_col: str = "point_id",
                 features: str = "features", label: str = "label", leaf_points: int = 250) -> DataFrame:
    """Majority label of the ``k`` nearest training points (Euclidean; ties by
    smaller id) for each query, ties between labels by smallest label, with the
    number of neighbours carrying it.

    Exact search in two steps over small boxes of points (:func:`points_near`): the
    nearest points of a query's home box say how far its neighbours can lie, and
    only boxes within that distance are searched.  Of points in the same place only
    the ``k`` with the least ids can be neighbours, and only they are kept."""
    place = Window.partitionBy(features).orderBy(id_col)
    train = train.withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k).select(
        F.col(id_col).alias("t_id"), F.col(features).alias("t_f"), F.col(label).alias("t_label")).checkpoint()
    one = train.select(F.size("t_f").alias("d")).first()
    if one is None:
        return queries.select(id_col, F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("votes"))
    asked = queries.select(F.col(id_col).alias("q_id"), F.col(features).alias("q_f"))
    points, boxes = points_near(train, asked, one["d"], k, leaf_points)
    order = Window.partitionBy("q_id").orderBy("dist", "t_id")

    def nearest(searched: DataFrame) -> DataFrame:
        difference = F.zip_with("q_f", "t_f", lambda a, b: a - b)
        length = F.sqrt(F.aggregate(difference, F.lit(0.0), lambda total, v: total + v * v))
        return (searched.join(points, "path").select("q_id", "t_id", "t_label", length.alias("dist"))
                .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k))

    reach = nearest(boxes.where("home")).groupBy("q_id").agg(F.max("dist").alias("reach"))
    neighbours = nearest(boxes.join(reach, "q_id", "left").where("reach is null or near <= reach"))
    votes = neighbours.groupBy("q_id", "t_label").agg(F.count(F.lit(1)).alias("votes"))
    winners = votes.groupBy(F.col("q_id").alias(id_col)).agg(
        F.min_by(F.struct(F.col("t_label").alias("label"), F.col("votes").cast("int").alias("votes")),
                 F.struct(-F.col("votes"), F.col("t_label"))).alias("best"))
    return queries.select(id_col).join(winners, id_col, "left").select(id_col, "best.*")


# --- linear regression ---------------------------------------------------------

def linear_regression(rows: DataFrame, features: list, target, alpha: float = 0.5,
                      iterations: int = 50) -> list[float]:
    """Full-batch gradient descent from zero for y ~ theta . (1, x).

    Each iteration is theta += alpha / n * X^T (y - X theta).  X^T X, X^T y and
    n are gathered in one pass over the data (a (p+1)^2 aggregate), after which
    every iteration is arithmetic on those few numbers: the data is read once,
    not once per iteration."""
    xs = [F.lit(1.0)] + [f.cast("double") for f in features]
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        aggs.append(F.sum(xs[i] * target.cast("double")).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}"))
    stats = rows.agg(*aggs).first()
    n = stats["n"]
    theta = np.zeros(p)
    if not n:
        return theta.tolist()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = stats[f"xx{i}_{j}"]
    xty = np.array([stats[f"xy{i}"] for i in range(p)])
    for _ in range(iterations):
        theta = theta + alpha / n * (xty - xtx @ theta)
    return theta.tolist()


def shard_pass(rows: pd.DataFrame, alpha: float) -> np.ndarray:
    """What one pass over the rows of a shard, in order, does to theta, as a matrix on (theta, 1).

    A row's update ``theta += step * (y - theta . x) * x`` is affine in theta, and so is any sequence of them.  The rows'
    matrices are multiplied in neighbouring pairs until one is left.  ``step`` is ``alpha`` divided by the number of
    rows, or less where a row of a small shard would overshoot its target."""
    x = np.column_stack([np.ones(len(rows)), *(rows[c] for c in rows.columns if c.startswith("x"))])
    p = x.shape[1]
    step = min(alpha / len(x), 1 / (x * x).sum(axis=1).max())
    maps = np.tile(np.eye(p + 1), (len(x), 1, 1))
    maps[:, :p, :p] -= step * x[:, :, None] * x[:, None, :]
    maps[:, :p, p] = step * x * rows["y"].to_numpy()[:, None]
    while len(maps) > 1:
        if len(maps) % 2:
            maps = np.concatenate([maps, np.eye(p + 1)[None]])
        maps = maps[1::2] @ maps[::2]
    return maps[0]


def linear_regression_sharded(rows: DataFrame, features: list, target, file: str, offset: str,
                              alpha: float = 0.5, iterations: int = 10, shard_bytes: int = 1 << 22) -> list[float]:
    """Per-shard sequential updates averaged each pass (parallel SGD).

    A shard is the rows of ``shard_bytes`` consecutive bytes of a ``file``, so it never grows with the table.  In a
    pass each shard starts from the current theta and goes through its rows in ``offset`` order; the pass ends with the
    mean of the shards' results, weighted by their rows.

    Since a pass over a shard is an affine map of theta (:func:`shard_pass`), so is the mean over all shards.  The data
    is read once for that one small matrix, and every pass is then a product with it."""
    data = rows.select(
        F.col(file).alias("file"), F.floor(F.col(offset) / shard_bytes).alias("shard"), F.col(offset).alias("at"),
        *[f.cast("double").alias(f"x{i}") for i, f in enumerate(features)], target.cast("double").alias("y"))

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        moved = shard_pass(shard.sort_values("at"), alpha)
        return pd.DataFrame({"cell": range(moved.size), "value": moved.ravel() * len(shard), "n": len(shard)})

    cells = (data.groupBy("file", "shard").applyInPandas(run, "cell int, value double, n long")
             .groupBy("cell").agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("cell").collect())
    p = len(features) + 1
    theta = np.append(np.zeros(p), 1.0)
    if cells:
        theta = np.linalg.matrix_power(np.reshape([c.value for c in cells], (p + 1, p + 1)), iterations) @ theta
    return theta[:p].tolist()
