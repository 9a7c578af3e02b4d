"""Graph search, matrix product, classifiers and regression."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.operators import graph, learn
from contrail.plans import model_jobs as mj
from contrail.plans.common import flights
from tests.conftest import assert_same, normalise


@pytest.mark.parametrize("job,sql,tables", [
    (mj.matrix_multiply, mj.MATRIX_MULTIPLY_SQL, ["matrix_a", "matrix_b"]),
    (mj.knn_classify, mj.KNN_CLASSIFY_SQL, ["labelled_points"]),
    (mj.naive_bayes, mj.NAIVE_BAYES_SQL, ["trait_rows"]),
    (mj.delay_naive_bayes, mj.DELAY_NAIVE_BAYES_SQL, ["flight_lines"]),
], ids=["matrix_multiply", "knn_classify", "naive_bayes", "delay_naive_bayes"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_matches_sql(spark, request, which, job, sql, tables):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, tables, digits=9)


def test_product_is_the_same_when_columns_are_too_large_to_broadcast(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    direct = normalise([tuple(r) for r in mj.matrix_multiply(spark, small_dir).collect()], 9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert normalise([tuple(r) for r in mj.matrix_multiply(spark, small_dir).collect()], 9) == direct
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _bfs(edges, source):
    adj = collections.defaultdict(set)
    nodes = set()
    for s, d in edges:
        adj[s].add(d)
        nodes |= {s, d}
    best = {source: (0, [])} if source in nodes else {}
    frontier = [source] if source in nodes else []
    level = 0
    while frontier:
        level += 1
        cand = {}
        for u in frontier:
            for v in adj[u]:
                if v in best:
                    continue
                p = best[u][1] + [u]
                if v not in cand or p < cand[v]:
                    cand[v] = p
        for v, p in cand.items():
            best[v] = (level, p)
        frontier = list(cand)
    return {n: best.get(n, (None, None)) for n in nodes}


def test_shortest_hops_match_a_plain_search(spark, odd_dir):
    got = {r.node: (r.hops, r.path) for r in mj.shortest_hops(spark, odd_dir).collect()}
    routes = mj.route_edges(spark, odd_dir).collect()
    edges = [(r.src, r.dst) for r in routes]
    counts = collections.Counter()
    for r in routes:
        counts[r.src] += r.flights
    source = min(counts, key=lambda k: (-counts[k], k))
    expected = _bfs(edges, source)
    assert got == expected


def test_hops_on_a_graph_with_cycles_and_unreachable_nodes(spark):
    edges = spark.createDataFrame(
        [("A", "B"), ("B", "A"), ("A", "C"), ("C", "D"), ("B", "D"), ("D", "A"), ("E", "F")], "src string, dst string")
    got = {r.node: (r.hops, r.path) for r in graph.shortest_hops(edges, "A").collect()}
    assert got == {"A": (0, []), "B": (1, ["A"]), "C": (1, ["A"]), "D": (2, ["A", "B"]),
                   "E": (None, None), "F": (None, None)}
    dest = spark.createDataFrame([("A",), ("d",), ("E",), ("Z",), ("C",)], "destination string") \
        .select(F.upper("destination").alias("destination"))
    report = {r.destination: (r.status, r.hops, r.route) for r in graph.route_report(graph.shortest_hops(edges, "A"), dest).collect()}
    assert report == {"A": ("same", 0, "A"), "D": ("connecting", 2, "A-B-D"), "E": ("unreachable", None, None),
                      "Z": ("unknown", None, None), "C": ("direct", 1, "A-C")}


def test_knn_matches_brute_force_with_ties(spark):
    # Made-up points: a tie in distance, repeated points with other labels, a far query.
    pts = [(1, [0.0, 0.0], "a"), (2, [1.0, 0.0], "b"), (3, [0.0, 1.0], "b"), (4, [1.0, 0.0], "a"),
           (5, [5.0, 5.0], "c"), (6, [5.0, 5.1], "c"), (7, [9.0, 9.0], "7")]
    qs = [(10, [0.5, 0.5]), (11, [5.0, 5.05]), (12, [100.0, -50.0]), (13, [1.0, 0.0])]
    train = spark.createDataFrame(pts, "point_id long, features array<double>, label string")
    queries = spark.createDataFrame(qs, "point_id long, features array<double>")
    got = {r.point_id: (r.label, r.votes) for r in learn.knn_classify(train, queries, 3, leaf_points=2).collect()}
    expected = {}
    for qid, qf in qs:
        near = sorted(pts, key=lambda p: (math.dist(p[1], qf), p[0]))[:3]
        c = collections.Counter(p[2] for p in near)
        lab = min(c, key=lambda l: (-c[l], l))
        expected[qid] = (lab, c[lab])
    assert got == expected


def test_knn_with_a_far_outlier_and_a_dense_spot(spark):
    # Made-up points: 300 in one place, 200 on a line, one far away.
    pts = [(i, [1.0, 1.0], "spot") for i in range(300)] + [(300 + i, [i / 10, 3.0], "line") for i in range(200)]
    pts.append((900, [1e6, 1e6], "far"))
    qs = [(1000, [1.0, 1.1]), (1001, [7.77, 3.2]), (1002, [9e5, 1e6])]
    train = spark.createDataFrame(pts, "point_id long, features array<double>, label string")
    queries = spark.createDataFrame(qs, "point_id long, features array<double>")
    got = {r.point_id: (r.label, r.votes) for r in learn.knn_classify(train, queries, 3).collect()}
    assert got == {1000: ("spot", 3), 1001: ("line", 3), 1002: ("line", 2)}


def test_knn_in_a_dense_cluster_and_from_afar_compares_few_pairs(spark):
    # Made-up points: 4,000 within a thousandth of each other, 200 spread out; queries in both, and two far away.
    rng = random.Random(8)
    spot = lambda size: [round(rng.random() * size, 9) for _ in range(3)]
    pts = [(i, spot(0.001) if i < 4000 else spot(50.0), rng.choice("abc")) for i in range(4200)]
    qs = [(5000 + i, spot(0.001) if i < 40 else spot(50.0)) for i in range(60)] + [(5060, [-900.0, -800.0, 5.0]), (5061, [1e7] * 3)]
    train = spark.createDataFrame(pts, "point_id long, features array<double>, label string")
    queries = spark.createDataFrame(qs, "point_id long, features array<double>")
    expected = {}
    for qid, qf in qs:
        labels = collections.Counter(p[2] for p in sorted(pts, key=lambda p: (math.dist(p[1], qf), p[0]))[:3])
        expected[qid] = min(labels.items(), key=lambda item: (-item[1], item[0]))
    assert {r.point_id: (r.label, r.votes) for r in learn.knn_classify(train, queries, leaf_points=20).collect()} == expected
    points, boxes = learn.points_near(train.toDF("t_id", "t_f", "t_label"), queries.toDF("q_id", "q_f"), 3, 3, 20)
    met = {r.q_id: r["count"] for r in boxes.join(points, "path").groupBy("q_id").count().collect()}
    assert len(met) == len(qs) and max(met.values()) < 1500 and sum(met.values()) < 0.15 * len(qs) * len(pts)


def test_naive_bayes_ignores_unseen_values_and_null_training_values(spark):
    train = spark.createDataFrame([
        (1, ["x", "p"], "yes"), (2, ["x", None], "yes"), (3, ["y", "p"], "no"), (4, ["y", "q"], "no"),
        (5, ["x", "q"], "no")], "row_id long, traits array<string>, label string")
    queries = spark.createDataFrame([(10, ["x", "p"]), (11, ["zzz", None]), (12, ["x", "r"])],
                                    "row_id long, traits array<string>")
    got = {r.row_id: (r.label, round(r.score, 12)) for r in learn.naive_bayes(train, queries, ["row_id"], "traits").collect()}
    # yes: 2/5 * 2/2 * 1/2 = 0.2; no: 3/5 * 1/3 * 1/3 = 1/15.
    assert got[10] == ("yes", 0.2)
    # Nothing seen: priors only, so the larger class wins.
    assert got[11] == ("no", 0.6)
    # Only the first position counts: yes 2/5 * 1 = 0.4, no 3/5 * 1/3 = 0.2.
    assert got[12] == ("yes", 0.4)


def test_naive_bayes_takes_the_least_label_among_equal_scores(spark):
    """Both classes have the factors 0.1, 0.7 and 0.3, each at other positions."""
    shares = {"b": (1, 7, 3), "a": (3, 1, 7)}
    train = spark.createDataFrame([(["x" if i < n else "y" for n in shares[label]], label) for label in shares for i in range(10)],
                                  "traits array<string>, label string")
    queries = spark.createDataFrame([(1, ["x", "x", "x"])], "id int, traits array<string>")
    assert learn.naive_bayes(train, queries, ["id"], "traits").first().label == "a"


def test_naive_bayes_without_a_class_that_fits(spark):
    train = spark.createDataFrame([(["x", "p"], "b", 2), (["y", "q"], "a", 3)],
                                  "traits array<string>, label string, times int")
    queries = spark.createDataFrame([(1, ["x", "q"]), (2, ["x", "p"]), (3, ["z", "z"])], "id int, traits array<string>")
    got = {r.id: (r.label, r.score) for r in learn.naive_bayes(train, queries, ["id"], "traits", weight="times").collect()}
    assert got == {1: ("a", 0.0), 2: ("b", 0.4), 3: ("a", 0.6)}


def test_linear_regression_equals_iterated_full_batch_descent(spark, small_dir):
    got = {r.coefficient: r.value for r in mj.linear_regression(spark, small_dir).collect()}
    rows = mj._regression_rows(spark, small_dir).select("dep_delay", "taxi_out", "arr_delay").collect()
    x = np.array([[1.0, r.dep_delay / 100, r.taxi_out / 100] for r in rows])
    y = np.array([r.arr_delay / 100 for r in rows])
    theta = np.zeros(3)
    for _ in range(50):
        theta = theta + 0.5 / len(y) * ((y - x @ theta) @ x)
    assert [got[c] for c in mj.REGRESSION_COEFFICIENTS] == pytest.approx(theta.tolist(), rel=1e-9, abs=1e-12)


def test_shard_pass_equals_row_by_row_updates():
    rows = pd.DataFrame({"x0": [0.5, -1.0, 2.0], "x1": [1.0, 0.0, 3.0], "y": [1.0, 2.0, -1.0]})
    x = np.column_stack([np.ones(3), rows.x0, rows.x1])
    start = theta = np.array([0.3, -0.2, 0.1])
    for xi, yi in zip(x, rows.y):
        theta = theta + min(0.5 / 3, 1 / 14) * (yi - theta @ xi) * xi
    assert learn.shard_pass(rows, 0.5) @ np.append(start, 1) == pytest.approx([*theta, 1])


def test_sharded_regression_tracks_the_batch_fit(spark, small_dir):
    # One pass over a shard moves theta about as far as one full-batch step.
    batch = {r.coefficient: r.value for r in mj.linear_regression(spark, small_dir, iterations=30).collect()}
    sharded = {r.coefficient: r.value for r in mj.linear_regression_sharded(
        spark, small_dir, iterations=30, shard_bytes=20_000).collect()}
    for c in mj.REGRESSION_COEFFICIENTS:
        assert sharded[c] == pytest.approx(batch[c], abs=0.05)


def test_pagerank_equals_the_linear_solution(spark):
    """Node d has no way out, a flies to itself as well."""
    from contrail.operators.graph import pagerank
    edges = [("a", "a", 1), ("a", "b", 3), ("b", "a", 2), ("b", "c", 2), ("c", "d", 5)]
    nodes = ["a", "b", "c", "d"]
    step = np.zeros((4, 4))
    for src, dst, n in edges:
        step[nodes.index(dst), nodes.index(src)] = n / sum(e[2] for e in edges if e[0] == src)
    step[:, 3] = 0.25
    exact = np.linalg.solve(np.eye(4) - 0.85 * step, np.full(4, 0.15 / 4))
    table = spark.createDataFrame(edges, "src string, dst string, flights long")
    got = {r["node"]: r["rank"] for r in pagerank(table, "flights").collect()}
    assert [got[n] for n in nodes] == pytest.approx(list(exact), rel=1e-4)
    assert pagerank(table.limit(0), "flights").count() == 0


def test_delay_model_evaluation(spark, small_dir):
    from contrail.plans import model_jobs
    assert_same(model_jobs.delay_model_evaluation(spark, small_dir), model_jobs.DELAY_MODEL_EVALUATION_SQL, small_dir,
                ["flight_lines"])
