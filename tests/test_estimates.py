"""Jobs without a fixed answer, checked against exact or brute-force results."""

from __future__ import annotations

import collections
import math

from contrail.operators import aggregates, windows
from contrail.plans import flight_reports as fr
from contrail.plans.common import flights


def test_distinct_tails_within_five_percent(spark, medium_dir):
    got = {(r.year, r.month): (r.flights, r.tails) for r in fr.approx_distinct_tails(spark, medium_dir).collect()}
    exact = collections.defaultdict(lambda: [0, set()])
    for r in flights(spark, medium_dir).select("year", "month", "tail_number").collect():
        if r.tail_number is not None:
            exact[(r.year, r.month)][0] += 1
            exact[(r.year, r.month)][1].add(r.tail_number)
    assert set(got) == set(exact)
    for k, (n, tails) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - len(tails)) <= 0.05 * len(tails)


def test_delay_quantiles_within_rank_error(spark, medium_dir):
    got = {r.carrier: r for r in fr.approx_delay_quantiles(spark, medium_dir).collect()}
    delays = collections.defaultdict(list)
    for r in flights(spark, medium_dir).select("carrier", "arr_delay").collect():
        if r.carrier is not None and r.arr_delay is not None:
            delays[r.carrier].append(r.arr_delay)
    assert set(got) == set(delays)
    for carrier, values in delays.items():
        values.sort()
        n = len(values)
        assert got[carrier].n == n
        for q, v in [(0.5, got[carrier].p50), (0.9, got[carrier].p90), (0.99, got[carrier].p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_turnarounds_follow_the_schedule(spark):
    # Made-up flights of one aircraft: the second has no arrival time, the third left before the second was due.
    rows = [("N1", 2021, 1, 1, "f", 0, 600, 605, 700, "A", "B", False), ("N1", 2021, 1, 1, "f", 1, 800, 810, None, "B", "C", False),
            ("N1", 2021, 1, 1, "f", 2, 900, 730, 1000, "X", "D", False), ("N1", 2021, 1, 1, "f", 3, 950, None, None, "D", "E", True)]
    df = spark.createDataFrame(rows, "tail_number string, year int, month int, day_of_month int, source_file string, "
                               "byte_offset long, crs_dep_time int, dep_time int, arr_time int, origin string, dest string, "
                               "cancelled boolean")
    assert sorted(tuple(r) for r in windows.tail_turnarounds(df).collect()) == [
        ("N1", "f", 1, "f", 0, 70, True), ("N1", "f", 2, "f", 1, None, False)]


def test_taxi_median_and_top_tails(spark):
    df = spark.createDataFrame([("A", t, f"N{t % 2}", d) for t, d in [(1, 5), (2, None), (3, -9), (4, None)]],
                               "origin string, taxi_out int, tail_number string, arr_delay int")
    assert [tuple(r) for r in aggregates.taxi_out_stats(df).collect()] == [("A", 4, 1, 4, 2.5, 2)]
    assert [tuple(r) for r in aggregates.top_tails_by_delay(df).collect()] == [(1, "N0", 0), (2, "N1", -4)]
