"""Fleet reports, stored summaries and the clustered store: against SQL, plain Python and made-up flights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail.operators import summaries
from contrail.plans import flight_outputs, streaming_jobs, conversion_jobs
from contrail.plans import summary_jobs
from contrail.plans.common import flights
from tests.conftest import normalise


TIMED = ("source_file string, byte_offset long, flight_date date, tail_number string, origin string, dest string, "
         "sched_dep timestamp, sched_arr timestamp, actual_dep timestamp, actual_arr timestamp, arr_delay int, cancelled boolean")
START = datetime(2024, 3, 1)


def flown(rng: random.Random, n: int) -> list[tuple]:
    """Made-up flights between three airports in a few days, on whole quarters of an hour, so that many times are equal.
    Clocks differ between airports, so some flights arrive before they leave."""
    rows = []
    for i in range(n):
        dep = START + timedelta(minutes=15 * rng.randrange(300))
        arr = dep + timedelta(minutes=15 * rng.randrange(-3, 12))
        rows.append((f"f{i % 3}", i, dep.date(), f"T{rng.randrange(6)}", rng.choice("ABC"), rng.choice(["A", "B", "C", None]),
                     dep, arr, dep, rng.choice([arr, arr, None]), rng.randrange(-9, 9), False))
    return rows


def test_frequent_routes_stay_within_their_error(spark):
    rng = random.Random(4)
    routes = [(f"A{i}", f"B:{i}") for i in range(9000)]
    rows = [(*rng.choices(routes, [1 / (i + 1) for i in range(9000)])[0], rng.randrange(30)) for _ in range(60_000)]
    made = spark.createDataFrame(rows, "origin string, dest string, first_ingested_at int")
    stored = summaries.route_summaries(made).checkpoint()
    exact, got = Counter(r[:2] for r in rows), {r[:2]: r.flights for r in summaries.frequent_routes(stored).collect()}
    assert {route for route, n in exact.items() if n >= 60} <= set(got)
    assert all(exact[route] >= 30 and abs(exact[route] - n) <= 30 for route, n in got.items()) and stored.count() == 30


def test_summaries_of_stored_flights(spark, odd_dir, scratch):
    known = flights(spark, odd_dir).where("tail_number is not null and carrier is not null").select(
        "year", "month", "carrier", "tail_number").distinct().collect()
    tails: dict = defaultdict(set)
    for r in known:
        tails[r.year, r.month, r.carrier].add(r.tail_number)
    expected = {(*a, b[2]): (len(tails[a]), len(tails[b]), len(tails[a] & tails[b]))
                for a in tails for b in tails if a[:2] == b[:2] and a[2].encode() < b[2].encode()}
    got = summary_jobs.shared_aircraft(spark, odd_dir, scratch)
    assert {tuple(r[:4]): tuple(r[4:]) for r in got.collect()} == expected
    first = summary_jobs.frequent_routes(spark, odd_dir, scratch).collect()
    assert first and normalise(summary_jobs.frequent_routes(spark, odd_dir, scratch).collect()) == normalise(first)


def test_clustered_store_holds_all_flights_and_skips_files(spark, medium_dir, scratch):
    costs = flight_outputs.clustered_flight_store(spark, medium_dir, scratch).collect()
    stored, expected = spark.read.parquet(f"{scratch}/flights"), flights(spark, medium_dir)
    assert stored.columns == expected.columns
    assert normalise(map(tuple, stored.collect())) == normalise(map(tuple, expected.collect()))
    by_filter = defaultdict(list)
    for r in costs:
        assert 1 <= r.files_read <= r.files
        by_filter[r.filter].append(r.files_read / r.files)
    assert set(by_filter) == {"origin", "month", "carrier"} and all(sum(x) / len(x) <= 0.5 for x in by_filter.values())
    carriers = {r.value: r.flights for r in costs if r.filter == "carrier"}
    assert carriers == {r.carrier: r["count"] for r in expected.where("carrier is not null").groupBy("carrier").count().collect()}


def test_streamed_archives_give_the_lines_of_the_batch_reader(spark, odd_dir, scratch):
    archives = spark.read.parquet(f"{odd_dir}/delay_archives.parquet")
    for n in range(2):
        archives.where(F.pmod(F.xxhash64("archive_name"), F.lit(2)) == n).coalesce(1).write.parquet(
            f"{scratch}/in/delay_archives.parquet-{n}")
        got = streaming_jobs.streaming_archive_ingest(spark, f"{scratch}/in", f"{scratch}/out")
    expected = conversion_jobs.archive_flight_lines(spark, odd_dir)
    assert got.columns == expected.columns and normalise(map(tuple, got.collect())) == normalise(map(tuple, expected.collect()))
