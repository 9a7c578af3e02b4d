"""Streaming and incremental jobs: final state, restarts and re-applied deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import aggregates
from contrail.plans import conversion_jobs, flight_reports, streaming_jobs as sj
from contrail.plans.common import raw_lines
from contrail.sources.flight_lines import parse_flights
from contrail.streaming import aircraft, ingest, merge
from tests.conftest import assert_same, normalise

CASES = [
    ("streaming_flight_ingest", flight_reports.FLIGHT_TABLE_SQL, ["flight_lines"]),
    ("streaming_monthly_punctuality", flight_reports.MONTHLY_PUNCTUALITY_SQL, ["flight_lines"]),
    ("streaming_aircraft_positions", sj.STREAMING_AIRCRAFT_POSITIONS_SQL, ["flight_lines"]),
    ("streaming_aircraft_rotations", sj.STREAMING_AIRCRAFT_ROTATIONS_SQL, ["fleet_lines"]),
    ("streaming_dedupe_lines", sj.STREAMING_DEDUPE_LINES_SQL, ["flight_lines"]),
    ("hourly_ingest_counts", sj.HOURLY_INGEST_COUNTS_SQL, ["flight_lines"]),
    ("streaming_xml_ingest", conversion_jobs.XML_TO_DELAY_RECORDS_SQL, ["delay_xml"]),
    ("merge_flight_deliveries", sj.MERGE_FLIGHT_DELIVERIES_SQL, ["flight_lines"]),
    ("incremental_monthly_punctuality", flight_reports.MONTHLY_PUNCTUALITY_SQL, ["flight_lines"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_final_state_matches_sql(spark, odd_dir, name, sql, tables):
    assert_same(getattr(sj, name)(spark, odd_dir), sql, odd_dir, tables)


def test_stream_restart_adds_nothing(spark, small_dir, scratch):
    first = normalise([tuple(r) for r in sj.streaming_flight_ingest(spark, small_dir, scratch).collect()])
    again = normalise([tuple(r) for r in sj.streaming_flight_ingest(spark, small_dir, scratch).collect()])
    assert first == again


def test_replayed_batch_and_late_repeat_keep_one_row(spark, small_dir, scratch):
    lines = raw_lines(spark, small_dir)
    cut = lines.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = lines.where(F.col("ingested_at") <= cut), lines.where(F.col("ingested_at") > cut)
    ingest.apply_flight_batch(early, 0, scratch)
    ingest.apply_flight_batch(late, 1, scratch)
    ingest.apply_flight_batch(late, 1, scratch)
    ingest.apply_flight_batch(early, 2, scratch)
    table = ingest.read_flight_table(spark, scratch)
    assert table.count() == table.select("source_file", "byte_offset").distinct().count()
    expected = normalise([tuple(r) for r in flight_reports.flight_table(spark, small_dir).collect()])
    assert normalise([tuple(r) for r in table.collect()]) == expected


def test_remerging_a_delivery_changes_nothing(spark, small_dir, scratch):
    lines = raw_lines(spark, small_dir).select("source_file", "byte_offset", "line", "ingested_at")
    target, staging = f"{scratch}/target", f"{scratch}/staging"
    merge.merge_deliveries(lines, target, staging)
    before = normalise([tuple(r) for r in merge.read_deliveries_table(spark, target).collect()])
    last = lines.agg(F.max("ingested_at")).first()[0]
    merge.merge_deliveries(lines.where(F.col("ingested_at") == last), target, staging)
    assert normalise([tuple(r) for r in merge.read_deliveries_table(spark, target).collect()]) == before


def test_deliveries_of_one_year_add_up_and_count_once(spark, small_dir, scratch):
    lines = raw_lines(spark, small_dir)
    year = lines.where(F.year("ingested_at") == 2022)
    cut = year.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = year.where(F.col("ingested_at") <= cut), year.where(F.col("ingested_at") > cut)
    for part in (early, late, early, late):
        merge.apply_punctuality_deliveries(part, scratch)
    got = normalise([tuple(r) for r in ingest.read_monthly_punctuality(spark, scratch).collect()])
    expected = aggregates.monthly_punctuality(parse_flights(year))
    assert got == normalise([tuple(r) for r in expected.collect()])


def test_files_ingested_later_add_to_their_months(spark, small_dir, scratch):
    flights = parse_flights(raw_lines(spark, small_dir)).checkpoint()
    some = F.xxhash64("source_file") % 2 == 0
    for part in (flights.where(some), flights.where(~some), flights):
        ingest.add_flights(part, f"{scratch}/flights")
    back = spark.read.parquet(f"{scratch}/flights").select(flights.columns)
    assert normalise([tuple(r) for r in back.collect()]) == normalise([tuple(r) for r in flights.collect()])


def test_out_of_order_batches_keep_the_earliest_delivery(spark, small_dir, scratch):
    lines = raw_lines(spark, small_dir)
    cut = lines.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = lines.where(F.col("ingested_at") <= cut), lines.where(F.col("ingested_at") > cut)
    # The later deliveries arrive first, then the earlier ones, then a replay.
    added = ingest.apply_flight_batch(late, 0, scratch).count()
    added += ingest.apply_flight_batch(early, 1, scratch).count()
    ingest.apply_flight_batch(early, 1, scratch)
    table = ingest.read_flight_table(spark, scratch)
    expected = normalise([tuple(r) for r in flight_reports.flight_table(spark, small_dir).collect()])
    assert normalise([tuple(r) for r in table.collect()]) == expected
    assert added == len(list(expected.elements()))
    punctuality = normalise([tuple(r) for r in ingest.read_monthly_punctuality(spark, scratch).collect()])
    assert punctuality == normalise([tuple(r) for r in flight_reports.monthly_punctuality(spark, small_dir).collect()])


def made_up_line(month, day, tail, dest, dep_delay=0, diverted=0, dep_time=900):
    return (f"2023,{month},{day},1,{dep_time},{dep_time},1000,1000,C1,7,{tail},60,60,50,0,{dep_delay},AAA,{dest},300,5,5,0,,"
            f"{diverted},0,0,0,0,0")


def landed(spark, rows):
    """Made-up lines as (file, offset, line, day of receipt)."""
    return spark.createDataFrame([(f"landing/ontime/2023/{f}", o, line, f"2023-06-{day:02d} 00:00:00") for f, o, line, day in rows],
                                 "source_file string, byte_offset long, line string, t string").select(
        "source_file", "byte_offset", "line", F.col("t").cast("timestamp").alias("ingested_at"))


def test_flight_counts_once_when_a_later_delivery_changes_its_month(spark, scratch):
    first = landed(spark, [("03/a.csv", 0, made_up_line(3, 1, "T1", "BBB"), 1), ("03/a.csv", 99, "bad,line", 1)])
    later = landed(spark, [("03/a.csv", 0, made_up_line(4, 1, "T1", "CCC", 9), 2), ("03/a.csv", 99, "bad,line", 2)])
    for name, parts in (("in_order", (first, later)), ("late_first", (later, first))):
        for n, part in enumerate(parts):
            ingest.apply_flight_batch(part, n, f"{scratch}/{name}")
        assert [(r.month, r.dest) for r in ingest.read_flight_table(spark, f"{scratch}/{name}").collect()] == [(3, "BBB")]
        counts = ingest.read_monthly_punctuality(spark, f"{scratch}/{name}").collect()
        assert [(r.month, r.total, r.delayed_departures) for r in counts] == [("03", 1, 0.0)]
        assert spark.read.parquet(f"{scratch}/{name}/quarantine").count() == 1
    for part in (first, later):
        ingest.add_flights(parse_flights(part), f"{scratch}/flights")
        merge.apply_punctuality_deliveries(part, f"{scratch}/merged")
    assert [r.month for r in spark.read.parquet(f"{scratch}/flights").collect()] == [3]
    assert [(r.month, r.total) for r in ingest.read_monthly_punctuality(spark, f"{scratch}/merged").collect()] == [("03", 1)]


def test_positions_follow_the_latest_flight_in_any_order(spark, scratch):
    batches = [
        [("03/a.csv", 0, made_up_line(3, 9, "T1", "BBB"), 5), ("03/a.csv", 1, made_up_line(3, 9, "T2", "BBB", diverted=1), 5),
         ("03/a.csv", 2, made_up_line(3, 9, "T3", "BBB"), 5)],
        [("03/b.csv", 0, made_up_line(3, 8, "T1", "OLD"), 6), ("03/b.csv", 1, made_up_line(3, 9, "T3", "CCC", dep_time=1200), 6)],
        # Earlier deliveries of stored lines: T1 flew elsewhere, and the line of T2 belongs to T4.
        [("03/a.csv", 0, made_up_line(3, 7, "T1", "DDD"), 4), ("03/a.csv", 1, made_up_line(3, 9, "T4", "EEE"), 4)],
        [("03/a.csv", 0, made_up_line(3, 30, "T1", "ZZZ"), 9)],
    ]
    expected = [{"T1": "BBB", "T2": None, "T3": "BBB"}, {"T1": "BBB", "T2": None, "T3": "CCC"},
                {"T1": "OLD", "T3": "CCC", "T4": "EEE"}, {"T1": "OLD", "T3": "CCC", "T4": "EEE"}]
    for n, (rows, positions) in enumerate(zip(batches, expected)):
        for _ in range(2):  # a replayed batch changes nothing
            ingest.apply_flight_batch(landed(spark, rows), n, scratch)
            aircraft.update_positions(spark, n, scratch)
        assert {r.tail_number: r.airport for r in aircraft.read_positions(spark, scratch).collect()} == positions


def test_streamed_files_give_one_result_across_restarts(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/fleet_lines.parquet")
    for n in range(3):  # files land between the runs, two of them in one batch each
        lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == n).coalesce(1).write.parquet(f"{scratch}/in/fleet_lines.parquet-{n}")
        got = sj.streaming_aircraft_rotations(spark, f"{scratch}/in", f"{scratch}/out", files_per_batch=1)
    assert_same(got, sj.STREAMING_AIRCRAFT_ROTATIONS_SQL, odd_dir, ["fleet_lines"])
