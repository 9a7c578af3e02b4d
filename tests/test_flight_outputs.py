"""Filters, routing, ordering, stores and line exports of flights."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import common, flight_outputs as fo
from tests.conftest import assert_same, duckdb_rows, normalise

CASES = [
    ("filter_values", fo.FILTER_VALUES_SQL, ["flight_lines"]),
    ("filter_with_function", fo.FILTER_VALUES_SQL, ["flight_lines"]),
    ("group_any", fo.GROUP_ANY_SQL, ["flight_lines"]),
    ("filter_join_count", fo.FILTER_JOIN_COUNT_SQL, ["flight_lines", "airports"]),
    ("union_all_rows", fo.UNION_ALL_ROWS_SQL, ["flight_lines"]),
    ("distinct_rows", fo.DISTINCT_ROWS_SQL, ["flight_lines"]),
    ("split_rows", fo.SPLIT_ROWS_SQL, ["flight_lines"]),
    ("sorted_range_export", fo.SORTED_RANGE_EXPORT_SQL, ["flight_lines"]),
    ("keyed_lookup", fo.KEYED_LOOKUP_SQL, ["flight_lines", "airports"]),
    ("keyed_scan_from", fo.KEYED_SCAN_FROM_SQL, ["flight_lines"]),
    ("ingest_flight_lines", common.FLIGHTS_SQL + "\nSELECT * FROM flights", ["flight_lines"]),
    ("flight_line_quality_report", fo.FLIGHT_LINE_QUALITY_REPORT_SQL, ["flight_lines"]),
    ("flight_line_quarantine", fo.FLIGHT_LINE_QUARANTINE_SQL, ["flight_lines"]),
    ("split_by_month", fo.SPLIT_BY_MONTH_SQL, ["flight_lines"]),
    ("split_by_punctuality", fo.SPLIT_BY_PUNCTUALITY_SQL, ["flight_lines"]),
    ("export_delay_lines", fo.EXPORT_DELAY_LINES_SQL, ["flight_lines"]),
    ("read_delay_lines", fo.READ_DELAY_LINES_SQL, ["flight_lines"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_output_matches_sql(spark, odd_dir, name, sql, tables):
    assert_same(getattr(fo, name)(spark, odd_dir), sql, odd_dir, tables)


def test_sort_positions_follow_month_then_weekday_descending(spark, small_dir):
    rows = fo.sort_month_weekday(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.month, -r.day_of_week) for r in rows]
    assert keys == sorted(keys)
    _, expected = duckdb_rows(common.DELAY_RECORDS_SQL + "\nSELECT count(*) FROM delay_records",
                              small_dir, ["flight_lines"])
    assert len(rows) == expected[0][0]


def test_sorted_pieces_concatenate_to_the_total_order(spark, small_dir, scratch):
    fo.sorted_range_export(spark, small_dir, out_dir=scratch)
    order = []
    for piece in sorted(int(p.split("=")[1]) for p in os.listdir(scratch) if p.startswith("piece=")):
        for f in sorted(glob.glob(f"{scratch}/piece={piece}/*.parquet")):
            for r in spark.read.parquet(f).collect():
                order.append((r.month, -r.day_of_week))
    assert order == sorted(order) and len(order) > 0


def test_split_by_month_outputs_hold_each_line_once(spark, odd_dir, scratch):
    rows = fo.split_by_month(spark, odd_dir, out_dir=scratch)
    expected = normalise([(r.month, r.line) for r in rows.collect()])
    back = spark.read.text(scratch).select(F.col("month").cast("int"), "value")
    assert normalise([tuple(r) for r in back.collect()]) == expected


def test_rows_of_one_output_are_written_by_several_tasks(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(fo.sets, "ROWS_PER_WRITER", 200)
    fo.split_rows(spark, small_dir, out_dir=scratch)
    per_file = spark.read.parquet(scratch).groupBy("output", F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file < 400


def test_split_by_punctuality_stores_counters_of_the_same_pass(spark, odd_dir, scratch):
    fo.split_by_punctuality(spark, odd_dir, out_dir=scratch)
    stored = {r.counter: r.value for r in spark.read.parquet(f"{scratch}/counters").collect()}
    from contrail.plans import flight_reports
    direct = {r.counter: r.value for r in flight_reports.delay_counters(spark, odd_dir).collect()}
    assert stored == direct


def test_exported_line_files_read_back_to_records(spark, odd_dir, scratch):
    fo.export_delay_lines(spark, odd_dir, out_dir=scratch)
    back = fo.read_delay_line_files(spark, scratch)
    records = fo._records(spark, odd_dir).drop("source_file", "byte_offset")
    assert normalise([tuple(r) for r in back.collect()]) == normalise([tuple(r) for r in records.collect()])


def test_ingest_rerun_leaves_no_repeats(spark, odd_dir, scratch):
    first = fo.ingest_flight_lines(spark, odd_dir, out_dir=scratch).count()
    again = fo.ingest_flight_lines(spark, odd_dir, out_dir=scratch)
    assert again.count() == first
    assert again.select("source_file", "byte_offset").distinct().count() == first
    assert os.path.isdir(f"{scratch}/flights/year=2021")
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0
