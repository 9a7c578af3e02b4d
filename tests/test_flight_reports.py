"""Flight reports compared with their DuckDB statements on stored tables."""

from __future__ import annotations

import pytest

from contrail.plans import flight_reports as fr
from tests.conftest import assert_same

CASES = [
    ("monthly_punctuality", fr.MONTHLY_PUNCTUALITY_SQL, ["flight_lines"]),
    ("weekday_punctuality", fr.WEEKDAY_PUNCTUALITY_SQL, ["flight_lines"]),
    ("flight_table", fr.FLIGHT_TABLE_SQL, ["flight_lines"]),
    ("select_flights", fr.SELECT_FLIGHTS_SQL, ["flight_lines"]),
    ("delayed_flights", fr.DELAYED_FLIGHTS_SQL, ["flight_lines"]),
    ("delay_records", fr.DELAY_RECORDS_QUERY_SQL, ["flight_lines"]),
    ("count_by_month", fr.COUNT_BY_MONTH_SQL, ["flight_lines"]),
    ("delay_counters", fr.DELAY_COUNTERS_SQL, ["flight_lines"]),
    ("hourly_departure_profile", fr.HOURLY_DEPARTURE_PROFILE_SQL, ["flight_lines"]),
    ("cancellations_by_carrier", fr.CANCELLATIONS_BY_CARRIER_SQL, ["flight_lines"]),
    ("delay_cause_breakdown", fr.DELAY_CAUSE_BREAKDOWN_SQL, ["flight_lines"]),
    ("routes_per_carrier", fr.ROUTES_PER_CARRIER_SQL, ["flight_lines"]),
    ("late_rows_report", fr.LATE_ROWS_REPORT_SQL, ["flight_lines"]),
    ("taxi_out_stats", fr.TAXI_OUT_STATS_SQL, ["flight_lines"]),
    ("airport_daily_traffic", fr.AIRPORT_DAILY_TRAFFIC_SQL, ["flight_lines"]),
    ("route_delay_ranking", fr.ROUTE_DELAY_RANKING_SQL, ["flight_lines"]),
    ("top_tails_by_delay", fr.TOP_TAILS_BY_DELAY_SQL, ["flight_lines"]),
    ("join_carriers", fr.JOIN_CARRIERS_SQL, ["flight_lines", "carriers"]),
    ("carrier_monthly_scorecard", fr.CARRIER_MONTHLY_SCORECARD_SQL, ["flight_lines", "carriers"]),
    ("enrich_flights", fr.ENRICH_FLIGHTS_SQL, ["flight_lines", "airports", "carriers"]),
    ("connecting_flights", fr.CONNECTING_FLIGHTS_SQL, ["flight_lines"]),
    ("daily_connections", fr.DAILY_CONNECTIONS_SQL, ["flight_lines"]),
    ("consecutive_arrival_delays", fr.CONSECUTIVE_ARRIVAL_DELAYS_SQL, ["flight_lines"]),
    ("tail_turnarounds", fr.TAIL_TURNAROUNDS_SQL, ["flight_lines"]),
    ("airport_hourly_congestion", fr.AIRPORT_HOURLY_CONGESTION_SQL, ["flight_lines"]),
    ("carrier_on_time_trend", fr.CARRIER_ON_TIME_TREND_SQL, ["flight_lines"]),
    ("late_aircraft_chains", fr.LATE_AIRCRAFT_CHAINS_SQL, ["flight_lines"]),
    ("airport_delay_anomalies", fr.AIRPORT_DELAY_ANOMALIES_SQL, ["flight_lines"]),
    ("missed_connections", fr.MISSED_CONNECTIONS_SQL, ["flight_lines"]),
    ("dimension_gaps", fr.DIMENSION_GAPS_SQL, ["flight_lines", "airports", "carriers"]),
    ("redelivery_audit", fr.REDELIVERY_AUDIT_SQL, ["flight_lines"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small_dir, name, sql, tables):
    assert_same(getattr(fr, name)(spark, small_dir), sql, small_dir, tables)


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, sql, tables):
    assert_same(getattr(fr, name)(spark, odd_dir), sql, odd_dir, tables)


def test_enrichment_broadcasts_the_dimensions(spark, small_dir):
    df = fr.enrich_flights(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3


@pytest.mark.parametrize("name", [c[0] for c in CASES])
def test_reports_run_without_python(spark, small_dir, name):
    plan = getattr(fr, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("bucket_chars", [4, 8, 12])
def test_bucketed_lag_equals_plain_lag_for_any_bucket_size(spark, odd_dir, bucket_chars):
    from contrail.operators import windows
    from contrail.plans.common import flights
    df = windows.consecutive_arrival_delays(flights(spark, odd_dir), bucket_chars=bucket_chars)
    assert_same(df, fr.CONSECUTIVE_ARRIVAL_DELAYS_SQL, odd_dir, ["flight_lines"])


def test_late_aircraft_chains_on_hand_rows(spark):
    from contrail.operators import windows
    # Made-up day of one aircraft: the 2nd and 3rd flights carry delay on, the 4th starts fresh,
    # the 5th carries again; a second aircraft never chains.
    rows = [("N1", 100 * i + 600, lad) for i, lad in enumerate([0, 10, 5, 0, 7])] + [("N2", 700, 0), ("N2", 900, 0)]
    df = spark.createDataFrame(
        [(t, 2024, 1, 2, dep, False, lad, "f.csv", i) for i, (t, dep, lad) in enumerate(rows)],
        "tail_number string, year int, month int, day_of_month int, dep_time int, cancelled boolean, "
        "late_aircraft_delay int, source_file string, byte_offset bigint")
    got = sorted((r.tail_number, r.first_byte_offset, r.flights, r.carried_minutes)
                 for r in windows.late_aircraft_chains(df).collect())
    assert got == [("N1", 0, 3, 15), ("N1", 3, 2, 7)]


def test_redelivery_audit_compares_with_the_delivery_before(spark):
    from contrail.operators.deliveries import redelivery_audit
    rows = [("f", 1, 0, "a"), ("f", 1, 2, "b"), ("f", 1, 4, "c"), ("f", 2, 0, "a"), ("f", 2, 0, "a"), ("f", 2, 2, "B"),
            ("f", 2, 6, "d"), ("f", 3, 0, "a"), ("g", 1, 0, "a")]
    lines = spark.createDataFrame(rows, "source_file string, ingested_at int, byte_offset long, line string")
    assert sorted(tuple(r) for r in redelivery_audit(lines).collect()) == [("f", 2, 1, 1, 1, 1, 1), ("f", 3, 2, 1, 0, 0, 2)]
