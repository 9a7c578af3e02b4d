"""Analytic jobs over the flight table.  Each takes ``(spark, data_dir)``, reads
the landed lines (and dimensions) stored under ``data_dir`` and returns the
report as a DataFrame.  The ``*_SQL`` constants state the same reports in DuckDB
SQL over the raw tables; the tests compare the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aggregates, deliveries, flights as flight_ops, joins, windows
from contrail.plans.common import DELAY_RECORDS_SQL, FLIGHTS_SQL, flights, raw_lines
from contrail.sources.tables import read_table


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, years pooled: flights and punctuality shares."""
    return aggregates.monthly_punctuality(flights(spark, data_dir))


MONTHLY_PUNCTUALITY_SQL = FLIGHTS_SQL + """
SELECT lpad(CAST(month AS VARCHAR), 2, '0') AS month, count(*)::BIGINT AS total,
  count_if(coalesce(arr_delay, 0) <= 0)::DOUBLE / count(*) AS on_time_arrivals,
  count_if(coalesce(arr_delay, 0) > 0)::DOUBLE / count(*) AS delayed_arrivals,
  count_if(coalesce(dep_delay, 0) <= 0)::DOUBLE / count(*) AS on_time_departures,
  count_if(coalesce(dep_delay, 0) > 0)::DOUBLE / count(*) AS delayed_departures,
  count_if(cancelled)::DOUBLE / count(*) AS cancelled,
  count_if(diverted)::DOUBLE / count(*) AS diverted
FROM flights GROUP BY month"""


def weekday_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday (1 = Monday): flights and punctuality shares."""
    return aggregates.weekday_punctuality(flights(spark, data_dir))


WEEKDAY_PUNCTUALITY_SQL = FLIGHTS_SQL + """
SELECT day_of_week, count(*)::BIGINT AS total,
  count_if(coalesce(arr_delay, 0) <= 0)::DOUBLE / count(*) AS on_time_arrivals,
  count_if(coalesce(arr_delay, 0) > 0)::DOUBLE / count(*) AS delayed_arrivals,
  count_if(coalesce(dep_delay, 0) <= 0)::DOUBLE / count(*) AS on_time_departures,
  count_if(coalesce(dep_delay, 0) > 0)::DOUBLE / count(*) AS delayed_departures,
  count_if(cancelled)::DOUBLE / count(*) AS cancelled,
  count_if(diverted)::DOUBLE / count(*) AS diverted
FROM flights GROUP BY day_of_week"""


def select_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten display columns per flight."""
    return flight_ops.select_flights(flights(spark, data_dir))


_SELECT_COLUMNS = """source_file, byte_offset,
  lpad(CAST(month AS VARCHAR), 2, '0') || '/' || lpad(CAST(day_of_month AS VARCHAR), 2, '0')
    || '/' || CAST(year AS VARCHAR) AS flight_date,
  CASE WHEN length(CAST(dep_time AS VARCHAR)) >= 4 THEN CAST(dep_time AS VARCHAR)
       ELSE lpad(CAST(dep_time AS VARCHAR), 4, '0') END AS dep_time,
  CASE WHEN length(CAST(arr_time AS VARCHAR)) >= 4 THEN CAST(arr_time AS VARCHAR)
       ELSE lpad(CAST(arr_time AS VARCHAR), 4, '0') END AS arr_time,
  origin, dest, distance, actual_elapsed, crs_elapsed, dep_delay, arr_delay"""

SELECT_FLIGHTS_SQL = FLIGHTS_SQL + f"\nSELECT {_SELECT_COLUMNS} FROM flights"


def delayed_flights(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Flights late by at least ``minutes`` on either side, tagged B, O or D."""
    return flight_ops.delayed_flights(flights(spark, data_dir), minutes)


DELAYED_FLIGHTS_SQL = FLIGHTS_SQL + f"""
SELECT {_SELECT_COLUMNS},
  CASE WHEN coalesce(dep_delay, 0) >= 1 AND coalesce(arr_delay, 0) >= 1 THEN 'B'
       WHEN coalesce(dep_delay, 0) >= 1 THEN 'O' ELSE 'D' END AS delay_type
FROM flights WHERE coalesce(dep_delay, 0) >= 1 OR coalesce(arr_delay, 0) >= 1"""


def delay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-field delay record of every flight."""
    return flight_ops.delay_records(flights(spark, data_dir))


DELAY_RECORDS_QUERY_SQL = DELAY_RECORDS_SQL + "\nSELECT * FROM delay_records"


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per month number, years pooled."""
    return aggregates.count_by_month(flights(spark, data_dir))


COUNT_BY_MONTH_SQL = FLIGHTS_SQL + "\nSELECT month, count(*)::BIGINT AS flights FROM flights GROUP BY month"


def delay_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality category totals and delayed flights per month and weekday."""
    return aggregates.delay_counters(flights(spark, data_dir))


DELAY_COUNTERS_SQL = DELAY_RECORDS_SQL + """,
named AS (
  SELECT CASE WHEN dep_delay > 0 AND arr_delay > 0 THEN 'DelayedDepDelayedArr'
              WHEN dep_delay > 0 THEN 'DelayedDepOnTimeArr'
              WHEN arr_delay > 0 THEN 'OnTimeDepDelayedArr'
              ELSE 'OnTimeDepOnTimeArr' END AS counter FROM delay_records
  UNION ALL
  SELECT 'MONTH_' || month FROM delay_records WHERE dep_delay > 0 OR arr_delay > 0
  UNION ALL
  SELECT 'DAY_OF_WEEK_' || day_of_week FROM delay_records WHERE dep_delay > 0 OR arr_delay > 0
)
SELECT counter, count(*)::BIGINT AS value FROM named GROUP BY counter"""


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled departure hour: flights, late share and mean delay."""
    return aggregates.hourly_departure_profile(flights(spark, data_dir))


HOURLY_DEPARTURE_PROFILE_SQL = FLIGHTS_SQL + """
SELECT CAST(floor(crs_dep_time / 100) AS INTEGER) AS hour, count(*)::BIGINT AS flights,
  count_if(coalesce(dep_delay, 0) > 0)::DOUBLE / count(*) AS late_share,
  avg(dep_delay) AS avg_dep_delay
FROM flights WHERE crs_dep_time IS NOT NULL GROUP BY 1"""


def cancellations_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and cancellation code: cancelled flights and their share."""
    return aggregates.cancellations_by_carrier(flights(spark, data_dir))


CANCELLATIONS_BY_CARRIER_SQL = FLIGHTS_SQL + """,
totals AS (SELECT carrier, count(*) AS n FROM flights GROUP BY carrier)
SELECT f.carrier, f.cancellation_code, count(*)::BIGINT AS cancelled,
       count(*)::DOUBLE / any_value(t.n) AS share
FROM flights f JOIN totals t ON f.carrier IS NOT DISTINCT FROM t.carrier
WHERE f.cancelled GROUP BY f.carrier, f.cancellation_code"""


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year, minutes attributed to each delay cause."""
    return aggregates.delay_cause_breakdown(flights(spark, data_dir))


DELAY_CAUSE_BREAKDOWN_SQL = FLIGHTS_SQL + """
SELECT carrier, year,
  coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
  coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
  coalesce(sum(nas_delay), 0)::BIGINT AS nas_minutes,
  coalesce(sum(security_delay), 0)::BIGINT AS security_minutes,
  coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes,
  count(carrier_delay)::BIGINT AS with_causes
FROM flights GROUP BY carrier, year"""


def routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: distinct routes, distinct origins and flights."""
    return aggregates.routes_per_carrier(flights(spark, data_dir))


ROUTES_PER_CARRIER_SQL = FLIGHTS_SQL + """
SELECT carrier, count(DISTINCT (origin, dest))::BIGINT AS routes,
       count(DISTINCT origin)::BIGINT AS origins, count(*)::BIGINT AS flights
FROM flights WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY carrier"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, flights by months of delivery lag."""
    return aggregates.late_rows_report(flights(spark, data_dir))


LATE_ROWS_REPORT_SQL = FLIGHTS_SQL + """,
d AS (
  SELECT CAST(regexp_extract(source_file, 'ontime/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) AS dy,
         CAST(regexp_extract(source_file, 'ontime/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) AS dm,
         year, month FROM flights
)
SELECT dy AS delivery_year, dm AS delivery_month,
       CAST((dy * 12 + dm) - (year * 12 + month) AS INTEGER) AS lag_months, count(*)::BIGINT AS flights
FROM d GROUP BY 1, 2, 3"""


def taxi_out_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: taxi-out minimum, maximum, mean and median."""
    return aggregates.taxi_out_stats(flights(spark, data_dir))


TAXI_OUT_STATS_SQL = FLIGHTS_SQL + """
SELECT origin, count(*)::BIGINT AS flights, min(taxi_out) AS min_taxi_out,
       max(taxi_out) AS max_taxi_out, avg(taxi_out) AS avg_taxi_out,
       quantile_disc(taxi_out, 0.5) AS median_taxi_out
FROM flights WHERE origin IS NOT NULL AND taxi_out IS NOT NULL GROUP BY origin"""


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and date: departures and arrivals flown."""
    return aggregates.airport_daily_traffic(flights(spark, data_dir))


AIRPORT_DAILY_TRAFFIC_SQL = FLIGHTS_SQL + """,
ev AS (
  SELECT origin AS airport, year, month, day_of_month, 1 AS dep, 0 AS arr FROM flights WHERE NOT cancelled
  UNION ALL
  SELECT dest, year, month, day_of_month, 0, CASE WHEN diverted THEN 0 ELSE 1 END
  FROM flights WHERE NOT cancelled
)
SELECT airport, year, month, day_of_month, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
FROM ev WHERE airport IS NOT NULL GROUP BY 1, 2, 3, 4"""


def route_delay_ranking(spark: SparkSession, data_dir: str, min_flights: int = 50,
                        n: int = 20) -> DataFrame:
    """The worst ``n`` routes by mean arrival delay among busy routes."""
    return aggregates.route_delay_ranking(flights(spark, data_dir), min_flights, n)


ROUTE_DELAY_RANKING_SQL = FLIGHTS_SQL + """,
r AS (
  SELECT origin, dest, count(*)::BIGINT AS flights, avg(arr_delay) AS avg_arr_delay
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY origin, dest HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, flights, avg_arr_delay
FROM r ORDER BY avg_arr_delay DESC, origin, dest LIMIT 20"""


def top_tails_by_delay(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` aircraft with the largest total arrival delay."""
    return aggregates.top_tails_by_delay(flights(spark, data_dir), n)


TOP_TAILS_BY_DELAY_SQL = FLIGHTS_SQL + """,
t AS (
  SELECT tail_number, sum(coalesce(arr_delay, 0))::BIGINT AS total
  FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, tail_number) AS INTEGER) AS rank, tail_number, total
FROM t ORDER BY total DESC, tail_number LIMIT 10"""


def approx_distinct_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month: flights and estimated distinct aircraft."""
    return aggregates.approx_distinct_tails(flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: approximate median, 90th and 99th percentile arrival delay."""
    return aggregates.approx_delay_quantiles(flights(spark, data_dir))


def join_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay records with the carrier description, ``UNKNOWN`` on a miss."""
    records = flight_ops.delay_records(flights(spark, data_dir))
    return joins.join_carriers(records, read_table(spark, data_dir, "carriers"))


_CARRIER_NAMES_SQL = """,
cn AS (
  SELECT lower(regexp_replace(code, '^[ \\t]+|[ \\t]+$', '', 'g')) AS k,
         max(upper(regexp_replace(description, '^[ \\t]+|[ \\t]+$', '', 'g'))) AS carrier_name
  FROM carriers GROUP BY 1
)"""

JOIN_CARRIERS_SQL = DELAY_RECORDS_SQL + _CARRIER_NAMES_SQL + """
SELECT d.*, coalesce(cn.carrier_name, 'UNKNOWN') AS carrier_name
FROM delay_records d
LEFT JOIN cn ON lower(regexp_replace(d.carrier, '^[ \\t]+|[ \\t]+$', '', 'g')) = cn.k"""


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier name, year and month: flights, late share, cancellations and
    mean arrival delay."""
    named = joins.join_carriers(flights(spark, data_dir), read_table(spark, data_dir, "carriers"))
    return aggregates.carrier_monthly_scorecard(named)


CARRIER_MONTHLY_SCORECARD_SQL = FLIGHTS_SQL + _CARRIER_NAMES_SQL + """
SELECT coalesce(cn.carrier_name, 'UNKNOWN') AS carrier_name, year, month, count(*)::BIGINT AS flights,
  count_if(coalesce(arr_delay, 0) > 0)::DOUBLE / count(*) AS late_share,
  count_if(cancelled)::BIGINT AS cancelled, avg(arr_delay) AS avg_arr_delay
FROM flights f
LEFT JOIN cn ON lower(regexp_replace(f.carrier, '^[ \\t]+|[ \\t]+$', '', 'g')) = cn.k
GROUP BY 1, 2, 3"""


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay records with origin, destination and carrier names ('' on a miss)."""
    records = flight_ops.delay_records(flights(spark, data_dir))
    return joins.enrich_flights(records, read_table(spark, data_dir, "airports"),
                                read_table(spark, data_dir, "carriers"))


ENRICH_FLIGHTS_SQL = DELAY_RECORDS_SQL + """,
an AS (SELECT iata, replace(max(airport), ',', '') AS name FROM airports GROUP BY iata),
cn AS (SELECT code, replace(max(description), ',', '') AS name FROM carriers GROUP BY code)
SELECT d.*, coalesce(o.name, '') AS origin_name, coalesce(t.name, '') AS dest_name,
       coalesce(c.name, '') AS carrier_name
FROM delay_records d
LEFT JOIN an o ON d.origin = o.iata
LEFT JOIN an t ON d.dest = t.iata
LEFT JOIN cn c ON d.carrier = c.code"""


def connecting_flights(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Outbound and inbound flight pairs at the same airport and date."""
    return joins.connecting_flights(flights(spark, data_dir), ordered)


CONNECTING_FLIGHTS_SQL = FLIGHTS_SQL + """
SELECT o.year, o.month, o.day_of_month, o.origin AS airport,
  o.source_file AS out_source_file, o.byte_offset AS out_byte_offset,
  o.flight_number AS out_flight_number, o.dep_time AS out_dep_time,
  i.source_file AS in_source_file, i.byte_offset AS in_byte_offset,
  i.flight_number AS in_flight_number, i.arr_time AS in_arr_time
FROM flights o JOIN flights i
  ON o.origin = i.dest AND o.year = i.year AND o.month = i.month AND o.day_of_month = i.day_of_month
WHERE NOT (o.source_file = i.source_file AND o.byte_offset = i.byte_offset)"""


def daily_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and date: connecting pairs and inbound flights with one."""
    return joins.daily_connections(flights(spark, data_dir))


DAILY_CONNECTIONS_SQL = FLIGHTS_SQL + """,
pairs AS (
  SELECT o.origin AS airport, o.year, o.month, o.day_of_month, i.source_file AS isf, i.byte_offset AS ibo
  FROM flights o JOIN flights i
    ON o.origin = i.dest AND o.year = i.year AND o.month = i.month AND o.day_of_month = i.day_of_month
  WHERE NOT (o.source_file = i.source_file AND o.byte_offset = i.byte_offset)
    AND o.dep_time IS NOT NULL AND i.arr_time IS NOT NULL AND o.dep_time > i.arr_time
)
SELECT airport, year, month, day_of_month, count(*)::BIGINT AS connections,
       count(DISTINCT (isf, ibo))::BIGINT AS inbound
FROM pairs GROUP BY 1, 2, 3, 4"""


def consecutive_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each late arrival with the previous late arrival at its destination."""
    return windows.consecutive_arrival_delays(flights(spark, data_dir))


CONSECUTIVE_ARRIVAL_DELAYS_SQL = FLIGHTS_SQL + """,
late AS (
  SELECT dest, source_file, byte_offset,
    lpad(CAST(year AS VARCHAR), 4, '0') || lpad(CAST(month AS VARCHAR), 2, '0')
      || lpad(CAST(day_of_month AS VARCHAR), 2, '0')
      || CASE WHEN length(CAST(arr_time AS VARCHAR)) >= 4 THEN CAST(arr_time AS VARCHAR)
              ELSE lpad(CAST(arr_time AS VARCHAR), 4, '0') END AS arrival_key,
    arr_delay
  FROM flights WHERE arr_delay > 0 AND arr_time IS NOT NULL AND dest IS NOT NULL
)
SELECT dest, source_file, byte_offset, arrival_key, arr_delay,
  lag(source_file) OVER w AS prev_source_file, lag(byte_offset) OVER w AS prev_byte_offset,
  lag(arrival_key) OVER w AS prev_arrival_key, lag(arr_delay) OVER w AS prev_arr_delay
FROM late WINDOW w AS (PARTITION BY dest ORDER BY arrival_key, source_file, byte_offset)"""


def tail_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day, ground time between consecutive flights."""
    return windows.tail_turnarounds(flights(spark, data_dir))


TAIL_TURNAROUNDS_SQL = FLIGHTS_SQL + """,
prev AS (
  SELECT tail_number, source_file, byte_offset, origin, dep_time,
    lag(dest) OVER w AS prev_dest, lag(arr_time) OVER w AS prev_arr_time,
    lag(source_file) OVER w AS prev_source_file, lag(byte_offset) OVER w AS prev_byte_offset
  FROM flights WHERE tail_number IS NOT NULL AND NOT cancelled
  WINDOW w AS (PARTITION BY tail_number, year, month, day_of_month
               ORDER BY crs_dep_time NULLS FIRST, source_file, byte_offset)
)
SELECT tail_number, source_file, byte_offset, prev_source_file, prev_byte_offset,
  CAST((floor(dep_time / 100) * 60 + dep_time % 100) - (floor(prev_arr_time / 100) * 60 + prev_arr_time % 100)
       AS INTEGER) AS ground_minutes,
  origin = prev_dest AS same_airport
FROM prev WHERE prev_source_file IS NOT NULL"""


def flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed flight table itself."""
    return flights(spark, data_dir)


FLIGHT_TABLE_SQL = FLIGHTS_SQL + "\nSELECT * FROM flights"



def airport_hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and scheduled hour: scheduled departures and arrivals, late
    shares and mean taxi times."""
    return aggregates.airport_hourly_congestion(flights(spark, data_dir))


AIRPORT_HOURLY_CONGESTION_SQL = FLIGHTS_SQL + """,
ev AS (
  SELECT origin AS airport, CAST(floor(crs_dep_time / 100) AS INTEGER) AS hour, 1 AS dep, 0 AS arr,
         CASE WHEN coalesce(dep_delay, 0) > 0 THEN 1 ELSE 0 END AS late, taxi_out, NULL::INTEGER AS taxi_in
  FROM flights
  UNION ALL
  SELECT dest, CAST(floor(crs_arr_time / 100) AS INTEGER), 0, 1,
         CASE WHEN coalesce(arr_delay, 0) > 0 THEN 1 ELSE 0 END, NULL::INTEGER, taxi_in
  FROM flights
)
SELECT airport, hour, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
  CASE WHEN sum(dep) > 0 THEN sum(late * dep)::DOUBLE / sum(dep) END AS dep_late_share,
  CASE WHEN sum(arr) > 0 THEN sum(late * arr)::DOUBLE / sum(arr) END AS arr_late_share,
  avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
FROM ev WHERE airport IS NOT NULL AND hour IS NOT NULL GROUP BY airport, hour"""


def carrier_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month: on-time arrival share and its change from the
    same month a year earlier."""
    return aggregates.carrier_on_time_trend(flights(spark, data_dir))


CARRIER_ON_TIME_TREND_SQL = FLIGHTS_SQL + """,
m AS (
  SELECT carrier, year, month, count(*)::BIGINT AS flights,
         avg(CASE WHEN coalesce(arr_delay, 0) <= 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS on_time_share
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier, year, month
)
SELECT m.carrier, m.year, m.month, m.flights, m.on_time_share, p.on_time_share AS prior_share,
       m.on_time_share - p.on_time_share AS change
FROM m LEFT JOIN m p ON p.carrier = m.carrier AND p.month = m.month AND p.year = m.year - 1"""


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day, runs of flights that pass late-aircraft delay on."""
    return windows.late_aircraft_chains(flights(spark, data_dir))


LATE_AIRCRAFT_CHAINS_SQL = FLIGHTS_SQL + """,
flown AS (
  SELECT *, coalesce(late_aircraft_delay, 0) AS lad FROM flights
  WHERE tail_number IS NOT NULL AND NOT cancelled AND dep_time IS NOT NULL
),
runs AS (
  SELECT tail_number, year, month, day_of_month, source_file, byte_offset, lad,
    row_number() OVER w AS pos,
    sum(CASE WHEN lad > 0 THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flown
  WINDOW w AS (PARTITION BY tail_number, year, month, day_of_month ORDER BY dep_time, source_file, byte_offset)
)
SELECT tail_number, year, month, day_of_month, arg_min(source_file, pos) AS first_source_file,
       arg_min(byte_offset, pos) AS first_byte_offset, count(*)::BIGINT AS flights,
       (sum(lad) - arg_min(lad, pos))::BIGINT AS carried_minutes
FROM runs GROUP BY tail_number, year, month, day_of_month, run HAVING count(*) >= 2"""


def airport_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an airport's departures were far later than in its own four weeks before."""
    return windows.airport_delay_anomalies(flights(spark, data_dir))


AIRPORT_DELAY_ANOMALIES_SQL = FLIGHTS_SQL + """,
daily AS (
  SELECT origin, TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day_of_month) AS DATE) AS flight_date,
         count(*) AS flights, avg(dep_delay) AS v
  FROM flights WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1, 2
),
w AS (
  SELECT d.origin, d.flight_date, any_value(d.flights) AS flights, any_value(d.v) AS v, count(p.v) AS n,
         avg(p.v) AS mean, stddev_samp(p.v) AS spread
  FROM daily d LEFT JOIN daily p ON p.origin = d.origin AND d.flight_date - p.flight_date BETWEEN 1 AND 28
  WHERE d.flight_date IS NOT NULL GROUP BY 1, 2
)
SELECT origin, flight_date, flights, v AS avg_dep_delay, n AS baseline_days, CASE WHEN n >= 14 THEN mean END AS baseline_avg,
       n >= 14 AND v > mean + 3 * spread AS unusual
FROM w"""


def missed_connections(spark: SparkSession, data_dir: str, min_gap: int = 30, max_gap: int = 180) -> DataFrame:
    """Per airport and month, planned connections and how many of them delays broke."""
    return joins.missed_connections(flights(spark, data_dir), min_gap, max_gap)


MISSED_CONNECTIONS_SQL = FLIGHTS_SQL + """,
f AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS lands
  FROM flights
  WHERE NOT cancelled AND NOT diverted AND origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
    AND arr_delay IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_arr_time BETWEEN 0 AND 2400
)
SELECT o.origin AS airport, o.year, o.month, count(*) AS planned,
       count_if(o.leaves + o.dep_delay < i.lands + i.arr_delay)::BIGINT AS missed,
       count_if(o.leaves + o.dep_delay < i.lands + i.arr_delay) / count(*) AS missed_share
FROM f i JOIN f o ON o.origin = i.dest AND o.year = i.year AND o.month = i.month AND o.day_of_month = i.day_of_month
WHERE o.leaves - i.lands BETWEEN 30 AND 180 AND (o.source_file, o.byte_offset) <> (i.source_file, i.byte_offset)
GROUP BY 1, 2, 3"""


def dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that flights use but the airport and carrier tables lack."""
    return deliveries.dimension_gaps(flights(spark, data_dir), read_table(spark, data_dir, "airports"),
                                     read_table(spark, data_dir, "carriers"))


DIMENSION_GAPS_SQL = FLIGHTS_SQL + r""",
used AS (
  SELECT 'airport' AS dimension, origin AS code, source_file, byte_offset FROM flights
  UNION ALL SELECT 'airport', dest, source_file, byte_offset FROM flights
  UNION ALL SELECT 'carrier', carrier, source_file, byte_offset FROM flights
),
folded AS (SELECT * REPLACE (upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS code) FROM used),
known AS (
  SELECT 'airport' AS dimension, upper(regexp_replace(iata, '^\s+|\s+$', '', 'g')) AS code FROM airports
  UNION SELECT 'carrier', upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) FROM carriers
)
SELECT dimension, code, count(DISTINCT (source_file, byte_offset)) AS flights, count(DISTINCT source_file) AS files
FROM folded ANTI JOIN known USING (dimension, code) WHERE code <> '' GROUP BY 1, 2"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each repeated delivery of a file changed since the delivery before it."""
    return deliveries.redelivery_audit(raw_lines(spark, data_dir))


REDELIVERY_AUDIT_SQL = """
WITH d AS (
  SELECT source_file, ingested_at, lag(ingested_at) OVER (PARTITION BY source_file ORDER BY ingested_at) AS since
  FROM (SELECT DISTINCT source_file, ingested_at FROM flight_lines)
),
l AS (SELECT DISTINCT source_file, ingested_at, byte_offset, line FROM flight_lines),
new AS (SELECT d.*, byte_offset, line FROM d JOIN l USING (source_file, ingested_at) WHERE since IS NOT NULL),
old AS (SELECT d.*, byte_offset, line FROM d JOIN l ON l.source_file = d.source_file AND l.ingested_at = d.since)
SELECT source_file, ingested_at, since AS previous_ingested_at, count_if(new.line = old.line)::BIGINT AS unchanged,
       count_if(new.line <> old.line)::BIGINT AS changed, count_if(old.line IS NULL)::BIGINT AS added,
       count_if(new.line IS NULL)::BIGINT AS removed
FROM new FULL JOIN old USING (source_file, ingested_at, since, byte_offset) GROUP BY 1, 2, 3"""


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and delays by carrier, origin airport and month with every subtotal."""
    return aggregates.delay_cube(flights(spark, data_dir))


DELAY_CUBE_SQL = FLIGHTS_SQL + """
SELECT carrier, origin, month, grouping(carrier) = 1 AS all_carriers, grouping(origin) = 1 AS all_origins,
       grouping(month) = 1 AS all_months, count(*) AS flights, count_if(coalesce(dep_delay, 0) > 0) AS late_departures,
       count_if(coalesce(arr_delay, 0) > 0) AS late_arrivals, sum(coalesce(arr_delay, 0))::BIGINT AS arr_delay_minutes
FROM flights GROUP BY CUBE (carrier, origin, month)"""
