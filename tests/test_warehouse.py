"""The linked flight tables: names against SQL, and keys over several loads of made-up flights."""

from __future__ import annotations

import pytest

from contrail.operators import warehouse
from contrail.plans import flight_outputs
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_names_match_sql_and_a_second_load_adds_nothing(spark, request, which, scratch):
    data_dir, out = request.getfixturevalue(which), f"{scratch}/warehouse"
    first = flight_outputs.flight_warehouse_load(spark, data_dir, out)
    assert_same(first.drop("origin_key", "dest_key", "carrier_key"), flight_outputs.LINKED_FLIGHTS_SQL, data_dir,
                ["flight_lines", "airports", "carriers"])
    rows = sorted(map(str, first.collect()))
    assert sorted(map(str, flight_outputs.flight_warehouse_load(spark, data_dir, out).collect())) == rows


def test_keys_outlive_loads(spark, scratch):
    flights = lambda *rows: spark.createDataFrame(
        [("f", i, 2024, 1, *codes) for i, codes in rows],
        "source_file string, byte_offset long, year int, month int, origin string, dest string, carrier string")
    airports = lambda *rows: spark.createDataFrame(rows, "iata string, airport string")
    carriers = spark.createDataFrame([("aa\t", "Air A"), ("AA", None)], "code string, description string")
    old = [(0, ("MMM", "kkk ", "AA")), (1, (None, " ", "zz"))]
    warehouse.load_warehouse(flights(*old), airports((" mmm", "Em, Field"), ("UUU", None)), carriers, scratch)
    read = lambda: {r.byte_offset: r for r in warehouse.read_linked_flights(spark, scratch).collect()}
    before = read()
    assert (before[0].origin, before[0].origin_name, before[0].dest, before[0].dest_name) == ("MMM", "Em Field", "KKK", "")
    assert (before[0].carrier_name, before[1].carrier, before[1].carrier_name) == ("AIR A", "ZZ", "UNKNOWN")
    assert (before[1].origin_key, before[1].origin, before[1].dest_key, before[1].dest_name) == (0, None, 0, "")

    # The second load brings codes that sort first, a new name and a flight without a carrier.
    new = [(2, ("AAA", "MMM", None))]
    warehouse.load_warehouse(flights(*old, *new), airports(("MMM", "Zed"), ("BBB", "Bee")), carriers, scratch)
    after = read()
    assert after[0].origin_name == after[2].dest_name == "Zed" and after[2].carrier_name == "UNKNOWN"
    keys = lambda r: (r.origin_key, r.dest_key, r.carrier_key)
    assert len(after) == 3 and all(keys(after[i]) == keys(before[i]) for i in before)
    stored = warehouse.dimension(spark, f"{scratch}/airports").collect()
    assert {r.code for r in stored} == {None, "AAA", "BBB", "KKK", "MMM", "UUU"} and len({r.key for r in stored}) == len(stored)
