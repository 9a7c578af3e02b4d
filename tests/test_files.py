"""File readers and writers: text with offsets, landed files, dimensions,
delimited rows, key-value lines, and user-function helpers."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators import ordering, sets
from contrail.sources import flight_lines as fl
from contrail.sources import text


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_text_offsets_are_byte_positions(spark, scratch):
    body = "año,1\r\n\nzz\nlast".encode()
    _write(f"{scratch}/in/a.txt", body)
    _write(f"{scratch}/in/b.txt", b"x\n")
    rows = {(os.path.basename(r.source_file), r.byte_offset): r.line
            for r in text.scan_text(spark, f"{scratch}/in", offsets=True).collect()}
    assert rows == {("a.txt", 0): "año,1\r", ("a.txt", len("año,1\r\n".encode())): "",
                    ("a.txt", len("año,1\r\n\n".encode())): "zz", ("a.txt", len("año,1\r\n\nzz\n".encode())): "last",
                    ("b.txt", 0): "x"}
    for (name, off), line in rows.items():
        data = open(f"{scratch}/in/{name}", "rb").read()
        assert data[off:off + len(line.encode())] == line.encode()


def test_landed_files_parse_like_the_table(spark, scratch):
    line = "2021,3,4,4,900,905,1100,1105, KL,12,N1,120,120,100,7.0,+5,AAA,BBB,500,5,10,0,NA,0,NA,NA,NA,NA,NA"
    _write(f"{scratch}/landing/2021/03/f.csv", f"YEAR,MONTH\n{line}\r\n\n2021,3\n".encode())
    flights = fl.parse_flights(text.read_landed_files(spark, f"{scratch}/landing")).collect()
    assert len(flights) == 1
    f = flights[0]
    assert (f.carrier, f.arr_delay, f.dep_delay, f.byte_offset) == ("KL", None, 5, len(b"YEAR,MONTH\n"))


def test_dimension_csv_keeps_quoted_commas(spark, scratch):
    # Made-up dimension rows with quoted commas and an escaped quote.
    _write(f"{scratch}/air.csv", b'iata,airport,city,state,country,lat,long\n'
                                 b'AAA,"Big, ""Main"" Field",Town,TS,USA,1.5,-2.5\nBBB,,,,,,\n')
    rows = text.read_dimension(spark, f"{scratch}/air.csv", "airports").collect()
    assert rows[0].airport == 'Big, "Main" Field' and rows[0].lat == 1.5
    assert rows[1].airport is None and rows[1].long is None


def test_delimited_round_trip_and_key_value_lines(spark, scratch):
    df = spark.createDataFrame([(1, "a b", None), (2, "", 3)], "x int, y string, z int")
    text.write_delimited(df, f"{scratch}/d", "\t")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/d").collect())
    assert lines == ["1\ta b\tNA", "2\t\t3"]
    kv = text.split_key_value(spark.read.text(f"{scratch}/d"))
    assert sorted((r.key, r.value) for r in kv.collect()) == [("1", "a b\tNA"), ("2", "\t3")]
    back = text.read_delimited(spark, f"{scratch}/d", "x int, y string, z string", "\t").collect()
    assert sorted((r.x, r.z) for r in back) == [(1, "NA"), (2, "3")]


def test_top_n_is_exact_when_the_winner_leads_no_partition(spark):
    # Item Z is never the largest within a partition but has the largest total.
    rows = [("A", 10), ("Z", 6), ("B", 9), ("Z", 6), ("C", 8), ("Z", 6)]
    df = spark.createDataFrame(rows, "item string, value int").repartition(3)
    top = [(r.rank, r.item, r.total) for r in ordering.top_n(df, "item", "value", 2).collect()]
    assert top == [(1, "Z", 18), (2, "A", 10)]


def test_user_predicate_and_flat_map(spark):
    df = spark.createDataFrame([("AB",), ("C",), (None,)], "code string")
    sets.register_sql_predicate(spark, "starts_with_a", lambda v: v.startswith("A"))
    df.createOrReplaceTempView("codes")
    assert [r.code for r in spark.sql("SELECT code FROM codes WHERE starts_with_a(code)").collect()] == ["AB"]
    out = sets.flat_map_rows(df, "code", lambda v: list(v)).select("code", "item").collect()
    assert sorted((r.code, r.item) for r in out) == [("AB", "A"), ("AB", "B"), ("C", "C")]
    arrays = spark.createDataFrame([(["X", "A"],), (["X"],), (None,)], "codes array<string>")
    hits = arrays.select(sets.apply_predicate(F.col("codes"), sets.in_set(["A"]), is_array=True).alias("hit"))
    assert [r.hit for r in hits.collect()] == [True, False, False]


@pytest.mark.parametrize("piece", ["64", "1000000"])
def test_offsets_of_files_read_in_pieces(spark, scratch, piece):
    # Made-up files: long and empty lines, carriage returns, bytes that are no text, a byte order mark, no last line feed.
    rng = random.Random(9)
    lines = [b"x" * rng.choice([0, 3, 40, 300]) + "é\r".encode() * (i % 2) for i in range(60)]
    files = {"a.txt": b"\n".join(lines) + b"\n", "b.txt": b"\xef\xbb\xbfone\n\xff\xfetwo\n\nlast", "c.txt": b"\n", "d.txt": b""}
    expected = set()
    for name, data in files.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
        at = 3 if data.startswith(b"\xef\xbb\xbf") else 0
        for n, line in enumerate(data[at:].removesuffix(b"\n").split(b"\n") if data else []):
            expected.add((name, at, n, line.hex().upper()))
            at += len(line) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        rows = text.scan_text(spark, scratch, offsets=True).selectExpr("source_file", "byte_offset", "line_no", "hex(line)").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(expected) and {(r[0].rsplit("/", 1)[1], *r[1:]) for r in rows} == expected
