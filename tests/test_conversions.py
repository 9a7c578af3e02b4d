"""XML, SequenceFile, Avro, zip and download round trips."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from contrail.plans import conversion_jobs as cj
from contrail.sources import archives, formats
from tests.conftest import assert_same, normalise

CASES = [
    ("flights_to_xml", cj.FLIGHTS_TO_XML_SQL, ["flight_lines"]),
    ("xml_to_delay_records", cj.XML_TO_DELAY_RECORDS_SQL, ["delay_xml"]),
    ("delay_records_to_sequence", cj.DELAY_RECORDS_TO_SEQUENCE_SQL, ["delay_xml"]),
    ("sequence_to_text", cj.SEQUENCE_TO_TEXT_SQL, ["delay_xml"]),
    ("flights_to_avro", cj.FLIGHTS_TO_AVRO_SQL, ["flight_lines"]),
    ("avro_to_text", cj.AVRO_TO_TEXT_SQL, ["flight_lines"]),
    ("download_plan", cj.DOWNLOAD_PLAN_SQL, ["url_manifest"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_conversion_matches_sql(spark, odd_dir, name, sql, tables):
    assert_same(getattr(cj, name)(spark, odd_dir), sql, odd_dir, tables)


def test_xml_escapes_and_leaves_out_missing_values(spark, scratch):
    # Made-up records with markup characters and a missing carrier.
    recs = spark.createDataFrame(
        [("f/a.csv", 0, 2021, 1, 5, 2, 3, 4, "A&B", "<X>", None), ("f/a.csv", 97, 2021, 12, 31, 5, 0, 0, "É", "Z", "C1")],
        "source_file string, byte_offset long, year int, month int, day_of_month int, day_of_week int, "
        "dep_delay int, arr_delay int, origin string, dest string, carrier string")
    formats.write_xml_by_file(recs, scratch)
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(scratch) for f in fs if f.endswith(".xml")]
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert "A&amp;B" in text and "&lt;X" in text and text.count("<carrier>") == 1
    import xml.etree.ElementTree as ET
    root = ET.parse(files[0]).getroot()
    assert root.tag == "recs" and [r.findtext("origin") for r in root] == ["A&B", "É"]
    back = {r.key: (r.origin, r.destination, r.carrier, r.month) for r in formats.read_xml_records(spark, scratch).collect()}
    assert back == {0: ("A&B", "<X>", None, "01"), 97: ("É", "Z", "C1", "12")}


def test_only_well_formed_xml_gives_records(spark):
    # Made-up documents: a whole one, and one cut short inside its second record.
    whole = ("<recs><rec><key>0</key><year>2021</year><depdelay> 7</depdelay><arrdelay>-3</arrdelay></rec>\n"
             "<rec>\n  <key>50</key><month>04</month><depdelay>7.0</depdelay><origin> A&amp;B </origin>"
             "<remark>x &lt; y</remark></rec></recs>")
    cut = "<recs><rec><year>2021</year></rec><rec><key>99</key><year>20"
    more = {f"more{i}.xml": whole + end for i, end in enumerate([" text", "<recs/>", "<", "&amp;"])}
    docs = spark.createDataFrame([("a.xml", whole + "\n<!-- the end -->\n"), ("cut.xml", cut), *more.items()],
                                 "file_name string, content string")
    rows = [tuple(r) for r in formats.parse_xml_documents(docs).orderBy("position").collect()]
    assert rows == [("a.xml", 0, 2021, None, None, None, 7, -3, None, None, None),
                    ("a.xml", 1, None, 4, None, None, None, None, "A&B", None, None)]
    broken = {"cut.xml": len(cut)} | {name: len(text) for name, text in more.items()}
    assert dict(tuple(r) for r in formats.malformed_xml_documents(docs).collect()) == broken
    report = {r.file_name: tuple(r)[1:] for r in formats.xml_report(docs).collect()}
    assert report == {"a.xml": (True, 2, 2)} | {name: (False, 0, 0) for name in broken}


def test_numbers_of_xml_records_are_checked(spark):
    # Made-up records: a good one, a repeated element whose first value counts, a number with a point, and one nested deeper.
    numbers = "<year> 2021\n</year><month>+4</month><date>05</date><dayofweek>1</dayofweek><depdelay>-3</depdelay>"
    good = f"<r>{numbers}<arrdelay>&#49;</arrdelay></r>"
    rows = [("a", f"<x>{good}<r>{numbers}<arrdelay/><arrdelay>1</arrdelay></r><R/><y>{good}</y></x>"),
            ("b", f"<any>{good}{good.replace('05', '5.0')}</any>"), ("c", "<r/>"), ("d", ""), ("e", None)]
    docs = spark.createDataFrame(rows, "file_name string, content string")
    got = {r.file_name: tuple(r)[1:] for r in formats.xml_report(docs, "r").collect()}
    assert got == {"a": (True, 2, 1), "b": (True, 2, 1), "c": (True, 0, 0), "d": (False, 0, 0), "e": (False, 0, 0)}


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_archives_expand_and_report_damage(spark):
    line = "2021,3,4,4,900,905,1100,1105,KL,12,N1,120,120,100,-5,-5,AAA,BBB,500,5,10,0,NA,0,NA,NA,NA,NA,NA"
    good = _zip([("ontime/2021/segment_00.csv", ("year,month\n" + line + "\n\n" + line + "\r\n").encode()),
                 ("notes/läs mig.txt", "hej".encode()), ("empty/", b"")])
    broken = _zip([("ontime/x.csv", b"data" * 100)])[:-30]
    rows = spark.createDataFrame([("a.zip", good), ("b.zip", broken), ("c.zip", b"not a zip")],
                                 "archive_name string, content binary")
    expanded = archives.expand_archives(rows).collect()
    entries = {(r.archive_name, r.entry_name): r.size for r in expanded if r.error is None}
    assert entries == {("a.zip", "ontime/2021/segment_00.csv"): len(("year,month\n" + line + "\n\n" + line + "\r\n").encode()),
                       ("a.zip", "notes/läs mig.txt"): 3}
    assert sorted(r.archive_name for r in expanded if r.error is not None) == ["b.zip", "c.zip"]


def test_archive_flight_lines_on_stored_archives(spark, small_dir):
    from contrail.sources.tables import read_table
    got = cj.archive_flight_lines(spark, small_dir)
    n = 0
    for r in read_table(spark, small_dir, "delay_archives").collect():
        try:
            z = zipfile.ZipFile(io.BytesIO(r.content))
            for info in z.infolist():
                if info.filename.lower().endswith(".csv"):
                    for l in z.read(info).decode("utf-8").split("\n"):
                        f = l.rstrip("\r").split(",")
                        if len(f) >= 29 and f[0].replace(" ", "").replace('"', "").lower() != "year" \
                                and all(x.lstrip("+-").isdigit() for x in f[:4]):
                            n += 1
        except zipfile.BadZipFile:
            pass
    assert got.count() == n > 0


def test_xml_files_on_disk_read_like_the_table(spark, small_dir, scratch):
    from contrail.sources.tables import read_table
    docs = read_table(spark, small_dir, "delay_xml").collect()
    for i, r in enumerate(docs):
        os.makedirs(f"{scratch}/xml", exist_ok=True)
        with open(f"{scratch}/xml/{i:04d}.xml", "w", encoding="utf-8") as f:
            f.write(r.content)
    got = formats.read_xml_files(spark, f"{scratch}/xml").drop("file_name")
    expected = formats.parse_xml_documents(read_table(spark, small_dir, "delay_xml")).drop("file_name")
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in expected.collect()])
