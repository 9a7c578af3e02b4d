"""Tests of the mark for rows whose id may be in a table."""

from __future__ import annotations

from contrail.llm.membership import marked


def test_marks_every_id_of_the_table_and_few_others_without_python(spark):
    ids = spark.range(0, 40_000, 4).toDF("wanted")
    rows = marked(spark.range(40_000).toDF("node"), ids, "node")
    assert "Python" not in rows._jdf.queryExecution().toString() and rows.count() == 40_000
    found = {r.node for r in rows.where("may_be_in").collect()}
    assert set(range(0, 40_000, 4)) <= found and len(found) < 10_100
    assert marked(ids, ids.limit(0), "wanted").where("may_be_in").count() == 0
