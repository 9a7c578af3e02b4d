"""Text counting, enrolment summaries, the catalog table and airport clean-up."""

from __future__ import annotations

import pytest

from contrail.operators import text as text_ops
from contrail.plans import enrolment_jobs as ej
from contrail.plans import text_jobs as tj
from tests.conftest import assert_same

CASES = [
    (tj.line_count, tj.LINE_COUNT_SQL, ["documents"]),
    (tj.alphanumeric_count, tj.ALPHANUMERIC_COUNT_SQL, ["documents"]),
    (tj.word_count, tj.WORD_COUNT_SQL, ["documents"]),
    (tj.first_letter_count, tj.FIRST_LETTER_COUNT_SQL, ["documents"]),
    (tj.flat_map_tokens, tj.FLAT_MAP_TOKENS_SQL, ["documents"]),
    (tj.text_line_offsets, tj.TEXT_LINE_OFFSETS_SQL, ["documents"]),
    (ej.courses_per_user, ej.COURSES_PER_USER_SQL, ["enrolment_lines"]),
    (ej.course_popularity, ej.COURSE_POPULARITY_SQL, ["enrolment_lines"]),
    (ej.latest_user_profile, ej.LATEST_USER_PROFILE_SQL, ["enrolment_lines"]),
    (ej.course_suggestions, ej.COURSE_SUGGESTIONS_SQL, ["enrolment_lines"]),
    (ej.clean_airports, ej.CLEAN_AIRPORTS_SQL, ["airports"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql, tables):
    assert_same(job(spark, odd_dir), sql, odd_dir, tables)


def test_lines_tokens_and_offsets_on_hand_rows(spark):
    # Made-up documents for the test, with repeated, empty and non-ASCII lines.
    docs = spark.createDataFrame(
        [(1, "a1\nb b\n\na1\n"), (2, "x\tA1  a1\r\n\fé2"), (3, None), (4, "\n")], "doc_id long, text string")
    lines = {r.line: r["count"] for r in text_ops.line_count(docs).collect()}
    assert lines == {"a1": 2, "b b": 1, "": 2, "x\tA1  a1\r": 1, "\fé2": 1}
    alnum = {r.line: r["count"] for r in text_ops.alphanumeric_count(docs).collect()}
    assert alnum == {"a1": 2}
    words = {r.token: r["count"] for r in text_ops.word_count(docs).collect()}
    assert words == {"a1": 3, "b": 2, "x": 1, "A1": 1, "é2": 1}
    letters = {r.letter: r["count"] for r in text_ops.first_letter_count(docs).collect()}
    assert letters == {"a": 4, "b": 2, "x": 1, "é": 1}
    tokens = [(r.doc_id, r.position, r.token) for r in text_ops.flat_map_tokens(docs).orderBy("doc_id", "position").collect()]
    assert tokens[:4] == [(1, 0, "a1"), (1, 1, "b"), (1, 2, "b"), (1, 3, "a1")]
    offsets = [r.offset for r in text_ops.line_offsets(docs).where("doc_id = 2").orderBy("offset").collect()]
    assert offsets == [0, len("x\tA1  a1\r\n".encode())]
    twice = text_ops.line_offsets(docs.unionAll(docs).where("doc_id = 1"))
    assert sorted(r.offset for r in twice.collect()) == [0, 0, 3, 3, 7, 7, 8, 8]


def test_table_load_replaces_contents(spark, odd_dir, scratch):
    first = ej.enrolment_table_load(spark, odd_dir, table="user_course_test", location=scratch)
    n = first.count()
    again = ej.enrolment_table_load(spark, odd_dir, table="user_course_test", location=scratch)
    assert again.count() == n
    assert_same(again, ej.ENROLMENT_TABLE_LOAD_SQL, odd_dir, ["enrolment_lines"])


def test_enrolment_records_need_exactly_nine_fields(spark):
    # Made-up export lines: one valid, one with a comma in the nickname, one short.
    lines = spark.createDataFrame([
        ("f", 1, "u1,Ann Lee,1990-01-01,F,D1,2024-01-01 10:00:00,1001,200001,2023-12-01"),
        ("f", 2, "u1,Lee,Ann,1990-01-01,F,D1,2024-01-02 10:00:00,1001,200001,2023-12-01"),
        ("f", 3, "u2,,,,,2024-01-01 10:00:00,1001"),
        ("g", 1, "u1,Ann,1990-01-01,F,D2,2024-01-01 10:00:00,1002,200001,"),
    ], "file_name string, line_no long, line string")
    from contrail.operators import enrolment
    counts = {r.uid: r.records for r in enrolment.courses_per_user(lines).collect()}
    assert counts == {"u1": 2}
    latest = enrolment.latest_user_profile(lines).collect()[0]
    assert (latest.district, latest.records) == ("D2", 2)


def test_table_keeps_spaces_quotes_and_empties(spark, scratch):
    from contrail.operators import enrolment
    from contrail.sources import catalog
    # Made-up export lines with padded, quoted, empty and missing fields.
    lines = spark.createDataFrame([(" Ann ,\"Q\",,x,y,z,1,2,3,extra",), ("u2,only",)], "line string")
    catalog.create_text_table(spark, "spaces_test", enrolment.ENROLMENT_FIELDS, scratch)
    back = catalog.load_overwrite(spark, "spaces_test", enrolment.table_rows(lines)).collect()
    got = sorted(tuple(r) for r in back)
    assert got == sorted([(" Ann ", '"Q"', "", "x", "y", "z", "1", "2", "3"),
                          ("u2", "only", None, None, None, None, None, None, None)])


def test_courses_taken_together(spark):
    """Users u and v share two courses; u chose one of them twice, and a short line does not count."""
    from contrail.operators.enrolment import courses_taken_together
    line = lambda uid, course: (f"{uid},n,,,,2021,t,{course},d",)
    lines = spark.createDataFrame([line("u", "x"), line("u", "x"), line("u", "y"), line("v", "y"), line("v", "x"),
                                   line("w", "y"), line("q", "z"), ("u,t,z",)], "line string")
    assert [tuple(r) for r in courses_taken_together(lines).collect()] == [("x", "y", 2, 2, 3, 2 * 4 / 6)]


def test_suggestions_count_users_in_common_with_each_own_course(spark):
    """Made-up choices: x and y share u and v, z shares only v with each, and nobody else chose what q has."""
    from contrail.operators.enrolment import course_suggestions
    chosen = {"u": "xxy", "v": "xyz", "w": "x", "w2": "x", "q": "p"}
    lines = spark.createDataFrame([(f"{uid},n,,,,2021,t,{course},d",) for uid, courses in chosen.items() for course in courses]
                                  + [("w,t,z",)], "line string")
    got = sorted(tuple(r) for r in course_suggestions(lines).collect())
    assert got == [("u", 1, "z", 2), ("w", 1, "y", 2), ("w", 2, "z", 1), ("w2", 1, "y", 2), ("w2", 2, "z", 1)]
    assert [r.course_id for r in course_suggestions(lines, 1).where("uid = 'w'").collect()] == ["y"]
    assert course_suggestions(lines.limit(0)).collect() == []


def test_suggestions_score_only_courses_in_reach(spark):
    """Made-up catalogue of 400 courses that all share users with course 0, from 400 users down to 1."""
    from contrail.operators.enrolment import courses_in_reach
    own = spark.createDataFrame([("u", 1, "0")], "set_id string, size long, course_a string")
    pairs = spark.createDataFrame([("0", str(i), 400 // i, i) for i in range(1, 401)],
                                  "course_a string, course_b string, users long, place int")
    found = {r.course_b for r in courses_in_reach(own, pairs, 5).collect()}
    assert {"1", "2", "3", "4", "5"} <= found and len(found) < 20


def test_suggestions_equal_a_plain_count(spark):
    """Made-up choices of 120 users among 40 courses, the first ones chosen most, and one user with 30 courses."""
    import random
    from contrail.operators.enrolment import course_suggestions
    draw = random.Random(5)
    chosen = {f"u{i}": {f"c{int(40 * draw.random() ** 3)}" for _ in range(draw.randint(1, 6))} for i in range(120)}
    chosen["all"] = {f"c{i}" for i in range(30)}
    lines = spark.createDataFrame([(f"{u},n,,,,2021,t,{c},d",) for u, courses in chosen.items() for c in courses], "line string")
    shared = lambda a, b: sum(a in courses and b in courses for courses in chosen.values())
    common = {(a, b): shared(a, b) for a in set().union(*chosen.values()) for b in set().union(*chosen.values())}
    expected = set()
    for u, courses in chosen.items():
        scores = {b: sum(common[a, b] for a in courses) for b in {b for _, b in common} - courses}
        best = sorted((-score, b) for b, score in scores.items() if score)[:3]
        expected |= {(u, rank, b, -score) for rank, (score, b) in enumerate(best, 1)}
    assert {tuple(r) for r in course_suggestions(lines, 3).collect()} == expected
