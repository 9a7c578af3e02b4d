"""Jobs over course-selection export lines (``enrolment_lines``) and the airport
dimension clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import folded_code, strip_commas
from contrail.operators import enrolment
from contrail.session import work_dir
from contrail.sources import catalog
from contrail.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrolment_lines")


def courses_per_user(spark: SparkSession, data_dir: str, fields: int = 9, key_position: int = 0) -> DataFrame:
    """Valid course-selection records per user id."""
    return enrolment.courses_per_user(_lines(spark, data_dir), fields, key_position)


_VALID_SQL = """WITH recs AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM enrolment_lines
  WHERE len(string_split(line, ',')) = 9
)"""

COURSES_PER_USER_SQL = _VALID_SQL + "\nSELECT f[1] AS uid, count(*)::BIGINT AS records FROM recs GROUP BY 1"


def course_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term and course: selections and distinct users."""
    return enrolment.course_popularity(_lines(spark, data_dir))


COURSE_POPULARITY_SQL = _VALID_SQL + """
SELECT f[7] AS term_id, f[8] AS course_id, count(*)::BIGINT AS selections,
       count(DISTINCT f[1])::BIGINT AS users FROM recs GROUP BY 1, 2"""


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent profile by last login time."""
    return enrolment.latest_user_profile(_lines(spark, data_dir))


LATEST_USER_PROFILE_SQL = _VALID_SQL + """
SELECT f[1] AS uid, arg_max(f[2], (f[6], file_name, line_no)) AS nickname,
  arg_max(f[3], (f[6], file_name, line_no)) AS birthdate, arg_max(f[4], (f[6], file_name, line_no)) AS gender,
  arg_max(f[5], (f[6], file_name, line_no)) AS district, max(f[6]) AS last_login_time,
  count(*)::BIGINT AS records
FROM recs GROUP BY 1"""


def enrolment_table_load(spark: SparkSession, data_dir: str, table: str = "user_course",
                         location: str | None = None) -> DataFrame:
    """Declare a nine-column text table over delimited files and load every
    enrolment line into it, replacing earlier contents."""
    location = location or work_dir(spark, "enrolment_table")
    catalog.create_text_table(spark, table, enrolment.ENROLMENT_FIELDS, location)
    return catalog.load_overwrite(spark, table, enrolment.table_rows(_lines(spark, data_dir)))


ENROLMENT_TABLE_LOAD_SQL = """
SELECT f[1] AS uid, f[2] AS nickname, f[3] AS birthdate, f[4] AS gender, f[5] AS district,
       f[6] AS last_login_time, f[7] AS term_id, f[8] AS course_id, f[9] AS select_date
FROM (SELECT string_split(line, ',') AS f FROM enrolment_lines)"""


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One airport row per normalised code (trimmed, upper-cased), with the
    greatest comma-free name ('' if none) and the smallest coordinates."""
    return (
        read_table(spark, data_dir, "airports").withColumn("code", folded_code(F.col("iata"))).where("code is not null")
        .groupBy(F.col("code").alias("iata"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.coalesce(F.max(strip_commas(F.trim(F.col("airport")))), F.lit("")).alias("airport"),
             F.min("lat").alias("lat"), F.min("long").alias("long"))
    )


CLEAN_AIRPORTS_SQL = """
SELECT upper(regexp_replace(iata, '^\\s+|\\s+$', '', 'g')) AS iata, count(*)::BIGINT AS rows,
       coalesce(max(replace(trim(airport), ',', '')), '') AS airport, min(lat) AS lat, min(long) AS long
FROM airports WHERE upper(regexp_replace(iata, '^\\s+|\\s+$', '', 'g')) <> '' GROUP BY 1"""


def courses_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses chosen by the same users, as a basis for suggestions."""
    return enrolment.courses_taken_together(_lines(spark, data_dir))


COURSES_TAKEN_TOGETHER_SQL = _VALID_SQL + """,
taken AS (SELECT DISTINCT f[1] AS uid, f[8] AS course FROM recs),
size AS (SELECT course, count(*) AS users FROM taken GROUP BY 1)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS users, any_value(sa.users) AS users_a,
       any_value(sb.users) AS users_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT uid) FROM taken) / (any_value(sa.users) * any_value(sb.users)) AS lift
FROM taken a JOIN taken b ON a.uid = b.uid AND a.course < b.course
JOIN size sa ON sa.course = a.course JOIN size sb ON sb.course = b.course GROUP BY 1, 2"""


def course_suggestions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every user the courses that users with the same courses chose most."""
    return enrolment.course_suggestions(_lines(spark, data_dir), n)


COURSE_SUGGESTIONS_SQL = _VALID_SQL + """,
taken AS (SELECT DISTINCT f[1] AS uid, f[8] AS course FROM recs),
pairs AS (SELECT a.course AS own, b.course AS other, count(*) AS users
          FROM taken a JOIN taken b ON a.uid = b.uid AND a.course <> b.course GROUP BY 1, 2),
scores AS (SELECT t.uid, p.other AS course_id, sum(p.users)::BIGINT AS score FROM taken t JOIN pairs p ON p.own = t.course
           WHERE NOT EXISTS (SELECT 1 FROM taken h WHERE h.uid = t.uid AND h.course = p.other) GROUP BY 1, 2)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, course_id)::INTEGER AS rank, course_id, score
FROM scores QUALIFY rank <= 5"""
