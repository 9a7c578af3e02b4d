"""Course-selection records: splitting export lines and per-user summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import work_dir

# The nine fields of a course-selection record, in line order.
ENROLMENT_FIELDS = ["uid", "nickname", "birthdate", "gender", "district", "last_login_time",
                    "term_id", "course_id", "select_date"]


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields``: the line split on every comma, trailing empty fields kept."""
    return lines.withColumn("fields", F.split(F.col(line), ",", -1))


def valid_records(lines: DataFrame, fields: int = 9) -> DataFrame:
    """Lines with exactly ``fields`` fields, with the named fields as columns."""
    split = with_fields(lines).where(F.size("fields") == fields)
    return split.select("*", *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(ENROLMENT_FIELDS)
                              if i < fields])


def courses_per_user(lines: DataFrame, fields: int = 9, key_position: int = 0) -> DataFrame:
    """Valid records per user id (repeats counted)."""
    split = with_fields(lines).where(F.size("fields") == fields)
    return split.groupBy(F.get(F.col("fields"), key_position).alias("uid")) \
        .agg(F.count(F.lit(1)).alias("records"))


def table_rows(lines: DataFrame) -> DataFrame:
    """Every line as nine text columns: missing fields null, extra ones dropped."""
    split = with_fields(lines)
    return split.select(*[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(ENROLMENT_FIELDS)])


def course_popularity(lines: DataFrame) -> DataFrame:
    """Per term and course: selections and distinct users among valid records."""
    return valid_records(lines).groupBy("term_id", "course_id").agg(
        F.count(F.lit(1)).alias("selections"), F.count_distinct("uid").alias("users"))


def latest_user_profile(lines: DataFrame) -> DataFrame:
    """Per user: the profile fields of the record with the latest login time
    (ties by file name, then line number), and the user's valid record count.

    ``max_by`` is merged map-side, so even a shared test account holding a large
    share of all lines sends one row per map task through the shuffle."""
    profile = ["nickname", "birthdate", "gender", "district", "last_login_time"]
    recs = valid_records(lines)
    best = recs.groupBy("uid").agg(
        F.max_by(F.struct(*profile), F.struct("last_login_time", "file_name", "line_no")).alias("p"),
        F.count(F.lit(1)).alias("records"))
    return best.select("uid", *[F.col(f"p.{c}").alias(c) for c in profile], "records")


def taken_courses(lines: DataFrame) -> DataFrame:
    """Each user's courses, every course once, however often it was selected."""
    return valid_records(lines).select("uid", "course_id").distinct()


def common_users(taken: DataFrame) -> DataFrame:
    """Users of each pair of courses that have any in common, ``course_a`` before ``course_b``.

    A user has a course once, so even a shared account gives no more pairs than the catalogue has."""
    a, b = (taken.select("uid", F.col("course_id").alias(c)) for c in ("course_a", "course_b"))
    return a.join(b, "uid").where("course_a < course_b").groupBy("course_a", "course_b").agg(
        F.count(F.lit(1)).alias("users"))


def courses_taken_together(lines: DataFrame) -> DataFrame:
    """Pairs of courses with common users, and ``lift``: how many times more users they share than by chance."""
    taken = taken_courses(lines)
    size = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("users"))
    total = taken.select("uid").distinct().agg(F.count(F.lit(1)).alias("total"))
    return (common_users(taken).join(size.toDF("course_a", "users_a"), "course_a")
            .join(size.toDF("course_b", "users_b"), "course_b").join(total, F.lit(True))
            .select("course_a", "course_b", "users", "users_a", "users_b",
                    (F.col("users").cast("double") * F.col("total") / (F.col("users_a") * F.col("users_b"))).alias("lift")))


def _level(n: Column) -> Column:
    """The number of binary digits of a whole number above 0."""
    return F.length(F.bin(n))


def _best(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of each set of courses with their ``rank``; equal scores go by course id."""
    order = Window.partitionBy("set_id").orderBy(F.col("score").desc(), "course_b")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def courses_in_reach(own: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """For each set of courses those that can be among its ``n`` best suggestions (``set_id``, ``course_b``).

    ``own`` has ``set_id``, ``size`` and each ``course_a`` of the set; ``pairs`` has ``course_a``, ``course_b``, ``users``
    and ``place``, which numbers the courses beside ``course_a`` from the most users down.  The nearest courses of each of
    its own give a score that ``n`` courses reach at least.  Others must be able to reach it too, so a set does not meet
    the whole catalogue."""
    held = own.select("set_id", F.col("course_a").alias("course_b"))
    near = own.withColumn("level", F.explode(F.sequence(F.lit(1), _level(F.col("size") + n)))).join(
        pairs.withColumn("level", _level(F.col("place"))), ["course_a", "level"])
    scores = near.groupBy("set_id", "course_b").agg(F.sum("users").alias("score"))
    reached = (_best(scores.join(held, ["set_id", "course_b"], "left_anti"), n).where(F.col("rank") == n)
               .select("set_id", F.col("score").alias("least")))

    # Pairs count from least / (2 * size) users on.  Those with fewer add less than half of least, however many they are.
    top = pairs.agg(F.max("users")).first()[0] or 1
    lowest = _level(F.greatest(F.lit(1), F.expr("least div (2 * size)")))
    bounds = own.join(reached, "set_id", "left").withColumn("least", F.coalesce("least", F.lit(0)))
    many = (bounds.withColumn("level", F.explode(F.sequence(lowest, F.greatest(lowest, _level(F.lit(top))))))
            .join(pairs.withColumn("level", _level(F.col("users"))), ["course_a", "level"])
            .where("2 * size * users >= least"))
    return (many.groupBy("set_id", "course_b", "size", "least")
            .agg(F.sum("users").alias("score"), F.count(F.lit(1)).alias("seen"))
            .where("2 * size * score + (size - seen) * least >= 2 * size * least")
            .join(held, ["set_id", "course_b"], "left_anti").select("set_id", "course_b"))


def course_suggestions(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best courses that each user lacks, ranked from 1.

    A course scores the users it has in common with each course of the user, summed up; equal scores go by course id.
    Users with the same courses get the same suggestions, so these are worked out once per set of courses."""
    spark, taken = lines.sparkSession, taken_courses(lines)
    path = work_dir(spark, "course_suggestions")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    half = common_users(taken)
    pairs = half.unionByName(half.select(F.col("course_b").alias("course_a"), F.col("course_a").alias("course_b"), "users"))
    place = F.row_number().over(Window.partitionBy("course_a").orderBy(F.col("users").desc()))
    pairs = stored(pairs.withColumn("place", place), "pairs")
    users = stored(taken.groupBy("uid").agg(F.array_sort(F.collect_list("course_id")).alias("courses")), "users")
    sets = users.groupBy("courses").agg(F.min("uid").alias("set_id"))
    own = stored(sets.select("set_id", F.size("courses").cast("long").alias("size"),
                             F.explode("courses").alias("course_a")), "own")
    scores = (courses_in_reach(own, pairs, n).join(own, "set_id").join(pairs, ["course_a", "course_b"])
              .groupBy("set_id", "course_b").agg(F.sum("users").alias("score")))
    return (users.join(sets, "courses").join(_best(scores, n), "set_id")
            .select("uid", "rank", F.col("course_b").alias("course_id"), "score"))
