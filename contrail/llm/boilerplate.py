"""Removal of lines that a site repeats over many of its pages.

A menu or footer line is common on its own site and rare elsewhere, so frequency is taken relative to the
site: the pages with the line, divided by all pages of the site.  Copies of a page count as one page, as their lines are
content that was copied, not a habit of the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import work_dir
from contrail.sources.tables import read_table

#: A line on more than this share of a site's pages is boilerplate.
MAX_SHARE = 0.1
#: Fewer pages than this say nothing about a site's habits.
MIN_PAGES = 5
#: Pages with less than this share of text beside common lines, which also lack some common line, are near copies of each
#: other: an edit has replaced that line.
OWN_SHARE = 0.1


def line_key(line: Column) -> Column:
    """Lines that differ only in outer blanks count as one."""
    return F.xxhash64(F.trim(line))


def common_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """One row per ``site`` with the array ``drop`` of lines that lie on many of its pages.

    ``pages`` has ``site``, ``page`` (equal for copies) and ``lines``, the keys that count for this page."""
    totals = pages.groupBy(F.col("site").alias("t_site")).agg(F.count_distinct("page").alias("pages"))
    found = (pages.select("site", "page", F.explode("lines").alias("line")).distinct()
             .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    return (found.join(totals, F.col("site").eqNullSafe(F.col("t_site")))
            .where(F.col("n") > max_share * F.col("pages"))
            .groupBy("site").agg(F.collect_set("line").alias("drop")))


def site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per ``site`` that has boilerplate, with the array ``drop`` of its line keys.

    ``pages`` has ``site`` and ``text``.  A page has a line once, however often it repeats there, and pages with the
    same lines count once.  The lines found so are counted again, now with near copies as one page too: pages are told
    apart by their other lines, or if these are next to nothing and a common line is missing, by one of the common
    lines.  The array holds at most (mean lines of a page / ``max_share``) keys, whatever the size of the site."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    keyed = F.transform(lines, lambda x: F.struct(line_key(x).alias("key"), F.length(F.trim(x)).alias("n")))
    pages = (pages.select("site", F.array_sort(F.array_distinct(keyed)).alias("all"))
             .withColumn("lines", F.coalesce("all.key", F.array().cast("array<long>")))
             .withColumn("page", F.xxhash64("lines")))
    common = common_lines(pages, max_share, min_pages).withColumnRenamed("site", "c_site")
    chars = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda n, line: n + line["n"])
    own = F.filter("all", lambda x: ~F.array_contains("drop", x["key"]))
    own_page = (chars("own") >= OWN_SHARE * F.col("n")) | (F.size("lines") == F.col("n_common"))
    again = (pages.join(common, F.col("site").eqNullSafe(F.col("c_site")))
             .select("site", F.array_intersect("lines", "drop").alias("lines"), own.alias("own"), chars("all").alias("n"),
                     F.size("drop").alias("n_common"))
             .select("site", "lines", F.when(own_page, F.xxhash64("own.key"))
                     .otherwise(F.array_min("lines")).alias("page")))
    return common_lines(again, max_share, min_pages)


def without_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """Columns ``doc`` (the row of ``docs`` with its new ``text``) and ``n_dropped`` (lines removed).

    No row is lost: a text of boilerplate alone becomes empty, and a null text stays null.  Rows with a null site
    count as one site.  Blank lines stay.  Repeated rows count as one page.  An empty table gives an
    empty table."""
    path = work_dir(docs.sparkSession, "boilerplate")  # a file has a known size, so a small table goes to the texts
    site_boilerplate(docs.select(F.col(site).alias("site"), "text"), max_share, min_pages).write.parquet(path)
    boilerplate = docs.sparkSession.read.parquet(path)
    rows = docs.select(F.struct("*").alias("doc"), F.col(site).alias("own_site"))
    joined = rows.join(boilerplate, F.col("own_site").eqNullSafe(F.col("site")), "left")
    lines = F.split("doc.text", "\n")
    left = F.filter(lines, lambda x: ~F.array_contains("drop", line_key(x)))
    marked = joined.withColumn("left", F.when(F.col("drop").isNotNull(), left))
    return marked.select(
        F.col("doc").withField("text", F.when(F.col("left").isNull(), F.col("doc.text"))
                               .otherwise(F.array_join("left", "\n"))).alias("doc"),
        F.when(F.col("left").isNull(), 0).otherwise(F.size(lines) - F.size("left")).cast("long").alias("n_dropped"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its site's boilerplate lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc.doc_id", "doc.source", "n_dropped", "doc.text")
