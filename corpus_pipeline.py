"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run`` writes every stage's result as Parquet
and gives it to the next.  All stages but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.boilerplate import without_boilerplate
from contrail.llm.near_duplicates import one_of_each_group
from contrail.llm.packing import pack_documents
from contrail.llm.pseudonyms import with_pseudonyms
from contrail.llm.quality import good_documents
from contrail.session import work_dir
from contrail.sources.tables import read_table

#: Set a secret of your own to keep pseudonyms from being traced back.
PSEUDONYM_KEY = "contrail"


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the usual shares of their language and source.

    Null and empty texts fail."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats over many pages.

    No row goes: a text of such lines alone becomes empty, and a null text stays null."""
    return without_boilerplate(docs).select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Null and empty texts are copies of each other."""
    return one_of_each_group(docs)


def pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms; null and empty texts stay."""
    return with_pseudonyms(docs, PSEUDONYM_KEY).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold every text once; null and empty texts take no room."""
    return pack_documents(docs)


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup), ("near_dedup", near_dedup), ("pii", pii),
          ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences made of the stored documents; none if there are no documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
