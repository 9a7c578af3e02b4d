"""Catalog tables over delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV options of text tables: comma-separated, a null written as \N, empty
# strings written as "" so that they read back as empty, not null, and
# surrounding spaces kept (the CSV writer trims them by default).
TEXT_TABLE_OPTIONS = {"sep": ",", "nullValue": "\\N", "quote": '"', "escape": '"', "header": "false",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _options_sql(options: dict[str, str]) -> str:
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"{k} {lit(v)}" for k, v in options.items())


def create_text_table(spark: SparkSession, name: str, columns: list[str], location: str,
                      options: dict[str, str] | None = None) -> None:
    """Declare a catalog table of text columns stored as delimited files at
    ``location`` (created if missing; an existing declaration is kept)."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    opts = _options_sql(options or TEXT_TABLE_OPTIONS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv OPTIONS ({opts}) LOCATION '{location}'")


def load_overwrite(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the table's contents with ``rows`` (same column order); loading the
    same rows twice leaves one copy."""
    rows.write.mode("overwrite").insertInto(name, overwrite=True)
    return spark.table(name)
