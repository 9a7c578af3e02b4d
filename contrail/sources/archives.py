"""Zip archives stored as binary rows: expansion into named entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.flight_lines import VALID, parse_line_column

ENTRY_SCHEMA = "archive_name string, entry_name string, size bigint, content binary, error string"

#: What :func:`flight_lines` returns.
LINE_SCHEMA = ("archive_name string, entry_name string, line_no bigint, year int, month int, day_of_month int, day_of_week int, "
               "dep_delay int, arr_delay int, origin string, dest string, carrier string, flight_number int, cancelled boolean, "
               "diverted boolean")


def expand_archives(archives: DataFrame, name: str = "archive_name", content: str = "content") -> DataFrame:
    """One row per file entry of every archive (directories skipped), plus one
    row with ``error`` set for each archive that cannot be read.

    An archive is read whole from its row and all its entries are decompressed
    (checking their CRC) before any is emitted, so a damaged archive yields only
    its error row.  Runs as an Arrow-batched Python step; the archives are
    spread over tasks like any other rows."""

    def expand(batches):
        import io
        import zipfile

        import pandas as pd

        cols = ["archive_name", "entry_name", "size", "content", "error"]
        for pdf in batches:
            rows = []
            for arc, blob in zip(pdf[name], pdf[content]):
                try:
                    entries = []
                    with zipfile.ZipFile(io.BytesIO(bytes(blob))) as z:
                        for info in z.infolist():
                            if info.is_dir():
                                continue
                            data = z.read(info)
                            entries.append((arc, info.filename, len(data), data, None))
                    rows.extend(entries)
                except Exception as exc:
                    rows.append((arc, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=cols)

    return archives.select(name, content).mapInPandas(expand, ENTRY_SCHEMA)


def entries(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error").isNull()).drop("error")


def unreadable(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error").isNotNull()).select("archive_name", "error")


def flight_lines(expanded: DataFrame) -> DataFrame:
    """The valid flight lines in the ``.csv`` entries of expanded archives, with their 1-based number in the entry."""
    csv = entries(expanded).where(F.lower(F.col("entry_name")).endswith(".csv"))
    lines = csv.select("archive_name", "entry_name",
                       F.posexplode(F.split(F.decode(F.col("content"), "UTF-8"), "\n", -1)).alias("pos", "line"))
    status, columns = parse_line_column(F.col("line"))
    parsed = lines.select("archive_name", "entry_name", (F.col("pos") + 1).cast("long").alias("line_no"),
                          status.alias("status"), *columns)
    return parsed.where(F.col("status") == VALID).select(*[c.split()[0] for c in LINE_SCHEMA.split(", ")])
