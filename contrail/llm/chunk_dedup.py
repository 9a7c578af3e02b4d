"""Exact duplicates found by comparing recipes of chunks.

A text is cut where its own content says so, and each distinct chunk gets an identifier.  A text's recipe is the ordered
list of its chunks' identifiers, some hundred times shorter than a long text.  Chunk contents move once, to check that no
identifier stands for two contents; after that only recipes are grouped and joined, never texts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import limit_batches
from contrail.llm.shingles import mix, text_runs
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

#: Bytes of a chunk: at least (but for a text's last one), on average beyond that, and at most.
LEAST, BEYOND, MOST = 1 << 10, 1 << 12, 1 << 16
#: Bytes that decide whether a chunk ends behind them.
WINDOW = 8

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: (seed, chunk) to identifier.
Digest = Callable[[int, bytes], bytes]


def digest_128(seed: int, chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16, salt=seed.to_bytes(8, "little")).digest()


def chunk_ends(cuts: list[int], start: int, end: int) -> list[int]:
    """Where the chunks of the text from ``start`` to ``end`` end, given the sorted places ``cuts`` that may end one."""
    ends, at = [], start
    while end - at > LEAST:
        i = bisect_left(cuts, at + LEAST)
        at = min(cuts[i] if i < len(cuts) else end, at + MOST, end)
        ends.append(at)
    return ends if ends and at == end else [*ends, end]


def text_chunks(texts: pa.Array) -> Iterator[tuple[bytes, list[bytes]]]:
    """Each text with A-Z in lower case, whole and in chunks; an empty or null text is one empty chunk."""
    for _, data, offsets in text_runs(texts):
        data = LOWER[data]
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
        cuts = np.flatnonzero(mix(windows) % np.uint64(BEYOND) == 0) + WINDOW
        first = np.searchsorted(cuts, offsets[:-1] + WINDOW)
        last = np.searchsorted(cuts, offsets[1:], "right")
        whole = data.tobytes()
        for start, end, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), last.tolist()):
            ends = chunk_ends(cuts[i:j].tolist(), start, end)
            yield whole[start:end], [whole[a:b] for a, b in zip([start, *ends], ends)]


def recipes(docs: DataFrame, seed: int, digest: Digest) -> DataFrame:
    """``row`` (a number of its own for each row), ``doc_id``, ``text_sha256`` and ``recipe`` of each row of ``docs``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(sha256(text).hexdigest(), b"".join(digest(seed, c) for c in chunks))
                    for text, chunks in text_chunks(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.binary())], ["row", "doc_id", "text_sha256", "recipe"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        write, "row long, doc_id long, text_sha256 string, recipe binary")


def ambiguous_chunks(docs: DataFrame, seed: int, digest: Digest) -> DataFrame:
    """The identifiers that stand for more than one chunk content in ``docs``.

    A content that many texts share leaves a task once."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = {c: None for _, chunks in text_chunks(batch.column(0)) for c in chunks}
            yield pa.RecordBatch.from_arrays([pa.array([digest(seed, c) for c in chunks], pa.binary()),
                                              pa.array(chunks, pa.binary())], ["id", "content"])

    contents = docs.select("text").mapInArrow(write, "id binary, content binary").distinct()
    return contents.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def exact_duplicates(docs: DataFrame, digest: Digest = digest_128) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Texts are equal if they differ at most in the case of A-Z; a null text counts
    as empty.  Of equal texts one row stays: that with the greatest ``doc_id`` (a null one is the least), and of rows
    that repeat it any one.  An empty table gives an empty table.

    Should an identifier ever stand for two contents, all are made anew from another seed, so the result is exact."""
    limit_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    seed = next(s for s in count() if ambiguous_chunks(docs, s, digest).isEmpty())
    made = recipes(docs, seed, digest).checkpoint()
    groups = made.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("size"))
    return made.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the one that stays of all equal to it."""
    return exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


DUPLICATE_DOCUMENTS_SQL = """
WITH lowered AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY text)"""
