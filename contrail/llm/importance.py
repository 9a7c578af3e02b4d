"""Quality selection by importance resampling.

Two generative models of hashed word n-grams, one of documents labelled good and one of all documents, give each text an
importance: how much likelier the good model makes it.  Adding Gumbel noise to the log importance and keeping the top k
draws k documents without replacement, each draw in proportion to importance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import limit_batches
from contrail.llm.passages import LOWER
from contrail.llm.shingles import mix, span_hashes, text_runs, word_spans
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

#: Hash buckets of both models.
BUCKETS = 1 << 16
#: Texts are weighed as if they had this many n-grams, so that length alone neither wins nor loses.
LENGTH = 100
#: Labelled documents that the good model learns from; a label table with more gives a sample of so many.
MAX_TARGETS = 20_000
#: The cut between drawn and other documents is exact to one in this many.
ACCURACY = 100_000


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word and every pair of words, without regard to case."""
    text, starts, ends = word_spans(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    pair = text[1:] == text[:-1]
    both = np.concatenate([words, mix(words[:-1] * np.uint64(31) + words[1:])[pair]])
    return np.concatenate([text, text[:-1][pair]]), (both >> np.uint64(20)).astype(np.int64) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
        for first, data, offsets in text_runs(batch.column(0)):
            text, bucket = ngrams(data, offsets)
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[good[first + text]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     ["bucket", "raw", "target"])


def log_ratios(marked: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each bucket; ``marked`` has ``text`` and a boolean ``good``.

    Each task counts all its texts and passes on one row per bucket."""
    rows = (marked.select("text", "good").mapInArrow(_count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    counts = np.ones((2, BUCKETS))
    for i, name in enumerate(("raw", "target")):
        counts[i][rows["bucket"].to_numpy()] += rows[name].to_numpy()
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def log_importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_importance`` of each row of ``docs``; 0 for a text without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for _, data, offsets in text_runs(batch.column(1)):
                text, bucket = ngrams(data, offsets)
                n = len(offsets) - 1
                scores.append(np.bincount(text, ratios[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(LENGTH * np.concatenate(scores))],
                                             ["doc_id", "log_importance"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, log_importance double")


def resample(scores: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """``scores`` with ``gumbel_key`` and ``kept``: the given share of rows with the greatest keys.

    The noise is a hash of ``doc_id``, so a repeated run draws the same documents; equal keys stay or go together."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = scores.withColumn("gumbel_key", F.col("log_importance") - F.log(-F.log(uniform)))
    if share >= 1:
        return keyed.withColumn("kept", F.lit(True))
    cut = keyed.agg(F.percentile_approx("gumbel_key", 1 - share, ACCURACY)).first()[0]
    return keyed.withColumn("kept", F.col("gumbel_key") > F.lit(-math.inf if cut is None else cut))


def select_by_importance(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_importance``, ``gumbel_key`` and ``kept`` for each row of ``docs``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks some documents; those of quality and not toxic are the target,
    at most ``MAX_TARGETS`` of them, and the share of quality among all labels is the share to keep.  Documents
    with several labels take the worst.  Without labels all importances are equal and all rows stay.  Null and
    empty texts have importance 0.  An empty table gives an empty table."""
    limit_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good = (judged.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGETS).select("doc_id", F.lit(True).alias("good")))
    share = judged.agg(F.avg("quality")).first()[0]
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    scores = log_importance(docs, log_ratios(marked)).checkpoint()
    return resample(scores, 1.0 if share is None else share, seed)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and verdict for each stored document."""
    return select_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
