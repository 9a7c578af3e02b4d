"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs drop good text of sources that are merely unusual.  Here every (language, source) pair
summarises its documents in mergeable quantile sketches, and a document is rejected when one of its
shares lies far above what its own pair usually has.  Two base rules (too few words, mostly repeated
phrases) hold everywhere."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import limit_batches
from contrail.session import checkpoint_root, work_dir
from contrail.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Shares that the sketches cover, each with the least distance above the median that counts as far.
SHARES = {"symbol_share": 0.02, "caps_share": 0.2, "dup_line_share": 0.25, "repeat_share": 0.3}
#: A pair with fewer documents uses the sketch merged over its language, then the one over all.
MIN_GROUP = 100
SPREADS = 4.0

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_caps_words")


def measure(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``STATS``; a null text has none."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        marks = bytearray(len(words))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                marks[i:i + 3] = b"\1\1\1"
        repeated = sum(marks)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), sum(map(str.isupper, words)))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATS]))
def text_stats(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=list(STATS))


def shares(stats: str) -> dict[str, Column]:
    """The sketched shares of a stats column; null for a text without words."""
    part = lambda top, of: F.try_divide(F.col(f"{stats}.{top}").cast("double"), F.col(f"{stats}.{of}"))
    return {"symbol_share": part("n_symbols", "word_chars"), "caps_share": part("n_caps_words", "n_words"),
            "dup_line_share": part("n_dup_lines", "n_lines"), "repeat_share": part("n_repeat_words", "n_words")}


def learn_thresholds(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the highest share that is still usual, for each of ``SHARES``.

    ``measured`` has ``lang``, ``source`` and ``stats``.  The limit is the median plus ``SPREADS`` times the
    distance from the median to the upper quartile, and at least the share's own least distance."""
    checkpoint_root(measured.sparkSession)
    values = shares("stats")
    pairs = measured.groupBy("lang", "source").agg(
        F.count(F.when(F.col("stats.n_words") > 0, 1)).alias("n"),
        *[F.kll_sketch_agg_double(F.coalesce(v, F.lit(0.0))).alias(k) for k, v in values.items()]).checkpoint()
    merged = lambda *by: pairs.groupBy(*by).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in SHARES])
    langs, whole = merged("lang").alias("l"), merged().alias("w")
    own = pairs.alias("p")
    sketch = lambda k: (F.when(F.col("p.n") >= MIN_GROUP, F.col(f"p.{k}"))
                        .when(F.col("l.n") >= MIN_GROUP, F.col(f"l.{k}")).otherwise(F.col(f"w.{k}")))
    picked = (own.join(langs, F.col("p.lang").eqNullSafe(F.col("l.lang"))).join(whole, F.lit(True))
              .select("p.lang", "p.source", *[sketch(k).alias(k) for k in SHARES]))

    def limit(k: str) -> Column:
        middle = F.kll_sketch_get_quantile_double(k, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(k, F.lit(0.75))
        return middle + F.greatest(F.lit(SHARES[k]), SPREADS * (upper - middle))

    path = work_dir(measured.sparkSession, "thresholds")  # a file has a known size, so a small table goes to the texts
    picked.select("lang", "source", F.struct(*[limit(k).alias(k) for k in SHARES]).alias("limits")).write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def judge(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    t = thresholds.select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), "limits")
    words, repeats = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    usual = F.lit(True)
    for name, value in shares("stats").items():
        usual &= F.coalesce(value <= F.col(f"limits.{name}"), F.lit(True))
    return (measured.join(t, F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source")),
                          "left")
            .withColumn("base_failed", (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words))
            .withColumn("kept", ~F.col("base_failed") & usual))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source`` and any other columns) that pass all rules.

    Null or empty texts have no words and fail.  Null languages and sources form groups of their own.  Repeated
    rows are judged alike.  An empty table gives an empty table."""
    limit_batches(docs.sparkSession)
    path = work_dir(docs.sparkSession, "measured")  # texts are measured once; thresholds read the counts alone
    docs.select(F.struct("*").alias("doc"), "lang", "source", text_stats("text").alias("stats")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judge(measured, learn_thresholds(measured)).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for each stored document."""
    limit_batches(spark)
    checkpoint_root(spark)
    measured = (read_table(spark, data_dir, "documents")
                .select("doc_id", "lang", "source", text_stats("text").alias("stats")).checkpoint())
    return judge(measured, learn_thresholds(measured)).select(
        "doc_id", *[f"stats.{c}" for c in STATS[:5]],
        "base_failed", "kept", "lang", "source")
