"""Similarity digests of improbable features.

Each window of bytes has an entropy.  Windows whose entropy is rare in the corpus tell texts apart best, so the window
that is rarest among its neighbours, time and again, is a feature of the text.  Features go into Bloom filters, a new
one when the last is full, and two texts are as alike as the normalised bit overlap of their filters."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import limit_batches
from contrail.llm.shingles import span_hashes, text_runs

#: Bytes in a window, and windows that compete with each other.
WINDOW = 32
#: A window is a feature if it is the rarest of so many of the groups of neighbours that hold it.
MIN_WINS = 8
#: Entropies are told apart by this many steps; windows below the first are too plain to be features.
CLASSES, PLAIN = 512, 128
#: Each filter has 256 bytes and takes 160 features of 5 bits.
FILTER_BYTES, FILTER_FEATURES, FEATURE_BITS = 256, 160, 5

_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 4096).astype(np.int32)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data`` as a step from 0 to ``CLASSES`` - 1.

    Sliding on by a byte changes two counts: that of the byte coming in and that of the byte going out.  How often
    each byte occurs just before and just after itself gives both for all windows at once."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int32)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    step = np.diff(_WEIGHT)
    change = step[before[WINDOW:]] - step[after[:n - 1]]
    first = _WEIGHT[np.bincount(data[:WINDOW], minlength=1)].sum()
    total = np.concatenate([[first], first + np.cumsum(change)])
    return np.clip((CLASSES - total * CLASSES // _WEIGHT[WINDOW]), 0, CLASSES - 1).astype(np.int32)


def window_owners(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows of each text, index of its first window) for texts at ``offsets``; short texts have none."""
    return np.maximum(np.diff(offsets) - WINDOW + 1, 0), offsets[:-1]


def inside(offsets: np.ndarray) -> np.ndarray:
    """Whether the window at each byte lies within one text."""
    count, start = window_owners(offsets)
    change = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(change, start, (count > 0).astype(np.int32))
    np.add.at(change, start + count, -(count > 0).astype(np.int32))
    return np.cumsum(change[:-1]) > 0


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for _, data, offsets in text_runs(batch.column(0)):
            classes = entropy_classes(data)
            counts += np.bincount(classes[inside(offsets)[:len(classes)]], minlength=CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES)), pa.array(counts)], ["class", "n"])


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy class, rarest first, over all windows of the column ``text``.

    Fingerprints can be compared only if they were made with the same ranks."""
    rows = (docs.select("text").mapInArrow(_count_classes, "class long, n long").groupBy("class")
            .agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CLASSES, np.int64)
    counts[rows["class"].to_numpy()] = rows["n"].to_numpy()
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.lexsort((np.arange(CLASSES), counts))] = np.arange(CLASSES)
    ranks[:PLAIN] = CLASSES
    return ranks


def feature_places(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The start of each feature's window, in order."""
    classes = entropy_classes(data)
    rank = np.full(len(data) + 2 * WINDOW, CLASSES, np.int64)
    rank[WINDOW:WINDOW + len(classes)] = np.where(inside(offsets)[:len(classes)], ranks[classes], CLASSES)
    least = rank << 32 | np.arange(len(rank))
    span = 1
    while span < WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    winners = least[least >> 32 < CLASSES] & 0xFFFFFFFF
    return np.flatnonzero(np.bincount(winners) >= MIN_WINS) - WINDOW


def fingerprint_run(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[str]:
    """The fingerprints of a run of texts.

    A fingerprint lists its filters as ``features:base64``.  A text without a feature has its whole self as one."""
    n = len(offsets) - 1
    starts = feature_places(data, offsets, ranks)
    text = np.searchsorted(offsets, starts, "right") - 1
    bare = np.flatnonzero((np.bincount(text, minlength=n) == 0) & (np.diff(offsets) > 0))
    order = np.argsort(np.concatenate([text, bare]), kind="stable")
    text = np.concatenate([text, bare])[order]
    hashes = span_hashes(data, np.concatenate([starts, offsets[bare]])[order],
                         np.concatenate([starts + WINDOW, offsets[bare + 1]])[order])
    count = np.bincount(text, minlength=n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    filters = -(-count // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    own = first[text] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BYTES * 8), np.uint8)
    for k in range(FEATURE_BITS):
        bits[own, (hashes >> np.uint64(11 * k)).astype(np.int64) % (FILTER_BYTES * 8)] = 1
    sizes = np.bincount(own, minlength=len(bits))
    written = [f"{size}:{base64.b64encode(row).decode()}" for size, row in zip(sizes, np.packbits(bits, axis=1))]
    return [" ".join(written[a:a + b]) for a, b in zip(first, filters)]


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column; equal texts have equal ones, and null and empty texts the empty string."""
    @F.arrow_udf(T.StringType())
    def made(texts: pa.Array) -> pa.Array:
        found: list[str] = []
        for _, data, offsets in text_runs(texts):
            found += fingerprint_run(data, offsets, ranks)
        return pa.array(found, pa.string())

    return made(text)


def read_filters(written: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, bit rows) of a fingerprint."""
    parts = [f.split(":") for f in written.split()]
    rows = np.frombuffer(base64.b64decode("".join(p[1] for p in parts)) if len(parts) == 1
                         else b"".join(base64.b64decode(p[1]) for p in parts), np.uint64)
    return np.array([int(p[0]) for p in parts]), rows.reshape(len(parts), FILTER_BYTES // 8)


def overlap(left: str, right: str) -> float:
    """How alike two fingerprints are, from 0 (no more than chance) to 1.

    Each filter of the fingerprint with fewer features is held against the best one of the other."""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    (n, a), (m, b) = sorted((read_filters(left), read_filters(right)), key=lambda x: (x[0].sum(), x[1].tobytes()))
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for i, row in enumerate(a):
        common = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = ones_a[i] * ones_b / (FILTER_BYTES * 8)
        most = np.minimum(ones_a[i], ones_b)
        best[i] = ((common - chance) / np.maximum(most - chance, 1e-9)).max()
    return float(np.clip(best, 0, 1) @ n / n.sum())


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([overlap(a or "", b or "") for a, b in zip(left, right)], dtype="float64")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of ``text`` to ``edited`` and to ``next_text``.

    Each row of ``docs`` gives a row with its ``doc_id``.  The ranks come from all values of ``text``; nulls count as
    empty texts.  An empty table gives an empty table."""
    limit_batches(docs.sparkSession)
    ranks = rarity_ranks(docs)
    made = docs.select("doc_id", "text", "edited", *[fingerprint(c, ranks).alias(f"{c}_print")
                                                     for c in ("text", "edited", "next_text")])
    return made.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), F.col("text_print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"), likeness("text_print", "edited_print").alias("near_edited"),
        likeness("text_print", "next_text_print").alias("near_next"))
