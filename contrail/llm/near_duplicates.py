"""Near-duplicate documents by weighted MinHash signatures made of darts.

Each distinct shingle of a text owns a strip as wide as its weight.  Hashed darts hit the strips at random heights, the
same for every text that holds the shingle.  A dart also names one coordinate of the signature, and each coordinate
keeps its earliest dart.  Two texts agree in a coordinate with the probability of their (weighted) Jaccard similarity,
and a text needs only a few darts per coordinate, however many shingles it has.

Bands of the signature lead to candidate pairs: each member of a band bucket is paired with the bucket's two end
members, never with all others.  The texts of each pair are then compared exactly, and the true links joined into
groups.  For buckets that still hold several groups, an exact join on rare shingles then finds or rules out every other
link between their texts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import limit_batches
from contrail.llm.components import connected
from contrail.llm.membership import marked
from contrail.llm.shingles import mix, shingle_hashes, text_runs
from contrail.session import checkpoint_root, work_dir
from contrail.sources.tables import read_table

SIMILARITY = 0.8
#: 25 bands of 5 coordinates find a pair of similarity 0.8 with probability 0.99995.
BANDS, ROWS = 25, 5
#: When few strips are left, each throws several darts at once, up to this many in all.
TOGETHER = 4096


def earliest_darts(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures (``n_texts`` x ``size``) of texts given as rows (text index, element hash, positive weight).

    Within a unit of width the darts arrive as a Poisson process of rate one.  A strip is cut into units, and a dart
    that falls beyond the strip's weight in its last unit misses.  A text whose darts leave a coordinate empty is
    thrown again to twice the height.  A text without elements keeps the largest value everywhere.

    The few strips of a short text take hundreds of darts each, which are thrown many at a time."""
    signature = np.full(n_texts * size, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(text, weight, n_texts)
    height = size * (math.log(size) + 3) / np.maximum(total, 1e-300)
    units = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), units)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    room = np.minimum(weight[owner] - unit, 1.0)
    can_miss = (room < 1).any()
    text, seed = text[owner], mix(element[owner] + np.uint64(0xD1B54A32D192ED03) * unit.astype(np.uint64))
    todo = np.arange(len(text))
    while len(todo):
        at, dart, who, top = np.zeros(len(todo)), seed[todo], todo, height[text[todo]]
        while len(who):
            n = len(who)
            darts = np.empty((max(1, min(TOGETHER // n, int((top - at).mean()))), n), np.uint64)
            for row in darts:
                row[:] = dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            times = np.log((darts >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)
            for row in times:
                at = np.subtract(at, row, out=row)
            low = np.flatnonzero(times <= top)
            value, thrown, thrower = times.ravel()[low], darts.ravel()[low], who[low % n]
            place = mix(thrown ^ np.uint64(0xA0761D6478BD642F))
            if can_miss:
                hit = (place >> np.uint64(40)).astype(np.float64) * 2.0 ** -24 < room[thrower]
                value, thrown, thrower, place = value[hit], thrown[hit], thrower[hit], place[hit]
            value = (value.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) \
                | (thrown & np.uint64(0xFFFFFFFF))
            coordinate = (place & np.uint64(0xFFFFFF)).astype(np.int64) % size
            np.minimum.at(signature, text[thrower] * size + coordinate, value)
            left = np.flatnonzero(at <= top)
            at, dart, who, top = at[left], dart[left], who[left], top[left]
        empty = (signature.reshape(n_texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        height = np.where(empty, 2 * height, height)
        todo = todo[empty[text[todo]]]
    return signature.reshape(n_texts, size)


def distinct_shingles(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle, times it occurs), each shingle of a text once.

    The text index and 44 bits of the hash share one integer, as plain integers sort fastest."""
    both = np.sort((text.astype(np.uint64) << np.uint64(44)) | (shingle >> np.uint64(20)))
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    at = np.flatnonzero(new)
    both = both[at]
    return ((both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1),
            np.diff(np.append(at, len(text))))


def band_keys(texts: pa.Array, by_count: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """For each text its ``BANDS`` bucket keys (none for a text without words), and its number of distinct shingles.

    Shingles weigh 1, or with ``by_count`` as often as they occur."""
    out: list[np.ndarray] = []
    sizes = [np.empty(0, np.int64)]
    for _, data, offsets in text_runs(texts):
        n = len(offsets) - 1
        text, shingle, times = distinct_shingles(*shingle_hashes(data, offsets))
        weight = times.astype(np.float64) if by_count else np.ones(len(text))
        signature = earliest_darts(text, shingle, weight, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for row in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
        sizes.append(np.bincount(text, minlength=n))
        out += [k if size else k[:0] for k, size in zip(key.view(np.int64), sizes[-1])]
    return out, np.concatenate(sizes)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes = band_keys(batch.column(2))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
            ["node", "copy", "bands", "size"])


@F.pandas_udf(T.DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """The exact Jaccard similarity of two texts' shingle sets; 0 if neither has words."""
    def sets(texts: pd.Series) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for _, data, offsets in text_runs(pa.array(texts, pa.large_string())):
            text, shingle, _ = distinct_shingles(*shingle_hashes(data, offsets))
            found += np.split(shingle, np.searchsorted(text, np.arange(1, len(offsets) - 1)))
        return found

    def jaccard(a: np.ndarray, b: np.ndarray) -> float:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return common / max(len(a) + len(b) - common, 1)

    return pd.Series([jaccard(a, b) for a, b in zip(sets(left), sets(right))], dtype="float64")


def mixed_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``first``, ``group``, ``size``, ``band``) whose bucket holds more than one group."""
    mixed = (members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("band"))
    return members.join(mixed, "band", "left_semi")


def candidate_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts that share a bucket but no group, with ``group_a`` and ``group_b``.

    ``members`` has ``first`` (the text), ``group``, ``size`` and ``band``.  A bucket's ends are its members of the
    least and the greatest group, so a text that strays into the bucket of a large group meets all of it.  Texts of
    too different size cannot be similar and are left out."""
    member = F.struct("group", "first", "size")
    ends = members.groupBy("band").agg(F.min(member).alias("low"), F.max(member).alias("high"))
    met = (members.join(ends, "band").select("group", "first", "size", F.explode(F.array("low", "high")).alias("end"))
           .where((F.col("group") != F.col("end.group"))
                  & (F.least("size", "end.size") >= min_similarity * F.greatest("size", "end.size") - 1e-6)))
    one, other = F.struct("first", "group"), F.struct("end.first", "end.group")
    return (met.select(F.least(one, other).alias("l"), F.greatest(one, other).alias("r"))
            .select(F.col("l.first").alias("a"), F.col("r.first").alias("b"), F.col("l.group").alias("group_a"),
                    F.col("r.group").alias("group_b")).distinct())


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, group = (batch.column(i).to_numpy() for i in range(2))
        for begin, data, offsets in text_runs(batch.column(2)):
            text, shingle, _ = distinct_shingles(*shingle_hashes(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[begin + text]), pa.array(group[begin + text]), pa.array(shingle.view(np.int64)),
                 pa.array(np.bincount(text, minlength=len(offsets) - 1)[text])], ["first", "group", "shingle", "size"])


def rare_shingle_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs like those of ``candidate_pairs``, among them every pair of similar texts of different groups.

    ``texts`` has ``first``, ``group`` and ``text``.  Let all shingles have one order.  If two sets share at least a
    part s of the larger one, they also share a shingle among the first (1 - s) of each.  Here shingles of one group
    alone come first, as they pair nobody, then the others from rare to common.  So pages that have a template in
    common, but enough words of their own, are ruled out without being compared."""
    path = work_dir(texts.sparkSession, "open_shingles")
    texts.mapInArrow(_shingled, "first long, group long, shingle long, size long").write.parquet(path)
    rows = texts.sparkSession.read.parquet(path)
    shared = (rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"),
                                          F.max("group").alias("high")).where("low < high").select("shingle", "n"))
    needed = min_similarity / (1 + min_similarity)  # common shingles of a similar pair, as a part of both sizes' sum
    leading = F.size("others") - F.ceil(min_similarity * F.col("size") - 1e-6) + 1
    keys = (rows.join(shared, "shingle").groupBy("first", "group", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("others"))
            .withColumn("leading", leading.cast("int")).where("leading > 0")
            .select("first", "group", "size", F.size("others").alias("n_others"),
                    F.posexplode(F.slice("others", F.lit(1), F.col("leading"))).alias("place", "key"))
            .select("key.shingle", "group", F.struct("first", "group", "size", (F.col("n_others") - F.col("place"))
                                                     .alias("rest")).alias("member")))
    held = (keys.groupBy("shingle", "group").agg(
        F.collect_list("member").alias("members"), F.min("member.size").alias("size"), F.max("member.rest").alias("rest"))
        .checkpoint())

    def can_match(l: Column, r: Column) -> Column:
        """Whether enough shingles are left from this one on, if it is the first that both have."""
        return F.least(l["rest"], r["rest"]) >= needed * (l["size"] + r["size"]) - 1e-6

    sides = [held.select("shingle", F.struct("group", "size", "rest", "members").alias(side)) for side in ("l", "r")]
    met = sides[0].join(sides[1], "shingle").where((F.col("l.group") < F.col("r.group")) & can_match(F.col("l"), F.col("r")))
    fewer = F.size("l.members") <= F.size("r.members")
    met = (met.select(F.explode(F.when(fewer, F.col("l.members")).otherwise(F.col("r.members"))).alias("one"),
                      F.when(fewer, F.col("r.members")).otherwise(F.col("l.members")).alias("many"))
           .select("one", F.explode(F.filter("many", lambda x: can_match(F.col("one"), x))).alias("other")))
    one, other = (F.struct(f"{x}.first", f"{x}.group") for x in ("one", "other"))
    return (met.select(F.least(one, other).alias("l"), F.greatest(one, other).alias("r"))
            .select(F.col("l.first").alias("a"), F.col("r.first").alias("b"), F.col("l.group").alias("group_a"),
                    F.col("r.group").alias("group_b")).distinct())


def similar_pairs(pairs: DataFrame, nodes: DataFrame, min_similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose texts are similar.  Texts of no pair are left out before any text is moved."""
    texts = marked(nodes, pairs.select(F.explode(F.array("a", "b")).alias("wanted")), "node").where("may_be_in")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").where(similarity("text_a", "text_b") >= min_similarity)
            .select(*pairs.columns))


def near_duplicate_groups(docs: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """Columns ``node`` and ``group``: the group of every document, named by its least node.

    ``docs`` has ``doc_id`` and ``text``.  A document's node is its ``doc_id``; without one it is a hash of its text.
    Rows that repeat a ``doc_id`` count as one document and give one row.  Equal texts are in one group, and so are
    null, empty and blank texts only if they are equal (null counts as empty).  An empty table gives an empty table."""
    spark = docs.sparkSession
    limit_batches(spark)
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    nodes = docs.select(F.coalesce("doc_id", F.xxhash64(text)).alias("node"), text.alias("text"))
    signed = nodes.select("node", F.md5("text").alias("copy"), "text").mapInArrow(
        _signed, "node long, copy string, bands array<long>, size long").checkpoint()
    texts = signed.groupBy("copy").agg(F.min("node").alias("first"), F.first("bands").alias("bands"),
                                       F.first("size").alias("size"))
    links = (signed.join(texts.select("copy", "first"), "copy").where("node != first")
             .select(F.col("first").alias("a"), F.col("node").alias("b")))
    groups = signed.select("node", F.col("node").alias("group")).distinct()
    members = texts.select("first", F.col("first").alias("group"), "size", F.explode("bands").alias("band"))

    def linked(pairs: DataFrame) -> DataFrame:
        path = work_dir(spark, "candidate_pairs")  # files have a known size, by which Spark plans the joins
        pairs.write.parquet(path)
        return similar_pairs(spark.read.parquet(path), nodes, min_similarity).select(
            F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        new = connected(links).select(F.col("node").alias("old"), F.col("group").alias("new"))
        return (groups.join(new, F.col("group") == F.col("old"), "left")
                .select("node", F.coalesce("new", "group").alias("group")).checkpoint())

    path = work_dir(spark, "mixed_buckets")  # the second pass reads only what can be open after the first
    mixed_buckets(members).write.parquet(path)
    members = spark.read.parquet(path)
    groups = merged(groups, linked(candidate_pairs(members, min_similarity)).union(links))
    members = (members.drop("group").join(groups, F.col("first") == F.col("node"))
               .select("first", "group", "size", "band"))
    path = work_dir(spark, "open_texts")
    mixed_buckets(members).select("first", "group").distinct().write.parquet(path)
    still_open = spark.read.parquet(path)
    texts = (marked(nodes, still_open.select("first"), "node").where("may_be_in")
             .join(still_open, F.col("node") == F.col("first"))
             .select("first", "group", "text").dropDuplicates(["first"]))
    return merged(groups, linked(rare_shingle_pairs(texts, min_similarity)))


def one_of_each_group(docs: DataFrame, min_similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the least ``doc_id`` stays, once."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), min_similarity)
    kept = groups.where("node = group").select(F.col("node").alias("kept"))
    rows = docs.select(F.struct("*").alias("doc"),
                       F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("node"))
    return (rows.join(kept, F.col("node") == F.col("kept"), "left_semi").dropDuplicates(["node"]).select("doc.*"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the least ``doc_id`` of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("node").alias("doc_id"), F.col("group").alias("class_id"),
                         (F.col("node") == F.col("group")).alias("kept"))
