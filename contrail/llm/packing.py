"""Best-fit packing of documents into sequences of bounded length, with conflicts.

A sequence never holds two pieces of one source or of one cluster of copies, so that a model does not see them side by
side.  Documents longer than a sequence are cut into full pieces and a rest.  Pieces are dealt by a hash into groups of
bounded size, and each group is packed on its own: longest piece first, each into the fullest sequence that has room
and no conflict."""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.membership import marked
from contrail.llm.near_duplicates import near_duplicate_groups
from contrail.session import work_dir
from contrail.sources.tables import read_table

#: Characters in a sequence: about 2,000 tokens.
CAPACITY = 8192
#: Characters packed together by one task; more give fuller sequences and take more memory.
GROUP_CHARS = 4_000_000

SEQUENCE = ("sequence_id string, n_chars long, doc_ids array<long>, starts array<long>, lengths array<long>, "
            "text string")


class Bins:
    """Open sequences ordered by the room they have left.

    ``rooms`` lists in order how many characters some sequence has left, so the next larger room is found by bisection.
    Each sequence carries bitmaps of its sources and clusters."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, list[int]] = {}
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def _open(self, bin_no: int, room: int) -> None:
        held = self.by_room.setdefault(room, [])
        if not held:
            insort(self.rooms, room)
        held.append(bin_no)

    def place(self, length: int, source: int, cluster: int) -> int:
        """The sequence that a piece goes to; ``source`` and ``cluster`` have one bit set each, or none."""
        for i in range(bisect_left(self.rooms, length), len(self.rooms)):
            room = self.rooms[i]
            for at, bin_no in enumerate(self.by_room[room]):
                if not (self.sources[bin_no] & source or self.clusters[bin_no] & cluster):
                    self.by_room[room].pop(at)
                    if not self.by_room[room]:
                        del self.rooms[i]
                    self.sources[bin_no] |= source
                    self.clusters[bin_no] |= cluster
                    self._open(bin_no, room - length)
                    return bin_no
        self.sources.append(source)
        self.clusters.append(cluster)
        self._open(len(self.sources) - 1, self.capacity - length)
        return len(self.sources) - 1


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Sequences of one group's pieces (``part``, ``doc_id``, ``start``, ``length``, ``source``, ``cluster``, ``text``)."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
    bins, held = Bins(capacity), {}
    source_no, cluster_no = pd.factorize(pieces.source)[0], pd.factorize(pieces.cluster)[0]
    repeated = pieces.cluster.duplicated(keep=False)
    rows = zip(pieces.doc_id, pieces.start, pieces.length, source_no, cluster_no, repeated, pieces.text)
    for doc_id, start, length, source, cluster, again, text in rows:
        bin_no = bins.place(length, 1 << source if source >= 0 else 0, 1 << cluster if again and cluster >= 0 else 0)
        held.setdefault(bin_no, []).append((None if pd.isna(doc_id) else int(doc_id), start, length, text))
    part = pieces.part.iloc[0]
    return pd.DataFrame([(f"{part}-{n}", sum(p[2] for p in ps), *map(list, list(zip(*ps))[:3]), "".join(p[3] for p in ps))
                         for n, ps in held.items()], columns=[c.split()[0] for c in SEQUENCE.split(", ")])


def group_count(docs: DataFrame, group_chars: int = GROUP_CHARS) -> int:
    """How many groups of about ``group_chars`` characters the texts of ``docs`` make."""
    total = docs.agg(F.sum(F.length("text")), F.count(F.lit(1))).first()
    return max(1, math.ceil(max(total[0] or 0, total[1] * 200) / group_chars))


def pack(docs: DataFrame, capacity: int = CAPACITY, group_chars: int = GROUP_CHARS,
         groups: int | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` characters that hold every character of ``docs`` once.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``cluster`` (documents of one cluster are copies of each other).
    ``starts`` and ``lengths`` say where each piece lies in its document, and pieces follow each other in ``text``
    without a separator.  Null sources and clusters conflict with nothing.  A null or empty text gives one piece of
    length 0.  Repeated rows are packed as often as they occur.  An empty table gives no sequences.

    ``groups`` is the ``group_count`` of the texts, for callers that can count them at less cost than from ``docs``."""
    groups = groups or group_count(docs, group_chars)
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(capacity))
    piece = F.when(F.col("n") <= capacity, F.col("whole")).otherwise(
        F.col("whole").substr(F.col("start") + 1, F.lit(capacity)))
    pieces = (docs.select("doc_id", text.alias("whole"), F.length(text).alias("n"), "source", "cluster")
              .select("*", F.explode(starts).alias("start"))
              .select("doc_id", "source", "cluster", F.col("start").cast("long").alias("start"), piece.alias("text"),
                      F.least(F.col("n") - F.col("start"), F.lit(capacity)).cast("long").alias("length"))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "text"), F.lit(groups))))
    return pieces.groupBy("part").applyInPandas(lambda pdf: pack_group(pdf, capacity), SEQUENCE)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Sequences of a table of documents; texts that are equal but for case and blanks count as copies."""
    same = F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " ")))
    return pack(docs.select("doc_id", "text", "source", same.alias("cluster")), capacity)


def with_clusters(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with ``cluster``, null for a document that is like no other; ``groups`` has ``node`` and ``group``.

    Only texts of groups with several members are joined, as the others conflict with nothing."""
    path = work_dir(docs.sparkSession, "copy_clusters")
    several = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    groups.join(several, "group").select("node", F.col("group").alias("cluster")).write.parquet(path)
    clusters = docs.sparkSession.read.parquet(path)
    rows = docs.withColumn("own_node", F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    rows = marked(rows, clusters.select("node"), "own_node")
    alone = rows.where("not may_be_in").withColumn("cluster", F.lit(None).cast("long"))
    joined = rows.where("may_be_in").join(clusters, F.col("own_node") == F.col("node"), "left")
    return joined.select(*docs.columns, "cluster").unionByName(alone.select(*docs.columns, "cluster"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all stored documents; near copies never share one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    groups = group_count(docs)  # from the stored texts, as counting after the join would join them twice
    return pack(with_clusters(docs, near_duplicate_groups(docs)), groups=groups)
