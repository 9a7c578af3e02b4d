"""Removal of lines and passages that an earlier document already has.

The units are whole lines, and stretches of ``UNIT_WORDS`` words chosen by their content, so that a passage is found within
longer lines too.  Their words are hashed without regard to case and blanks.  The digests are grouped over the whole corpus,
and the document with the least id keeps each one.  In later documents the unit goes, together with the words around it that
the keeper has there as well, up to the exact ends of the copied passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import limit_batches
from contrail.llm.membership import marked
from contrail.llm.shingles import span_hashes, text_runs, word_spans
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

#: Words in a unit.  Shorter lines are headings, menus and licence notes, which ``boilerplate`` judges by site.
UNIT_WORDS = 16
#: Of so many units that begin at successive words, at least one is chosen.  Every shared passage of
#: ``UNIT_WORDS + WINDOW - 1`` words therefore has a unit, and no more than ``WINDOW - 1`` words lie before or after its units.
WINDOW = 8
#: Bits that stand for one word next to a unit; those of ``WINDOW - 1`` words fit in a long.
WORD_BITS = 9

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Units:
    """The words and units of a run of texts.

    ``text``, ``start`` and ``end`` (bytes) are those of the words.  ``first`` and ``last`` are the word positions at which
    the units begin and end, and ``digest`` their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.text, self.start, self.end = word_spans(data, offsets)
        n = len(self.text)
        self.words = span_hashes(LOWER[data], self.start, self.end) if n else np.empty(0, np.uint64)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        new = np.ones(n, bool)
        new[1:] = (self.text[1:] != self.text[:-1]) | (breaks[self.start[1:]] > breaks[self.end[:-1]])
        line = np.flatnonzero(new)
        line_end = np.append(line[1:], n)[:len(line)]
        long = line_end - line >= UNIT_WORDS
        chosen = self._chosen()
        self.first = np.concatenate([line[long], chosen])
        self.last = np.concatenate([line_end[long], chosen + UNIT_WORDS])
        order = np.argsort(self.first, kind="stable")
        self.first, self.last = self.first[order], self.last[order]
        self.digest = span_hashes(self.words, self.first, self.last).view(np.int64)
        self.owner = self.text[self.first]

    def _chosen(self) -> np.ndarray:
        """The stretches whose hash is the least of any ``WINDOW`` successive ones.

        The ends of a text have fewer stretches, so its first and last are always chosen."""
        n = len(self.text) - UNIT_WORDS + 1
        if n < 1:
            return np.empty(0, np.int64)
        at = np.arange(n)
        none = np.uint64((1 << 64) - 1)
        value = np.where(self.text[:n] == self.text[UNIT_WORDS - 1:], span_hashes(self.words, at, at + UNIT_WORDS), none)
        padded = np.pad(value, WINDOW - 1, constant_values=none)
        least = np.minimum.reduce([padded[j:j + n + WINDOW - 1] for j in range(WINDOW)])
        return np.flatnonzero((np.maximum.reduce([least[j:j + n] for j in range(WINDOW)]) == value) & (value != none))

    def around(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words before and after the given units, the nearest in the lowest bits; 0 where the text ends."""
        code = (self.words % np.uint64((1 << WORD_BITS) - 1)) + np.uint64(1)
        before, after = np.zeros(len(which), np.uint64), np.zeros(len(which), np.uint64)
        for j in range(WINDOW - 1):
            for into, at in ((before, self.first[which] - 1 - j), (after, self.last[which] + j)):
                inside = np.clip(at, 0, len(code) - 1)
                there = (inside == at) & (self.text[inside] == self.owner[which])
                into |= np.where(there, code[inside], np.uint64(0)) << np.uint64(WORD_BITS * j)
        return before.view(np.int64), after.view(np.int64)

    def of_texts(self, n_texts: int) -> list[slice]:
        """Where each text's units lie."""
        at = np.searchsorted(self.owner, np.arange(n_texts + 1)).tolist()
        return [slice(a, b) for a, b in zip(at, at[1:])]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[np.ndarray] = []
        for _, data, offsets in text_runs(batch.column(1)):
            units = Units(data, offsets)
            found += [units.digest[own] for own in units.of_texts(len(offsets) - 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "units"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted units of each text with the words around them."""
    for batch in batches:
        wanted = batch.column(1)
        for begin, data, offsets in text_runs(batch.column(0)):
            units = Units(data, offsets)
            which = [np.arange(own.start, own.stop)[np.isin(units.digest[own], wanted[begin + k].values.to_numpy())]
                     for k, own in enumerate(units.of_texts(len(offsets) - 1))]
            which = np.concatenate(which)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (units.digest[which], *units.around(which))],
                                             ["unit", "before", "after"])


def _same_words(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words next to a unit are the same in two documents."""
    differ, same = one ^ other, np.ones(len(one), bool)
    count = np.zeros(len(one), np.int64)
    for j in range(WINDOW - 1):
        same &= (differ >> (WORD_BITS * j)) & ((1 << WORD_BITS) - 1) == 0
        count += same
    return count


def copied_spans(units: Units, own: slice, known: pa.StructArray) -> list[tuple[int, int]]:
    """Start and end bytes of what one text has from earlier documents; ``known`` are its units that these have."""
    digest, before, after = (known.field(i).to_numpy() for i in range(3))
    order = np.argsort(digest)
    digest, before, after = digest[order], before[order], after[order]
    at = np.minimum(np.searchsorted(digest, units.digest[own]), len(digest) - 1)
    hit = np.flatnonzero(digest[at] == units.digest[own])
    which, at = hit + own.start, at[hit]
    own_before, own_after = units.around(which)
    low, high = np.searchsorted(units.text, [units.owner[own.start], units.owner[own.start] + 1])
    first = np.maximum(units.first[which] - _same_words(own_before, before[at]), low) - low
    last = np.minimum(units.last[which] + _same_words(own_after, after[at]), high) - low
    steps = np.zeros(high - low + 2, np.int64)
    np.add.at(steps, first + 1, 1)
    np.add.at(steps, last + 1, -1)
    edges = np.diff((np.cumsum(steps) > 0).astype(np.int8))
    return list(zip(units.start[low + np.flatnonzero(edges == 1)].tolist(),
                    units.end[low + np.flatnonzero(edges == -1) - 1].tolist()))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """The text without the spans of bytes, and these as character offsets."""
    left, removed, kept_to, chars = [], [], 0, 0
    for start, end in spans:
        before, gone = text[kept_to:start].decode(), text[start:end].decode()
        left.append(before)
        removed.append({"start": chars + len(before), "length": len(gone)})
        chars += len(before) + len(gone)
        kept_to = end
    return "".join(left) + text[kept_to:].decode(), removed


REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
RESULT = "doc_id long, text string, removed array<struct<start: long, length: long>>"


def _cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans_removed = [], []
        known = batch.column(2)
        for begin, data, offsets in text_runs(batch.column(1)):
            units = Units(data, offsets)
            for k, own in enumerate(units.of_texts(len(offsets) - 1)):
                ids = known[begin + k].values
                spans = copied_spans(units, own, ids) if ids is not None and own.stop > own.start else []
                new, removed = cut(data[offsets[k]:offsets[k + 1]].tobytes(),
                                   [(start - int(offsets[k]), end - int(offsets[k])) for start, end in spans])
                texts.append(new)
                spans_removed.append(removed)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(spans_removed, REMOVED)],
                                         ["doc_id", "text", "removed"])


def without_known_passages(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``text`` (what is left) and ``removed`` (character offsets and lengths of the cuts).

    Lines of ``UNIT_WORDS`` words and passages of ``UNIT_WORDS + WINDOW - 1`` words or more that an earlier document has
    are always found, up to the ends that they have in the unit's keeper.  ``docs`` has ``doc_id`` and ``text``.  Every
    row gives a row; an empty table gives none.  A null text becomes empty.  Repeats within a document stay, and so do rows that repeat a ``doc_id``.  A document without an id counts
    as the last one and only loses what documents with ids have."""
    limit_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", last).alias("node"))
    found = (texts.select("node", "text").mapInArrow(_digests, "node long, units array<long>")
             .select("node", F.explode(F.array_distinct("units")).alias("unit")))
    keepers = (found.groupBy("unit").agg(F.min("node").alias("keeper"), F.max("node").alias("other"))
               .where("keeper < other").select("unit", "keeper").checkpoint())
    wanted = keepers.groupBy("keeper").agg(F.collect_list("unit").alias("wanted"))
    around = (marked(texts, keepers.select("keeper"), "node").where("may_be_in")
              .join(wanted, F.col("node") == F.col("keeper"))
              .select("text", "wanted").mapInArrow(_surroundings, "unit long, before long, after long")
              .groupBy("unit").agg(F.min(F.struct("before", "after")).alias("around")))
    known = (found.join(keepers.join(around, "unit"), "unit").where("node > keeper")
             .groupBy(F.col("node").alias("known_node"))
             .agg(F.collect_list(F.struct("unit", "around.before", "around.after")).alias("known")).checkpoint())
    texts = marked(texts, known.select("known_node"), "node")
    return (texts.where("may_be_in").join(known, F.col("node") == F.col("known_node"), "left").select("doc_id", "text", "known")
            .mapInArrow(_cut_all, RESULT)
            .union(texts.where("not may_be_in").select("doc_id", "text", F.array().cast(RESULT.split("removed ")[1]))))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the lines and passages that documents before it have."""
    return without_known_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")
