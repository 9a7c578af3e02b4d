"""Phrases whose words stand together more often than chance, found with counting quotient filters.

Texts become word numbers: each block of texts has a vocabulary of its own, and the frequent words of all vocabularies
get numbers that hold everywhere.  A phrase of two or three numbers is packed and permuted, without loss, into a quotient
and a remainder.  A filter lists the remainders under each quotient, in order, with their counts, and takes a few bytes a
phrase.  Tasks write filters in pieces by range of quotients.  The pieces of a range are merged into the counts of all
texts, from which the phrases are read back.  Phrases with a rare word are rare themselves and are not counted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import limit_batches
from contrail.llm.shingles import mix, text_runs
from contrail.operators.ordering import with_position
from contrail.session import checkpoint_root, work_dir
from contrail.sources.tables import read_table

#: Occurrences that make a phrase a candidate.
MIN_COUNT = 10
#: Percent of a phrase's occurrences within one longer phrase that make it a part of that phrase.
PART_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

#: Text in a block, about.
BLOCK_BYTES = 1 << 22
#: Words counted before a task writes a filter, and phrases to a range of quotients; both bound a task's memory.
FILTER_WORDS, RANGE_PHRASES = 1 << 18, 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
LETTER = ~(PIECE_END | np.isin(np.arange(256), list(b" \t")))

#: A block has one row with the codes of its words, and one for each code with what it means and how often it occurs.
BLOCK = "block long, codes binary, code long, lang string, word string, n long"


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on, as the upper bytes of small values compress to next to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text index, whether it begins a piece, word) of every word, in order."""
    letter = LETTER[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = letter, letter
    before[offsets] = after[offsets] = False
    starts, ends = np.flatnonzero(letter & ~before[:-1]), np.flatnonzero(letter & ~after[1:]) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(PIECE_END[data])])
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (breaks[starts[1:]] > breaks[ends[:-1]])
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return text, first, pa.Array.from_buffers(pa.large_string(), len(text),
                                              [None, pa.py_buffer(places), pa.py_buffer(LOWER[data[letter]])])


def block_of(block: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of a block made of (lang, text) rows.  Codes begin at 1, and a 0 stands before each piece."""
    found = [(begin + text, first, words) for begin, data, offsets in text_runs(texts.column(1))
             for text, first, words in [words_of(data, offsets)]]
    langs = texts.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
    lang = np.concatenate([langs.indices.to_numpy()[text] for text, _, _ in found]).astype(np.int64)
    first = np.flatnonzero(np.concatenate([first for _, first, _ in found]))
    words = pa.chunked_array([words for _, _, words in found]).combine_chunks().dictionary_encode()
    found.clear()
    codes, pairs = pd.factorize(lang * len(words.dictionary) + words.indices.to_numpy())
    lang, word = np.divmod(pairs, max(len(words.dictionary), 1))
    n = len(pairs)
    columns = [pa.array([packed(np.insert(codes.astype(np.uint32) + 1, first, 0))]), pa.array(np.arange(1, n + 1)),
               langs.dictionary.take(pa.array(lang)).cast(pa.string()), words.dictionary.take(pa.array(word)).cast(pa.string()),
               pa.array(np.bincount(codes, minlength=n))]
    columns = [pa.concat_arrays([columns[0], pa.nulls(n, pa.binary())]),
               *[pa.concat_arrays([pa.nulls(1, c.type), c]) for c in columns[1:]]]
    return pa.RecordBatch.from_arrays([pa.array(np.full(n + 1, block)), *columns], [c.split()[0] for c in BLOCK.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield block_of(block, batch.slice(first, rows))
            block += 1
            pa.default_memory_pool().release_unused()


class Filter:
    """How phrases of up to three word numbers below ``2 ** bits`` become quotients and remainders, and how they are counted."""

    def __init__(self, bits: int):
        self.bits, self.mask = np.uint64(bits), np.uint64((1 << bits) - 1)

    def split(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotients and remainders of ``phrases`` (three rows of numbers, 0 where a word is missing).

        The remainder is the last two words.  The quotient is the first one, shifted by a hash of the remainder; so
        quotients spread evenly, and the first word can be found again."""
        remainder = phrases[1] << self.bits | phrases[2]
        return phrases[0] ^ (mix(remainder) & self.mask), remainder

    def join(self, quotient: np.ndarray, remainder: np.ndarray) -> np.ndarray:
        """The phrases again."""
        return np.stack([quotient ^ (mix(remainder) & self.mask), remainder >> self.bits, remainder & self.mask])

    def count(self, quotient: np.ndarray, remainder: np.ndarray, times: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct entries in order, with the sum of their ``times`` (by default 1 each)."""
        if 3 * self.bits <= 64 and times is None:
            both = np.sort(quotient << (2 * self.bits) | remainder)
            quotient, remainder = both >> (2 * self.bits), both & ((np.uint64(1) << (2 * self.bits)) - np.uint64(1))
        else:
            order = (np.argsort(quotient << (2 * self.bits) | remainder, kind="stable") if 3 * self.bits <= 64
                     else np.lexsort((remainder, quotient)))
            quotient, remainder = quotient[order], remainder[order]
            times = None if times is None else times[order]
        new = np.ones(len(quotient), bool)
        new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        at = np.flatnonzero(new)
        sums = np.diff(np.append(at, len(quotient))) if times is None else np.add.reduceat(times, at) if len(at) else times
        return quotient[at], remainder[at], sums.astype(np.int64)


def phrases_of(words: np.ndarray) -> np.ndarray:
    """Every two and three neighbours of a row of word numbers without a 0 among them."""
    two = (words[:-1] > 0) & (words[1:] > 0)
    three = two[:-1] & two[1:]
    first, second = np.flatnonzero(two), np.flatnonzero(three)
    return np.stack([words[np.concatenate([first, second])], words[np.concatenate([first, second]) + 1],
                     np.concatenate([np.zeros(len(first), np.uint64), words[second + 2]])])


def parts_of(words: np.ndarray, size: int) -> list[np.ndarray]:
    """``words``, which end with a 0, in parts of about ``size`` that end with one too, so that no phrase is cut."""
    ends = np.flatnonzero(words == 0) + 1
    cuts = ends[np.searchsorted(ends, np.arange(size, len(words), size))]
    return np.split(words, np.unique(cuts[cuts < len(words)]))


def phrase_counts(coded: DataFrame, filters: Filter, ranges: int) -> DataFrame:
    """``x``, ``y``, ``z`` (0 for a phrase of two) and ``n`` of the phrases found ``MIN_COUNT`` times or more.

    ``coded`` has ``codes`` and ``numbers``, the pairs of a block's codes and the numbers of their words."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def filter_of_held() -> pa.RecordBatch:
            quotient, remainder, times = filters.count(*filters.split(phrases_of(np.concatenate(held))))
            held.clear()
            part = quotient * np.uint64(ranges) >> filters.bits
            parts, first = np.unique(part, return_index=True)
            spans = list(zip(first, np.append(first[1:], len(part))))
            columns = [[packed(values[a:b]) for a, b in spans] for values in (quotient, remainder, times)]
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), *[pa.array(c, pa.binary()) for c in columns]],
                                              ["part", "quotient", "remainder", "times"])

        for batch in batches:
            for codes, pairs in zip(batch.column(0), batch.column(1)):
                codes, pairs = unpacked(codes.as_py(), np.uint32), pairs.values
                numbers = np.zeros(int(codes.max()) + 1, np.uint64)
                numbers[pairs.field("code").to_numpy()] = pairs.field("number").to_numpy()
                for part in parts_of(np.append(numbers[codes], np.uint64(0)), FILTER_WORDS):
                    held.append(part)
                    if sum(map(len, held)) >= FILTER_WORDS:
                        yield filter_of_held()
        if held:
            yield filter_of_held()

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), *(batch.column(i) for i in range(1, 4)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(entries(batches), key=lambda row: row[0]):
            _, *columns = zip(*rows)
            quotient, remainder, times = filters.count(*[
                np.concatenate([unpacked(x.as_py(), kind) for x in column])
                for column, kind in zip(columns, (np.uint64, np.uint64, np.int64))])
            often = times >= MIN_COUNT
            x, y, z = filters.join(quotient[often], remainder[often]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (x, y, z, times[often])], ["x", "y", "z", "n"])

    return (coded.select("codes", "numbers")
            .mapInArrow(write, "part long, quotient binary, remainder binary, times binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "x long, y long, z long, n long"))


def scored(phrases: DataFrame, left: DataFrame, right: DataFrame, cut: int) -> DataFrame:
    """``phrases`` (``x``, ``y``, ``z``, ``a``) with their text and language, and ``best``: the score when cut after ``cut`` words.

    ``left`` and ``right`` list the phrases that may be parts: ``x``, ``y`` (0 for a single word), ``phrase``, ``lang``, ``a``."""
    numbers = [F.col(c) for c in ("x", "y", "z")] + [F.lit(0)]

    def part(table: DataFrame, side: str) -> DataFrame:
        return table.select(F.struct("x", "y").alias(f"{side}_words"), F.col("a").alias(side),
                            F.col("phrase").alias(f"{side}_phrase"), F.col("lang").alias(f"{side}_lang"))

    def words(first: Column, second: Column) -> Column:
        return F.struct(first.cast("long").alias("x"), second.cast("long").alias("y"))

    wide = lambda c: F.col(c).cast("decimal(15,0)")
    before = words(numbers[0], numbers[1] if cut == 2 else F.lit(0))
    return (phrases.join(part(left, "l"), before == F.col("l_words"))
            .join(part(right, "r"), words(*numbers[cut:cut + 2]) == F.col("r_words"))
            .withColumn("above", wide("a") * wide("a") * 1_000_000).withColumn("below", wide("l") * wide("r"))
            .select("x", "y", "z", "a", F.col("l_lang").alias("lang"), F.concat_ws(" ", "l_phrase", "r_phrase").alias("phrase"),
                    F.struct(F.expr("above div below").alias("score"), F.lit(cut).alias("cut"), "l", "r").alias("best")))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how much their words belong together.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  Words are separated by blanks and tabs; phrases
    don't go beyond line ends and the marks ``.,;:!?``, and A-Z count as lower case.  A phrase found ``a`` times whose two
    parts are found ``l`` and ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down, at the cut where that is
    least.  Phrases that mostly occur within one longer phrase are left out.  Rows that repeat count as often as they occur.  An
    empty table, or one without a frequent phrase, gives an empty table.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``."""
    spark = docs.sparkSession
    limit_batches(spark)
    checkpoint_root(spark)
    path = work_dir(spark, "word_blocks")
    docs.select("lang", "text").mapInArrow(_blocks, BLOCK).write.parquet(path)
    blocks = spark.read.schema(BLOCK).parquet(path)
    used = blocks.where("code is not null").drop("codes")
    languages = used.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = used.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= MIN_COUNT)
    words = with_position(frequent, [F.col("lang"), F.col("word")], "x").checkpoint()
    n_words, n_found = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("a"), F.lit(0))).first()

    numbers = (used.join(words.select("lang", "word", "x"), ["lang", "word"]).groupBy("block")
               .agg(F.collect_list(F.struct("code", F.col("x").alias("number"))).alias("numbers")))
    coded = blocks.where("codes is not null").select("block", "codes").join(numbers, "block")
    counts = phrase_counts(coded, Filter(int(n_words).bit_length()), 1 + 2 * n_found // RANGE_PHRASES).checkpoint()

    singles = words.select("x", F.lit(0).cast("long").alias("y"), F.col("word").alias("phrase"), "lang", "a")
    found = counts.withColumnRenamed("n", "a")
    pairs = scored(found.where("z = 0"), singles, singles, 1).checkpoint()
    threes = found.where("z > 0")
    threes = (scored(threes, singles, pairs, 1).union(scored(threes, pairs, singles, 2))
              .groupBy("x", "y", "z", "a", "lang", "phrase").agg(F.min("best").alias("best")))
    parts = F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("z").alias("y")))
    longest = (found.where("z > 0").select(F.explode(parts).alias("part"), "a")
               .groupBy("part.x", "part.y").agg(F.max("a").alias("within")))
    whole = (pairs.join(longest, ["x", "y"], "left")
             .where(F.col("within").isNull() | (100 * F.col("within") < PART_PERCENT * F.col("a"))).select(threes.columns))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = whole.union(threes).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(languages, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the stored documents."""
    return collocations(read_table(spark, data_dir, "documents"))
