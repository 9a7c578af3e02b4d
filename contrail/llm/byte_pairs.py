"""Byte-level BPE encoding and decoding with a public vocabulary.

Within a piece of text the pair of neighbours with the least rank is merged first, the leftmost of equals.  A segment
tree over the byte positions keeps that pair at its root, so each merge costs a few updates of logarithmic depth and a
long unbroken piece takes no quadratic time."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import limit_batches
from contrail.sources.tables import read_table

#: How the vocabulary's texts are cut into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Encoded chunks of text that a Python worker remembers.
MAX_REMEMBERED = 600_000
#: Pieces of up to so many bytes are merged side by side in arrays, longer ones alone.
MAX_WIDTH = 64

#: Tree values without a pair: of single trees, and of those in arrays of 32-bit integers.
NONE, NO_PAIR = 1 << 62, (1 << 31) - 1


class Coder:
    """A vocabulary of token bytes and ranks, with the ids of the chunks of text it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        keys = sorted(self.pairs)
        self.pair_keys = np.array([*keys, NONE])  # the last one is found for pairs beyond all others
        self.pair_ranks = np.array([*map(self.pairs.get, keys), 0])
        self.find = regex.compile(PIECES).findall
        self.uneven = regex.compile(r" (?:\s|\Z)|\0").search

    def __reduce__(self):
        return Coder, (self.ranks,)

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece, with a tree of its own."""
        n = len(data)
        ids = [self.ranks[data[i:i + 1]] for i in range(n)]
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        size = 1 << (n - 1).bit_length()
        tree = [NONE] * (2 * size)
        rank_of = self.pairs.get
        for i in range(n - 1):
            rank = rank_of(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def put(i: int, j: int) -> None:
            """Set the pair that starts at position i and goes on at j."""
            rank = rank_of(ids[i] << 32 | ids[j]) if j < n else None
            at, value = size + i, NONE if rank is None else rank << 32 | i
            while at and tree[at] != value:
                tree[at] = value
                value = min(value, tree[at ^ 1]) if at > 1 else value
                at >>= 1

        while tree[1] != NONE:
            i = tree[1] & 0xFFFFFFFF
            j = right[i]
            ids[i] = tree[1] >> 32
            after = right[i] = right[j]
            put(j, n)
            ids[j] = -1
            if after < n:
                left[after] = i
            put(i, after)
            if left[i] >= 0:
                put(left[i], i)
        return [x for x in ids if x >= 0]

    def pair_values(self, first: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree values of pairs of ids at positions ``at``: rank first, then position."""
        key = first.astype(np.int64) << 32 | second
        found = self.pair_keys.searchsorted(key)
        return np.where(self.pair_keys.take(found) == key, self.pair_ranks.take(found) << 8 | at, NO_PAIR)

    def merge_block(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The packed ids of pieces of up to ``width`` bytes (a power of two).

        The arrays hold one row per piece but are addressed flat, which is faster.  Position ``width`` stands for "no
        neighbour"; its id is in no pair."""
        n, length = len(pieces), np.array([len(p) for p in pieces])[:, None]
        places, side = np.arange(width), width + 1
        data = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(n, width)
        ids = np.full((n, side), len(self.tokens), np.int32)
        ids[:, :width] = np.where(places < length, self.byte_ids[data], len(self.tokens))
        right = np.full((n, side), width, np.int32)
        right[:, :width] = np.where(places + 1 < length, places + 1, width)
        left = np.tile(np.append(places - 1, width).astype(np.int32), (n, 1))
        left[:, 0] = width
        tree = np.full((n, 2 * width), NO_PAIR, np.int32)
        tree[:, width:] = self.pair_values(ids[:, :-1], ids[:, 1:], places)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        tree, flat_ids, left, right = tree.ravel(), ids.ravel(), left.ravel(), right.ravel()
        while len(rows):
            row, root = rows * side, rows * (2 * width)
            top = tree.take(root + 1)
            i, new = top & 0xFF, top >> 8
            j = right.take(row + i)
            after, before = right.take(row + j), left.take(row + i)
            flat_ids[row + i], flat_ids[row + j] = new, -1
            right[row + i], left[row + after] = after, i
            value = self.pair_values(np.concatenate([flat_ids.take(row + before), new]),
                                     np.concatenate([new, flat_ids.take(row + after)]), np.concatenate([before, i]))
            leaf = np.where(before == width, j, before)
            tree[root + width + j] = NO_PAIR
            tree[root + width + leaf], tree[root + width + i] = value[:len(rows)], value[len(rows):]
            for changed in (j, leaf, i):
                at = (width + changed) >> 1
                for _ in range(width.bit_length() - 1):
                    below = root + 2 * at
                    tree[root + at] = np.minimum(tree.take(below), tree.take(below + 1))
                    at >>= 1
            rows = rows[tree.take(root + 1) != NO_PAIR]
        alive = (ids[:, :width] >= 0) & (places < length)
        packed, ends = ids[:, :width][alive].astype("<u4").tobytes(), 4 * np.cumsum(alive.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks and remember them."""
        pieces = {chunk: [p.encode() for p in self.find(chunk)] for chunk in chunks}
        ids: dict[bytes, bytes] = {}
        by_width: dict[int, list[bytes]] = {}
        for piece in {p for ps in pieces.values() for p in ps}:
            if piece in self.ranks:
                ids[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > MAX_WIDTH:
                ids[piece] = np.array(self.merge(piece), "<u4").tobytes()
            else:
                by_width.setdefault(max(8, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            for i in range(0, len(group), 50_000):
                part = group[i:i + 50_000]
                ids.update(zip(part, self.merge_block(part, width)))
        self.known.update((chunk, b"".join([ids[p] for p in ps])) for chunk, ps in pieces.items())

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that are encoded each on its own.

        A space before a word always starts a piece, so a text whose blanks are single is cut there, which is faster than
        matching every piece."""
        return self.find(text) if self.uneven(text) else text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        texts = iter(texts)
        while some := [self.chunks(text or "") for text in islice(texts, 500)]:
            missing = set().union(*some).difference(self.known)
            if len(self.known) + len(missing) > MAX_REMEMBERED:
                self.known.clear()
                missing = set().union(*some)
            self.learn(missing)
            for chunks in some:
                yield b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Ranks by token from a file of ``base64 rank`` lines; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (bytes of the ids' tokens).

    Null and empty texts have no ids.  Repeated rows give equal rows, and an empty table gives an empty table.  The
    vocabulary (some 50,000 tokens) is broadcast, so executors need no file."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Coder(ranks))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            ids = list(coder.encode(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id long, ids binary, decoded binary")


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of all stored documents."""
    return encoded(read_table(spark, data_dir, "documents"), read_vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
