"""Hashes of words and word shingles, computed for a whole Arrow batch of texts at once.

Words are runs of bytes other than blank, tab and line breaks.  A shingle is five words in a row; a text with one to
four words has a single shingle of all of them, and a text without words has none."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the usual run size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(n, base, np.uint64)
        table[:1] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * RUN_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``data[start:end]``; equal values give equal hashes wherever they lie."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as (index of the first, UTF-8 bytes, offsets within them); null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, end) of every word, in order."""
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = letter, letter
    before[offsets] = after[offsets] = False
    starts = np.flatnonzero(letter & ~before[:-1])
    ends = np.flatnonzero(letter & ~after[1:]) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash) of every shingle, in text order, repeats included."""
    text, starts, ends = word_spans(data, offsets)
    n = len(text)
    words = np.concatenate([span_hashes(data, starts, ends), np.zeros(WORDS, np.uint64)])
    owner = np.concatenate([text, np.full(WORDS, -1)])
    combined = np.zeros(n, np.uint64)
    for j in range(WORDS):
        combined = combined * np.uint64(_BASE) + np.where(owner[j:n + j] == text, words[j:n + j], np.uint64(0))
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    whole = (owner[WORDS - 1:n + WORDS - 1] == text) | first
    return text[whole], mix(combined[whole])
