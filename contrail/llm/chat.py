"""Conversations as training text, with the places where a model learns.

The template is a black box: a function from turns to text.  Successive prefixes of a conversation are rendered, and where
one output goes on from the last lies the new turn.  A template that changes earlier output when a turn is added is found
out that way.  Rendering a turn twice with other words shows where its own text begins and ends."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: A longer conversation gives a row for each so many turns.
MAX_TURNS = 128
LEARNED_ROLE = "assistant"

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)


def escape(text: str) -> str:
    """A backslash goes before each backslash, within ``</turn>`` and between signs that could open a turn."""
    return re.sub(r"#(?=#)", r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def marked_turns(turns: list[Turn]) -> str:
    """The usual template: ``### Role: text</turn>`` for each turn."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def locate(turns: list[Turn], template: Template, before: list[Turn] | None = None
           ) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendered turns, the span of each turn's own text, and whether the template rewrites history.

    Turns that go on from others are rendered after those, and what these gave is left out.  If the template rewrites
    history, nothing can be left out, and the turns are rendered alone."""
    before = before or []
    done = template(before) if before else ""
    first, spans, rewrites = len(done), [], False
    for i, (role, text) in enumerate(turns):
        whole = template([*before, *turns[:i + 1]])
        rewrites |= not whole.startswith(done)
        one, other = (template([*before, *turns[:i], (role, probe)]) for probe in "xy")
        start = len(os.path.commonprefix([one, other]))
        spans.append((start - first, len(whole) - (len(one) - start - 1) - first))
        done = whole
    return template(turns) if rewrites else done[first:], spans, rewrites


FORMATTED = ("conv_id long, part long, n_turns long, formatted string, loss array<struct<start: long, end: long>>, "
             "rewrites boolean")
LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(turns: DataFrame, template: Template = marked_turns, looks_back: int | None = None) -> DataFrame:
    """One row per conversation, or per ``MAX_TURNS`` turns of a long one, with the text and the learned spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in order of ``turn``, equal ones in order of
    role and text; repeated rows are repeated turns.  Null roles and texts are empty, and rows without ``conv_id`` make
    one conversation; an empty table gives no rows.  Each part is rendered after all turns before it, so that together they
    are the whole text.  ``loss`` covers the assistant's texts alone; it is empty if the template rewrites history.

    The time for that grows with the square of a conversation's length.  If it is known how many earlier turns the template
    looks at when it writes a turn, give that as ``looks_back``: then only these are rendered again and kept in memory, and
    a very long conversation costs no more per turn than others.  The rows of a conversation lie next to each other in one
    partition, in order, and are read as a stream."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            part, before = 0, []
            while some := [(role or "", text or "") for _, _, role, text in islice(rows, MAX_TURNS)]:
                formatted, spans, rewrites = locate(some, template, before)
                loss = [{"start": a, "end": b} for (role, _), (a, b) in zip(some, spans)
                        if role == LEARNED_ROLE and not rewrites]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id], pa.int64()), pa.array([part], pa.int64()), pa.array([len(some)], pa.int64()),
                     pa.array([formatted]), pa.array([loss], LOSS), pa.array([rewrites])],
                    ["conv_id", "part", "n_turns", "formatted", "loss", "rewrites"])
                part, before = part + 1, [*before, *some]
                if looks_back is not None:
                    before = before[max(0, len(before) - looks_back):]

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, FORMATTED))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with sizes and digests, all read back from its formatted text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(rows_of(batches), key=lambda row: row[0]):
            n_turns = n_loss = n_chars = 0
            all_turns, learned = sha256(), sha256()
            for _, formatted, loss in parts:
                for role, text in read_turns(formatted):
                    n_turns += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                for span in loss:
                    text = unescape(formatted[span["start"]:span["end"]])
                    n_loss += len(text)
                    learned.update(text.encode())
                n_chars += len(formatted)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": all_turns.hexdigest(), "loss_chars": n_loss,
                "loss_sha256": learned.hexdigest(), "formatted_chars": n_chars}], DIGESTS)

    return format_conversations(turns, looks_back=0).select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
