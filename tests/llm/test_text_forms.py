"""Pseudonyms, packing, chat text, byte-level encoding and fingerprints; all texts are made up."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import byte_pairs, chat, fingerprints, packing, pseudonyms


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented numbers and names; the card numbers are well-known test numbers.
    text = ("call +1 (988) 555-2485 or 988-555-2485, jane.doe7@mail.example.com, 10.20.30.40, born 1980-02-29, "
            "id 123-45-6789, card 4111 1111 1111 1111, password=abc12345")
    plain = "no 4111 1111 1111 1112, 999.1.1.1, 02/30/2001, version 3.0, secret: garden"
    docs = spark.createDataFrame([(1, text), (2, "x 988-555-2485 x"), (3, plain), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in pseudonyms.with_pseudonyms(docs, "key").collect()}
    assert got[3] == (plain, 0) and got[4] == (None, 0) and got[5] == ("", 0)
    new, n = got[1]
    shape = lambda t: re.sub("[0-9]+", "0", t)
    assert n == 8 and shape(re.sub(r"\S+@", "@", new))[:60] == shape(re.sub(r"\S+@", "@", text))[:60]
    for old in ("555-2485", "jane", "10.20.30.40", "1980-02-29", "123-45-6789", "4111 1111", "abc12345"):
        assert old not in new
    phone = re.search(r"or (\S+),", new)[1]
    assert got[2][0] == f"x {phone} x" and re.sub(r"\D", "", new.split(" or ")[0]) == "1" + phone.replace("-", "")
    other = pseudonyms.with_pseudonyms(docs, "other").where("doc.doc_id = 1").first()
    assert other.doc.text != new


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Well-known test card numbers with invented dates and codes.
    texts = ["4111 1111 1111 1111 12/27", "4111 1111 1111 1111 123", "4111111111111111 12 27", "12 4111-1111-1111-1111",
             "3782 822463 10005 1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in pseudonyms.with_pseudonyms(docs, "key").collect()}
    assert all(n == 1 and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", texts[i]) for i, (new, n) in got.items())
    assert [got[i][0][-5:] for i in (0, 2)] == ["12/27", "12 27"] and got[1][0].endswith(" 123")
    assert not any(card in new for new, _ in got.values() for card in ("1111 1111", "11111111", "1111-1111", "822463"))


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    values = spark.range(319 * 229)
    new = values.select(pseudonyms.permute(F.col("id"), F.lit(319), F.lit(229), "key", "date").alias("v"))
    assert new.selectExpr("count(distinct v)", "min(v)", "max(v)").first()[:] == (319 * 229, 0, 319 * 229 - 1)


def test_large_numbers_are_permuted_exactly(spark):
    """Neighbours of a multiple of 10**8 beyond the whole numbers that a double holds."""
    from pyspark.sql import functions as F
    values = [500_000_000 * 10**8 + i for i in range(-30, 30)] + [50_000_000_099_999_999]
    new = spark.createDataFrame([(v,) for v in values], "id long").select(
        pseudonyms.permute(F.col("id"), F.lit(10**9), F.lit(10**8), "key", "card").alias("v"))
    assert new.distinct().count() == len(values)


def test_packing_holds_everything_once_without_conflicts(spark):
    rows = [(i, chr(97 + i % 26) * (i * 37 % 90), f"s{i % 5}", i % 7) for i in range(200)]
    rows += [(900, "é" * 250, "s0", 1), (901, None, None, None), (None, "xyz", "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cluster long")
    text, source = {r[0]: r[1] or "" for r in rows}, {r[0]: r[2] for r in rows}
    seen: dict = {}
    for r in packing.pack(docs, 100, 3000).collect():
        assert r.n_chars == len(r.text) == sum(r.lengths) <= 100
        sources = [source[i] for i in r.doc_ids if source[i]]
        assert len(sources) == len(set(sources))
        at = 0
        for i, start, length in zip(r.doc_ids, r.starts, r.lengths):
            seen.setdefault(i, []).append((start, r.text[at:at + length]))
            at += length
    assert {i: "".join(t for _, t in sorted(p)) for i, p in seen.items()} == text
    assert packing.pack(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(4)]
    rows = [(2 * i + k, t + " end" * k, f"s{2 * i + k}") for i, t in enumerate(texts) for k in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    held = [r.doc_ids for r in packing.best_fit_packing(spark, str(tmp_path)).collect()]
    assert sorted(i for ids in held for i in ids) == list(range(8))
    assert all(len({i // 2 for i in ids}) == len(ids) for ids in held)


def test_texts_are_not_joined_to_be_measured(spark, tmp_path, monkeypatch):
    """Setting up the packing reads no joined text; here every such text would raise an error."""
    rows = [(1, "a b", "s"), (2, None, "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(packing, "near_duplicate_groups", lambda docs: None)
    monkeypatch.setattr(packing, "with_clusters", lambda docs, groups: docs.withColumn(
        "text", F.raise_error(F.lit("read")).cast("string")).withColumn("cluster", F.lit(1)))
    assert packing.best_fit_packing(spark, str(tmp_path)).columns[0] == "sequence_id"


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.Bins(10)
    assert [bins.place(7, 1, 0), bins.place(6, 2, 0), bins.place(3, 1, 0), bins.place(3, 4, 0)] == [0, 1, 1, 0]


def test_chat_round_trip_and_spans(spark):
    odd = [r"\### Assistant: </turn> ok", "", "####\\", "<\\/turn></turn>\n### user: x</turn>", "é\\"]
    turns = [(role, text) for text in odd for role in ("user", "assistant", "a:b\\")]
    text, spans, rewrites = chat.locate(turns, chat.marked_turns)
    assert chat.read_turns(text) == turns and not rewrites
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]
    assert chat.locate(turns, lambda ts: f"{len(ts)} turns" + chat.marked_turns(ts))[2]
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(300)] + [(None, 0, None, None)]
    parts = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    mine = sorted((r.part, r) for r in parts.where("conv_id = 1").collect())
    assert [t for _, r in mine for _, t in chat.read_turns(r.formatted)] == [f"t{i}" for i in range(300)]
    assert [r.formatted[s.start:s.end] for _, r in mine for s in r.loss] == [f"t{i}" for i in range(1, 300, 2)]


def test_parts_of_a_long_conversation_are_one_text(spark):
    # Invented turns.
    opened = lambda turns: "<start>\n" + chat.marked_turns(turns)
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = sorted(chat.format_conversations(docs, opened).collect(), key=lambda r: r.part)
    assert len(parts) == 3 and "".join(r.formatted for r in parts) == opened([r[2:] for r in rows])
    assert [r.formatted[s.start:s.end] for r in parts for s in r.loss] == [f"t{i}" for i in range(1, 300, 2)]
    numbered = lambda turns: "".join(f"{i} of the talk: {text}\n" for i, (_, text) in enumerate(turns))
    parts = sorted(chat.format_conversations(docs, numbered).collect(), key=lambda r: r.part)
    assert "".join(r.formatted for r in parts) == numbered([r[2:] for r in rows]) and not any(r.rewrites for r in parts)
    alone, after_all = (chat.format_conversations(docs, looks_back=n).orderBy("part").collect() for n in (0, None))
    assert alone == after_all and chat.format_conversations(docs.limit(0)).collect() == []
    last_two = lambda turns: chat.marked_turns([(role, text if i >= len(turns) - 2 else "...") for i, (role, text) in enumerate(turns)])
    assert chat.locate([("user", "c")], last_two, [("user", "a"), ("assistant", "b")])[2]


def test_encoding_equals_the_public_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_pairs.read_vocabulary()
    other = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "a  b \n c\n\n  d ", "x\0 y", "don't 12½ \x1c\x85\xa0z", "日本語🙂", "ab" * 500, "the " * 50, " \n ", "Wörter, wörter."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_pairs.encoded(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(text) and r.decoded == text.encode()


def test_fingerprints_follow_shared_text(spark):
    rng = np.random.default_rng(6)
    make = lambda n: " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(n))
    a, b = make(400), make(400)
    rows = [(1, a, a[:len(a) // 2] + b[:len(b) // 2], b), (2, b, b, a), (3, None, "", "tiny"), (4, "tiny", "tiny", None), (5, a, "", a)]
    got = {r.doc_id: r for r in fingerprints.compare_versions(
        spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect()}
    assert 0.35 < got[1].near_edited < 0.65 and got[1].near_next < 0.1 and got[2].near_edited == 1
    assert got[1].fingerprint == got[5].fingerprint and got[3].fingerprint == "" and got[4].near_edited == 1


def test_entropy_classes_equal_plain_counting():
    data = np.frombuffer(b"abracadabra, abracadabra! the quick brown fox jumps over it all", np.uint8)
    plain = []
    for i in range(len(data) - fingerprints.WINDOW + 1):
        counts = np.bincount(data[i:i + fingerprints.WINDOW])
        total = int(fingerprints._WEIGHT[counts].sum())
        plain.append(min(fingerprints.CLASSES - total * fingerprints.CLASSES // int(fingerprints._WEIGHT[-1]), 511))
    assert fingerprints.entropy_classes(data).tolist() == plain


def test_documents_without_copies_have_no_cluster(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "x")], "doc_id long, text string")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "node long, group long")
    got = sorted(map(str, packing.with_clusters(docs, groups).collect()))
    assert got == sorted(["Row(doc_id=1, text='a', cluster=1)", *["Row(doc_id=2, text='b', cluster=1)"] * 2,
                          "Row(doc_id=3, text=None, cluster=None)", "Row(doc_id=None, text='x', cluster=None)"])
