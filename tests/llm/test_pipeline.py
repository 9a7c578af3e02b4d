"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def test_pipeline_keeps_each_clean_document_once(spark, scratch):
    rng = random.Random(21)
    body = lambda: "\n".join(" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(30))
                             for _ in range(3))
    clean = {i: body() for i in range(160)}
    menu = "Home News Weather Contact"
    rows = [(i, f"{menu}\n{text}" if i % 4 == 0 else text, "en", f"site{i % 4}") for i, text in clean.items()]
    # An address, a near copy, an exact copy, too short a text and empty ones, all invented.
    rows += [(200, body() + "\nwrite to jane.roe@example.org", "en", "site1"),
             (201, clean[5].replace(clean[5].split()[40], "changed", 1), "en", "site2"), (202, clean[6], "de", None),
             (203, "only a few words", "en", "site1"), (204, None, None, None), (205, "", "en", "site3")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")

    kept = defaultdict(str)
    for sequence in corpus_pipeline.run(spark, scratch).collect():
        at = 0
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            kept[doc_id] += sequence.text[at:at + length]
            at += length
        assert at == len(sequence.text)
    assert len({5, 201} & set(kept)) == len({6, 202} & set(kept)) == 1
    assert set(kept) - {5, 6, 201, 202} == (set(clean) | {200}) - {5, 6}
    assert "jane.roe@example.org" not in kept[200] and "@" in kept[200]
    for i in set(clean) & set(kept):
        assert kept[i].strip() == clean[i]


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
