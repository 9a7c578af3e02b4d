"""Quality rules, boilerplate lines, passages, near duplicates and importance on small made-up corpora."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from contrail.llm import boilerplate, importance, passages, quality
from contrail.llm.components import connected
from contrail.llm.near_duplicates import (candidate_pairs, earliest_darts, mixed_buckets, near_duplicate_groups,
                                          one_of_each_group)

DOCS = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def shingles(text: str) -> set[tuple[str, ...]]:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_counts_of_a_text():
    text = "a b c a b c\n\nx *y*\nx *y*\n\xa0"
    # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_caps_words
    assert quality.measure(text) == (11, 15, 4, 1, 6, 4, 0)
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0, 0, 0)


def test_good_documents_follow_their_source(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 80)), "en", "tables" if i % 2 else "prose") for i in range(240)]
    rows = [(i, t.replace(" ", " | ") if s == "tables" else t, lang, s) for i, t, lang, s in rows]
    odd = [(900, rows[0][1].replace(" ", " | "), "en", "prose"), (901, "too short", "en", "prose"), (902, None, None, None),
           (903, "same words again " * 40, "en", "tables")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], DOCS + ", stats int")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(240))
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"Menu\nown {i}\n\nMenu ", "en", "a") for i in range(10)] + [(10 + i, f"own {i}", "en", "b") for i in range(200)]
    rows += [(300, "Menu\nx", "en", "b"), (301, None, "en", "a"), (302, "", "en", None)]
    got = {r.doc.doc_id: (r.doc.text, r.n_dropped)
           for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows) and got[3] == ("own 3\n", 2)
    assert got[300] == ("Menu\nx", 0) and got[301] == (None, 0) and got[302] == ("", 0)


@pytest.mark.parametrize("own_words", [1, 40])
def test_menus_of_thin_pages_are_boilerplate(spark, own_words):
    menu = "\n".join(f"menu entry {i}" for i in range(30))
    rows = [(i, f"{menu}\n{f'own{i} ' * own_words}", "en", "a") for i in range(200)]
    got = boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.n_dropped for r in got} == {30} and all(r.doc.text == f"own{r.doc.doc_id} " * own_words for r in got)


def test_copies_of_a_page_are_not_boilerplate(spark):
    page = [f"line {i} of a page that was copied" for i in range(30)]
    rows = [(i, "\n".join(["Menu", *page]), "en", "a") for i in range(20)]
    rows += [(20 + i, "\n".join(["Menu", *page[:i], f"edit {i}", *page[i + 1:]]), "en", "a") for i in range(20)]
    rows += [(100 + i, f"Menu\nown {i}", "en", "a") for i in range(40)]
    got = {r.doc.doc_id: r.doc.text for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.removeprefix("Menu\n") for i, text, _, _ in rows}


def test_later_copies_of_passages_go(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join(words(rng, 12)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(5))
    first, second = f"{sentence()}\n{passage}\n{sentence()}", f"{sentence()} {passage.upper()} é {sentence()}"
    rows = [(5, second), (2, first), (7, "Short one. " + sentence()), (8, "Short one."), (9, None), (None, first)]
    got = {r.doc_id: r for r in passages.without_known_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].text == first and got[8].text == "Short one." and got[9].text == ""
    (cut,) = got[5].removed
    assert second[cut.start:cut.start + cut.length] == passage.upper()
    assert got[5].text == second.replace(passage.upper(), "") and got[None].text == ""


def test_passages_equal_brute_force(spark):
    """Made-up documents with copied passages inside lines, whole copied lines, copies and odd texts."""
    rng = random.Random(12)
    shared = [words(rng, n) for n in (23, 29, 60, 90, 400)]
    docs = []
    for i in range(60):  # own words carry the number, so that no copy goes on by chance
        parts = [[f"{word}{i}" for word in words(rng, rng.randint(1, 40))] for _ in range(4)]
        docs.append(" ".join(" ".join(p) for part in parts for p in (part, rng.choice(shared + [[]]))))
    line = " ".join(words(rng, 16))
    docs += [docs[3], f"One\n{line}\nTwo", f"three\n{line.upper()}\nfour", "", " \n", "one", "one", " ".join(shared[4] * 200)]
    earlier, expected = set(), []
    for text in docs:
        w = text.lower().split()
        runs = [tuple(w[i:i + 16]) for i in range(len(w) - 15)]
        covered = {i + j for i, run in enumerate(runs) if run in earlier for j in range(16)}
        earlier |= set(runs)
        expected.append([word for i, word in enumerate(text.split()) if i not in covered])
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in passages.without_known_passages(table).collect()}
    assert [got[i].text.split() for i in range(len(docs))] == expected
    for i, text in enumerate(docs):
        for span in reversed(got[i].removed):
            text = text[:span.start] + text[span.start + span.length:]
        assert text == got[i].text
    assert passages.without_known_passages(table.limit(0)).collect() == []


@pytest.mark.parametrize("weights", [(1.0, 1.0), (0.3, 2.5)])
def test_darts_estimate_weighted_similarity(weights):
    rng, n, size = np.random.default_rng(3), 60, 2000
    element = rng.integers(0, 1 << 62, n).astype(np.uint64)
    a, b = np.where(np.arange(n) < 50, weights[0], 0), np.where(np.arange(n) >= 10, weights[1], 0)
    text = np.repeat([0, 1], [50, 50])
    signature = earliest_darts(text, np.concatenate([element[:50], element[10:]]),
                               np.concatenate([a[:50], b[10:]]), 2, size)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.05


def test_a_short_text_throws_its_darts_together(monkeypatch):
    """One strip takes about a thousand darts, but few passes over the arrays, and the same darts in any company."""
    passes, log = [], np.log
    monkeypatch.setattr(np, "log", lambda x: passes.append(x) or log(x))
    rng = np.random.default_rng(6)
    text, element = np.repeat([0, 1], [1, 5000]), rng.integers(0, 1 << 62, 5001).astype(np.uint64)
    alone = earliest_darts(text[:1], element[:1], np.ones(1), 1, 125)
    assert len(passes) < 50
    assert (earliest_darts(text, element, np.ones(5001), 2, 125)[0] == alone[0]).all()


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {}
    for base in range(12):
        own = words(rng, rng.choice([3, 30, 200]))
        for _ in range(5):
            copy = list(own)
            for _ in range(rng.randint(0, max(1, len(own) // 25))):
                copy[rng.randrange(len(copy))] = "new"
            texts[len(texts)] = " ".join(copy)
    texts |= {100: "", 101: " ", 102: "", 103: "one", 104: "one"}
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        x, y = shingles(texts[a]), shingles(texts[b])
        if texts[a] == texts[b] or x | y and len(x & y) >= 0.8 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()] + [(0, texts[0], "kept")],
                                 "doc_id long, text string, node string")
    assert {r["node"]: r["group"] for r in near_duplicate_groups(docs).collect()} == group
    left = one_of_each_group(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, None), (None, "some text"), (1, None)], "doc_id long, text string")
    assert one_of_each_group(nulls).count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(99, 50)], "a long, b long")
    got = {r["node"]: r["group"] for r in connected(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 99: 50, 50: 50}


def test_importance_keeps_what_resembles_the_target(spark):
    rng = random.Random(5)
    good, bad = words(rng, 300), words(rng, 300)
    docs = [(i, " ".join(rng.choices(good if i % 4 else bad, k=60))) for i in range(400)] + [(400, None), (401, "")]
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    got = importance.select_by_importance(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    held_out = [r for r in got if 200 <= r.doc_id < 400]
    assert len(got) == 402 and sum(r.kept == (r.doc_id % 4 > 0) for r in held_out) >= 0.97 * len(held_out)


def test_stray_text_meets_every_member_of_the_large_group_in_its_bucket(spark):
    """Bucket 7 holds group 1 (texts 1 to 4) and text 3000; text 9 is too short to be similar to any of them."""
    members = spark.createDataFrame(
        [(1, 1, 100, 7), (2, 1, 100, 7), (3, 1, 90, 7), (4, 1, 100, 7), (3000, 3000, 95, 7), (3, 1, 90, 8),
         (9, 9, 10, 8), (1, 1, 100, 6), (2, 1, 100, 6)], "first long, group long, size long, band long")
    mixed = mixed_buckets(members)
    assert {r["band"] for r in mixed.collect()} == {7, 8}
    pairs = {tuple(r) for r in candidate_pairs(mixed, 0.8).collect()}
    assert pairs == {(n, 3000, 1, 3000) for n in (1, 2, 3, 4)}


def test_similar_pages_of_one_template_are_all_found(spark):
    """Pages are only just too unlike to be near copies, so they meet in buckets whose ends are like none of the others."""
    rng = random.Random(6)
    template, texts = words(rng, 185), {}
    for page in range(150):
        own = words(rng, 24)
        copy = [f"{w}x" if i in (2, 8, 14, 20) else w for i, w in enumerate(own)]
        texts[page] = " ".join(template + own)
        texts[1000 + page * 37 % 150] = " ".join(template + copy)
    for page in [*range(-30, 0), *range(5000, 5030)]:  # the ends of the buckets, and like nothing else
        texts[page] = " ".join(template + words(rng, 24))
    groups = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {r["node"]: r["group"] for r in groups.collect()}
    similar = [(a, b) for a, b in combinations(texts, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(similar) == 150 and [p for p in similar if group[p[0]] != group[p[1]]] == []
    assert len(set(group.values())) == 210
