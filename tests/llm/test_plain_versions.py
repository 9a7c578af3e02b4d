"""Corpus operators against plain Python versions of their rules, on random made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import boilerplate, fingerprints, importance, packing, pseudonyms, quality

DOCS = "doc_id long, text string, lang string, source string"


def test_features_are_the_rarest_windows_around(spark):
    """Each stretch of windows votes for its rarest, leftmost one; texts in one run don't meet."""
    rng, wide = random.Random(31), fingerprints.WINDOW
    texts = ["".join(rng.choices("abcdefgh ", k=n)).encode() for n in (0, 5, wide, 90, 400, 1)]
    texts += [texts[3], b"a" * 200, bytes(rng.choices(range(256), k=700))]
    ranks = np.array(rng.sample(range(fingerprints.CLASSES), fingerprints.CLASSES))
    ranks[:fingerprints.PLAIN] = fingerprints.CLASSES
    offsets = np.cumsum([0, *map(len, texts)])
    expected = []
    for text, first in zip(texts, offsets):
        data = np.frombuffer(text, np.uint8)
        rank = [(ranks[c], i) for i, c in enumerate(fingerprints.entropy_classes(data)) if ranks[c] < fingerprints.CLASSES]
        votes = Counter(min(near) for end in range(len(text) + wide)
                        if (near := [(r, i) for r, i in rank if end - wide < i <= end]))
        expected += sorted(int(first) + i for (_, i), n in votes.items() if n >= fingerprints.MIN_WINS)
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert len(expected) > 20 and fingerprints.feature_places(data, offsets, ranks).tolist() == expected
    together = fingerprints.fingerprint_run(data, offsets, ranks)
    alone = [fingerprints.fingerprint_run(np.frombuffer(t, np.uint8), np.array([0, len(t)]), ranks)[0] for t in texts if t]
    assert [p for p in together if p] == alone


def test_every_piece_goes_to_the_tightest_sequence_that_takes_it():
    rng, bins = random.Random(32), packing.Bins(100)
    room, sources, clusters = [], [], []
    for length in sorted((rng.randrange(60) for _ in range(600)), reverse=True):
        source, cluster = 1 << rng.randrange(12), rng.choice([0, 1 << rng.randrange(40)])
        fits = [r for r, s, c in zip(room, sources, clusters) if r >= length and not (s & source or c & cluster)]
        at = bins.place(length, source, cluster)
        if at == len(room):
            assert not fits
            room, sources, clusters = [*room, 100], [*sources, 0], [*clusters, 0]
        else:
            assert room[at] == min(fits) and not (sources[at] & source or clusters[at] & cluster)
        room[at] -= length
        sources[at] |= source
        clusters[at] |= cluster


@pytest.mark.parametrize("high,low", [(319, 229), (10**9, 10**8), (10, 1)])
def test_the_holder_of_the_key_can_undo_a_permutation(spark, high, low):
    rng = random.Random(33)
    values = [0, high * low - 1, *(rng.randrange(high * low) for _ in range(200))]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(
        "v", pseudonyms.permute(F.col("v"), F.lit(high), F.lit(low), "key", "kind").alias("new")).collect()
    for row in rows:
        x, y = divmod(row.new, low)
        for step in reversed(range(pseudonyms.ROUNDS)):
            noise = int(hashlib.sha256(f"key|kind|{step}|{x}".encode()).hexdigest()[:15], 16)
            x, y = (y - noise) % (low if step % 2 else high), x
        assert x * low + y == row.v


def test_importance_is_the_mean_log_ratio_of_words_and_pairs(spark):
    """There are few different words, so that no two words or pairs share a bucket."""
    rng = random.Random(34)
    pool = ["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(12)]
    texts = {i: " ".join(rng.choices(pool[:8] if i % 3 else pool[4:], k=rng.randrange(1, 30))) for i in range(60)}
    texts |= {60: "", 61: None, 62: " \n"}
    labels = [(i, int(i % 3 > 0), int(i == 4)) for i in range(30)]
    good = {i for i, quality_label, toxic in labels if quality_label and not toxic}
    grams = {i: [(w,) for w in t] + list(zip(t, t[1:])) for i, t in ((i, (t or "").split()) for i, t in texts.items())}
    raw, target = (Counter(g for i in ids for g in grams[i]) for ids in (texts, good))
    log = lambda counts, g: math.log((counts[g] + 1) / (counts.total() + importance.BUCKETS))
    got = importance.select_by_importance(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(texts)
    for r in got:
        own = [log(target, g) - log(raw, g) for g in grams[r.doc_id]]
        assert r.log_importance == pytest.approx(importance.LENGTH * sum(own) / max(len(own), 1), abs=1e-6)
    kept = sorted(r.gumbel_key for r in got if r.kept)
    assert abs(len(kept) - len(got) * 20 / 30) <= 1 and kept[0] > max(r.gumbel_key for r in got if not r.kept)


def test_counts_of_random_texts():
    rng = random.Random(35)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "A", "é", "#", "|", " ", "\t", "\n", "\xa0", "\x1c"], [4, 3, 1, 1, 1, 1, 6, 1, 3, 1, 1],
                                   k=rng.randrange(80)))
        spaced = "".join(" " if c in "\t\n\v\f\r" else c for c in text)
        words = [w for w in spaced.split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        windows = [words[i:i + 3] for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.measure(text)[:5] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_thresholds_follow_the_quartiles_of_each_group(spark):
    rng = random.Random(36)
    rows = []
    for lang, source, n, most in [("en", "a", 101, 9), ("en", "b", 141, 60), (None, None, 121, 2), ("en", "few", 7, 9)]:
        rows += [(len(rows) + i, " ".join("##"[:rng.random() * 50 < most] + f"word{rng.randrange(10**6)}" for _ in range(60)),
                  lang, source) for i in range(n)]
    measured = spark.createDataFrame(rows, DOCS).select("lang", "source", quality.text_stats("text").alias("stats"))
    limits = {(r.lang, r.source): r.limits.symbol_share for r in quality.learn_thresholds(measured).collect()}
    values = defaultdict(list)
    for _, text, lang, source in rows:
        values[lang, source].append(text.count("#") / len(text.replace(" ", "")))
    values["en", "few"] = values["en", "a"] + values["en", "b"] + values["en", "few"]  # too few, so the language decides
    assert set(limits) == set(values)
    for group, shares in values.items():
        middle, upper = (sorted(shares)[math.ceil(q * len(shares)) - 1] for q in (0.5, 0.75))
        expected = middle + max(quality.SHARES["symbol_share"], quality.SPREADS * (upper - middle))
        assert limits[group] == pytest.approx(expected, abs=1e-9 if group != ("en", "few") else 0.02)


def test_lines_go_by_their_share_of_the_site(spark):
    rng = random.Random(37)
    common = {f"line {i} of many pages": rng.random() * 0.25 for i in range(40)}
    rows = []
    for i in range(400):
        lines = [line for line, share in common.items() if rng.random() < share]
        own = " ".join(f"own{i}x{j}" for j in range(60))
        rows.append((i, "\n".join([own, *lines, *lines[:1], ""]), "en", rng.choice(["a", "b", "b", "b", None])))
    pages, found = Counter(r[3] for r in rows), defaultdict(set)
    for i, text, _, site in rows:
        for line in text.split("\n"):
            found[site, line].add(i)
    drop = {key for key, ids in found.items() if key[1] and len(ids) >= 5 and len(ids) > 0.1 * pages[key[0]]}
    expected = {i: "\n".join(line for line in text.split("\n") if (site, line) not in drop) for i, text, _, site in rows}
    got = boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert len(drop) > 20 and {r.doc.doc_id: r.doc.text for r in got} == expected


def test_empty_tables_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000 + "write to 10.1.2.3", "en", "a"), (2, None, None, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    jobs = [lambda d: pseudonyms.with_pseudonyms(d, "key"), boilerplate.without_boilerplate,
            lambda d: importance.select_by_importance(d, labels), lambda d: packing.pack_documents(d),
            lambda d: fingerprints.compare_versions(d.selectExpr("doc_id", "text", "text edited", "text next_text"))]
    for job in jobs:
        assert job(docs.limit(0)).collect() == []
        assert job(docs).count() >= 2
    new = pseudonyms.with_pseudonyms(docs, "key").where("doc.doc_id = 1").first()
    assert new.n_replaced == 1 and new.doc.text.startswith("word " * 200_000 + "write to ") and "10.1.2.3" not in new.doc.text
