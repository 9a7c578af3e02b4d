"""Exact duplicates, clusters and collocations against plain Python on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from contrail.llm import chunk_dedup, collocations
from contrail.llm.centroids import cluster
from contrail.llm.chunk_dedup import digest_128, exact_duplicates
from tests.conftest import assert_same

DOCS = "doc_id long, text string, lang string, row string, recipe string, n long"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    long = "".join(rng.choices("abcdé \n", k=300_000))
    texts = [None, "", "One", "one", "ONE ", "É", "é", long, long.upper().replace("É", "é"), long + "x", "x" + long, "a" * 200_000]
    rows = [(i, rng.choice(texts), "en", "r", "s", 1) for i in range(60)] + [(None, "one", None, None, None, None)] * 2
    rows += [(70, "twice", "en", "r", "s", 1)] * 2
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[sha256(lowered(text).encode()).hexdigest()].append(doc_id)
    expected = Counter((i, max((j for j in ids if j is not None), default=None), len(ids), digest)
                       for digest, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_stored_duplicates_match_sql(spark, odd_dir):
    assert_same(chunk_dedup.duplicate_documents(spark, odd_dir), chunk_dedup.DUPLICATE_DOCUMENTS_SQL, odd_dir, ["documents"])


def test_identifiers_that_mix_up_chunks_are_made_anew(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(80)], "doc_id long, text string")
    weak = lambda seed, chunk: digest_128(seed, chunk)[:16 if seed == 2 else 1].rjust(16)
    assert {r.group_size for r in exact_duplicates(docs, weak).collect()} == {2}
    assert not chunk_dedup.ambiguous_chunks(docs, 0, weak).isEmpty()
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_an_insertion_changes_few_chunks():
    import pyarrow as pa
    text = "".join(random.Random(8).choices("abcdefgh ", k=400_000))
    (_, one), (_, other) = chunk_dedup.text_chunks(pa.array([text, "new words " + text]))
    assert b"".join(one).decode() == text and len(set(other) - set(one)) <= 2 < len(one)


def plain_clusters(rows, clusters, rounds):
    """``rows`` of (vec_id, whole components)."""
    first = sorted(rows, key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in rows:
            held[nearest(v)[1]].append(v)
        for n, vs in held.items():
            centroids[n] = [sum(c) // len(vs) for c in zip(*vs)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = Counter()
    for _, n, distance in found:
        inertia[n] += distance
    return Counter((i, n, d, inertia[n], sum(inertia.values()), sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                   for i, n, d in found)


@pytest.mark.parametrize("size,clusters", [(400, 12), (5, 12)])
def test_clusters_equal_brute_force(spark, size, clusters):
    rng = np.random.default_rng(9)
    values = np.round(rng.normal(0, 0.02, (size, 4)), 2)  # coarse, so that many distances tie
    rows = [(int(i), v.tolist(), 1) for i, v in enumerate(values)] + [(3, values[3].tolist(), 1), (None, [9.5, 0.0, 0.0, -1e5], None)]
    bad = [(900, [1.0] * 3, 1), (901, [1.0, None, 0.0, 0.0], 1), (902, [float("nan")] * 4, 1), (903, [float("-inf")] * 4, 1),
           (904, None, 1), (905, [], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster int")
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows]
    got = cluster(table, clusters, 3, 4)
    assert Counter(map(tuple, got.collect())) == plain_clusters(whole, clusters, 3)
    assert cluster(table.limit(0), clusters, 3, 4).count() == 0


def plain_collocations(rows, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= 10 and len(p) > 1}
        found = []
        for p, a in often.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(10)
    words = [f"{c}{d}" for c in "abcÄ" for d in "xyÉ"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(60))
    fixed = ["the Red bike", "red bike shop", "Ä one"]
    rows = [(rng.choice(["en", "de", None, "und"]), text() + rng.choice(fixed) + " " + text()) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("fr", "only once"), ("de", "long " * 100_000)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    for top in (2000, 7):
        assert sorted(map(tuple, collocations.collocations(table, top).collect())) == plain_collocations(rows, top)
    assert collocations.collocations(table.limit(0)).count() == collocations.collocations(table.where("lang = 'fr'")).count() == 0


def test_parts_keep_phrases_whole():
    words = np.random.default_rng(11).integers(0, 4, 1000).astype(np.uint64)
    words[300:420], words[-1] = 5, 0
    parts = collocations.parts_of(words, 50)
    assert (np.concatenate(parts) == words).all() and len(parts) > 10 and all(len(p) and p[-1] == 0 for p in parts)
    assert collocations.parts_of(words[-1:], 50)[0].tolist() == [0]


@pytest.mark.parametrize("bits", [4, 21, 22, 32])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    phrases = rng.integers(0, min(1 << bits, 1 << 40), (3, 500)).astype(np.uint64)
    phrases = np.concatenate([phrases, phrases[:, :200], phrases[:, :1]], axis=1)
    filters = collocations.Filter(bits)
    once = filters.count(*filters.split(phrases))
    merged = filters.count(*[np.concatenate([x, x]) for x in once])
    expected = Counter(map(tuple, phrases.T.tolist()))
    for (quotient, remainder, times), factor in ((once, 1), (merged, 2)):
        back = filters.join(quotient, remainder).T.tolist()
        assert {tuple(p): int(n) for p, n in zip(back, times)} == {p: factor * n for p, n in expected.items()}
    assert (collocations.unpacked(collocations.packed(once[1]), np.uint64) == once[1]).all()
