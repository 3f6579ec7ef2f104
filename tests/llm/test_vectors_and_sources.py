"""Vector clusters and the source audit against plain versions that follow their definition, on
small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemetry_lake.llm import source_divergence
from telemetry_lake.llm.source_divergence import divergence, shares, term_counts
from telemetry_lake.llm.vector_clusters import cluster_vectors, nearest


def test_nearest_is_that_of_all_distances():
    rng = np.random.default_rng(2)
    for spread in (3, 1000, 1 << 26):
        vectors, centroids = (rng.integers(-spread, spread, (n, 5)) for n in (500, 40))
        centroids[7] = centroids[3]  # a tie
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = nearest(vectors, centroids)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_are_those_of_plain_rounds(spark):
    rng = random.Random(4)
    good = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)], "x") for i in range(90)]
    odd = [(100, None, "x"), (101, [1.0, 2.0], "x"), (102, [1.0, None, 1.0, 1.0], "x"), (103, [math.nan, 1.0, 1.0, 1.0], "x"),
           (104, [math.inf, 1.0, 1.0, 1.0], "x"), (105, [], "x"), good[0]]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, cluster string")
    rows = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v, _ in [*good, good[0]]]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:5]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(6):
        members = defaultdict(list)
        for _, v in rows:
            members[near(v)[1]].append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = cluster_vectors(table, clusters=5, rounds=6, size=4, seed=3).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found) == sorted((i, *near(v)) for i, v in rows)
    assert {r.inertia for r in found} == {sum(near(v)[0] for _, v in rows)}
    for r in found:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
    assert cluster_vectors(table.where("vec_id = 100"), 5, 6, 4, 3).collect() == []


def _audit(rows: list[tuple], least: int, ranks: int) -> set[tuple]:
    """The definition of the audit in plain whole numbers."""
    counts, inside = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        inside[lang or ""].update(set(words))
    out = set()
    for lang, documents in inside.items():
        kept = [t for t, n in documents.items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
             for s, c in [*groups.items(), (None, sum(groups.values(), Counter()))]}
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - p[None][t]) ** 2 // p[None][t], t) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, ranks)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:limit])}
    return out


@pytest.mark.parametrize("source_block, term_block", [(64, 8192), (2, 7)])
def test_audit_is_that_of_its_definition(spark, monkeypatch, source_block, term_block):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", term_block)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcÄéxyZ", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(" ".join(rng.choices(words[i % 7:], k=rng.randint(0, 40))), "de" if i % 3 else "fr", f"s{i * i % 11}") for i in range(150)]
    rows += [(None, "de", "empty"), ("", None, None), ("a-b_c1d @ \x7f", None, "x"), ("only here", "xx", "alone"), rows[1], rows[1]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    found = divergence(table, least=3, ranks=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = list(map(tuple, found.collect()))
    assert len(got) == len(set(got)) and set(got) == _audit(rows, 3, 5)
    assert divergence(table.limit(0)).collect() == []


def test_long_texts_and_terms_are_counted_whole(spark, monkeypatch):
    text = "ab " * 500_000 + "x" * 2_500_000 + " ab"
    rows = spark.createDataFrame([(text, "l", "s")], "text string, lang string, source string")
    found = {r.term: (r["count"], r.documents) for r in term_counts(rows).collect()}
    assert found == {"ab": (500_001, 1), "x" * 2_500_000: (1, 1), None: (0, 0)}


def test_shares_of_large_counts_are_exact():
    for count, total in ((1, 1), (1, 3), (7 * 10**14, 9 * 10**14 + 1), (2**52, 2**53 - 1)):
        assert shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total
