"""Similar documents, repeated strings and benchmark items against brute-force versions on
small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from telemetry_lake.llm import repeats
from telemetry_lake.llm.circulant_minhash import near_duplicates, signatures
from telemetry_lake.llm.components import connected_components
from telemetry_lake.llm.decontamination import benchmark_matches
from telemetry_lake.llm.jaccard import link_similar
from telemetry_lake.llm.repeats import cut_repeats, merged_repeats

SCHEMA = "doc_id long, text string, _x int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 250))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=120))
    rows = list(base)
    for text in base[:12]:
        w = text.split()
        for _ in range(4):
            near = list(w)
            for _ in range(max(1, len(w) // 60)):
                near[rng.randrange(len(near))] = rng.choice(words)
            rows.append(" ".join(near))
    rows += [base[0], base[0], None, "", " \n ", "one", "One", passage, f"{base[3]} {passage} {base[4]}", f"x{passage}", "ab " * 400]
    return list(enumerate(rows))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in texts], SCHEMA)


@pytest.mark.parametrize("link", [link_similar, near_duplicates])
@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (5, 85)])
def test_links_are_those_of_all_pairs(spark, texts, words, percent, link):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] > component[j]:
                    component[i], changed = component[j], True
    found = link(frame(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_copies_of_a_row_without_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(200)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = spark.createDataFrame([(None, text), (5, text), (3, near)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in link_similar(rows).collect()} == {None: None, 5: 3, 3: 3}


def test_cut_is_that_of_counting_all_strings(spark, texts):
    length, expected = 400, {}
    data = {i: (t or "").encode() for i, t in texts}
    count = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if count[b[k:k + length]] > 1:
                gone[k:k + length] = True
        edges = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        expected[i] = (len(b), int(gone.sum()), edges, np.frombuffer(b, np.uint8)[~gone].tobytes())
    found = cut_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept)) for r in found} == expected


def test_cut_by_words_is_that_of_counting_all_passages(spark, texts):
    rows = texts + [(1000, "中文" * 40), (1001, "x 文" + "中文" * 30)]
    data = {i: re.findall(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", t or "") for i, t in rows}
    count = Counter(tuple(w[k:k + 51]) for w in data.values() for k in range(len(w) - 50))
    expected = {}
    for i, w in data.items():
        gone = {j for k in range(len(w) - 50) if count[tuple(w[k:k + 51])] > 1 for j in range(k, k + 51)}
        expected[i] = "".join(x for j, x in enumerate(w) if j not in gone)
    found = cut_repeats(frame(spark, rows), 51, as_text=True, words=True).collect()
    assert {r.doc_id: "".join(r.cut.kept.split()) for r in found} == expected


def test_merged_transforms_find_equal_strings_across_shards():
    rng = np.random.default_rng(1)
    strings = rng.integers(1, 4, (300, 4)).astype(np.uint64)
    count = Counter(map(tuple, strings.tolist()))
    found = np.concatenate(merged_repeats(np.split(strings, [50, 51, 200])))
    assert found.tolist() == [count[tuple(s)] > 1 for s in strings.tolist()]


def test_strings_with_one_core_are_merged_a_batch_at_a_time(monkeypatch):
    rng = np.random.default_rng(4)
    strings = sorted([(int(h), 7, int(t)) for h, t in rng.integers(1, 60, (3000, 2))] + [(5, 7, 5)] * 2000)
    rows = pa.table([range(5000), [0] * 5000, [0] * 5000, *zip(*strings)], ["_id", "_hash", "first", *repeats.SYMBOLS])
    merged, merge = [], repeats.merged_repeats
    monkeypatch.setattr(repeats, "merged_repeats", lambda shards: merged.append(sum(map(len, shards))) or merge(shards))
    found = {i for b in repeats.repeats_in_order(iter(rows.to_batches(max_chunksize=100))) for i in b.column("_id").to_pylist()}
    count = Counter(strings)
    assert found == {i for i, s in enumerate(strings) if count[s] > 1} and max(merged) <= 101


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (201, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 200: 200, 201: 200}


def test_benchmark_items_with_other_values(spark):
    # Made-up questions.
    items = spark.createDataFrame([(1, "A shop in Leeds sells 12 pens for 30 dollars and 12 pads, how much is one pen in the shop today"),
                                   (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, "Intro words. A shop in Leeds sells 12 pens for 30 dollars and 12 pads, how much is one pen in the shop today? Yes."),
            (2, "A shop in York sells 15 pens for 40 dollars and 15 pads, how much is one pen in the shop today"),
            (3, "A shop in York sells 15 pens for 40 dollars and 16 pads, how much is one pen in the shop today"),
            (4, "A text on something else that mentions 12 pens and a shop in Leeds but asks nothing at all of anyone"),
            (5, None), (6, "")]
    found = {(r.doc_id, r.item_id): r.changed for r in benchmark_matches(frame(spark, rows), items).collect()}
    assert found[1, 1] is False and found[2, 1] is True
    assert {d for d, _ in found} <= {1, 2, 3}


def test_benchmark_values_stay_in_place_and_may_become_equal(spark):
    # Made-up questions and texts.
    items = spark.createDataFrame([(1, "the farm near Leeds sold 3 apples and 5 pears to people from Leeds before the rain came again")],
                                  "item_id long, text string")
    rows = [(1, "They met in 1990 in London for ¤ 5 and then the farm near Leeds sold 3 apples and 5 pears to people from Leeds before the rain came again"),
            (2, "the farm near York sold 4 apples and 4 pears to people from York before the rain came again"),
            (3, "the farm near York sold 4 apples and 6 pears to people from Leeds before the rain came again")]
    found = {r.doc_id: r.changed for r in benchmark_matches(frame(spark, rows), items).collect()}
    assert found == {1: False, 2: True}


def test_short_benchmark_items(spark):
    """Items of fewer than eight words match as a whole; too short ones match nothing."""
    items = spark.createDataFrame([("five", "Which planet has 2 moons?"), ("one", "river"), ("none", None), ("empty", "")], "item_id string, text string")
    texts = ["They asked: which planet has 9 moons? Nobody knew.", "Which planet has moons, and which river has none?", "river", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_matches(documents, items).collect()
    assert [(r.doc_id, r.item_id, r.windows, r.item_windows, r.changed) for r in found] == [(0, "five", 1, 1, True)]


def test_empty_tables(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert link_similar(none).count() == cut_repeats(none).count() == benchmark_matches(none, items).count() == 0


def test_blocks_of_fewer_words_than_a_shingle(spark):
    for text in ("a", "a b", "a b c", "a b c d"):
        docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string").coalesce(1)
        for link in (link_similar, near_duplicates):
            found = {r.doc_id: (r.n_shingles, r.component_id) for r in link(docs).collect()}
            assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_shared_coordinates_follow_the_similarity():
    """Made-up sets of a known similarity: the share of equal coordinates estimates it."""
    rng = np.random.default_rng(1)
    for both, alone in ((50, 50), (300, 50), (5, 0)):
        values = rng.integers(0, 1 << 52, both + 2 * alone, dtype=np.uint64)
        one, other = np.sort(values[:both + alone]), np.sort(np.concatenate([values[:both], values[both + alone:]]))
        signed = signatures(np.concatenate([one, other]), np.array([len(one), len(other)]), 2000)
        assert abs((signed[0] == signed[1]).mean() - both / (both + 2 * alone)) < 0.05
