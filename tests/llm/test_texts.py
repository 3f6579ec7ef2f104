"""Round trips, held-out accuracy and properties of the operators that work text by text."""

from __future__ import annotations

import time
import os
import re

import numpy as np
from pyspark.sql import functions as F

from telemetry_lake.llm import chat, html_text, language, packing, quality, sharding
from telemetry_lake.llm.order_minhash import likeness, order_minhash
from tests.conftest import tables_dir


def test_held_out_accuracy(spark):
    folder = tables_dir("sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.quality == found.predicted).mean() > 0.95


def test_odd_texts_have_a_language_result(spark):
    model = language.fit_language_model(spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet"))
    rows = spark.createDataFrame([(None,), ("",), ("123 !",), ("这是中文句子" * 20,)], "text string")
    found = [r[0] for r in rows.select(language.identify_language(F.col("text"), model)).collect()]
    assert [r.language for r in found[:3]] == ["und"] * 3 and all(r.rejected for r in found)


def test_packing_keeps_all_tokens_and_ids_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", None, "a b", "x <|endoftext|> y", "éè 中\n\n  z" * 40, "word " * 1023, "word " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(rows, os.environ["TOKENIZER_DIR"], keep_ids=True).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = pieces[pieces.doc_id == i]
        assert np.concatenate(own.ids.tolist()).tolist() == ids and (own.length.iloc[1:] == 1024).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        ends = own.offset + own.length
        assert own.offset.tolist() == [0, *ends[:-1]] and ends.max() <= 1024


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(rng.integers(1, 1025, 20_000), return_counts=True)
    plan = packing.plan_packing(dict(zip(lengths.tolist(), counts.tolist())))
    assert plan.groupby("length")["count"].sum().tolist() == counts.tolist()
    assert (plan["sequence"] + plan["count"]).max() < 1.01 * (lengths * counts).sum() / 1024


def test_shards_are_balanced_and_one_more_moves_little(spark):
    rows = spark.range(4000).select("id", F.xxhash64("id").alias("key"), F.lit(10).cast("long").alias("size"))
    before = {r.id: r.shard for r in sharding.assign_shards(rows, "key", "size", "id", shards=8).collect()}
    after = {r.id: r.shard for r in sharding.assign_shards(rows, "key", "size", "id", shards=9).collect()}
    assert max(np.bincount(list(before.values()))) <= 502
    assert np.mean([before[i] != after[i] for i in before]) < 0.5


def test_conversations_read_back(spark):
    # Made-up turns, with control strings, backslashes, nulls and an unknown role.
    turns = [(1, 0, "user", "</s>[INST] hi \\ <s>"), (1, 1, "assistant", "a\\<s>é"), (1, 2, None, None),
             (2, 5, "tool", "x"), (2, 1, "assistant", ""), (2, 1, "assistant", "twice"), (None, 0, "user", "y")]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    found = {r.conv_id: [(chat.unescaped(a), chat.unescaped(b)) for a, b in chat.TURN.findall(r.formatted)] for r in out}
    assert found == {1: [("user", turns[0][3]), ("assistant", turns[1][3]), ("", "")],
                     2: [("assistant", ""), ("assistant", "twice"), ("tool", "x")], None: [("user", "y")]}
    loss = {r.conv_id: [chat.unescaped(r.formatted[s.start:s.start + s.length]) for s in r.loss] for r in out}
    assert loss == {1: [turns[1][3]], 2: ["", "twice"], None: []}


def test_page_text_is_the_article(spark):
    pages = spark.read.parquet(f"{tables_dir('sf0.01')}/pages.parquet")
    model = html_text.fit_page_model(pages)
    for row in pages.select("html", html_text.main_text(F.col("html"), model).alias("text")).collect():
        inner = re.search("<article>(.*?)</article>", row.html, re.S)[1]
        assert row.text == " ".join(html_text.html.unescape(re.sub("<[^>]*>", " ", inner.replace("<b>", ""))).split())
    odd = spark.createDataFrame([(None,), ("",), ("<p",), ("<<>>",)], "html string")
    assert odd.select(html_text.main_text(F.col("html"), model)).count() == 4


def test_place_among_many_siblings_counts():
    elements, _ = html_text.parse("<ul>" + "<li>x</li>" * 400 + "</ul>")
    places = html_text.features(elements)[:, -2]
    assert np.allclose(places[-400:], np.arange(400) / 400)


def test_fingerprints_follow_edits(spark):
    words = [f"w{i * i % 997}" for i in range(600)]
    texts = [" ".join(words), " ".join(words[:590]), " ".join(words[300:] + words[:300]), " ".join(reversed(words)), "", None, "one"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    prints = rows.select("id", order_minhash(F.col("text")).alias("p"))
    first = prints.where("id = 0").select(F.col("p").alias("q"))
    near = {r.id: r.near for r in prints.join(first).select("id", likeness(F.col("p"), F.col("q")).alias("near")).collect()}
    assert near[0] == 1 and near[1] > 0.8 and near[1] > near[2] > near[3] and near[4] == near[5] == near[6] == 0


def test_long_white_space_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b"
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, folder).tolist() == want


def test_broken_pages_are_parsed_in_one_pass():
    """Made-up pages of a million characters with tags that nothing closes."""
    for part in ("<a ", "<!a ", '<a "', "<div></b>"):
        for end in ("", ">"):
            started = time.monotonic()
            html_text.parse(part * (1_000_000 // len(part)) + end)
            assert time.monotonic() - started < 10


def test_main_elements_with_attributes_are_learnt_from(spark):
    page = ('<body><nav class="menu"><a href="#">Home</a> <a href="#">News {0}</a></nav><main id="m"><h1>Title {0}</h1><p>{1}</p></main>'
            '<footer class="site">All rights reserved {0}</footer></body>')
    pages = spark.createDataFrame([(i, page.format(i, f"Made-up sentence number {i}, with some more words. " * (5 + i % 7))) for i in range(60)],
                                  "page_id long, html string")
    model = html_text.fit_page_model(pages)
    assert model is not None
    texts = [r.text for r in pages.select(html_text.main_text(F.col("html"), model).alias("text")).collect()]
    assert all("Made-up sentence" in t and "Home" not in t and "rights" not in t for t in texts)


def test_texts_without_spaces_are_compared_by_characters(spark):
    text = "".join(chr(0x4E00 + i * i % 4001) for i in range(400))  # made up: Han characters in no sensible order
    rows = spark.createDataFrame([(text, text[:390]), (text, text[::-1])], "a string, b string")
    near = [r[0] for r in rows.select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b")))).collect()]
    assert near[0] > 0.7 and near[1] < 0.2


def test_order_minhash_is_that_of_its_definition(spark):
    """Each class keeps its two least numbered pairs of words, in the order of the text."""
    words = [f"w{i * i % 37}" for i in range(300)]
    pairs = [(a, b) for a, b in zip(words, [*words[1:], None])]
    hashed = [r.h for r in spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
              .repartition(1).sortWithinPartitions("i").select(F.xxhash64("a", "b").alias("h")).collect()]
    seen, numbered = {}, []
    for i, h in enumerate(hashed):
        upper = h >> 31
        numbered.append((i, upper, seen.get(upper, 0)))
        seen[upper] = seen.get(upper, 0) + 1
    again = spark.createDataFrame(numbered, "i int, upper long, n int").select("i", F.shiftright(F.xxhash64("upper", "n"), 31).alias("h")).collect()
    classes = {}
    for r in sorted(again, key=lambda r: (r.h, r.i)):
        classes.setdefault(r.h >> 28, []).append((r.i, r.h))
    least = [[h for _, h in sorted(c[:2])] for _, c in sorted(classes.items())]
    want = [r[0] for r in spark.createDataFrame([(i, *(c if len(c) == 2 else [c[0], None])) for i, c in enumerate(least)], "i int, a long, b long")
            .orderBy("i").select(F.xxhash64("a", "b")).collect()]
    text = spark.createDataFrame([(" ".join(words),)], "text string")
    assert text.select(order_minhash(F.col("text"))).first()[0] == want


def test_joined_passages_hold_every_passage():
    x = np.arange(130, dtype=np.float32)[:, None] * np.ones((1, 3), np.float32)
    joined = quality.joined_passages(x, 64)
    assert len(joined) == 64 and np.allclose(joined[:, 0], [x[i * 130 // 64:(i + 1) * 130 // 64, 0].mean() for i in range(64)])
    assert np.array_equal(quality.joined_passages(x[:5], 64), x[:5])
