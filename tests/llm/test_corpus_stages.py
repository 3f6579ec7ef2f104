"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    a, b, c = (made_up(i, 120) for i in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (7, c), (7, made_up(9, 80)), (8, None)],
                                 "doc_id long, text string")
    found = corpus_pipeline.one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, a), (None, b), (7, c), (7, made_up(9, 80)), (8, None)], key=str)


def test_benchmark_rows_go_whatever_their_id(spark):
    folder = tables_dir("sf0.001")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text), key=len)
    docs = spark.createDataFrame([(None, item), (3, item), (3, made_up(1, 60))], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.without_benchmark(spark, docs, folder).collect()] == [(3, made_up(1, 60))]


def test_passages_of_over_fifty_words_are_cut(spark):
    long, short = made_up(20, 51), made_up(21, 50)
    own = [made_up(i, 40) for i in range(30, 34)]
    docs = spark.createDataFrame([(1, f"{own[0]} {long} {own[1]}"), (2, f"{own[2]}\n{long.replace(' ', '  ')}"),
                                  (3, f"{short} {own[3]}"), (4, f"{own[3]} {short}")], "doc_id long, text string")
    assert len(long) < 400
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found == {1: f"{own[0]} {own[1]}", 2: f"{own[2]}\n", 3: f"{short} {own[3]}", 4: f"{own[3]} {short}"}


def test_columns_of_any_name_pass_through(spark):
    """Names that the stages use inside stand beside the text with values of their own."""
    names = ["row", "number", "cut", "_id", "_hash", "_first", "_row", "component_id", "node"]
    docs = spark.createDataFrame([(i, made_up(i, 70), *(f"{n} {i}" for n in names)) for i in range(3)],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    want = sorted(map(tuple, docs.collect()))
    for stage in (corpus_pipeline.one_of_similar, corpus_pipeline.without_repeats, corpus_pipeline.without_benchmark):
        kept = stage(spark, docs, tables_dir("sf0.001"))
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == want


def test_all_stages_in_order(spark):
    """From the documents to sequences: every piece comes from a document, once, and the stages
    leave only their last table."""
    folder = tables_dir("sf0.001")
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    pieces = out.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("piece").alias("last")).collect()
    assert 0.5 * len(ids) < len(pieces) <= len(ids) and {r.doc_id for r in pieces} <= ids
    assert all(r.n == r["last"] + 1 for r in pieces)
    assert out.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
