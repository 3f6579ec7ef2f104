"""From raw documents to packed training sequences.

`STAGES` names the steps in order. Each takes (spark, documents, tables_dir) and returns a
DataFrame; `run` writes each result as Parquet and hands the written table to the next one:

1. language: documents whose language can't be told go;
2. near_duplicates: of each group of similar documents the one with the smallest id stays;
3. repeated_passages: passages of over 50 words that stand elsewhere too are cut from the texts;
4. benchmark: documents that hold a benchmark item go;
5. packing: what is left is tokenised and packed into sequences of 1024 tokens.

All but the last return the columns of `documents`. Ids may be missing or repeat: stages that
drop documents go by the row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.decontamination import benchmark_matches
from telemetry_lake.llm.jaccard import link_similar
from telemetry_lake.llm.language import fit_language_model, identify_language
from telemetry_lake.llm.packing import pack_documents
from telemetry_lake.llm.repeats import cut_repeats
from telemetry_lake.llm.storage import remove_tables, tables_so_far, written
from telemetry_lake.sources.tables import TableFolder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the language model rejects (no letter, or like no language)."""
    model = fit_language_model(docs)
    return docs.where(~identify_language(F.col("text"), model)["rejected"])


def numbered(docs: DataFrame) -> DataFrame:
    """A table with each row as `row` and a number of its own. Within `row`, columns may have any
    name."""
    return written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of a similarity of 0.8 or more on five-word shingles."""
    rows = numbered(docs)
    groups = written(link_similar(rows.select(F.col("number").alias("doc_id"), "row.text"), words=5, percent=80)
                     .select(F.col("doc_id").alias("number"), "component_id"))
    place = F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("id"), "number")
    # Most documents are alone in their group and stay.
    several = groups.where("number <> component_id").select("component_id").distinct()
    members = written(groups.join(several, "component_id"))
    first = members.join(rows.select("number", place.alias("place")), "number").groupBy("component_id").agg(F.min("place")["number"].alias("number"))
    others = members.select("number").join(first, "number", "left_anti")
    return rows.join(written(others), "number", "left_anti").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of over 50 words that also stand elsewhere. A document of which
    nothing is left goes; `n_chars` follows the text."""
    cut = cut_repeats(docs.select(F.struct("*").alias("row"), "doc_id", "text"), length=51, as_text=True, words=True)
    text = F.when(F.col("cut.n_removed") == 0, F.col("text")).otherwise(F.col("cut.kept"))
    kept = cut.where("cut.n_removed = 0 or cut.n_removed < cut.n_bytes").select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark item, also with other values in it."""
    rows = numbered(docs)
    found = benchmark_matches(rows.select(F.col("number").alias("doc_id"), "row.text"), TableFolder(spark, sf_dir).read("benchmark"))
    return rows.join(written(found.select(F.col("doc_id").alias("number")).distinct()), "number", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("language", known_language), ("near_duplicates", one_of_similar), ("repeated_passages", without_repeats),
          ("benchmark", without_benchmark), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = TableFolder(spark, sf_dir).read("documents")
    mark = tables_so_far()
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
        remove_tables(spark, mark, keep=1)
    return docs
