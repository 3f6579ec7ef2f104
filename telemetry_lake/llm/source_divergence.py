"""How far the word use of each source departs from the other sources of its language.

Within a language, p(term) is a source's smoothed share of a term in parts of a milliard, q
that of another source (or of the language), and the term's divergence is
floor((p - q)**2 / q). All arithmetic is exact.

Comparing all sources of a language over all its terms is cut into a cube. A cell is one
block of sources, another block of sources and one block of terms; it gets copies of the two
slices of counts that it needs and sums the divergences of its source pairs over its terms.
The sums are then added along the term axis. A cell's size does not depend on the corpus:
counts are summed before they are dealt out, so a source with a third of all documents has
one row a term like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_lake.llm.storage import written
from telemetry_lake.sources.tables import TableFolder

UNIT = 1_000_000_000
SOURCE_BLOCK = 64
TERM_BLOCK = 8192
#: Bytes of a text that are split at once, and terms that a task holds before it hands them on.
PIECE, HELD = 1 << 20, 1 << 18

#: Each byte as a term keeps it: capitals A-Z become small, letters a-z and all bytes of other
#: than ASCII characters stay, everything else parts terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded length."""
    at = 0
    while at < len(text):
        piece = text[at:at + PIECE].translate(TERM_BYTES)
        end = len(piece) if at + PIECE >= len(text) else piece.rfind(b" ") + 1
        if not end:  # one term of more than a piece
            end = next((i for i in range(at + PIECE, len(text)) if TERM_BYTES[text[i]] == 32), len(text)) - at
            piece = text[at:at + end].translate(TERM_BYTES)
        yield piece[:end].split()
        at += end


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, count, documents: how often a term occurs in a source and in how
    many of its documents. A source has one more row, with a null term, even without any."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def rows() -> pa.RecordBatch:
            found = [(*group, term, n, inside[term]) for group, (total, inside) in counts.items() for term, n in total.items()]
            found += [(*group, None, 0, 0) for group in counts]
            lang, source, term, count, docs = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()), pa.array(count, pa.int64()),
                 pa.array(docs, pa.int64())], ["lang", "source", "term", "count", "documents"])

        for batch in batches:
            lang, source = (batch.column(k).to_pylist() for k in ("lang", "source"))
            for group, text in zip(zip(lang, source), batch.column("text")):
                total, inside = counts.setdefault(group, (Counter(), Counter()))
                own: set[bytes] = set()
                for terms in _terms(text.as_py()):
                    total.update(terms)
                    own.update(terms)
                held -= len(inside)
                inside.update(own)
                held += len(inside)
                if held > HELD:
                    yield rows()
                    counts.clear()
                    held = 0
        if counts:
            yield rows()

    named = [F.coalesce(F.col(k), F.lit("")).alias(k) for k in ("lang", "source")]
    texts = documents.select(*named, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(work, "lang string, source string, term string, count long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * counts / total) without leaving 64 bits, for 0 < counts <= total < 2**53."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def _cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Divergences of the source pairs of one cell, both ways, summed over its terms. Rows
    without a source name the terms of the block, rows without a term the sources."""
    one, two = key[2].as_py(), key[3].as_py()
    terms = rows.column("term").combine_chunks().dictionary_encode()
    named = rows.column("source").combine_chunks().dictionary_encode()
    term, source = (x.indices.fill_null(-1).to_numpy() for x in (terms, named))
    count, smooth, block = (rows.column(k).to_numpy() for k in ("count", "smooth", "block"))
    table = np.zeros((len(named.dictionary), len(terms.dictionary)), np.int64)
    total, place = np.ones(len(table), np.int64), np.zeros(len(table), np.int64)
    counted, listed = (source >= 0) & (term >= 0), (source >= 0) & (term < 0)
    table[source[counted], term[counted]] = count[counted]
    total[source[listed]], place[source[listed]] = smooth[listed], block[listed]
    p = shares(table + 1, total[:, None])
    first, second, value = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in np.flatnonzero(place == one):
        others = np.flatnonzero(place == two)
        others = others[others > a] if one == two else others
        apart = (p[a] - p[others]) ** 2
        first += [np.full(len(others), a), others]
        second += [others, np.full(len(others), a)]
        value += [(apart // p[others]).sum(axis=1), (apart // p[a]).sum(axis=1)]
    names = named.dictionary
    return pa.table({"lang": pa.array([key[0].as_py()] * sum(map(len, value)), pa.string()), "source": names.take(np.concatenate(first)),
                     "item": names.take(np.concatenate(second)), "value": np.concatenate(value)})


def _pairs(used: DataFrame, kept: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item, value: the divergence of every source from every other one."""
    langs = sources.groupBy("lang").agg((F.max("block") + 1).alias("blocks"), (F.floor(F.max("terms") / TERM_BLOCK) + 1).cast("int").alias("slabs"))
    slab = F.pmod(F.xxhash64("term"), F.col("slabs")).cast("int").alias("slab")
    counted = (used.join(sources.select("lang", "source", "block"), ["lang", "source"]).join(langs, "lang")
               .select("lang", "blocks", slab, "block", "source", "term", "count", F.lit(0).alias("smooth")))
    listed = (sources.join(langs, "lang").withColumn("slab", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)))
              .select("lang", "blocks", "slab", "block", "source", F.lit(None).cast("string").alias("term"), F.lit(0).alias("count"), "smooth"))
    # A slice goes to all cells of its block; the cell of blocks 2 and 5 serves 5 and 2 as well.
    slices = (counted.unionByName(listed).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"one": F.least("block", "_other"), "two": F.greatest("block", "_other")}))
    names = (kept.join(langs, "lang").withColumn("one", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("two", F.explode(F.sequence(F.col("one"), F.col("blocks") - 1)))
             .select("lang", slab, "one", "two", F.lit(-1).alias("block"), F.lit(None).cast("string").alias("source"), "term",
                     F.lit(0).alias("count"), F.lit(0).alias("smooth")))
    columns = ["lang", "slab", "one", "two", "block", "source", "term", "count", "smooth"]
    cells = slices.select(columns).unionByName(names.select(columns)).groupBy("lang", "slab", "one", "two")
    return (cells.applyInArrow(_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(documents: DataFrame, least: int = 3, ranks: int = 200) -> DataFrame:
    """Audit `documents` (text, lang, source; nulls count as empty texts).

    A term is a run of letters a-z and of characters beyond ASCII, with capitals A-Z made
    small. Each language keeps the terms of `least` or more of its documents. Returns lang,
    source, part, item, value, rank:

    * part `pair`: another source of the language and the divergence from it over all terms;
    * part `term`: a term that the source uses more than its language does and its share of
      the divergence from the language, for the first `ranks` terms.

    Ranks go by value, then by item. Sources without terms take part with counts of 0;
    repeated rows count as often as they stand there; other columns are not read."""
    counts = written(term_counts(documents))
    kept = written(counts.where("term is not null").groupBy("lang", "term")
                   .agg(F.sum("count").alias("everywhere"), F.sum("documents").alias("_in")).where(F.col("_in") >= least).drop("_in"))
    used = written(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "everywhere"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("everywhere"))
    own = used.groupBy("lang", "source").agg(F.sum("count").alias("own"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = written(counts.where("term is null").select("lang", "source").join(own, ["lang", "source"], "left").join(langs, "lang", "left")
                      .fillna(0, ["own", "terms", "everywhere"])
                      .select("lang", "source", "terms", (F.col("own") + F.col("terms")).alias("smooth"),
                              (F.col("everywhere") + F.col("terms")).alias("smooth_everywhere"),
                              F.floor(number / SOURCE_BLOCK).cast("int").alias("block")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (_pairs(used, kept, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(order)))
    # Counts times the unit may leave 64 bits, so these shares are divided as decimals.
    terms = (used.join(sources, ["lang", "source"])
             .withColumns({"p": F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * (count + 1)) div smooth"),
                           "q": F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * (everywhere + 1)) div smooth_everywhere")})
             .where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks))
    return pairs.unionByName(terms)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of every source of the documents from the others of its language."""
    return divergence(TableFolder(spark, tables_dir).read("documents"))
