"""Language identification by the nearest centroid.

A text is the TF-IDF vector of its hashed byte trigrams, scaled to unit length. Each
language has several centroids (spherical k-means over a bounded sample of labelled
texts), so that one language may hold several kinds of text. A text gets the language of
the centroid with the largest cosine and is rejected where even that one is too far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.sampling import id_fold, sample_by_class
from telemetry_lake.llm.utf8 import blocks, flat_bytes, row_of_byte
from telemetry_lake.sources.tables import TableFolder

CELLS = 4096
GAP = 32
# Byte to byte: ASCII letters as small letters, bytes of other scripts as they are, the rest as a gap.
LETTERS = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c >= 128 else GAP for c in range(256)], np.uint8)
# A text of fewer trigrams can't come as close to a centroid; it is held to a lower similarity.
FULL_EVIDENCE = 200
UNDETERMINED = "und"
RESULT = T.StructType([T.StructField("language", T.StringType()), T.StructField("similarity", T.DoubleType()),
                       T.StructField("rejected", T.BooleanType())])


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as unit rows, the language of each, and the weight of each cell."""
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    min_similarity: float


def trigram_counts(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams of letters and single gaps, a row for each text.
    Capitals count as small letters, and any run of other characters as one gap.
    Trigrams do not reach from one text into the next."""
    n = len(offsets) - 1
    low = LETTERS[flat]
    low[1:] += ((flat[:-1] == 0xC3) & (flat[1:] >= 0x80) & (flat[1:] < 0x9F)) * np.uint8(32)  # capitals such as É
    row = row_of_byte(offsets)
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != GAP) | (low[:-1] != GAP) | (row[1:] != row[:-1])
    low, row = low[keep].astype(np.uint32), row[keep]
    if len(low) < 3:
        return np.zeros((n, CELLS), np.float32)
    cell = ((low[:-2] * 66049 + low[1:-1] * 257 + low[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    inside = row[:-2] == row[2:]
    return np.bincount((row[:-2] * CELLS + cell)[inside], minlength=n * CELLS).reshape(n, CELLS).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_language_model(texts: DataFrame, per_language: int = 1000, clusters: int = 3,
                       min_similarity: float = 0.1) -> LanguageModel:
    """Learn from `texts` (doc_id, text, lang), of which at most about `per_language`
    rows a language are used. Only logarithms of their counts reach the driver, in a fixed size each.
    Without any labelled row every text will be undetermined."""
    @F.arrow_udf(T.BinaryType())
    def counts(text: pa.Array) -> pa.Array:
        flat, offsets = flat_bytes(text)
        return pa.array([row.tobytes() for a, b in blocks(offsets, 4 << 20, 512)
                         for row in np.log1p(trigram_counts(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                         .astype(np.float16)], pa.binary())

    sample = sample_by_class(texts, "doc_id", "lang", per_language).select("doc_id", "lang", counts("text").alias("counts"))
    rows = sorted(sample.collect(), key=lambda r: (r.lang, r.doc_id))
    if not rows:
        return LanguageModel([], np.zeros((0, CELLS), np.float32), np.ones(CELLS, np.float32), min_similarity)
    tf = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]).astype(np.float32)
    idf = np.log((1 + len(tf)) / (1 + (tf > 0).sum(0))).astype(np.float32) + 0.1
    x, lang = unit_rows(tf * idf), np.array([r.lang for r in rows])
    languages, centroids = [], []
    for name in sorted(set(lang)):
        found = _spherical_means(x[lang == name], clusters)
        languages += [str(name)] * len(found)
        centroids.append(found)
    return LanguageModel(languages, np.concatenate(centroids), idf, min_similarity)


def _spherical_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of at most k groups; each start is the row furthest from the
    earlier ones, so that the result repeats."""
    starts = [int(np.argmax(x @ x.mean(0)))]
    while len(starts) < min(k, len(x)):
        starts.append(int(np.argmin((x @ x[starts].T).max(1))))
    centre = x[starts]
    for _ in range(rounds):
        own = np.argmax(x @ centre.T, axis=1)
        centre = unit_rows(np.stack([x[own == j].mean(0) if (own == j).any() else centre[j] for j in range(len(centre))]))
    return centre.astype(np.float32)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of language, similarity (cosine, 0 to 1) and rejected. A text that is null
    or has no letter is undetermined and rejected; any other one gets the nearest
    language, and is rejected if its similarity is under the model's least one (scaled
    down for short texts)."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.arrow_udf(RESULT)
    def nearest(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        flat, offsets = flat_bytes(texts)
        best, similarity, least = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts))
        if model.languages:
            for a, b in blocks(offsets, 4 << 20, 512):
                counts = trigram_counts(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                tf, least[a:b] = np.log1p(counts), np.sqrt(np.minimum(1, counts.sum(1) / FULL_EVIDENCE))
                cosine = unit_rows(tf * model.idf) @ model.centroids.T
                best[a:b], similarity[a:b] = cosine.argmax(1), np.clip(cosine.max(1), 0, 1)
        known = lettered.to_numpy(zero_copy_only=False).astype(bool)
        best, similarity = np.where(known, best, len(names) - 1), np.where(known, similarity, 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(similarity), pa.array((similarity < model.min_similarity * least) | ~known)],
            ["language", "similarity", "rejected"])

    return nearest(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds: doc_id,
    held_out, lang_pred, score (the cosine), rejected."""
    documents = TableFolder(spark, tables_dir).read("documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.similarity").alias("score"), "found.rejected")
