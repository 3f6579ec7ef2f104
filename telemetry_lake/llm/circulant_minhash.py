"""Near-duplicate documents by circulant MinHash.

All coordinates of a signature come from two permutations of the numbers below 2**32. The
first scatters the shingles over a ring; the second ranks the places of the ring. For
coordinate k the ranks are shifted by k places around the ring, and the coordinate is the
smallest rank that a shingle of the set falls on. Two sets share a coordinate about as often
as their Jaccard similarity says.

Coordinates are cut into bands. Documents that share a band become candidates, and candidates
link only when their exact sets are alike (see `set_links`). With 40 bands of 6 coordinates a
pair of similarity 0.85 meets in no band once in 10**8 times, a closer pair yet more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.set_links import link_sets, set_bitmaps, set_sums, text_blocks
from telemetry_lake.llm.shingles import mix
from telemetry_lake.llm.storage import written
from telemetry_lake.sources.tables import TableFolder

BANDS, ROWS = 40, 6
#: Odd factors: multiplying by them permutes the 32-bit numbers.
FACTORS = [np.uint32(x) for x in (0x7FEB352D, 0x846CA68B, 0x9E3779B1)]


def signatures(values: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures (one row for each non-empty set) of sets of shingle hashes."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.empty((len(starts), coordinates), np.uint32)
    if not len(starts):
        return out
    # First permutation. Its product with the first factor of the second one is taken once: a
    # step along the ring then adds that factor.
    ring = (mix(values, 31) >> np.uint64(32)).astype(np.uint32) * FACTORS[0]
    rank, high = np.empty_like(ring), np.empty_like(ring)
    for k in range(coordinates):
        np.add(ring, np.uint32(k * int(FACTORS[0]) & 0xFFFFFFFF), out=rank)
        for factor in FACTORS[1:]:
            np.right_shift(rank, 16, out=high)
            np.bitwise_xor(rank, high, out=rank)
            np.multiply(rank, factor, out=rank)
        out[:, k] = np.minimum.reduceat(rank, starts)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, i], 41 + i)
    return key.view(np.int64)


def _signed(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, sizes in text_blocks(batches, words):
            keys = band_keys(signatures(values, sizes, bands * rows), bands)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(set_sums(values, sizes, 21)), pa.array(set_sums(values, sizes, 22)),
                 set_bitmaps(values, sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bitmap", "bands"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_a long, set_b long, bitmap binary, bands array<long>")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents that links of `percent` or more Jaccard similarity on shingles of
    so many words join: doc_id, n_shingles, component_id (the smallest id of the group) and
    kept (true for that one).

    Null and empty texts have no shingles and link with nothing; a text of fewer words is one
    shingle. Rows that repeat an id share its component. A null id stays without a component
    and is kept. Other columns than doc_id and text are not read."""
    signed = written(_signed(documents, words, bands, rows))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Of equal sets the one with the smallest id stands for all.
    leaders = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"))
    banded = leaders.select(F.col("doc_id").alias("node"), F.explode("bands").alias("group"))
    # Counts combine before they are shuffled, and only bands that several documents share go on.
    shared = banded.groupBy("group").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = written(banded.join(shared, "group"))
    groups = link_sets(signed, members, documents, words, percent)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def documents_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents: similarity of 0.85 or more on five-word shingles."""
    return near_duplicates(TableFolder(spark, tables_dir).read("documents"), words=5, percent=85)
