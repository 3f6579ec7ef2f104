"""Exact Jaccard join of documents on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of `percent` or
more. No similar pair is missed and no pair is taken on an estimate:

* **Size-banded tiles.** Sets of one size band are cut into parts by a hash of the
  shingles. Similar sets differ in at most D shingles, so with more than D parts some part
  is equal in both; documents meet in a tile when they share such a part. A document joins
  the tiles of its heaviest parts only, one more than similar sets can differ in: the heaviest
  shared part is always among them. So a common line or passage makes no tile.
* **Hashed bitmaps** bound the overlap of two documents of a tile from above.
* **Exact sets** decide about the pairs within the bound (see `set_links`).

Shingles are 52-bit hashes. Documents with equal sets link without any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_lake.llm.set_links import link_sets, set_bitmaps, set_sums, text_blocks
from telemetry_lake.llm.shingles import mix
from telemetry_lake.llm.storage import written
from telemetry_lake.sources.tables import TableFolder

#: Distinct sets that a task remembers, to give tile keys to one of equal sets only.
REMEMBERED = 1 << 20


def size_bands(percent: int) -> np.ndarray:
    """Smallest set size of each band. Similar sets are in one band or in adjacent ones."""
    edges, ratio = [1], max(3, 100 / percent)
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * ratio))))
    return np.array(edges)


def tile_keys(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tiles that each set is in, and the number of each key's set."""
    edges, keys, owners = size_bands(percent), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    band = np.searchsorted(edges, sizes, "right") - 1
    first = np.cumsum(sizes) - sizes
    largest = sizes * 100 // percent  # size of the largest similar set
    # A set that may resemble larger ones of the next band is in tiles of that band too.
    for shift in (0, 1):
        member = (sizes > 0) & ((shift == 0) | (largest >= edges[band + shift]))
        for b in np.unique(band[member]):
            rows, end = np.flatnonzero(member & (band == b)), edges[b + shift + 1] - 1
            parts = int((100 - percent) * 2 * end // (100 + percent)) * 7 // 5 + 1
            differ = (100 - percent) * (sizes[rows] + np.minimum(largest[rows], end)) // (100 + percent)
            own = np.repeat(np.arange(len(rows)), sizes[rows])
            at = np.arange(len(own)) + np.repeat(first[rows] - (np.cumsum(sizes[rows]) - sizes[rows]), sizes[rows])
            cell = own * parts + (mix(values[at], 11) % np.uint64(parts)).astype(np.int64)
            weight = np.bincount(cell, minlength=len(rows) * parts).reshape(-1, parts)
            total = np.zeros(len(rows) * parts, np.uint64)
            np.add.at(total, cell, mix(values[at], 12))
            heaviest = np.argsort(-(weight * parts + np.arange(parts)), axis=1)[:, :differ.max() + 1]
            key = mix(np.take_along_axis(total.reshape(-1, parts), heaviest, 1)
                      + mix(heaviest.astype(np.uint64), 100 + int(b) + shift), 13).view(np.int64)
            row, rank = np.nonzero(np.arange(heaviest.shape[1]) <= differ[:, None])
            keys.append(key[row, rank])
            owners.append(rows[row])
    return np.concatenate(keys), np.concatenate(owners)


def _signed(texts: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the set and its bitmap."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, sizes in text_blocks(batches, words):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(set_sums(values, sizes, 21)), pa.array(set_sums(values, sizes, 22)),
                 set_bitmaps(values, sizes)], ["doc_id", "n_shingles", "set_a", "set_b", "bitmap"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_a long, set_b long, bitmap binary")


def _tiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """node and group: the tiles of each document. Of equal sets in one task mostly only the
    first has any."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for ids, values, sizes in text_blocks(batches, words):
            fresh = np.zeros(len(sizes), bool)
            for i, key in enumerate(zip(set_sums(values, sizes, 21).tolist(), set_sums(values, sizes, 22).tolist())):
                if sizes[i] and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            if len(seen) > REMEMBERED:
                seen.clear()
            keys, owner = tile_keys(values[np.repeat(fresh, sizes)], np.where(fresh, sizes, 0), percent)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(keys)], ["node", "group"])

    # Rows without an id go first: one of them could be the only one of its set that gets keys.
    return (texts.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("node"), "text")
            .mapInArrow(work, "node long, group long"))


def link_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links lead to, its own
    without any) for every row of `documents` (doc_id, text).

    Null and empty texts have no shingles and link with nothing. Rows that repeat an id
    share its component. A null id stays without a component."""
    signed = written(_signed(documents, words))
    # Tile keys take more room than the time to compute them is worth, so they are not stored.
    tile, member = Window.partitionBy("group"), F.xxhash64("node")
    shared = (_tiles(documents, words, percent)
              .withColumns({"first": F.min("node").over(tile), "members": F.count("*").over(tile),
                            "_low": F.sum(member.bitwiseAND(0xFFFFFFFF)).over(tile), "_high": F.sum(F.shiftright(member, 32)).over(tile)})
              .where("members > 1"))
    # Similar documents share many tiles; of tiles with the same members one is enough.
    members = written(shared.select("node", F.xxhash64("first", "members", "_low", "_high").alias("group"), "first", "members").distinct())
    return link_sets(signed, members, documents, words, percent)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of a similarity of 0.9 on three-word shingles join:
    doc_id, n_shingles, component_id."""
    return link_similar(TableFolder(spark, tables_dir).read("documents"), words=3, percent=90)
