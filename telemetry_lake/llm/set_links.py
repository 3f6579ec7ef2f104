"""Links between documents whose shingle sets are alike, found among groups of candidates.

Candidates come from outside, as groups of documents that may be alike. Here they are held
against each other without writing out the pairs of a group:

* **Stars first.** Each document is compared with the smallest id that it meets, which links
  most groups whole, in no more comparisons than there are documents.
* **Bitmaps.** A bit tells whether an odd number of shingles fall on it, so each bit that
  differs stands for a shingle that only one set has. That bounds the overlap of two sets from
  above. Where documents of a group are still in different components, each is first linked
  with the nearest one of its block, which joins most of a large group with few pairs. What is
  apart even then is held against each other by the bitmaps, block by block.
* **Exact sets.** Only pairs within the bound are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.components import connected_components
from telemetry_lake.llm.shingles import mix, shingle_sets
from telemetry_lake.llm.storage import remove_tables, tables_so_far, written
from telemetry_lake.llm.utf8 import BLOCK_BYTES, blocks, flat_bytes

BITMAP_BITS = 1024
BLOCK = 1024


def set_sums(values: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, seed), dtype=np.uint64)])
    end = np.cumsum(sizes)
    return (sums[end] - sums[end - sizes]).view(np.int64)


def set_bitmaps(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parity bitmap of each set."""
    cell = np.repeat(np.arange(len(sizes)), sizes) * BITMAP_BITS + (values % np.uint64(BITMAP_BITS)).astype(np.int64)
    bits = np.bincount(cell, minlength=len(sizes) * BITMAP_BITS) % 2 == 1
    return pa.array([x.tobytes() for x in np.packbits(bits.reshape(-1, BITMAP_BITS), axis=1)], pa.binary())


def text_blocks(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """First column, shingles and set sizes of (id, text) batches, some texts at a time."""
    for batch in batches:
        flat, offsets = flat_bytes(batch.column(1))
        for a, b in blocks(offsets, BLOCK_BYTES, 2048):
            yield batch.column(0)[a:b], *shingle_sets(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)


def _within(one: np.ndarray, other: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be alike when so many bits of their bitmaps differ."""
    both = (one + other - differ) // 2
    return 100 * both >= percent * (one + other - both)


def _as_bits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITMAP_BITS // 64)


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow them to be alike."""
    @F.arrow_udf(T.BooleanType())
    def possible(one: pa.Array, x: pa.Array, other: pa.Array, y: pa.Array) -> pa.Array:
        differ = np.bitwise_count(_as_bits(x) ^ _as_bits(y)).sum(1, dtype=np.int64)
        return pa.array(_within(one.to_numpy(), other.to_numpy(), differ, percent))

    left = sketches.select(F.col("node").alias("a"), F.col("size").alias("_m"), F.col("bitmap").alias("_x"))
    right = sketches.select(F.col("node").alias("b"), F.col("size").alias("_n"), F.col("bitmap").alias("_y"))
    return pairs.join(left, "a").join(right, "b").where(possible("_m", "_x", "_n", "_y")).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike by their exact intersection. Only the texts of
    `texts` (node, text) that stand in a pair are cut into shingles."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, values, sizes in text_blocks(batches, words):
            parts = pa.array([x.tobytes() for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([node, parts], ["node", "shingles"])

    @F.arrow_udf(T.BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            x, y = (x, y) if len(x) <= len(y) else (y, x)
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) else 0
            out.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    pairs = written(pairs.distinct())
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    shingles = written(texts.join(nodes, "node").mapInArrow(sets, "node long, shingles binary"))
    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("_x"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("_y"))
    return pairs.join(left, "a").join(right, "b").where(similar("_x", "_y")).select("a", "b")


def _nearest(pairs: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Of the pairs those that are the nearest for one of their ends."""
    ends, at = pairs.T.ravel(), np.tile(np.arange(len(pairs)), 2)
    order = np.lexsort((differ[at], ends))
    return pairs[np.unique(at[order[np.unique(ends[order], return_index=True)[1]]])]


def _bounded_pairs(groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of different components in a block of a group whose bitmaps allow them to
    be alike, or only the `nearest` ones. `groups`: group, one, two (block numbers), node,
    component, size, bitmap; a block pair holds two blocks at most and is compared as a whole."""
    def compare(part: dict[str, np.ndarray]) -> np.ndarray:
        order = np.argsort(part["size"], kind="stable")
        node, component, size, bits = (part[k][order] for k in ("node", "component", "size", "bitmap"))
        # A set can only be like another one of at most so many shingles.
        ends = np.searchsorted(size, size * 100 // percent, "right")
        found, distance = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        for i in range(len(node) - 1):
            j = i + 1 + np.flatnonzero(component[i + 1:ends[i]] != component[i])
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(1, dtype=np.int64)
            near = _within(size[i], size[j], differ, percent)
            found.append(np.stack([np.full(near.sum(), node[i]), node[j[near]]], 1))
            distance.append(differ[near])
        pairs = np.concatenate(found)
        return _nearest(pairs, np.concatenate(distance)) if nearest else pairs

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: dict[str, np.ndarray] | None = None
        names = ["group", "one", "two", "node", "component", "size"]
        for batch in (*batches, None):
            if batch is not None:
                new = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in names}
                new["bitmap"] = _as_bits(batch.column("bitmap"))
                carried = new if carried is None else {k: np.concatenate([carried[k], new[k]]) for k in new}
            if carried is None or not len(carried["group"]):
                continue
            change = np.any([carried[k][1:] != carried[k][:-1] for k in ("group", "one", "two")], axis=0)
            cuts = [0, *(np.flatnonzero(change) + 1), *([len(carried["group"])] if batch is None else [])]
            # A block pair at a time, as each can give many pairs.
            for a, b in zip(cuts, cuts[1:]):
                pairs = np.sort(compare({k: v[a:b] for k, v in carried.items()}), axis=1)
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            carried = {k: v[cuts[-1]:] for k, v in carried.items()}

    return (groups.repartition("group", "one", "two").sortWithinPartitions("group", "one", "two")
            .mapInArrow(work, "a long, b long").distinct())


def link_sets(signed: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `signed`.

    `signed` (a table): doc_id, n_shingles, set_a and set_b (hashes of the set), bitmap.
    `members` (a table): node, group, first (the smallest node of the group), members; in
    groups of several documents. `texts`: doc_id, text. Documents of equal sets are linked
    without any comparison; of those one may stand for all in the groups."""
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("b"), F.count("*").alias("_n")).where("_n > 1")
    copies = filled.select("set_a", "set_b", F.col("doc_id").alias("a")).join(copies, ["set_a", "set_b"]).select("a", "b")
    sketches = filled.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "bitmap")
    texts = texts.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("node"), "text")

    mark = tables_so_far()
    stars = members.groupBy(F.col("node").alias("a")).agg(F.min("first").alias("b")).where("a > b")
    found = connected_components(copies.unionByName(_similar(_possible(stars, sketches, percent), texts, words, percent))).checkpoint()
    remove_tables(signed.sparkSession, mark)

    block_count = F.ceil(F.col("members") / BLOCK).cast("int")
    for nearest in (True, False):
        placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = written(placed.select("group", "members", "node", "component"))
        apart = placed.groupBy("group").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
        # The nearest one is looked for in a document's own block only, which takes no more blocks than there are.
        own = F.pmod(F.xxhash64("node"), block_count).cast("int")
        blocked = (placed.join(apart.select("group"), "group").withColumn("_own", own)
                   .withColumn("_other", F.col("_own") if nearest else F.explode(F.sequence(F.lit(0), block_count - 1)))
                   .select("group", F.least("_own", "_other").alias("one"), F.greatest("_own", "_other").alias("two"), "node", "component"))
        more = _similar(_bounded_pairs(blocked.join(sketches, "node"), percent, nearest), texts, words, percent)
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)).checkpoint()
        remove_tables(signed.sparkSession, mark)
    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
