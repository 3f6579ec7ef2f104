"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and one rest. How many pieces
there are of each length is all that decides a packing, so the driver plans with at most
as many counts as a sequence has tokens, whatever the corpus:

1. Large lengths are sorted and cut into groups of equal cardinality; each piece counts
   as long as the longest of its group. That leaves few sizes.
2. For these, linear programming finds how often to use which combination of sizes,
   adding combinations as long as one helps.
3. Actual pieces take the places of the rounded ones, which frees some room.
4. What is left over and the small pieces go, longest first, where they fit best.

The plan says for runs of pieces of one length where they go; each piece finds its place
by its number among those of its length.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.numbering import number_in_group
from telemetry_lake.sources.tables import TableFolder

SEQUENCE_TOKENS = 1024
END_ID = 2
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
         T.StructField("ids_crc32", T.LongType())]


@functools.lru_cache(maxsize=2)
def _encoding(folder: str):
    """The byte-level tokenizer of byte_bpe_50k.json from the same vocabulary as ranks,
    which gives the same ids many times faster."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


@functools.lru_cache(maxsize=2)
def _slow_encoding(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Token ids of a text without the end. The fast encoder gives up on very long runs of white
    space; such texts take the slow one."""
    try:
        return _encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_slow_encoding(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(text: Column, tokenizer_dir: str, keep_ids: bool = False, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Array of a document's pieces: number, start (tokens before it), length, checksum of
    the ids as little-endian 32-bit numbers and, if asked for, the ids. Null counts as an
    empty text, whose only token is the end."""
    fields = PIECE + ([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else [])

    @F.arrow_udf(T.ArrayType(T.StructType(fields)))
    def pieces(texts: pa.Array) -> pa.Array:
        columns, ends = [[] for _ in fields], [0]
        for text in texts.to_pylist():
            ids = np.append(token_ids(text or "", tokenizer_dir), END_ID).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                for column, value in zip(columns, (i, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(np.int32))):
                    column.append(value)
            ends.append(ends[-1] + len(cuts) - 1)
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        parts = [pa.array(c, k) for c, k in zip(columns, kinds)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, [f.name for f in fields]))

    return pieces(text)


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (a column each) and how often to use them so that the demand
    is met with the fewest sequences, fractions allowed: linear programming that adds the
    combination of the highest value at the current prices until none is worth over 1."""
    m = len(sizes)
    used = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(used)
    source = np.arange(capacity + 1)[:, None] - sizes
    for step in range(50 * m):
        price = inverse.sum(0)
        value, chosen = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):  # one more piece each time
            offer = np.where(source >= 0, value[source] + price, -1.0)
            best = offer.argmax(1)
            better = offer[np.arange(capacity + 1), best] > value + 1e-12
            chosen.append(np.where(better, best, -1))
            value = np.where(better, offer[np.arange(capacity + 1), best], value)
        if value[capacity] <= 1 + 1e-6:
            break
        column, left = np.zeros(m), capacity
        for best in reversed(chosen):
            if best[left] >= 0:
                column[best[left]] += 1
                left -= sizes[best[left]]
        direction, amount = inverse @ column, inverse @ demand
        ratio = np.where(direction > 1e-9, np.maximum(amount, 0) / np.maximum(direction, 1e-9), np.inf)
        out = int(ratio.argmin())
        used[:, out] = column
        inverse[out] /= direction[out]
        others = np.arange(m) != out
        inverse[others] -= direction[others, None] * inverse[out]
        if step % 100 == 99:
            inverse = np.linalg.inv(used)
    return used.astype(int), np.maximum(inverse @ demand, 0)


class _Plan:
    """Sequences as classes of equal room: consecutive numbers, and how much room each has."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.entries = capacity, 0, []
        self.open: list[tuple[int, int, int]] = []  # room, first sequence, how many
        self.rank: dict[int, int] = {}

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, count: int, first: int, room: int) -> None:
        """One piece into each of `count` sequences from `first`."""
        rank = self.rank.get(length, 0)
        self.entries.append((length, rank, count, first, self.capacity - room))
        self.rank[length] = rank + count

    def best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self.open, (length, -1, -1))
            if at == len(self.open):
                many = -(-count // (self.capacity // length))
                insort(self.open, (self.capacity, self.new(many), many))
                continue
            room, first, many = self.open.pop(at)
            take = min(count, many)
            self.put(length, take, first, room)
            for left, start, n in ((room - length, first, take), (room, first + take, many - take)):
                if left and n:
                    insort(self.open, (left, start, n))
            count -= take


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = 256,
                 small: int = 450) -> pd.DataFrame:
    """Where pieces of each length go: `count` pieces of `length` from number `rank` on go
    to consecutive sequences from `sequence` on, `offset` tokens from their start."""
    plan = _Plan(capacity)
    left = dict(counts)
    large = np.array(sorted((n for n in counts if small < n), reverse=True), int)
    if len(large):
        # Groups of equal cardinality, from the longest piece on; a length is in one group.
        number = np.array([counts[n] for n in large])
        group = (np.cumsum(number) - number) * groups // number.sum() if len(large) > groups else np.arange(len(large))
        group = np.unique(group, return_inverse=True)[1]
        sizes, demand = np.maximum.reduceat(large, np.unique(group, return_index=True)[1]), np.bincount(group, number)
        members = [[int(n) for n in large[group == g]] for g in range(len(sizes))]
        used, times = best_configurations(sizes, demand, capacity)
        for column, many in zip(used.T, np.floor(times + 1e-6).astype(int)):
            rounded = [g for g in np.flatnonzero(column) for _ in range(column[g])]
            many = min([many, *(sum(left[n] for n in members[g]) // column[g] for g in set(rounded))])
            if many:
                _substitute(plan, rounded, members, left, plan.new(many), many)
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return pd.DataFrame(plan.entries, columns=["length", "rank", "count", "sequence", "offset"])


def _substitute(plan: _Plan, rounded: list[int], members: list[list[int]], left: dict[int, int], first: int, many: int) -> None:
    """Fill `many` sequences of one configuration with actual pieces of the groups."""
    runs = [(first, many, plan.capacity)]
    for g in rounded:
        after = []
        for start, n, room in runs:
            while n:
                length = next(x for x in members[g] if left[x])
                take = min(n, left[length])
                plan.put(length, take, start, room)
                left[length] -= take
                after.append((start, take, room - length))
                start, n = start + take, n - take
        runs = after
    for start, n, room in runs:
        if room:
            insort(plan.open, (room, start, n))


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.
    `order` names columns that tell the rows apart; equal rows take either place."""
    pieces = pieces.checkpoint()
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity).sort_values(["length", "rank"])
    span = 1 << 44
    starts = plan["length"].to_numpy(np.int64) * span + plan["rank"].to_numpy(np.int64)
    sequence, offset = plan["sequence"].to_numpy(np.int64), plan["offset"].to_numpy(np.int64)
    place_type = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(place_type)
    def place(number: pa.Array) -> pa.Array:
        n = number.to_numpy(zero_copy_only=False).astype(np.int64)
        entry = np.searchsorted(starts, n, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[entry] + n - starts[entry]), pa.array(offset[entry])],
                                          ["sequence_id", "offset"])

    numbered = number_in_group(pieces, "length", order, "_rank")
    return (numbered.withColumn("_place", place(F.col("length") * span + F.col("_rank")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_place", "_rank"))


def pack_documents(documents: DataFrame, tokenizer_dir: str, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their places. With ids kept, the tokens
    of a sequence are those of its pieces by offset."""
    pieces = documents.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_dir, keep_ids)).alias("p"))
    return pack_pieces(pieces.select("doc_id", "p.*"), ["doc_id", "piece", "ids_crc32"])


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset. The tokenizer folder defaults to TOKENIZER_DIR."""
    return pack_documents(TableFolder(spark, tables_dir).read("documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
