"""Removal of long byte strings that stand in more than one place.

Every byte covered by a string of `length` bytes that also starts anywhere else is cut.
Whole texts are covered, and strings are judged on the input. Three steps narrow the text
down without losing a repeat, and a merged Burrows-Wheeler transform decides the rest:

1. **Runs.** Each string of `length` bytes has an anchor, its 64-byte substring of the
   least hash. Strings next to each other mostly share it, so a text is a chain of runs,
   and equal strings lie at the same distance from equal anchors. Runs whose anchor
   stands nowhere else hold no repeat; runs that are equal as a whole are all repeats.
2. **Blocks.** The remaining runs are cut into blocks of 16 starts at fixed distances from
   the anchor. All strings of a block share a core; a core that stands nowhere else ends
   the search, and equal blocks are repeats.
3. **Merged transforms.** What is left are blocks with a common core and different edges,
   where a shared passage begins or ends. Each of their strings is read as three symbols:
   the bytes at either end, which may lie outside the core, and those between. Strings are
   dealt out and sorted by their symbols, so equal ones follow each other however many
   blocks share a core, and a task holds a bounded number at a time. Each shard of strings
   has its own Burrows-Wheeler transform. The transforms are merged by refining their
   interleave: a stable pass over the merged symbols orders all suffixes by one symbol
   more, and marks where common prefixes end. After three passes the suffixes between two
   marks share a whole string: a repeated interval.

Hashes of ranges have 64 bits, and those that decide have 128.

Passages can be measured in words instead. A text is then searched as a string of codes of
one width, one for each word, so that so many words are a string of one length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.shingles import IS_SPACE, range_hashes
from telemetry_lake.llm.storage import written
from telemetry_lake.llm.utf8 import BLOCK_BYTES, blocks, flat_bytes
from telemetry_lake.sources.tables import TableFolder

# Long enough that common phrases alone make no anchor stand twice.
ANCHOR_BYTES = 64
STARTS = 16
SYMBOLS = ["head", "middle", "tail"]
# Bytes worked on at a time, so that the arrays stay in the cache.
SEGMENT = 1 << 16
SHARD_STRINGS = 4096
# Of 6 bits each.
CODE_BYTES = 6


def word_spans(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts that lie one after the other. White space parts
    words; a character of a script written without it (Chinese, Japanese, Thai, Lao) is a
    word of its own."""
    at = np.flatnonzero(flat & 0xC0 != 0x80)
    lead, second = flat[at], flat[np.minimum(at + 1, len(flat) - 1)]
    space, alone = IS_SPACE[lead], (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8)
    new = np.isin(at, offsets)
    start = ~space & (new | alone | np.concatenate([[True], space[:-1] | alone[:-1]])[:len(at)])
    end = ~space & np.append((start | space | new)[1:], True)[:len(at)]
    return at[start], np.append(at[1:], len(flat))[:len(at)][end]


def word_codes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a code of 6 bytes for each word and nothing between, and their offsets."""
    first, end = word_spans(flat, offsets)
    shifts = np.arange(CODE_BYTES, dtype=np.uint64) * np.uint64(6)
    codes = (range_hashes(flat, first, end)[:, None] >> shifts & np.uint64(63)) + np.uint64(48)
    return codes.astype(np.uint8).ravel(), np.searchsorted(first, offsets) * CODE_BYTES


@F.arrow_udf(T.BinaryType())
def coded(texts: pa.Array) -> pa.Array:
    """The word codes of each text."""
    flat, offsets = flat_bytes(texts)
    out = []
    for a, b in blocks(offsets, BLOCK_BYTES, 4096):
        codes, ends = word_codes(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        out += [codes[i:j].tobytes() for i, j in zip(ends, ends[1:])]
    return pa.array(out, pa.binary())


def sliding_argmin(x: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value of each window of `width` values, at most 2**20 in all.
    Values count by their upper 44 bits, and of equal ones the last counts, so equal
    windows agree."""
    low = np.uint64((1 << 20) - 1)
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x & ~low | low - np.arange(len(x), dtype=np.uint64)
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return (low - (np.minimum(after[:n], before[width - 1:width - 1 + n]) & low)).astype(np.int64)


def text_runs(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of texts that lie one after the other: the text's number, first start, number
    of starts, the anchor's position (all in `flat`) and its hash. A text shorter than
    `length` has none."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    previous = -1
    for at in range(0, len(flat) - length + 1, SEGMENT):
        part = flat[at:at + SEGMENT + length - 1]
        grams = range_hashes(part, slice(0, len(part) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, len(part) + 1))
        anchor = sliding_argmin(grams, length - ANCHOR_BYTES + 1)
        first = np.flatnonzero(np.concatenate([[anchor[0] + at != previous], anchor[1:] != anchor[:-1]]))
        found.append((first + at, anchor[first] + at, grams[anchor[first]]))
        previous = anchor[-1] + at
    first, anchor, place = (np.concatenate(c) for c in zip(*found))
    # Strings that reach into the next text don't count.
    text = np.searchsorted(offsets, anchor, "right") - 1
    end = np.minimum(np.append(first[1:], len(flat) - length + 1)[:len(first)], offsets[text + 1] - length + 1)
    first = np.maximum(first, offsets[text])
    kept = end > first
    return text[kept], first[kept], (end - first)[kept], anchor[kept], place[kept].view(np.int64)


def _digest(data: memoryview) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _runs(documents: DataFrame, length: int, words: bool) -> DataFrame:
    """All runs: their text's keys, first start, number of starts, anchor, its hash as
    `place`, and a digest of their bytes as `content`."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_bytes(batch.column("text"))
            for a, b in blocks(offsets, BLOCK_BYTES, 4096):
                own, base = flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                own, base = word_codes(own, base) if words else (own, base)
                text, first, starts, anchor, place = text_runs(own, base, length)
                data, rows = memoryview(own), pa.array(text + a)
                contents = [_digest(data[i:j]) for i, j in zip(first.tolist(), (first + starts - 1 + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").take(rows), batch.column("_hash").take(rows), pa.array(first - base[text], pa.int32()),
                     pa.array(starts, pa.int32()), pa.array(anchor - base[text], pa.int32()), pa.array(place),
                     pa.array(contents, pa.binary())],
                    ["_id", "_hash", "first", "starts", "anchor", "place", "content"])

    return documents.select("_id", "_hash", "text").mapInArrow(
        work, "_id long, _hash long, first int, starts int, anchor int, place long, content binary")


def _judged(pieces: DataFrame) -> DataFrame:
    """Pieces whose `place` stands elsewhere too. `repeated`: the whole content does.
    `open`: others of the place differ, and this is the first of its content."""
    place, content = Window.partitionBy("place"), Window.partitionBy("place", "content")
    return (pieces.withColumns({"_copies": F.count("*").over(content),
                                "_n": F.row_number().over(content.orderBy("_id", "_hash", "first"))})
            .withColumn("_all", F.count("*").over(place)).where("_all > 1")
            .withColumns({"repeated": F.col("_copies") > 1, "open": (F.col("_copies") < F.col("_all")) & (F.col("_n") == 1)})
            .drop("_copies", "_n", "_all"))


def _with_bytes(runs: DataFrame, documents: DataFrame, length: int, words: bool) -> DataFrame:
    """Runs (_id, _hash, run: first start, starts, anchor) with their bytes."""
    spans = runs.groupBy("_id", "_hash").agg(F.collect_set(F.struct("first", "starts", "anchor")).alias("_runs"))
    data = coded("text") if words else F.encode(F.coalesce("text", F.lit("")), "utf-8")
    texts = documents.select("_id", "_hash", "text").join(spans, ["_id", "_hash"]).select("_id", "_hash", "_runs", data.alias("_bytes"))
    rows = texts.select("_id", "_hash", F.transform("_runs", lambda r: F.struct(
        r["first"].alias("run"), r["starts"].alias("starts"), r["anchor"].alias("anchor"),
        F.substring("_bytes", r["first"] + 1, r["starts"] - 1 + length).alias("bytes"))).alias("_runs"))
    return rows.select("_id", "_hash", F.inline("_runs"))


def _blocks(runs: DataFrame, length: int) -> DataFrame:
    """Blocks of runs with bytes: the run's keys, first start, number of starts, a digest
    of the core as `place` and one of the block as `content`."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, out = [], [[], [], [], []]
            spans = zip(*(batch.column(k).to_pylist() for k in ("run", "starts", "anchor", "bytes")))
            for i, (run, starts, anchor, data) in enumerate(spans):
                data, first, end = memoryview(data), run, run + starts
                while first < end:
                    # Starts at distances from 16 j to 16 j + 15 before the anchor are one block.
                    core = anchor - (anchor - first) // STARTS * STARTS
                    last = min(end, core + 1)
                    row.append(i)
                    out[0].append(first)
                    out[1].append(last - first)
                    out[2].append(_digest(data[core - run:core - run - STARTS + 1 + length]))
                    out[3].append(_digest(data[first - run:last - run - 1 + length]))
                    first = last
            row = pa.array(row, pa.int64())
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(row) for k in ("_id", "_hash", "run")),
                                              *(pa.array(c, k) for c, k in zip(out, kinds))],
                                             ["_id", "_hash", "run", "first", "starts", "place", "content"])

    return runs.mapInArrow(work, "_id long, _hash long, run int, first int, starts int, place binary, content binary")


def shard_transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of strings of symbols over 0, a row each: for all suffixes
    in order, the empty ones first, the symbol before them (0 at a start) and the number
    of the string that starts there (else -1)."""
    n, m = strings.shape
    padded = np.concatenate([strings, np.zeros((n, m), strings.dtype)], axis=1)
    suffixes = np.concatenate([padded[:, k:k + m] for k in range(m + 1)])
    before = np.concatenate([np.zeros(n, strings.dtype), *strings.T])
    order = np.lexsort(suffixes.T[::-1])
    return before[order], np.where(order < n, order, -1)


def merged_repeats(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each string of each shard whether an equal one stands in any shard.

    The interleave of the transforms starts as one transform after the other. A stable
    pass in the order of the symbols before the suffixes turns an order by h symbols into
    one by h + 1; suffixes stay in one interval as long as they agree so far."""
    transforms = [shard_transform(s) for s in shards]
    sizes = [len(t[0]) for t in transforms]
    source = np.repeat(np.arange(len(shards)), sizes)
    base = np.cumsum([0, *sizes[:-1]])
    symbols, owners = (np.concatenate([t[i] for t in transforms]) for i in (0, 1))
    interval = np.zeros(len(source), np.int64)
    for _ in range(shards[0].shape[1]):
        # The next suffix of a shard in the interleave is the next row of its transform.
        by_shard = np.argsort(source, kind="stable")
        row = np.empty(len(source), np.int64)
        row[by_shard] = np.arange(len(source))
        before = symbols[row]
        order = np.argsort(before, kind="stable")
        source, before, interval = source[order], before[order], interval[order]
        new = np.concatenate([[False], (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])])
        interval = np.cumsum(new)
    by_shard = np.argsort(source, kind="stable")
    shared = np.bincount(interval)[interval[by_shard]] > 1
    out = [np.zeros(len(s), bool) for s in shards]
    for found, start, size in zip(out, base, sizes):
        owner = owners[start:start + size]
        found[owner[owner >= 0]] = shared[start:start + size][owner >= 0]
    return out


def _edge_strings(pieces: DataFrame, length: int) -> DataFrame:
    """Each string of the blocks: its text's keys, start and symbols."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_bytes(batch.column("bytes").cast(pa.large_binary()))
            for a, b in blocks(offsets, BLOCK_BYTES, 4096):
                own, part = flat[offsets[a]:offsets[b]], batch.slice(a, b - a)
                starts = part.column("starts").to_numpy()
                row = np.repeat(np.arange(b - a), starts)
                shift = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
                cuts = (offsets[a + row] - offsets[a] + shift)[:, None] + np.array([0, STARTS - 1, length - STARTS + 1, length])
                symbols = range_hashes(own, cuts[:, :-1].ravel(), cuts[:, 1:].ravel()).reshape(-1, 3) | np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k).take(pa.array(row)) for k in ("_id", "_hash")),
                     pa.array(part.column("first").to_numpy()[row] + shift, pa.int32()),
                     *(pa.array(np.ascontiguousarray(x).view(np.int64)) for x in symbols.T)], ["_id", "_hash", "first", *SYMBOLS])

    return pieces.mapInArrow(work, "_id long, _hash long, first int, head long, middle long, tail long")


def repeats_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that stand more than once, from strings sorted by their symbols. One batch is
    merged at a time, with the last string of the one before it, which may go on."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        strings = np.stack([rows.column(k).to_numpy() for k in SYMBOLS], axis=1).view(np.uint64)
        shared = np.concatenate(merged_repeats(np.split(strings, range(SHARD_STRINGS, len(strings), SHARD_STRINGS))))
        # The last string may be found again with the next batch; twice cuts no more than once.
        found = rows.select(["_id", "_hash", "first"]).filter(pa.array(shared))
        yield from found.append_column("starts", pa.array(np.ones(len(found)), pa.int32())).to_batches()
        last = batch.slice(len(batch) - 1)


def _edge_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Single starts of blocks with a common core whose string stands in another one."""
    return (_edge_strings(pieces, length).repartition(*SYMBOLS).sortWithinPartitions(*SYMBOLS)
            .mapInArrow(repeats_in_order, "_id long, _hash long, first int, starts int"))


def _repeated_starts(keyed: DataFrame, length: int, words: bool) -> DataFrame:
    """Starts of repeated strings by text (_id, _hash): arrays of first starts and of how many
    follow each other. With `words`, strings are those of the word codes."""
    runs = written(_judged(_runs(keyed, length, words)))
    # Texts are joined once with the few runs that need a closer look; only digests of blocks move after that.
    opened = written(_with_bytes(runs.where("open"), keyed, length, words))
    judged = written(_judged(_blocks(opened, length)))
    edges = (judged.where("open").join(opened.select("_id", "_hash", "run", "bytes"), ["_id", "_hash", "run"])
             .withColumn("bytes", F.substring("bytes", F.col("first") - F.col("run") + 1, F.col("starts") - 1 + length)))
    return (runs.where("repeated").select("_id", "_hash", "first", "starts")
            .unionByName(judged.where("repeated").select("_id", "_hash", "first", "starts"))
            .unionByName(_edge_repeats(edges, length))
            .groupBy("_id", "_hash").agg(F.collect_list("first").alias("_first"), F.collect_list("starts").alias("_starts")))


def cut_repeats(documents: DataFrame, length: int = 400, as_text: bool = False, words: bool = False) -> DataFrame:
    """Add `cut` to `documents` (doc_id, text): a struct of the kept bytes, n_bytes,
    n_removed and n_spans, the number of maximal removed runs.

    Null texts count as empty and stay so, texts under `length` bytes can only stay whole.
    Of equal texts each is a repeat of the other, so both lose all that such strings cover.
    Cuts are made at bytes and may part a character; `as_text` gives a string without
    characters of which only a part is left. With `words`, `length` counts words, whatever
    white space is between them, and the white space after a word goes with it."""
    keyed = documents.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_hash": F.xxhash64("text")})
    spans = _repeated_starts(keyed, length * CODE_BYTES if words else length, words)

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, firsts: pa.Array, starts: pa.Array) -> pa.Array:
        flat, offsets = flat_bytes(texts)
        kept, removed, n_spans = [], [], []
        for i in range(len(texts)):
            text = flat[offsets[i]:offsets[i + 1]]
            if firsts[i].is_valid:
                begin = firsts[i].values.to_numpy()
                end, units = begin + starts[i].values.to_numpy(), len(text)
                if words:
                    # Only starts at a code count.
                    begin, end = -(-begin // CODE_BYTES), -(-end // CODE_BYTES)
                    begin, end = begin[begin < end], end[begin < end]
                    place = word_spans(text, np.array([0, len(text)]))[0]
                    units = len(place)
                edge = np.bincount(begin, minlength=units + 1) - np.bincount(end - 1 + length, minlength=units + 1)
                gone = np.cumsum(edge)[:-1] > 0
                if words:
                    gone = np.repeat(gone, np.diff(np.concatenate([[0], place[1:], [len(text)]])))
                n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                removed.append(int(gone.sum()))
                text = text[~gone]
            else:
                n_spans.append(0)
                removed.append(0)
            kept.append(text.tobytes().decode(errors="ignore") if as_text else text.tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                                           pa.array(n_spans, pa.int64())], ["kept", "n_bytes", "n_removed", "n_spans"])

    # Not deterministic by name only: it keeps the planner from running the function once for each use.
    return (keyed.join(spans, ["_id", "_hash"], "left")
            .withColumn("cut", cut.asNondeterministic()("text", "_first", "_starts"))
            .drop("_id", "_hash", "_first", "_starts"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated 400-byte strings leaves of every document: doc_id, n_bytes
    (before), n_removed, n_spans, kept_sha256 and the remaining text, in which a character
    that was cut in two is marked as unreadable."""
    found = cut_repeats(TableFolder(spark, tables_dir).read("documents").select("doc_id", "text"))
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("cut.kept").cast("string")).alias("text"))
