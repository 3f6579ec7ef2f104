"""Conversations as training text with a loss mask.

A turn becomes ``<s>[INST]role[/INST]text</s>``. Whoever writes such a control string in a
text gets it back unharmed: a backslash parts it, and backslashes are doubled. Only the
texts of the assistant are under the loss mask.

Turns are put together column by column: segment lengths and their running sums give the
place of every byte, and headers, roles and texts are copied into one preallocated buffer
that the resulting Arrow column uses as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from telemetry_lake.llm.utf8 import flat_bytes

OPEN, ROLE_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]"]
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)
TRAINED_ROLE = "assistant"


def escaped(column: pa.Array) -> pa.Array:
    """Texts without control strings; null becomes empty."""
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), "\\", "\\\\")
    for control in CONTROL:
        column = pc.replace_substring(column, control, control[0] + "\\" + control[1:])
    return column


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all formatted turns and the offset of each (one more for the end)."""
    parts = [np.frombuffer(OPEN.encode(), np.uint8), flat_bytes(roles), np.frombuffer(ROLE_END.encode(), np.uint8),
             flat_bytes(texts), np.frombuffer(CLOSE.encode(), np.uint8)]
    n = len(roles)
    lengths = np.stack([np.diff(p[1]) if isinstance(p, tuple) else np.full(n, len(p)) for p in parts], 1)
    ends = np.cumsum(lengths.ravel()).reshape(n, -1)
    starts = ends - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, tuple):
            data, offsets = part
            out[np.arange(len(data)) + np.repeat(starts[:, k] - offsets[:-1], lengths[:, k])] = data
        else:
            out[starts[:, k, None] + np.arange(len(part))] = part
    return out, np.concatenate([[0], ends[:, -1]]) if n else np.zeros(1, np.int64)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to conv_id, part, formatted, loss: spans of
    characters (start, length) in `formatted` that count for the loss.

    A conversation is one row (part 0). Only one that goes on beyond an Arrow batch has
    further parts, in order, so no conversation is too long for memory. Equal turn numbers
    are ordered by role and text; null roles and texts count as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            if not len(batch):
                continue
            conv = batch.column("conv_id").to_pylist()
            roles, texts = escaped(batch.column("role")), escaped(batch.column("text"))
            data, offsets = assemble(roles, texts)
            cuts = np.array([0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1]), len(conv)])
            parts = np.zeros(len(cuts) - 1, np.int32)
            parts[0] = part + 1 if last == (conv[0],) else 0
            last, part = (conv[-1],), int(parts[-1])
            head = pc.utf8_length(roles).to_numpy() + len(OPEN) + len(ROLE_END)
            size = pc.utf8_length(texts).to_numpy()
            end = np.cumsum(head + size + len(CLOSE))
            start = end - size - len(CLOSE) - np.repeat(np.concatenate([[0], end])[cuts[:-1]], np.diff(cuts))
            trained = pc.fill_null(pc.equal(batch.column("role"), TRAINED_ROLE), False).to_numpy(zero_copy_only=False)
            spans = np.concatenate([[0], np.cumsum(trained)])[cuts]
            formatted = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                              [None, pa.py_buffer(offsets[cuts].astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(cuts[:-1])), pa.array(parts), formatted.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(start[trained]), pa.array(size[trained], pa.int64())], ["start", "length"]))],
                ["conv_id", "part", "formatted", "loss"])

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(work, "conv_id long, part int, formatted string, loss array<struct<start: long, length: long>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets for each conversation: the number of turns,
    a digest of roles and texts, size and digest of the text under the loss mask, and the
    number of characters in all. Takes the output of `format_conversations` in its order."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv, n, turns, loss_chars, loss, chars):
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        now = None
        for batch in batches:
            done = []
            for conv, part, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    done += [row(*now)] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in TURN.findall(text):
                    now[1] += 1
                    now[2].update(f"{unescaped(role)}\n{unescaped(said)}\n".encode())
                for span in loss:
                    said = unescaped(text[span["start"]:span["start"] + span["length"]])
                    now[3] += len(said)
                    now[4].update(said.encode())
                now[5] += len(text)
            yield _rows(done)
        yield _rows([row(*now)] if now else [])

    return formatted.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
