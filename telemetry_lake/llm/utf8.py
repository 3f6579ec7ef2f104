"""Arrow string columns as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


#: Bytes of text that are worked on at once. Several 64-bit numbers go with each byte, and a
#: worker keeps the memory of its largest block.
BLOCK_BYTES = 1 << 18


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values, one after the other, and the n + 1 offsets of the
    values in them. A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string()).cast(pa.large_binary())
    column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, ends - ends[0]


def blocks(offsets: np.ndarray, max_bytes: int, max_rows: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most so many bytes and rows; a longer text gets a
    range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(n, first + max_rows, max(last, first + 1))
        yield first, last
        first = last


def row_of_byte(offsets: np.ndarray) -> np.ndarray:
    """For each byte the number of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
