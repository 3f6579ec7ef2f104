"""Sets of word shingles as sorted hashes, computed for many texts at once."""

from __future__ import annotations

import functools

import numpy as np

from telemetry_lake.llm.utf8 import row_of_byte

# ASCII capitals as small letters; white space (space, tab to carriage return) parts words.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15
VALUE_BITS = 52


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x.astype(np.uint64) + np.uint64(seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for factor in (BASE, inverse):
        x = np.full((1 << bits) + 1, factor, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)


def range_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, the same for equal bytes wherever they stand."""
    power, inverse = _powers(max(18, int(len(flat)).bit_length()))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[flat] * power[:len(flat)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts], 2)


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes (52 bits, ascending) of all runs of so many words of each text, one
    text after the other, and the size of each set. A text of fewer words has all of them
    as its only shingle; one without words has none."""
    n, low, space = len(offsets) - 1, LOWER[flat], IS_SPACE[flat]
    row = row_of_byte(offsets)
    new_row = np.ones(len(flat), bool)
    new_row[1:] = row[1:] != row[:-1]
    starts = np.flatnonzero(~space & (new_row | np.concatenate([[True], space[:-1]])[:len(flat)]))
    last = np.append(new_row[1:], True)[:len(flat)]
    ends = np.flatnonzero(~space & (last | np.append(space[1:], True)[:len(flat)])) + 1
    word, owner = range_hashes(low, starts, ends), row[starts]
    shingle = np.zeros(len(word), np.uint64)
    for i in range(words):
        shifted, same = np.zeros(len(word), np.uint64), np.zeros(len(word), bool)
        left = max(len(word) - i, 0)
        shifted[:left], same[:left] = word[i:], owner[i:] == owner[:left]
        shingle = mix(shingle + np.where(same, shifted, np.uint64(0)), 3 + i)
    count = np.bincount(owner, minlength=n)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)  # number of the word in its text
    keep = (at == 0) | (at + words <= count[owner])
    value = np.sort(owner[keep].astype(np.uint64) << np.uint64(VALUE_BITS) | shingle[keep] >> np.uint64(64 - VALUE_BITS))
    value = value[np.concatenate([[True], value[1:] != value[:-1]])[:len(value)]]
    return value & np.uint64((1 << VALUE_BITS) - 1), np.bincount((value >> np.uint64(VALUE_BITS)).astype(np.int64), minlength=n)
