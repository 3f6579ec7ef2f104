"""Fingerprints of texts by Order MinHash, which follow the edit distance.

A text's pairs of adjacent words are numbered by occurrence, so repeated pairs count as
often as they stand. A hash deals the numbered pairs over 32 classes; each class keeps its
two least ones and puts them in the order in which they stand in the text. The hash of both
is one entry of the fingerprint. Two texts share an entry when they share the pairs *and*
their order, so moved passages cost as much as changed ones.

Built-in Spark functions on arrays of longs do all of it, row by row: no shuffle, no join.
A long holds a hash above and a position below, so that sorting needs no structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = 32
#: An array has fewer than 2**31 elements, so any position fits.
POSITION_BITS = 31
#: Scripts written without spaces between words: each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _upper(x: Column) -> Column:
    return F.shiftright(x, POSITION_BITS)


def _packed(value: Column, position: Column) -> Column:
    """A long with the upper bits of a hash and the position below."""
    return F.shiftleft(_upper(value), POSITION_BITS).bitwiseOR(position.cast("long"))


def order_minhash(text: Column) -> Column:
    """Array of at most 32 entries, a class each. Null counts as an empty text, which has
    none; a text of a single word has one for the word."""
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.filter(F.split(F.regexp_replace(spaced, r"\s+", " "), " "), lambda w: w != "")
    position = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    # Lambdas bind each step once: a column used twice would be computed twice.
    let = lambda value, then: F.transform(F.array(value), then)[0]

    def pairs(w: Column) -> Column:
        return F.sort_array(F.transform(w, lambda x, i: _packed(F.xxhash64(x, F.get(w, i + 1)), i)))

    def numbered(s: Column) -> Column:
        """Hash again by occurrence; equal pairs stand side by side."""
        starts = F.filter(F.transform(s, lambda x, i: F.when((i == 0) | (_upper(F.get(s, i - 1)) != _upper(x)), i)), lambda i: i.isNotNull())
        return let(starts, lambda first: F.sort_array(F.flatten(F.transform(
            first, lambda a, j: F.transform(F.slice(s, a + 1, F.coalesce(F.get(first, j + 1), F.size(s)) - a),
                                            lambda x, n: _packed(F.xxhash64(_upper(x), n), position(x)))))))

    def class_of(x: Column) -> Column:
        return F.shiftright(x, 64 - 5)

    def entries(s: Column) -> Column:
        """The two least of each class, hashed in text order."""
        firsts = F.transform(s, lambda x, i: F.when((i == 0) | (class_of(F.get(s, i - 1)) != class_of(x)), F.struct(
            x.alias("a"), F.when(class_of(F.get(s, i + 1)) == class_of(x), F.get(s, i + 1)).alias("b"))))
        return F.transform(F.filter(firsts, lambda p: p.isNotNull()), lambda p: F.when(
            p["b"].isNull() | (position(p["a"]) < position(p["b"])), F.xxhash64(_upper(p["a"]), _upper(p["b"])))
            .otherwise(F.xxhash64(_upper(p["b"]), _upper(p["a"]))))

    return let(words, lambda w: let(pairs(w), lambda s: let(numbered(s), entries)))


def fingerprint_text(entries: Column) -> Column:
    """A fingerprint as a string of 8 hex digits an entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common entries, from 0 to 1; two empty fingerprints are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)
