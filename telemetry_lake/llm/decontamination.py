"""Benchmark items in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units give way to typed placeholders. Windows of
eight template words are hashed and joined with those of the benchmark. For documents with
enough common windows, the words behind the placeholders are compared: an item asked anew
replaces each value by one other value throughout. Two values may become the same one.

Everything is built-in Spark functions. All windows of the corpus pass a small table of
the hash remainders that the benchmark has, and only what is left is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.storage import written
from telemetry_lake.sources.tables import TableFolder

WORDS = 8
#: Units of measure and money that count as such after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hours days weeks months years "
         "meters metres miles feet inches grams kilograms pounds liters litres gallons seconds minutes "
         "dollars euros cents percent usd eur").split()
UNIT = r"(?<=\d\s)(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")(?![\p{L}\d])"
#: A capitalised word inside a sentence; longer runs in capitals are ordinary words.
NAME = r"(?<=[\p{L}\d,;]\s)\p{Lu}\p{Ll}+(?![\p{L}\d])"
NUMBER = r"\d+(?:[.,]\d+)*"
#: One pass finds all values, so templates and values agree on what is one.
VALUE = "|".join((UNIT, NAME, NUMBER))
#: A marked value by its kind. Names come after units, as their sign looks like a unit.
KINDS = ((r"¤\p{Ll}+", "¤u"), (r"¤\p{Lu}\p{Ll}+", "¤n"), (r"¤\d[\d.,]*", "¤0"))
REMAINDERS = 1 << 20


def marked_values(text: Column) -> Column:
    """A text with a sign before each number, name and unit, and nowhere else. Null counts as
    an empty text."""
    return F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), "¤", " "), f"(?:{VALUE})", " ¤$0 ")


def template_words(marked: Column) -> Column:
    """Words of a text with marked values in small letters without marks; placeholders for
    the values. An empty text has no word."""
    for pattern, sign in KINDS:
        marked = F.regexp_replace(marked, pattern, sign)
    return F.split(F.trim(F.regexp_replace(F.lower(marked), r"[^\p{L}\p{M}¤0-9]+", " ")), " ")


def slot_values(marked: Column) -> Column:
    """The words behind the placeholders, in order."""
    return F.regexp_extract_all(marked, F.lit("¤([^ ]+)"), F.lit(1))


def _hashes(text: Column, size: int) -> Column:
    """Hash of each window of so many words of a text; texts of fewer words have none."""
    # The outer lambda binds the words once; else each window would split the text anew.
    return F.transform(F.array(template_words(marked_values(text))), lambda words: F.when(
        F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                                           lambda i: F.xxhash64(F.slice(words, i, size)))))[0]


def _windows(texts: DataFrame, size: int, *keys: str, at: str | None = None) -> DataFrame:
    """Windows of so many words of the texts with the values behind their placeholders: keys, position (from
    0), hash, values, literals (other words). `at` names a column with the only positions
    to return."""
    marked = marked_values(F.col("text"))
    words = texts.select(*keys, *([at] if at else []), template_words(marked).alias("_w"), slot_values(marked).alias("_s"))
    everywhere = F.when(F.size("_w") >= size, F.sequence(F.lit(0), F.size("_w") - size))
    slots = F.filter(F.transform("_w", lambda w, i: F.when(w.startswith("¤"), i)), lambda i: i.isNotNull())
    # Per text, before the rows multiply.
    placed = words.select(*keys, "_w", (F.col(at) if at else everywhere).alias("_at"),
                          F.transform(slots, lambda i, n: F.struct(i.alias("at"), F.get("_s", n).alias("value"))).alias("_s"))
    rows = placed.select(*keys, "_w", "_s", F.explode_outer("_at").alias("position")).where("position is not null")
    inside = F.filter("_s", lambda s: (s["at"] >= F.col("position")) & (s["at"] < F.col("position") + size))
    return rows.select(*keys, "position", F.xxhash64(F.slice("_w", F.col("position") + 1, F.lit(size))).alias("hash"),
                       inside["value"].alias("values"), (size - F.size(inside)).alias("literals"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_windows: int = 3, min_words: int = 4) -> DataFrame:
    """Documents (doc_id, text) that hold benchmark items (item_id, text): doc_id, item_id,
    windows (common ones at one distance), item_windows, and `changed`, whether values
    differ. At least `min_windows` windows must agree (all, if the item has fewer).

    Windows of the benchmark in which placeholders prevail are too general and left out. An
    item of fewer than eight words is one window of its own length; one of fewer than
    `min_words` can't be told from ordinary language and matches nothing. Clean documents give
    no row, and neither do null texts."""
    items = benchmark.where("item_id is not null").dropDuplicates(["item_id", "text"])
    size = F.least(F.size(template_words(marked_values(F.col("text")))), F.lit(WORDS))
    items = written(items.select("item_id", "text", size.alias("_size")).where(F.col("_size") >= min_words))
    # The corpus is searched once for each size that occurs: mostly for eight words only.
    sizes = sorted({WORDS, *(r[0] for r in items.select("_size").distinct().collect())})
    return reduce(DataFrame.unionByName, [_matches(documents, items.where(F.col("_size") == n), min_windows, n) for n in sizes])


def _matches(documents: DataFrame, benchmark: DataFrame, min_windows: int, size: int) -> DataFrame:
    """Matches with items by windows of so many words."""
    items = written(_windows(benchmark, size, "item_id").where(F.col("literals") * 2 >= size))
    # At most as many rows as there are remainders.
    known = F.broadcast(items.select(F.pmod("hash", F.lit(REMAINDERS)).alias("_r")).distinct())
    # Rows may repeat an id with another text.
    text = ["doc_id", "_text"]
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    hits = (texts.select(*text, F.posexplode_outer(_hashes(F.col("text"), size)).alias("_at", "hash")).where("hash is not null")
            .join(known, F.pmod("hash", F.lit(REMAINDERS)) == F.col("_r"), "left_semi"))
    common = written(hits.join(items.select("item_id", "position", "hash"), "hash")
                     .withColumn("_shift", F.col("_at") - F.col("position")))
    item_sizes = items.groupBy("item_id").agg(F.count("*").alias("item_windows"))
    aligned = (common.groupBy(*text, "item_id", "_shift").agg(F.countDistinct("position").alias("windows"))
               .join(item_sizes, "item_id").where(F.col("windows") >= F.least(F.lit(min_windows), "item_windows")))
    found = written(common.join(aligned, [*text, "item_id", "_shift"]))

    # The ids come first and alone: a small table that leaves few texts to join with their places.
    few = texts.join(written(found.select(*text).distinct()), text, "left_semi")
    places = found.groupBy(*text).agg(F.collect_set("_at").alias("_places"))
    theirs = (_windows(few.join(places, text), size, *text, at="_places")
              .select(*text, F.col("position").alias("_at"), F.col("values").alias("_theirs")))
    pairs = F.transform(F.arrays_zip("values", "_theirs"), lambda p: F.struct(p["values"].alias("a"), p["_theirs"].alias("b")))
    compared = (theirs.join(found, [*text, "_at"]).join(items.drop("literals"), ["item_id", "position", "hash"])
                .groupBy(*text, "item_id", "item_windows", "windows", "_shift")
                .agg(F.array_distinct(F.flatten(F.collect_set(pairs))).alias("_p")))
    one_value_each = F.size("_p") == F.size(F.array_distinct("_p.a"))
    return (compared.where(one_value_each)
            .groupBy("doc_id", "item_id", "item_windows")
            .agg(F.max("windows").alias("windows"), F.min(F.exists("_p", lambda p: p["a"] != p["b"])).alias("changed"))
            .select("doc_id", "item_id", "windows", "item_windows", "changed"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the items it holds."""
    tables = TableFolder(spark, tables_dir)
    return benchmark_matches(tables.read("documents"), tables.read("benchmark"))
