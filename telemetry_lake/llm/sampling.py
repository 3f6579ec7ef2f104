"""Splits and samples that depend on a row's id alone, so that they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_by_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About `per_class` rows of each label value (all rows of smaller classes), chosen
    by a hash of the key. Rows without a label or key are left out."""
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not sizes:
        return known
    share = F.create_map(*[F.lit(x) for value, n in sizes.items() for x in (value, min(1.0, per_class / n))])
    return known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000)
