"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo `parts`; null ids count as 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def balanced_sample(rows: DataFrame, label: str, size: int, key: str) -> DataFrame:
    """About `size` rows in all, spread evenly over the labels; a rare label gives all its rows.

    A hash of `key` picks the rows, so the same table gives the same sample.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count")).limit(size).collect()}
    if not counts:
        return rows.limit(0)
    shares = [(F.col(label) == value) & (_uniform(key) < size / len(counts) / count) for value, count in counts.items()]
    return rows.where(F.coalesce(*[F.when(share, True) for share in shares], F.lit(False)))


def _uniform(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
