"""Ordered per-key operators (previous value, running sum) that survive hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
vessel holding a third of all rows would run in a single task.  These
operators split each key's sequence into *chunks*: a chunk column that never
decreases along the ordering (the report day, say).  The window runs per
(key, chunk); a small per-chunk summary table (one row per key and chunk,
bounded by the span of days, not by the row count) carries the value across
chunk borders.  The result equals the single-window answer row for row.

Requirements: the ordering must be total within a key (add a unique
tie-breaker) and the chunk must be a monotone function of the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__seq_rn"
_LAG = "__seq_lag"
_LAST = "__seq_last"
_CARRY = "__seq_carry"
_LOCAL = "__seq_local"
_TOTAL = "__seq_total"


def day_chunk(time_col: str, tie_col: str, null_block_bits: int = 20) -> Column:
    """Chunk of a row ordered by ``time_col`` (nulls last) then ``tie_col``.

    Rows with a time fall in the chunk of their day; rows without one come
    after every day, in blocks of 2**null_block_bits consecutive tie values.
    """
    days = F.unix_date(F.col(time_col).cast("date")).cast("bigint")
    null_block = F.lit(10 ** 8) + F.shiftright(F.col(tie_col), null_block_bits)
    return F.when(F.col(time_col).isNotNull(), days).otherwise(null_block)


def _local_window(key: Sequence[str], chunk: str, order: Sequence[Column]):
    return Window.partitionBy(*key, chunk).orderBy(*order)


def chunked_lag(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                order_cols: Sequence[str], chunk: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order``, null on its first row.

    ``order_cols`` are the plain columns behind ``order`` (used to find each
    chunk's last row).
    """
    key = list(key)
    w = _local_window(key, chunk, order)
    local = (df.withColumn(_RN, F.row_number().over(w))
               .withColumn(_LAG, F.lag(value).over(w)))
    last = (df.groupBy(*key, chunk)
              .agg(F.max_by(F.col(value), F.struct(*order_cols)).alias(_LAST)))
    carry = (last.withColumn(_CARRY, F.lag(_LAST).over(Window.partitionBy(*key).orderBy(chunk)))
                 .drop(_LAST))
    joined = local.join(carry, on=[*key, chunk], how="left")
    return (joined.withColumn(out, F.when(F.col(_RN) == 1, F.col(_CARRY)).otherwise(F.col(_LAG)))
                  .drop(_RN, _LAG, _CARRY))


def chunked_running_sum(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                        chunk: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over the key's rows up to and including the row."""
    key = list(key)
    w = _local_window(key, chunk, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(_LOCAL, F.sum(value).over(w))
    totals = df.groupBy(*key, chunk).agg(F.sum(value).alias(_TOTAL))
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.withColumn(_CARRY, F.sum(_TOTAL).over(before)).drop(_TOTAL))
    joined = local.join(carry, on=[*key, chunk], how="left")
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (joined.withColumn(out, F.coalesce(F.col(_CARRY), zero) + F.col(_LOCAL))
                  .drop(_LOCAL, _CARRY))


def exact_median(df: DataFrame, key: str, value: str, out: str, parts_per_unit: int = 100) -> DataFrame:
    """The median of ``value`` per ``key``: the mean of the two middle values for an even count.

    Equal values are counted first; the counts are then summed up in chunks of
    ``1 / parts_per_unit`` of the value's range, so a key may have any number of
    different values without one task holding them all.
    """
    part = F.when(F.isnan(value), F.lit(2 ** 62)).otherwise(F.floor(F.col(value) * parts_per_unit))
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("part", part)
    summed = chunked_running_sum(counts, [key], [F.asc(value)], "part", "n", "upto")
    totals = counts.groupBy(key).agg(F.sum("n").alias("total"))
    twice = 2 * F.col("upto")
    low = F.min(F.when(twice >= F.col("total"), F.col(value)))
    high = F.min(F.when(twice > F.col("total"), F.col(value)))
    return summed.join(totals, key).groupBy(key).agg(((low + high) / 2).alias(out))


def latest_reading(rows: DataFrame, readings: DataFrame, key: str, time: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the key's latest reading at or before the row's time, as a struct led by ``time``.

    ``readings`` has the columns ``key`` and ``time``, and one row for each pair of them.
    Both sides are ordered together within days; the last reading of earlier days is
    carried over, however old it is.
    """
    values = F.struct(time, *[c for c in readings.columns if c not in (key, time)])
    both = (rows.withColumn("__row", F.lit(True))
                .unionByName(readings.select(key, time, values.alias(out)), allowMissingColumns=True)
                .withColumn("__day", F.to_date(time)))
    # The frame takes in all rows of an equal time, so a reading at the row's own time counts.
    upto = Window.partitionBy(key, "__day").orderBy(time)
    days = both.groupBy(key, "__day").agg(F.max(out).alias("__last"))
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "__day", F.max("__last").over(before).alias("__carried"))
    found = both.withColumn("__own", F.max(out).over(upto)).where("__row").join(carried, [key, "__day"])
    return found.select(*rows.columns, F.coalesce("__own", "__carried").alias(out))
