"""Propelling hours of vessel report sequences, and the restatement of their history.

A report's propelling hours are the length of its span (the time of day of
``spantime``, midnight meaning 24 h) when the vessel's previous report was at
sea.  Totals run per vessel in report order and never reset.  All per-vessel
ordering goes through the chunked operators, so one vessel with most of the
rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.durations import (
    AT_SEA,
    SECONDS_TYPE,
    duration_seconds,
    propelling_duration,
    seconds_to_hours,
    time_of_day_seconds,
)
from tidewater.operators.sequence import chunked_lag, chunked_running_sum, day_chunk

# Event types the cylinder-oil jobs keep; '5' is the noon report.
KEPT_EVENT_TYPES = ["5", "6", "10", "13", "16"]

HOURS_COLUMNS = ["eventid", "imono", "reporttime", "spantype", "spantime",
                 "LastSpanType", "PropHours", "NewPropHours", "CumuPropHours"]

_CHUNK = "__chunk"
# Exact running total of propelling seconds, as kept by the streamed history.
CUMU_SECONDS_TYPE = "decimal(38,6)"
_SECONDS = "__prop_seconds"
_CUMU_SECONDS = "__cumu_seconds"


def report_order(tie_cols: Sequence[str] = ("eventid",)) -> list[Column]:
    """Vessel report order: report time ascending with nulls last, then the tie-breakers."""
    return [F.asc_nulls_last("reporttime"), *[F.asc_nulls_last(c) for c in tie_cols]]


def kept_reports(noon_reports: DataFrame) -> DataFrame:
    """Reports of the five kept event types with a known vessel."""
    return noon_reports.where(F.col("eventtype").isin(*KEPT_EVENT_TYPES)
                              & F.col("imono").isNotNull())


def _with_chunk(df: DataFrame, tie_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(_CHUNK, day_chunk("reporttime", tie_cols[0]))


def with_last_span_type(df: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """Add ``LastSpanType``: the vessel's previous ``spantype``, null on its first row."""
    tie_cols = list(tie_cols)
    out = chunked_lag(_with_chunk(df, tie_cols), ["imono"], report_order(tie_cols),
                      ["reporttime", *tie_cols], _CHUNK, "spantype", "LastSpanType")
    return out.drop(_CHUNK)


def with_prop_hours(df: DataFrame) -> DataFrame:
    """Add ``PropHours`` from ``spantime`` and ``LastSpanType``."""
    return df.withColumn("PropHours", propelling_duration("spantime", "LastSpanType"))


def with_totals(df: DataFrame, tie_cols: Sequence[str] = ("eventid",),
                carry: DataFrame | None = None, keep_seconds: bool = False) -> DataFrame:
    """(Re)compute ``NewPropHours`` from ``PropHours`` and the per-vessel running
    ``CumuPropHours``.  Exact seconds are summed and divided by 3600 once.

    ``carry`` (imono, CarrySeconds) adds each vessel's total from rows before
    ``df``; ``keep_seconds`` keeps the exact running total as ``CumuSeconds``.
    """
    tie_cols = list(tie_cols)
    staged = _with_chunk(df.withColumn(_SECONDS, duration_seconds("PropHours")), tie_cols)
    summed = chunked_running_sum(staged, ["imono"], report_order(tie_cols), _CHUNK,
                                 _SECONDS, _CUMU_SECONDS)
    cumu = F.col(_CUMU_SECONDS).cast(CUMU_SECONDS_TYPE)
    if carry is not None:
        summed = summed.join(carry.select("imono", "CarrySeconds"), "imono", "left")
        cumu = (cumu + F.coalesce(F.col("CarrySeconds"), F.lit(0))).cast(CUMU_SECONDS_TYPE)
    out = (summed.withColumn("NewPropHours", seconds_to_hours(_SECONDS))
                 .withColumn("CumuSeconds", cumu)
                 .withColumn("CumuPropHours", seconds_to_hours("CumuSeconds"))
                 .drop(_SECONDS, _CUMU_SECONDS, _CHUNK, "CarrySeconds"))
    return out if keep_seconds else out.drop("CumuSeconds")


def propelling_hours_one_pass(df: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """LastSpanType, PropHours, NewPropHours and CumuPropHours over ``df`` as one
    batch, in one chunked pass.

    Within each (vessel, day) chunk one window gives every row its previous
    span type and the running seconds of the rows after the chunk's first; a
    chunk summary (last span type, first row's span length, seconds of the
    other rows) then carries across chunks, since only a chunk's first row
    depends on the chunk before it.
    """
    tie_cols = list(tie_cols)
    order = report_order(tie_cols)
    key = ["imono", _CHUNK]
    zero = F.lit(0).cast(SECONDS_TYPE)
    w = Window.partitionBy(*key).orderBy(*order)
    local = (_with_chunk(df, tie_cols)
             .withColumn("__rn", F.row_number().over(w))
             .withColumn("__prev", F.lag("spantype").over(w))
             .withColumn("__tod", F.coalesce(time_of_day_seconds("spantime"), zero))
             .withColumn("__rest", F.when((F.col("__rn") > 1) & (F.col("__prev") == AT_SEA),
                                          F.col("__tod")).otherwise(zero))
             .withColumn("__run", F.sum("__rest").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    chunks = local.groupBy(*key).agg(
        F.max_by("spantype", F.struct("reporttime", *tie_cols)).alias("__last"),
        F.max(F.when(F.col("__rn") == 1, F.col("__tod"))).alias("__first_tod"),
        F.sum("__rest").alias("__rest_sum"))
    by_chunk = Window.partitionBy("imono").orderBy(_CHUNK)
    carried = (chunks.withColumn("__carry_type", F.lag("__last").over(by_chunk))
                     .withColumn("__first_secs", F.when(F.col("__carry_type") == AT_SEA,
                                                        F.col("__first_tod")).otherwise(zero))
                     .withColumn("__total", F.col("__rest_sum") + F.col("__first_secs"))
                     .withColumn("__before", F.sum("__total").over(
                         by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
                     .select(*key, "__carry_type", "__first_secs", "__before"))
    joined = local.join(carried, key, "left")
    last_type = F.when(F.col("__rn") == 1, F.col("__carry_type")).otherwise(F.col("__prev"))
    own = F.when(F.col("__rn") == 1, F.col("__first_secs")).otherwise(F.col("__rest"))
    cumu = F.coalesce(F.col("__before"), zero) + F.col("__first_secs") + F.col("__run")
    return (joined.withColumn("LastSpanType", last_type)
                  .withColumn("PropHours", propelling_duration("spantime", "LastSpanType"))
                  .withColumn("NewPropHours", seconds_to_hours(own))
                  .withColumn("CumuPropHours", seconds_to_hours(cumu))
                  .drop(_CHUNK, "__rn", "__prev", "__tod", "__rest", "__run", "__carry_type",
                        "__first_secs", "__before"))


def lag_and_duration(df: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """LastSpanType and PropHours computed within ``df`` alone."""
    return with_prop_hours(with_last_span_type(df, tie_cols))


def vessel_carry(hours: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """(imono, CarrySeconds, CarrySpanType): each vessel's propelling seconds over ``hours`` and its last span type."""
    return hours.groupBy("imono").agg(
        F.sum(duration_seconds("PropHours")).cast(CUMU_SECONDS_TYPE).alias("CarrySeconds"),
        F.max_by("spantype", F.struct("reporttime", *tie_cols)).alias("CarrySpanType"))


def seeded_lag_and_duration(increment: DataFrame, carry: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """LastSpanType and PropHours within ``increment``, each vessel's first row following its ``CarrySpanType``."""
    start = F.lit("0001-01-01").cast("timestamp_ntz").alias("reporttime")
    seeds = carry.select("imono", start, F.col("CarrySpanType").alias("spantype"), F.lit(True).alias("__seed"))
    lagged = with_last_span_type(increment.unionByName(seeds, allowMissingColumns=True), tie_cols)
    return with_prop_hours(lagged.where(F.col("__seed").isNull()).drop("__seed"))


def propelling_hours(reports: DataFrame, tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """Hours and running totals over ``reports`` as one batch on an empty history."""
    return propelling_hours_one_pass(reports, tie_cols)


def increment_cutoff(increment: DataFrame) -> Column:
    """The increment's earliest report time, over all vessels, as a scalar subquery."""
    return increment.select(F.min("reporttime")).scalar()


def replace_tail(history: DataFrame, increment: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """History rows strictly before the increment's earliest time, then the whole increment.

    A null cutoff (no increment time) keeps the history whole.  This is not a
    keyed upsert: a vessel absent from the increment also loses its tail.
    """
    c = increment_cutoff(increment) if cutoff is None else cutoff
    kept = history.where(c.isNull() | (F.col("reporttime") < c))
    return kept.unionByName(increment, allowMissingColumns=True)


def restate(history: DataFrame, increment_hours: DataFrame,
            tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """Apply one increment (already carrying LastSpanType/PropHours) to the history
    and recompute the totals over the result."""
    cols = [c for c in history.columns if c not in ("NewPropHours", "CumuPropHours")]
    merged = replace_tail(history.select(*cols), increment_hours.select(*cols))
    return with_totals(merged, tie_cols)


def restate_seeded(history: DataFrame, increment: DataFrame,
                   tie_cols: Sequence[str] = ("eventid",)) -> DataFrame:
    """Restatement whose lag for each vessel's first increment row is seeded
    from the vessel's last kept history row, giving the true running totals."""
    c = increment_cutoff(increment)
    hist_cols = [c_ for c_ in history.columns if c_ not in ("NewPropHours", "CumuPropHours")]
    kept = (history.where(c.isNull() | (F.col("reporttime") < c)).select(*hist_cols)
                   .withColumn("__from_increment", F.lit(False)))
    inc = increment.withColumn("__from_increment", F.lit(True))
    merged = kept.unionByName(inc, allowMissingColumns=True)
    lagged = with_last_span_type(merged.withColumnRenamed("LastSpanType", "__stored_last"), tie_cols)
    fixed = (lagged
             .withColumn("LastSpanType", F.when(F.col("__from_increment"), F.col("LastSpanType"))
                         .otherwise(F.col("__stored_last")))
             .withColumn("PropHours", F.when(F.col("__from_increment"),
                                             propelling_duration("spantime", "LastSpanType"))
                         .otherwise(F.col("PropHours")))
             .drop("__stored_last", "__from_increment"))
    return with_totals(fixed, tie_cols)
