"""Applying a run of consecutive daily hours jobs in one pass.

The daily job for run day d takes the increment I_d (kept reports with a time
at or after midnight of d - 3, written before midnight of d), cuts the history
at c_d = min(reporttime of I_d), appends I_d with its lag computed inside I_d,
and recomputes the totals.  An empty increment changes nothing.

Applying the runs first..last one after another has a closed form, so a
half-year of runs costs one pass instead of one job per day:

* a report r (report day X, written on day U) belongs to I_d exactly for
  d in [max(U + 1, first), min(X + 3, last)];
* only its copy from the last of those runs, d* = min(X + 3, last), can
  survive, and it does iff U + 1 <= d* and reporttime < c_d' for every later
  non-empty run d' (a suffix minimum over at most last - first + 1 runs);
* inside I_{d*} the rows before r are the rows of r's report day (or, for the
  last run, of days last - 3 onward) that are themselves eligible, so the lag
  is a plain per-(vessel, day) lag over the eligible rows;
* rows of the starting history survive iff their time is below every cutoff,
  and keep their stored hours.

The cutoff table has one row per run day: its size is set by the run range,
never by the data.  It is computed once, brought to the driver (at most
last - first + 1 rows) and joined back by broadcast, so the plan that follows
does not re-derive it in each of its branches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.durations import propelling_duration
from tidewater.operators.hours import HOURS_COLUMNS, with_totals

LOOKBACK_DAYS = 3


def _date(d: str | dt.date):
    return F.lit(str(d)).cast("date")


def run_cutoffs(reports: DataFrame, first_run: str, last_run: str,
                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(run_day, cutoff, later_cutoff): each non-empty run's earliest increment time,
    and the smallest cutoff of the later runs in the range (null if none)."""
    first, last = _date(first_run), _date(last_run)
    by_days = (reports.where(F.col("reporttime").isNotNull())
                      .groupBy(F.to_date("reporttime").alias("x"), F.to_date("updatedtime").alias("u"))
                      .agg(F.min("reporttime").alias("m")))
    lo = F.greatest(F.date_add("u", 1), first)
    hi = F.least(F.date_add("x", lookback_days), last)
    runs = (by_days.where(lo <= hi)
                   .select(F.explode(F.sequence(lo, hi)).alias("run_day"), "m")
                   .groupBy("run_day").agg(F.min("m").alias("cutoff")))
    later = Window.orderBy("run_day").rowsBetween(1, Window.unboundedFollowing)
    return runs.withColumn("later_cutoff", F.min("cutoff").over(later))


def replay_increments(reports: DataFrame, first_run: str, last_run: str,
                      lookback_days: int = LOOKBACK_DAYS, tie_cols=("eventid",)):
    """(rows, cutoff): the increment rows that survive the runs first_run..last_run,
    with LastSpanType and PropHours, and the smallest cutoff of those runs (None
    if every run was empty).  History rows at or after the cutoff are replaced."""
    first, last = _date(first_run), _date(last_run)
    spark = reports.sparkSession
    cut_rows = run_cutoffs(reports, first_run, last_run, lookback_days).collect()
    cutoffs = spark.createDataFrame(cut_rows, "run_day date, cutoff timestamp_ntz, later_cutoff timestamp_ntz")
    x = F.to_date("reporttime")
    d_star = F.least(F.date_add(x, lookback_days), last)
    eligible = (reports.where(F.col("reporttime").isNotNull())
                       .withColumn("run_day", d_star)
                       .where((F.col("run_day") >= first)
                              & (F.date_add(F.to_date("updatedtime"), 1) <= F.col("run_day"))))
    surviving = (eligible.join(F.broadcast(cutoffs.select("run_day", "later_cutoff")), "run_day", "left")
                         .where(F.col("later_cutoff").isNull()
                                | (F.col("reporttime") < F.col("later_cutoff"))))
    group = F.least(x, F.date_sub(last, lookback_days))
    w = Window.partitionBy("imono", group).orderBy(
        F.asc("reporttime"), *[F.asc_nulls_last(c) for c in tie_cols])
    new_rows = (surviving.withColumn("LastSpanType", F.lag("spantype").over(w))
                         .withColumn("PropHours", propelling_duration("spantime", "LastSpanType")))
    cols = [c for c in HOURS_COLUMNS if c not in ("NewPropHours", "CumuPropHours")]
    extra = [c for c in reports.columns if c not in cols and c not in ("updatedtime", "eventtype")]
    return new_rows.select(*cols, *extra), min((r["cutoff"] for r in cut_rows), default=None)


def replay_runs(reports: DataFrame, first_run: str, last_run: str,
                history: DataFrame | None = None, lookback_days: int = LOOKBACK_DAYS,
                tie_cols=("eventid",)) -> DataFrame:
    """History after applying the daily runs first_run..last_run in order.

    ``reports`` are kept reports with ``updatedtime`` (each report once);
    ``history`` is the starting history (hours columns), empty if None.
    """
    new_rows, all_cut = replay_increments(reports, first_run, last_run, lookback_days, tie_cols)
    if history is not None:
        kept = history if all_cut is None else history.where(F.col("reporttime") < F.lit(all_cut))
        new_rows = kept.select(*new_rows.columns).unionByName(new_rows)
    return with_totals(new_rows, tie_cols)
