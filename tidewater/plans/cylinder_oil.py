"""Cylinder-oil jobs: the daily report extract and the propelling-hours history.

The extract enriches recent reports with engine output, the exact-time feed
rate and decoded vessel attributes.  The hours job computes each report's
propelling hours and every vessel's running total, and restates the history's
tail when a new increment arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_start
from tidewater.operators.hours import (
    HOURS_COLUMNS,
    KEPT_EVENT_TYPES,
    increment_cutoff,
    kept_reports,
    lag_and_duration,
    propelling_hours,
    restate,
    restate_seeded,
    seeded_lag_and_duration,
    vessel_carry,
    with_totals,
)
from tidewater.operators.joins import broadcast_if_small, decode_codes, never_broadcast
from tidewater.operators.replay import replay_runs
from tidewater.plans.hours_history import HoursHistory
from tidewater.schemas import CO_INCREMENT
from tidewater.session import new_work_dir, small_shuffle_tasks
from tidewater.sources.tables import Tables

DEFAULT_RUN_DATE = "2026-12-31"
LOOKBACK_DAYS = 3

EXTRACT_COLUMNS = ["imono", "vesselname", "VesselKind", "Shipyard", "OwnedChartered",
                   "Charterer", "DeliveryDate", "ShipManagement", "ME_Name", "ME_Type",
                   "reporttime", "spantime", "spantype", "eventid", "aveoutput", "FeedRate"]

DIRECTORY_COLUMNS = ["imono", "vesselname", "DeliveryDate", "ME_Type", "VesselKind",
                     "Charterer", "Shipyard", "ShipManagement", "ME_Name", "OwnedChartered"]


# ---------------------------------------------------------------- extract

def vessel_directory(vessel_info: DataFrame, code_master: DataFrame) -> DataFrame:
    """The vessel registry with its six codes decoded to titles (exact matching)."""
    decoded = decode_codes(vessel_info, code_master)
    return decoded.select(
        "imono", "vesselname", F.col("deldate").alias("DeliveryDate"),
        F.col("metype").alias("ME_Type"), "VesselKind", "Charterer", "Shipyard",
        "ShipManagement", "ME_Name", "OwnedChartered")


def recent_reports(noon_reports: DataFrame, run_date: str,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Reports of the kept event types from midnight ``lookback_days`` before the run on."""
    return noon_reports.where(F.col("eventtype").isin(*KEPT_EVENT_TYPES)
                              & (F.col("reporttime") >= day_start(run_date, lookback_days)))


def enrich_reports(reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame,
                   directory: DataFrame, min_time=None) -> DataFrame:
    """Left-join reports to engine output (by event), the feed rate at exactly the
    report time (by vessel and time) and the decoded vessel directory.

    Nothing is deduplicated: repeated right-hand keys multiply rows.  The
    directory is decoded before it meets the facts and broadcast only after a
    size check.  ``min_time`` bounds the feed-rate scan to the reports' window.
    """
    engine = engine_info.select("eventid", "aveoutput")
    feed = feed_rate.select("imono", "reporttime", F.col("qa").alias("FeedRate"))
    if min_time is not None:
        feed = feed.where(F.col("reporttime") >= min_time)
    out = (reports.select("eventid", "imono", "reporttime", "spantime", "spantype")
                  .join(never_broadcast(engine), "eventid", "left")
                  .join(never_broadcast(feed), ["imono", "reporttime"], "left")
                  .join(broadcast_if_small(directory), "imono", "left"))
    return out.select(*EXTRACT_COLUMNS)


def noon_report_extract(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame,
                        vessel_info: DataFrame, code_master: DataFrame,
                        run_date: str = DEFAULT_RUN_DATE,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The daily cylinder-oil extract: 16 columns, one row per report and join match."""
    directory = vessel_directory(vessel_info, code_master)
    reports = recent_reports(noon_reports, run_date, lookback_days)
    return enrich_reports(reports, engine_info, feed_rate, directory,
                          min_time=day_start(run_date, lookback_days))


# ------------------------------------------------------------------ hours

def hours_history_and_increment(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE):
    """History H (one batch over kept reports before midnight of run_date - 1) and
    increment I (kept reports from midnight of run_date - 3, lag within I alone)."""
    kept = kept_reports(noon_reports)
    history = propelling_hours(kept.where(F.col("reporttime") < day_start(run_date, 1)))
    increment = kept.where(F.col("reporttime") >= day_start(run_date, LOOKBACK_DAYS))
    return history, increment


def propelling_hours_full(noon_reports: DataFrame) -> DataFrame:
    """Hours and running totals over all kept reports as one batch."""
    return propelling_hours(kept_reports(noon_reports)).select(*HOURS_COLUMNS)


def propelling_hours_restate(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily hours job: replace history's tail with the increment, lag within the increment."""
    history, increment = hours_history_and_increment(noon_reports, run_date)
    return restate(history, lag_and_duration(increment)).select(*HOURS_COLUMNS)


def propelling_hours_true_total(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Restatement with the lag seeded from each vessel's last kept history row."""
    history, increment = hours_history_and_increment(noon_reports, run_date)
    return restate_seeded(history, increment).select(*HOURS_COLUMNS)


def propelling_hours_rerun(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The same increment applied twice; equals one application."""
    history, increment = hours_history_and_increment(noon_reports, run_date)
    inc_hours = lag_and_duration(increment)
    once = restate(history, inc_hours)
    return restate(once, inc_hours).select(*HOURS_COLUMNS)


def cutoff_lost_reports(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """History rows the global cutoff removes although their vessel sent nothing new."""
    history, increment = hours_history_and_increment(noon_reports, run_date)
    c = increment_cutoff(increment)
    lost = history.where(F.col("reporttime") >= c)
    vessels = increment.select("imono").distinct()
    return (lost.join(vessels, "imono", "left_anti")
                .select("eventid", "imono", "reporttime", "PropHours"))


def lag_scope_discrepancy(noon_reports: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Reports whose hours differ between the increment-only lag and the seeded lag.

    Both rules leave the history before the increment alone, so it is only summed up per vessel.
    """
    kept = kept_reports(noon_reports)
    increment = kept.where(F.col("reporttime") >= day_start(run_date, LOOKBACK_DAYS))
    cut = F.coalesce(increment_cutoff(increment), day_start(run_date, 1))
    history = kept.where((F.col("reporttime") < day_start(run_date, 1)) & (F.col("reporttime") < cut))
    carry = vessel_carry(lag_and_duration(history))
    batch = with_totals(lag_and_duration(increment), carry=carry).select(
        "eventid", "imono", "reporttime", F.col("PropHours").alias("batch_prop_hours"),
        F.col("CumuPropHours").alias("batch_total"))
    true = with_totals(seeded_lag_and_duration(increment, carry), carry=carry).select(
        "eventid", F.col("PropHours").alias("true_prop_hours"),
        F.col("CumuPropHours").alias("true_total"))
    both = batch.join(true, "eventid")
    return (both.where(~F.col("batch_prop_hours").eqNullSafe(F.col("true_prop_hours")))
                .select("eventid", "imono", "reporttime", "batch_prop_hours",
                        "true_prop_hours", "batch_total", "true_total"))


# ---------------------------------------------------- (spark, root) entries

def write_increment(spark: SparkSession, source_root: str, state_root: str, run_date: str) -> str:
    """Run the extract for ``run_date`` and write it as a new, uniquely named increment."""
    t = Tables(spark, source_root)
    path = f"{state_root}/increments/{run_date}-{uuid.uuid4().hex}"
    extract = noon_report_extract(t.noon_reports, t.engine_info, t.feed_rate, t.vessel_info,
                                  t.code_master, run_date)
    # The engine readings have no time, so all of them are sorted for the join.
    with small_shuffle_tasks(spark):
        extract.write.mode("errorifexists").parquet(path)
    return path


def run_noon_report_extract(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                            state_root: str | None = None) -> DataFrame:
    """The day's extract, written as a new increment and read back."""
    path = write_increment(spark, root, state_root or new_work_dir(spark, "noon_report_extract"), run_date)
    return spark.read.schema(CO_INCREMENT).parquet(path)


def run_vessel_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vessel_directory(t.vessel_info, t.code_master).select(*DIRECTORY_COLUMNS)


def run_propelling_hours_full(spark: SparkSession, root: str) -> DataFrame:
    return propelling_hours_full(Tables(spark, root).noon_reports)


def run_propelling_hours_restate(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                                 state_root: str | None = None) -> DataFrame:
    """The daily hours job against a stored history, of which only the days from the
    increment's first report on are read and written."""
    history = HoursHistory(spark, f"{state_root or new_work_dir(spark, 'hours_history')}/history")
    kept = kept_reports(Tables(spark, root).noon_reports)
    if history.current is None:
        history.apply(lag_and_duration(kept.where(F.col("reporttime") < day_start(run_date, 1))), "seed")
    increment = kept.where(F.col("reporttime") >= day_start(run_date, LOOKBACK_DAYS))
    history.apply(lag_and_duration(increment), run_date)
    return history.read()


def run_propelling_hours_true_total(spark: SparkSession, root: str,
                                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return propelling_hours_true_total(Tables(spark, root).noon_reports, run_date)


def run_propelling_hours_rerun(spark: SparkSession, root: str,
                               run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return propelling_hours_rerun(Tables(spark, root).noon_reports, run_date)


def run_cutoff_lost_reports(spark: SparkSession, root: str,
                            run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cutoff_lost_reports(Tables(spark, root).noon_reports, run_date)


def run_lag_scope_discrepancy(spark: SparkSession, root: str,
                              run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return lag_scope_discrepancy(Tables(spark, root).noon_reports, run_date)


# ------------------------------------------------------------ daily replay

REPLAY_FIRST_RUN = "2026-07-02"
REPLAY_LAST_RUN = "2027-01-31"


def hours_daily_replay(noon_reports: DataFrame, first_run: str = REPLAY_FIRST_RUN,
                       last_run: str = REPLAY_LAST_RUN) -> DataFrame:
    """The history production would hold after running the daily hours job on
    every day from ``first_run`` to ``last_run``, each run seeing only reports
    already written.  Computed in one pass (see ``tidewater.operators.replay``)."""
    kept = kept_reports(noon_reports).select(
        "eventid", "imono", "reporttime", "spantype", "spantime", "updatedtime")
    return replay_runs(kept, first_run, last_run).select(*HOURS_COLUMNS)


def run_hours_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    return hours_daily_replay(Tables(spark, root).noon_reports)


# ------------------------------------------------------- extract per marker

MARKER_COLUMNS = ["run_date", "imono", "reporttime", "eventid", "spantype", "spantime",
                  "aveoutput", "FeedRate", "vesselname", "VesselKind"]


def extract_for_markers(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame,
                        vessel_info: DataFrame, code_master: DataFrame, markers: DataFrame,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The extract once per marker day m (column ``run_date``), each seeing only
    reports written before midnight of m.

    A report belongs to the extracts of the markers in
    [written day + 1, report day + lookback_days]; reports are paired with
    those markers by an equi-join on the day (the marker list is bounded by
    the calendar and broadcast), then enriched once.  Reports and feed readings
    are scanned from ``lookback_days`` before the first marker on.
    """
    first = markers.agg(F.min("run_date")).first()[0]
    in_reach = F.col("reporttime") >= day_start(first, lookback_days)
    days = F.sequence(F.date_add(F.to_date("updatedtime"), 1),
                      F.date_add(F.to_date("reporttime"), lookback_days))
    reports = (noon_reports.where(F.col("eventtype").isin(*KEPT_EVENT_TYPES)
                                  & in_reach
                                  & (F.date_add(F.to_date("updatedtime"), 1)
                                     <= F.date_add(F.to_date("reporttime"), lookback_days)))
                           .withColumn("run_date", F.explode(days)))
    paired = reports.join(F.broadcast(markers.select("run_date").distinct()), "run_date")
    directory = vessel_directory(vessel_info, code_master)
    engine = engine_info.select("eventid", "aveoutput")
    feed = feed_rate.where(in_reach).select("imono", "reporttime", F.col("qa").alias("FeedRate"))
    out = (paired.select("run_date", "eventid", "imono", "reporttime", "spantime", "spantype")
                 .join(never_broadcast(engine), "eventid", "left")
                 .join(never_broadcast(feed), ["imono", "reporttime"], "left")
                 .join(broadcast_if_small(directory.select("imono", "vesselname", "VesselKind")),
                       "imono", "left"))
    return out.select(*MARKER_COLUMNS)



# ------------------------------------------------------------ daily run

# Report order of the enriched history: ties in time broken by event, then by
# the joined engine output and feed rate, all ascending with nulls last; rows a
# repeated registry entry multiplies are then ordered by the registry columns,
# so the order is total.
ENRICHED_TIES = ("eventid", "aveoutput", "FeedRate", "vesselname", "VesselKind", "Shipyard",
                 "OwnedChartered", "Charterer", "DeliveryDate", "ShipManagement", "ME_Name", "ME_Type")
ENRICHED_HOURS_COLUMNS = EXTRACT_COLUMNS + ["LastSpanType", "PropHours", "NewPropHours", "CumuPropHours"]


def seed_enriched_history(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame,
                          vessel_info: DataFrame, code_master: DataFrame,
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """A starting history: the enriched reports before midnight of run_date - 1,
    with hours computed as one batch."""
    reports = noon_reports.where(F.col("eventtype").isin(*KEPT_EVENT_TYPES)
                                 & (F.col("reporttime") < day_start(run_date, 1)))
    enriched = enrich_reports(reports, engine_info, feed_rate,
                              vessel_directory(vessel_info, code_master))
    return propelling_hours(enriched.where(F.col("imono").isNotNull()), ENRICHED_TIES)
