"""Which fleet vessels failed to send consumption reports, and on which days.

A fleet vessel reported on a day when the consumption feed holds at least one
machine row for it on that event date.  The long table (vessel x day, 'ok' or
'missing') is the record; the matrix (one column per date) is pivoted from it
over a bounded list of dates.
"""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import format_event_date, month_start, parse_event_date
from tidewater.functions.ids import normalize_imo_text
from tidewater.schemas import STATUS_HISTORY, STATUS_SNAPSHOT
from tidewater.session import new_work_dir
from tidewater.sources.history import AppendLog, VersionedTable
from tidewater.sources.tables import Tables

OK = "ok"
MISSING = "missing"
VESSEL = ["Division", "IMONo", "Vessel Name"]
# Calendar covered by the monthly missing-report rate.
DEFAULT_FIRST_DAY = "2026-07-01"
DEFAULT_LAST_DAY = "2026-12-31"


def fleet_vessels(fleet: DataFrame) -> DataFrame:
    """One row per normalised fleet IMO number, with its smallest name and division."""
    norm = fleet.withColumn("IMONo", normalize_imo_text("IMONo")).where(F.col("IMONo").isNotNull())
    return norm.groupBy("IMONo").agg(F.min("VesselName").alias("VesselName"),
                                     F.min("Division").alias("Division"))


def reported_days(events: DataFrame) -> DataFrame:
    """(IMONo, day, machines): distinct machines per normalised vessel and parsed event date.

    Grouping on (vessel, day, machine) first combines rows map-side, so a
    vessel with automatic logging adds at most one row per machine and day.
    """
    keyed = events.select(normalize_imo_text("imo_no").alias("IMONo"),
                          parse_event_date("event_date").alias("day"), "machine_id")
    keyed = keyed.where(F.col("IMONo").isNotNull() & F.col("day").isNotNull()
                        & F.col("machine_id").isNotNull())
    per_machine = keyed.distinct()
    return per_machine.groupBy("IMONo", "day").agg(F.count(F.lit(1)).alias("machines"))


def fleet_silent_vessels(fleet: DataFrame, events: DataFrame) -> DataFrame:
    """Fleet vessels that never sent a consumption row."""
    seen = (events.select(normalize_imo_text("imo_no").alias("IMONo"))
                  .where(F.col("IMONo").isNotNull()).distinct())
    return fleet_vessels(fleet).join(seen, "IMONo", "left_anti").select("IMONo", "VesselName", "Division")


def vessel_day_status(fleet: DataFrame, reported: DataFrame, days: Column) -> DataFrame:
    """Every fleet vessel on every day of ``days`` (an array of dates), 'ok' or 'missing'.

    ``reported`` comes from ``reported_days``.

    The day list is bounded by the calendar, not by the data; each fleet
    vessel explodes it, so no join forms the vessel x day grid.
    """
    vessels = fleet_vessels(fleet)
    grid = vessels.select("Division", "IMONo", "VesselName", F.explode(days).alias("day"))
    status = grid.join(reported, ["IMONo", "day"], "left")
    return status.select(
        "Division", "IMONo", F.col("VesselName").alias("Vessel Name"), "day",
        F.when(F.col("machines") > 0, F.lit(OK)).otherwise(F.lit(MISSING)).alias("Report Status"))


def calendar(first_day: str, last_day: str) -> Column:
    """The days from ``first_day`` to ``last_day`` inclusive, as an array."""
    return F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))


def monthly_missing_rate(fleet: DataFrame, events: DataFrame,
                         first_day: str = DEFAULT_FIRST_DAY, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Share of fleet vessel-days without a report, per division and month."""
    k = vessel_day_status(fleet, reported_days(events), calendar(first_day, last_day))
    missing = (F.col("Report Status") == MISSING).cast("long")
    agg = k.groupBy("Division", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("vessel_days"), F.sum(missing).alias("missing_days"))
    return agg.withColumn("missing_rate", F.col("missing_days") / F.col("vessel_days"))


def missing_report_matrix(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row per fleet vessel, one 'ok'/'missing' column per reported date, in calendar order.

    The vessels' reported days are stored first, as both the dates and the cells come from them.
    """
    spark = events.sparkSession
    path = new_work_dir(spark, "reported_days")
    reported_days(events).write.parquet(path)
    reported = spark.read.parquet(path)
    dates = sorted(r["day"] for r in reported.select("day").distinct().collect())
    status = vessel_day_status(fleet, reported, F.lit(dates).cast("array<date>"))
    return status_matrix(status.withColumn("Event Date", format_event_date("day")), dates)


def status_matrix(status: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Status rows turned into one row per vessel and one column per date.

    A vessel with an 'ok' row for a date is 'ok' there, and 'missing' otherwise,
    so vessels that never reported are 'missing' throughout.
    """
    names = [d.strftime("%d-%m-%Y") for d in dates]
    matrix = status.groupBy(*VESSEL).pivot("Event Date", names).agg(F.max("Report Status"))
    return matrix.fillna(MISSING, subset=names).select(*VESSEL, *names)


def _sheets(table: VersionedTable) -> dict[str, str]:
    """The folder of each month's newest sheet."""
    if table.latest() is None:
        return {}
    newest = table.spark.read.parquet(table.commits_path).groupBy("progress").agg(F.max_by("path", "version").alias("path"))
    return {r.progress: r.path for r in newest.collect()}


def update_matrix(spark: SparkSession, status: DataFrame, root: str) -> None:
    """Bring the kept matrix up to date with new rows of ``drop_status``.

    The matrix is kept as one sheet per month. Only the sheets that hold the rows' own
    dates are written anew; applying the same rows again changes nothing.
    """
    table = VersionedTable(spark, root, None)
    sheets = _sheets(table)
    days = sorted(r[0] for r in status.select("day").where("day is not null").distinct().collect())
    for month, found in groupby(days, key=lambda day: day.strftime("%Y-%m")):
        dates = set(found)
        # Vessels without a date belong to every sheet.
        rows = status.where(F.col("day").isNull() | F.col("day").isin(dates)).select(*VESSEL, "Event Date", "Report Status")
        if month in sheets:
            sheet = spark.read.parquet(sheets[month])
            names = [name for name in sheet.columns if name not in VESSEL]
            rows = rows.unionByName(sheet.unpivot(VESSEL, names, "Event Date", "Report Status"))
            dates |= {dt.datetime.strptime(name, "%d-%m-%Y").date() for name in names}
        matrix = status_matrix(rows, sorted(dates))
        VersionedTable(spark, root, matrix.schema).commit(matrix, month)


def read_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The kept matrix with the dates of all sheets, in calendar order."""
    sheets = [spark.read.parquet(path) for _, path in sorted(_sheets(VersionedTable(spark, root, None)).items())]
    matrix = sheets[0]
    for sheet in sheets[1:]:
        matrix = matrix.join(sheet, VESSEL, "full")
    return matrix.fillna(MISSING)


def drop_status(events: DataFrame, fleet: DataFrame, drops: Column) -> DataFrame:
    """What each of the ``drops`` (an array of dates) says about every fleet vessel.

    One row per drop, vessel and event date that the drop holds for the vessel:
    'ok' if a machine reported, else 'missing'. A vessel that the drop doesn't
    hold has one 'missing' row without a date. An event date that can't be read
    becomes null, but the report still counts.
    """
    machines = events.select("drop_date", normalize_imo_text("imo_no").alias("IMONo"),
                             parse_event_date("event_date").alias("day"), "machine_id").distinct()
    reports = machines.groupBy("drop_date", "IMONo", "day").agg(F.count("machine_id").alias("machines"))
    grid = fleet_vessels(fleet).withColumn("drop_date", F.explode(drops))
    ok = F.coalesce(F.col("machines") > 0, F.lit(False))
    return grid.join(reports, ["drop_date", "IMONo"], "left").select(
        "drop_date", "Division", "IMONo", F.col("VesselName").alias("Vessel Name"), "day",
        format_event_date("day").alias("Event Date"), F.coalesce("machines", F.lit(0)).alias("machines"),
        F.when(ok, OK).otherwise(MISSING).alias("Report Status"), (~ok).alias("is_missing"))


def status_snapshots(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """The status report as it stood after each drop: a row per copy and fleet vessel with its 'ok' and missing days.

    A report covers every day that a fleet vessel's row has named so far; a vessel is
    'ok' on a day once a machine row for it has arrived. ``corrected`` counts the days that
    the copy before still had as missing. A copy is dated the day after its drop.
    """
    rows = events.select("drop_date", normalize_imo_text("imo_no").alias("IMONo"), parse_event_date("event_date").alias("day"), "machine_id")
    vessels = fleet_vessels(fleet).select("IMONo")
    rows = rows.where("day is not null").join(vessels, "IMONo", "left_semi")
    first = rows.groupBy("IMONo", "day").agg(
        F.min("drop_date").alias("named"), F.min(F.when(F.col("machine_id").isNotNull(), F.col("drop_date"))).alias("ok"))
    # A row per day: the calendar bounds it.
    days = first.groupBy("day").agg(F.min("named").alias("named"))
    drops = events.select(F.sort_array(F.collect_set("drop_date"))).scalar()
    reports = first.where("ok is not null").drop("named").join(days, "day").groupBy("IMONo").agg(
        F.collect_list(F.struct("day", "named", "ok")).alias("reports"))
    copies = vessels.join(reports, "IMONo", "left").select(
        "IMONo", F.coalesce("reports", F.array()).alias("reports"), F.explode(drops).alias("drop"),
        days.select(F.sort_array(F.collect_list(F.struct("day", "named")))).scalar().alias("days"))
    covered = F.filter("days", lambda x: x.named <= F.col("drop")).day
    ok = F.filter("reports", lambda x: x.ok <= F.col("drop")).day
    corrected = F.size(F.filter("reports", lambda x: (x.ok == F.col("drop")) & (x.named < F.col("drop"))))
    return copies.select(F.date_add("drop", 1).alias("snapshot_date"), "IMONo", F.sort_array(ok).alias("ok"),
                         F.array_except(covered, ok).alias("missing"), corrected.alias("corrected"))


def keep_status_snapshots(spark: SparkSession, events: DataFrame, fleet: DataFrame, root: str) -> DataFrame:
    """Keep a dated copy of the status report after every drop, and count each copy's days.

    A copy that is already kept never changes.
    """
    log = AppendLog(spark, root, STATUS_SNAPSHOT)
    dates = [r[0] for r in events.select(F.date_add("drop_date", 1)).distinct().collect() if r[0] is not None]
    log.append_keyed(status_snapshots(events, fleet), "snapshot_date", partition_by=["snapshot_date"], keys=dates)
    return log.read().groupBy("snapshot_date").agg(
        F.max(F.size("ok") + F.size("missing")).cast("long").alias("days"), F.sum(F.size("ok")).alias("ok_days"),
        F.sum(F.size("missing")).alias("missing_days"), F.sum("corrected").alias("corrected_days"))


def missing_report_history(spark: SparkSession, events: DataFrame, fleet: DataFrame, history_root: str) -> DataFrame:
    """Append the status rows of every drop not yet in the history; return the whole history."""
    log = AppendLog(spark, history_root, STATUS_HISTORY)
    drops = F.lit([r[0] for r in events.select("drop_date").distinct().collect() if r[0] is not None]).cast("array<date>")
    log.append_keyed(drop_status(events, fleet, drops), "drop_date")
    return log.read()


# ---------------------------------------------------- (spark, root) entries

def run_fleet_silent_vessels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fleet_silent_vessels(t.fleet, t.consumption_events)


def run_monthly_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_missing_rate(t.fleet, t.consumption_events)


def run_missing_report_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """The status of every fleet vessel in every drop of the feed, kept as a table."""
    t = Tables(spark, root)
    return missing_report_history(spark, t.consumption_events, t.fleet, history_root or new_work_dir(spark, "status_history"))


def run_status_report_snapshots(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """The status report after every drop of the feed, kept as dated copies and counted."""
    t = Tables(spark, root)
    return keep_status_snapshots(spark, t.consumption_events, t.fleet, snapshot_root or new_work_dir(spark, "status_snapshots"))


def run_missing_report_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_report_matrix(t.consumption_events, t.fleet)
