"""Reports that bring the sources together per vessel: its identity, its month, and the fleet's activity over any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import EVENT_DATE_OUT_PATTERN, month_start
from tidewater.functions.ids import imo_number
from tidewater.operators.consumption import boiler_history
from tidewater.operators.hours import kept_reports
from tidewater.plans.compliance import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, MISSING, calendar, reported_days, vessel_day_status
from tidewater.plans.reports import cylinder_oil_consumed, monthly_propelling_hours
from tidewater.session import new_work_dir
from tidewater.sources.tables import Tables

# Lengths in days of the periods that the activity report covers.
PERIOD_DAYS = (7, 28, 91)
# Sizes of the daily sketches: about 0.8 % standard error of distinct counts, and 0.4 % of ranks.
DISTINCT_LOG_SIZE = 14
RANK_SIZE = 800


def _plain_name(c: str) -> Column:
    """A name in upper case, trimmed, with single spaces inside."""
    return F.trim(F.regexp_replace(F.upper(c), r"\s+", " "))


def vessel_identities(vessel_info: DataFrame, fleet: DataFrame, events: DataFrame) -> DataFrame:
    """One row per IMO number known to any source, with all names, the feed's vessel ids and the rows to mend.

    A vessel id of the feed belongs to the number that most of its rows carry, the
    smallest on a tie; its other rows need mending.
    """
    rows = events.where("vessel_id is not null").groupBy("vessel_id", imo_number("imo_no").alias("number"), _plain_name("vessel_name").alias("name"))
    rows = rows.agg(F.count("*").alias("n"))
    votes = rows.where("number is not null").groupBy("vessel_id", "number").agg(F.sum("n").alias("n"))
    owners = votes.groupBy("vessel_id").agg(F.max_by("number", F.struct("n", -F.col("number"))).alias("imono"))
    feed = rows.join(owners, "vessel_id").select(
        "imono", "name", "vessel_id", F.when(F.col("number").eqNullSafe(F.col("imono")), 0).otherwise(F.col("n")).alias("mended"))
    registry = vessel_info.select("imono", _plain_name("vesselname").alias("name"), F.lit(True).alias("registry"))
    listed = fleet.select(imo_number("IMONo").alias("imono"), _plain_name("VesselName").alias("name"), F.lit(True).alias("fleet"))
    known = feed.unionByName(registry, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    return known.where("imono is not null").groupBy("imono").agg(
        F.sort_array(F.collect_set("name")).alias("names"), F.sort_array(F.collect_set("vessel_id")).alias("vessel_ids"),
        F.count_if(F.coalesce("registry", F.lit(False))).alias("registry"), F.count_if(F.coalesce("fleet", F.lit(False))).alias("fleet"),
        F.coalesce(F.sum("mended"), F.lit(0)).alias("mended_rows")).select(
        "imono", "names", "vessel_ids", (F.col("registry") > 0).alias("in_registry"), (F.col("fleet") > 0).alias("in_fleet"), "mended_rows")


def vessel_month_report(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame, vessel_info: DataFrame,
                        events: DataFrame, fleet: DataFrame, first_day: str = DEFAULT_FIRST_DAY, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Propelling hours, cylinder oil, boiler consumption and days without a report, per vessel and month.

    Fleet vessels have a row for every month from ``first_day`` to ``last_day``; other
    vessels and months have one where a source knows them.
    """
    day = F.to_date("event_date", EVENT_DATE_OUT_PATTERN)
    boiler = boiler_history(events).groupBy(imo_number("imo_no").alias("imono"), month_start(day).alias("month")).agg(
        F.count("*").alias("boiler_rows"), F.avg("oil_consumption_rate").alias("avg_boiler_rate"))
    status = vessel_day_status(fleet, reported_days(events), calendar(first_day, last_day))
    missing = status.groupBy(imo_number("IMONo").alias("imono"), month_start("day").alias("month")).agg(
        F.count_if(F.col("Report Status") == MISSING).alias("missing_days"))
    parts = [monthly_propelling_hours(noon_reports).select("imono", "month", "prop_hours"),
             cylinder_oil_consumed(noon_reports, engine_info, feed_rate).select("imono", "month", "oil_kg"), boiler, missing]
    # Every part has one row per vessel and month, so the maximum only brings them together.
    values = ["prop_hours", "oil_kg", "boiler_rows", "avg_boiler_rate", "missing_days"]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    months = together.where("imono is not null and month is not null").groupBy("imono", "month").agg(*[F.max(c).alias(c) for c in values])
    names = vessel_info.groupBy("imono").agg(F.min("vesselname").alias("vesselname"))
    divisions = fleet.groupBy(imo_number("IMONo").alias("imono")).agg(F.min("Division").alias("Division"))
    return months.join(names, "imono", "left").join(divisions, "imono", "left").fillna(0, ["boiler_rows"]).select(
        "imono", "month", "vesselname", "Division", *values)


def daily_summaries(noon_reports: DataFrame, events: DataFrame) -> DataFrame:
    """One row per day with what any longer period needs: counts, and sketches of the vessels and boiler rates."""
    reports = kept_reports(noon_reports).where("reporttime is not null").groupBy(F.to_date("reporttime").alias("day")).agg(
        F.count("*").alias("reports"), F.hll_sketch_agg("imono", F.lit(DISTINCT_LOG_SIZE)).alias("vessels"))
    rates = boiler_history(events).select(F.to_date("event_date", EVENT_DATE_OUT_PATTERN).alias("day"), "oil_consumption_rate").dropna()
    rates = rates.groupBy("day").agg(
        F.count("*").alias("rates"), F.kll_sketch_agg_double("oil_consumption_rate", F.lit(RANK_SIZE)).alias("levels"))
    return reports.join(rates, "day", "full")


def activity_over_periods(summaries: DataFrame, first_end: str = DEFAULT_FIRST_DAY, last_end: str = DEFAULT_LAST_DAY,
                          lengths: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """Reports, distinct vessels and typical boiler rates of every period of ``lengths`` days ending from ``first_end`` to ``last_end``.

    Only the daily summaries are read. Distinct vessels and the rates' median and 90th
    percentile are estimates, the counts are exact.
    """
    spark = summaries.sparkSession
    ends = spark.range(1).select(F.explode(calendar(first_end, last_end)).alias("end_date"))
    periods = ends.withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths])))
    days = periods.withColumn("day", F.explode(F.sequence(F.date_sub("end_date", F.col("length") - 1), F.col("end_date"))))
    merged = days.join(summaries, "day", "left").groupBy("end_date", "length").agg(
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"), F.hll_union_agg("vessels").alias("vessels"),
        F.coalesce(F.sum("rates"), F.lit(0)).alias("rates"), F.kll_merge_agg_double("levels").alias("levels"))
    quantiles = [F.when(F.col("rates") > 0, F.kll_sketch_get_quantile_double("levels", F.lit(rank))).alias(name)
                 for name, rank in (("p50", 0.5), ("p90", 0.9))]
    vessels = F.when(F.col("reports") > 0, F.hll_sketch_estimate("vessels")).otherwise(0)
    return merged.select("end_date", "length", "reports", vessels.alias("vessels_approx"), "rates", *quantiles)


# ---------------------------------------------------- (spark, root) entries

def run_vessel_identities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vessel_identities(t.vessel_info, t.fleet, t.consumption_events)


def run_vessel_month_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vessel_month_report(t.noon_reports, t.engine_info, t.feed_rate, t.vessel_info, t.consumption_events, t.fleet)


def run_fleet_activity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Activity over all periods, from daily summaries that are stored first."""
    t = Tables(spark, root)
    path = new_work_dir(spark, "daily_summaries")
    daily_summaries(t.noon_reports, t.consumption_events).write.parquet(path)
    return activity_over_periods(spark.read.parquet(path))
