"""What a vessel was doing between its reports: passages, the feed rate in force, and the hours that events cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_offset_timestamp
from tidewater.functions.durations import AT_SEA, duration_seconds, seconds_to_hours
from tidewater.operators.hours import kept_reports, report_order
from tidewater.operators.sequence import chunked_running_sum, day_chunk, latest_reading
from tidewater.plans.cylinder_oil import propelling_hours_full
from tidewater.sources.tables import Tables

DAY_MICROS = 24 * 3600 * 1_000_000


def sea_passages(noon_reports: DataFrame) -> DataFrame:
    """One row per unbroken run of a vessel's reports at sea.

    The next report after the run closes the passage: its span still counts towards the
    propelling hours. A passage that no report closes has no end time.
    """
    hours = propelling_hours_full(noon_reports)
    sails, sailed = F.col("spantype").eqNullSafe(AT_SEA), F.col("LastSpanType").eqNullSafe(AT_SEA)
    starts = sails & ~sailed
    near = hours.where(sails | sailed).select(
        "imono", "eventid", "reporttime", day_chunk("reporttime", "eventid").alias("chunk"), starts.alias("starts"),
        starts.cast("long").alias("start"), sails.alias("sails"), duration_seconds("PropHours").alias("seconds"))
    numbered = chunked_running_sum(near, ["imono"], report_order(), "chunk", "start", "passage")
    return numbered.groupBy("imono", "passage").agg(
        F.max(F.when(F.col("starts"), F.col("eventid"))).alias("start_eventid"),
        F.max(F.when(F.col("starts"), F.col("reporttime"))).alias("start_time"),
        F.max(F.when(~F.col("sails"), F.col("reporttime"))).alias("end_time"),
        F.count_if("sails").alias("reports"),
        seconds_to_hours(F.sum("seconds")).alias("prop_hours")).drop("passage")


def feed_rate_in_force(noon_reports: DataFrame, feed_rate: DataFrame) -> DataFrame:
    """Every kept report with a time, and its vessel's latest feed-rate reading at or before that time."""
    reports = kept_reports(noon_reports).where("reporttime is not null").select("eventid", "imono", "reporttime")
    readings = feed_rate.where("qa is not null").groupBy("imono", "reporttime").agg(F.min("qa").alias("FeedRate"))
    found = latest_reading(reports, readings, "imono", "reporttime", "reading")
    return found.select(
        "eventid", "imono", "reporttime", F.col("reading.reporttime").alias("reading_time"), F.col("reading.FeedRate").alias("FeedRate"),
        F.timestamp_diff("SECOND", F.col("reading.reporttime"), F.col("reporttime")).alias("age_seconds"))


def consumption_span_coverage(events: DataFrame) -> DataFrame:
    """Per vessel and UTC day: the event spans that reach into it, their hours, and the hours that at least one covers.

    The machine rows of an event count once. Spans without a readable beginning before
    their end are left out.
    """
    spans = events.where("vessel_id is not null").select(
        "vessel_id", "event_id", F.unix_micros(parse_offset_timestamp("span_time")).alias("start"),
        F.unix_micros(parse_offset_timestamp("event_datetime")).alias("end")).where(F.col("start") < F.col("end")).distinct()
    first, last = F.floor(F.col("start") / DAY_MICROS), F.floor((F.col("end") - 1) / DAY_MICROS)
    cut = spans.withColumn("day", F.explode(F.sequence(first, last))).select(
        "vessel_id", "day", F.greatest("start", F.col("day") * DAY_MICROS).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY_MICROS).alias("end"))
    before = Window.partitionBy("vessel_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.max("end").over(before))
    return cut.withColumn("new", F.greatest(new, F.lit(0))).groupBy("vessel_id", "day").agg(
        F.count("*").alias("spans"),
        (F.sum(F.col("end") - F.col("start")) / 3.6e9).alias("reported_hours"),
        (F.sum("new") / 3.6e9).alias("covered_hours")).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


# ---------------------------------------------------- (spark, root) entries

def run_sea_passages(spark: SparkSession, root: str) -> DataFrame:
    return sea_passages(Tables(spark, root).noon_reports)


def run_feed_rate_in_force(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_rate_in_force(t.noon_reports, t.feed_rate)


def run_consumption_span_coverage(spark: SparkSession, root: str) -> DataFrame:
    return consumption_span_coverage(Tables(spark, root).consumption_events)
