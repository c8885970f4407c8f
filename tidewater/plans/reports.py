"""Reports over the noon reports and their hours: activity, engine output, feed
rates, cylinder oil, and audits of the report table before extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start, parse_event_date
from tidewater.functions.ids import imo_number
from tidewater.operators.hours import KEPT_EVENT_TYPES, kept_reports
from tidewater.operators.joins import VESSEL_CODE_SPECS, broadcast_if_small, never_broadcast
from tidewater.operators.sequence import chunked_lag, day_chunk
from tidewater.plans.cylinder_oil import propelling_hours_full
from tidewater.schemas import NOON_REPORTS
from tidewater.sources.files import read_id_slices
from tidewater.sources.tables import Tables, table_path

AT_SEA = 3
# A feed reading this close to a report (either side) counts as a near miss.
NEAR_MISS_SECONDS = 120
LEADERBOARD_SIZE = 20
FIRST_DAY = "2026-07-01"
LAST_DAY = "2026-12-31"


def _timed_kept(noon_reports: DataFrame) -> DataFrame:
    return kept_reports(noon_reports).where(F.col("reporttime").isNotNull())


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


# ----------------------------------------------------------- activity

def daily_reporting_vessels(noon_reports: DataFrame) -> DataFrame:
    """Distinct vessels and reports per report day (vessel-days combined first)."""
    per_vessel = (_timed_kept(noon_reports)
                  .groupBy(F.to_date("reporttime").alias("report_date"), "imono")
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_vessel.groupBy("report_date").agg(F.count(F.lit(1)).alias("vessels"),
                                                 F.sum("n").alias("reports"))


def approx_daily_reporting_vessels(noon_reports: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the distinct reporting vessels per day (1% target error)."""
    return (_timed_kept(noon_reports).groupBy(F.to_date("reporttime").alias("report_date"))
            .agg(F.approx_count_distinct("imono", 0.01).alias("vessels_approx")))


def propelling_share_monthly(noon_reports: DataFrame) -> DataFrame:
    at_sea = (F.col("spantype") == AT_SEA).cast("long")
    agg = (_timed_kept(noon_reports).groupBy("imono", month_start("reporttime").alias("month"))
           .agg(F.count(F.lit(1)).alias("reports"), F.coalesce(F.sum(at_sea), F.lit(0)).alias("at_sea")))
    return agg.withColumn("share", F.col("at_sea") / F.col("reports"))


def engine_output_daily(noon_reports: DataFrame, engine_info: DataFrame) -> DataFrame:
    """Mean main-engine output per vessel and day at sea (inner join; repeats multiply)."""
    sea = _timed_kept(noon_reports).where(F.col("spantype") == AT_SEA).select("eventid", "imono", "reporttime")
    joined = sea.join(never_broadcast(engine_info.select("eventid", "aveoutput")), "eventid")
    agg = joined.groupBy("imono", F.to_date("reporttime").alias("report_date")).agg(
        F.avg("aveoutput").alias("avg_output"), F.count("aveoutput").alias("readings"))
    return agg.where(F.col("readings") > 0)


# -------------------------------------------------------------- hours

def _hours_timed(noon_reports: DataFrame) -> DataFrame:
    return propelling_hours_full(noon_reports).where(F.col("reporttime").isNotNull())


def daily_propelling_hours(noon_reports: DataFrame) -> DataFrame:
    return (_hours_timed(noon_reports).groupBy("imono", F.to_date("reporttime").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("NewPropHours").alias("prop_hours")))


def monthly_propelling_hours(noon_reports: DataFrame) -> DataFrame:
    """Hours per vessel and month, with the running total on the month's last report."""
    h = _hours_timed(noon_reports)
    return h.groupBy("imono", month_start("reporttime").alias("month")).agg(
        F.sum("NewPropHours").alias("prop_hours"),
        F.max_by("CumuPropHours", F.struct("reporttime", "eventid")).alias("cumu_at_month_end"))


def vessel_hours_leaderboard(noon_reports: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``size`` vessels with the most propelling hours (a top-k report)."""
    totals = propelling_hours_full(noon_reports).groupBy("imono").agg(F.sum("NewPropHours").alias("total_hours"))
    top = totals.orderBy(F.desc("total_hours"), F.asc("imono")).limit(size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("total_hours"), F.asc("imono"))))
    return ranked.select("rank", "imono", "total_hours")


def propelling_hours_by_vessel_kind(noon_reports: DataFrame, vessel_info: DataFrame,
                                    code_master: DataFrame) -> DataFrame:
    """Monthly hours and vessels per decoded vessel kind; a vessel with several
    kind titles counts once per title, one with none under a null kind."""
    code_col, domain, _ = VESSEL_CODE_SPECS[0]
    titles = code_master.where(F.col("itemno") == domain).select(
        F.col("value").alias(code_col), F.col("title").alias("VesselKind"))
    kinds = vessel_info.select("imono", code_col).join(broadcast_if_small(titles), code_col).select("imono", "VesselKind")
    h = _hours_timed(noon_reports).select("imono", "reporttime", "NewPropHours")
    joined = h.join(broadcast_if_small(kinds), "imono", "left")
    per_vessel = joined.groupBy("VesselKind", month_start("reporttime").alias("month"), "imono").agg(
        F.sum("NewPropHours").alias("h"))
    return per_vessel.groupBy("VesselKind", "month").agg(
        F.count(F.lit(1)).alias("vessels"), F.sum("h").alias("prop_hours"))


def _lubricated_hours(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame) -> DataFrame:
    """Propelling hours with the engine output of the report and the feed rate at its exact time."""
    h = _hours_timed(noon_reports).select("eventid", "imono", "reporttime", "NewPropHours")
    return (h.join(never_broadcast(engine_info.select("eventid", "aveoutput")), "eventid")
             .join(never_broadcast(feed_rate.select("imono", "reporttime", "qa")), ["imono", "reporttime"]))


def cylinder_oil_consumed(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame) -> DataFrame:
    """Cylinder oil (kg) per vessel and month: feed rate x engine output x propelling hours / 1000."""
    joined = _lubricated_hours(noon_reports, engine_info, feed_rate)
    oil = F.col("qa") * F.col("aveoutput") * F.col("NewPropHours") / F.lit(1000.0)
    return joined.groupBy("imono", month_start("reporttime").alias("month")).agg(
        F.sum(oil).alias("oil_kg"), F.count(F.lit(1)).alias("rows"))


def feed_rate_peer_comparison(noon_reports: DataFrame, engine_info: DataFrame, feed_rate: DataFrame,
                              vessel_info: DataFrame, code_master: DataFrame) -> DataFrame:
    """Each vessel's monthly feed rate against the median of vessels with the same engine maker.

    A ratio well above 1 points to over-lubrication.  Rates are weighted by the
    energy produced.  A vessel whose maker has several titles counts under each;
    vessels without a known maker and months without energy are left out.
    """
    energy = F.col("aveoutput") * F.col("NewPropHours")
    rows = _lubricated_hours(noon_reports, engine_info, feed_rate).where(
        F.col("qa").isNotNull() & F.col("aveoutput").isNotNull())
    per_vessel = (rows.groupBy("imono", month_start("reporttime").alias("month"))
                      .agg(F.sum(energy).alias("energy_kwh"), F.sum(F.col("qa") * energy).alias("oil_g"))
                      .where(F.col("energy_kwh") > 0)
                      .withColumn("feed_rate", F.col("oil_g") / F.col("energy_kwh")))
    titles = code_master.where(F.col("itemno") == "ME_MAKER").select(
        F.col("value").alias("mename"), F.col("title").alias("ME_Name"))
    makers = vessel_info.select("imono", "mename").join(titles, "mename").select("imono", "ME_Name").distinct()
    listed = per_vessel.join(makers, "imono")
    peers = listed.groupBy("ME_Name", "month").agg(
        F.count(F.lit(1)).alias("peers"), F.median("feed_rate").alias("peer_rate"))
    return listed.join(peers, ["ME_Name", "month"]).select(
        "ME_Name", "month", "imono", "energy_kwh", "feed_rate", "peers", "peer_rate",
        F.when(F.col("peer_rate") != 0, F.col("feed_rate") / F.col("peer_rate")).alias("ratio"))


def spantype_transitions(noon_reports: DataFrame) -> DataFrame:
    return (propelling_hours_full(noon_reports).groupBy("LastSpanType", "spantype")
            .agg(F.count(F.lit(1)).alias("transitions")))


# -------------------------------------------------------------- feed rate

def _sea_reports(noon_reports: DataFrame) -> DataFrame:
    return _timed_kept(noon_reports).where(F.col("spantype") == AT_SEA)


def feed_rate_coverage(noon_reports: DataFrame, feed_rate: DataFrame) -> DataFrame:
    """Share of at-sea reports per vessel with a feed reading at exactly the report time."""
    keys = feed_rate.select("imono", "reporttime").distinct().withColumn("hit", F.lit(1))
    marked = _sea_reports(noon_reports).select("imono", "reporttime").join(never_broadcast(keys), ["imono", "reporttime"], "left")
    agg = marked.groupBy("imono").agg(F.count(F.lit(1)).alias("sea_reports"),
                                      F.count("hit").alias("matched"))
    return agg.withColumn("share", F.col("matched") / F.col("sea_reports"))


def feed_rate_near_miss(noon_reports: DataFrame, feed_rate: DataFrame,
                        window_seconds: int = NEAR_MISS_SECONDS) -> DataFrame:
    """Reports without an exact-time feed reading but with one within the window.

    A range join as an equi-join: readings are bucketed by ``window_seconds``;
    each report looks only in the three buckets that can hold a reading within
    the window, so no pair farther apart is ever formed.
    """
    width = window_seconds * 1_000_000
    reports = kept_reports(noon_reports).where(F.col("reporttime").isNotNull()).select(
        "eventid", "imono", "reporttime", _micros("reporttime").alias("r_us"))
    reports = reports.withColumn("bucket", F.explode(F.sequence(
        F.floor((F.col("r_us") - width) / width), F.floor((F.col("r_us") + width) / width))))
    readings = feed_rate.select(F.col("imono"), F.col("reporttime").alias("nearest_time"), "qa",
                                _micros("reporttime").alias("f_us"))
    readings = readings.withColumn("bucket", F.floor(F.col("f_us") / width))
    pairs = (reports.join(never_broadcast(readings), ["imono", "bucket"])
                    .withColumn("gap_us", F.abs(F.col("f_us") - F.col("r_us")))
                    .where(F.col("gap_us") <= width))
    per_time = pairs.groupBy("eventid", "imono", "reporttime", "nearest_time", "gap_us").agg(
        F.min("qa").alias("qa"))
    best = per_time.groupBy("eventid", "imono", "reporttime").agg(
        F.min(F.struct("gap_us", "nearest_time", "qa")).alias("b"))
    return (best.where(F.col("b.gap_us") > 0)
                .select("eventid", "imono", "reporttime", F.col("b.nearest_time").alias("nearest_time"),
                        (F.col("b.gap_us") / 1_000_000).cast("bigint").alias("gap_seconds"),
                        F.col("b.qa").alias("qa")))


# ----------------------------------------------------------------- audits

def engine_fanout_audit(engine_info: DataFrame, noon_reports: DataFrame) -> DataFrame:
    """Events with more than one engine reading, and whether the event exists."""
    fan = (engine_info.groupBy("eventid").agg(F.count(F.lit(1)).alias("engine_rows"))
                      .where(F.col("engine_rows") > 1))
    events = noon_reports.select("eventid").distinct().withColumn("in_reports", F.lit(True))
    return (fan.join(events, "eventid", "left")
               .select("eventid", "engine_rows", F.coalesce("in_reports", F.lit(False)).alias("in_reports")))


def unknown_code_audit(vessel_info: DataFrame, code_master: DataFrame) -> DataFrame:
    """Vessel codes the dictionary cannot decode, per domain and code (exact matching)."""
    code_cols = [c for c, _, _ in VESSEL_CODE_SPECS]
    domain_of = F.create_map(*[x for c, d, _ in VESSEL_CODE_SPECS for x in (F.lit(c), F.lit(d))])
    long = (vessel_info.select(*code_cols).unpivot([], code_cols, "code_col", "code")
                       .where(F.col("code").isNotNull())
                       .select(domain_of[F.col("code_col")].alias("domain"), "code"))
    known = code_master.select(F.col("itemno").alias("domain"), F.col("value").alias("code")).distinct()
    unknown = long.join(broadcast_if_small(known), ["domain", "code"], "left_anti")
    return unknown.groupBy("domain", "code").agg(F.count(F.lit(1)).alias("vessels"))


def unregistered_reporting_vessels(noon_reports: DataFrame, vessel_info: DataFrame) -> DataFrame:
    per_vessel = (noon_reports.where(F.col("imono").isNotNull()).groupBy("imono")
                  .agg(F.count(F.lit(1)).alias("reports"), F.min("reporttime").alias("first_report"),
                       F.max("reporttime").alias("last_report")))
    registry = vessel_info.select("imono").distinct()
    return per_vessel.join(registry, "imono", "left_anti").select("imono", "reports", "first_report", "last_report")


def report_gap_per_vessel(noon_reports: DataFrame) -> DataFrame:
    """Longest silence between consecutive distinct report times of each vessel."""
    times = (noon_reports.where(F.col("imono").isNotNull() & F.col("reporttime").isNotNull())
                         .select("imono", "reporttime").distinct()
                         .withColumn("chunk", day_chunk("reporttime", "imono")))
    lagged = chunked_lag(times, ["imono"], [F.asc("reporttime")], ["reporttime"], "chunk",
                         "reporttime", "prev_time")
    gaps = lagged.withColumn("gap_us", _micros("reporttime") - _micros("prev_time"))
    agg = gaps.groupBy("imono").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(F.when(F.col("gap_us").isNotNull(), F.struct((-F.col("gap_us")).alias("neg"), "prev_time"))).alias("g"))
    return (agg.where(F.col("reports") >= 2)
               .select("imono", "reports", (-F.col("g.neg") / F.lit(3.6e9)).alias("max_gap_hours"),
                       F.col("g.prev_time").alias("gap_start")))


def duplicate_submissions(noon_reports: DataFrame) -> DataFrame:
    keys = ["imono", "reporttime", "eventtype", "spantype", "spantime"]
    grouped = (noon_reports.where(F.col("imono").isNotNull() & F.col("reporttime").isNotNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("eventid").alias("first_eventid"),
                                   F.max("eventid").alias("last_eventid")))
    return grouped.where(F.col("copies") > 1)


VALIDATION_RULES = ["imono_null", "reporttime_null", "spantime_null", "spantype_null",
                    "spantype_unknown", "eventtype_not_numeric", "updated_before_report"]


def noon_report_validation(noon_reports: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (zeros included), in one pass."""
    c = F.col
    rules = {
        "imono_null": c("imono").isNull(),
        "reporttime_null": c("reporttime").isNull(),
        "spantime_null": c("spantime").isNull(),
        "spantype_null": c("spantype").isNull(),
        "spantype_unknown": c("spantype").isNotNull() & ~c("spantype").isin(1, 2, 3, 4),
        "eventtype_not_numeric": ~F.coalesce(c("eventtype").rlike("^[0-9]+$"), F.lit(False)),
        "updated_before_report": F.coalesce(c("updatedtime") < c("reporttime"), F.lit(False)),
    }
    counts = noon_reports.agg(*[F.count(F.when(rules[r], F.lit(1))).alias(r) for r in VALIDATION_RULES])
    return counts.unpivot([], VALIDATION_RULES, "rule", "rows")


def noon_report_dedup(noon_reports: DataFrame) -> DataFrame:
    """One row per vessel, time and type: the latest written, ties to the greatest event id."""
    keys = ["imono", "reporttime", "eventtype"]
    rows = noon_reports.where(F.col("imono").isNotNull() & F.col("reporttime").isNotNull())
    best = F.max(F.struct("updatedtime", "eventid", "spantime", "spantype"))
    picked = rows.groupBy(*keys).agg(best.alias("b"))
    return picked.select(F.col("b.eventid").alias("eventid"), "imono", "eventtype", "reporttime",
                         F.col("b.spantime").alias("spantime"), F.col("b.spantype").alias("spantype"),
                         F.col("b.updatedtime").alias("updatedtime"))


def late_report_audit(noon_reports: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Reports written too late for any daily extract with a ``lookback_days`` window."""
    rows = noon_reports.where(F.col("eventtype").isin(*KEPT_EVENT_TYPES) & F.col("reporttime").isNotNull())
    late = F.datediff(F.to_date("updatedtime"), F.to_date("reporttime"))
    return (rows.withColumn("days_late", late.cast("int"))
                .where(F.col("days_late") >= lookback_days)
                .select("eventid", "imono", "reporttime", "updatedtime", "days_late"))


def report_source_reconciliation(noon_reports: DataFrame, events: DataFrame,
                                 first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Vessel-days seen by only one of the two feeds."""
    in_range = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    noon = (_timed_kept(noon_reports).select("imono", F.to_date("reporttime").alias("day"))
            .where(in_range).distinct().withColumn("n", F.lit(True)))
    cons = (events.select(imo_number("imo_no").alias("imono"), parse_event_date("event_date").alias("day"))
            .where(F.col("imono").isNotNull() & in_range).distinct().withColumn("c", F.lit(True)))
    both = noon.join(cons, ["imono", "day"], "full")
    return (both.where(F.col("n").isNull() | F.col("c").isNull())
                .select("imono", "day", F.when(F.col("c").isNull(), F.lit("noon_only"))
                        .otherwise(F.lit("consumption_only")).alias("source")))


# ---------------------------------------------------- (spark, root) entries

def _t(spark, root):
    return Tables(spark, root)


def run_daily_reporting_vessels(spark: SparkSession, root: str) -> DataFrame:
    return daily_reporting_vessels(_t(spark, root).noon_reports)


def run_approx_daily_reporting_vessels(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_reporting_vessels(_t(spark, root).noon_reports)


def run_propelling_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return propelling_share_monthly(_t(spark, root).noon_reports)


def run_engine_output_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return engine_output_daily(t.noon_reports, t.engine_info)


def run_daily_propelling_hours(spark: SparkSession, root: str) -> DataFrame:
    return daily_propelling_hours(_t(spark, root).noon_reports)


def run_monthly_propelling_hours(spark: SparkSession, root: str) -> DataFrame:
    return monthly_propelling_hours(_t(spark, root).noon_reports)


def run_vessel_hours_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return vessel_hours_leaderboard(_t(spark, root).noon_reports)


def run_propelling_hours_by_vessel_kind(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return propelling_hours_by_vessel_kind(t.noon_reports, t.vessel_info, t.code_master)


def run_cylinder_oil_consumed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cylinder_oil_consumed(t.noon_reports, t.engine_info, t.feed_rate)


def run_feed_rate_peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feed_rate_peer_comparison(t.noon_reports, t.engine_info, t.feed_rate, t.vessel_info, t.code_master)


def run_spantype_transitions(spark: SparkSession, root: str) -> DataFrame:
    return spantype_transitions(_t(spark, root).noon_reports)


def run_feed_rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feed_rate_coverage(t.noon_reports, t.feed_rate)


def run_feed_rate_near_miss(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feed_rate_near_miss(t.noon_reports, t.feed_rate)


def run_engine_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return engine_fanout_audit(t.engine_info, t.noon_reports)


def run_unknown_code_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return unknown_code_audit(t.vessel_info, t.code_master)


def run_unregistered_reporting_vessels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return unregistered_reporting_vessels(t.noon_reports, t.vessel_info)


def run_report_gap_per_vessel(spark: SparkSession, root: str) -> DataFrame:
    return report_gap_per_vessel(_t(spark, root).noon_reports)


def run_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_submissions(_t(spark, root).noon_reports)


def run_noon_report_validation(spark: SparkSession, root: str) -> DataFrame:
    return noon_report_validation(_t(spark, root).noon_reports)


def run_noon_report_dedup(spark: SparkSession, root: str) -> DataFrame:
    return noon_report_dedup(_t(spark, root).noon_reports)


def run_late_report_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_report_audit(_t(spark, root).noon_reports)


def run_report_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return report_source_reconciliation(t.noon_reports, t.consumption_events)


def run_noon_reports_partitioned_read(spark: SparkSession, root: str, slices: int = 8) -> DataFrame:
    """The report table read as id-range slices; every row exactly once."""
    return read_id_slices(spark, table_path(root, "noon_reports"), NOON_REPORTS, "eventid", slices)
