"""Boiler job and consumption-feed reports.

The boiler job validates the consumption feed, cleans each drop, keeps the
auxiliary boiler while propelling and appends it to a typed history with one
commit record per drop date, so rerunning a drop adds nothing.
The reports below aggregate that history or audit the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewater.functions.dates import business_date, format_utc_instant, month_start, parse_event_date, parse_offset_timestamp
from tidewater.functions.flags import flag_to_int
from tidewater.operators.consumption import (
    BOILER_MACHINE,
    BOILER_MINIMUMS,
    SOURCE_COLUMNS,
    boiler_history,
    cast_audit,
    latest_per_key,
    quarantine_split,
)
from tidewater.operators.sequence import exact_median
from tidewater.schemas import BOILER_HISTORY, CONSUMPTION_EVENTS, FLAG_COLUMNS
from tidewater.session import new_work_dir
from tidewater.sources.files import archive_batch, read_csv_by_header, write_csv
from tidewater.sources.history import AppendLog, VersionedTable
from tidewater.sources.tables import Tables

DEFAULT_RUN_DATE = "2027-01-01"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).consumption_events


# ------------------------------------------------------------- histories

class BadValues(ValueError):
    """Raised when the feed holds values the typed history cannot accept."""


def boiler_job(spark: SparkSession, events: DataFrame, history_root: str,
               on_error: str = "null") -> tuple[list, DataFrame]:
    """The boiler job over the drops in ``events``.

    1. Validate every cast on the raw feed, before any filter, and report the
       bad values per column (``on_error='fail'`` stops the run if there are any;
       ``'null'`` turns them into nulls).
    2. Clean the boiler rows while propelling and append each drop not yet in
       the typed history (one commit record per drop date), so rerunning a drop
       adds nothing.
    Returns the audit rows and the whole history.
    """
    audit = cast_audit(events).collect()
    if on_error == "fail" and any(r["bad_rows"] for r in audit):
        raise BadValues({r["column_name"]: r["bad_rows"] for r in audit if r["bad_rows"]})
    log = AppendLog(spark, history_root, BOILER_HISTORY)
    log.append_keyed(boiler_history(events), "drop_date", partition_by=["drop_date"])
    return audit, log.read()


def run_boiler_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Cleaned auxiliary-boiler rows while propelling, appended from every drop."""
    _, history = boiler_job(spark, _events(spark, root), history_root or new_work_dir(spark, "boiler_history"))
    return history


def boiler_report(history: DataFrame, *keys: str) -> DataFrame:
    """The report for the fleet's staff: one row per history row, with the number of
    generators in use (an unknown flag counts as off) and the event time as UTC text.
    Columns named in ``keys`` come first, under their own names."""
    generators = sum((F.coalesce(F.col(c), F.lit(0)) for c in FLAG_COLUMNS), F.lit(0))
    return history.select(
        *keys, F.col("voyage_no").alias("VoyageNo"), F.col("division_name").alias("Division"), F.col("imo_no").alias("IMONo"),
        F.col("vessel_name").alias("VesselName"), format_utc_instant("event_datetime").alias("EventDateTime"),
        F.col("event_date").alias("Event Date"), F.col("event_name").alias("EventName"), F.col("span_name").alias("SpanName"),
        F.col("span_time2").alias("Span Time"), F.col("seawater_temperature").alias("SeawaterTemperature"),
        F.col("machine_name").alias("Machine Name"), generators.alias("Dg Using"), F.col("ave_output").alias("AveOutput"),
        F.col("oil_name").alias("Oil Name"), F.col("oil_consumption_rate").alias("OilConsumptionRate"))


def run_boiler_report(spark: SparkSession, root: str) -> DataFrame:
    """The boiler report over every drop of the feed."""
    return boiler_report(boiler_history(_events(spark, root)))


def run_boiler_threshold_history(spark: SparkSession, root: str) -> DataFrame:
    """Boiler history above the strict temperature, output and rate minimums."""
    return boiler_history(_events(spark, root), BOILER_MINIMUMS)


def boiler_history_merge(events: DataFrame) -> DataFrame:
    """Boiler rows keyed by event, machine and oil; the latest drop wins."""
    rows = boiler_history(events).where(F.col("event_id").isNotNull() & F.col("machine_id").isNotNull())
    return latest_per_key(rows, ["event_id", "machine_id", "oil_name"], "drop_date")


def merge_drops(spark: SparkSession, events: DataFrame, table_root: str) -> DataFrame:
    """Upsert the cleaned boiler rows of ``events`` into the keyed table at
    ``table_root``: per (event, machine, oil) the row of the latest drop wins.
    Replaying a drop picks the same rows again, so the table does not change."""
    table = VersionedTable(spark, table_root, BOILER_HISTORY)
    current = table.latest()
    incoming = boiler_history(events).where(F.col("event_id").isNotNull() & F.col("machine_id").isNotNull())
    both = table.read(current).unionByName(incoming) if current else incoming
    merged = latest_per_key(both, ["event_id", "machine_id", "oil_name"], "drop_date")
    return table.read(table.commit(merged, None, current))


def run_boiler_history_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The keyed boiler table after merging every drop of the feed."""
    return merge_drops(spark, _events(spark, root), table_root or new_work_dir(spark, "boiler_keyed"))


# ------------------------------------------------------------ validation

def run_consumption_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    return cast_audit(_events(spark, root))


def quarantine_job(events: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rows with bad values, with their reason, to their own table and
    return the other rows unchanged for the next step."""
    good, bad = quarantine_split(events)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


def run_consumption_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """The quarantined rows, read back from their table."""
    path = quarantine_path or new_work_dir(spark, "consumption_quarantine")
    quarantine_job(_events(spark, root), path)
    schema = StructType(CONSUMPTION_EVENTS.fields + [StructField("reason", StringType(), True)])
    return spark.read.schema(schema).parquet(path)


# A task that drops repeated rows holds its distinct rows in memory, about 1 KB each.
DEDUP_ROWS_PER_TASK = 200_000
# Spark writes a shuffle of up to 200 partitions straight to disk; for more, it gathers each
# input split in memory. So only feeds that need it to keep tasks at 2 million rows get more.
DIRECT_PARTITIONS = 200


def distinct_rows(events: DataFrame, rows_per_task: int = DEDUP_ROWS_PER_TASK) -> DataFrame:
    """Distinct rows of the feed, all columns compared.

    Rows are dealt out by their values before any are compared, to as many tasks as their
    number needs; comparing them where they are read would hold whole input splits in memory.
    """
    rows = events.count()
    tasks = max(min(-(-rows // rows_per_task), DIRECT_PARTITIONS), -(-rows // (10 * rows_per_task)),
                events.sparkSession.sparkContext.defaultParallelism)
    return events.repartition(tasks, *events.columns).distinct()


def run_consumption_dedup(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(_events(spark, root))


# --------------------------------------------------------------- voyages

def missing_voyages(active_voyages: DataFrame, events: DataFrame,
                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Active voyages with no consumption event, stamped with the day before the run."""
    seen = events.where(F.col("voyage_id").isNotNull()).select("voyage_id").distinct()
    return (active_voyages.join(seen, "voyage_id", "left_anti")
                          .select("voyage_id", "voyage_no", "status", "vessel_name",
                                  business_date(run_date).alias("Date")))


def run_missing_voyages(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return missing_voyages(t.active_voyages, t.consumption_events, run_date)


def run_distinct_voyages(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).select("voyage_id", "voyage_no", "vessel_id", "vessel_name").distinct()


def voyage_consumption_summary(events: DataFrame) -> DataFrame:
    """Per voyage: distinct events, rows, boiler rows and rate, first and last event time.

    Rows are first combined per (voyage, event), so distinct events are counted
    without expanding the input and a long voyage still aggregates map-side.
    """
    is_boiler = F.col("machine_id") == BOILER_MACHINE
    ts = parse_offset_timestamp("event_datetime")
    per_event = (events.where(F.col("voyage_id").isNotNull())
                 .groupBy("voyage_id", "event_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(is_boiler.cast("long")).alias("boiler_rows"),
                      F.sum(F.when(is_boiler, F.col("oil_consumption_rate"))).alias("rate_sum"),
                      F.count(F.when(is_boiler, F.col("oil_consumption_rate"))).alias("rate_n"),
                      F.min(ts).alias("first_event"),
                      F.max(ts).alias("last_event")))
    per_voyage = per_event.groupBy("voyage_id").agg(
        F.count("event_id").alias("events"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("boiler_rows"), F.lit(0)).alias("boiler_rows"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"))
    return per_voyage.select(
        "voyage_id", "events", "rows", "boiler_rows",
        F.when(F.col("rate_n") > 0, F.col("rate_sum") / F.col("rate_n")).alias("avg_boiler_rate"),
        "first_event", "last_event")


def run_voyage_consumption_summary(spark: SparkSession, root: str) -> DataFrame:
    return voyage_consumption_summary(_events(spark, root))


# ------------------------------------------------------- boiler reports

def _boiler_with_keys(events: DataFrame) -> DataFrame:
    return boiler_history(events).where(F.col("imo_no").isNotNull() & F.col("event_date").isNotNull())


def run_boiler_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    b = _boiler_with_keys(_events(spark, root))
    rate = F.col("oil_consumption_rate")
    return b.groupBy("imo_no", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(rate).alias("avg_rate"), F.max(rate).alias("max_rate"))


def run_consumption_by_machine_oil(spark: SparkSession, root: str) -> DataFrame:
    rate = F.col("oil_consumption_rate")
    return _events(spark, root).groupBy("division_name", "machine_id", "oil_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(rate).alias("rated_rows"), F.avg(rate).alias("avg_rate"))


def top_consuming_vessels(events: DataFrame, top: int = 10, min_rows: int = 5) -> DataFrame:
    """Per month, the ``top`` vessels by mean boiler rate (at least ``min_rows`` rows)."""
    b = _boiler_with_keys(events).where(F.col("oil_consumption_rate").isNotNull())
    month = month_start(F.to_date("event_date", "dd-MM-yyyy"))
    per_vessel = (b.groupBy(month.alias("month"), "imo_no")
                   .agg(F.avg("oil_consumption_rate").alias("avg_rate"), F.count(F.lit(1)).alias("rows"))
                   .where(F.col("rows") >= min_rows))
    w = Window.partitionBy("month").orderBy(F.desc("avg_rate"), F.asc("imo_no"))
    ranked = per_vessel.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "imo_no", "avg_rate", "rows")


def run_top_consuming_vessels(spark: SparkSession, root: str) -> DataFrame:
    return top_consuming_vessels(_events(spark, root))


def consumption_rate_outliers(events: DataFrame, factor: float = 3.0) -> DataFrame:
    """Boiler rows whose rate exceeds ``factor`` times their vessel's exact median."""
    b = boiler_history(events).where(F.col("imo_no").isNotNull())
    rated = b.where(F.col("oil_consumption_rate").isNotNull())
    joined = rated.join(exact_median(rated, "imo_no", "oil_consumption_rate", "median_rate"), "imo_no")
    return (joined.where((F.col("median_rate") > 0)
                         & (F.col("oil_consumption_rate") > F.lit(factor) * F.col("median_rate")))
                  .select("event_id", "imo_no", "event_date", "oil_consumption_rate", "median_rate"))


def run_consumption_rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return consumption_rate_outliers(_events(spark, root))


def run_seawater_temperature_bands(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    b = boiler_history(_events(spark, root)).where(F.col("seawater_temperature").isNotNull())
    band = (F.floor(F.col("seawater_temperature") / F.lit(width)) * F.lit(width)).cast("double")
    return b.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("oil_consumption_rate").alias("avg_rate"),
        F.avg("ave_output").alias("avg_output"))


def run_approx_boiler_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile (rank error well under 1% of the group)."""
    b = boiler_history(_events(spark, root)).where(F.col("oil_consumption_rate").isNotNull())
    q = F.percentile_approx("oil_consumption_rate", [0.5, 0.9], 10000)
    agg = b.groupBy("division_name", "oil_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("division_name", "oil_name", "rows",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def run_approx_events_per_drop(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_id", 0.01).alias("events_approx"),
        F.approx_count_distinct("imo_no", 0.01).alias("vessels_approx"))


def run_generator_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Generator rows (machines 1-4) whose own in-use flag reads 0."""
    ev = _events(spark, root).where(F.col("machine_id").between(1, 4))
    own = F.when(F.col("machine_id") == 1, F.col("is_dg1_used"))
    for k in range(2, 5):
        own = own.when(F.col("machine_id") == k, F.col(f"is_dg{k}_used"))
    flagged = ev.withColumn("flag_text", own)
    return (flagged.where(flag_to_int("flag_text") == 0)
                   .select("event_id", "imo_no", "machine_id", "flag_text", "drop_date"))


# ------------------------------------------------------------ drop audits

def run_late_drop_rows(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root)
    d = parse_event_date("event_date")
    return ev.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.datediff("drop_date", d) > 1, F.lit(1))).alias("late_rows"),
        F.count(F.when(d.isNull(), F.lit(1))).alias("unparsed_rows"))


def event_date_format(c: str = "event_date"):
    """Class of an event-date spelling: 'dd-MM-yyyy', 'yyyy-MM-dd', 'd-M-yyyy' or 'invalid'."""
    col = F.col(c)
    day_first_ok = F.try_to_date(col, "d-M-yyyy").isNotNull()
    return (F.when(col.rlike(r"^\d{2}-\d{2}-\d{4}$") & day_first_ok, F.lit("dd-MM-yyyy"))
             .when(col.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
                   & F.try_to_date(col, "yyyy-M-d").isNotNull(), F.lit("yyyy-MM-dd"))
             .when(col.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$") & day_first_ok, F.lit("d-M-yyyy"))
             .otherwise(F.lit("invalid")))


def run_event_date_format_audit(spark: SparkSession, root: str) -> DataFrame:
    return (_events(spark, root).groupBy("drop_date", event_date_format().alias("format"))
            .agg(F.count(F.lit(1)).alias("rows")))


def archive_drop(events: DataFrame, archive_path: str, run_date: str = DEFAULT_RUN_DATE) -> None:
    """Copy the drop the run consumed (drop_date = run_date - 1) into the archive
    partition ``archive_date = run_date - 1``, replacing that partition only.
    The source is only read; removing it is left to the caller once this returns."""
    day = business_date(run_date)
    archive_batch(events.where(F.col("drop_date") == day), archive_path, "archive_date", day)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with its partition column, source columns first."""
    schema = StructType(CONSUMPTION_EVENTS.fields + [StructField("archive_date", DateType(), True)])
    return spark.read.schema(schema).parquet(archive_path).select(*SOURCE_COLUMNS, "archive_date")


def run_archive_consumption_drop(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                                 archive_path: str | None = None) -> DataFrame:
    path = archive_path or new_work_dir(spark, "consumption_archive")
    archive_drop(_events(spark, root), path, run_date)
    return read_archive(spark, path)



# ------------------------------------------------------------- CSV round trip

def consumption_csv_roundtrip(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Write the boiler history as headed CSV and read it back by header name."""
    write_csv(boiler_history(events), folder)
    return read_csv_by_header(spark, folder, BOILER_HISTORY)


def run_consumption_csv_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return consumption_csv_roundtrip(spark, _events(spark, root),
                                     folder or new_work_dir(spark, "boiler_history_csv"))
