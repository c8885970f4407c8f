"""A watch over silent vessels: noon reports that no consumption rows follow in time.

Reports and consumption drops land as any number of files. A control marker naming a
day closes it: everything written or dropped up to the end of that day has landed. Each
micro-batch reduces what arrived since the last one to vessel-days and keeps these; the
alerts that became due follow from the kept days alone. The alerts are committed last,
so a batch interrupted before that is redone, and no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_event_date
from tidewater.functions.ids import imo_number
from tidewater.schemas import ANSWERED_DAY, CONSUMPTION_EVENTS, NOON_REPORTS, REPORT_DAY, SILENCE_ALERT
from tidewater.sources.history import AppendLog
from tidewater.streaming.markers import read_markers

NOON_REPORT = "5"
# Days that a vessel's consumption rows may take after the day of its noon report.
WAIT_DAYS = 3


def report_days(noon_reports: DataFrame) -> DataFrame:
    """(imono, report_date) of noon reports."""
    rows = noon_reports.where((F.col("eventtype") == NOON_REPORT) & F.col("imono").isNotNull() & F.col("reporttime").isNotNull())
    return rows.select("imono", F.to_date("reporttime").alias("report_date")).distinct()


def answered_days(events: DataFrame) -> DataFrame:
    """(imono, report_date, drop_date) of consumption rows; a drop without readable rows keeps one with nulls."""
    return events.select(imo_number("imo_no").alias("imono"), parse_event_date("event_date").alias("report_date"), "drop_date").distinct()


def due_alerts(reports: DataFrame, answers: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Report days without an answer in time whose last waiting day lies before the latest drop."""
    latest = answers.select(F.max("drop_date")).scalar()
    due = reports.where(F.date_add("report_date", wait_days) < latest).select("imono", "report_date").distinct()
    in_time = answers.where(F.col("drop_date") <= F.date_add("report_date", wait_days))
    silent = due.join(in_time, ["imono", "report_date"], "left_anti")
    return silent.withColumn("alert_date", F.date_add("report_date", wait_days + 1))


def _arrived(column: str, after: str | None, upto: str) -> Column:
    """Whether the column's day lies after one closed day and not after another."""
    found = F.col(column) < F.date_add(F.lit(upto).cast("date"), 1)
    return found if after is None else found & (F.col(column) >= F.date_add(F.lit(after).cast("date"), 1))


def run_silence_watch(spark: SparkSession, reports: str, drops: str, markers: str, state_root: str, checkpoint: str,
                      wait_days: int = WAIT_DAYS, markers_per_batch: int = 1) -> DataFrame:
    """Raise the alerts that the days closed by new markers make due; return all alerts so far."""
    asked = AppendLog(spark, f"{state_root}/report_days", REPORT_DAY)
    answered = AppendLog(spark, f"{state_root}/answered_days", ANSWERED_DAY)
    alerts = AppendLog(spark, f"{state_root}/alerts", SILENCE_ALERT)

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest, done = str(batch.select(F.max("run_date")).first()[0]), max(alerts.committed_keys(), default=None)
        if newest == "None" or (done is not None and newest <= done):
            return
        written = spark.read.schema(NOON_REPORTS).parquet(reports).where(_arrived("updatedtime", done, newest))
        dropped = spark.read.schema(CONSUMPTION_EVENTS).parquet(drops).where(_arrived("drop_date", done, newest))
        asked.append(report_days(written), newest)
        answered.append(answered_days(dropped), newest)
        due = due_alerts(asked.read(), answered.read(), wait_days)
        alerts.append(due.join(alerts.read(), ["imono", "report_date"], "left_anti"), newest)

    query = (read_markers(spark, markers, markers_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return alerts.read()
