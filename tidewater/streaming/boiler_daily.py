"""The whole boiler job, run once for every complete consumption drop.

A control marker names the day whose drop is complete. The drop is checked and archived
once, and everything else follows from that copy: its bad rows are set aside, the status
history, the boiler history and the boiler report gain its rows, and the sheets of the
vessel-by-date matrix that hold its dates are published anew. A ledger row ends each
run. Every table commits by drop, so a restart finishes what an interrupted run left
and repeats nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewater.operators.consumption import boiler_history, boiler_rows, with_reason
from tidewater.plans.boiler import boiler_report
from tidewater.plans.compliance import OK, drop_status, update_matrix
from tidewater.schemas import BOILER_HISTORY, BOILER_REPORT, BOILER_RUN, CONSUMPTION_EVENTS, STATUS_HISTORY
from tidewater.session import compiled_methods
from tidewater.sources.files import archive_batch
from tidewater.sources.history import AppendLog
from tidewater.streaming.markers import read_markers

QUARANTINE = StructType(CONSUMPTION_EVENTS.fields + [StructField("reason", StringType(), True)])
ARCHIVE = StructType([*QUARANTINE.fields, StructField("business_date", DateType(), True)])
# The report is kept with the drop that each row came from.
REPORT_ROWS = StructType([BOILER_HISTORY["drop_date"], *BOILER_REPORT.fields])


def state_tables(spark: SparkSession, state_root: str) -> dict[str, AppendLog]:
    """The tables that the job appends to, by name."""
    schemas = {"status_history": STATUS_HISTORY, "quarantine": QUARANTINE, "boiler_history": BOILER_HISTORY,
               "boiler_report": REPORT_ROWS, "runs": BOILER_RUN}
    return {name: AppendLog(spark, f"{state_root}/{name}", schema) for name, schema in schemas.items()}


def ledger_rows(checked: DataFrame, status: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``: its rows, bad rows and boiler rows, and the vessels with and without a report."""
    boiler = boiler_rows(checked).groupBy("drop_date").agg(F.count("*").alias("boiler_rows"))
    counts = checked.groupBy("drop_date").agg(F.count("*").alias("rows"), F.count("reason").alias("bad_rows"))
    reported = status.groupBy("drop_date", "IMONo").agg(F.max((F.col("Report Status") == OK).cast("long")).alias("ok"))
    vessels = reported.groupBy("drop_date").agg(F.sum("ok").alias("vessels_ok"), F.sum(1 - F.col("ok")).alias("vessels_missing"))
    joined = days.join(counts, "drop_date", "left").join(boiler, "drop_date", "left").join(vessels, "drop_date", "left")
    return joined.fillna(0)


def read_ledger(runs: DataFrame) -> DataFrame:
    """One row per drop with the boiler rows of it and all earlier drops (the table grows by a row a day)."""
    so_far = F.sum("boiler_rows").over(Window.orderBy("drop_date"))
    return runs.select("drop_date", "rows", "bad_rows", "boiler_rows", so_far.alias("history_rows"), "vessels_ok", "vessels_missing")


def run_boiler_daily(spark: SparkSession, landing: str, markers: str, fleet: DataFrame, state_root: str,
                     checkpoint: str, drops_per_batch: int = 1) -> DataFrame:
    """Process every drop in ``landing`` whose marker is new; return the ledger."""
    tables = state_tables(spark, state_root)
    archive = f"{state_root}/archive"

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = tables["runs"].committed_keys()
        days = sorted({r.run_date for r in batch.select("run_date").distinct().collect() if str(r.run_date) not in done})
        if not days:
            return
        drops = spark.read.schema(CONSUMPTION_EVENTS).parquet(landing).where(F.col("drop_date").isin(days))
        with compiled_methods(spark):
            archive_batch(with_reason(drops), archive, "business_date", F.col("drop_date"))
        checked = spark.read.schema(ARCHIVE).parquet(archive).where(F.col("business_date").isin(days)).drop("business_date")
        history = boiler_history(checked)
        gained = {
            "quarantine": checked.where("reason is not null"),
            "status_history": drop_status(checked, fleet, F.lit(days).cast("array<date>")),
            "boiler_history": history,
            "boiler_report": boiler_report(history, "drop_date"),
        }

        def append(name: str) -> None:
            parts = ["drop_date"] if name == "boiler_history" else None
            tables[name].append_keyed(gained[name], "drop_date", partition_by=parts, keys=days)

        # None of these tables needs another one, so their small jobs share the cluster.
        with ThreadPoolExecutor(len(gained)) as pool:
            list(pool.map(inheritable_thread_target(spark)(append), gained))
        status = tables["status_history"].read().where(F.col("drop_date").isin(days))
        update_matrix(spark, status, f"{state_root}/status_matrix")
        named = spark.createDataFrame([(day,) for day in days], "drop_date date")
        tables["runs"].append_keyed(ledger_rows(checked, status, named), "drop_date", keys=days)

    query = (read_markers(spark, markers, drops_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_ledger(tables["runs"].read())
