"""Streaming boiler job: consumption drops cleaned and appended once they are complete.

Drops land in a folder as any number of files.  A control marker naming a day
tells that the drop of that day is complete.  Each micro-batch of markers reads
its drops, cleans them, keeps the auxiliary boiler while propelling and appends
them to the typed boiler history under one commit record per drop, so neither a
restart nor a new checkpoint loses or repeats a drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.consumption import boiler_history
from tidewater.schemas import BOILER_HISTORY, CONSUMPTION_EVENTS
from tidewater.sources.history import AppendLog
from tidewater.streaming.markers import read_markers


def boiler_history_log(spark: SparkSession, state_root: str) -> AppendLog:
    return AppendLog(spark, f"{state_root}/boiler_history", BOILER_HISTORY)


def run_boiler_stream(spark: SparkSession, landing: str, markers: str, state_root: str, checkpoint: str,
                      drops_per_batch: int = 1) -> DataFrame:
    """Process every drop in ``landing`` whose marker is new; return the history."""
    log = boiler_history_log(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = [row.run_date for row in batch.select("run_date").distinct().collect()]
        drops = spark.read.schema(CONSUMPTION_EVENTS).parquet(landing).where(F.col("drop_date").isin(days))
        log.append_keyed(boiler_history(drops), "drop_date", partition_by=["drop_date"])

    query = (read_markers(spark, markers, drops_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log.read()
