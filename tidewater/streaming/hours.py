"""Streaming hours job: report arrivals applied to the restated history, oldest first.

Reports land in a folder as any number of files.  A control marker naming a day
closes it: all reports written up to the end of that day have landed.  Markers
are read as a stream; each micro-batch applies every daily run that became due
(run day d is due once the day before it is closed) in day order, and commits
the resulting history as a new version together with the last run day applied.
So neither the number nor the order nor the times of the files matter.  The
commit is one atomic record, so a batch interrupted before it is redone once
after a restart and a repeated marker finds its runs already applied.

Only the history's tail changes: the runs replace rows from their earliest
cutoff on, and the stored days before it are neither read nor written.  Only
landed reports that the due runs can fetch are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.hours import kept_reports
from tidewater.operators.replay import LOOKBACK_DAYS, replay_increments
from tidewater.plans.hours_history import HoursHistory
from tidewater.schemas import NOON_REPORTS
from tidewater.streaming.markers import read_markers


class HoursStreamState:
    """Landed reports and the versioned hours history kept below one folder."""

    def __init__(self, spark: SparkSession, landing: str, state_root: str):
        self.spark = spark
        self.landing = landing
        self.history = HoursHistory(spark, f"{state_root}/history")

    def last_run(self) -> dt.date | None:
        return dt.date.fromisoformat(self.history.progress) if self.history.progress else None

    def apply_runs(self, first_run: dt.date, last_run: dt.date,
                   before_commit: Callable[[dt.date], None] | None = None) -> None:
        """Apply runs first_run..last_run (both inclusive) to the current history."""
        if first_run > last_run:
            return
        fetch_from = str(first_run - dt.timedelta(days=LOOKBACK_DAYS))
        landed = self.spark.read.schema(NOON_REPORTS).parquet(self.landing)
        received = (kept_reports(landed)
                    .where(F.col("reporttime") >= F.lit(fetch_from).cast("timestamp_ntz"))
                    .dropDuplicates(["eventid"]))
        new_rows, cut = replay_increments(received, str(first_run), str(last_run))
        if before_commit is not None:
            before_commit(last_run)
        self.history.replace_tail(new_rows, cut, str(last_run))


def run_hours_stream(spark: SparkSession, landing: str, markers: str, state_root: str, checkpoint: str,
                     first_run: str, last_run: str, markers_per_batch: int = 1,
                     before_commit: Callable[[dt.date], None] | None = None) -> DataFrame:
    """Apply the runs that the new markers make due, then the remaining ones up to
    ``last_run``; return the committed history."""
    first = dt.date.fromisoformat(first_run)
    last = dt.date.fromisoformat(last_run)
    state = HoursStreamState(spark, landing, state_root)

    def due_from() -> dt.date:
        done = state.last_run()
        return first if done is None else max(first, done + dt.timedelta(days=1))

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = batch.select(F.max("run_date")).first()[0]
        if newest is None:
            return
        upto = min(last, newest + dt.timedelta(days=1))
        state.apply_runs(due_from(), upto, before_commit)

    query = (read_markers(spark, markers, markers_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state.apply_runs(due_from(), last, before_commit)
    return state.history.read()
