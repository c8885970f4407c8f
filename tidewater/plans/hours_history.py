"""A stored propelling-hours history whose daily update costs as much as its tail.

Rows are kept by report day. Each day ends with a closing row per vessel seen so far: it
names no event and holds the vessel's exact total and last span type at the end of that day.
An update replaces the days from its cutoff on. It takes the totals before the cutoff from
the closing rows of one day and the rows of the cutoff day, so older days are neither read
nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tidewater.functions.durations import duration_seconds
from tidewater.operators.hours import CUMU_SECONDS_TYPE, with_totals
from tidewater.schemas import HOURS_HISTORY
from tidewater.session import small_shuffle_tasks
from tidewater.sources.history import SegmentedHistory

DAY = "report_day"
# An update sorts its rows several times in a task, at 1 to 3 KB a row in all.
ROWS_PER_TASK = 150_000


class HoursHistory:
    """The history below `root`, as of its newest commit; it has one writer at a time.

    `schema` lists the columns of its rows and `tie_cols` order reports of equal time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType = HOURS_HISTORY, tie_cols: tuple[str, ...] = ("eventid",)):
        self.spark = spark
        self.columns = schema.fieldNames()
        self.tie_cols = tie_cols
        self.table = SegmentedHistory(spark, root, StructType([*schema.fields, StructField("CumuSeconds", DecimalType(38, 6), True)]), DAY)
        self.current = self.table.latest()

    @property
    def progress(self) -> str | None:
        """The label of the newest update."""
        return self.current.progress.split(" ")[0] if self.current else None

    @property
    def closed(self) -> dt.date | None:
        """The newest day with closing rows."""
        _, _, day = (self.current.progress if self.current else "").partition(" ")
        return dt.date.fromisoformat(day) if day else None

    def read(self) -> DataFrame:
        return self.table.read(self.current).where(F.col("eventid").isNotNull()).select(*self.columns)

    def carry(self, cut: dt.datetime) -> DataFrame:
        """(imono, CarrySeconds, CarrySpanType): each vessel's total and last span type before `cut`."""
        day = F.col(DAY)
        before = cut.date() - dt.timedelta(days=1)
        closed = min(self.closed or before, before)
        near = self.table.read(self.current).where(day.isin(closed, cut.date()))
        near = near.where(((day == F.lit(closed)) & F.col("eventid").isNull()) | ((day == F.lit(cut.date())) & (F.col("reporttime") < F.lit(cut))))
        # Closing rows have no time and so come before the reports of the cutoff day.
        last = F.max_by(F.struct("CumuSeconds", "spantype"), F.struct("reporttime", *self.tie_cols))
        return near.groupBy("imono").agg(last.alias("last")).select(
            "imono", F.col("last.CumuSeconds").alias("CarrySeconds"), F.col("last.spantype").alias("CarrySpanType"))

    def _closing_rows(self, increment: DataFrame, carry: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        """Each vessel's total and last span type at the end of every day from `first` to `last`."""
        days = increment.withColumn(DAY, F.to_date("reporttime")).groupBy("imono", DAY).agg(
            F.sum(duration_seconds("PropHours")).alias("seconds"),
            F.max_by(F.struct("spantype"), F.struct("reporttime", *self.tie_cols)).alias("last"))
        before = carry.select("imono", "CarrySeconds", F.struct(F.col("CarrySpanType").alias("spantype")).alias("CarryLast"))
        vessels = before.join(days.select("imono").distinct(), "imono", "full")
        grid = vessels.withColumn(DAY, F.explode(F.sequence(F.lit(first), F.lit(last))))
        so_far = Window.partitionBy("imono").orderBy(DAY)
        zero = F.lit(0).cast(CUMU_SECONDS_TYPE)
        seconds = F.coalesce("CarrySeconds", zero) + F.coalesce(F.sum("seconds").over(so_far), zero)
        latest = F.coalesce(F.last("last", ignorenulls=True).over(so_far), F.col("CarryLast"))
        return grid.join(days, ["imono", DAY], "left").select(
            "imono", DAY, seconds.cast(CUMU_SECONDS_TYPE).alias("CumuSeconds"), latest["spantype"].alias("spantype"))

    def replace_tail(self, increment: DataFrame, cut: dt.datetime | None, progress: str, rows: int | None = None) -> None:
        """Commit the history's rows before `cut` followed by `increment`, with totals.

        `increment` has LastSpanType and PropHours and no time before `cut`. Without a
        cutoff only the progress is noted. `rows` is its number of rows, if known.
        """
        if cut is None:
            note = f"{progress} {self.closed or ''}".strip()
            self.current = self.table.commit_tail(None, None, note, self.current)
            return
        rows = increment.count() if rows is None else rows
        with small_shuffle_tasks(self.spark, rows // ROWS_PER_TASK):
            self._commit_tail(increment, cut, progress)

    def _commit_tail(self, increment: DataFrame, cut: dt.datetime, progress: str) -> None:
        increment = increment.persist()
        last_day = increment.select(F.to_date(F.max("reporttime"))).first()[0] or cut.date()
        carry = self.carry(cut)
        fresh = with_totals(increment, self.tie_cols, carry, keep_seconds=True).withColumn(DAY, F.to_date("reporttime"))
        same_day = self.table.read(self.current).where((F.col(DAY) == F.lit(cut.date())) & (F.col("reporttime") < F.lit(cut)))
        stored = [*self.columns, "CumuSeconds", DAY]
        tail = same_day.select(*stored).unionByName(fresh.select(*stored))
        tail = tail.unionByName(self._closing_rows(increment, carry, cut.date(), last_day), allowMissingColumns=True)
        self.current = self.table.commit_tail(tail, cut.date(), f"{progress} {last_day}", self.current)
        increment.unpersist()

    def apply(self, increment: DataFrame, progress: str) -> None:
        """Replace the tail from the increment's earliest report time on; an increment without times changes nothing."""
        with small_shuffle_tasks(self.spark):
            cut, rows = increment.select(F.min("reporttime"), F.count("*")).first()
        self.replace_tail(increment, cut, progress, rows)

    def compact(self) -> None:
        """Store the history as one piece again; run it now and then, apart from the daily update."""
        if self.current:
            with small_shuffle_tasks(self.spark):
                self.current = self.table.compact(self.current)
