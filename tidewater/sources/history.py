"""Versioned typed histories with atomic commits.

Each new version of a history is written to its own, uniquely named folder
below ``<root>/versions``; only then is a one-row commit record (version,
folder, progress marker, row count) appended under ``<root>/commits``.  A
Spark write publishes its files only when its job commits, so a reader that
picks the newest commit record never sees a half-written version, and a run
that fails before its commit leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("path", StringType(), False),
    StructField("progress", StringType(), True),
    StructField("rows", LongType(), True),
])


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    progress: str | None
    rows: int


class VersionedTable:
    """A history table kept as immutable versions plus commit records."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def new_version_path(self, version: int) -> str:
        return f"{self.root}/versions/v{version:08d}-{uuid.uuid4().hex}"

    def latest(self) -> Commit | None:
        """The newest committed version, or None for an empty history."""
        try:
            records = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
            row = records.orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException:
            return None
        if not row:
            return None
        r = row[0]
        return Commit(r["version"], r["path"], r["progress"], r["rows"])

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Rows of a committed version (the newest by default); empty if none."""
        commit = commit or self.latest()
        if commit is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(commit.path)

    def commit(self, df: DataFrame, progress: str | None, current: Commit | None = None) -> Commit:
        """Write ``df`` as the next version after ``current`` (the newest commit if
        not given), then record the commit."""
        current = current or self.latest()
        version = (current.version + 1) if current else 1
        path = self.new_version_path(version)
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        record = self.spark.createDataFrame([(version, path, progress, rows)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return Commit(version, path, progress, rows)


SEGMENT_SCHEMA = StructType([
    StructField("segment", StringType(), False),
    StructField("path", StringType(), False),
])


class AppendLog:
    """An append-only typed table made of committed segments.

    Each batch writes its rows to a fresh segment folder, then appends a
    record naming the segment.  A segment id (for a stream, its batch id) is
    committed at most once: replaying a committed batch is skipped, and a batch
    interrupted before its record is redone into a new folder, while the
    orphaned folder is never read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def records_path(self) -> str:
        return f"{self.root}/segments"

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(SEGMENT_SCHEMA).parquet(self.records_path)
        except AnalysisException:
            return None

    def committed(self, segment: str) -> bool:
        records = self._records()
        return records is not None and records.where(F.col("segment") == segment).limit(1).count() > 0

    def append(self, df: DataFrame, segment: str, partition_by: list[str] | None = None) -> bool:
        """Write ``df`` as segment ``segment`` unless it is already committed."""
        if self.committed(segment):
            return False
        path = f"{self.root}/data/{segment}-{uuid.uuid4().hex}"
        rows = df.select(*self.schema.fieldNames())
        if partition_by:
            # Folders are named after a copy of each column, so the files keep
            # the column itself and segments read back without partition discovery.
            copies = {f"part_{c}": F.col(c) for c in partition_by}
            rows.withColumns(copies).write.mode("errorifexists").partitionBy(*copies).parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(segment, path)], SEGMENT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.records_path)
        return True

    def read(self) -> DataFrame:
        """All committed rows."""
        records = self._records()
        paths = [] if records is None else [r["path"] for r in records.select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(*paths))

    def committed_keys(self) -> set[str]:
        """Segment ids committed so far (bounded by the number of batches or drops)."""
        records = self._records()
        return set() if records is None else {r["segment"] for r in records.select("segment").distinct().collect()}

    def append_keyed(self, df: DataFrame, key_col: str, partition_by: list[str] | None = None, keys: list | None = None) -> list[str]:
        """Append the rows whose ``key_col`` value (as text) is not yet committed, as
        one segment with one commit record per key; return the keys written.

        A rerun with keys already committed writes nothing for them.  ``keys`` names
        the values of ``df`` where they are known, which saves reading it for them."""
        done = self.committed_keys()
        found = [r[0] for r in df.select(key_col).distinct().collect() if r[0] is not None] if keys is None else keys
        fresh = {str(value): value for value in found if str(value) not in done}
        if not fresh:
            return []
        path = f"{self.root}/data/keys-{uuid.uuid4().hex}"
        rows = df.where(F.col(key_col).isin(*fresh.values())).select(*self.schema.fieldNames())
        if partition_by:
            copies = {f"part_{c}": F.col(c) for c in partition_by}
            # Files follow the size of each partition, not the number of tasks.
            clustered = rows.withColumns(copies).hint("rebalance", *[F.col(c) for c in copies])
            clustered.write.mode("errorifexists").partitionBy(*copies).parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(k, path) for k in sorted(fresh)], SEGMENT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.records_path)
        return sorted(fresh)


SEGMENTED_COMMIT_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("segments", ArrayType(StructType([
        StructField("path", StringType(), False),
        StructField("before", DateType(), True),
    ])), False),
    StructField("progress", StringType(), True),
])


@dataclass(frozen=True)
class SegmentedCommit:
    version: int
    segments: tuple[tuple[str, dt.date | None], ...]
    progress: str | None


class SegmentedHistory:
    """A versioned history whose versions share their unchanged days.

    Rows are stored in segments partitioned by a day column.  A version is a
    list of (segment, before) pairs: the segment's rows of days before
    ``before`` (all rows when it is null).  Rewriting a history's tail writes
    one new segment holding the days from a given day on, and bounds every
    earlier segment by that day, so the cost of a commit follows the tail, not
    the whole history.  ``compact`` writes the history as one segment again.
    Commits are atomic as in ``VersionedTable``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day_column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_column = day_column
        self.stored_schema = StructType(schema.fields + [StructField(day_column, DateType(), True)])

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def latest(self) -> SegmentedCommit | None:
        try:
            records = self.spark.read.schema(SEGMENTED_COMMIT_SCHEMA).parquet(self.commits_path)
            row = records.orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException:
            return None
        if not row:
            return None
        r = row[0]
        return SegmentedCommit(r["version"], tuple((s["path"], s["before"]) for s in r["segments"]),
                               r["progress"])

    def read(self, commit: SegmentedCommit | None) -> DataFrame:
        """Rows of a committed version (no rows for None), with the day column."""
        if commit is None or not commit.segments:
            return self.spark.createDataFrame([], self.stored_schema)
        parts = []
        for path, before in commit.segments:
            seg = self.spark.read.schema(self.stored_schema).parquet(path)
            parts.append(seg if before is None else seg.where(F.col(self.day_column) < F.lit(before)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _write_segment(self, df: DataFrame, version: int) -> str:
        path = f"{self.root}/segments/v{version:08d}-{uuid.uuid4().hex}"
        # Files follow the size of each day, not the number of tasks.
        clustered = df.select(*self.stored_schema.fieldNames()).hint("rebalance", F.col(self.day_column))
        clustered.write.mode("errorifexists").partitionBy(self.day_column).parquet(path)
        return path

    def _record(self, version: int, segments, progress: str | None) -> SegmentedCommit:
        record = self.spark.createDataFrame(
            [(version, [{"path": p, "before": b} for p, b in segments], progress)], SEGMENTED_COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return SegmentedCommit(version, tuple(segments), progress)

    def commit_tail(self, tail: DataFrame | None, from_day: dt.date | None, progress: str | None,
                    current: SegmentedCommit | None) -> SegmentedCommit:
        """Next version: ``current`` up to ``from_day`` plus ``tail`` (the days from
        ``from_day`` on).  ``tail`` None records progress only."""
        version = (current.version + 1) if current else 1
        kept = list(current.segments) if current else []
        if tail is None:
            return self._record(version, kept, progress)
        bounded = [(p, from_day if b is None or b > from_day else b) for p, b in kept]
        return self._record(version, bounded + [(self._write_segment(tail, version), None)], progress)

    def compact(self, current: SegmentedCommit) -> SegmentedCommit:
        """Next version: the rows of ``current`` as one segment."""
        version = current.version + 1
        return self._record(version, [(self._write_segment(self.read(current), version), None)], current.progress)
