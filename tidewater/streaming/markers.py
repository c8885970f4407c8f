"""Extracts driven by daily control markers.

A marker is a file naming a day; the extract for that day runs once the
marker lands.  Markers are read as a stream, so each is handled exactly once
even across restarts; every micro-batch writes the extracts of its markers as
one committed segment, each extract under its own ``run_date`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tidewater.plans.cylinder_oil import MARKER_COLUMNS, extract_for_markers
from tidewater.schemas import MARKER_EXTRACT
from tidewater.sources.history import AppendLog
from tidewater.sources.tables import Tables

MARKER_SCHEMA = StructType([StructField("run_date", DateType(), False)])


def read_markers(spark: SparkSession, markers: str, markers_per_batch: int) -> DataFrame:
    """The days named by control markers, as a stream of marker files.

    By default Spark passes over files a week older than the newest one; a restored or
    copied marker still has to start its job.
    """
    files = spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", markers_per_batch)
    return files.option("maxFileAge", "36500d").parquet(markers)


def extract_log(spark: SparkSession, state_root: str) -> AppendLog:
    return AppendLog(spark, f"{state_root}/extracts", MARKER_EXTRACT)


def run_marker_extracts(spark: SparkSession, source_root: str, markers: str, state_root: str,
                        checkpoint: str, markers_per_batch: int = 7) -> DataFrame:
    """Run the extract for every marker in ``markers`` not yet handled; return all extracts."""
    t = Tables(spark, source_root)
    log = extract_log(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = extract_for_markers(t.noon_reports, t.engine_info, t.feed_rate, t.vessel_info,
                                  t.code_master, batch)
        log.append_keyed(out, "run_date", partition_by=["run_date"])

    query = (read_markers(spark, markers, markers_per_batch).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log.read().select(*MARKER_COLUMNS)
