"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session zone (offset timestamps are stored as
# UTC instants), adaptive execution with skew-join splitting, shuffle
# partitions sized by data volume rather than by count, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    settings = {**JOB_CONF, **(conf or {})}
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for a job reading ``input_bytes``: enough
    partitions of about ``target_bytes`` each; adaptive execution then merges
    the small ones.  Set it as ``spark.sql.shuffle.partitions`` at submit time."""
    return max(minimum, -(-input_bytes // target_bytes))


# Size up to which adaptive execution merges shuffle partitions inside small_shuffle_tasks().
SMALL_TASK_SIZE = "8m"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for the jobs started inside the block; the session's own hold again afterwards."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def compiled_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs started inside the block run no generated method that is too long for the JVM to compile.

    For rows with very many expressions: their one long method would be interpreted, which
    takes several times as long. HotSpot compiles methods of up to 8,000 bytes.
    """
    return _settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def small_shuffle_tasks(spark: SparkSession, partitions: int = 400) -> AbstractContextManager[None]:
    """Jobs started inside the block shuffle to at least ``partitions`` partitions, merged only up to a few MB.

    For jobs whose tasks sort their rows several times, which takes many times the memory of
    the shuffled bytes.
    """
    number, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return _settings(spark, {number: str(max(partitions, int(spark.conf.get(number)))), merged: SMALL_TASK_SIZE})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that stage intermediate tables or keep state write below it.  The
    setting must be present; a job never falls back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
