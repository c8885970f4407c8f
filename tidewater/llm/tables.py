"""Helpers for jobs of several steps: stored intermediate tables and whole groups in Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.session import new_work_dir


def stored(table: DataFrame, job: str) -> DataFrame:
    """The same rows, written to the shared work folder and read back.

    Later steps then start from files that outlive lost executors, and nothing
    before this point is computed twice.
    """
    spark = table.sparkSession
    path = new_work_dir(spark, job)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroups batches sorted by integer `keys`: each result holds whole groups, with the bounds of each group.

    A result has about `rows` rows, or one group where that is larger.
    """
    def cut(held: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        change = np.zeros(len(joined) - 1, bool)
        for key in keys:
            values = joined.column(key).to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        return joined, np.concatenate([[0], np.flatnonzero(change) + 1, [len(joined)]])

    held, count, wanted = [], 0, rows
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        if count >= wanted:
            joined, bounds = cut(held)
            last = bounds[-2]
            if last:
                yield joined.slice(0, last), bounds[:-1]
            held = [joined.slice(last)]
            count = len(joined) - last
            wanted = max(rows, 2 * count)
    if held:
        yield cut(held)
