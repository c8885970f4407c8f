"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a dataset folder (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the source tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
