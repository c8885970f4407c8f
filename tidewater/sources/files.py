"""File sources and sinks: headed CSV bound by header name, id-range slices,
a database read split on an id range, and dated archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Text the feeds use for a missing value, besides the empty field.
NULL_TOKENS = ["NA", "NULL", "Null", "nan"]
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
CSV_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV files in a folder: no index column, null as an empty field,
    instants with six fraction digits and their offset; outer spaces stay."""
    (df.write.mode(mode).option("header", True).option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"').option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .option("timestampNTZFormat", CSV_TIMESTAMP_NTZ_FORMAT)
       .option("dateFormat", CSV_DATE_FORMAT).csv(path))


def _typed(c, dtype, time_formats):
    if isinstance(dtype, TimestampType):
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in time_formats["ltz"]])
    if isinstance(dtype, TimestampNTZType):
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in time_formats["ntz"]]).cast("timestamp_ntz")
    if isinstance(dtype, DateType):
        return F.to_date(c, CSV_DATE_FORMAT)
    return c.cast(dtype)


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType,
                       null_tokens: list[str] = NULL_TOKENS,
                       ntz_formats: list[str] | None = None) -> DataFrame:
    """Read headed CSV binding columns by header name (not position), turning the
    null tokens and empty fields into null and casting to ``schema``.

    Columns of ``schema`` missing from the file become null; extra file
    columns are passed through as text after the declared ones.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    present = set(raw.columns)
    formats = {"ltz": [CSV_TIMESTAMP_FORMAT, "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX",
                       "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS] XXX"],
               "ntz": ntz_formats or [CSV_TIMESTAMP_NTZ_FORMAT, "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]",
                                      "dd-MM-yyyy HH:mm:ss"]}
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            text = F.when(~text.isin(*null_tokens), text)
            cols.append(_typed(text, field.dataType, formats).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in {f.name for f in schema.fields}]
    return raw.select(*cols, *extra)


def read_id_slices(spark: SparkSession, path: str, schema: StructType, column: str,
                   num_slices: int) -> DataFrame:
    """Read a Parquet table as ``num_slices`` scans bounded on an id range.

    The bounds come from the column's minimum and maximum; each slice is a
    filtered scan the reader prunes by row-group statistics, and rows whose id
    is null form one more slice, so every row is read exactly once.
    """
    base = spark.read.schema(schema).parquet(path)
    lo, hi = base.agg(F.min(column), F.max(column)).first()
    c = F.col(column)
    nulls = base.where(c.isNull())
    if lo is None:
        return nulls
    width = max(1, -(-(hi - lo + 1) // num_slices))
    out = nulls
    for i in range(num_slices):
        start = lo + i * width
        if start > hi:
            break
        out = out.unionByName(base.where((c >= F.lit(start)) & (c < F.lit(start + width))))
    return out


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read as ``num_partitions`` parallel queries split on an id range."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def archive_batch(df: DataFrame, path: str, label_column: str, label) -> None:
    """Write ``df`` into the archive partition ``label_column = label``, replacing
    that partition only."""
    (df.withColumn(label_column, label).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(label_column).parquet(path))


def publish_report(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Publish a report as a table in a fixed row order (ordered once, at the sink)."""
    df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).write.mode("errorifexists").parquet(path)


def snapshot_table(df: DataFrame, path: str, snapshot_date) -> None:
    """Keep a dated copy of a table under ``snapshot_date``, replacing only that
    day's copy; the table itself is left as it is."""
    archive_batch(df, path, "snapshot_date", snapshot_date)
