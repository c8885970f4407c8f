"""Cleaning and validating the generator/boiler consumption feed.

The feed arrives as text.  Cleaning parses the two offset timestamps into UTC
instants, rewrites the event date as dd-MM-yyyy, strips the '.0' a numeric
round trip leaves on IMO numbers, turns the six in-use flags into 0/1 and
keeps the first token of the span length.  Validation finds the values the
typed history cannot accept, so they can be reported before any filter runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import normalize_event_date, parse_event_date, parse_offset_timestamp
from tidewater.functions.durations import first_token
from tidewater.functions.flags import flag_is_bad, flag_to_int
from tidewater.functions.ids import strip_float_suffix
from tidewater.schemas import BOILER_HISTORY, CONSUMPTION_EVENTS, FLAG_COLUMNS

# The boiler report covers the auxiliary boiler (machine 6) while propelling.
BOILER_SPAN = "Propelling"
BOILER_MACHINE = 6
# Strict lower bounds of the warm-water, loaded, consuming boiler rows.
BOILER_MINIMUMS = {"seawater_temperature": 25.0, "ave_output": 40.0, "oil_consumption_rate": 0.5}

# Columns that must hold a value the typed history accepts, in table order.
_REQUIRED = ["voyage_id", "vessel_id", "machine_id"]
_OFFSET_TIMES = ["event_datetime", "span_time"]
VALIDATED_COLUMNS = [name for name in CONSUMPTION_EVENTS.fieldNames()
                     if name in {*_REQUIRED, *_OFFSET_TIMES, "event_date", *FLAG_COLUMNS}]

BOILER_COLUMNS = [f.name for f in BOILER_HISTORY.fields]
SOURCE_COLUMNS = [f.name for f in CONSUMPTION_EVENTS.fields]


def bad_value(column: str) -> Column:
    """True where ``column`` of a raw feed row holds a value the typed history cannot accept."""
    c = F.col(column)
    if column in _REQUIRED:
        return c.isNull()
    if column in _OFFSET_TIMES:
        return c.isNotNull() & parse_offset_timestamp(c).isNull()
    if column == "event_date":
        return c.isNotNull() & parse_event_date(c).isNull()
    if column in FLAG_COLUMNS:
        return flag_is_bad(c)
    raise ValueError(f"no validation rule for {column}")


def clean_consumption(events: DataFrame) -> DataFrame:
    """Typed rows of the feed (all rows; unreadable values become null)."""
    typed = events.withColumns({
        "imo_no": strip_float_suffix("imo_no"),
        "event_datetime": parse_offset_timestamp("event_datetime"),
        "span_time": parse_offset_timestamp("span_time"),
        "event_date": normalize_event_date("event_date"),
        **{c: flag_to_int(c) for c in FLAG_COLUMNS},
        "SpanTime3": first_token("span_time2"),
    })
    return typed.select(*BOILER_COLUMNS)


def boiler_rows(df: DataFrame, span: str = BOILER_SPAN, machine: int = BOILER_MACHINE) -> DataFrame:
    """Rows of one span (exact, case- and space-sensitive) and one machine."""
    return df.where((F.col("span_name") == F.lit(span)) & (F.col("machine_id") == F.lit(machine)))


def above_minimums(df: DataFrame, minimums: Mapping[str, float] = BOILER_MINIMUMS) -> DataFrame:
    """Rows strictly above every bound; a null or NaN value drops the row."""
    cond = F.lit(True)
    for column, bound in minimums.items():
        c = F.col(column)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (c > F.lit(bound))
    return df.where(cond)


def boiler_history(events: DataFrame, minimums: Mapping[str, float] | None = None) -> DataFrame:
    """Cleaned boiler rows while propelling, optionally above the three minimums."""
    rows = boiler_rows(events)
    out = clean_consumption(rows)
    return above_minimums(out, minimums) if minimums else out


def cast_audit(events: DataFrame) -> DataFrame:
    """One row per validated column with the number of rows holding a bad value (zeros kept)."""
    counts = events.agg(*[F.sum(bad_value(c).cast("long")).alias(c) for c in VALIDATED_COLUMNS])
    stacked = counts.unpivot([], VALIDATED_COLUMNS, "column_name", "bad_rows")
    return stacked.select("column_name", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"))


def with_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: the names of the row's bad columns joined by ',' (null if none)."""
    parts = [F.when(bad_value(c), F.lit(c)) for c in VALIDATED_COLUMNS]
    reason = F.concat_ws(",", *parts)
    return events.withColumn("reason", F.when(reason != "", reason))


def quarantine_split(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passed on unchanged, rows set aside with their reason)."""
    marked = with_reason(events)
    good = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull())
    return good, bad


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; ties go to the
    greatest whole row, so the choice is deterministic."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others]))
    picked = df.groupBy(*keys).agg(best.alias("__best"))
    return picked.select(*keys, "__best.*").select(*df.columns)
