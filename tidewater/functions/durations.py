"""Span lengths: from a report's time of day to text, and from text to exact seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Span type code of a vessel at sea (propelling).
AT_SEA = 3
# A span ending exactly at midnight covers a full day.
FULL_DAY_TEXT = "24:00:00"
SECONDS_TYPE = "decimal(20,6)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_text(t: Column | str) -> Column:
    """HH:mm:ss of a timestamp, midnight as 24:00:00, with .ffffff if the fraction is not zero."""
    t = _c(t)
    frac = F.date_format(t, "SSSSSS")
    hms = F.date_format(t, "HH:mm:ss")
    return (
        F.when(t.isNull(), F.lit(None))
        .when((hms == "00:00:00") & (frac == "000000"), F.lit(FULL_DAY_TEXT))
        .when(frac == "000000", hms)
        .otherwise(F.concat(hms, F.lit("."), frac))
    )


def time_of_day_seconds(t: Column | str) -> Column:
    """Exact seconds of a timestamp's time of day, midnight counting as a full day;
    the same value ``duration_seconds`` gives for ``time_of_day_text``."""
    t = _c(t)
    hms = (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast(SECONDS_TYPE)
    micros = F.date_format(t, "SSSSSS").cast("bigint").cast(SECONDS_TYPE) / F.lit(1_000_000)
    total = (hms + micros).cast(SECONDS_TYPE)
    return F.when(t.isNull(), F.lit(None).cast(SECONDS_TYPE)).when(
        total == 0, F.lit(86400).cast(SECONDS_TYPE)).otherwise(total)


def propelling_duration(spantime: Column | str, last_span_type: Column | str) -> Column:
    """Propelling hours text of a report: the span length when the previous span was at sea.

    Only the previous span type matters; a null span time or a previous type
    other than 3 (including null) gives null.
    """
    last = _c(last_span_type)
    return F.when(last == AT_SEA, time_of_day_text(spantime))


def duration_seconds(text: Column | str) -> Column:
    """Exact seconds of a '[N days ]HH:mm:ss[.ffffff]' duration; null, empty or invalid gives 0."""
    text = F.trim(_c(text))
    pattern = r"^(?:(-?\d+) days? )?(\d{1,3}):(\d{2}):(\d{2}(?:\.\d{1,9})?)$"
    ok = text.rlike(pattern)
    days = F.regexp_extract(text, pattern, 1)
    hours = F.regexp_extract(text, pattern, 2)
    minutes = F.regexp_extract(text, pattern, 3)
    seconds = F.regexp_extract(text, pattern, 4)
    total = (
        F.coalesce(F.when(days != "", days.cast("bigint")), F.lit(0)).cast(SECONDS_TYPE) * 86400
        + hours.cast("bigint").cast(SECONDS_TYPE) * 3600
        + minutes.cast("bigint").cast(SECONDS_TYPE) * 60
        + seconds.cast(SECONDS_TYPE)
    )
    return F.when(ok, total).otherwise(F.lit(0).cast(SECONDS_TYPE)).cast(SECONDS_TYPE)


def seconds_to_hours(seconds: Column | str) -> Column:
    """Exact seconds as decimal hours."""
    return _c(seconds).cast("double") / F.lit(3600.0)


def first_token(c: Column | str) -> Column:
    """Text up to its first space (all of it if none)."""
    c = _c(c)
    return F.split_part(c, F.lit(" "), F.lit(1))
