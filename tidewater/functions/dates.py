"""Date and time column expressions for the report and consumption feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the feed's offset timestamps, e.g. '2026-08-11 17:35:40.0000000 +09:00';
# the fraction is optional and may have 1 to 9 digits.
OFFSET_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS] XXX"
# Day-first event dates ('05-01-2024', '5-1-2024') and the ISO spelling whole drops use.
DAY_FIRST_PATTERN = "d-M-yyyy"
ISO_DATE_PATTERN = "yyyy-M-d"
# Nearly all values are written in one of these plain forms, which a cast reads several times
# faster than a pattern does; the patterns read the others.
PLAIN_OFFSET_TIMESTAMP = r"^[12]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})? [+-]\d\d:\d\d\z"
PLAIN_DAY_FIRST = r"^\d\d-\d\d-[12]\d{3}\z"
PLAIN_ISO_DATE = r"^[12]\d{3}-\d\d-\d\d\z"
# How event dates are written back out.
EVENT_DATE_OUT_PATTERN = "dd-MM-yyyy"
# Day-first form of stored history times.
HISTORY_TIME_PATTERN = "dd-MM-yyyy HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_date(c: Column | str) -> Column:
    """Event date parsed per row: day first, else year first; impossible dates give null."""
    c = _c(c)
    year_first = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return (F.when(c.rlike(PLAIN_DAY_FIRST), year_first.try_cast("date"))
             .when(c.rlike(PLAIN_ISO_DATE), c.try_cast("date"))
             .otherwise(F.coalesce(F.try_to_date(c, DAY_FIRST_PATTERN), F.try_to_date(c, ISO_DATE_PATTERN))))


def format_event_date(d: Column | str) -> Column:
    """A date written as dd-MM-yyyy."""
    return F.date_format(_c(d), EVENT_DATE_OUT_PATTERN)


def normalize_event_date(c: Column | str) -> Column:
    """Event date text rewritten as dd-MM-yyyy, or null if it does not parse."""
    return format_event_date(parse_event_date(c))


def parse_offset_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction] +HH:mm' text as a UTC instant; null if unparseable.

    The pattern would also take 'Z' for the offset, which the feed's form doesn't allow.
    """
    c = _c(c)
    return (F.when(c.rlike(PLAIN_OFFSET_TIMESTAMP), c.try_cast("timestamp"))
             .when(~c.endswith("Z"), F.try_to_timestamp(c, F.lit(OFFSET_TIMESTAMP_PATTERN))))


def coerce_timestamp_ntz(c: Column | str) -> Column:
    """Lenient parse of a local timestamp; bad values become null."""
    c = _c(c)
    return c.try_cast("timestamp_ntz")


def parse_history_time(c: Column | str) -> Column:
    """Stored history time in 'dd-MM-yyyy HH:mm:ss' or ISO form, as a local timestamp."""
    c = _c(c)
    text = c.cast("string")
    day_first = F.try_to_timestamp(text, F.lit(HISTORY_TIME_PATTERN)).cast("timestamp_ntz")
    return F.coalesce(day_first, text.try_cast("timestamp_ntz"))


def day_start(run_date: str, days_back: int = 0) -> Column:
    """Midnight of ``run_date`` minus ``days_back`` days, as a local timestamp literal."""
    return F.date_sub(F.lit(run_date).cast("date"), days_back).cast("timestamp_ntz")


def business_date(run_date: str) -> Column:
    """The day before the run, which labels the batch the run consumed."""
    return F.date_sub(F.lit(run_date).cast("date"), 1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_c(c).cast("date"), "month")


def format_utc_instant(c: Column | str) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss+00:00' text (UTC session zone), with a
    six-digit fraction when it is not zero."""
    c = _c(c)
    return F.replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"), F.lit(".000000"), F.lit(""))
