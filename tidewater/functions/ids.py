"""Vessel identifiers as the feeds spell them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space that spreadsheets and exports leave around a number.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_float_suffix(c: Column | str) -> Column:
    """IMO number text without the trailing '.0' a numeric round trip leaves."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\.0$", "")


def normalize_imo_text(c: Column | str) -> Column:
    """IMO number text trimmed of white space and of a trailing '.0'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.btrim(c, F.lit(WHITE_SPACE)), r"\.0$", "")


def imo_number(c: Column | str) -> Column:
    """Normalised IMO text read as a number, or null unless it is all digits."""
    text = normalize_imo_text(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
