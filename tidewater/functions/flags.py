"""Generator in-use flags: free text in the feed, 0/1 integers in the history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings the feed uses for a true and a false flag.
TRUE_WORDS = ["TRUE", "True"]
FALSE_WORDS = ["FALSE", "False"]
# A cast alone would also read endings such as the d in '1d'.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def flag_to_int(c: Column | str) -> Column:
    """1 for 'TRUE', 'True' or a number equal to 1; 0 for 'FALSE', 'False', a
    number equal to 0 or null; null for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    number = F.when(c.rlike(NUMBER), c.try_cast("double"))
    return (
        F.when(c.isNull(), F.lit(0))
        .when(c.isin(*TRUE_WORDS), F.lit(1))
        .when(c.isin(*FALSE_WORDS), F.lit(0))
        .when(number == 1.0, F.lit(1))
        .when(number == 0.0, F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def flag_is_bad(c: Column | str) -> Column:
    """True where a non-null flag cannot be read as 0 or 1."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & flag_to_int(c).isNull()


def count_flags(cols: list[str]) -> Column:
    """Number of set flags in a row; nulls count as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total
