"""Join helpers: size-checked broadcast and code decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.  Reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; otherwise leave the
    join strategy to the planner (sort-merge, or a runtime switch by AQE)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Mark ``df``, a table that grows with the reports, to be joined by sorting both sides.

    Left alone, the planner broadcasts whatever has small files, and a few MB of
    well-compressed readings take over a GB in every task.
    """
    return df.hint("merge")


# Code columns of the vessel registry, the dictionary domain each is decoded in,
# and the name of the decoded column.
VESSEL_CODE_SPECS = [
    ("typeofvessel", "VESSEL_TYPE", "VesselKind"),
    ("charterer", "CHARTERER", "Charterer"),
    ("shipyard", "SHIPYARD", "Shipyard"),
    ("shipmanagement", "SHIP_MANAGEMENT_COMPANY", "ShipManagement"),
    ("mename", "ME_MAKER", "ME_Name"),
    ("ownership", "OWNED_CHARTERED", "OwnedChartered"),
]


def decode_codes(df: DataFrame, master: DataFrame,
                 specs: Sequence[tuple[str, str, str]] = VESSEL_CODE_SPECS,
                 broadcast_master: bool | None = None) -> DataFrame:
    """Left-join each code column to the dictionary rows of its domain.

    Domain and value are compared exactly (case and spaces matter).  An unknown
    code gives a null title and keeps the row; a code with several titles
    multiplies the row.  The code columns are dropped, since some decoded names
    differ from their codes only in letter case.
    """
    if broadcast_master is None:
        broadcast_master = fits_broadcast(master)
    out = df
    for code_col, domain, title_col in specs:
        tmp = f"__code_{code_col}"
        out = out.withColumnRenamed(code_col, tmp)
        titles = (master.where(F.col("itemno") == F.lit(domain))
                        .select(F.col("value").alias(f"__value_{code_col}"),
                                F.col("title").alias(title_col)))
        if broadcast_master:
            titles = F.broadcast(titles)
        out = (out.join(titles, F.col(tmp) == F.col(f"__value_{code_col}"), "left")
                  .drop(f"__value_{code_col}", tmp))
    return out
