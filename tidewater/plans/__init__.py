"""End-to-end jobs, each a plan of DataFrame operators.

Next to each module lie ``<query>.sql`` files: DuckDB statements over the
source tables that state what a query returns, used to test it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of query ``name``.

    A statement may build on another one by naming it in braces.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda used: f"({reference_sql(used[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
