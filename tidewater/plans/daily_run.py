"""The whole daily cylinder-oil run.

1. Extract the recent reports and write them as a new, uniquely named increment.
2. Read the increment back. A first run also fills the enriched hours history: from an
   imported CSV history (day-first or ISO times), else from the reports before the run.
3. Replace the history's tail with the increment and carry the vessels' totals on.
4. Publish the result as the next committed version of the typed history; the days
   before the increment are neither read nor written.
5. Archive the consumed increment under the business date (run date - 1).

A rerun with the same inputs cuts the history at the same time and appends
the same rows, so it publishes the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import business_date
from tidewater.operators.hours import lag_and_duration
from tidewater.plans.cylinder_oil import (
    DEFAULT_RUN_DATE,
    ENRICHED_HOURS_COLUMNS,
    ENRICHED_TIES,
    seed_enriched_history,
    write_increment,
)
from tidewater.plans.hours_history import HoursHistory
from tidewater.schemas import CO_INCREMENT, ENRICHED_HOURS_HISTORY
from tidewater.session import new_work_dir
from tidewater.sources.files import archive_batch, read_csv_by_header
from tidewater.sources.tables import Tables


def cylinder_oil_daily_run(spark: SparkSession, source_root: str, state_root: str,
                           run_date: str = DEFAULT_RUN_DATE,
                           history_csv: str | None = None) -> DataFrame:
    """Run the day's extract and hours restatement; return the published history."""
    increment = spark.read.schema(CO_INCREMENT).parquet(
        write_increment(spark, source_root, state_root, run_date))
    history = HoursHistory(spark, f"{state_root}/history", ENRICHED_HOURS_HISTORY, ENRICHED_TIES)
    if history.current is None:
        if history_csv is not None:
            start = read_csv_by_header(spark, history_csv, ENRICHED_HOURS_HISTORY)
        else:
            t = Tables(spark, source_root)
            start = seed_enriched_history(t.noon_reports, t.engine_info, t.feed_rate,
                                          t.vessel_info, t.code_master, run_date)
        history.apply(start, "seed")
    history.apply(lag_and_duration(increment.where(F.col("imono").isNotNull()), ENRICHED_TIES), run_date)
    archive_batch(increment, f"{state_root}/archive", "archive_date", business_date(run_date))
    return history.read().select(*ENRICHED_HOURS_COLUMNS)


def run_cylinder_oil_daily_run(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cylinder_oil_daily_run(spark, root, new_work_dir(spark, "cylinder_oil_daily_run"), run_date)
