"""Boiler job, consumption reports and feed audits against their reference statements."""

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from tidewater.plans import boiler as b
from tidewater.plans import compliance as cp
from tidewater.sources.tables import Tables

CASES = {
    "boiler_history": b.run_boiler_history,
    "boiler_threshold_history": b.run_boiler_threshold_history,
    "boiler_daily_consumption": b.run_boiler_daily_consumption,
    "top_consuming_vessels": b.run_top_consuming_vessels,
    "consumption_rate_outliers": b.run_consumption_rate_outliers,
    "seawater_temperature_bands": b.run_seawater_temperature_bands,
    "boiler_history_merge": b.run_boiler_history_merge,
    "consumption_by_machine_oil": b.run_consumption_by_machine_oil,
    "missing_voyages": b.run_missing_voyages,
    "distinct_voyages": b.run_distinct_voyages,
    "voyage_consumption_summary": b.run_voyage_consumption_summary,
    "late_drop_rows": b.run_late_drop_rows,
    "event_date_format_audit": b.run_event_date_format_audit,
    "generator_flag_consistency": b.run_generator_flag_consistency,
    "consumption_cast_audit": b.run_consumption_cast_audit,
    "consumption_quarantine": b.run_consumption_quarantine,
    "consumption_dedup": b.run_consumption_dedup,
    "fleet_silent_vessels": cp.run_fleet_silent_vessels,
    "monthly_missing_rate": cp.run_monthly_missing_rate,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    import os
    root = os.path.join(data_dir, request.param)
    return root, duck_connection(root)


def test_cast_audit_lists_every_column(spark, sf001):
    rows = b.run_consumption_cast_audit(spark, sf001).collect()
    assert len(rows) == 12 and all(r.bad_rows is not None for r in rows)


def test_quarantine_split_is_a_partition(spark, sf001):
    from tidewater.operators.consumption import quarantine_split
    events = spark.read.parquet(f"{sf001}/consumption_events.parquet")
    good, bad = quarantine_split(events)
    assert good.count() + bad.count() == events.count()
    assert good.columns == events.columns


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = b.run_approx_boiler_rate_quantiles(spark, sf001)
    rated = b.run_boiler_history(spark, sf001).where(F.col("oil_consumption_rate").isNotNull())
    groups = {}
    for r in rated.select("division_name", "oil_name", "oil_consumption_rate").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in approx.collect():
        values = sorted(groups[(r.division_name, r.oil_name)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.drop_date: r for r in b.run_approx_events_per_drop(spark, sf001).collect()}
    exact = (spark.read.parquet(f"{sf001}/consumption_events.parquet").groupBy("drop_date")
             .agg(F.countDistinct("event_id").alias("e"), F.countDistinct("imo_no").alias("v")).collect())
    for r in exact:
        a = approx[r.drop_date]
        assert abs(a.events_approx - r.e) <= 0.05 * r.e
        assert abs(a.vessels_approx - r.v) <= 0.05 * r.v


def test_archive_rewrite_is_idempotent(spark, sf001, scratch):
    import os
    path = os.path.join(scratch, "archive")
    once = b.run_archive_consumption_drop(spark, sf001, archive_path=path)
    n1 = once.count()
    twice = b.run_archive_consumption_drop(spark, sf001, archive_path=path)
    assert twice.count() == n1 > 0
    expected = spark.read.parquet(f"{sf001}/consumption_events.parquet").where("drop_date = date'2026-12-31'")
    assert twice.drop("archive_date").exceptAll(expected).count() == 0
    assert {r[0] for r in twice.select("archive_date").distinct().collect()} == {__import__("datetime").date(2026, 12, 31)}


def test_missing_report_matrix_shape(spark, sf001):
    m = cp.run_missing_report_matrix(spark, sf001)
    fleet_n = cp.fleet_vessels(spark.read.parquet(f"{sf001}/fleet.parquet")).count()
    assert m.count() == fleet_n
    date_cols = m.columns[3:]
    assert date_cols and all(len(c) == 10 for c in date_cols)
    keys = [__import__("datetime").datetime.strptime(c, "%d-%m-%Y") for c in date_cols]
    assert keys == sorted(keys)
    cells = m.select(F.explode(F.array(*[F.col(f"`{c}`") for c in date_cols]))).distinct().collect()
    assert {r[0] for r in cells} <= {"ok", "missing"}


def test_boiler_job_appends_each_drop_once(spark, sf001, scratch):
    import os
    from tidewater.sources.tables import Tables
    events = Tables(spark, sf001).consumption_events
    root = os.path.join(scratch, "boiler-job")
    early = events.where("drop_date < date'2026-10-01'")
    _, first = b.boiler_job(spark, early, root)
    n_early = first.count()
    _, again = b.boiler_job(spark, early, root)
    assert again.count() == n_early
    _, whole = b.boiler_job(spark, events, root)
    expected = b.boiler_history(events)
    assert whole.exceptAll(expected).count() == 0 and expected.exceptAll(whole).count() == 0


def test_boiler_job_can_stop_on_bad_values(spark, sf001, scratch):
    import os
    from tidewater.sources.tables import Tables
    events = Tables(spark, sf001).consumption_events
    with pytest.raises(b.BadValues):
        b.boiler_job(spark, events, os.path.join(scratch, "boiler-fail"), on_error="fail")


def test_quarantine_job_writes_bad_rows_and_passes_the_rest(spark, sf001, scratch):
    import os
    from tidewater.sources.tables import Tables
    events = Tables(spark, sf001).consumption_events
    path = os.path.join(scratch, "quarantine")
    good = b.quarantine_job(events, path)
    bad = spark.read.parquet(path)
    assert bad.count() > 0 and good.count() + bad.count() == events.count()
    assert good.columns == events.columns


def test_repeated_rows_are_dropped_in_tasks_that_follow_the_feed(spark, sf001):
    """Made-up repeats: zeros of either sign and nulls count as equal."""
    feed = Tables(spark, sf001).consumption_events.limit(2000).localCheckpoint()
    signed = feed.limit(50).withColumns({"ave_output": F.lit(0.0), "oil_name": F.lit(None).cast("string")})
    rows = feed.unionByName(feed).unionByName(signed).unionByName(signed.withColumn("ave_output", F.lit(-0.0)))
    found = b.distinct_rows(rows, rows_per_task=50)
    assert found.rdd.getNumPartitions() == 4100 // 50
    assert found.count() == rows.dropDuplicates().count() == feed.distinct().count() + signed.distinct().count()
