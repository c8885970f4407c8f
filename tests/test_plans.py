"""Plan checks: jobs stay inside the JVM, filters reach the scans, and no
ordered work over fact rows runs in a single partition."""

import contextlib
import io
import re

import pytest

from tidewater.plans import boiler, compliance, cylinder_oil, passages, reports, vessels

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
BATCH_JOBS = {name: getattr(mod, name) for mod in (boiler, compliance, cylinder_oil, passages, reports, vessels)
              for name in dir(mod) if name.startswith("run_")}
BATCH_JOBS.pop("run_archive_consumption_drop")
BATCH_JOBS.pop("run_consumption_csv_roundtrip")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(BATCH_JOBS[name](spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in text]


def _tables(spark, root):
    from tidewater.sources.tables import Tables
    return Tables(spark, root)


def test_extract_pushes_filters_and_prunes_columns(spark, sf0001):
    t = _tables(spark, sf0001)
    text = plan_text(cylinder_oil.noon_report_extract(t.noon_reports, t.engine_info, t.feed_rate,
                                                      t.vessel_info, t.code_master))
    noon_scan = [b for b in text.split("\n\n") if "Scan parquet" in b and "eventtype" in b][0]
    assert "GreaterThanOrEqual(reporttime" in noon_scan and "In(eventtype" in noon_scan
    assert "updatedtime" not in noon_scan.split("ReadSchema")[1]
    feed_scan = [b for b in text.split("\n\n") if "Scan parquet" in b and "qa:double" in b][0]
    assert "GreaterThanOrEqual(reporttime" in feed_scan


def test_boiler_filter_reaches_scan(spark, sf0001):
    from tidewater.operators.consumption import boiler_history
    from tidewater.sources.tables import Tables
    text = plan_text(boiler_history(Tables(spark, sf0001).consumption_events))
    assert re.search(r"PushedFilters: \[.*EqualTo\(machine_id,6\)", text)
    assert re.search(r"PushedFilters: \[.*EqualTo\(span_name,Propelling\)", text)


ORDERED = {
    "propelling_hours_full": cylinder_oil.propelling_hours_full,
    "propelling_hours_restate": cylinder_oil.propelling_hours_restate,
    "report_gap_per_vessel": reports.report_gap_per_vessel,
    "hours_daily_replay": cylinder_oil.hours_daily_replay,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_work_is_partitioned(spark, sf0001, name):
    text = plan_text(ORDERED[name](_tables(spark, sf0001).noon_reports))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[.*?\]\nArguments: \[.*?\], \[(.*?)\], \[", text)
    assert windows
    # Every window over report rows is partitioned by vessel (and a chunk); the only
    # unpartitioned window orders the bounded table of run days.
    for spec in windows:
        assert "imono" in spec or spec == ""
    unpartitioned = [w for w in windows if w == ""]
    assert len(unpartitioned) <= (1 if "replay" in name else 0)


def test_marker_extract_scans_from_the_lookback_on(spark, sf0001):
    t = _tables(spark, sf0001)
    markers = spark.sql("SELECT DATE'2026-12-01' AS run_date UNION ALL SELECT DATE'2026-12-02'")
    text = plan_text(cylinder_oil.extract_for_markers(t.noon_reports, t.engine_info, t.feed_rate,
                                                      t.vessel_info, t.code_master, markers))
    for column in ("eventtype:string", "qa:double"):
        scan = [b for b in text.split("\n\n") if "Scan parquet" in b and column in b][0]
        assert "GreaterThanOrEqual(reporttime,2026-11-28" in scan


@pytest.mark.parametrize("job", [boiler.run_consumption_rate_outliers, passages.run_sea_passages, vessels.run_vessel_month_report])
def test_building_a_query_starts_no_job(spark, sf0001, job):
    group = f"build-{job.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    job(spark, sf0001)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


READING_JOBS = {
    "extract": lambda t: cylinder_oil.noon_report_extract(t.noon_reports, t.engine_info, t.feed_rate, t.vessel_info, t.code_master),
    "oil": lambda t: reports.cylinder_oil_consumed(t.noon_reports, t.engine_info, t.feed_rate),
    "coverage": lambda t: reports.feed_rate_coverage(t.noon_reports, t.feed_rate),
    "near_miss": lambda t: reports.feed_rate_near_miss(t.noon_reports, t.feed_rate),
}


@pytest.mark.parametrize("name", sorted(READING_JOBS))
def test_readings_are_never_broadcast(spark, sf0001, name):
    """Even small files of readings are joined by sorting, since their size says little about the memory they take."""
    text = plan_text(READING_JOBS[name](_tables(spark, sf0001)))
    keys = re.findall(r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(.*)\]", text)
    assert not [k for k in keys if re.search("eventid|reporttime|bucket", k)]
    assert "SortMergeJoin" in text
