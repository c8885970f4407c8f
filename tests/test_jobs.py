"""Whole jobs: the daily cylinder-oil run, the CSV round trip and the sliced read."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from tidewater.plans import boiler, reference_sql, reports
from tidewater.plans.daily_run import cylinder_oil_daily_run
from tidewater.schemas import ENRICHED_HOURS_HISTORY
from tidewater.sources.files import read_csv_by_header, write_csv


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_run_matches_reference_and_reruns(spark, root, scratch):
    state = os.path.join(scratch, "daily-" + os.path.basename(root))
    first = cylinder_oil_daily_run(spark, root, state)
    assert_same_rows(first, duck_connection(root), reference_sql("cylinder_oil_daily_run"))
    second = cylinder_oil_daily_run(spark, root, state)
    _same(first, second)
    # Every day of the enriched history is written together, whatever the number of tasks.
    days = [file.parent for file in Path(state).glob("history/segments/*/report_day=*/*.parquet")]
    assert len(days) == len(set(days)) > 0
    archive = spark.read.parquet(os.path.join(state, "archive"))
    assert [r[0].isoformat() for r in archive.select("archive_date").distinct().collect()] == ["2026-12-30"]


def test_daily_run_imports_day_first_csv_history(spark, sf001, scratch):
    seeded = cylinder_oil_daily_run(spark, sf001, os.path.join(scratch, "seeded"))
    # An imported history written with day-first report times, as older exports are.
    csv_dir = os.path.join(scratch, "history-csv")
    exported = seeded.withColumn("reporttime", F.date_format("reporttime", "dd-MM-yyyy HH:mm:ss"))
    write_csv(exported, csv_dir)
    imported = read_csv_by_header(spark, csv_dir, ENRICHED_HOURS_HISTORY)
    _same(imported.select("eventid", "reporttime"), seeded.select("eventid", "reporttime"))
    again = cylinder_oil_daily_run(spark, sf001, os.path.join(scratch, "imported"), history_csv=csv_dir)
    _same(again, seeded)


def test_csv_roundtrip_recovers_typed_rows(spark, root, scratch):
    out = boiler.run_consumption_csv_roundtrip(spark, root, os.path.join(scratch, "csv-" + os.path.basename(root)))
    expected = boiler.run_boiler_history(spark, root)
    assert out.schema == expected.schema
    _same(out, expected)


def test_csv_reader_binds_by_header_and_nulls_tokens(spark, scratch):
    # Made-up rows for the test: columns in a different order, null tokens and an extra column.
    path = os.path.join(scratch, "tokens.csv")
    with open(path, "w") as f:
        f.write("b,extra,a\nNA,x,1\n,y,NULL\nnan,z,3\nok,w,Null\n")
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    rows = [tuple(r) for r in read_csv_by_header(spark, path, schema).collect()]
    assert sorted(rows, key=str) == sorted([(1, None, "x"), (None, None, "y"), (3, None, "z"), (None, "ok", "w")], key=str)


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_sliced_read_returns_every_row_once(spark, root, slices):
    source = spark.read.parquet(os.path.join(root, "noon_reports.parquet"))
    _same(reports.run_noon_reports_partitioned_read(spark, root, slices), source)


def test_merge_replay_changes_nothing(spark, sf001, scratch):
    from tidewater.sources.tables import Tables
    events = Tables(spark, sf001).consumption_events
    root = os.path.join(scratch, "keyed")
    first = boiler.merge_drops(spark, events.where("drop_date < date'2026-11-01'"), root)
    assert first.count() > 0
    whole = boiler.merge_drops(spark, events, root)
    replay = boiler.merge_drops(spark, events.where("drop_date >= date'2026-12-01'"), root)
    _same(whole, replay)
    _same(whole, boiler.boiler_history_merge(events))


def test_restate_keeps_a_versioned_history(spark, sf001, scratch):
    from tidewater.plans import cylinder_oil
    from tidewater.plans.hours_history import HoursHistory
    state = os.path.join(scratch, "restate-state")
    out = cylinder_oil.run_propelling_hours_restate(spark, sf001, state_root=state)
    history = HoursHistory(spark, os.path.join(state, "history"))
    assert history.current.version == 2 and history.progress == "2026-12-31"
    _same(out, cylinder_oil.propelling_hours_restate(spark.read.parquet(os.path.join(sf001, "noon_reports.parquet"))))


def test_report_and_snapshot_sinks(spark, sf001, scratch):
    from tidewater.functions.dates import business_date
    from tidewater.plans import compliance
    from tidewater.sources.files import publish_report, snapshot_table
    matrix = compliance.run_missing_report_matrix(spark, sf001)
    path = os.path.join(scratch, "matrix-report")
    publish_report(matrix, path, ["Division", "IMONo"])
    back = spark.read.parquet(path)
    _same(back, matrix)
    snap = os.path.join(scratch, "matrix-snapshots")
    for _ in range(2):
        snapshot_table(matrix, snap, business_date("2027-01-01"))
    copies = spark.read.parquet(snap)
    assert copies.count() == matrix.count()
    assert [r[0].isoformat() for r in copies.select("snapshot_date").distinct().collect()] == ["2026-12-31"]
