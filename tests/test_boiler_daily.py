"""The daily boiler job and its tables, on small made-up drops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans.boiler import boiler_report
from tidewater.plans.compliance import missing_report_history, read_matrix, status_matrix, update_matrix
from tidewater.operators.consumption import boiler_history
from tidewater.schemas import CONSUMPTION_EVENTS
from tidewater.streaming import boiler_daily
from tidewater.streaming.boiler_daily import run_boiler_daily, state_tables

ONE, TWO = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def _event(imo, machine, day, drop, **more):
    row = dict.fromkeys(CONSUMPTION_EVENTS.fieldNames())
    row |= {"event_id": f"{imo}-{machine}-{day}", "imo_no": imo, "machine_id": machine, "event_date": day, "drop_date": drop,
            "voyage_id": 1, "vessel_id": 1, "span_name": "Propelling", "event_datetime": "2024-01-05 12:00:00.0000000 +09:00"}
    return tuple((row | more).values())


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        _event("1.0", 6, "31-01-2024", ONE, is_dg1_used="TRUE", is_dg2_used="1", is_dg3_used="0", is_dg5_used="False", is_dg6_used="1.0"),
        _event("1", 6, "31-01-2024", ONE), _event("1", 4, "31-01-2024", ONE),
        _event("2", 6, "31-01-2024", ONE), _event("4", 6, "31-01-2024", ONE),
        _event("1", 6, "2024-02-01", TWO, is_dg1_used="maybe"), _event("2", None, "2024-02-01", TWO),
    ]
    return spark.createDataFrame(rows, CONSUMPTION_EVENTS)


@pytest.fixture(scope="module")
def fleet(spark):
    return spark.createDataFrame([("A", "1", "One"), ("A", "2", "Two"), ("B", "3", "Three"), ("B", None, "Four")],
                                 "Division string, IMONo string, VesselName string")


def test_report_counts_generators_and_writes_utc_times(events):
    row = boiler_report(boiler_history(events.where("is_dg2_used = '1'"))).first()
    assert len(row) == 15
    assert (row["Dg Using"], row["EventDateTime"], row["IMONo"]) == (3, "2024-01-05 03:00:00+00:00", "1")


def test_status_history_appends_each_drop_once(spark, events, fleet, scratch):
    root = os.path.join(scratch, "status-history")
    missing_report_history(spark, events.where(F.col("drop_date") == ONE), fleet, root)
    for _ in range(2):
        found = missing_report_history(spark, events, fleet, root).collect()
        assert sorted((str(r.drop_date), r.IMONo, r["Event Date"], r.machines, r["Report Status"]) for r in found if r["Event Date"]) == [
            ("2024-02-01", "1", "31-01-2024", 2, "ok"), ("2024-02-01", "2", "31-01-2024", 1, "ok"),
            ("2024-02-02", "1", "01-02-2024", 1, "ok"), ("2024-02-02", "2", "01-02-2024", 0, "missing"),
        ]
        assert [(r.IMONo, r.is_missing) for r in found if not r["Event Date"]] == [("3", True)] * 2


def test_daily_job_takes_complete_drops_once(spark, events, fleet, scratch):
    root = os.path.join(scratch, "boiler-daily")
    events.repartition(5).write.parquet(f"{root}/landing")
    first, second = (ONE, 7 - 2, 0, 4, 4, 2, 1), (TWO, 2, 2, 1, 5, 1, 2)

    def run(checkpoint):
        return run_boiler_daily(spark, f"{root}/landing", f"{root}/markers", fleet, f"{root}/state", f"{root}/{checkpoint}")

    def mark(day):
        spark.createDataFrame([(day,)], "run_date date").write.mode("append").parquet(f"{root}/markers")

    mark(ONE)
    assert [tuple(r) for r in run("checkpoint").collect()] == [first]
    mark(TWO)
    for checkpoint in ("checkpoint", "checkpoint", "another-checkpoint"):
        assert [tuple(r) for r in run(checkpoint).orderBy("drop_date").collect()] == [first, second]
    tables = state_tables(spark, f"{root}/state")
    assert tables["boiler_report"].read().count() == tables["boiler_history"].read().count() == 5
    assert {r.reason for r in tables["quarantine"].read().collect()} == {"is_dg1_used", "machine_id"}
    archive = spark.read.parquet(f"{root}/state/archive")
    assert archive.where("business_date = drop_date").count() == archive.count() == events.count()
    matrix = read_matrix(spark, f"{root}/state/status_matrix")
    assert sorted(tuple(r)[1:] for r in matrix.collect()) == [
        ("1", "One", "ok", "ok"), ("2", "Two", "ok", "missing"), ("3", "Three", "missing", "missing")]


def test_matrix_keeps_the_sheets_of_other_months(spark, scratch):
    """Made-up status rows arrive in three steps, the last one late; the kept matrix equals one built afresh."""
    root = os.path.join(scratch, "status-matrix")
    schema = "Division string, IMONo string, `Vessel Name` string, day date, `Event Date` string, `Report Status` string"

    def rows(*found):
        days = [(vessel, day and dt.date.fromisoformat(day), status) for vessel, day, status in found]
        return spark.createDataFrame([("A", v, f"Name {v}", d, d and d.strftime("%d-%m-%Y"), s) for v, d, s in days], schema)

    steps = [rows(("1", "2024-01-30", "ok"), ("2", "2024-01-30", "missing"), ("3", None, "missing")),
             rows(("1", "2024-02-01", "ok"), ("2", "2024-02-02", "ok"), ("3", None, "missing")),
             rows(("2", "2024-01-30", "ok"), ("1", "2024-01-29", "ok"), ("2", None, "missing"), ("3", None, "missing"))]
    for step in steps:
        update_matrix(spark, step, root)
    every = steps[0].unionByName(steps[1]).unionByName(steps[2])
    dates = sorted(r[0] for r in every.select("day").where("day is not null").distinct().collect())
    expected = status_matrix(every, dates)
    found = read_matrix(spark, root)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    sheets = spark.read.parquet(f"{root}/commits").groupBy("progress").count().collect()
    assert {r.progress: r["count"] for r in sheets} == {"2024-01": 2, "2024-02": 1}


def test_values_are_checked_in_compiled_methods(spark, events, fleet, tmp_path, monkeypatch):
    """The JVM interprets methods of over 8,000 bytes, so none may check the values; the session's setting returns."""
    key, seen, archive = "spark.sql.codegen.hugeMethodLimit", [], boiler_daily.archive_batch
    before = spark.conf.get(key)

    def watched(*args):
        seen.append(int(spark.conf.get(key)))
        archive(*args)

    monkeypatch.setattr(boiler_daily, "archive_batch", watched)
    events.write.parquet(f"{tmp_path}/landing")
    spark.createDataFrame([(ONE,)], "run_date date").write.parquet(f"{tmp_path}/markers")
    run_boiler_daily(spark, f"{tmp_path}/landing", f"{tmp_path}/markers", fleet, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert seen == [8000] and spark.conf.get(key) == before
