"""Passages, readings in force, covered hours and per-vessel reports against their reference statements."""

import datetime as dt
import os

import pytest

from compare import duck_connection
from tidewater.functions.dates import parse_offset_timestamp
from tidewater.functions.flags import flag_to_int
from tidewater.functions.ids import imo_number
from tidewater.operators.sequence import latest_reading
from tidewater.plans import compliance, passages, vessels

CASES = {
    "sea_passages": passages.run_sea_passages,
    "feed_rate_in_force": passages.run_feed_rate_in_force,
    "consumption_span_coverage": passages.run_consumption_span_coverage,
    "status_report_snapshots": compliance.run_status_report_snapshots,
    "vessel_identities": vessels.run_vessel_identities,
    "vessel_month_report": vessels.run_vessel_month_report,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_connection(root)


def test_latest_reading_is_carried_over_days(spark):
    time = [dt.datetime(2026, 7, d, h) for d, h in ((1, 0), (1, 5), (3, 5), (9, 1))]
    rows = spark.createDataFrame([(k, t) for t in time for k in (1, 2, None)], "k long, t timestamp_ntz")
    readings = spark.createDataFrame([(1, time[1], 0.5), (1, time[2], 0.7), (3, time[0], 0.9)], "k long, t timestamp_ntz, v double")
    found = {(r.k, r.t): r.last and (r.last.t, r.last.v) for r in latest_reading(rows, readings, "k", "t", "last").collect()}
    assert [found[1, t] for t in time] == [None, (time[1], 0.5), (time[2], 0.7), (time[2], 0.7)]
    assert [found[2, t] for t in time] == [None] * 4


def test_values_of_another_form_are_refused(spark):
    rows = spark.createDataFrame([("1d", "2026-07-01 10:00:00 Z", "\t123.0 "), ("1.0", "2026-07-01 10:00:00 +09:00", "12a")], "flag string, time string, imo string")
    a, b = rows.select(flag_to_int("flag").alias("flag"), parse_offset_timestamp("time").cast("string").alias("time"), imo_number("imo").alias("imo")).collect()
    assert tuple(a) == (None, None, 123)
    assert tuple(b) == (1, "2026-07-01 01:00:00", None)
