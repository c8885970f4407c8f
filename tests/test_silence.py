"""Alerts for silent vessels, on a few made-up reports and drops that arrive out of order."""

import datetime as dt

from tidewater.schemas import CONSUMPTION_EVENTS, NOON_REPORTS
from tidewater.streaming.silence import run_silence_watch


def day(d):
    return dt.date(2026, 7, d)


def report(k, vessel, d, written, kind="5"):
    time = dt.datetime(2026, 7, d, 12)
    return (k, vessel, kind, time, None, 3, dt.datetime(2026, 7, written, 23, 59))


def consumption(vessel, d, drop):
    row = dict.fromkeys(CONSUMPTION_EVENTS.fieldNames())
    return tuple((row | {"imo_no": vessel, "event_date": d, "drop_date": day(drop)}).values())


def test_each_silent_day_gives_one_alert(spark, tmp_path):
    reports = [report(1, 1, 1, 1), report(2, 1, 1, 2), report(3, 2, 1, 1), report(4, 3, 1, 1), report(5, 4, 1, 9), report(6, 5, 6, 6),
               report(7, 6, 1, 1, "6"), report(8, 7, 7, 7), report(9, None, 1, 1)]
    drops = [consumption("2.0", "01-07-2026", 4), consumption(" 3", "2026-7-1", 5), consumption("7", "x", 8), consumption(None, None, 10)]
    spark.createDataFrame(reports, NOON_REPORTS).repartition(3).write.parquet(f"{tmp_path}/reports")
    spark.createDataFrame(drops, CONSUMPTION_EVENTS).write.parquet(f"{tmp_path}/drops")

    def run(closed, checkpoint):
        if closed:
            spark.createDataFrame([(day(closed),)], "run_date date").write.mode("append").parquet(f"{tmp_path}/markers")
        found = run_silence_watch(spark, *[f"{tmp_path}/{name}" for name in ("reports", "drops", "markers", "state", checkpoint)])
        return sorted((r.imono, r.report_date.day, r.alert_date.day) for r in found.collect())

    assert run(4, "a") == []
    first = [(1, 1, 5), (3, 1, 5)]
    assert run(8, "a") == first
    assert run(3, "a") == first
    # The report of vessel 4 was written late; a restart without a checkpoint repeats nothing.
    last = [*first, (4, 1, 5), (5, 6, 10)]
    assert run(10, "a") == last
    assert run(None, "b") == last
    spark.createDataFrame([consumption(None, None, 11)], CONSUMPTION_EVENTS).write.mode("append").parquet(f"{tmp_path}/drops")
    assert run(11, "b") == [*last, (7, 7, 11)]
