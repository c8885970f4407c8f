"""The stored hours history: equal to restating everything, without touching older days."""

import datetime as dt
import random
from pathlib import Path

import pytest

from tidewater.operators.hours import HOURS_COLUMNS, lag_and_duration, propelling_hours, restate, restate_seeded, seeded_lag_and_duration
from tidewater.plans import hours_history
from tidewater.plans.hours_history import HoursHistory

REPORT = "eventid long, imono long, reporttime timestamp_ntz, spantype int, spantime timestamp_ntz"


def reports(spark, first, last, start_id, vessels=(9000001, 9000002, 9000003)):
    """Made-up reports for the test, from day `first` to `last` of July; some values are null and some times repeat."""
    rng = random.Random(start_id)
    rows = []
    for day in range(first, last + 1):
        for vessel in vessels:
            for _ in range(rng.choice([0, 1, 3])):
                time = dt.datetime(2026, 7, day, rng.choice([0, 8, 20]), rng.choice([0, 30]))
                span = None if rng.random() < 0.1 else time.replace(hour=rng.randrange(24), minute=0)
                rows.append((start_id + len(rows), vessel, time, rng.choice([1, 2, 3, 3, 3, None]), span))
    return spark.createDataFrame(rows, REPORT)


def same(a, b):
    a, b = a.select(*HOURS_COLUMNS), b.select(*HOURS_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_updates_equal_restating_the_whole_history(spark, tmp_path):
    history = HoursHistory(spark, str(tmp_path))
    start = reports(spark, 1, 9, 0)
    history.apply(lag_and_duration(start), "a")
    expected = propelling_hours(start)
    same(history.read(), expected)
    steps = [(8, 11, (9000001, 9000002)), (10, 12, (9000002, 9000004)), (10, 12, (9000002, 9000004)), (20, 21, (9000001,)), (2, 3, (9000003,))]
    for k, (first, last, vessels) in enumerate(steps):
        increment = lag_and_duration(reports(spark, first, last, 1000 * (first + 1), vessels))
        expected = restate(expected, increment)
        history = HoursHistory(spark, str(tmp_path))
        history.apply(increment, str(k))
        assert history.progress == str(k)
        same(history.read(), expected)
    history.apply(increment.limit(0), "none")
    history.compact()
    assert history.progress == "none"
    same(HoursHistory(spark, str(tmp_path)).read(), expected)


def test_older_days_are_not_read(spark, tmp_path):
    """Files of older days are overwritten with bytes that no reader accepts (corrupted for the test)."""
    history = HoursHistory(spark, str(tmp_path))
    history.apply(lag_and_duration(reports(spark, 1, 20, 0)), "a")
    for day in range(1, 17):
        for file in Path(tmp_path).glob(f"segments/*/report_day=2026-07-{day:02}/*.parquet"):
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
            file.write_bytes(b"unreadable")
    history.apply(lag_and_duration(reports(spark, 18, 22, 5000)), "b")
    assert history.table.read(history.current).where("report_day >= date'2026-07-18'").count() > 0
    with pytest.raises(Exception, match="(?i)parquet"):
        history.read().collect()


def test_carried_span_type_gives_the_true_hours(spark, tmp_path):
    start, increment = reports(spark, 1, 9, 0), reports(spark, 8, 11, 900)
    history = HoursHistory(spark, str(tmp_path))
    history.apply(lag_and_duration(start), "a")
    cut = increment.agg({"reporttime": "min"}).first()[0]
    expected = restate_seeded(propelling_hours(start), increment)
    history.replace_tail(seeded_lag_and_duration(increment, history.carry(cut)), cut, "b")
    same(history.read(), expected)


def test_updates_run_in_small_tasks_and_keep_days_together(spark, tmp_path, monkeypatch):
    """A task gets few rows, however many an update has; the session's settings return afterwards."""
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(key) for key in keys]
    monkeypatch.setattr(hours_history, "ROWS_PER_TASK", 2)
    history = HoursHistory(spark, str(tmp_path))
    commit, seen = history.table.commit_tail, []

    def watched(*args):
        seen.append([spark.conf.get(key) for key in keys])
        return commit(*args)

    monkeypatch.setattr(history.table, "commit_tail", watched)
    start = reports(spark, 1, 9, 0)
    history.apply(lag_and_duration(start), "a")
    assert seen == [[str(max(start.count() // 2, int(before[0]))), "8m"]]
    assert [spark.conf.get(key) for key in keys] == before
    days = [file.parent for file in Path(tmp_path).glob("segments/*/report_day=*/*.parquet")]
    assert len(days) == len(set(days)) > 5
