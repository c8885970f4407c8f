"""Learned checks on the machine log: a known law is found again, level changes equal trying every split,
and findings that were held out agree with the detector."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.plans import models
from tidewater.schemas import INSPECTED_DAYS, MACHINE_LOG
from tidewater.sources.tables import Tables

START = dt.date(2026, 7, 1)


def made_up_log(spark, moves, days=160, seed=3, noise=0.03):
    """Made-up boiler readings for the test: rate = level + 0.002 * output - 0.03 * temperature + noise.

    ``moves`` maps a vessel to (level, day from which it moves, by how much); some readings
    are missing, incomplete or logged twice.
    """
    rng = random.Random(seed)
    rows = []
    for vessel, (level, day, step) in moves.items():
        for d in range(days):
            if rng.random() < 0.1:
                continue
            t, o = rng.uniform(5, 32), rng.uniform(50, 900)
            rate = level + 0.002 * o - 0.03 * t + rng.gauss(0, noise) + (step if d >= day else 0)
            row = (vessel, START + dt.timedelta(days=d), 6, None if rng.random() < 0.02 else t, o, rate)
            rows += [row, row] if rng.random() < 0.05 else [row]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], MACHINE_LOG)


MOVES = {1: (2.0, 999, 0.0), 2: (3.0, 120, 0.5), 3: (2.5, 110, -0.4), 4: (2.2, 999, 0.0)}


def test_rates_and_drift_follow_the_law(spark):
    log = made_up_log(spark, MOVES)
    output, temperature = models.fit_boiler_rate(models.machine_readings(log))
    assert abs(output - 0.002) < 1e-4 and abs(temperature + 0.03) < 1e-3
    found = {(r.imono, r.month.month): r for r in models.boiler_rate_drift(log).collect()}
    assert {key for key, r in found.items() if r.drifting} == {(v, m) for v in (2, 3) for m in (11, 12)} & set(found) | {
        key for key in ((2, 10), (3, 10)) if found[key].drifting}
    assert abs(found[2, 11].residual - 0.5) < 0.05 and abs(found[3, 11].residual + 0.4) < 0.05


def test_level_change_equals_trying_every_split(spark):
    log = made_up_log(spark, MOVES | {5: (2.0, 10, 1.0)}, noise=0.2)
    readings = models.machine_readings(log)
    a, b = models.fit_boiler_rate(readings)
    series = {}
    for r in readings.collect():
        series.setdefault(r.imono, []).append((r.log_date, r.oil_consumption_rate - a * r.ave_output - b * r.seawater_temperature))

    def squares(xs):
        return sum((x - sum(xs) / len(xs)) ** 2 for x in xs)

    found = {r.imono: r for r in models.boiler_level_change(log).collect()}
    assert found.keys() == series.keys()
    for vessel, rows in series.items():
        tried = []
        for day in sorted({d for d, _ in rows}):
            parts = [x for d, x in rows if d < day], [x for d, x in rows if d >= day]
            if min(len({d for d, _ in rows if d < day}), len({d for d, _ in rows if d >= day})) >= models.MIN_DAYS:
                tried.append((squares(parts[0]) + squares(parts[1]), day, sum(parts[0]) / len(parts[0]), sum(parts[1]) / len(parts[1])))
        least, day, before, after = min(tried)
        r = found[vessel]
        assert r.changed_on == day and abs(r.level_before - before) < 1e-9 and abs(r.level_after - after) < 1e-9
        assert abs(r.explained - (1 - least / squares([x for _, x in rows]))) < 1e-9
    short = log.where(F.col("log_date") < F.lit(START + dt.timedelta(days=20)))
    assert models.boiler_level_change(short).count() == 0


def test_findings_are_one_per_day(spark):
    day = START
    rows = [(1, 1, day, True), (2, 1, day, True), (3, 2, day, True), (4, 2, day, False), (5, 3, day, None), (6, 4, day, None), (7, 4, day, False)]
    found = models.findings(spark.createDataFrame(rows, INSPECTED_DAYS)).collect()
    assert {(r.imono, r.abnormal) for r in found} == {(1, True), (4, False)}


def test_detector_agrees_with_held_out_findings(spark, sf001):
    days = models.run_consumption_anomaly_detector(spark, sf001).persist()
    log = Tables(spark, sf001).machine_log
    assert days.count() == models.machine_readings(log).select("imono", "log_date").distinct().count()
    accuracy = models.detector_accuracy(days).first()
    assert accuracy.findings > 80 and accuracy.precision > 0.7
    held = days.where("held_out and finding").agg(F.avg(F.col("anomalous").cast("int"))).first()[0]
    assert held > 0.8
    days.unpersist()
