"""Hand-worked cases for the column functions and operators, on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.functions.dates import (
    DAY_FIRST_PATTERN,
    ISO_DATE_PATTERN,
    OFFSET_TIMESTAMP_PATTERN,
    format_utc_instant,
    normalize_event_date,
    parse_event_date,
    parse_history_time,
    parse_offset_timestamp,
)
from tidewater.functions.durations import duration_seconds, first_token, time_of_day_text
from tidewater.functions.flags import count_flags, flag_to_int
from tidewater.operators.consumption import above_minimums
from tidewater.operators.hours import HOURS_COLUMNS, kept_reports, lag_and_duration, restate, restate_seeded
from tidewater.operators.joins import decode_codes
from tidewater.operators.sequence import chunked_lag, chunked_running_sum, day_chunk
from tidewater.plans.compliance import missing_report_matrix
from tidewater.plans.cylinder_oil import recent_reports
from tidewater.schemas import CONSUMPTION_EVENTS, NOON_REPORTS


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("05-01-2024", "05-01-2024"), ("5-1-2024", "05-01-2024"), ("2024-01-05", "05-01-2024"),
    ("31-02-2024", None), ("junk", None), (None, None)])
def test_event_date(spark, text, expected):
    assert _one(spark, text, normalize_event_date) == expected


def test_offset_timestamp_to_utc(spark):
    out = _one(spark, "2024-01-05 12:00:00.0000000 +09:00", lambda c: format_utc_instant(parse_offset_timestamp(c)))
    assert out == "2024-01-05 03:00:00+00:00"
    assert _one(spark, "2024-01-05 12:00:00 +09:00", parse_offset_timestamp) == dt.datetime(2024, 1, 5, 3)
    assert _one(spark, "not a time", parse_offset_timestamp) is None


def test_history_time_accepts_both_spellings(spark):
    a = _one(spark, "05-01-2024 12:00:00", parse_history_time)
    b = _one(spark, "2024-01-05 12:00:00", parse_history_time)
    assert a == b == dt.datetime(2024, 1, 5, 12)


def test_first_token(spark):
    assert _one(spark, "12:00:00 +09:00", first_token) == "12:00:00"
    assert _one(spark, "12:00:00", first_token) == "12:00:00"


@pytest.mark.parametrize("text,expected", [
    ("TRUE", 1), ("True", 1), ("1", 1), ("1.0", 1), ("FALSE", 0), ("False", 0), ("0", 0),
    (None, 0), ("yes", None), ("true", None), ("2", None)])
def test_flags(spark, text, expected):
    assert _one(spark, text, flag_to_int) == expected


def test_count_flags(spark):
    df = spark.createDataFrame([(1, 1, 0, None, 0, 1)], ",".join(f"f{k} int" for k in range(6)))
    assert df.select(count_flags([f"f{k}" for k in range(6)]).alias("n")).first().n == 3


@pytest.mark.parametrize("text,seconds", [
    ("24:00:00", 86400), ("06:30:00", 23400), ("", 0), ("junk", 0), (None, 0),
    ("1 days 02:00:00", 93600), ("00:00:01.500000", 1.5)])
def test_duration_seconds(spark, text, seconds):
    assert float(_one(spark, text, duration_seconds)) == seconds


@pytest.mark.parametrize("ts,text", [
    (dt.datetime(2024, 1, 5), "24:00:00"), (dt.datetime(2024, 1, 5, 6, 30), "06:30:00"),
    (dt.datetime(2024, 1, 5, 6, 30, 0, 250000), "06:30:00.250000")])
def test_time_of_day_text(spark, ts, text):
    assert _one(spark, ts, time_of_day_text, "timestamp_ntz") == text


def _reports(spark, rows):
    """Made-up reports: (eventid, imono, day of January 2024 at noon, spantype, spantime time, updated)."""
    out = []
    for eid, imo, day, stype, span in rows:
        rt = dt.datetime(2024, 1, day, 12) if day else None
        st = None if span is None else dt.datetime.combine(dt.date(2024, 1, day or 1), span)
        out.append((eid, imo, "5", rt, st, stype, dt.datetime(2024, 1, 31)))
    return spark.createDataFrame(out, NOON_REPORTS)


HISTORY = [(1, 1, 1, 3, "10:00:00"), (2, 1, 2, 3, "24:00:00"), (9, 2, 3, 3, "05:00:00")]
INCREMENT = [(2, 1, 2, 3, dt.time(0)), (3, 1, 3, 3, dt.time(0)), (4, 1, 4, None, dt.time(6, 30)),
             (5, 1, 5, 3, dt.time(8)), (6, 1, 6, 1, None), (7, None, 1, 3, dt.time(1))]


def _history(spark):
    rows = [(eid, imo, dt.datetime(2024, 1, day, 12), stype, None, 3, text)
            for eid, imo, day, stype, text in HISTORY]
    return spark.createDataFrame(rows, "eventid bigint, imono bigint, reporttime timestamp_ntz, spantype int, "
                                       "spantime timestamp_ntz, LastSpanType int, PropHours string")


def test_restate_batch_scope(spark):
    inc = kept_reports(_reports(spark, INCREMENT))
    out = {r.eventid: r for r in restate(_history(spark), lag_and_duration(inc)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    expect = {1: ("10:00:00", 10.0), 2: (None, 10.0), 3: ("24:00:00", 34.0), 4: ("06:30:00", 40.5),
              5: (None, 40.5), 6: (None, 40.5)}
    for eid, (text, total) in expect.items():
        assert (out[eid].PropHours, out[eid].CumuPropHours) == (text, total)


def test_restate_history_scope(spark):
    inc = kept_reports(_reports(spark, INCREMENT))
    out = {r.eventid: r for r in restate_seeded(_history(spark), inc).collect()}
    expect = {1: 10.0, 2: 34.0, 3: 58.0, 4: 64.5, 5: 64.5, 6: 64.5}
    assert {k: out[k].CumuPropHours for k in expect} == expect
    assert out[2].PropHours == "24:00:00"


def test_restate_with_empty_or_timeless_increment_keeps_history(spark):
    hist = _history(spark)
    empty = kept_reports(_reports(spark, [(7, None, 1, 3, dt.time(1))]))
    assert restate(hist, lag_and_duration(empty)).count() == 3
    timeless = kept_reports(_reports(spark, [(8, 1, None, 3, dt.time(1))]))
    out = restate(hist, lag_and_duration(timeless)).select("eventid").collect()
    assert sorted(r.eventid for r in out) == [1, 2, 8, 9]


def test_lookback_bound_is_inclusive_midnight(spark):
    rows = [(1, 1, "5", dt.datetime(2024, 1, 27), None, 3, dt.datetime(2024, 1, 30)),
            (2, 1, "5", dt.datetime(2024, 1, 26, 23, 59, 59), None, 3, dt.datetime(2024, 1, 30)),
            (3, 1, "7", dt.datetime(2024, 1, 28), None, 3, dt.datetime(2024, 1, 30))]
    df = spark.createDataFrame(rows, NOON_REPORTS)
    assert [r.eventid for r in recent_reports(df, "2024-01-30").collect()] == [1]


def test_minimums_are_strict_and_drop_nulls(spark):
    names = [f.name for f in CONSUMPTION_EVENTS.fields]
    base = dict.fromkeys(names)
    rows = []
    for i, (t, o, r) in enumerate([(26, 41, 0.6), (25, 41, 0.6), (26, 40, 0.6), (26, 41, 0.5),
                                   (None, 41, 0.6), (26, float("nan"), 0.6)]):
        rec = dict(base, event_id=str(i), seawater_temperature=float(t) if t is not None else None,
                   ave_output=float(o), oil_consumption_rate=r)
        rows.append(tuple(rec[n] for n in names))
    df = spark.createDataFrame(rows, CONSUMPTION_EVENTS)
    assert [r.event_id for r in above_minimums(df).collect()] == ["0"]


def test_decode_codes_exact_match(spark):
    master = spark.createDataFrame(
        [("VESSEL_TYPE", "A", "Tanker"), ("VESSEL_TYPE", "B", "Bulker"), ("VESSEL_TYPE", "B", "Bulk carrier"),
         ("CHARTERER", "A", "Other domain"), ("Vessel_Type", "C", "Wrong case")],
        "itemno string, value string, title string")
    vessels = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "A "), (5, None)],
                                    "imono bigint, typeofvessel string")
    out = decode_codes(vessels, master, [("typeofvessel", "VESSEL_TYPE", "VesselKind")])
    got = sorted((r.imono, r.VesselKind) for r in out.collect())
    assert got == [(1, "Tanker"), (2, "Bulk carrier"), (2, "Bulker"), (3, None), (4, None), (5, None)]


def test_missing_report_matrix_case(spark):
    names = [f.name for f in CONSUMPTION_EVENTS.fields]
    base = dict.fromkeys(names)
    events = [("1", "31-01-2024", 6), ("1", "31-01-2024", 6), ("1", "31-01-2024", 4),
              ("2", "31-01-2024", 6), ("4", "31-01-2024", 6), ("1", "2024-02-01", 6)]
    rows = [tuple(dict(base, imo_no=v, event_date=d, machine_id=m)[n] for n in names) for v, d, m in events]
    feed = spark.createDataFrame(rows, CONSUMPTION_EVENTS)
    fleet = spark.createDataFrame([("1", "V1", "D"), ("2.0", "V2", "D"), (" 3", "V3", "D")],
                                  "IMONo string, VesselName string, Division string")
    m = {r.IMONo: (r["31-01-2024"], r["01-02-2024"]) for r in missing_report_matrix(feed, fleet).collect()}
    assert m == {"1": ("ok", "ok"), "2": ("ok", "missing"), "3": ("missing", "missing")}


def test_chunked_operators_equal_plain_windows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.4 else rng.randrange(2, 30)  # key 1 is a hot key
        t = None if rng.random() < 0.03 else dt.datetime(2026, 7, 1) + dt.timedelta(minutes=rng.randrange(200000))
        rows.append((i, key, t, rng.choice([1, 2, 3, 4, None]), rng.randrange(100)))
    df = spark.createDataFrame(rows, "eventid bigint, imono bigint, reporttime timestamp_ntz, spantype int, v bigint")
    order = [F.asc_nulls_last("reporttime"), F.asc("eventid")]
    w = Window.partitionBy("imono").orderBy(*order)
    plain = df.select("eventid", F.lag("spantype").over(w).alias("lag"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    staged = df.withColumn("chunk", day_chunk("reporttime", "eventid"))
    lagged = chunked_lag(staged, ["imono"], order, ["reporttime", "eventid"], "chunk", "spantype", "lag")
    summed = chunked_running_sum(lagged, ["imono"], order, "chunk", "v", "run")
    chunked = summed.select("eventid", "lag", "run")
    assert plain.exceptAll(chunked).count() == 0 and chunked.exceptAll(plain).count() == 0


def test_hours_columns_order():
    assert HOURS_COLUMNS[:3] == ["eventid", "imono", "reporttime"]


def test_one_pass_hours_equal_two_passes(spark):
    from tidewater.operators.hours import propelling_hours_one_pass, with_totals
    rng = random.Random(23)
    rows = []
    for i in range(4000):
        imo = 1 if rng.random() < 0.35 else rng.randrange(2, 40)  # vessel 1 is a hot vessel
        rt = None if rng.random() < 0.02 else dt.datetime(2026, 7, 1) + dt.timedelta(minutes=rng.randrange(300000))
        span = None if rng.random() < 0.05 else dt.datetime(2026, 7, 1) + dt.timedelta(
            seconds=rng.randrange(86400), microseconds=rng.choice([0, 0, 250000]))
        rows.append((i, imo, "5", rt, span, rng.choice([1, 2, 3, 3, 4, None]), dt.datetime(2027, 1, 1)))
    df = spark.createDataFrame(rows, NOON_REPORTS).drop("eventtype", "updatedtime")
    one = propelling_hours_one_pass(df).select(*HOURS_COLUMNS)
    two = with_totals(lag_and_duration(df)).select(*HOURS_COLUMNS)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_quarantine_names_bad_columns_in_table_order(spark):
    from tidewater.operators.consumption import with_reason
    from tidewater.schemas import CONSUMPTION_EVENTS
    row = dict.fromkeys(CONSUMPTION_EVENTS.fieldNames()) | {"voyage_id": 1, "vessel_id": 2, "is_dg5_used": "yes", "span_time": "x", "event_date": "31-02-2026"}
    events = spark.createDataFrame([tuple(row.values())], CONSUMPTION_EVENTS)
    assert with_reason(events).first().reason == "event_date,span_time,is_dg5_used,machine_id"


def test_csv_keeps_outer_spaces(spark, tmp_path):
    from tidewater.sources.files import read_csv_by_header, write_csv
    rows = spark.createDataFrame([(" a ", 1), ("b  ", 2)], "name string, n int")
    write_csv(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv_by_header(spark, str(tmp_path / "csv"), rows.schema).collect())) == [(" a ", 1), ("b  ", 2)]


def test_exact_median_of_a_hot_key_with_many_values(spark):
    import random
    import statistics

    from tidewater.operators.sequence import exact_median
    draw = random.Random(11)
    values = {"hot": [draw.gauss(1, 2) for _ in range(5000)], "even": [1.0, 4.0, 4.0, 9.0, -2.0, 5.0],
              "odd": [0.5, 0.25, 0.5], "pair": [1.0, 2.0], "one": [3.0]}
    df = spark.createDataFrame([(k, v) for k, some in values.items() for v in some], "k string, v double")
    found = {r.k: r.m for r in exact_median(df, "k", "v", "m").collect()}
    assert found == {k: statistics.median(some) for k, some in values.items()}


def test_plain_dates_and_times_read_as_their_patterns_say(spark):
    """Made-up values, many of them wrong on purpose."""
    days = ["05-01-2024", "5-1-2024", "31-02-2024", "29-02-2024", "29-02-2023", "2024-02-29", "2024-13-01", "2024-1-5", "00-01-2024", "05-01-2024\n", ""]
    clocks = ["17:35:40", "17:35:40.0000000", "17:35:40.123456789", "24:00:00", "23:59:60"]
    times = [f"{day} {clock} {zone}" for day in days for clock in clocks for zone in ("+09:00", "-03:30", "-00:00", "+18:01", "+09:60", "+09:00\n")]
    rows = spark.createDataFrame([(text,) for text in [*days, *times, None]], "c string")
    by_pattern = F.coalesce(F.try_to_date("c", DAY_FIRST_PATTERN), F.try_to_date("c", ISO_DATE_PATTERN))
    time_by_pattern = F.try_to_timestamp("c", F.lit(OFFSET_TIMESTAMP_PATTERN))
    found = rows.select(parse_event_date("c"), by_pattern, parse_offset_timestamp("c"), time_by_pattern).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in found)
    assert sum(r[0] is not None for r in found) == 5 and sum(r[2] is not None for r in found) == 9
