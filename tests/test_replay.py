"""The one-pass daily replay against a day-by-day application of the hours job."""

import datetime as dt
import os

import pandas as pd
import pytest

from tidewater.plans import cylinder_oil as co

KEPT = {"5", "6", "10", "13", "16"}


def _prop_text(ts, last):
    if last != 3 or pd.isna(ts):
        return None
    t = ts.to_pydatetime()
    if t.hour == t.minute == t.second == t.microsecond == 0:
        return "24:00:00"
    text = t.strftime("%H:%M:%S")
    return text + (f".{t.microsecond:06d}" if t.microsecond else "")


def _seconds(text):
    if text is None:
        return 0.0
    h, m, s = text.split(":")
    return int(h) * 3600 + int(m) * 60 + float(s)


def brute_force_replay(noon: pd.DataFrame, first: str, last: str) -> pd.DataFrame:
    """Apply the daily job day by day, exactly as production would."""
    kept = noon[noon.eventtype.isin(KEPT) & noon.imono.notna()].copy()
    hist = None
    day = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    while day <= end:
        mid = pd.Timestamp(day)
        inc = kept[(kept.reporttime >= mid - pd.Timedelta(days=3)) & (kept.updatedtime < mid)]
        if len(inc):
            inc = inc.sort_values(["imono", "reporttime", "eventid"]).copy()
            inc["LastSpanType"] = inc.groupby("imono")["spantype"].shift(1)
            inc["PropHours"] = [_prop_text(t, l) for t, l in zip(inc.spantime, inc.LastSpanType)]
            cut = inc.reporttime.min()
            hist = inc if hist is None else pd.concat([hist[hist.reporttime < cut], inc])
        day += dt.timedelta(days=1)
    hist = hist.sort_values(["imono", "reporttime", "eventid"]).copy()
    hist["secs"] = [_seconds(t) for t in hist.PropHours]
    hist["CumuPropHours"] = hist.groupby("imono")["secs"].cumsum() / 3600
    return hist


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_replay_equals_day_by_day(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    noon = pd.read_parquet(os.path.join(root, "noon_reports.parquet"))
    expected = brute_force_replay(noon, co.REPLAY_FIRST_RUN, co.REPLAY_LAST_RUN)
    got = co.run_hours_daily_replay(spark, root).toPandas()
    assert len(got) == len(expected)
    e = expected.set_index("eventid")
    g = got.set_index("eventid")
    assert set(e.index) == set(g.index)
    g = g.loc[e.index]
    assert (g.PropHours.fillna("-") == e.PropHours.fillna("-")).all()
    assert ((g.LastSpanType.isna() & e.LastSpanType.isna()) | (g.LastSpanType == e.LastSpanType)).all()
    assert ((g.CumuPropHours - e.CumuPropHours).abs() < 1e-6).all()
