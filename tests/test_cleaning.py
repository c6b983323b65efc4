"""Cleaning: local times, durations, buckets, calendar columns, imputation and latest-row selection."""

from __future__ import annotations

import datetime as dt

from helpers import raw_frame, raw_row

from callsift.operators import clean
from callsift.functions import timestamps as ts

# (overrides, [seconds, bucket, hour, date, weekend, amount, imputed])
CASES = [
    ({"end_time": "2026-07-01T10:00:59"}, [59, "short", 15, "2026-07-01", False, 1200.0, False]),
    ({"end_time": "2026-07-01T10:01:00"}, [60, "medium", 15, "2026-07-01", False, 1200.0, False]),
    ({"end_time": "2026-07-01T10:05:00"}, [300, "medium", 15, "2026-07-01", False, 1200.0, False]),
    ({"end_time": "2026-07-01T10:05:00.500000"}, [300, "long", 15, "2026-07-01", False, 1200.0, False]),
    ({"end_time": "2026-07-01T10:05:01"}, [301, "long", 15, "2026-07-01", False, 1200.0, False]),
    ({"start_time": "2026-07-03T18:29:59", "end_time": "2026-07-03T18:31:59"}, [120, "medium", 23, "2026-07-03", False, 1200.0, False]),
    ({"start_time": "2026-07-03T18:30:00", "end_time": "2026-07-03T18:32:00"}, [120, "medium", 0, "2026-07-04", True, 1200.0, False]),
    ({"start_time": "2026-07-05T18:30:00", "end_time": "2026-07-05T18:32:00"}, [120, "medium", 0, "2026-07-06", False, 1200.0, False]),
    ({"start_time": "2026-07-01T10:00:00+02:00", "end_time": "2026-07-01T09:00:00+00:00"}, [-3600, "short", 15, "2026-07-01", False, 1200.0, False]),
    ({"start_time": "2026-07-01T10:00:00", "end_time": "2026-07-01T09:59:59.500000"}, [0, "short", 15, "2026-07-01", False, 1200.0, False]),
    ({"amount_promised": None}, [120, "medium", 15, "2026-07-01", False, 0.0, True]),
    ({"amount_promised": 0}, [120, "medium", 15, "2026-07-01", False, 0.0, False]),
    ({"amount_promised": True}, [120, "medium", 15, "2026-07-01", False, 1.0, False]),
]


def test_derived_columns(spark):
    rows = [raw_row(i, f"C{i}", **ov) for i, (ov, _) in enumerate(CASES)]
    out = {r["call_id"]: r for r in clean.clean(raw_frame(spark, rows)).collect()}
    for i, (ov, exp) in enumerate(CASES):
        r = out[f"C{i}"]
        got = [r["call_duration_seconds"], r["duration_bucket"], r["call_hour"], r["call_date"].isoformat(),
               r["is_weekend"], r["amount_promised"], r["is_amount_imputed"]]
        assert got == exp, (ov, got)


def test_local_times_and_flag(spark):
    rows = [raw_row(0, "A", start_time="2026-07-04T14:24:25", end_time="2026-07-04T14:30:00.25Z", retry_flag=True)]
    r = clean.clean(raw_frame(spark, rows)).collect()[0]
    assert r["start_time"] == dt.datetime(2026, 7, 4, 19, 54, 25)
    assert r["end_time"] == dt.datetime(2026, 7, 4, 20, 0, 0, 250000)
    assert r["retry_flag"] is True


def test_latest_start_wins_and_ties_keep_the_earlier_row(spark):
    rows = [
        raw_row(0, "K", start_time="2026-07-01T10:00:00", end_time="2026-07-01T10:30:00", agent_id="a"),
        raw_row(1, "K", start_time="2026-07-01T12:00:00", end_time="2026-07-01T12:30:00", agent_id="b"),
        raw_row(2, "K", start_time="2026-07-01T11:00:00", end_time="2026-07-01T11:30:00", agent_id="c"),
        raw_row(3, "T", start_time="2026-07-01T10:00:00", agent_id="first"),
        raw_row(4, "T", start_time="2026-07-01T10:00:00", agent_id="second"),
        raw_row(5, "O", start_time="2026-07-01T10:00:00+05:30", end_time="2026-07-01T10:30:00", agent_id="offset"),
        raw_row(6, "O", start_time="2026-07-01T09:00:00", end_time="2026-07-01T10:30:00", agent_id="earlier"),
    ]
    got = {r["call_id"]: r["agent_id"] for r in clean.latest_per_key(raw_frame(spark, rows)).collect()}
    assert got == {"K": "b", "T": "first", "O": "offset"}


def test_iso_text_rendering(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 4, 19, 54, 25),), (dt.datetime(2026, 7, 4, 19, 54, 25, 5),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(ts.iso_local_text("t")).collect()]
    assert got == ["2026-07-04T19:54:25+05:30", "2026-07-04T19:54:25.000005+05:30", None]


def test_session_time_zone_does_not_matter(spark):
    rows = [raw_row(0, "Z", start_time="2026-07-03T18:30:00Z", end_time="2026-07-03T18:31:00+00:00")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = clean.clean(raw_frame(spark, rows)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["call_hour"], r["call_date"].isoformat(), r["call_duration_seconds"]) == (0, "2026-07-04", 60)
