"""Validation rules on hand-built records, including the odd forms the dialer writes."""

from __future__ import annotations

import pytest
from helpers import ABSENT, raw_frame, raw_row, shuffled_rows

from callsift.operators import validate

# Made-up records: (overrides, expected messages); every case has its own call_id.
CASES = [
    ({}, []),
    ({"agent_id": None}, ["missing field: agent_id"]),
    ({"agent_id": " "}, []),
    ({"agent_id": ABSENT}, ["missing field: agent_id"]),
    ({"retry_flag": None}, ["missing field: retry_flag"]),
    ({"retry_flag": ABSENT}, ["missing field: retry_flag"]),
    ({"retry_flag": "true"}, ["retry_flag is not a boolean"]),
    ({"retry_flag": 1}, ["retry_flag is not a boolean"]),
    ({"retry_flag": ""}, ["missing field: retry_flag", "retry_flag is not a boolean"]),
    ({"amount_promised": None}, []),
    ({"amount_promised": ABSENT}, []),
    ({"amount_promised": "12"}, ["amount_promised is not a number"]),
    ({"amount_promised": True}, []),
    ({"amount_promised": -5}, []),
    ({"amount_promised": 1100.0}, []),
    ({"call_outcome": "Connected"}, ["invalid call_outcome: Connected"]),
    ({"call_outcome": " connected"}, ["invalid call_outcome:  connected"]),
    ({"language": ""}, ["missing field: language", "invalid language: "]),
    ({"language": "हिंदी"}, ["invalid language: हिंदी"]),
    ({"disposition_code": "ptp"}, ["invalid disposition_code: ptp"]),
    ({"start_time": ""}, ["missing field: start_time", "malformed start_time: "]),
    ({"start_time": "123"}, ["malformed start_time: 123"]),
    ({"start_time": "2026"}, ["malformed start_time: 2026"]),
    ({"start_time": "2026-02-30T11:00:00"}, ["malformed start_time: 2026-02-30T11:00:00"]),
    ({"start_time": "2026-04-05T24:10:00"}, ["malformed start_time: 2026-04-05T24:10:00"]),
    ({"start_time": "2026-07-01T10:00:00+5:30"}, ["malformed start_time: 2026-07-01T10:00:00+5:30"]),
    ({"start_time": " 2026-07-01T10:00:00"}, ["malformed start_time:  2026-07-01T10:00:00"]),
    ({"start_time": "0000-01-01T10:00:00"}, ["malformed start_time: 0000-01-01T10:00:00"]),
    ({"start_time": "0001-01-01T10:00:00"}, []),
    ({"start_time": "2026-07-01"}, []),
    ({"start_time": "2026-07-01T10"}, []),
    ({"start_time": "2026-07-01T10Z"}, []),
    ({"start_time": "2026-07-01 10:00"}, []),
    ({"start_time": "2026-07-01T10:00:00.123456789Z"}, []),
    ({"end_time": "2026-13-01T25:61:00"}, ["malformed end_time: 2026-13-01T25:61:00"]),
    ({"end_time": "2026-07-01T10:00:00"}, ["end_time is not after start_time"]),
    ({"end_time": "2026-07-01T15:29:59+05:30"}, ["end_time is not after start_time"]),
    ({"end_time": "2026-07-01T15:30:01+05:30"}, []),
    ({"start_time": "2026-07-01T10:00:00+02:00", "end_time": "2026-07-01T09:00:00+00:00"}, []),
    ({"start_time": None, "end_time": "2026-07-01T09:00:00"}, ["missing field: start_time"]),
]


def test_rule_cases(spark):
    rows = [raw_row(i, f"C{i}", **ov) for i, (ov, _) in enumerate(CASES)]
    got = {r["_seq"]: r["validation_errors"] for r in validate.annotate(raw_frame(spark, rows)).collect()}
    for i, (ov, expected) in enumerate(CASES):
        assert got[i] == expected, (ov, got[i])


def test_first_valid_row_claims_the_key(spark):
    rows = [
        raw_row(0, "D", agent_id=None),
        raw_row(1, "D"),
        raw_row(2, "D"),
        raw_row(3, "D", language="Tamil"),
        raw_row(4, "E", agent_id=None),
        raw_row(5, "E", agent_id=None),
        raw_row(6, None),
        raw_row(7, None),
        raw_row(8, ""),
    ]
    got = {r["_seq"]: r["validation_errors"] for r in validate.annotate(raw_frame(spark, rows)).collect()}
    assert got[0] == ["missing field: agent_id"]
    assert got[1] == []
    assert got[2] == ["duplicate call_id: D"]
    assert got[3] == ["invalid language: Tamil", "duplicate call_id: D"]
    assert got[4] == got[5] == ["missing field: agent_id"]
    assert got[6] == got[7] == ["missing field: call_id"]
    assert got[8] == ["missing field: call_id"]


def test_keys_compare_exactly(spark):
    rows = [raw_row(0, "CALL_1"), raw_row(1, "call_1"), raw_row(2, "CALL_1 "), raw_row(3, "CALL_1")]
    got = {r["_seq"]: r["is_valid"] for r in validate.annotate(raw_frame(spark, rows)).collect()}
    assert got == {0: True, 1: True, 2: True, 3: False}


def test_verdict_does_not_depend_on_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/call_logs.parquet")
    one = validate.annotate(raw.coalesce(1)).select("_seq", "validation_errors")
    many = validate.annotate(raw.repartition(13)).select("_seq", "validation_errors")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_valid_and_quarantine_split_every_row_once(spark, odd):
    raw = spark.read.parquet(f"{odd}/call_logs.parquet")
    annotated = validate.annotate(raw)
    valid, rejected = validate.valid_rows(annotated), validate.rejected_rows(annotated)
    assert valid.count() + rejected.count() == raw.count()
    assert valid.select("_seq").intersect(rejected.select("_seq")).count() == 0
    assert valid.groupBy("call_id").count().filter("count > 1").count() == 0
    assert valid.filter("call_id IS NULL OR call_id = ''").count() == 0
    assert valid.exceptAll(raw).count() == 0


def test_failure_breakdown_counts_every_message(spark):
    rows = [raw_row(0, "A", language="", start_time=""), raw_row(1, "A"), raw_row(2, "A")]
    got = {r["category"]: r["messages"] for r in validate.failure_breakdown(validate.annotate(raw_frame(spark, rows))).collect()}
    assert got == {"missing field": 2, "invalid language": 1, "malformed start_time": 1, "duplicate call_id": 1}


def test_hot_key_holding_a_third_of_rows(spark):
    # One call_id on every third row; some of its rows fail other rules.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            bad = i < 600 and i % 2 == 0
            rows.append(raw_row(i, "HOT", language="Tamil" if bad else "Hindi"))
        else:
            rows.append(raw_row(i, f"K{i % 700}"))
    got = {r["_seq"]: r["validation_errors"] for r in validate.annotate(raw_frame(spark, rows).repartition(7)).collect()}
    # Brute force: walk the rows in arrival order and remember accepted keys.
    accepted = set()
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"K{i % 700}"
        own = ["invalid language: Tamil"] if (i % 3 == 0 and i < 600 and i % 2 == 0) else []
        expected = own + ([f"duplicate call_id: {key}"] if key in accepted else [])
        if not expected:
            accepted.add(key)
        assert got[i] == expected, i


@pytest.mark.parametrize("scope", [[], ["source_file"]])
def test_keys_are_shuffled_once(spark, no_small_tables, scope):
    raw = raw_frame(spark, [raw_row(i, f"C{i}") for i in range(300)] + [raw_row(300, "C7")])
    annotated = validate.annotate(raw, scope=scope)
    assert shuffled_rows(annotated) < 450
    assert annotated.where("not is_valid").count() == 1
