"""Reports: rates, means, ties, empty input and ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callsift.operators import reports
from callsift.schema import CALLS_SCHEMA


def calls(spark, rows):
    """Calls with only the fields a report reads set; others null."""
    names = [f.name for f in CALLS_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CALLS_SCHEMA)


def test_long_call_stats_include_imputed_zeros_unless_excluded(spark):
    df = calls(spark, [
        {"duration_bucket": "long", "amount_promised": 1000.0, "is_amount_imputed": False},
        {"duration_bucket": "long", "amount_promised": 0.0, "is_amount_imputed": True},
        {"duration_bucket": "short", "amount_promised": 50.0, "is_amount_imputed": False},
    ])
    assert tuple(reports.long_call_stats(df).collect()[0]) == (66.67, 500.0)
    assert tuple(reports.long_call_stats(df, exclude_imputed=True).collect()[0]) == (66.67, 1000.0)


def test_long_call_stats_without_long_calls_and_on_empty_table(spark):
    short_only = calls(spark, [{"duration_bucket": "short", "amount_promised": 5.0}])
    assert tuple(reports.long_call_stats(short_only).collect()[0]) == (0.0, None)
    assert tuple(reports.long_call_stats(calls(spark, [])).collect()[0]) == (None, None)


def test_empty_table_gives_no_rows_elsewhere(spark):
    empty = calls(spark, [])
    for report in (reports.connect_rate_by_language, reports.callback_rate_by_hour, reports.peak_callback_hour,
                   reports.top_agent_outcomes, reports.top_agent_totals, reports.daily_volume):
        assert report(empty).count() == 0


def test_rates_round_half_up_from_the_exact_ratio(spark):
    # 1 of 8 is 12.5 exactly; 1 of 200 is 0.5; 2 of 3 is 66.666...; 1 of 16 is 6.25
    rows = []
    for lang, k, n in (("A", 1, 8), ("B", 1, 200), ("C", 2, 3), ("D", 1, 16)):
        rows += [{"language": lang, "call_outcome": "connected"}] * k
        rows += [{"language": lang, "call_outcome": "no_answer"}] * (n - k)
    got = {r.language: r.connect_rate_pct for r in reports.connect_rate_by_language(calls(spark, rows)).collect()}
    assert got == {"A": 12.5, "B": 0.5, "C": 66.67, "D": 6.25}


def test_mean_rounds_half_up(spark):
    rows = [{"duration_bucket": "long", "amount_promised": a, "is_amount_imputed": False} for a in (1.0, 1.01)]
    assert reports.long_call_stats(calls(spark, rows)).collect()[0][1] == 1.01


def test_top_agents_break_ties_by_id_and_never_exceed_three(spark):
    rows = []
    for agent, n in (("A", 5), ("B", 4), ("D", 3), ("C", 3), (None, 9)):
        rows += [{"agent_id": agent, "call_outcome": "connected"}] * n
    df = calls(spark, rows)
    assert [tuple(r) for r in reports.top_agent_totals(df).collect()] == [("A", 5), ("B", 4), ("C", 3)]
    outcomes = reports.top_agent_outcomes(df).collect()
    assert {r.agent_id for r in outcomes} == {"A", "B", "C"}
    assert sum(r.calls for r in outcomes) == 12


def test_report_order(spark):
    rows = ([{"call_hour": 9, "call_outcome": "callback_requested"}] * 1 + [{"call_hour": 9, "call_outcome": "x"}] * 1
            + [{"call_hour": 3, "call_outcome": "callback_requested"}] * 1 + [{"call_hour": 3, "call_outcome": "x"}] * 1
            + [{"call_hour": 5, "call_outcome": "x"}])
    got = [r.call_hour for r in reports.callback_rate_by_hour(calls(spark, rows)).collect()]
    assert got == [3, 9, 5]
    assert tuple(reports.peak_callback_hour(calls(spark, rows)).collect()[0]) == (3, 50.0)


def test_daily_volume_has_no_empty_days(spark):
    df = calls(spark, [{"call_date": dt.date(2026, 7, 1)}, {"call_date": dt.date(2026, 7, 3)}])
    assert [r.call_date.day for r in reports.daily_volume(df).collect()] == [1, 3]


def test_laws_on_real_table(spark, small):
    df = spark.read.parquet(f"{small}/loaded_calls.parquet")
    total = df.count()
    assert reports.daily_volume(df).agg(F.sum("calls")).collect()[0][0] == total
    by_hour = reports.connect_rate_by_language_and_hour(df).groupBy("language").agg(F.sum("total_calls").alias("n"))
    by_lang = reports.connect_rate_by_language(df).select("language", F.col("total_calls").alias("n"))
    assert by_hour.exceptAll(by_lang).count() == 0
    totals = {r.agent_id: r.total_calls for r in reports.top_agent_totals(df).collect()}
    mix = reports.top_agent_outcomes(df).groupBy("agent_id").agg(F.sum("calls").alias("n")).collect()
    assert {r.agent_id: r.n for r in mix} == totals
    per_date = reports.daily_volume_by_outcome(df).groupBy("call_date").agg(F.sum("calls").alias("calls"))
    assert per_date.exceptAll(reports.daily_volume(df)).count() == 0
