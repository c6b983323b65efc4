"""Plan shape: JVM-only expressions, partial aggregation, pruned scans and bounded broadcasts."""

from __future__ import annotations

from callsift.operators import reports, validate
from callsift.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python(spark, small):
    plan = _plan(validate.annotate(spark.read.parquet(f"{small}/call_logs.parquet")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_aggregate_partially(spark, small):
    plan = _plan(reports.connect_rate_by_language(spark.read.parquet(f"{small}/loaded_calls.parquet")))
    assert "partial_count" in plan


def test_duplicate_rule_aggregates_before_the_shuffle(spark, small):
    plan = _plan(validate.annotate(spark.read.parquet(f"{small}/call_logs.parquet")))
    assert "partial_min" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.iso_local_times(spark, small))
    assert "ReadSchema: struct<call_id:string,start_time:timestamp_ntz,end_time:timestamp_ntz>" in plan
    plan = _plan(jobs.key_profile(spark, small))
    assert "ReadSchema: struct<call_id:string>" in plan


def test_top_agents_broadcast_only_the_bounded_top_list(spark, small):
    plan = _plan(reports.top_agent_outcomes(spark.read.parquet(f"{small}/loaded_calls.parquet")))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_latest_row_is_combined_map_side(spark, small):
    from callsift.operators import clean
    plan = _plan(clean.latest_per_key(spark.read.parquet(f"{small}/call_logs.parquet")))
    assert "partial_max_by" in plan
