"""Audit records and profiles on hand-built and real tables."""

from __future__ import annotations

from helpers import raw_frame, raw_row
from pyspark.sql import functions as F

from callsift.operators import audit, reports, validate


def test_run_audit_record(spark):
    rows = [raw_row(0, "A"), raw_row(1, "A"), raw_row(2, "B", language="", retry_flag="x"), raw_row(3, "C")]
    r = audit.run_audit(validate.annotate(raw_frame(spark, rows)), "2026-07-18T10:00:00.123456", "call_logs.json").collect()[0]
    assert (r.run_timestamp, r.input_file, r.total_records, r.valid_count, r.invalid_count) == \
        ("2026-07-18T10:00:00.123456", "call_logs.json", 4, 2, 2)
    assert r.failure_breakdown == {"duplicate call_id": 1, "missing field": 1, "invalid language": 1,
                                   "retry_flag is not a boolean": 1}


def test_run_audit_without_rejects_has_an_empty_map(spark):
    r = audit.run_audit(validate.annotate(raw_frame(spark, [raw_row(0, "A")])), "t", "f").collect()[0]
    assert (r.total_records, r.valid_count, r.invalid_count, r.failure_breakdown) == (1, 1, 0, {})


def test_key_profile_counts_null_once_and_empty_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("",), ("A",)], "call_id string")
    r = audit.key_profile(df).collect()[0]
    assert (r.total_rows, r.distinct_keys, r.duplicate_rows) == (6, 4, 2)


def test_approximate_profiles_stay_within_two_percent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/call_logs.parquet")
    exact = audit.key_profile(raw).collect()[0].distinct_keys
    approx = audit.approx_key_profile(raw).collect()[0].approx_distinct_keys
    assert abs(approx - exact) <= 0.02 * exact
    calls = spark.read.parquet(f"{data_root}/sf0.01/loaded_calls.parquet")
    est = reports.approx_distinct_customers_by_date(calls)
    true = calls.filter(F.col("customer_phone").isNotNull()).groupBy("call_date") \
        .agg(F.count_distinct("customer_phone").alias("n"))
    joined = est.join(true, "call_date", "left").collect()
    for r in joined:
        assert r.approx_customers <= r.calls
        assert abs(r.approx_customers - (r.n or 0)) <= max(0.02 * (r.n or 0), 1)


def test_duplicate_key_report(spark):
    rows = [raw_row(0, "D", agent_id=None), raw_row(1, "D"), raw_row(2, "D"), raw_row(3, "E"), raw_row(4, None),
            raw_row(5, None)]
    got = {r.call_id: (r.rows, r.versions, r.first_seq, r.accepted_seq)
           for r in audit.duplicate_key_report(validate.annotate(raw_frame(spark, rows))).collect()}
    assert got == {"D": (3, 2, 0, 1)}


def test_cleaning_summary_buckets_sum_to_rows(spark, small):
    from callsift.operators import clean
    valid = validate.valid_rows(validate.annotate(spark.read.parquet(f"{small}/call_logs.parquet")))
    r = audit.cleaning_summary(valid, clean.clean(valid)).collect()[0]
    assert r.short_calls + r.medium_calls + r.long_calls == r.rows_out
    assert r.duplicates_removed == r.rows_in - r.rows_out == 0
