"""Contact history and repairs against values worked out by hand, and jobs that have no result SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callsift.operators import contacts
from callsift.plans import jobs, stages
from callsift.schema import CALLS_SCHEMA

DAY = dt.datetime(2026, 5, 1)


def calls_frame(spark, rows):
    """Stored calls made up for the test from (call_id, phone, hours after DAY, outcome, disposition)."""
    names = [f.name for f in CALLS_SCHEMA.fields]
    made = [dict(zip(("call_id", "customer_phone", "start_time", "call_outcome", "disposition_code"), r)) | {"agent_id": "A"} for r in rows]
    for r in made:
        r["start_time"] = None if r["start_time"] is None else DAY + dt.timedelta(hours=r["start_time"])
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], CALLS_SCHEMA)


def test_follow_ups_cross_stretches_and_ignore_the_same_moment(spark):
    calls = calls_frame(spark, [
        ("1", "p", 0, "callback_requested", "NI"), ("2", "p", 0, "connected", "NI"), ("3", "p", 72, "callback_requested", "NI"),
        ("4", "p", 145, "connected", "NI"), ("5", None, 1, "callback_requested", "NI"), ("6", "q", None, "callback_requested", "NI"),
        ("7", "q", 300, "connected", "NI")])
    found = contacts.callback_follow_ups(calls)
    assert {r.call_id: r.follow_up_start for r in found.collect()} == {"1": DAY + dt.timedelta(hours=72), "3": None, "5": None, "6": None}
    (row,) = contacts.follow_through_by_agent(found, DAY + dt.timedelta(hours=300)).collect()
    assert tuple(row) == ("A", 4, 2, 1, 50.0, 72.0)


def test_attempts_end_with_the_first_connected_call(spark):
    calls = calls_frame(spark, [("1", "p", 0, "dropped", "NI"), ("2", "p", 30, "connected", "NI"), ("3", "p", 31, "connected", "NI"),
                                ("4", "q", 0, None, "NI"), ("5", "q", 0, "no_answer", "NI"), ("6", "q", 50, "dropped", "NI")])
    got = [tuple(r) for r in contacts.connect_rate_by_attempt(calls).orderBy("attempt_number").collect()]
    assert got == [(1, 2, 0, 0.0), (2, 2, 1, 50.0), (3, 1, 0, 0.0)]


def test_calls_after_do_not_call(spark):
    calls = calls_frame(spark, [("1", "p", 5, "connected", "DNC"), ("2", "p", 5, "connected", "NI"), ("3", "p", 6, "connected", "DNC"),
                                ("4", None, 9, "connected", "DNC"), ("5", "q", 9, "connected", "NI")])
    assert [r.call_id for r in contacts.calls_after_do_not_call(calls).collect()] == ["3"]


def test_repaired_records_are_new_calls(spark, odd):
    out = jobs.repair_quarantine(spark, odd).cache()
    valid = jobs.valid_calls(spark, odd)
    assert out.count() == jobs.ingest_validate_calls(spark, odd).where("not is_valid").count()
    repaired = out.where("is_repaired")
    assert repaired.count() == repaired.select("call_id").distinct().count() > 0
    assert repaired.join(valid, "call_id").isEmpty()


def test_stage_files_give_their_records_back(spark, small, work_dir):
    valid = jobs.valid_calls(spark, small).limit(50).cache()
    out = stages.clean_stage(valid, work_dir, keys_unique=True)
    back = stages.read_clean_records(spark, f"{work_dir}/clean_records")
    assert back.columns == out.cleaned.columns
    assert back.exceptAll(out.cleaned).isEmpty() and out.cleaned.exceptAll(back).isEmpty()
    summary = spark.read.json(f"{work_dir}/summary").first()
    assert (summary.rows_in, summary.rows_out, summary.duplicates_removed) == (50, 50, 0)


def test_dirty_orders_keep_every_order_and_add_copies(spark, small):
    orders = spark.read.parquet(f"{small}/orders.parquet")
    dirty = jobs.dirty_orders_table(spark, small).cache()
    assert dirty.select("o_orderkey").distinct().count() == orders.count() < dirty.count()
    assert dirty.count() == dirty.select("_seq").distinct().count()


def test_sql_over_calls_and_the_sampled_rate(spark, small):
    calls = spark.read.parquet(f"{small}/loaded_calls.parquet")
    assert jobs.sql_over_calls(spark, small).agg(F.sum("calls")).first()[0] == calls.count()
    whole = {tuple(r) for r in jobs.sampled_connect_rate_by_language(spark, small, rate=1.0).collect()}
    assert whole == {tuple(r) for r in jobs.connect_rate_by_language(spark, small).collect()}
