"""Fault injection: repeatable under any partitioning, rates within tolerance, copies exact, orders distinct."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from callsift.operators import audit, faults, validate
from callsift.plans import jobs
from callsift.schema import MALFORMED_TIMESTAMPS


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _calls(spark, odd):
    return spark.read.parquet(f"{odd}/loaded_calls.parquet")


def test_sample_is_the_same_under_any_partitioning(spark, odd):
    calls = _calls(spark, odd)
    a = faults.seeded_sample(calls.coalesce(1), 0.1, 7, ["call_id"])
    b = faults.seeded_sample(calls.repartition(9, "agent_id"), 0.1, 7, ["call_id"])
    assert _same(a, b)
    c = faults.seeded_sample(calls, 0.1, 8, ["call_id"])
    assert not _same(a, c)
    n, kept = calls.count(), a.count()
    assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_sample_draws_match_md5_arithmetic(spark):
    import hashlib
    df = spark.createDataFrame([(f"CALL_{i}",) for i in range(300)], "call_id string")
    kept = {r.call_id for r in faults.seeded_sample(df, 0.3, 42, ["call_id"]).collect()}
    expect = {f"CALL_{i}" for i in range(300)
              if int(hashlib.md5(f"42:sample:CALL_{i}".encode()).hexdigest()[:8], 16) < int(0.3 * 2**32)}
    assert kept == expect


def test_inject_nulls_hits_one_non_key_column(spark, odd):
    calls = _calls(spark, odd)
    out = faults.inject_nulls(calls, 3, ["call_id"], 0.15)
    assert out.count() == calls.count()
    joined = calls.alias("a").join(out.alias("b"), "call_id")
    cols = [c for c in calls.columns if c != "call_id"]
    changed = sum(F.when(F.col(f"a.{c}").isNotNull() & F.col(f"b.{c}").isNull(), 1).otherwise(0) for c in cols)
    differs = sum(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), 1).otherwise(0) for c in cols)
    assert joined.filter(differs > 1).count() == 0
    assert joined.filter(differs != changed).count() == 0
    assert _same(out, faults.inject_nulls(calls.repartition(7), 3, ["call_id"], 0.15))


def test_malformed_times_use_the_listed_values(spark, odd):
    raw = spark.read.parquet(f"{odd}/call_logs.parquet").drop("source_file", "received_at")
    out = faults.inject_malformed_times(raw, 5, ["_seq"], 0.03)
    j = raw.alias("a").join(out.alias("b"), "_seq")
    hit = j.filter(~F.col("a.start_time").eqNullSafe(F.col("b.start_time")) | ~F.col("a.end_time").eqNullSafe(F.col("b.end_time")))
    values = {r[0] for r in hit.select(F.when(~F.col("a.start_time").eqNullSafe(F.col("b.start_time")), F.col("b.start_time"))
                                       .otherwise(F.col("b.end_time"))).collect()}
    assert values <= set(MALFORMED_TIMESTAMPS)
    share = hit.count() / raw.count()
    assert 0.02 < share < 0.04


def test_duplicates_are_exact_copies(spark, odd):
    calls = _calls(spark, odd)
    out = faults.inject_duplicates(calls, 11, ["call_id"], 0.05)
    copies = out.filter("copy_no = 1").drop("copy_no")
    assert copies.exceptAll(calls).count() == 0
    share = copies.count() / out.count()
    assert 0.035 < share < 0.065


def test_permutation_is_distinct_and_seeded(spark):
    df = spark.range(0, 200000).withColumnRenamed("id", "_seq")
    out = faults.seeded_order(df, 42, ["_seq"])
    assert out.select("new_seq").distinct().count() == 200000
    assert out.filter("new_seq < 0").count() == 0
    other = faults.seeded_order(df, 43, ["_seq"])
    assert out.join(other, ["_seq", "new_seq"]).count() < 10


def test_string_identities_get_distinct_orders(spark, odd):
    calls = _calls(spark, odd)
    dirty = faults.dirty_calls(calls, 42)
    assert dirty.select("_seq").distinct().count() == dirty.count()
    assert _same(dirty, faults.dirty_calls(calls.repartition(5), 42))


def test_dirty_calls_trip_the_rules_at_the_expected_rates(spark, data_root):
    calls = spark.read.parquet(f"{data_root}/sf0.01/loaded_calls.parquet")
    n = calls.count()
    counts = {r.category: r["count"] for r in audit.failure_counts_with_totals(
        validate.annotate(faults.dirty_calls(calls, 42))).collect()}
    malformed = counts.get("malformed start_time", 0) + counts.get("malformed end_time", 0)
    assert abs(malformed / n - 0.03) < 0.006
    assert 0.04 <= counts.get("duplicate call_id", 0) / n <= 0.055
    assert abs(counts.get("missing field", 0) / n - 0.14) < 0.015


def test_dirty_calls_report(spark, odd):
    calls = _calls(spark, odd)
    dirty = faults.dirty_calls(calls, 42)
    r = faults.dirty_calls_report(dirty).collect()[0]
    assert r.total_rows == dirty.count()
    assert r.distinct_keys == calls.select("call_id").distinct().count()
    assert r.duplicate_rows == dirty.count() - calls.count()


@pytest.mark.parametrize("bits", [2, 12])
def test_exact_sample_has_exactly_n_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(faults, "HISTOGRAM_BITS", bits)
    rows = [f"c{i}" for i in range(400)] + ["same"] * 50
    df = spark.createDataFrame([(r, i) for i, r in enumerate(rows)], "id string, other int")
    draw = lambda r: int(hashlib.md5(f"9:exact-sample:{r}".encode()).hexdigest()[:15], 16)
    ranked = sorted(rows, key=draw)
    first_same = ranked.index("same")
    for n in (0, 1, 137, first_same, first_same + 20, 450, 451):
        for parts in (1, 7):
            got = [r.id for r in faults.exact_sample(df.repartition(parts, "other"), n, 9, ["id"]).collect()]
            assert sorted(got) == sorted(ranked[:n])


def test_exact_sample_of_stored_calls(spark, small):
    got = jobs.exact_size_sample(spark, small)
    calls = spark.read.parquet(f"{small}/loaded_calls.parquet")
    assert got.count() == 15 * calls.count() // 100 == got.select("call_id").distinct().count()
    assert got.exceptAll(calls).count() == 0 and got.columns == calls.columns
