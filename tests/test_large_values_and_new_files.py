"""Very large amounts, padded text, microseconds, zones without an hour, and files that arrive later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callsift.functions import timestamps as ts
from callsift.operators import reports, validate
from callsift.plans.pipeline import PerFileLoad
from callsift.plans.stages import clean_stage
from callsift.sources import files


def test_means_include_very_large_amounts(spark):
    rows = [("long", 1e27, False), ("long", 1e33, False), ("long", None, False)]
    calls = spark.createDataFrame(rows, "duration_bucket string, amount_promised double, is_amount_imputed boolean")
    assert reports.long_call_stats(calls).first()[1] == (1e27 + 1e33) / 2


def test_report_csv_keeps_spaces_and_large_numbers(spark, work_dir):
    files.write_report_csv(spark.createDataFrame([(" AGT_1 ", 1e27), (" ", 12.5)], "agent string, amount double"), work_dir, "r.csv")
    got = {(r.agent, float(r.amount)) for r in files.read_csv_text(spark, f"{work_dir}/r.csv", ["agent", "amount"]).collect()}
    assert got == {(" AGT_1 ", 1e27), (" ", 12.5)}


def test_json_records_keep_microseconds(spark, work_dir):
    rows = [(dt.datetime(2026, 3, 1, 10, 0, 0, 123456),), (dt.datetime(2026, 3, 1, 10),), (None,)]
    df = spark.createDataFrame(rows, "at timestamp_ntz")
    files.write_json_records(df, work_dir)
    assert sorted(map(str, files.read_json_records(spark, work_dir, df.schema).collect())) == sorted(map(str, df.collect()))


def test_a_zone_needs_an_hour(spark):
    texts = ["2026-07-01Z", "2026-07-01+05:30", "2026-07-01T10Z", "2026-07-01"]
    got = ts.with_time_parts(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "x").select("t", "x_wall").collect()
    assert {r.t for r in got if r.x_wall is not None} == {"2026-07-01T10Z", "2026-07-01"}


def test_rows_without_a_key_are_dealt_by_a_second_column(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = validate.annotate(spark.read.parquet(f"{small}/call_logs.parquet"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("hashpartitioning(call_id" in line and "_salt" in line for line in plan.splitlines())


def test_clean_stage_keeps_one_row_per_call(spark, small, work_dir):
    valid = validate.valid_rows(validate.annotate(spark.read.parquet(f"{small}/call_logs.parquet"))).limit(1)
    later = valid.withColumn("_seq", F.col("_seq") + 1).withColumn("call_outcome", F.lit("dropped"))
    assert clean_stage(valid.union(later), work_dir).cleaned.count() == 1


def test_a_second_run_loads_only_new_files(spark, small, work_dir):
    raw = spark.read.parquet(f"{small}/call_logs.parquet")
    names = [r[0] for r in raw.groupBy("source_file").agg(F.min("_seq").alias("s")).orderBy("s").limit(3).collect()]
    first = PerFileLoad(spark, work_dir, raw.where(F.col("source_file").isin(names[:2])), commits=1)
    before = first.run().count()
    steps = []
    both = PerFileLoad(spark, work_dir, raw.where(F.col("source_file").isin(names)), commits=1, on_step=lambda step, n: steps.append(n))
    assert both.run().count() > before
    assert set(steps) == {1}
    log = spark.read.parquet(sorted(f"{work_dir}/tables/ingestion_log/{n}" for n in both.fs.list_names(f"{work_dir}/tables/ingestion_log"))[-1]).collect()
    assert len(log) == 3 and len({r.run_timestamp for r in log}) == 3
