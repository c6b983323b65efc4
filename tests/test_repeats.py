"""Rows whose keys repeat are treated apart from the others, with the same results, and whole tables are stored compactly."""

from __future__ import annotations

import glob
import os

from helpers import raw_frame, raw_row

from pyspark.sql import functions as F

from callsift.operators import repeats
from callsift.plans import stages


def test_splitting_loses_no_key(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 5, F.col("id").cast("string")).alias("k"), "id")
    keys = rows.where("id % 50 = 0 or id = 3").select("k")
    possible, others = repeats.split_by_keys(rows, keys, ["k"])
    assert possible.count() + others.count() == 20_000
    assert possible.where("id % 50 = 0 or id <= 5").count() == 405
    assert others.count() > 19_000


def test_single_rows_skip_the_grouping(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 3)], "k string, v int")
    seen = []

    def last(several):
        seen.append(several.count())
        return several.groupBy("k").agg(F.max("v").alias("v"))

    assert set(repeats.resolve_repeats(rows, ["k"], last).collect()) == {("a", 1), ("b", 2), (None, 3)}
    assert seen == [4]


def test_whole_tables_are_written_compressed(spark, work_dir):
    # Made-up calls for the test; every fifth repeats the one before.
    raw = raw_frame(spark, [raw_row(i, f"CALL_{i - (i % 5 == 4)}") for i in range(2000)])
    out = stages.validate_stage(raw, work_dir, "2026-07-18T10:00:00", "calls")
    assert out.rejected.count() == 400
    size = lambda name: sum(os.path.getsize(p) for p in glob.glob(f"{work_dir}/{name}/part-*"))
    text = sum(len(r[0]) for r in out.valid.select(F.to_json(F.struct("*"))).collect())
    assert size("valid_records") * 5 < text
    assert stages.read_valid_records(spark, f"{work_dir}/valid_records").count() == 1600
