"""Keyed upsert, run-log upsert, stored snapshots and the change summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from callsift.schema import INGESTION_LOG_SCHEMA
from callsift.sources.tables import VersionedTable


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, o long")


def test_failed_write_keeps_the_previous_snapshot(spark, work_dir):
    table = VersionedTable(spark, f"{work_dir}/t", INGESTION_LOG_SCHEMA)
    good = spark.createDataFrame([("r1", "f", 1, 1, 0)], INGESTION_LOG_SCHEMA)
    table.create_if_absent(good)
    bad = good.withColumn("records_processed", F.raise_error(F.lit("boom")).cast("long"))
    with pytest.raises(Exception):
        table.commit(bad)
    assert table.read().collect() == good.collect()
    table.commit(good.withColumn("run_timestamp", F.lit("r2")))
    assert [r.run_timestamp for r in table.read().collect()] == ["r2"]


def test_commit_as_skips_a_replayed_version(spark, work_dir):
    table = VersionedTable(spark, f"{work_dir}/t", INGESTION_LOG_SCHEMA)
    first = spark.createDataFrame([("r1", "f", 1, 1, 0)], INGESTION_LOG_SCHEMA)
    assert table.commit_as(first, 5) is True
    assert table.commit_as(first.withColumn("input_file", F.lit("g")), 5) is False
    assert table.read().collect()[0].input_file == "f"
