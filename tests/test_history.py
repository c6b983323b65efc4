"""Versions of calls: loading in steps equals loading at once, and past states can be read."""

from __future__ import annotations

import datetime as dt

from helpers import shuffled_rows
from pyspark.sql import functions as F

from callsift.operators import history
from callsift.schema import CALLS_SCHEMA


def _calls(spark, rows):
    """Calls with an id, an agent and an amount; other columns are null. Further values are the load's place and moment."""
    df = spark.createDataFrame(rows, "call_id string, agent_id string, amount_promised double, first_seq long, day int")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in CALLS_SCHEMA.fields if f.name not in df.columns]
    return df.select("*", *others, F.timestamp_add("DAY", "day", F.lit("2026-01-01").cast("timestamp_ntz")).alias("received_at"))


def test_versions_in_steps_equal_versions_at_once(spark):
    stored = _calls(spark, [("a", "x", 1.0, 0, 0), ("b", "x", None, 0, 0)])
    loads = [("a", "x", 1.0, 1, 1), ("a", "y", 1.0, 2, 2), ("c", "z", 0.0, 2, 2), ("a", "x", 1.0, 3, 3), ("b", "x", None, 3, 3), ("c", None, 0.0, 4, 4), ("a", "x", 1.0, 5, 5)]
    known = history.first_versions(stored)
    at_once = known.union(history.version_starts(_calls(spark, loads), known))
    in_steps = known
    for step in (1, 2, 3, 4, 5):
        in_steps = in_steps.union(history.version_starts(_calls(spark, [r for r in loads if r[3] == step]), in_steps))
    want = [("a", 1, "x", None, 2), ("a", 2, "y", 2, 3), ("a", 3, "x", 3, None), ("b", 1, "x", None, None), ("c", 1, "z", 2, 4), ("c", 2, None, 4, None)]
    day = lambda t: t and (t - dt.datetime(2026, 1, 1)).days
    for versions in (at_once, in_steps):
        got = history.with_ends(versions).orderBy("call_id", "version_no").collect()
        assert [(r.call_id, r.version_no, r.agent_id, day(r.valid_from), day(r.valid_to)) for r in got] == want
    then = history.calls_as_of(at_once, dt.datetime(2026, 1, 3, 12)).collect()
    assert {r.call_id: r.agent_id for r in then} == {"a": "y", "b": "x", "c": "z"}


def test_calls_loaded_once_are_not_moved(spark, no_small_tables):
    calls = _calls(spark, [("a", "x", 1.0, 1, 1)]).drop("call_id").crossJoin(spark.range(3000).select(F.concat(F.lit("CALL_"), "id").alias("call_id")))
    again = calls.where("call_id < 'CALL_11'").withColumns({"agent_id": F.lit("y"), "first_seq": F.lit(2).cast("long")})
    versions = history.version_starts(calls.union(again.select(*calls.columns))).checkpoint()
    assert versions.count() == calls.count() + again.count()
    ends = history.with_ends(versions)
    assert ends.where("valid_to is not null").count() == again.count()
    # All keys are counted, but only whole rows of calls with several versions are brought together.
    assert shuffled_rows(ends, columns=10) == 2 * again.count()
