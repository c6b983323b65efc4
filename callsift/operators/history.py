"""Versions of stored calls: what each call looked like, and from when to when.

A history keeps one row for each version, with the moment it starts. When it
ends follows from the next version, so later loads only append the versions that
they start and never rewrite a row. Loads of one call are ordered by a window over
that call's own loads, one row for each file that holds it. Most calls are loaded
once; their rows need no window and stay where they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.repeats import resolve_repeats, with_keys
from callsift.schema import CALLS_COLUMNS, KEY
from callsift.session import new_work_dir


def version_starts(loads: DataFrame, known: DataFrame | None = None, order: str = "first_seq", since: str = "received_at") -> DataFrame:
    """The versions that loads start: calls columns, ``version_no`` and ``valid_from``.

    ``loads`` has one row for each call and load, with the load's place and moment.
    A load that changes no column (null equals null) starts no version. ``known``
    holds the versions so far; all loads must be later than those. It is read when this is called.
    """
    columns = [F.col(c) for c in CALLS_COLUMNS]
    rows = loads.select(*columns, F.col(order).alias("_order"), F.col(since).alias("valid_from"), F.lit(0).cast("long").alias("_known"))
    if known is not None:
        latest = with_keys(known, loads.select(KEY), [KEY]).groupBy(KEY).agg(F.max_by(F.struct(*CALLS_COLUMNS, "version_no"), "version_no").alias("v"))
        # Few rows, used several times below, so written once.
        latest.write.parquet(path := new_work_dir(loads.sparkSession, "latest-versions"), compression="zstd")
        latest = loads.sparkSession.read.schema(latest.schema).parquet(path)
        rows = rows.union(latest.select(*[F.col(f"v.{c}") for c in CALLS_COLUMNS], F.lit(None), F.lit(None), "v.version_no"))
    starts = resolve_repeats(rows.withColumn("version_no", F.lit(1).cast("long")), [KEY], _numbered)
    return starts.where("_known = 0").select(*columns, "version_no", "valid_from")


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows that differ from the one before, with their version numbers."""
    by_load = Window.partitionBy(KEY).orderBy(F.col("_order").asc_nulls_first())
    now = F.struct(*CALLS_COLUMNS)
    starts = rows.withColumn("_starts", ~now.eqNullSafe(F.lag(now).over(by_load))).where("_starts").drop("_starts")
    number = F.first("_known").over(by_load) + F.row_number().over(by_load) - F.when(F.first("_known").over(by_load) > 0, 1).otherwise(0)
    return starts.withColumn("version_no", number.cast("long"))


def first_versions(calls: DataFrame) -> DataFrame:
    """The stored calls as version 1 of each, valid since always."""
    return calls.select(*CALLS_COLUMNS, F.lit(1).cast("long").alias("version_no"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))


def with_ends(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the start of the next one; null for the current one."""
    following = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("version_no"))
    open_ended = versions.withColumn("valid_to", F.lit(None).cast(versions.schema["valid_from"].dataType))
    return resolve_repeats(open_ended, [KEY], lambda several: several.withColumn("valid_to", following))


def calls_as_of(versions: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The calls table as it stood at a moment."""
    stood = versions.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz")))
    return stood.groupBy(KEY).agg(F.max_by(F.struct(*CALLS_COLUMNS), "version_no").alias("v")).select("v.*")
