"""Cleaning: one row per call, local times and derived calendar and duration columns.

Deduplication keeps the row with the greatest start wall time per key (the
earlier arrival on a tie). It is a ``max_by`` aggregate, which Spark combines
map-side before the shuffle, so a key holding a large share of the rows is
reduced in every task instead of sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions import jsonvalues as jv
from callsift.functions import timestamps as ts
from callsift.schema import (
    CALLS_COLUMNS,
    CALLS_SCHEMA,
    KEY,
    MEDIUM_UP_TO_SECONDS,
    ORDER,
    SHORT_BELOW_SECONDS,
)


def with_readable_time(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """The rows whose time is a well-formed date-time."""
    return ts.with_time_parts(df, time_col, "_t").filter(F.col("_t_wall").isNotNull()).select(*df.columns)


def latest_per_key(df: DataFrame, key: str = KEY, time_col: str = "start_time", order: str = ORDER,
                   scope: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest wall time of ``time_col``; the smaller ``order`` wins ties.

    Rows whose time is not a well-formed date-time are not candidates.
    """
    cols = df.columns
    ranked = ts.with_time_parts(df, time_col, "_t").filter(F.col("_t_wall").isNotNull())
    best = ranked.groupBy(*scope, key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("_t_wall"), -F.col(order))).alias("_row")
    )
    return best.select("_row.*")


def enrich(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the stored columns from a valid raw record.

    Times: the written wall time, offset dropped, read as UTC and moved to +05:30.
    Duration: end minus start truncated toward zero; the bucket uses the
    untruncated value (short < 60 s, medium 60-300 s inclusive, long above).
    Amount: the JSON number as DOUBLE, ``true`` as 1; missing becomes 0 with
    ``is_amount_imputed`` set. The retry flag is the JSON boolean.
    """
    staged = ts.with_time_parts(df, "start_time", "_start")
    staged = ts.with_time_parts(staged, "end_time", "_end")
    staged = jv.with_json_parts(staged, "amount_promised", "_amount")
    staged = jv.with_json_parts(staged, "retry_flag", "_flag")
    staged = staged.withColumns({
        "_ls": ts.to_local("_start_wall"),
        "_le": ts.to_local("_end_wall"),
        "_micros": ts.micros_between("_start_wall", "_end_wall"),
        "_imputed": jv.parts_missing("amount_promised", "_amount"),
    })
    return staged.select(
        *[F.col(c) for c in keep],
        F.col("call_id"),
        F.col("agent_id"),
        F.col("customer_phone"),
        F.col("_ls").alias("start_time"),
        F.col("_le").alias("end_time"),
        F.col("call_outcome"),
        F.col("language"),
        F.col("disposition_code"),
        F.when(F.col("_imputed"), F.lit(0.0)).otherwise(jv.parts_double("_amount")).alias("amount_promised"),
        jv.parts_boolean_value("_flag").alias("retry_flag"),
        F.call_function("div", F.col("_micros"), F.lit(1_000_000)).cast("long").alias("call_duration_seconds"),
        F.hour("_ls").cast("int").alias("call_hour"),
        F.to_date("_ls").alias("call_date"),
        (F.weekday("_ls") >= 5).alias("is_weekend"),
        F.when(F.col("_micros") < SHORT_BELOW_SECONDS * 1_000_000, F.lit("short"))
        .when(F.col("_micros") <= MEDIUM_UP_TO_SECONDS * 1_000_000, F.lit("medium"))
        .otherwise(F.lit("long"))
        .alias("duration_bucket"),
        F.col("_imputed").alias("is_amount_imputed"),
    )


def clean(valid: DataFrame, key: str = KEY, order: str = ORDER, scope: Sequence[str] = (),
          keep: Sequence[str] = (), keys_unique: bool = False) -> DataFrame:
    """The clean stage: latest row per key (within ``scope``), then the derived columns.

    ``keep`` names extra input columns (such as ``_seq`` or ``source_file``)
    to carry beside the 16 stored columns; scope columns are always carried.
    ``keys_unique=True`` states that the input already has one row per key
    (validation accepts only the first valid row of a key), so keeping the
    latest row would change nothing and its shuffle is skipped.
    """
    latest = valid if keys_unique else latest_per_key(valid, key=key, order=order, scope=scope)
    extra = [c for c in dict.fromkeys([*scope, *keep]) if c not in CALLS_COLUMNS]
    return enrich(latest, keep=extra)


def conform(df: DataFrame, schema=CALLS_SCHEMA) -> DataFrame:
    """Conform to a table schema: its columns in order, extras dropped, absent ones null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
