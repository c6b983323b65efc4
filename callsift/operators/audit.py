"""Audit records and profiles of a run: totals, failure breakdowns, key profiles, summaries.

The run audit is computed in one pass over the annotated records: every record
contributes its message categories plus a row tag (and a valid tag), which are
counted by a partial aggregate and folded into the totals and the breakdown map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.validate import ERRORS, IS_VALID, error_category
from callsift.schema import KEY, ORDER, RAW_FIELDS

_ROWS = "\u0001rows"
_VALID = "\u0001valid"


def run_audit_counts(annotated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """total_records, valid_count, invalid_count and failure_breakdown per ``by`` group (one row if none)."""
    by = list(by)
    tags = F.concat(
        F.transform(F.col(ERRORS), lambda m: error_category(m)),
        F.array(F.lit(_ROWS)),
        F.when(F.col(IS_VALID), F.array(F.lit(_VALID))).otherwise(F.array().cast("array<string>")),
    )
    counts = (annotated.select(*by, F.explode(tags).alias("category"))
              .groupBy(*by, "category").agg(F.count("*").alias("n")))
    is_tag = F.col("category").startswith("\u0001")
    entries = F.array_sort(F.collect_list(F.when(~is_tag, F.struct(F.col("category"), F.col("n")))))
    out = counts.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("category") == _ROWS, F.col("n"))), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.max(F.when(F.col("category") == _VALID, F.col("n"))), F.lit(0)).cast("long").alias("valid_count"),
        F.map_from_entries(entries).cast("map<string,bigint>").alias("failure_breakdown"),
    )
    return out.select(
        *by, "total_records", "valid_count",
        (F.col("total_records") - F.col("valid_count")).alias("invalid_count"),
        "failure_breakdown",
    )


def run_audit(annotated: DataFrame, run_timestamp: str, input_file: str) -> DataFrame:
    """The run's audit record; the run time and input name are parameters, not data."""
    counts = run_audit_counts(annotated)
    return counts.select(
        F.lit(run_timestamp).alias("run_timestamp"),
        F.lit(input_file).alias("input_file"),
        "total_records", "valid_count", "invalid_count", "failure_breakdown",
    )


def key_profile(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows, distinct keys (null counts as one value when present) and rows beyond the first per key."""
    out = df.agg(
        F.count("*").alias("total_rows"),
        (F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_keys"),
    ).select(
        F.col("total_rows").cast("long"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
    )
    return out.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys"))


def approx_key_profile(df: DataFrame, key: str = KEY, rsd: float = 0.005) -> DataFrame:
    """Key profile with a HyperLogLog++ estimate of distinct keys (relative standard deviation ``rsd``).

    The estimate needs fixed memory per task whatever the number of keys.
    """
    out = df.agg(
        F.count("*").cast("long").alias("total_rows"),
        (F.approx_count_distinct(F.col(key), rsd) + F.max(F.col(key).isNull().cast("int"))).alias("approx_distinct_keys"),
    ).select(
        "total_rows",
        F.coalesce(F.col("approx_distinct_keys"), F.lit(0)).cast("long").alias("approx_distinct_keys"),
    )
    return out.withColumn("approx_duplicate_rows", F.col("total_rows") - F.col("approx_distinct_keys"))


def cleaning_summary(valid: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows in and out, duplicates removed, amounts imputed and calls per duration bucket."""
    rows_in = valid.agg(F.count("*").cast("long").alias("rows_in"))
    out = cleaned.agg(
        F.count("*").cast("long").alias("rows_out"),
        F.count_if(F.col("is_amount_imputed")).cast("long").alias("amounts_imputed"),
        F.count_if(F.col("duration_bucket") == "short").cast("long").alias("short_calls"),
        F.count_if(F.col("duration_bucket") == "medium").cast("long").alias("medium_calls"),
        F.count_if(F.col("duration_bucket") == "long").cast("long").alias("long_calls"),
    )
    return _one_row(rows_in, out).select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        "amounts_imputed", "short_calls", "medium_calls", "long_calls",
    )


def load_summary(batch: DataFrame, calls_after: DataFrame, log_after: DataFrame) -> DataFrame:
    """Batch size (repeated keys included) and the row counts of both tables after the load."""
    return _one_row(
        batch.agg(F.count("*").cast("long").alias("batch_rows")),
        calls_after.agg(F.count("*").cast("long").alias("calls_rows")),
        log_after.agg(F.count("*").cast("long").alias("log_rows")),
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Place the columns of single-row aggregates side by side (a union of tiny rows, then one max)."""
    fields = [f for frame in frames for f in frame.schema.fields]
    parts = []
    for frame in frames:
        own = set(frame.columns)
        parts.append(frame.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
        ]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(f.name).alias(f.name) for f in fields])


def duplicate_key_report(annotated: DataFrame, key: str = KEY, order: str = ORDER,
                         fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Per key on two or more rows: rows, distinct versions, first arrival and the accepted arrival."""
    others = [c for c in fields if c != key]
    per_version = (
        annotated.filter(F.col(key).isNotNull())
        .groupBy(key, *others)
        .agg(
            F.count("*").alias("n"),
            F.min(order).alias("first_seq"),
            F.min(F.when(F.col(IS_VALID), F.col(order))).alias("accepted_seq"),
        )
    )
    return (
        per_version.groupBy(key)
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count("*").cast("long").alias("versions"),
            F.min("first_seq").alias("first_seq"),
            F.min("accepted_seq").alias("accepted_seq"),
        )
        .filter(F.col("rows") >= 2)
    )


def failure_counts_with_totals(annotated: DataFrame) -> DataFrame:
    """(category, count): messages per failure category, plus 'valid' and 'rejected' record counts."""
    counts = run_audit_counts(annotated)
    totals = F.create_map(F.lit("valid"), F.col("valid_count"), F.lit("rejected"), F.col("invalid_count"))
    both = F.map_concat(totals, F.col("failure_breakdown"))
    return counts.select(F.explode(both).alias("category", "count"))
