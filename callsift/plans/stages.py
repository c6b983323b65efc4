"""The pipeline's stages as jobs with outputs: validate, clean, load, report.

Each stage writes its outputs under a folder it is given. The validation stage
writes the annotated records once as a Parquet table; the valid rows, the
quarantine and the run log are then cheap scans of that table, so the shuffle
of the duplicate rule runs once and a lost executor never forces it to run
again.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions import timestamps as ts
from callsift.operators import audit, clean as clean_ops, reports, upsert as upsert_ops, validate
from callsift.schema import CALLS_COLUMNS, CALLS_SCHEMA, INGESTION_LOG_SCHEMA, KEY, ORDER, RAW_CALL_SCHEMA, RUN_LOG_SCHEMA
from callsift.sources import files
from callsift.sources.tables import VersionedTable


def local_run_time(now: _dt.datetime | None = None) -> str:
    """The run's local wall-clock time as ISO text, microseconds only when non-zero."""
    now = now or _dt.datetime.now()
    return now.isoformat()


@dataclass
class ValidationOutputs:
    annotated: DataFrame
    valid: DataFrame
    rejected: DataFrame
    run_log: DataFrame


def validate_stage(raw: DataFrame, out_dir: str, run_timestamp: str, input_file: str,
                   key: str = KEY, order: str = ORDER, scope: tuple[str, ...] = ()) -> ValidationOutputs:
    """Validate raw records and write: the annotated table, valid rows, the quarantine and the run log.

    Valid rows are written unchanged; rejected rows keep their raw values and
    gain ``validation_errors``; the run log is one JSON record. Input that
    cannot be read fails the job.
    """
    spark = raw.sparkSession
    annotated_path = f"{out_dir}/annotated"
    validate.annotate(raw, key=key, order=order, scope=scope).write.mode("overwrite").parquet(annotated_path, compression="zstd")
    annotated = spark.read.parquet(annotated_path)

    valid = validate.valid_rows(annotated)
    rejected = validate.rejected_rows(annotated)
    files.write_json_records(valid, f"{out_dir}/valid_records", compression="gzip")
    files.write_json_records(rejected, f"{out_dir}/invalid_records", compression="gzip")

    log = audit.run_audit(annotated, run_timestamp, input_file)
    files.write_json_records(log.coalesce(1), f"{out_dir}/ingestion_log")
    run_log = files.read_json_records(spark, f"{out_dir}/ingestion_log", RUN_LOG_SCHEMA)
    return ValidationOutputs(annotated, valid, rejected, run_log)


def written_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report of a few rows as one JSON file and read it back."""
    files.write_json_records(report.coalesce(1), path)
    return files.read_json_records(report.sparkSession, path, report.schema)


def read_valid_records(spark: SparkSession, path: str) -> DataFrame:
    """The valid records that a validation run left as JSON, ready for the clean stage."""
    return files.read_json_records(spark, path, RAW_CALL_SCHEMA)


def read_clean_records(spark: SparkSession, path: str) -> DataFrame:
    """The clean records that a clean run left as JSON, with their local times typed again."""
    times = ("start_time", "end_time")
    written = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in CALLS_SCHEMA.fields])
    return files.read_json_records(spark, path, written).withColumns({c: ts.wall_time(c) for c in times})


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log that a validation run left as JSON."""
    return files.read_json_records(spark, path, RUN_LOG_SCHEMA)


@dataclass
class CleanOutputs:
    cleaned: DataFrame
    summary: DataFrame


def clean_stage(valid: DataFrame, out_dir: str, key: str = KEY, order: str = ORDER, keys_unique: bool = False) -> CleanOutputs:
    """Keep the latest row per call, derive the stored columns and write them.

    ``keys_unique`` states that every call has one row already, as after
    validation, and saves the search for the latest.

    The clean table is written as Parquet (typed) and as JSON records with the
    times rendered as ISO text at +05:30.
    """
    spark = valid.sparkSession
    clean_path = f"{out_dir}/clean_records.parquet"
    clean_ops.clean(valid, key=key, order=order, keys_unique=keys_unique).write.mode("overwrite").parquet(clean_path, compression="zstd")
    cleaned = spark.read.parquet(clean_path)
    as_text = cleaned.withColumns({
        "start_time": ts.iso_local_text("start_time"),
        "end_time": ts.iso_local_text("end_time"),
    })
    files.write_json_records(as_text, f"{out_dir}/clean_records", compression="gzip")
    return CleanOutputs(cleaned, written_report(audit.cleaning_summary(valid, cleaned), f"{out_dir}/summary"))


@dataclass
class LoadOutputs:
    calls: DataFrame
    ingestion_log: DataFrame
    summary: DataFrame


def open_tables(spark: SparkSession, tables_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """The stored calls and ingestion_log tables under ``tables_dir``."""
    return (VersionedTable(spark, f"{tables_dir}/calls", CALLS_SCHEMA),
            VersionedTable(spark, f"{tables_dir}/ingestion_log", INGESTION_LOG_SCHEMA))


def load_stage(batch: DataFrame, run_log: DataFrame, tables_dir: str, initial_calls: DataFrame | None = None,
               initial_log: DataFrame | None = None) -> LoadOutputs:
    """Upsert the clean batch into calls, then the run's log row into ingestion_log.

    The initial tables count while the stored ones don't exist yet; they are
    read in place, not copied first. Calls are written first and the log second.
    Each write is a new snapshot, so a failure leaves the stored tables as they
    were, and repeating the load gives the same tables.
    """
    calls_table, log_table = open_tables(batch.sparkSession, tables_dir)
    conformed = clean_ops.conform(batch)
    calls_table.commit(upsert_ops.upsert(calls_table.read_or(initial_calls), conformed, KEY, CALLS_COLUMNS, keys=conformed.select(KEY)))
    log_table.commit(upsert_ops.upsert_run_log(log_table.read_or(initial_log), run_log))
    calls_after, log_after = calls_table.read(), log_table.read()
    summary = written_report(audit.load_summary(conformed, calls_after, log_after), f"{tables_dir}/load_summary")
    return LoadOutputs(calls_after, log_after, summary)


# The six report files: file name, report, and its columns in order.
REPORT_FILES = [
    ("connect_rate_by_language.csv", reports.connect_rate_by_language,
     ["language", "total_calls", "connected_calls", "connect_rate_pct"]),
    ("callback_rate_by_hour.csv", reports.callback_rate_by_hour,
     ["call_hour", "total_calls", "callback_calls", "callback_rate_pct"]),
    ("long_calls_stats.csv", reports.long_call_stats,
     ["long_call_pct", "avg_amount_promised_long"]),
    ("top3_agents_outcomes.csv", reports.top_agent_outcomes,
     ["agent_id", "call_outcome", "calls"]),
    ("top3_agents_totals.csv", reports.top_agent_totals,
     ["agent_id", "total_calls"]),
    ("call_volume_by_date.csv", reports.daily_volume,
     ["call_date", "calls"]),
]


def export_reports(calls: DataFrame, report_dir: str) -> DataFrame:
    """Write the six report CSV files and return (report_file, data_rows) read back from them.

    Each report is one grouped aggregate that scans only its own columns.
    """
    spark = calls.sparkSession
    for name, report, _ in REPORT_FILES:
        files.write_report_csv(report(calls), report_dir, name)
    counts = [
        files.read_csv_text(spark, posixpath.join(report_dir, name), columns)
        .agg(F.count("*").cast("long").alias("data_rows"))
        .select(F.lit(name).alias("report_file"), "data_rows")
        for name, _, columns in REPORT_FILES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
