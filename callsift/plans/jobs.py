"""Jobs over a folder of input tables, one per question a data team asks.

Every job takes a SparkSession and the folder that holds the input Parquet
tables (``call_logs``, ``call_log_lines``, ``loaded_calls``, ``run_logs``,
``ingestion_log``, ``orders``) and returns a DataFrame. Jobs that write files
(stage outputs, stored tables, reports) write them under a fresh folder in the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import timestamps as ts
from callsift.operators import audit, clean as clean_ops, contacts, desk, faults, history, quality, reports, upsert as upsert_ops, validate
from callsift.operators.repair import repair_notation
from callsift.operators.repeats import resolve_repeats
from callsift.plans import stages
from callsift.plans.pipeline import ARRIVAL, PerFileLoad, StopRequested, load_run_logs, read_lines, run_pipeline
from callsift.schema import CALLS_COLUMNS, CALLS_SCHEMA, KEY, RUN_LOG_SCHEMA
from callsift.session import new_work_dir
from callsift.sources import files
from callsift.sources.jsonlines import parse_call_lines
from callsift.sources.tables import VersionedTable, read_call_logs, read_table, spread

DEFAULT_SEED = 42
CALL_LOGS = "call_logs"


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_calls")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_call_logs(spark, folder)


def _annotated(spark: SparkSession, folder: str, carry: list[str] | None = None) -> DataFrame:
    return validate.annotate(_raw(spark, folder), carry=carry)


def _input_name(folder: str, table: str = CALL_LOGS) -> str:
    return posixpath.basename(f"{folder.rstrip('/')}/{table}.parquet")


# ---------------------------------------------------------------- validation


def ingest_validate_calls(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """Validation stage over call_logs: writes valid rows, the quarantine and the run log.

    Returns every record's verdict (_seq, call_id, is_valid, validation_errors)
    read back from the written annotated table.
    """
    out = stages.validate_stage(_raw(spark, folder), new_work_dir(spark, "validate"),
                                run_timestamp or stages.local_run_time(), _input_name(folder))
    return out.annotated.select("_seq", "call_id", validate.IS_VALID, validate.ERRORS)


def valid_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that pass every rule, unchanged."""
    return validate.valid_rows(_annotated(spark, folder))


def quarantine_rejected_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that fail, unchanged, with their ordered reasons, as written to the quarantine."""
    rejected, path = validate.rejected_rows(_annotated(spark, folder)), new_work_dir(spark, "quarantine")
    files.write_json_records(rejected, path)
    return files.read_json_records(spark, path, rejected.schema)


def failure_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per failure category over all rejected records."""
    return validate.failure_breakdown(_annotated(spark, folder, carry=[]))


def run_audit(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """The run's audit record, written as one JSON record and read back."""
    out_dir = new_work_dir(spark, "run-audit")
    log = audit.run_audit(_annotated(spark, folder, carry=[]), run_timestamp or stages.local_run_time(), _input_name(folder))
    files.write_json_records(log.coalesce(1), out_dir)
    return files.read_json_records(spark, out_dir, RUN_LOG_SCHEMA)


def run_audit_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """One audit record per landing file, each file validated on its own."""
    annotated = validate.annotate(_raw(spark, folder), scope=["source_file"], carry=[])
    return audit.run_audit_counts(annotated, by=["source_file"])


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct call_ids and rows beyond the first per call_id."""
    return audit.key_profile(read_table(spark, folder, CALL_LOGS, [KEY]))


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Key profile with a fixed-memory estimate of distinct call_ids."""
    return audit.approx_key_profile(read_table(spark, folder, CALL_LOGS, [KEY]))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated call_ids: rows, versions, first arrival and the accepted arrival."""
    return audit.duplicate_key_report(_annotated(spark, folder))


def invalid_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-domain outcome, language and disposition values with their counts."""
    return validate.invalid_value_counts(read_table(spark, folder, CALL_LOGS, ["call_outcome", "language", "disposition_code"]))


def reject_rate_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records, rejected records and rejection rate per agent."""
    return quality.reject_rate_by_agent(_annotated(spark, folder, carry=["agent_id"]))


def quarantine_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records received, quarantined and the quarantine rate per day of arrival."""
    return quality.quarantine_rate_by_day(_annotated(spark, folder, carry=["received_at"]))


def dedup_latest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Latest raw version of each call by start time, among rows whose start parses."""
    raw = _raw(spark, folder).filter(F.col(KEY).isNotNull())
    latest = resolve_repeats(clean_ops.with_readable_time(raw), [KEY], clean_ops.latest_per_key)
    return latest.select(KEY, *[c for c in raw.columns if c != KEY])


# ---------------------------------------------------------------- cleaning


def _written_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The valid records, validated once and read back from a table."""
    valid = validate.valid_rows(_annotated(spark, folder))
    valid.write.parquet(path := new_work_dir(spark, "valid"), compression="zstd")
    return spark.read.schema(valid.schema).parquet(path)


def clean_enrich_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stage over the valid records: writes the clean rows and the summary, returns the rows."""
    return stages.clean_stage(_written_valid(spark, folder), new_work_dir(spark, "clean"), keys_unique=True).cleaned


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of the clean stage, duplicates removed, imputed amounts and bucket counts."""
    valid = _written_valid(spark, folder)
    return audit.cleaning_summary(valid, clean_ops.clean(valid, keys_unique=True))


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records repaired where only their notation is wrong, and validated again.

    Writes the repaired records for the clean stage, and the others as they came
    with their remaining errors. Returns each record's outcome.
    """
    work = new_work_dir(spark, "repair")
    first = _annotated(spark, folder)
    first.write.parquet(f"{work}/first")
    first = spark.read.schema(first.schema).parquet(f"{work}/first")
    rejected = validate.rejected_rows(first).drop(validate.ERRORS)
    repaired = repair_notation(rejected.withColumn("_as_read", F.struct(*rejected.columns)))
    again = validate.annotate(repaired, taken=validate.valid_rows(first))
    again.write.parquet(f"{work}/second")
    again = spark.read.schema(again.schema).parquet(f"{work}/second")
    validate.valid_rows(again).drop("_as_read").write.parquet(f"{work}/repaired")
    files.write_json_records(validate.rejected_rows(again).select("_as_read.*", validate.ERRORS), f"{work}/quarantine")
    return again.select("_seq", KEY, F.col(validate.IS_VALID).alias("is_repaired"), F.col(validate.ERRORS).alias("remaining_errors"))


def iso_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stored local times rendered as ISO text with the +05:30 offset."""
    calls = read_table(spark, folder, "loaded_calls", [KEY, "start_time", "end_time"])
    return calls.select(KEY, ts.iso_local_text("start_time").alias("start_text"),
                        ts.iso_local_text("end_time").alias("end_text"))


# ---------------------------------------------------------------- loading


def _clean_batch(spark: SparkSession, folder: str) -> DataFrame:
    valid = validate.valid_rows(_annotated(spark, folder))
    return clean_ops.conform(clean_ops.clean(valid, keys_unique=True))


def load_calls_table(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """Validate, clean and upsert call_logs into the stored calls table; record the run.

    The stored tables start as loaded_calls and ingestion_log. Returns the calls
    table after the load.
    """
    return _run_pipeline(spark, folder, run_timestamp, reports_too=False)["calls"]


def calls_end_to_end(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """Validation, cleaning, loading and the six reports in one job; returns the calls table."""
    return _run_pipeline(spark, folder, run_timestamp, reports_too=True)["calls"]


def load_summary(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """Batch size and both tables' row counts after the load."""
    return _run_pipeline(spark, folder, run_timestamp, reports_too=False)["load_summary"]


def _run_pipeline(spark: SparkSession, folder: str, run_timestamp: str | None, reports_too: bool) -> dict:
    return run_pipeline(
        _raw(spark, folder), new_work_dir(spark, "pipeline"),
        initial_calls=_calls(spark, folder), initial_log=read_table(spark, folder, "ingestion_log"),
        run_timestamp=run_timestamp or stages.local_run_time(), input_file=_input_name(folder),
        reports_too=reports_too,
    )


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys a load inserts, replaces with changes, replaces unchanged, and keeps."""
    return upsert_ops.change_summary(_calls(spark, folder), _clean_batch(spark, folder))


def upsert_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """run_logs upserted into ingestion_log by run_timestamp, written as a new snapshot."""
    return load_run_logs(read_table(spark, folder, "run_logs"), read_table(spark, folder, "ingestion_log"),
                         new_work_dir(spark, "run-log"))


def batch_load_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """call_logs loaded one landing file at a time, in arrival order; returns the final calls table."""
    job = PerFileLoad(spark, new_work_dir(spark, "per-file"), _raw(spark, folder),
                      _calls(spark, folder), read_table(spark, folder, "ingestion_log"))
    return job.run()


def resume_load_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file load stopped part way (after a commit's calls, before its log), then restarted."""
    work = new_work_dir(spark, "per-file-resume")
    raw, calls, log = _raw(spark, folder), _calls(spark, folder), read_table(spark, folder, "ingestion_log")

    def stop_once(step: str, commit_no: int) -> None:
        if step == "calls-written" and commit_no == 1:
            raise StopRequested(step)

    try:
        PerFileLoad(spark, work, raw, calls, log, on_step=stop_once).run()
    except StopRequested:
        pass
    return PerFileLoad(spark, work, raw, calls, log).run()


def withdraw_landing_files(spark: SparkSession, folder: str, start: str = "landing/2026-04-28/") -> DataFrame:
    """call_logs loaded file by file, then every file whose path begins with ``start`` taken back out; returns the calls table."""
    job = PerFileLoad(spark, new_work_dir(spark, "per-file-withdrawn"), _raw(spark, folder),
                      _calls(spark, folder), read_table(spark, folder, "ingestion_log"))
    job.run()
    return job.withdraw(start)


def tidy_stored_calls(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """The calls table after a load file by file, its files joined and all but ``keep`` earlier states removed."""
    job = PerFileLoad(spark, new_work_dir(spark, "per-file-tidied"), _raw(spark, folder),
                      _calls(spark, folder), read_table(spark, folder, "ingestion_log"))
    job.run()
    return job.tidy(keep)


def _loads_by_file(raw: DataFrame) -> DataFrame:
    """The row that each landing file loads for each of its calls, with the file's place and arrival."""
    files_seen = raw.groupBy("source_file").agg(F.min("_seq").alias("first_seq"), F.min("received_at").alias("file_received"))
    valid = validate.valid_rows(validate.annotate(raw, scope=["source_file"]))
    cleaned = clean_ops.clean(valid, scope=["source_file"], keys_unique=True)
    return cleaned.join(files_seen, "source_file")


def call_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each stored call while call_logs is loaded file by file, with the time it applied.

    The history is a stored table; a later load appends the versions it starts.
    """
    path, known = new_work_dir(spark, "call-versions"), history.first_versions(_calls(spark, folder))
    known.write.parquet(f"{path}/load=0", compression="zstd")
    loads = _loads_by_file(_raw(spark, folder))
    loads.write.parquet(loads_path := new_work_dir(spark, "loads-by-file"), compression="zstd")
    starts = history.version_starts(spark.read.schema(loads.schema).parquet(loads_path), known, since="file_received")
    starts.write.parquet(f"{path}/load=1", compression="zstd")
    return history.with_ends(spark.read.schema(known.schema).parquet(path).select(*known.columns))


# ---------------------------------------------------------------- reports


def connect_rate_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connect_rate_by_language(_calls(spark, folder))


def callback_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.callback_rate_by_hour(_calls(spark, folder))


def peak_callback_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_callback_hour(_calls(spark, folder))


def long_call_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.long_call_stats(_calls(spark, folder))


def long_call_stats_real_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.long_call_stats(_calls(spark, folder), exclude_imputed=True)


def top_agent_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_agent_outcomes(_calls(spark, folder))


def top_agent_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_agent_totals(_calls(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume(_calls(spark, folder))


def daily_volume_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume_by_outcome(_calls(spark, folder))


def connect_rate_by_language_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.connect_rate_by_language_and_hour(_calls(spark, folder))


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_scorecard(_calls(spark, folder))


def top_agents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_agents_by_language(_calls(spark, folder))


def repeat_contact_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_contact_customers(_calls(spark, folder))


def promised_amount_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promised_amount_by_date(_calls(spark, folder))


def approx_distinct_customers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_date(_calls(spark, folder))


def sampled_connect_rate_by_language(spark: SparkSession, folder: str, rate: float = 0.01,
                                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Connect rate per language estimated from a seeded sample of the stored calls."""
    sample = faults.seeded_sample(_calls(spark, folder), rate, seed, [KEY])
    return reports.connect_rate_by_language(sample)


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The six report CSV files over loaded_calls; returns each file's data-row count."""
    return stages.export_reports(_calls(spark, folder), new_work_dir(spark, "reports"))


def csv_sink_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The connect-rate report written as CSV and read back as text."""
    report_dir = new_work_dir(spark, "csv")
    files.write_report_csv(reports.connect_rate_by_language(_calls(spark, folder)), report_dir,
                           "connect_rate_by_language.csv")
    columns = ["language", "total_calls", "connected_calls", "connect_rate_pct"]
    return files.read_csv_text(spark, f"{report_dir}/connect_rate_by_language.csv", columns)


def json_sink_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine written as JSON records with explicit nulls and read back."""
    rejected = validate.rejected_rows(_annotated(spark, folder))
    path = new_work_dir(spark, "quarantine-json")
    files.write_json_records(rejected, path)
    return files.read_json_records(spark, path, rejected.schema)


CALLS_VIEW = "calls"
DEFAULT_SQL = (
    "SELECT call_outcome, disposition_code, COUNT(*) AS calls, "
    "ROUND(AVG(call_duration_seconds), 1) AS avg_duration_seconds "
    "FROM calls GROUP BY call_outcome, disposition_code"
)


def sql_over_calls(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Register the stored calls table as the view ``calls`` and run a user's SQL over it."""
    _calls(spark, folder).createOrReplaceTempView(CALLS_VIEW)
    return spark.sql(sql)


def best_time_to_call_model(spark: SparkSession, folder: str) -> DataFrame:
    """Connect probability by language, local hour, weekday and retry flag, learned from stored calls."""
    from callsift.operators.model import connect_probability_table
    return connect_probability_table(_calls(spark, folder))


# ---------------------------------------------------------------- fault injection


def seeded_sample(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    return faults.seeded_sample(_calls(spark, folder), rate, seed, [KEY])


def exact_size_sample(spark: SparkSession, folder: str, percent: int = 15, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable sample of exactly the given percentage of the stored calls, rounded down."""
    calls = _calls(spark, folder)
    return faults.exact_sample(calls, percent * calls.count() // 100, seed, [KEY])


def inject_nulls(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, rate: float = 0.15) -> DataFrame:
    return faults.inject_nulls(_calls(spark, folder), seed, [KEY], rate)


def inject_malformed_times(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, rate: float = 0.03) -> DataFrame:
    raw = _raw(spark, folder)
    raw = raw.select("_seq", *[c for c in raw.columns if c not in ("_seq", "source_file", "received_at")])
    return faults.inject_malformed_times(raw, seed, ["_seq"], rate)


def inject_duplicates(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, share: float = 0.05) -> DataFrame:
    out = faults.inject_duplicates(_calls(spark, folder), seed, [KEY], share)
    return out.select(KEY, "copy_no", *[c for c in CALLS_COLUMNS if c != KEY])


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    seqs = read_table(spark, folder, CALL_LOGS, ["_seq"])
    return faults.seeded_order(seqs, seed, ["_seq"]).select(F.col("_seq").alias("old_seq"), "new_seq")


def generate_dirty_calls(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded dirty raw copy of the stored calls, written with a report of its rows and repeated keys."""
    work = new_work_dir(spark, "dirty-calls")
    dirty = faults.dirty_calls(_calls(spark, folder), seed)
    dirty.write.parquet(f"{work}/calls")
    dirty = spark.read.schema(dirty.schema).parquet(f"{work}/calls")
    stages.written_report(faults.dirty_calls_report(dirty), f"{work}/report")
    return dirty


def validate_dirty_calls(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Dirty the stored calls, validate them, and count failures by category plus valid and rejected rows."""
    annotated = validate.annotate(faults.dirty_calls(_calls(spark, folder), seed))
    return audit.failure_counts_with_totals(annotated)


def dirty_orders_table(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The fault-injection job applied to the orders table."""
    orders = spread(read_table(spark, folder, "orders"), by=["o_orderkey"])
    as_text = orders.withColumn("o_orderdate", F.date_format("o_orderdate", "yyyy-MM-dd'T'HH:mm:ss"))
    others = [c for c in as_text.columns if c != "o_orderkey"]
    return faults.dirty_table(as_text, seed, ["o_orderkey"], time_columns=["o_orderdate"], null_columns=others)


# ---------------------------------------------------------------- JSON Lines exports


def scan_call_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines exports parsed into the raw call schema."""
    return parse_call_lines(spread(read_table(spark, folder, "call_log_lines"), by=["source_file", "line_no"]), keep=["source_file", "line_no"])


def _export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spread(read_table(spark, folder, "call_log_lines"), by=["source_file", "line_no"]))


def validate_call_log_lines(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """Validation stage over JSON Lines exports in arrival order (file name, then line number).

    Writes valid rows, the quarantine and the run log; returns every line's verdict.
    """
    out = stages.validate_stage(_export_lines(spark, folder), new_work_dir(spark, "validate-lines"),
                                run_timestamp or stages.local_run_time(), _input_name(folder, "call_log_lines"), order=ARRIVAL)
    return out.annotated.select("source_file", "line_no", KEY, validate.IS_VALID, validate.ERRORS)


def load_site_b_exports(spark: SparkSession, folder: str, run_timestamp: str | None = None) -> DataFrame:
    """The second site's exports validated, cleaned and loaded into the stored calls; returns the calls table."""
    return run_pipeline(
        _export_lines(spark, folder), new_work_dir(spark, "site-b"), initial_calls=_calls(spark, folder),
        initial_log=read_table(spark, folder, "ingestion_log"), run_timestamp=run_timestamp or stages.local_run_time(),
        input_file=_input_name(folder, "call_log_lines"), reports_too=False, order=ARRIVAL)["calls"]


# ---------------------------------------------------------------- contact history


def callback_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent, how many callback requests were followed by a call within three days, and how soon."""
    calls = read_table(spark, folder, "loaded_calls", [KEY, "agent_id", "customer_phone", "start_time", "call_outcome"])
    found = contacts.callback_follow_ups(calls)
    found.write.parquet(path := new_work_dir(spark, "callback-requests"))
    latest = calls.agg(F.max("start_time")).first()[0]
    return contacts.follow_through_by_agent(spark.read.schema(found.schema).parquet(path), latest)


def agent_hour_load(spark: SparkSession, folder: str) -> DataFrame:
    """Connect rate against an agent's calls in an hour; writes one row for each agent and hour."""
    hours = contacts.agent_hours(_calls(spark, folder))
    hours.write.parquet(path := new_work_dir(spark, "agent-hours"))
    return contacts.connect_rate_by_load(spark.read.schema(hours.schema).parquet(path))


def connect_rate_by_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """How often the first, second and later attempts to reach a customer connect."""
    return contacts.connect_rate_by_attempt(_calls(spark, folder))


def calls_after_do_not_call(spark: SparkSession, folder: str) -> DataFrame:
    """Calls made to customers after they were marked do-not-call."""
    return contacts.calls_after_do_not_call(_calls(spark, folder))


def backfill_legacy_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The stored calls brought up to today's derived columns, written as the next snapshot of the table."""
    table = VersionedTable(spark, new_work_dir(spark, "backfill"), CALLS_SCHEMA)
    table.commit(contacts.backfill(table.read_or(_calls(spark, folder))))
    return table.read()


# ---------------------------------------------------------------- planning the desk


def agent_connects_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Connected calls per agent against those expected from the languages and hours they were given."""
    return desk.agent_connects_vs_expected(_calls(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in progress at once in each local hour."""
    return desk.peak_concurrent_calls(_calls(spark, folder))


def build_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer, written as a table of its own."""
    table = desk.customers(_calls(spark, folder))
    table.write.parquet(path := f"{new_work_dir(spark, 'tables')}/customers")
    return spark.read.schema(table.schema).parquet(path)


# ---------------------------------------------------------------- data-quality extras


def check_stored_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Stored calls that break a rule of validation or cleaning, with their problems."""
    return quality.stored_call_problems(_calls(spark, folder))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival date: valid records and those arriving two or more days after the call."""
    return quality.late_arrivals_by_day(_annotated(spark, folder))


def phone_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct phones per phone form in the raw records."""
    return quality.phone_format_profile(read_table(spark, folder, CALL_LOGS, ["customer_phone"]))


def corrected_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how many stored calls the current batch would change."""
    return upsert_ops.changed_columns(_calls(spark, folder), _clean_batch(spark, folder))
