"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``.sql`` file beside this module is one relation over the input tables
registered as views under their names. ``{{name}}`` inside a file is replaced
by another file's relation in parentheses, or by a parameter of the same name
(``source``, ``scope``, ``carry``, ``calls``, ``amount_filter``).
"""

from __future__ import annotations

import pathlib
import re

_DIR = pathlib.Path(__file__).parent
_SLOT = re.compile(r"\{\{(\w+)\}\}")

DEFAULTS = {"source": "call_logs", "scope": "", "carry": "", "calls": "loaded_calls", "amount_filter": ""}


def text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def render(name: str, **params: str) -> str:
    """The SQL of ``name`` with every slot filled."""
    values = {**DEFAULTS, **params}

    def fill(sql: str) -> str:
        def one(m: re.Match) -> str:
            key = m.group(1)
            if key in values:
                return fill(values[key])
            return "(\n" + fill(text(key)) + "\n)"
        return _SLOT.sub(one, sql)

    return fill(text(name))


CLEAN = "({{clean_calls}})"

_PER_FILE = (
    "WITH per_file AS (\n"
    "  SELECT c.*, f.first_seq FROM {{clean_calls}} c\n"
    "  JOIN (SELECT source_file, min(_seq) AS first_seq FROM call_logs GROUP BY source_file) f USING (source_file)\n"
    ")\n"
)

_LINES = (
    "(SELECT source_file, line_no,\n"
    "        row_number() OVER (ORDER BY source_file, line_no, line) AS _seq,\n"
    "        json_extract_string(line, '$.call_id') AS call_id,\n"
    "        json_extract_string(line, '$.agent_id') AS agent_id,\n"
    "        json_extract_string(line, '$.customer_phone') AS customer_phone,\n"
    "        json_extract_string(line, '$.start_time') AS start_time,\n"
    "        json_extract_string(line, '$.end_time') AS end_time,\n"
    "        json_extract_string(line, '$.call_outcome') AS call_outcome,\n"
    "        json_extract_string(line, '$.language') AS language,\n"
    "        json_extract_string(line, '$.disposition_code') AS disposition_code,\n"
    "        CAST(json_extract(line, '$.amount_promised') AS VARCHAR) AS amount_promised,\n"
    "        CAST(json_extract(line, '$.retry_flag') AS VARCHAR) AS retry_flag\n"
    " FROM call_log_lines)"
)


def batch_load_sql() -> str:
    body = render("batch_load_by_source_file").replace("SELECT * EXCLUDE (first_seq)", "SELECT * EXCLUDE (first_seq, source_file)")
    per_file = _SLOT.sub(lambda m: "(\n" + render("clean_calls", scope="source_file,", carry="source_file,") + "\n)", _PER_FILE)
    return per_file + body


def withdrawn_files_sql() -> str:
    """The load by file over the other files alone."""
    others = "WITH call_logs AS (SELECT * FROM call_logs WHERE NOT starts_with(source_file, 'landing/2026-04-28/')),\n"
    return others + batch_load_sql().removeprefix("WITH ")


def version_history_sql() -> str:
    loads = _SLOT.sub(lambda m: "(\n" + render("clean_calls", scope="source_file,", carry="source_file,") + "\n)", _PER_FILE)
    loads = loads.replace("f.first_seq", "f.first_seq, f.received").replace("min(_seq) AS first_seq", "min(_seq) AS first_seq, min(received_at) AS received")
    return loads.rstrip() + ",\n" + render("call_version_history")


def lines_sql(name: str) -> str:
    return render(name, source=_LINES)


def result_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables."""
    q = {
        name: render(name)
        for name in [
            "ingest_validate_calls", "valid_calls", "quarantine_rejected_calls", "failure_breakdown",
            "key_profile", "duplicate_key_report", "invalid_value_counts", "reject_rate_by_agent",
            "quarantine_rate_by_day", "dedup_latest_raw", "clean_enrich_calls", "cleaning_summary",
            "iso_local_times", "load_calls_table", "upsert_change_summary", "load_summary", "upsert_run_log",
            "connect_rate_by_language", "callback_rate_by_hour", "peak_callback_hour", "long_call_stats",
            "top_agent_outcomes", "top_agent_totals", "daily_volume", "daily_volume_by_outcome",
            "connect_rate_by_language_and_hour", "agent_scorecard", "top_agents_by_language",
            "repeat_contact_customers", "promised_amount_by_date", "export_reports", "csv_sink_round_trip",
            "callback_follow_through", "agent_hour_load", "connect_rate_by_attempt", "calls_after_do_not_call", "backfill_legacy_calls",
            "agent_connects_vs_expected", "peak_concurrent_calls", "build_customers_table", "check_stored_calls",
            "phone_format_profile", "late_arrivals_by_day", "corrected_resends",
        ]
    }
    q["long_call_stats_real_amounts"] = render("long_call_stats", amount_filter="AND is_amount_imputed = false")
    q["run_audit_per_file"] = render("run_audit_per_file", scope="source_file,")
    q["json_sink_round_trip"] = render("quarantine_rejected_calls")
    q["calls_end_to_end"] = render("load_calls_table")
    q["batch_load_by_source_file"] = batch_load_sql()
    q["resume_load_after_stop"] = batch_load_sql()
    q["tidy_stored_calls"] = batch_load_sql()
    q["withdraw_landing_files"] = withdrawn_files_sql()
    q["call_version_history"] = version_history_sql()
    q["validate_call_log_lines"] = (
        "SELECT source_file, line_no, call_id, is_valid, validation_errors FROM (" + lines_sql("validated_calls") + ")"
    )
    q["load_site_b_exports"] = lines_sql("load_calls_table")
    return q
