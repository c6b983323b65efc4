"""Schemas and the call-log preset: field lists, allowed values and thresholds.

Every operator in the package takes its columns and constants as arguments;
the values here are the defaults for debt-collection call records.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw call fields as the dialer writes them, in record order.
TEXT_FIELDS = [
    "call_id", "agent_id", "customer_phone", "start_time", "end_time",
    "call_outcome", "language", "disposition_code",
]
# Fields kept as JSON text so that their JSON type can be checked.
JSON_FIELDS = ["amount_promised", "retry_flag"]
RAW_FIELDS = TEXT_FIELDS + JSON_FIELDS

# Fields that must be present and non-empty, in the order their messages appear.
# amount_promised is optional.
REQUIRED_FIELDS = [
    "call_id", "agent_id", "customer_phone",
    "start_time", "end_time", "call_outcome",
    "language", "disposition_code", "retry_flag",
]

# Allowed values of the enumerated fields, checked case-sensitively.
CALL_OUTCOMES = ["connected", "no_answer", "dropped", "callback_requested"]
LANGUAGES = ["Hindi", "English", "Marathi"]
DISPOSITION_CODES = ["PTP", "RTP", "WN", "NI", "DNC", "BUSY", "SWITCHED_OFF"]
ALLOWED_VALUES = {
    "call_outcome": CALL_OUTCOMES,
    "language": LANGUAGES,
    "disposition_code": DISPOSITION_CODES,
}

# Malformed timestamps used by fault injection.
MALFORMED_TIMESTAMPS = [
    "2026-13-01T25:61:00",
    "18-07-2026 10:00:00",
    "2026/07/18 10:00",
    "not_a_timestamp",
    "",
    "2026-07-18T10:00:00+ZZ",
]

# Reporting zone: a fixed offset, not a named zone with historical rules.
LOCAL_OFFSET = "+05:30"
LOCAL_OFFSET_MINUTES = 330

# Duration buckets: short below 60 s, medium 60-300 s inclusive, long above.
SHORT_BELOW_SECONDS = 60
MEDIUM_UP_TO_SECONDS = 300

KEY = "call_id"
ORDER = "_seq"

RAW_CALL_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

# Raw records as they land: arrival order and landing metadata, then the fields.
CALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_seq", T.LongType(), False),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + list(RAW_CALL_SCHEMA.fields)
)

# The stored calls table, key call_id; times are local wall time at +05:30.
CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("call_outcome", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("disposition_code", T.StringType()),
        T.StructField("amount_promised", T.DoubleType()),
        T.StructField("retry_flag", T.BooleanType()),
        T.StructField("call_duration_seconds", T.LongType()),
        T.StructField("call_hour", T.IntegerType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("duration_bucket", T.StringType()),
        T.StructField("is_amount_imputed", T.BooleanType()),
    ]
)
CALLS_COLUMNS = [f.name for f in CALLS_SCHEMA.fields]

# One validation run's audit record.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.StringType()),
        T.StructField("input_file", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("invalid_count", T.LongType()),
        T.StructField("failure_breakdown", T.MapType(T.StringType(), T.LongType())),
    ]
)

# The stored run table, key run_timestamp.
INGESTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.StringType()),
        T.StructField("input_file", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
    ]
)
INGESTION_LOG_COLUMNS = [f.name for f in INGESTION_LOG_SCHEMA.fields]
