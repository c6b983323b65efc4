"""Data-quality trends over validated raw records: who and when records get rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.rates import rate_pct
from callsift.functions.timestamps import micros_between
from callsift.operators.validate import IS_VALID
from callsift.schema import ALLOWED_VALUES, CALLS_SCHEMA, MEDIUM_UP_TO_SECONDS, SHORT_BELOW_SECONDS


def reject_rate_by_agent(annotated: DataFrame) -> DataFrame:
    """Raw records, rejected records and rejection rate per agent_id as raw text."""
    agg = annotated.groupBy("agent_id").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col(IS_VALID)).alias("rejected"),
    )
    return agg.withColumn("reject_pct", rate_pct("rejected", "records")) \
        .orderBy(F.desc("reject_pct"), F.asc_nulls_first("agent_id"))


def quarantine_rate_by_day(annotated: DataFrame, received: str = "received_at") -> DataFrame:
    """Records received, records quarantined and the quarantine rate per calendar date of arrival."""
    agg = annotated.groupBy(F.to_date(received).alias("received_date")).agg(
        F.count("*").alias("received"),
        F.count_if(~F.col(IS_VALID)).alias("quarantined"),
    )
    return agg.withColumn("quarantine_pct", rate_pct("quarantined", "received")) \
        .orderBy(F.asc_nulls_first("received_date"))


# Phone forms, checked in this order.
PHONE_FORMS = [
    ("country_code_and_10_digits", r"^\+91[0-9]{10}$"),
    ("10_digits_without_country_code", r"^[0-9]{10}$"),
    ("country_code_with_spaces", r"^\+91[0-9 ]+$"),
]


def phone_form(phone: Column | str) -> Column:
    """The form of a phone text: one of PHONE_FORMS, 'blank' ('' or spaces only), 'missing' or 'other'."""
    c = F.col(phone) if isinstance(phone, str) else phone
    out = F.when(c.isNull(), F.lit("missing")).when(F.trim(c) == "", F.lit("blank"))
    for name, pattern in PHONE_FORMS:
        out = out.when(c.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def phone_format_profile(raw: DataFrame, phone: str = "customer_phone") -> DataFrame:
    """Rows and distinct phone texts per phone form."""
    return raw.groupBy(phone_form(phone).alias("phone_form")).agg(
        F.count("*").alias("rows"),
        F.count_distinct(phone).alias("distinct_phones"),
    ).orderBy(F.desc("rows"))


def late_arrivals_by_day(annotated: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per arrival date (UTC): valid records, those received ``late_after_days`` or more after the call
    started (as an instant), their share, and the longest delay in whole days."""
    from callsift.functions import timestamps as ts
    valid = annotated.filter(F.col(IS_VALID))
    delay = F.timestamp_diff("SECOND", ts.instant("start_time"), F.col("received_at"))
    late = delay >= late_after_days * 86400
    agg = valid.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count("*").alias("valid_records"),
        F.count_if(late).alias("late_records"),
        F.max(F.call_function("div", delay, F.lit(86400))).cast("long").alias("max_delay_days"),
    )
    return agg.select("received_date", "valid_records", "late_records",
                      rate_pct("late_records", "valid_records").alias("late_pct"), "max_delay_days") \
        .orderBy("received_date")


def stored_call_problems(calls: DataFrame) -> DataFrame:
    """Stored calls that break a rule of validation or cleaning, each with its ordered list of problems.

    Derived columns are compared with what the stored times give; a column whose
    times are missing isn't judged.
    """
    micros = micros_between("start_time", "end_time")
    derived = {
        "call_duration_seconds": F.call_function("div", micros, F.lit(1_000_000)),
        "call_hour": F.hour("start_time"), "call_date": F.to_date("start_time"), "is_weekend": F.weekday("start_time") >= 5,
        "duration_bucket": F.when(micros < SHORT_BELOW_SECONDS * 1_000_000, "short").when(micros <= MEDIUM_UP_TO_SECONDS * 1_000_000, "medium").when(micros.isNotNull(), "long"),
    }
    missing = [F.when(F.col(f.name).isNull() | (F.col(f.name) == "" if f.dataType.typeName() == "string" else F.lit(False)), F.lit(f"missing field: {f.name}"))
               for f in CALLS_SCHEMA.fields]
    invalid = [F.when(~F.col(name).isin(list(values)), F.concat(F.lit(f"invalid {name}: "), F.col(name))) for name, values in ALLOWED_VALUES.items()]
    wrong = [F.when(F.col(name) != value, F.lit(f"wrong {name}")) for name, value in derived.items()]
    problems = F.array_compact(F.array(
        *missing, *invalid, F.when(F.col("end_time") <= F.col("start_time"), F.lit("end_time is not after start_time")), *wrong,
        F.when(F.col("is_amount_imputed") & (F.col("amount_promised") != 0), F.lit("imputed amount is not 0"))))
    return calls.select("call_id", problems.alias("problems")).where(F.size("problems") > 0)
