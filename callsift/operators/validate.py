"""Validation: explain every rejected record, keep valid ones unchanged.

Each rule is a Column that yields its message or null, so all rules run in one
projection inside whole-stage codegen and a record collects every message that
applies (no short circuit). Message order: missing fields in field order, the
boolean and number type checks, allowed values, malformed times, the interval
order, and last the duplicate key.

The duplicate rule is order dependent but not sequential: a record is a
duplicate exactly when an *earlier record with the same key passed every other
rule*. So the accepted arrival of each key is the minimum ``_seq`` among its
rule-passing rows. The records are written once with the results of all other
rules, so each rule runs once per record. A partial (map-side) aggregate over
that table finds the accepted arrivals, so a hot key is reduced before the
shuffle. Only keys that occur more than once matter. Bitmaps of their hashes are
broadcast, and only records that they match are joined with the accepted
arrivals; adaptive execution can split that join. All other records, by far the
most, are neither shuffled nor sorted and stay in the order in which they came.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import jsonvalues as jv
from callsift.functions import timestamps as ts
from callsift.operators.repeats import split_by_keys
from callsift.schema import ALLOWED_VALUES, KEY, ORDER, REQUIRED_FIELDS
from callsift.session import new_work_dir

ERRORS = "validation_errors"
IS_VALID = "is_valid"

_RETRY = "retry_flag"
_AMOUNT = "amount_promised"
_START = "start_time"
_END = "end_time"


# Helper columns written by ``prepare`` and read by the rules.
_S, _E, _F, _A = "_start", "_end", "_flag", "_amount"
PART_COLUMNS = [f"{p}_{x}" for p in (_S, _E) for x in ("off", "wall", "inst")] + \
    [f"{p}_{x}" for p in (_F, _A) for x in ("var", "type")]


def prepare(df: DataFrame) -> DataFrame:
    """Parse the two times and the two JSON fields once into helper columns (see ``PART_COLUMNS``)."""
    df = ts.with_time_parts(df, _START, _S)
    df = ts.with_time_parts(df, _END, _E)
    df = jv.with_json_parts(df, _RETRY, _F)
    return jv.with_json_parts(df, _AMOUNT, _A)


def missing_field_rules(required: Sequence[str] = REQUIRED_FIELDS) -> list[Column]:
    """'missing field: F' when F is absent, null, JSON null or exactly '' (no trimming)."""
    rules = []
    for name in required:
        c = F.col(name)
        if name == _RETRY:
            missing = jv.parts_missing(name, _F) | jv.parts_empty_string(_F)
        elif name == _AMOUNT:
            missing = jv.parts_missing(name, _A) | jv.parts_empty_string(_A)
        else:
            missing = c.isNull() | (c == "")
        rules.append(F.when(missing, F.lit(f"missing field: {name}")))
    return rules


def type_rules() -> list[Column]:
    """JSON type checks: the flag must be a boolean, the amount a number (booleans pass)."""
    return [
        F.when(~jv.parts_missing(_RETRY, _F) & ~jv.parts_boolean(_F), F.lit(f"{_RETRY} is not a boolean")),
        F.when(~jv.parts_missing(_AMOUNT, _A) & ~jv.parts_number(_A), F.lit(f"{_AMOUNT} is not a number")),
    ]


def allowed_value_rules(allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> list[Column]:
    """'invalid F: V' when F is present but not exactly one of its allowed values."""
    return [
        F.when(F.col(name).isNotNull() & ~F.col(name).isin(list(values)),
               F.concat(F.lit(f"invalid {name}: "), F.col(name)))
        for name, values in allowed.items()
    ]


def timestamp_rules() -> list[Column]:
    """'malformed F: V' for present times that are not accepted ISO date-times, then the order check."""
    s, e = F.col(_START), F.col(_END)
    s_at, e_at = F.col(f"{_S}_inst"), F.col(f"{_E}_inst")
    return [
        F.when(s.isNotNull() & s_at.isNull(), F.concat(F.lit(f"malformed {_START}: "), s)),
        F.when(e.isNotNull() & e_at.isNull(), F.concat(F.lit(f"malformed {_END}: "), e)),
        F.when(e_at <= s_at, F.lit(f"{_END} is not after {_START}")),
    ]


def record_rules() -> list[Column]:
    """All per-record rules of the call-log preset, in message order; they read ``prepare``'s columns."""
    return missing_field_rules() + type_rules() + allowed_value_rules() + timestamp_rules()


def record_errors(df: DataFrame, name: str = "_record_errors") -> DataFrame:
    """Add the per-record messages (every rule but the duplicate key) as ``name``."""
    return prepare(df).withColumn(name, F.array_compact(F.array(*record_rules()))).drop(*PART_COLUMNS)


def annotate(df: DataFrame, key: str = KEY, order: str = ORDER, scope: Sequence[str] = (),
             rules: Sequence[Column] | None = None, taken: DataFrame | None = None,
             carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``validation_errors`` (ordered messages) and ``is_valid`` to every record.

    ``rules`` replaces the preset's per-record rules with Columns over ``df``.
    ``carry`` names the columns of ``df`` that are needed afterwards (default: all).

    The rules run when this is called; their results are written to the shared folder.

    ``scope`` names columns that separate independent runs (for example
    ``source_file`` when each landing file is validated on its own); a key is
    then a duplicate only of earlier accepted rows in the same scope.
    ``taken`` holds keys that earlier runs accepted; all their records are duplicates.
    """
    scope = list(scope)
    if rules is None:
        base = record_errors(df)
    else:
        base = df.withColumn("_record_errors", F.array_compact(F.array(*rules)))
    columns = df.columns if carry is None else list(dict.fromkeys([*scope, *carry]))
    checked = base.select(*dict.fromkeys([*columns, *scope, key, order]), "_record_errors")
    checked.write.parquet(path := new_work_dir(df.sparkSession, "checked-records"), compression="zstd")
    base = df.sparkSession.read.schema(checked.schema).parquet(path)

    passes = F.size("_record_errors") == 0
    first_ok = base.groupBy(*scope, key).agg(F.min(F.when(passes, F.col(order))).alias("_first_ok"), F.count("*").alias("_rows"))
    if taken is None:
        first_ok = first_ok.withColumn("_taken", F.lit(False))
    else:
        first_ok = first_ok.join(taken.select(key).distinct().withColumn("_taken", F.lit(True)), key, "left")
    repeated = (F.col("_rows") > 1) & F.col("_first_ok").isNotNull()
    first_ok = first_ok.filter((repeated | F.col("_taken")) & F.col(key).isNotNull() & (F.col(key) != "")).drop("_rows")
    # A null scope joins nothing. Leaving it out here too makes both uses below equal, so keys are shuffled once.
    for name in scope:
        first_ok = first_ok.filter(F.col(name).isNotNull())

    several, single = split_by_keys(base, first_ok, [*scope, key])
    # Records without a key may share a hash with a repeated one. Their order deals them over all tasks.
    one_part = F.coalesce(F.pmod(F.xxhash64(key), F.lit(1)), F.lit(0))  # 0, but not a constant to Spark, and never null
    several = several.withColumn("_salt", F.when(F.col(key).isNull() | (F.col(key) == ""), F.xxhash64(F.col(order))).otherwise(one_part))
    joined = several.join(first_ok.withColumn("_salt", one_part), on=[*scope, key, "_salt"], how="left")

    dup = F.when(F.col("_taken") | (F.col(order) > F.col("_first_ok")), F.concat(F.lit(f"duplicate {key}: "), F.col(key)))
    several = joined.withColumn(ERRORS, F.array_compact(F.concat(F.col("_record_errors"), F.array(dup))))
    single = single.withColumnRenamed("_record_errors", ERRORS)
    return single.select(*columns, ERRORS).unionByName(several.select(*columns, ERRORS)).withColumn(IS_VALID, F.size(ERRORS) == 0)


def valid_rows(annotated: DataFrame) -> DataFrame:
    """Records that pass every rule, with their columns unchanged."""
    return annotated.filter(F.col(IS_VALID)).drop(ERRORS, IS_VALID)


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """The quarantine: failing records unchanged, plus their ordered messages."""
    return annotated.filter(~F.col(IS_VALID)).drop(IS_VALID)


def error_category(message: Column | str) -> Column:
    """A message up to its first ':', trimmed; all missing fields share one category."""
    m = F.col(message) if isinstance(message, str) else message
    return F.trim(F.substring_index(m, ":", 1))


def failure_breakdown(annotated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Messages per category, counting every message of every rejected record."""
    msgs = annotated.filter(~F.col(IS_VALID)).select(*by, F.explode(ERRORS).alias("_msg"))
    return msgs.groupBy(*by, error_category("_msg").alias("category")).agg(F.count("*").alias("messages"))


def invalid_value_counts(df: DataFrame, allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    """Out-of-domain values of the enumerated fields with their row counts."""
    pairs = F.array(*[
        F.when(F.col(name).isNotNull() & ~F.col(name).isin(list(values)),
               F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))
        for name, values in allowed.items()
    ])
    found = df.select(F.explode(F.array_compact(pairs)).alias("p")).select("p.field", "p.value")
    return found.groupBy("field", "value").agg(F.count("*").alias("rows"))
