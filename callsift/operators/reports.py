"""Reports over the stored calls table.

Every report is a grouped aggregate: Spark computes partial aggregates in each
task and shuffles only one row per group and task, so the table size does not
reach the shuffle. Rates and means are rounded half up from exact integers
(see ``callsift.functions.rates``). Ordering uses the group key as the last sort
key so that ties come out the same every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.rates import mean_amount, rate_pct

CONNECTED = "connected"
CALLBACK = "callback_requested"
LONG = "long"


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def _real_amount() -> Column:
    """Amounts really given: not imputed (false, not null) and not null."""
    return F.coalesce(~F.col("is_amount_imputed"), F.lit(False)) & F.col("amount_promised").isNotNull()


def outcome_rate(calls: DataFrame, group: str, outcome: str, count_name: str, rate_name: str) -> DataFrame:
    """Rows, rows with the outcome, and their rate per group value (null is a group)."""
    agg = calls.groupBy(group).agg(
        F.count("*").alias("total_calls"),
        F.count_if(_is("call_outcome", outcome)).alias(count_name),
    )
    return agg.withColumn(rate_name, rate_pct(count_name, "total_calls"))


def connect_rate_by_language(calls: DataFrame) -> DataFrame:
    """Calls, connected calls and connect rate per language, highest rate first."""
    out = outcome_rate(calls, "language", CONNECTED, "connected_calls", "connect_rate_pct")
    return out.orderBy(F.desc("connect_rate_pct"), F.asc_nulls_first("language"))


def callback_rate_by_hour(calls: DataFrame) -> DataFrame:
    """Calls, callback requests and callback rate per local hour that occurs, highest rate first."""
    out = outcome_rate(calls, "call_hour", CALLBACK, "callback_calls", "callback_rate_pct")
    return out.orderBy(F.desc("callback_rate_pct"), F.asc_nulls_first("call_hour"))


def peak_callback_hour(calls: DataFrame) -> DataFrame:
    """The first row of the callback-rate report: hour and rate; no row on an empty table."""
    return callback_rate_by_hour(calls).select("call_hour", "callback_rate_pct").limit(1)


def long_call_stats(calls: DataFrame, exclude_imputed: bool = False) -> DataFrame:
    """Share of long calls and the mean amount on long calls (imputed zeros included unless excluded).

    Always one row: 0.0 and null with no long calls, both null on an empty table.
    """
    is_long = _is("duration_bucket", LONG)
    counted = is_long & F.col("amount_promised").isNotNull()
    if exclude_imputed:
        counted = counted & _real_amount()
    agg = calls.agg(
        F.count("*").alias("n"),
        F.count_if(is_long).alias("k"),
        mean_amount("amount_promised", counted).alias("avg_amount_promised_long"),
    )
    return agg.select(
        rate_pct("k", "n").alias("long_call_pct"),
        "avg_amount_promised_long",
    )


def top_agents(calls: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` agents with the most calls, ties by agent_id; null agents never rank.

    The result has at most ``k`` rows, so it is safe to broadcast.
    """
    counts = calls.filter(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(F.count("*").alias("total_calls"))
    return counts.orderBy(F.desc("total_calls"), F.asc("agent_id")).limit(k)


def top_agent_totals(calls: DataFrame, k: int = 3) -> DataFrame:
    """The top agents and their call counts, most calls first."""
    return top_agents(calls, k)


def top_agent_outcomes(calls: DataFrame, k: int = 3) -> DataFrame:
    """Outcome mix of the top agents in long form: one row per agent and outcome that occurs."""
    top = F.broadcast(top_agents(calls, k).select("agent_id"))
    mine = calls.join(top, on="agent_id", how="left_semi")
    out = mine.groupBy("agent_id", "call_outcome").agg(F.count("*").alias("calls"))
    return out.orderBy(F.asc("agent_id"), F.desc("calls"), F.asc_nulls_first("call_outcome"))


def daily_volume(calls: DataFrame) -> DataFrame:
    """Calls per local date that occurs, by date."""
    return calls.groupBy("call_date").agg(F.count("*").alias("calls")).orderBy(F.asc_nulls_first("call_date"))


def daily_volume_by_outcome(calls: DataFrame) -> DataFrame:
    """Calls per local date and outcome that occur."""
    out = calls.groupBy("call_date", "call_outcome").agg(F.count("*").alias("calls"))
    return out.orderBy(F.asc_nulls_first("call_date"), F.asc_nulls_first("call_outcome"))


def connect_rate_by_language_and_hour(calls: DataFrame) -> DataFrame:
    """Connect rate per (language, local hour) pair that occurs."""
    agg = calls.groupBy("language", "call_hour").agg(
        F.count("*").alias("total_calls"),
        F.count_if(_is("call_outcome", CONNECTED)).alias("connected_calls"),
    )
    out = agg.withColumn("connect_rate_pct", rate_pct("connected_calls", "total_calls"))
    return out.orderBy(F.asc_nulls_first("language"), F.asc_nulls_first("call_hour"))


def agent_scorecard(calls: DataFrame) -> DataFrame:
    """Per agent: calls, connect, callback and long-call rates, and the mean real promised amount."""
    real = _real_amount()
    agg = calls.groupBy("agent_id").agg(
        F.count("*").alias("total_calls"),
        F.count_if(_is("call_outcome", CONNECTED)).alias("_c"),
        F.count_if(_is("call_outcome", CALLBACK)).alias("_b"),
        F.count_if(_is("duration_bucket", LONG)).alias("_l"),
        mean_amount("amount_promised", real).alias("avg_real_amount"),
    )
    return agg.select(
        "agent_id", "total_calls",
        rate_pct("_c", "total_calls").alias("connect_rate_pct"),
        rate_pct("_b", "total_calls").alias("callback_rate_pct"),
        rate_pct("_l", "total_calls").alias("long_call_pct"),
        "avg_real_amount",
    ).orderBy(F.desc("total_calls"), F.asc_nulls_first("agent_id"))


def top_agents_by_language(calls: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest agents per language (ties by agent_id), ranked 1..k.

    The window runs over per-(language, agent) counts, one row per pair, so a
    language's partition holds its agents, not its calls.
    """
    counts = (calls.filter(F.col("language").isNotNull() & F.col("agent_id").isNotNull())
              .groupBy("language", "agent_id").agg(F.count("*").alias("calls")))
    w = Window.partitionBy("language").orderBy(F.desc("calls"), F.asc("agent_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("language", "rank", "agent_id", "calls").orderBy("language", "rank")


def repeat_contact_customers(calls: DataFrame) -> DataFrame:
    """Phones called two or more times: calls, connected calls, distinct agents, first and last start.

    One row per customer, so the result grows with the calls and is left unordered.
    """
    agg = calls.filter(F.col("customer_phone").isNotNull()).groupBy("customer_phone").agg(
        F.count("*").alias("calls"),
        F.count_if(_is("call_outcome", CONNECTED)).alias("connected_calls"),
        F.count_distinct("agent_id").alias("distinct_agents"),
        F.min("start_time").alias("first_call"),
        F.max("start_time").alias("last_call"),
    )
    return agg.filter(F.col("calls") >= 2)


def promised_amount_by_date(calls: DataFrame) -> DataFrame:
    """Per local date: promises really given, their total and their mean."""
    given = calls.filter(_real_amount())
    agg = given.groupBy("call_date").agg(
        F.count("*").alias("promises"),
        F.sum("amount_promised").alias("total_promised"),
        mean_amount("amount_promised", F.lit(True)).alias("avg_promised"),
    )
    return agg.orderBy(F.asc_nulls_first("call_date"))


def approx_distinct_customers_by_date(calls: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per local date: exact calls and a HyperLogLog++ estimate of distinct phones, capped at the calls."""
    agg = calls.groupBy("call_date").agg(
        F.count("*").alias("calls"),
        F.approx_count_distinct("customer_phone", rsd).alias("_est"),
    )
    return agg.select("call_date", "calls", F.least("_est", "calls").cast("long").alias("approx_customers")) \
        .orderBy(F.asc_nulls_first("call_date"))
