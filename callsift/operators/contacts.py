"""Contact history: how customers are followed up, retried and respected after a do-not-call mark.

A customer is a phone number, compared as exact text. One phone can hold a large
share of all calls, so calls are ordered within a phone and a stretch of days,
never within a phone as a whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions import timestamps as ts
from callsift.functions.rates import rate_pct
from callsift.schema import MEDIUM_UP_TO_SECONDS, SHORT_BELOW_SECONDS

FOLLOW_UP_HOURS = 72
_MICROS_PER_HOUR = 3_600_000_000
_EPOCH = _dt.datetime(1970, 1, 1)


def callback_follow_ups(calls: DataFrame, within_hours: int = FOLLOW_UP_HOURS) -> DataFrame:
    """One row for each callback request: call_id, agent_id, start_time and ``follow_up_start``, if any.

    The follow-up is the earliest later call to the same phone within the given
    hours. It lies in the request's own stretch of that length or in the next one.
    """
    stretch = F.floor(ts.micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), "start_time") / (within_hours * _MICROS_PER_HOUR))
    starts = (calls.where(F.col("customer_phone").isNotNull() & F.col("start_time").isNotNull())
              .select("customer_phone", "start_time", stretch.alias("stretch")).distinct())
    later = F.lead("start_time").over(Window.partitionBy("customer_phone", "stretch").orderBy("start_time"))
    opening = starts.groupBy("customer_phone", (F.col("stretch") - 1).alias("stretch")).agg(F.min("start_time").alias("opening"))
    following = (starts.withColumn("later", later).join(opening, ["customer_phone", "stretch"], "left")
                 .select("customer_phone", "start_time", F.coalesce("later", "opening").alias("next_start"))
                 .where(ts.micros_between("start_time", "next_start") <= within_hours * _MICROS_PER_HOUR))
    requests = calls.where("call_outcome = 'callback_requested'").select("call_id", "agent_id", "customer_phone", "start_time")
    known = F.col("customer_phone").isNotNull()
    found = requests.where(known).join(following, ["customer_phone", "start_time"], "left")
    return found.select(*requests.columns, F.col("next_start").alias("follow_up_start")).union(
        requests.where(~known).withColumn("follow_up_start", F.lit(None).cast("timestamp_ntz")))


def follow_through_by_agent(follow_ups: DataFrame, latest_start: _dt.datetime | None, within_hours: int = FOLLOW_UP_HOURS) -> DataFrame:
    """Per agent: callback requests, those old enough to be judged, those followed up, their share and mean delay."""
    until = F.lit(latest_start).cast("timestamp_ntz")
    judged = F.coalesce(F.col("customer_phone").isNotNull() & (ts.micros_between("start_time", until) >= within_hours * _MICROS_PER_HOUR), F.lit(False))
    delay = F.when(judged, ts.micros_between("start_time", "follow_up_start"))
    out = follow_ups.groupBy("agent_id").agg(
        F.count("*").alias("callback_requests"), F.count_if(judged).alias("judged_requests"),
        F.count(delay).alias("followed_up"), F.sum(delay).alias("_delay"))
    hours = F.when(F.col("followed_up") > 0, F.col("_delay") / (F.col("followed_up") * F.lit(float(_MICROS_PER_HOUR))))
    return out.select("agent_id", "callback_requests", "judged_requests", "followed_up",
                      rate_pct("followed_up", "judged_requests").alias("follow_up_pct"), hours.alias("avg_hours_to_follow_up"))


def agent_hours(calls: DataFrame) -> DataFrame:
    """Calls, connected calls and connect rate of each agent in each hour of each date."""
    key = ["agent_id", "call_date", "call_hour"]
    return (calls.dropna(subset=key).groupBy(*key)
            .agg(F.count("*").alias("calls"), F.count_if(F.col("call_outcome") == "connected").alias("connected_calls"))
            .withColumn("connect_rate_pct", rate_pct("connected_calls", "calls")))


def connect_rate_by_load(hours: DataFrame) -> DataFrame:
    """Connect rate against the number of calls that an agent made in an hour."""
    return (hours.groupBy(F.col("calls").alias("calls_in_hour"))
            .agg(F.count("*").alias("agent_hours"), F.sum("calls").alias("total_calls"), F.sum("connected_calls").alias("connected_calls"))
            .withColumn("connect_rate_pct", rate_pct("connected_calls", "total_calls")))


def connect_rate_by_attempt(calls: DataFrame) -> DataFrame:
    """How often the first, second and later calls to a customer connect, up to the first that does."""
    at = F.struct("start_time", "call_id")
    connected = F.coalesce(F.col("call_outcome") == "connected", F.lit(False))
    dated = calls.dropna(subset=["customer_phone", "start_time"]).select(
        "customer_phone", F.to_date("start_time").alias("day"), at.alias("at"), connected.alias("connected"))
    success = dated.groupBy("customer_phone").agg(F.min(F.when(F.col("connected"), F.col("at"))).alias("success"))
    attempts = dated.join(success, "customer_phone").where("success is null or at <= success")
    # A call's number is that of the phone's calls on earlier days plus its place in its own day.
    earlier = Window.partitionBy("customer_phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = attempts.groupBy("customer_phone", "day").agg(F.count("*").alias("calls")).select(
        "customer_phone", "day", F.coalesce(F.sum("calls").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("customer_phone", "day").orderBy("at"))
    return (attempts.withColumn("place", place).join(days, ["customer_phone", "day"])
            .groupBy((F.col("before") + F.col("place")).alias("attempt_number"))
            .agg(F.count("*").alias("customers_called"), F.count_if("connected").alias("customers_connected"))
            .withColumn("connect_rate_pct", rate_pct("customers_connected", "customers_called")))


def calls_after_do_not_call(calls: DataFrame) -> DataFrame:
    """Every call to a customer that starts after the first call marked do-not-call."""
    since = (calls.where("disposition_code = 'DNC' and customer_phone is not null")
             .groupBy("customer_phone").agg(F.min("start_time").alias("do_not_call_since")))
    return (calls.join(since, "customer_phone").where("start_time > do_not_call_since")
            .select("call_id", "agent_id", "customer_phone", "start_time", "do_not_call_since"))


def backfill(calls: DataFrame) -> DataFrame:
    """Stored calls brought up to the clean stage's rules: imputed amounts flagged, missing derived columns filled.

    Stored times are local already. Values that are there stay as they are.
    """
    micros = ts.micros_between("start_time", "end_time")
    bucket = (F.when(micros < SHORT_BELOW_SECONDS * 1_000_000, "short").when(micros <= MEDIUM_UP_TO_SECONDS * 1_000_000, "medium")
              .when(micros.isNotNull(), "long"))
    filled = {
        "call_duration_seconds": F.call_function("div", micros, F.lit(1_000_000)).cast("long"),
        "duration_bucket": bucket,
        "call_hour": F.hour("start_time").cast("int"),
        "call_date": F.to_date("start_time"),
        "is_weekend": F.weekday("start_time") >= 5,
        "amount_promised": F.lit(0.0),
    }
    return calls.withColumns({name: F.coalesce(F.col(name), value) for name, value in filled.items()} | {
        "is_amount_imputed": F.when(F.col("amount_promised").isNull(), F.lit(True)).otherwise(F.coalesce("is_amount_imputed", F.lit(False)))})
