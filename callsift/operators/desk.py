"""Planning the desk from stored calls: fair agent comparison, busiest moments, and who the customers are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.timestamps import micros_between

HOUR_MICROS = 3_600_000_000


def _connected() -> Column:
    return F.coalesce(F.col("call_outcome") == "connected", F.lit(False))


def agent_connects_vs_expected(calls: DataFrame) -> DataFrame:
    """Per agent, connected calls against those expected from the languages and hours of their calls.

    A segment is a language and an hour, null being a value of its own. Its rate
    over all agents is what each of its calls is expected to connect. Everything
    after the first aggregate works on one row per agent and segment.
    """
    own = calls.groupBy("agent_id", "language", "call_hour").agg(F.count("*").alias("n"), F.count_if(_connected()).alias("c"))
    rates = own.groupBy(F.col("language").alias("_language"), F.col("call_hour").alias("_hour")).agg((F.sum("c") / F.sum("n")).alias("rate"))
    return (own.join(rates, F.col("language").eqNullSafe(F.col("_language")) & F.col("call_hour").eqNullSafe(F.col("_hour")))
            .groupBy("agent_id").agg(F.sum("n").alias("total_calls"), F.sum("c").alias("connected_calls"), F.sum(F.col("n") * F.col("rate")).alias("expected_calls"))
            .withColumn("connect_index", F.when(F.col("expected_calls") > 0, F.col("connected_calls") / F.col("expected_calls"))))


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per clock hour in which a call starts, the most calls in progress at one moment, and the first such moment.

    A call is in progress from its start to just before its end. Starts and ends
    change the number of calls in progress. The changes are summed within each
    hour, and the number at the hour's beginning is the sum of all hours before, so
    only one row per hour passes through a single task.
    """
    epoch = F.lit("2000-01-01").cast("timestamp_ntz")
    timed = calls.where("end_time > start_time").select("start_time", "end_time")
    steps = (timed.select(micros_between(epoch, "start_time").alias("at"), F.lit(1).alias("step"))
             .union(timed.select(micros_between(epoch, "end_time"), F.lit(-1))))
    moments = steps.groupBy(F.floor(F.col("at") / HOUR_MICROS).alias("hour"), F.pmod("at", F.lit(HOUR_MICROS)).alias("offset")).agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")).select(
        "hour", "starts", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")).where("starts > 0").drop("starts")
    so_far = Window.partitionBy("hour").orderBy("offset")
    # The hour's beginning is a moment of its own; where a call starts or ends just then, its row is added to that one.
    changes = moments.select("hour", "offset", "change").union(hours.select("hour", F.lit(0), F.lit(0))).groupBy("hour", "offset").agg(F.sum("change").alias("change"))
    running = changes.withColumn("running", F.sum("change").over(so_far)).join(hours, "hour")
    peak = running.groupBy("hour").agg(F.max(F.struct((F.col("running") + F.col("before")).alias("calls"), (-F.col("offset")).alias("early"))).alias("peak"))
    begins = F.timestamp_add("HOUR", F.col("hour"), epoch)
    return peak.select(begins.alias("hour_start"), F.col("peak.calls").alias("peak_calls"),
                       F.timestamp_add("MICROSECOND", -F.col("peak.early"), begins).alias("peak_at"))


def one_phone_form(phone: Column | str) -> Column:
    """A phone without spaces, with +91 put before ten digits; other texts stay."""
    bare = F.replace(F.col(phone) if isinstance(phone, str) else phone, F.lit(" "), F.lit(""))
    return F.when(bare.rlike(r"\A[0-9]{10}\z"), F.concat(F.lit("+91"), bare)).otherwise(bare)


def customers(calls: DataFrame) -> DataFrame:
    """One row per customer: latest call and outcome, calls since the last connected one, do-not-call mark, real promises.

    A customer's calls are ordered by start (null first), then call_id. Every value
    is a map-side aggregate; only the calls since the last connected one need a
    second look at each row, with three narrow columns.
    """
    place = F.struct("start_time", "call_id")
    real = F.col("amount_promised").isNotNull() & (F.col("is_amount_imputed") == F.lit(False))
    rows = calls.withColumn("customer_phone", one_phone_form("customer_phone")).where("customer_phone <> ''")
    found = rows.groupBy("customer_phone").agg(
        F.count("*").alias("calls"), F.max_by(F.struct("start_time", "call_outcome"), place).alias("last"),
        F.max(F.when(_connected(), place)).alias("connected"), F.coalesce(F.bool_or(F.col("disposition_code") == "DNC"), F.lit(False)).alias("do_not_call"),
        F.count_if(real).alias("promises"), F.max_by(F.struct("amount_promised", "start_time"), F.when(real, place)).alias("promise"))
    since = rows.select("customer_phone", place.alias("place")).join(found.where("connected is not null").select("customer_phone", "connected"), "customer_phone").where(
        F.col("place") > F.col("connected")).groupBy("customer_phone").agg(F.count("*").alias("since"))
    return found.join(since, "customer_phone", "left").select(
        "customer_phone", "calls", F.col("last.start_time").alias("last_call"), F.col("last.call_outcome").alias("last_outcome"),
        F.when(F.col("connected").isNull(), F.col("calls")).otherwise(F.coalesce("since", F.lit(0))).alias("calls_since_connected"),
        "do_not_call", "promises", F.col("promise.amount_promised").alias("last_promise"), F.col("promise.start_time").alias("last_promise_call"))
