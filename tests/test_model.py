"""The connect-probability model beats the overall connect rate on held-out calls."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from callsift.operators import model


def _log_loss(df, p_col):
    p = F.greatest(F.least(F.col(p_col), F.lit(1 - 1e-9)), F.lit(1e-9))
    loss = -(F.col("weight") * (F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))
    r = df.agg(F.sum(loss).alias("l"), F.sum("weight").alias("w")).collect()[0]
    return r.l / r.w


def test_held_out_log_loss(spark, data_root):
    calls = spark.read.parquet(f"{data_root}/sf0.01/loaded_calls.parquet")
    held_out = F.pmod(F.xxhash64("call_id"), F.lit(5)) == 0
    train = model.weighted_cells(model.call_features(calls.filter(~held_out)))
    test = model.weighted_cells(model.call_features(calls.filter(held_out)))
    fitted = model.fit(train)
    scored = fitted.transform(test).withColumn("p", F.get(vector_to_array("probability"), 1))
    base = train.agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("b")).collect()[0].b
    model_loss = _log_loss(scored, "p")
    base_loss = _log_loss(test.withColumn("p", F.lit(base)), "p")
    assert model_loss < base_loss
    assert math.isfinite(model_loss)


def test_probability_table_covers_observed_cells(spark, small):
    calls = spark.read.parquet(f"{small}/loaded_calls.parquet")
    table = model.connect_probability_table(calls)
    assert table.agg(F.sum("calls")).collect()[0][0] == calls.count()
    assert table.filter("connect_probability < 0 OR connect_probability > 1").count() == 0
