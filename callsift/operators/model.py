"""Best time to call: connect probability by language, local hour, weekday and retry flag.

A logistic regression over one-hot features. Calls are first aggregated to one
row per (language, hour, weekday, retry flag, connected) cell with its count as
the row weight; the weighted likelihood equals the likelihood over all calls,
so the fit reads a few hundred cells however many calls the table holds. The
aggregation is an ordinary partial aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.rates import rate_pct

FEATURES = ["language", "call_hour", "weekday", "retry_flag"]


def call_features(calls: DataFrame) -> DataFrame:
    """Feature columns as text (null becomes 'unknown') plus the connected label."""
    return calls.select(
        F.coalesce(F.col("language"), F.lit("unknown")).alias("language"),
        F.coalesce(F.col("call_hour").cast("string"), F.lit("unknown")).alias("call_hour"),
        F.coalesce(F.weekday("start_time").cast("string"), F.lit("unknown")).alias("weekday"),
        F.coalesce(F.col("retry_flag").cast("string"), F.lit("unknown")).alias("retry_flag"),
        F.coalesce(F.col("call_outcome") == "connected", F.lit(False)).cast("double").alias("label"),
    )


def weighted_cells(features: DataFrame) -> DataFrame:
    """One row per feature cell and label, weighted by its number of calls."""
    return features.groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight"))


def fit(cells: DataFrame, reg_param: float = 1e-4):
    """Fit the weighted logistic regression on aggregated cells."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(cells)


def connect_probability_table(calls: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Per observed cell: calls, connected calls, the observed rate and the model's connect probability.

    weekday counts from 0 for Monday; a null feature is its own cell.
    """
    cells = weighted_cells(call_features(calls)).persist()
    model = fit(cells, reg_param)
    observed = cells.groupBy(*FEATURES).agg(
        F.sum("weight").cast("long").alias("calls"),
        F.sum(F.when(F.col("label") == 1.0, F.col("weight")).otherwise(F.lit(0.0))).cast("long").alias("connected_calls"),
    )
    scored = model.transform(observed.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    prob = F.get(vector_to_array(F.col("probability")), 1)
    known = {c: F.when(F.col(c) != "unknown", F.col(c)) for c in FEATURES}
    return scored.select(
        known["language"].alias("language"),
        known["call_hour"].cast("int").alias("call_hour"),
        known["weekday"].cast("int").alias("weekday"),
        known["retry_flag"].cast("boolean").alias("retry_flag"),
        "calls", "connected_calls",
        rate_pct("connected_calls", "calls").alias("observed_connect_pct"),
        F.round(prob, 6).alias("connect_probability"),
    )
