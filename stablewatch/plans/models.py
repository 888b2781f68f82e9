"""Baseline peg-risk and censorship-risk models.

Both are Spark ML logistic regressions trained on the training slice and
applied to every feature row; training and scoring run on the executors.
The features are what is known when the transfer happens: log amount, hour
and weekday, category and direction; the labels are the flags of the
feature table.

* peg risk: the transfer's oracle deviation is at least ``PEG_STRESS_BPS``.
* censorship risk: the transfer touches a sanctioned address or an address
  with a freeze event.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch.operators.lookup import materialize
from stablewatch.plans import features as FT
from stablewatch.plans.inputs import Inputs

PEG_STRESS_BPS = 50.0


def _prepared(df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        "*",
        F.log1p(F.greatest(F.coalesce("amount_norm", F.lit(0.0)), F.lit(0.0))).alias("f_log_amount"),
        F.hour("block_timestamp_utc").cast("double").alias("f_hour"),
        F.dayofweek("block_timestamp_utc").cast("double").alias("f_weekday"),
        F.coalesce("category", F.lit("NONE")).alias("f_category"),
        F.coalesce("direction", F.lit("NONE")).alias("f_direction"),
        label.cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["f_category", "f_direction"], outputCols=["i_category", "i_direction"], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["i_category", "i_direction"], outputCols=["o_category", "o_direction"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["f_log_amount", "f_hour", "f_weekday", "o_category", "o_direction"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def train_and_score(train: DataFrame, score: DataFrame, label: Column, model_name: str) -> DataFrame:
    """Fit on ``train`` and return every ``score`` row with its probability.
    With a single label class in the training rows the model is that class's
    constant rate."""
    tr = _prepared(train, label)
    sc = _prepared(score, label)
    classes = tr.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("k"), F.avg("label").alias("rate")).first()
    if classes["n"] == 0 or classes["k"] < 2:
        prob = F.lit(float(classes["rate"] or 0.0))
        scored = sc.withColumn("risk_probability", prob)
    else:
        model = _pipeline().fit(tr)
        scored = model.transform(sc).withColumn("risk_probability", vector_to_array("probability")[1])
    return scored.select(
        F.lit(model_name).alias("model"),
        "tx_hash",
        "log_index",
        "block_timestamp_utc",
        "token",
        F.col("label").cast("boolean").alias("observed"),
        "risk_probability",
    )


def peg_label() -> Column:
    return F.coalesce(F.col("oracle_deviation_bps").cast("double") >= PEG_STRESS_BPS, F.lit(False))


def censorship_label() -> Column:
    return F.col("direct_sanctions_risk") | F.col("freeze_event_risk")


def _features_and_slice(spark: SparkSession, base: str):
    # Counted, fitted and scored from one copy.
    feats = materialize(FT.features_chain(Inputs(spark, base)))
    return feats, FT.training_slice(feats)


def peg_risk_model_job(spark: SparkSession, base: str) -> DataFrame:
    feats, train = _features_and_slice(spark, base)
    return train_and_score(train, feats, peg_label(), "peg_risk_logistic")


def censorship_risk_model_job(spark: SparkSession, base: str) -> DataFrame:
    feats, train = _features_and_slice(spark, base)
    return train_and_score(train, feats, censorship_label(), "censorship_risk_logistic")
