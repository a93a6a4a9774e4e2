"""Spark ML models over card and core behaviour.

* decline risk - logistic regression scoring the chance that a card
  transaction is declined (response code other than '00'), from amount, time of
  day, day of week, terminal type and request code, with a held-out split,
* account segments - k-means over per-account card and core behaviour.

Feature preparation is built-in column expressions; training and scoring are
distributed Spark ML estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from .sampling import keep_with_probability

APPROVED = "00"


def decline_features(card: DataFrame) -> DataFrame:
    """Model inputs of each card row with a known response code."""
    t = F.col("transaction_time")
    return (card.where(F.col("response_code").isNotNull() & t.isNotNull())
            .select(
                "id",
                (F.col("response_code") != APPROVED).cast("double").alias("declined"),
                F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)))
                .cast("double").alias("log_amount"),
                F.col("amount").isNull().cast("double").alias("amount_missing"),
                (F.pmod(F.unix_micros(t), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
                .cast("int").cast("double").alias("hour"),
                # Day of week with Monday as 0 (1970-01-01 was a Thursday).
                F.pmod(F.datediff(utc_date(t), F.lit("1970-01-01").cast("date")) + 3, F.lit(7))
                .cast("double").alias("weekday"),
                # A missing code is a category of its own.
                *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c)
                  for c in ("terminal_type", "request_code")]))


def decline_risk_model(card: DataFrame, test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Train on a hashed split and score every row.

    Returns ``id, declined, score, split, test_auc``: the decline probability of
    each row, whether the row was held out, and the held-out area under the ROC
    curve (the same value on every row).
    """
    data = decline_features(card).withColumn(
        "split", F.when(keep_with_probability(F.col("id"), test_fraction, seed), "test")
        .otherwise("train"))
    indexer = StringIndexer(inputCols=["terminal_type", "request_code"],
                            outputCols=["terminal_type_ix", "request_code_ix"],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["terminal_type_ix", "request_code_ix"],
                            outputCols=["terminal_type_oh", "request_code_oh"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "amount_missing", "hour", "weekday",
                   "terminal_type_oh", "request_code_oh"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="declined", maxIter=50,
                            regParam=0.01)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn(
        "score", vector_to_array(F.col("probability"))[1])
    auc = BinaryClassificationEvaluator(labelCol="declined", rawPredictionCol="rawPrediction") \
        .evaluate(scored.where(F.col("split") == "test"))
    return scored.select("id", "declined", "score", "split",
                         F.lit(float(auc)).alias("test_auc"))


def account_behaviour(card: DataFrame, core: DataFrame) -> DataFrame:
    """Per account: card volume, amounts, terminal spread and core outcomes."""
    cards = (card.where(F.col("account_id").isNotNull())
             .groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("card_rows"),
                  F.avg("amount").alias("mean_amount"),
                  F.count_distinct("terminal_id").alias("terminals"),
                  F.avg((F.col("response_code") != APPROVED).cast("double")).alias("decline_rate")))
    cores = (core.where(F.col("account_id").isNotNull())
             .groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("core_rows"),
                  F.avg((F.col("status") == "200").cast("double")).alias("success_rate"),
                  F.avg((F.col("status") == "500").cast("double")).alias("failure_rate")))
    return (cards.join(cores, "account_id", "full_outer")
            .select("account_id",
                    F.log1p(F.coalesce("card_rows", F.lit(0))).alias("log_card_rows"),
                    F.log1p(F.greatest(F.coalesce("mean_amount", F.lit(0.0)), F.lit(0.0)))
                    .alias("log_mean_amount"),
                    F.coalesce("terminals", F.lit(0)).cast("double").alias("terminals"),
                    F.coalesce("decline_rate", F.lit(0.0)).alias("decline_rate"),
                    F.log1p(F.coalesce("core_rows", F.lit(0))).alias("log_core_rows"),
                    F.coalesce("success_rate", F.lit(0.0)).alias("success_rate"),
                    F.coalesce("failure_rate", F.lit(0.0)).alias("failure_rate")))


BEHAVIOUR_FEATURES = ["log_card_rows", "log_mean_amount", "terminals", "decline_rate",
                      "log_core_rows", "success_rate", "failure_rate"]


def account_activity_clusters(card: DataFrame, core: DataFrame, k: int = 4,
                              seed: int = 5) -> DataFrame:
    """Behaviour segment of every account (k-means on standardised features)."""
    features = account_behaviour(card, core)
    assembler = VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select("account_id", "cluster", *BEHAVIOUR_FEATURES)
