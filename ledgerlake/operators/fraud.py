"""Fraud scoring: a logistic-regression classifier trained on labelled history
and applied to later transactions, with Spark ML so training and scoring are
distributed.

Features are the transaction's own attributes (amount, hour, weekday, device,
category, payment method, currency) plus the customer's fraud history from the
training period.  A row's history holds only days before its own, so the model never
learns from an answer that was not known yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["device_type", "merchant_category", "payment_method", "currency", "time_of_day", "transaction_size", "hour_text", "weekday_text"]
# What the features, the label and the result are made of.
SOURCES = [
    *("transaction_id", "customer_id", "transaction_date", "is_fraud", "amount", "transaction_hour", "day_of_week"),
    *(name for name in CATEGORICAL if not name.endswith("_text")),
]
NUMERIC = ["log_amount", "customer_prior_rate", "customer_prior_rows_log", "customer_has_history"]


def _base_features(enriched: DataFrame) -> DataFrame:
    return enriched.withColumns(
        {
            "log_amount": F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))),
            "hour_text": F.col("transaction_hour").cast("string"),
            "weekday_text": F.col("day_of_week").cast("string"),
            "label": F.coalesce((F.col("is_fraud") == 1).cast("double"), F.lit(0.0)),
        }
    )


def customer_history(train: DataFrame) -> DataFrame:
    """Per customer: labelled rows and fraud count over the training period."""
    return train.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_hist_rows"),
        F.sum("label").alias("_hist_fraud"),
    )


def earlier_history(train: DataFrame) -> DataFrame:
    """Per customer and day: labelled rows and fraud count of the days before."""
    before = Window.partitionBy("customer_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = train.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    return daily.select("customer_id", "transaction_date", F.sum("n").over(before).alias("_hist_rows"), F.sum("k").over(before).alias("_hist_fraud"))


def _with_history(rows: DataFrame, history: DataFrame, overall_rate: float, keys: list[str]) -> DataFrame:
    joined = rows.join(history, keys, "left")
    n = F.coalesce(F.col("_hist_rows"), F.lit(0)).cast("double")
    k = F.coalesce(F.col("_hist_fraud"), F.lit(0.0))
    prior_weight = 5.0
    rate = (k + F.lit(overall_rate * prior_weight)) / (n + F.lit(prior_weight))
    return joined.withColumns(
        {
            "customer_prior_rate": rate,
            "customer_prior_rows_log": F.log1p(F.greatest(n, F.lit(0.0))),
            "customer_has_history": (n > 0).cast("double"),
        }
    ).drop("_hist_rows", "_hist_fraud")


def fraud_scores(enriched: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on rows dated before ``cutoff`` with a known label; return
    (transaction_id, fraud_score) for every row dated on or after it."""
    rows = _base_features(enriched)
    boundary = F.lit(cutoff.isoformat()).cast("date")
    train = rows.filter((F.col("transaction_date") < boundary) & F.col("is_fraud").isNotNull())
    scored = rows.filter(F.col("transaction_date") >= boundary)
    history = customer_history(train)
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    train_x = _with_history(train, earlier_history(train), overall, ["customer_id", "transaction_date"])
    scored_x = _with_history(scored, history, overall, ["customer_id"])

    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[indexer, encoder, assembler, LogisticRegression(maxIter=20, regParam=0.001)]).fit(
        train_x.fillna("missing", subset=CATEGORICAL)
    )
    predictions = model.transform(scored_x.fillna("missing", subset=CATEGORICAL))
    return predictions.select("transaction_id", vector_to_array("probability")[1].alias("fraud_score"))
