"""Fraud scores on later transactions rank held-out fraud well above chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlake.operators.fraud import SOURCES
from ledgerlake.plans import mart_jobs
from ledgerlake.plans.inputs import enriched_from_messages, load_messages


def test_held_out_auc(spark):
    root = f"{data_root()}/sf0.01"
    scores = mart_jobs.fraud_scoring(spark, root)
    enriched = enriched_from_messages(load_messages(spark, root))
    later = enriched.filter(F.col("transaction_date") >= F.lit(mart_jobs.FRAUD_CUTOFF))
    assert scores.count() == later.count()
    labelled = scores.join(later.select("transaction_id", "is_fraud"), "transaction_id").filter("is_fraud is not null")
    labelled = labelled.withColumn("label", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    assert scores.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_only_what_scores_are_made_of_is_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(mart_jobs, "written", lambda rows, label: stored.append(rows.columns) or rows)
    monkeypatch.setattr(mart_jobs, "fraud_scores", lambda rows, cutoff: rows)
    mart_jobs.fraud_scoring(spark, f"{data_root()}/sf0.001")
    assert stored == [SOURCES]
