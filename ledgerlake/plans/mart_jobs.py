"""Jobs building the staging views, enriched view and Gold marts from the topic,
plus the checks and reports defined on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import diagnostics, features, marts, patterns, quality, staging
from ledgerlake.operators.fraud import SOURCES, fraud_scores
from ledgerlake.operators.incremental import lookback_window as lookback_rows
from ledgerlake.plans.inputs import enriched_from_messages, load_messages, raw_from_messages
from ledgerlake.plans.transform import materialize
from ledgerlake.session import new_work_path
from ledgerlake.session import written

LOOKBACK_AS_OF = dt.date(2025, 7, 30)
LOOKBACK_DAYS = 3


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed and classified raw transactions."""
    return staging.stage_transactions(raw_from_messages(load_messages(spark, root)))


def stage_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merchants with their hashed ids."""
    return staging.stage_merchants(raw_from_messages(load_messages(spark, root)))


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions with merchant id and calendar features."""
    enriched = enriched_from_messages(load_messages(spark, root))
    return enriched.select(
        "transaction_id",
        "merchant_name",
        "merchant_category",
        "merchant_id",
        "transaction_hour",
        "day_of_week",
        "transaction_date",
        "time_of_day",
        "amount",
        "is_successful",
    )


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows an incremental fact run on 2025-07-30 reprocesses."""
    rows = lookback_rows(enriched_from_messages(load_messages(spark, root)), LOOKBACK_AS_OF, LOOKBACK_DAYS)
    return rows.select("transaction_id", "transaction_date")


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Rebuild ``name`` in full as a published table and read it back."""
    return materialize(spark, df, name, "table", f"{new_work_path(spark, 'marts')}/warehouse")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer identity (id, name, email): volumes, spend, fraud and
    success history; rebuilt in full as a published table."""
    return _published(spark, marts.dim_customers(enriched_from_messages(load_messages(spark, root))), "dim_customers")


def dim_merchants(spark: SparkSession, root: str) -> DataFrame:
    """One row per merchant (id, name, category): volume, revenue, fraud and
    success rates; rebuilt in full as a published table."""
    return _published(spark, marts.dim_merchants(enriched_from_messages(load_messages(spark, root))), "dim_merchants")


def daily_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction day, in date order: volume, distinct customers and
    merchants, revenue, success and fraud figures, payment-method counts;
    rebuilt in full as a published table."""
    summary = marts.daily_revenue_summary(enriched_from_messages(load_messages(spark, root)))
    return _published(spark, summary, "daily_revenue_summary").orderBy("transaction_date")


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction day, the count of each of the four known payment methods."""
    return marts.payment_method_mix(enriched_from_messages(load_messages(spark, root)))


def daily_revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue figures split by currency, so rupee and dollar amounts stay apart."""
    return marts.daily_revenue_by_currency(enriched_from_messages(load_messages(spark, root)))


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and day spend and counts from the fact over all messages."""
    return marts.customer_daily_spend(marts.fact_transactions(enriched_from_messages(load_messages(spark, root))))


def approx_daily_unique_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction day, HyperLogLog estimates of distinct customers and merchants."""
    return marts.approx_daily_unique_counts(enriched_from_messages(load_messages(spark, root)))


def customer_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids seen under more than one name or email."""
    return diagnostics.customer_identity_conflicts(enriched_from_messages(load_messages(spark, root)))


def merchant_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Merchant ids shared by different name and category pairs."""
    return diagnostics.merchant_key_collisions(staging.stage_merchants(raw_from_messages(load_messages(spark, root))))


def merchant_fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, the fraud share and a flag above ten percent."""
    return quality.merchant_fraud_flags(enriched_from_messages(load_messages(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a null merchant id."""
    fact = marts.fact_transactions(enriched_from_messages(load_messages(spark, root)))
    return quality.check_not_null(fact, "merchant_id").select("transaction_id", "transaction_date")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose merchant id is missing from the merchant dimension."""
    enriched = enriched_from_messages(load_messages(spark, root))
    fact = marts.fact_transactions(enriched)
    return quality.check_relationship(fact, "merchant_id", marts.dim_merchants(enriched), "merchant_id").select(
        "transaction_id", "merchant_id"
    )


FRAUD_CUTOFF = dt.date(2025, 7, 16)


def fraud_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every transaction dated on or after the cutoff, from
    a model trained on the labelled rows before it."""
    enriched = enriched_from_messages(load_messages(spark, root))
    return fraud_scores(written(enriched.select(SOURCES), "fraud"), FRAUD_CUTOFF)


def fraud_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of payment attributes with at least twice the usual fraud share."""
    return patterns.fraud_patterns(enriched_from_messages(load_messages(spark, root)))


def fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about customer and merchant just before each payment, to train fraud models."""
    return features.fraud_features(enriched_from_messages(load_messages(spark, root)))


def compromise_points(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where customers paid shortly before their first fraud."""
    return features.compromise_points(enriched_from_messages(load_messages(spark, root)))
