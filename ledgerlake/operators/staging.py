"""Staging and enrichment of the raw table: typed amounts, event time, success flag,
size band, merchant surrogate key and calendar features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import local_datetime, surrogate_key, to_cents
from ledgerlake.schemas import STAGED_COLUMNS


def classify_transactions(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Success flag (``status = 'SUCCESS'``, null is false) and size band from the
    unrounded amount: below 100 small, 100 to 1000 inclusive medium, else large."""
    amount = F.col(amount_col)
    return df.withColumns(
        {
            "is_successful": F.coalesce(F.col("status") == F.lit("SUCCESS"), F.lit(False)),
            "transaction_size": F.when(amount < 100, "small")
            .when(amount.between(100, 1000), "medium")
            .otherwise("large"),
        }
    )


def stage_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and classify raw transactions (one row per raw row); ``keep`` names
    extra columns to carry through unchanged."""
    if "is_valid" in raw.columns:
        raw = raw.filter(F.col("is_valid"))
    ingestion = F.col("ingestion_timestamp") if "ingestion_timestamp" in raw.columns else F.current_timestamp()
    classified = classify_transactions(raw)
    return classified.select(
        *[
            to_cents(F.col("amount")).alias("amount") if c == "amount" else F.col(c)
            for c in STAGED_COLUMNS[:17]
        ],
        local_datetime("timestamp").alias("transaction_timestamp"),
        ingestion.alias("ingestion_timestamp"),
        "is_successful",
        "transaction_size",
        F.col("year").alias("partition_year"),
        F.col("month").alias("partition_month"),
        F.col("day").alias("partition_day"),
        *keep,
    )


def merchant_key(name: str = "merchant_name", category: str = "merchant_category"):
    return surrogate_key(F.col(name), F.col(category))


def stage_merchants(raw: DataFrame) -> DataFrame:
    """One row per distinct (merchant_name, merchant_category) with a non-null
    name, plus its hashed ``merchant_id``.  Distinct pairs may share an id."""
    pairs = raw.filter(F.col("merchant_name").isNotNull()).select("merchant_name", "merchant_category").distinct()
    return pairs.select(merchant_key().alias("merchant_id"), "merchant_name", "merchant_category")


def add_time_features(df: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Hour, weekday (Sunday 0), date and part of day of the event time."""
    hour = F.hour(ts)
    return df.withColumns(
        {
            "transaction_hour": hour,
            "day_of_week": F.dayofweek(ts) - 1,
            "transaction_date": F.to_date(ts),
            "time_of_day": F.when(hour.between(6, 11), "morning")
            .when(hour.between(12, 17), "afternoon")
            .when(hour.between(18, 23), "evening")
            .otherwise("night"),
        }
    )


def enrich_transactions(staged: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
    """Attach ``merchant_id`` and calendar features to every staged transaction.

    With ``merchants`` the id comes from a left equi-join on name and category (a
    null in either key finds no match).  Without it the id is computed inline: when
    the merchant list is derived from the same raw rows, every non-null pair has
    exactly one merchant row whose id is the hash of that pair, so the join reduces
    to the hash itself and the shuffle disappears.
    """
    if merchants is None:
        both = F.col("merchant_name").isNotNull() & F.col("merchant_category").isNotNull()
        with_id = staged.withColumn("merchant_id", F.when(both, merchant_key()))
    else:
        m = merchants.select(
            F.col("merchant_name").alias("_m_name"),
            F.col("merchant_category").alias("_m_category"),
            "merchant_id",
        )
        cond = (F.col("merchant_name") == F.col("_m_name")) & (F.col("merchant_category") == F.col("_m_category"))
        with_id = staged.join(m, cond, "left").drop("_m_name", "_m_category")
    return add_time_features(with_id)
