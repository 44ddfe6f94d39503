"""Gold marts: the transaction fact, customer and merchant dimensions and daily
summaries.  All are plain grouped aggregations, so Spark combines partial
aggregates map-side before shuffling on the group key; heavy customers or a
dominant merchant shrink to one partial row per map task.

Money is exact ``decimal`` arithmetic: sums ``decimal(20,2)``, averages
``decimal(14,6)``, rates ``decimal(5,2)`` percentages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import avg_money, pct_rate
from ledgerlake.schemas import FACT_COLUMNS

# Known payment methods and their count columns, matched case-sensitively.
PAYMENT_METHODS = [("UPI", "upi_count"), ("Card", "card_count"), ("NetBanking", "netbanking_count"), ("Wallet", "wallet_count")]


def fact_transactions(enriched: DataFrame) -> DataFrame:
    """Project the 17 fact columns."""
    return enriched.select(*FACT_COLUMNS)


def _is_fraud():
    return F.coalesce(F.col("is_fraud") == F.lit(1), F.lit(False))


def dim_customers(enriched: DataFrame) -> DataFrame:
    """One row per (customer_id, customer_name, customer_email)."""
    agg = enriched.groupBy("customer_id", "customer_name", "customer_email").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spent"),
        F.max("amount").alias("max_transaction_amount"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.count_if(F.col("is_successful")).alias("successful_count"),
        F.min("transaction_timestamp").alias("first_transaction_date"),
        F.max("transaction_timestamp").alias("last_transaction_date"),
    )
    return agg.select(
        "customer_id",
        "customer_name",
        "customer_email",
        "total_transactions",
        "total_spent",
        avg_money(F.col("total_spent"), F.col("total_transactions")).alias("avg_transaction_amount"),
        "max_transaction_amount",
        "fraud_count",
        "successful_count",
        "first_transaction_date",
        "last_transaction_date",
        (F.col("fraud_count") > 0).alias("has_fraud_history"),
        pct_rate(F.col("successful_count"), F.col("total_transactions")).alias("success_rate"),
    )


def dim_merchants(enriched: DataFrame) -> DataFrame:
    """One row per (merchant_id, merchant_name, merchant_category); rows with a
    null id stay as their own groups."""
    agg = enriched.groupBy("merchant_id", "merchant_name", "merchant_category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_revenue"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.count_if(F.col("is_successful")).alias("successful_count"),
    )
    return agg.select(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "total_transactions",
        "total_revenue",
        avg_money(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction_amount"),
        "fraud_count",
        "successful_count",
        pct_rate(F.col("successful_count"), F.col("total_transactions")).alias("success_rate"),
        pct_rate(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate"),
    )


def _method_counts():
    return [F.count_if(F.col("payment_method") == F.lit(m)).alias(name) for m, name in PAYMENT_METHODS]


REGION_LEVELS = [("country", ["country"]), ("state", ["country", "state"]), ("city", ["country", "state", "city"])]


def regional_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue, customers, success and fraud per country, state and city.

    ``level`` tells subtotals from groups whose city or state is null in the data.
    Rows are first added up per customer and city, so a busy city doesn't reach one
    task row by row.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    per_customer = fact.groupBy(month, "country", "state", "city", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(20,2)").alias("spent"),
        F.count_if(F.col("is_successful")).alias("successful"),
        F.count_if(_is_fraud()).alias("fraud"),
    )
    places = ["country", "state", "city"]
    levels = F.array(
        *[F.struct(F.lit(name).alias("level"), *[F.col(p) if p in kept else F.lit(None).cast("string").alias(p) for p in places]) for name, kept in REGION_LEVELS]
    )
    rows = per_customer.withColumn("at", F.explode(levels)).select("month", "at.*", "customer_id", "n", "spent", "successful", "fraud")
    agg = rows.groupBy("month", "level", *places).agg(
        F.sum("n").alias("transactions"),
        F.sum("spent").cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("successful").alias("successful"),
        F.sum("fraud").alias("fraud"),
    )
    return agg.select(
        "month",
        "level",
        *places,
        "transactions",
        "revenue",
        "unique_customers",
        pct_rate(F.col("successful"), F.col("transactions")).alias("success_rate"),
        pct_rate(F.col("fraud"), F.col("transactions")).alias("fraud_rate"),
    )


def daily_revenue_summary(enriched: DataFrame, by: Sequence[str] = ("transaction_date",)) -> DataFrame:
    """Per day: volume, exact distinct customers and merchants, revenue, success
    and fraud figures, and payment-method counts; ordered by the grouping keys.

    ``failed_transactions`` counts every row that is not successful (PENDING and
    null status included), and revenue adds currencies as they are; pass
    ``by=("transaction_date", "currency")`` to keep currencies apart.
    """
    keys = list(by)
    agg = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.sum("amount").alias("total_revenue"),
        F.min("amount").alias("min_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
        F.count_if(F.col("is_successful")).alias("successful_transactions"),
        F.count_if(_is_fraud()).alias("fraud_transactions"),
        F.sum(F.when(_is_fraud(), F.col("amount"))).alias("_fraud_amount"),
        *_method_counts(),
    )
    return agg.select(
        *keys,
        "total_transactions",
        "unique_customers",
        "unique_merchants",
        "total_revenue",
        avg_money(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction_amount"),
        "min_transaction_amount",
        "max_transaction_amount",
        "successful_transactions",
        (F.col("total_transactions") - F.col("successful_transactions")).alias("failed_transactions"),
        pct_rate(F.col("successful_transactions"), F.col("total_transactions")).alias("success_rate"),
        "fraud_transactions",
        F.coalesce(F.col("_fraud_amount"), F.lit(0).cast("decimal(20,2)")).alias("fraud_amount"),
        pct_rate(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate"),
        *[name for _, name in PAYMENT_METHODS],
    ).orderBy(*keys)


def payment_method_mix(enriched: DataFrame, by: Sequence[str] = ("transaction_date",)) -> DataFrame:
    """Per group, the count of each known payment method (exact match)."""
    return enriched.groupBy(*by).agg(*_method_counts())


def daily_revenue_by_currency(enriched: DataFrame) -> DataFrame:
    """Daily revenue figures per (transaction_date, currency)."""
    agg = enriched.groupBy("transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_revenue"),
        F.count_if(F.col("is_successful")).alias("successful_transactions"),
        F.count_if(_is_fraud()).alias("fraud_transactions"),
        F.sum(F.when(_is_fraud(), F.col("amount"))).alias("_fraud_amount"),
    )
    return agg.select(
        "transaction_date",
        "currency",
        "total_transactions",
        "total_revenue",
        "successful_transactions",
        "fraud_transactions",
        F.coalesce(F.col("_fraud_amount"), F.lit(0).cast("decimal(20,2)")).alias("fraud_amount"),
        pct_rate(F.col("successful_transactions"), F.col("total_transactions")).alias("success_rate"),
    )


def customer_daily_spend(fact: DataFrame) -> DataFrame:
    """Per customer and transaction day: transactions, spend, successful and
    fraud counts; the input of per-customer velocity checks."""
    return fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_spent"),
        F.count_if(F.col("is_successful")).alias("successful_transactions"),
        F.count_if(_is_fraud()).alias("fraud_transactions"),
    )


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error, so a 5%
# error bound sits about six standard errors out.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated distinct non-null values from a mergeable HLL sketch (exact for
    small counts); the sketch is a fixed-size buffer per group, combined
    map-side like any partial aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_daily_unique_counts(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimates of distinct customers and merchants per day: one fixed-size
    sketch per day instead of a shuffle of every distinct key."""
    return enriched.groupBy("transaction_date").agg(
        approx_distinct("customer_id", lg_k).alias("approx_customers"),
        approx_distinct("merchant_id", lg_k).alias("approx_merchants"),
    )


def mart_totals(fact: DataFrame, customers: DataFrame, merchants: DataFrame, daily: DataFrame) -> DataFrame:
    """Transactions and money as counted by the fact and each aggregate mart;
    ``matches`` is true when both agree with the fact."""
    parts = [
        fact.agg(F.lit("fact_transactions").alias("source"), F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")),
        customers.agg(F.lit("dim_customers").alias("source"), F.sum("total_transactions").alias("transactions"), F.sum("total_spent").alias("amount")),
        merchants.agg(F.lit("dim_merchants").alias("source"), F.sum("total_transactions").alias("transactions"), F.sum("total_revenue").alias("amount")),
        daily.agg(F.lit("daily_revenue_summary").alias("source"), F.sum("total_transactions").alias("transactions"), F.sum("total_revenue").alias("amount")),
    ]
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p)
    totals = totals.select(
        "source",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("amount").cast("decimal(20,2)").alias("amount"),
    )
    # Four single-row totals: the window over all of them is bounded by construction.
    everything = Window.partitionBy(F.lit(0))
    is_fact = F.col("source") == F.lit("fact_transactions")
    fact_t = F.max(F.when(is_fact, F.col("transactions"))).over(everything)
    fact_a = F.max(F.when(is_fact, F.col("amount"))).over(everything)
    return totals.select(
        "source",
        "transactions",
        "amount",
        F.coalesce(F.col("transactions").eqNullSafe(fact_t) & F.col("amount").eqNullSafe(fact_a), F.lit(False)).alias("matches"),
    )
