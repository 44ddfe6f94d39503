"""What was known just before each payment, and where cards may have been stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import utc_instant
from ledgerlake.session import written

HOUR = 3_600_000_000  # microseconds
SPEND_SPAN, MERCHANT_SPAN, THEFT_SPAN = 24 * HOUR, 168 * HOUR, 168 * HOUR
FRAUD_SHARE_DAYS = 30

_MONEY = "decimal(20,2)"


def _is_fraud() -> Column:
    return F.coalesce(F.col("is_fraud") == 1, F.lit(False))


def _micros(local: str) -> Column:
    return F.unix_micros(utc_instant(F.col(local)))


def _changes(payments: DataFrame) -> DataFrame:
    """When each payment enters and leaves the spans that later payments look back on.

    A merchant counts from a visit until the customer's next visit there, so that the
    running sum of ``merchants`` is the number of different ones.
    """
    following = F.lead("at").over(Window.partitionBy("customer_id", "merchant_id").orderBy("at"))
    visit = F.col("merchant_id").isNotNull().cast("long")
    change = lambda at, paid, n, spend, merchants: F.struct(
        at.alias("at"), paid.alias("paid_at"), F.lit(n).cast("long").alias("n"), spend.cast(_MONEY).alias("spend"), merchants.alias("merchants")
    )
    at, never = F.col("at"), F.lit(None).cast("long")
    changes = F.array(
        change(at, at, 1, F.col("amount"), visit),
        change(at + SPEND_SPAN, never, -1, -F.col("amount"), F.lit(0).cast("long")),
        change(F.least(at + MERCHANT_SPAN, "following"), never, 0, F.lit(0), -visit),
    )
    return payments.withColumn("following", following).select("customer_id", F.explode(changes).alias("change")).select("customer_id", "change.*")


def _customer_state(payments: DataFrame) -> DataFrame:
    """Running totals of a customer's changes strictly before each of their payment times.

    Days are summed first and carried forward, and each day is then a group of its own.
    So a customer with a large share of all payments is spread over many tasks.
    """
    day = F.floor(F.col("at") / (24 * HOUR)).alias("on_day")
    changes = _changes(payments).groupBy("customer_id", "at").agg(
        F.max("paid_at").alias("paid_at"), *(F.sum(c).cast(t).alias(c) for c, t in (("n", "long"), ("spend", _MONEY), ("merchants", "long")))
    )
    changes = written(changes.select("*", day), "payment-changes")
    sums = ("n", "spend", "merchants")
    earlier_days = Window.partitionBy("customer_id").orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = changes.groupBy("customer_id", "on_day").agg(F.max("paid_at").alias("paid_at"), *(F.sum(c).alias(c) for c in sums))
    carried = daily.select("customer_id", "on_day", F.max("paid_at").over(earlier_days).alias("paid_before"), *(F.sum(c).over(earlier_days).alias(f"{c}_before") for c in sums))
    earlier_today = Window.partitionBy("customer_id", "on_day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    today = changes.select("customer_id", "on_day", "at", "paid_at", F.max("paid_at").over(earlier_today).alias("paid_today"), *(F.sum(c).over(earlier_today).alias(f"{c}_today") for c in sums))
    total = lambda c: F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_today", F.lit(0))
    return today.filter("paid_at is not null").join(carried, ["customer_id", "on_day"]).select(
        "customer_id",
        "at",
        total("n").alias("transactions_24h"),
        total("spend").cast(_MONEY).alias("spend_24h"),
        total("merchants").alias("merchants_7d"),
        ((F.col("at") - F.coalesce("paid_today", "paid_before")) / 1_000_000).alias("seconds_since_last"),
    )


def _merchant_fraud(payments: DataFrame) -> DataFrame:
    """Each merchant's fraud share over the 30 days before each of its days."""
    days = payments.filter("merchant_id is not null").groupBy("merchant_id", "transaction_date").agg(F.count("*").alias("n"), F.count_if(_is_fraud()).alias("frauds"))
    before = Window.partitionBy("merchant_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-FRAUD_SHARE_DAYS, -1)
    return days.select("merchant_id", "transaction_date", (F.sum("frauds").over(before) / F.sum("n").over(before)).alias("merchant_fraud_share"))


def fraud_features(enriched: DataFrame) -> DataFrame:
    """Describe each payment by what was known about its customer and merchant before it.

    Only strictly earlier payments count, so removing all payments from some moment on
    changes no row before it, and the features may train a model that scores live ones.
    Per transaction: the customer's payments and spend within 24 hours, their different
    merchants within 7 days, the seconds since their last payment (null for the first),
    whether the device type is new for them (a missing one is a type of its own), and the
    merchant's fraud share over the 30 days before this one (null when it had no payments).
    """
    columns = ["transaction_id", "customer_id", "merchant_id", "device_type", "amount", "is_fraud", "transaction_date"]
    payments = written(enriched.select(*columns, _micros("transaction_timestamp").alias("at")), "payments")
    devices = payments.groupBy("customer_id", "device_type").agg(F.min("at").alias("first_at"))
    devices = devices.select(F.col("customer_id").alias("owner"), F.col("device_type").alias("device"), "first_at")
    same_device = (F.col("customer_id") == F.col("owner")) & F.col("device_type").eqNullSafe(F.col("device"))
    return (
        payments.join(_customer_state(payments), ["customer_id", "at"])
        .join(devices, same_device)
        .join(_merchant_fraud(payments), ["merchant_id", "transaction_date"], "left")
        .select(
            "transaction_id",
            "transactions_24h",
            "spend_24h",
            "merchants_7d",
            "seconds_since_last",
            (F.col("at") == F.col("first_at")).alias("new_device"),
            "merchant_fraud_share",
        )
    )


def compromise_points(enriched: DataFrame) -> DataFrame:
    """Merchants where customers paid shortly before their first fraud.

    Per merchant name: the customers who paid there before any fraud of theirs, the victims
    among them, whose first fraud came within 168 hours of such a visit, their share, and
    ``lift``, that share over the same share of all merchants together (null if that is 0).
    A customer counts once per merchant, however often they paid there.
    """
    payments = written(enriched.select("customer_id", "merchant_name", "is_fraud", _micros("transaction_timestamp").alias("at")), "payments")
    frauds = payments.filter(_is_fraud()).groupBy("customer_id").agg(F.min("at").alias("fraud_at"))
    visits = payments.filter("merchant_name is not null").join(frauds, "customer_id", "left").filter("fraud_at is null or at < fraud_at")
    soon = F.coalesce(F.col("fraud_at") - F.col("at") <= THEFT_SPAN, F.lit(False))
    visitors = written(visits.groupBy("merchant_name", "customer_id").agg(F.max(soon).alias("victim")), "visitors")
    everyone = visitors.groupBy("customer_id").agg(F.max("victim").alias("victim")).agg(F.count("*").alias("n"), F.count_if("victim").alias("victims")).first()
    usual = everyone["victims"] / max(1, everyone["n"])
    share = F.col("victims") / F.col("customers")
    counted = visitors.groupBy("merchant_name").agg(F.count("*").alias("customers"), F.count_if("victim").alias("victims"))
    return counted.select("*", share.alias("victim_share"), (share / F.lit(usual or None).cast("double")).alias("lift"))
