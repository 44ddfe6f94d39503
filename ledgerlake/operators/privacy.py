"""Share transactions without telling who made them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import keyed_digest
from ledgerlake.session import written

PLACE = ["country", "state", "city"]
SHARED = ["merchant_name", "merchant_category", "amount", "status", "timestamp"]


def shown_places(transactions: DataFrame, least: int = 5) -> DataFrame:
    """How many parts of each place (country, state, city) can be told: place, shown.

    A place is told whole if at least ``least`` customers share it.  The others are pooled
    by state, then by country, and what is still too rare isn't told at all.  Missing parts
    form places of their own.
    """
    people = written(transactions.select(F.struct(*PLACE).alias("place"), "customer_id").distinct(), "customers-by-place")
    places, left = people.select("place").distinct().withColumn("shown", F.lit(0)), people
    for parts in (3, 2, 1):
        area = F.struct(*(F.col(f"place.{name}") for name in PLACE[:parts]))
        common = left.groupBy(area.alias("area")).agg(F.count_distinct("customer_id").alias("customers")).filter(F.col("customers") >= least)
        common = written(common.select("area"), "shared-areas")
        found = places.withColumn("area", area).join(common.withColumn("common", F.lit(True)), "area", "left")
        places = found.select("place", F.when((F.col("shown") == 0) & F.col("common"), parts).otherwise(F.col("shown")).alias("shown"))
        left = left.withColumn("area", area).join(common, "area", "left_anti").drop("area")
    return places


def pseudonymous_export(transactions: DataFrame, secret: str, least: int = 5) -> DataFrame:
    """One row per transaction with a token for its customer and a place that ``least`` customers share.

    Equal customer ids get equal tokens in every export with the same secret.  Without the
    secret nobody can find a token's id by trying all card numbers.  The secret isn't in the
    result, but query plans and Spark's event logs hold keys made from it, so keep those inside.
    """
    told = lambda i: F.when(F.col("shown") > i, F.col(PLACE[i])).alias(PLACE[i])
    token: Column = keyed_digest(F.col("customer_id"), secret)
    rows = transactions.withColumn("place", F.struct(*PLACE)).join(shown_places(transactions, least), "place")
    return rows.select("transaction_id", token.alias("customer_token"), *SHARED, *map(told, range(3)), "is_fraud")
