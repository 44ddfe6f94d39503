"""Combinations of payment attributes that fraud favours."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import written

PATTERN_ATTRIBUTES = ["payment_method", "device_type", "merchant_category", "transaction_size", "time_of_day"]


def fraud_patterns(
    enriched: DataFrame,
    attributes: Sequence[str] = PATTERN_ATTRIBUTES,
    most_items: int = 3,
    least_support: Fraction = Fraction(1, 100),
    least_lift: int = 2,
) -> DataFrame:
    """Sets of up to ``most_items`` attribute values that cover enough payments and have far more fraud than usual.

    Returned per pattern: its items ("attribute=value") in order, the transactions that
    have them all, their fraud count and share, and ``lift``, that share over the share of
    all transactions.  A null is no item, but its row still counts in the totals.  Both
    limits are inclusive and compared as whole numbers, so no rounding decides.

    Transactions are first counted by their full set of values.  The grouping sets then
    run over those counts, whose number doesn't grow with the transactions.
    """
    cells = enriched.groupBy(*attributes).agg(F.count("*").alias("n"), F.count_if(F.coalesce(F.col("is_fraud") == 1, F.lit(False))).alias("f"))
    cells = written(cells, "attribute-counts")
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("f"), F.lit(0)).alias("f")).first()
    sets = [list(chosen) for size in range(1, most_items + 1) for chosen in combinations(attributes, size)]
    grouped = cells.groupingSets(sets, *attributes).agg(
        F.sum("n").alias("transactions"), F.sum("f").alias("fraud_count"), *(F.grouping(a).alias(f"{a}_open") for a in attributes)
    )
    items = F.array(*(F.when(F.col(f"{a}_open") == 0, F.concat(F.lit(f"{a}="), F.col(a))) for a in attributes))
    closed = len(attributes) - sum((F.col(f"{a}_open").cast("int") for a in attributes), F.lit(0))
    found = grouped.withColumn("pattern", F.array_sort(F.array_compact(items))).filter(F.size("pattern") == closed)
    exact = lambda value: (F.lit(value) if isinstance(value, int) else F.col(value)).cast("decimal(19,0)")
    common = exact("transactions") * exact(least_support.denominator) >= exact(total["n"]) * exact(least_support.numerator)
    risky = exact("fraud_count") * exact(total["n"]) >= exact("transactions") * exact(least_lift * total["f"])
    share = F.col("fraud_count") / F.col("transactions")
    return found.filter((F.col("fraud_count") > 0) & common & risky).select(
        "pattern", "transactions", "fraud_count", share.alias("fraud_ratio"), (share / (F.lit(total["f"]) / F.lit(max(total["n"], 1)))).alias("lift")
    )
