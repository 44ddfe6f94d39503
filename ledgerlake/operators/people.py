"""Recognizing one person behind several customer ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.graph import connected_components
from ledgerlake.session import written

# Two customer ids belong to one person when all texts of any of these groups agree.
SHARED_BY_A_PERSON = [("customer_email",), ("customer_name", "city", "state")]


def _shared(columns: tuple[str, ...]) -> Column:
    """The texts without case and outer spaces; null when any of them is missing."""
    texts = [F.lower(F.trim(c)) for c in columns]
    known = reduce(Column.__and__, [F.coalesce(t != "", F.lit(False)) for t in texts])
    return F.when(known, F.array(F.lit(columns[0]), *texts))


def resolve_customers(transactions: DataFrame, shared: list[tuple[str, ...]] | None = None) -> DataFrame:
    """Give every customer id its person: customer_id, person_id, accounts.

    Ids are linked when they share an email address, or name, city and state.  A person is
    everything that links connect, over any number of ids; ``person_id`` is the smallest id
    and ``accounts`` counts them.  Rows whose customer id is null or blank are left out.

    However many ids share an address, each is linked with the smallest of them only.
    """
    known = transactions.filter(F.trim("customer_id") != "")
    traits = F.explode(F.array_compact(F.array(*[_shared(columns) for columns in shared or SHARED_BY_A_PERSON])))
    held = written(known.select("customer_id", traits.alias("trait")).distinct(), "customer-traits")
    first = held.groupBy("trait").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).filter("first < last")
    # Stored, so that the join can split a trait that very many ids share.
    common = written(first.drop("last"), "shared-traits")
    people = written(connected_components(held.join(common, "trait").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))), "people")
    sizes = written(people.groupBy("component").agg(F.count("*").alias("accounts")), "people")
    members = people.join(sizes, "component").select(F.col("node").alias("customer_id"), "component", "accounts")
    return (
        known.select("customer_id").distinct().join(members, "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts"))
    )
