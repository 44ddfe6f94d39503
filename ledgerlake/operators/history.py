"""Version history of transactions, for reading the raw table as of any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.versions import VERSION_ORDER
from ledgerlake.schemas import EVENT_COLUMNS

HISTORY_COLUMNS = [*EVENT_COLUMNS, "version", "valid_from", "valid_to", "is_current", "kafka_partition", "kafka_offset"]


def transaction_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each transaction with the time it was valid.

    ``deliveries`` are valid parsed messages.  Successive deliveries of an id that agree in
    all event fields are one version, so a redelivery adds none, and a return to earlier
    values is a new one.  A version is valid from the broker time of its first delivery
    until the next version's.  Of versions delivered in the same instant all but the last
    have an empty interval, so ``as_of`` never finds two.
    """
    deliveries_of_id = Window.partitionBy("transaction_id").orderBy(*VERSION_ORDER)
    event = F.struct(*EVENT_COLUMNS)
    # The first delivery has no row before it, which no event equals.
    changed = ~event.eqNullSafe(F.lag(event).over(deliveries_of_id))
    versions = deliveries.select(*EVENT_COLUMNS, *VERSION_ORDER).withColumn("_changed", changed).filter("_changed")
    following = F.lead("kafka_timestamp").over(deliveries_of_id)
    return versions.withColumns(
        {
            "version": F.row_number().over(deliveries_of_id),
            "valid_from": F.col("kafka_timestamp"),
            "valid_to": following,
            "is_current": following.isNull(),
        }
    ).select(*HISTORY_COLUMNS)


def extend_history(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The history after further deliveries, all of them later than those it was made from.

    Only stored versions and the new deliveries are read, not the messages behind them.
    """
    stored = history.withColumn("kafka_timestamp", F.col("valid_from"))
    columns = [*EVENT_COLUMNS, *VERSION_ORDER]
    return transaction_history(stored.select(*columns).unionByName(deliveries.select(*columns)))


def as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The event fields of every transaction as the raw table held them at ``instant``."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(valid).select(*EVENT_COLUMNS)
