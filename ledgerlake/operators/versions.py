"""Deduplication and version selection.

``latest_per_key`` uses ``row_number() == 1`` over a key window.  Catalyst turns that
into a partial ``WindowGroupLimit`` before the shuffle, so every map task keeps only
its own best row per key and a key holding a large share of all rows does not pile
up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ingest import valid_events
from ledgerlake.schemas import RAW_COLUMNS

# Newest delivered version first: broker time, then partition, then offset.
VERSION_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "transaction_id",
    order_by: Sequence[str | Column] = VERSION_ORDER,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(c).desc() if isinstance(c, str) else c for c in order_by]
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def dedup_transactions(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep one arbitrary copy per key within one load (the original loader's rule)."""
    return df.dropDuplicates([key])


def latest_transaction_versions(messages: DataFrame) -> DataFrame:
    """The raw table's contents: the newest valid version of every transaction,
    so settlements replace pending rows and redeliveries collapse."""
    return latest_per_key(valid_events(messages)).select(*RAW_COLUMNS)


def insert_new_only(target: DataFrame, incoming: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target`` (insert-only mode)."""
    return incoming.join(target.select(key), key, "left_anti")


def append_new_only(target: DataFrame, incoming: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The target after appending only new keys; re-running with the same incoming
    rows changes nothing."""
    new_rows = insert_new_only(target, incoming, key).select(*target.columns)
    return target.unionByName(new_rows)
