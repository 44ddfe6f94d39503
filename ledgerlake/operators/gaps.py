"""Finding messages that expired on the broker before the ingest read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1_000_000  # offsets of a partition that one group checks


def _gap(before: Column, after: Column) -> list[Column]:
    """The offsets missing between two stored messages, each given as (offset, time)."""
    return [
        (before["kafka_offset"] + 1).alias("first_offset"),
        (after["kafka_offset"] - 1).alias("last_offset"),
        (after["kafka_offset"] - before["kafka_offset"] - 1).alias("lost_messages"),
        before["kafka_timestamp"].alias("last_before"),
        after["kafka_timestamp"].alias("first_after"),
    ]


def lost_message_ranges(stored: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Runs of offsets that are missing between two stored messages of a partition.

    ``stored`` has kafka_partition, kafka_offset and kafka_timestamp of all messages that
    the ingest kept, rejected ones included.  Repeated rows don't matter.  What lies before
    a partition's first or after its last stored offset can't be told from messages that
    were never sent or not yet read, and isn't reported.

    A topic has few partitions, so each is checked in blocks of offsets, and the blocks'
    first and last messages are then compared with each other.
    """
    message = F.struct("kafka_offset", "kafka_timestamp")
    placed = stored.select("kafka_partition", message.alias("message"), F.floor(F.col("kafka_offset") / block_offsets).alias("block"))
    inside = Window.partitionBy("kafka_partition", "block").orderBy("message")
    within = placed.withColumn("before", F.lag("message").over(inside)).select("kafka_partition", *_gap(F.col("before"), F.col("message")))
    blocks = placed.groupBy("kafka_partition", "block").agg(F.min("message").alias("first"), F.max("message").alias("last"))
    in_order = Window.partitionBy("kafka_partition").orderBy("block")
    between = blocks.withColumn("before", F.lag("last").over(in_order)).select("kafka_partition", *_gap(F.col("before"), F.col("first")))
    return within.unionByName(between).filter("lost_messages > 0")
