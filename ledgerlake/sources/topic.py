"""The transaction topic: reading its messages and publishing events to it.

Messages carry the broker envelope ``topic, partition, offset, timestamp, value``.
The topic is read from Kafka when the connector is on the classpath, or from a
landed copy of the topic in Parquet (same envelope), which is also how the
history is replayed in batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.schemas import ENVELOPE_SCHEMA, EVENT_COLUMNS
from ledgerlake.sources.lake import table_exists

DEFAULT_TOPIC = "transactions"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic copy (Parquet with the broker envelope)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def file_stream(spark: SparkSession, schema) -> DataStreamReader:
    """A file stream that reads every new file, however old its modification time.

    By default a stream skips files a week older than the newest it has seen, which
    would lose files that were copied with their times.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a landed topic copy: every new Parquet file under ``path`` becomes
    part of the next micro-batch; the checkpoint remembers which were read.

    ``path`` may also name a single file, which is streamed through a glob
    matching that file (a file stream otherwise needs a folder).
    """
    reader = file_stream(spark, ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic on a broker; lost offsets are tolerated.

    ``starting_offsets`` takes ``latest``, ``earliest`` or Kafka's per-partition
    JSON, which is how a replay starts from chosen offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def kafka_starting_offsets(offsets: dict[int, int], topic: str = DEFAULT_TOPIC, partitions: int | None = None) -> str:
    """Kafka's per-partition ``startingOffsets`` JSON for a replay.

    The connector wants every partition named, so with ``partitions`` (the
    topic's partition count) the partitions not in ``offsets`` start at the
    earliest offset (-2).
    """
    chosen = {p: -2 for p in range(partitions or 0)}
    chosen.update(offsets)
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(chosen.items())}})


def encode_events(events: DataFrame) -> DataFrame:
    """Encode event rows as keyless UTF-8 JSON messages with nulls written out."""
    payload = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select(
        F.col("transaction_id"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def publish_events(
    events: DataFrame,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Publish events to the topic.

    With ``bootstrap_servers`` the messages go to Kafka with ``acks=all`` (every
    in-sync replica acknowledges).  With ``path`` they are appended to a landed
    topic copy in the broker envelope; appending never rewrites earlier messages.
    """
    encoded = encode_events(events)
    if bootstrap_servers:
        (
            encoded.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("publish_events needs a broker or a topic path")
    # Without a broker there is no offset assignment: each writing task becomes a
    # partition of its own, after those the topic has, and row positions become offsets.
    spark = events.sparkSession
    last = read_topic(spark, path).agg(F.max("partition")).first()[0] if table_exists(spark, path) else None
    first_partition = 0 if last is None else last + 1
    landed = encoded.select(
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() + F.lit(first_partition)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "value",
    )
    landed.write.mode("append").parquet(path)
