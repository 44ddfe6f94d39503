"""Jobs over the transaction topic and card exports: decoding, validation,
partitioning, rejected-message reports and card-feed normalization.

Each job takes the session and the folder holding the input tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import diagnostics, drift, ingest, quality
from ledgerlake.plans.inputs import load_cards, load_messages
from ledgerlake.schemas import PARSED_COLUMNS, PARTITION_COLUMNS, VALIDATED_COLUMNS
from ledgerlake.session import new_work_path
from ledgerlake.sources.card_history import normalize_card_transactions, read_card_csv
from ledgerlake.sources.lake import persist_for_reuse, read_table, table_exists, write_partitioned
from ledgerlake.sources.topic import publish_events, read_topic
from ledgerlake.streaming.ingest import LakePaths

# Run id and clock of a card-export replay.
CARD_RUN_ID = "r1"
CARD_RUN_NOW = "2025-08-01T00:00:00"


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message decoded into the 18 event fields plus broker metadata."""
    return ingest.parse_events(load_messages(spark, root)).select(*PARSED_COLUMNS)


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed message flagged valid or invalid with the rules it breaks."""
    return ingest.validate_transactions(ingest.parse_events(load_messages(spark, root))).select(*VALIDATED_COLUMNS)


def add_event_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The event-time partition columns of every parsed message."""
    parsed = ingest.add_event_partitions(ingest.parse_events(load_messages(spark, root)))
    return parsed.select(
        "kafka_partition", "kafka_offset", "transaction_id", "processing_date", "year", "month", "day", "hour"
    )


def dead_letter_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per arrival day and broken rule, with their share."""
    validated = ingest.validate_transactions(ingest.parse_events(load_messages(spark, root)))
    return diagnostics.dead_letter_reasons_daily(validated)


def message_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields and JSON types that producers really send, against the declared ones."""
    return drift.message_schema_drift(load_messages(spark, root))


def load_constraint_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows a load must reject for a non-positive amount or a null customer."""
    parsed = ingest.parse_events(load_messages(spark, root))
    return quality.constraint_rejects(parsed).select("kafka_partition", "kafka_offset", "transaction_id", "rule")


def normalize_card_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Card-export lines mapped to the 18-field transaction event."""
    return normalize_card_transactions(load_cards(spark, root), CARD_RUN_ID, CARD_RUN_NOW)


CARD_BATCH_SOURCE = "card_history_batch"


def land_card_export(cards: DataFrame, lake: LakePaths, run_id: str, now: str) -> None:
    """Land a card export beside the streamed Bronze and dead-letter lakes, where
    their readers and the raw load find it, checked by the stream's validation
    rules; there is no broker, so the kafka columns are null."""
    events = normalize_card_transactions(cards, run_id, now)
    no_broker = events.withColumns(
        {
            "kafka_timestamp": F.lit(None).cast("timestamp"),
            "kafka_offset": F.lit(None).cast("bigint"),
            "kafka_partition": F.lit(None).cast("int"),
            "raw_value": F.lit(None).cast("string"),
        }
    )
    prepared = ingest.add_ingest_metadata(
        ingest.add_event_partitions(ingest.validate_transactions(no_broker)), source=CARD_BATCH_SOURCE
    )
    prepared = persist_for_reuse(prepared)
    write_partitioned(ingest.bronze_rows(prepared), lake.landed, PARTITION_COLUMNS, mode="append")
    write_partitioned(ingest.dead_letter_rows(prepared), lake.landed_dead_letters, PARTITION_COLUMNS, mode="append")
    prepared.unpersist()


def card_history_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every card-export line with its validity, broken rules and event day, as
    landed in the Bronze and dead-letter lakes."""
    work = new_work_path(spark, "card-ingest")
    lake = LakePaths.under(work)
    bronze, dead = lake.landed, lake.landed_dead_letters
    land_card_export(load_cards(spark, root), lake, CARD_RUN_ID, CARD_RUN_NOW)
    cols = ["transaction_id", "is_valid", "failed_rules", *PARTITION_COLUMNS]
    parts = []
    if table_exists(spark, bronze):
        parts.append(read_table(spark, bronze).withColumn("failed_rules", F.array().cast("array<string>")).select(*cols))
    if table_exists(spark, dead):
        parts.append(read_table(spark, dead).select(*cols))
    out = spark.createDataFrame([], "transaction_id string, is_valid boolean, failed_rules array<string>, year int, month int, day int")
    for p in parts:
        out = out.unionByName(p)
    return out


def replay_card_export(spark: SparkSession, csv_path: str, topic_path: str, run_id: str, now: str, null_cell: str = "") -> DataFrame:
    """Publish a card-history CSV export onto a topic as keyless JSON events and
    return the published messages read back (transaction id and JSON text)."""
    events = normalize_card_transactions(read_card_csv(spark, csv_path, null_cell), run_id, now)
    publish_events(events, path=topic_path)
    published = read_topic(spark, topic_path)
    text = ingest.payload_text(F.col("value"))
    return published.select(F.get_json_object(text, "$.transaction_id").alias("transaction_id"), text.alias("value"))
