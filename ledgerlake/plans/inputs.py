"""Locating the three raw inputs under a data folder and deriving the shared
intermediate layers from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.staging import enrich_transactions, stage_transactions
from ledgerlake.operators.versions import latest_transaction_versions
from ledgerlake.schemas import AUDIT_SCHEMA, CARD_SCHEMA
from ledgerlake.sources.topic import read_topic

MESSAGES = "txn_messages"
CARDS = "card_history"
AUDIT = "load_audit"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed transaction topic (broker envelope)."""
    return read_topic(spark, table_path(root, MESSAGES))


def load_cards(spark: SparkSession, root: str) -> DataFrame:
    """The card-history export, every cell as text."""
    return spark.read.schema(CARD_SCHEMA).parquet(table_path(root, CARDS))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The loader's audit log."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(table_path(root, AUDIT))


def raw_from_messages(messages: DataFrame) -> DataFrame:
    """The raw table recomputed from the topic: newest valid version per id."""
    return latest_transaction_versions(messages)


def enriched_from_messages(messages: DataFrame) -> DataFrame:
    """Staged and enriched transactions recomputed from the topic."""
    return enrich_transactions(stage_transactions(raw_from_messages(messages)))
