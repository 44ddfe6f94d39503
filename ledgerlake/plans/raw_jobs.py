"""Jobs over the raw (Silver) table and the loader's audit log."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cursor, diagnostics, history, people, privacy, profile, quality, versions
from ledgerlake.operators.ingest import valid_events
from ledgerlake.plans.inputs import load_audit, load_messages, raw_from_messages
from ledgerlake.schemas import EVENT_COLUMNS, RAW_COLUMNS
from ledgerlake.session import new_work_path, written
from ledgerlake.sources.warehouse import append_catalog_table, append_jdbc, read_catalog_table, read_jdbc


def latest_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid version of every transaction (the raw table)."""
    return raw_from_messages(load_messages(spark, root))


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One arbitrary valid copy per transaction id, loading the whole topic at once."""
    kept = versions.dedup_transactions(valid_events(load_messages(spark, root)).select(*RAW_COLUMNS))
    return kept.select("transaction_id", "status", "amount", "kafka_partition", "kafka_offset")


def latest_partition(spark: SparkSession, root: str) -> DataFrame:
    """The greatest event day among the valid (Bronze) rows of the topic."""
    return cursor.latest_partition(valid_events(load_messages(spark, root)))


def last_successful_load(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded table's resume cursor from the audit log."""
    return cursor.last_successful_load(load_audit(spark, root))


def load_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Failed, unfinished, empty and slow load attempts."""
    return quality.load_alerts(load_audit(spark, root))


def strict_cursor_filter(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows dated strictly after the raw loader's last successful cursor."""
    day = cursor.cursor_date(load_audit(spark, root), "raw_transactions")
    bronze = valid_events(load_messages(spark, root))
    return cursor.partitions_after(bronze, day).select(
        "transaction_id", "kafka_partition", "kafka_offset", "year", "month", "day"
    )


def load_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per event day quality figures of the raw table with a high-fraud flag."""
    metrics = quality.quality_metrics(raw_from_messages(load_messages(spark, root)))
    return metrics.select(
        "year", "month", "day", "rows_loaded", "fraud_count", "null_merchant_category", "fraud_ratio", "high_fraud"
    )


def future_dated_events(spark: SparkSession, root: str) -> DataFrame:
    """Transactions dated more than five minutes after their arrival."""
    return diagnostics.future_dated_events(raw_from_messages(load_messages(spark, root)))


def settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long settlements of pending transactions take to arrive, and which
    arrive too late for the nightly lookback."""
    return diagnostics.settlement_latency(valid_events(load_messages(spark, root)))


def card_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions replayed under new ids."""
    return diagnostics.card_replay_duplicates(raw_from_messages(load_messages(spark, root)))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each transaction and when it was valid, to read the raw table as of any moment."""
    versions_of_all = history.transaction_history(valid_events(load_messages(spark, root)))
    return versions_of_all.select("transaction_id", "version", "status", "amount", "timestamp", "valid_from", "valid_to", "is_current")


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every wallet account and card number."""
    return people.resolve_customers(raw_from_messages(load_messages(spark, root)))


def profile_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and most frequent values and the spread of numbers, per field of the raw table."""
    return profile.profile_columns(raw_from_messages(load_messages(spark, root)).select(*EVENT_COLUMNS))


WAREHOUSE_TABLE = "raw.raw_transactions"
# Session settings naming the relational warehouse; without a URL the warehouse
# table is a catalog table in the shared work folder.
WAREHOUSE_URL_CONF = "spark.ledgerlake.warehouse.url"
WAREHOUSE_USER_CONF = "spark.ledgerlake.warehouse.user"
WAREHOUSE_PASSWORD_CONF = "spark.ledgerlake.warehouse.password"


def warehouse_export(spark: SparkSession, root: str) -> DataFrame:
    """Append the raw table to the warehouse and read it back as the models' source:
    over JDBC to raw.raw_transactions when the session names a warehouse URL, else
    through a catalog table of this run, so that no existing table is touched."""
    raw = raw_from_messages(load_messages(spark, root))
    url = spark.conf.get(WAREHOUSE_URL_CONF, None)
    if url:
        props = {
            k: v
            for k, v in {
                "user": spark.conf.get(WAREHOUSE_USER_CONF, None),
                "password": spark.conf.get(WAREHOUSE_PASSWORD_CONF, None),
            }.items()
            if v
        }
        append_jdbc(raw, url, WAREHOUSE_TABLE, props)
        back = read_jdbc(spark, url, WAREHOUSE_TABLE, props)
    else:
        work = new_work_path(spark, "warehouse")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS raw LOCATION '{work}/catalog'")
        name = f"{WAREHOUSE_TABLE}_{work.rpartition('-')[2]}"
        append_catalog_table(raw, name, f"{work}/raw_transactions")
        back = read_catalog_table(spark, name)
    return back.select("transaction_id", "customer_name", "amount", "failure_reason", "kafka_offset")


def pseudonymous_export(spark: SparkSession, root: str) -> DataFrame:
    """Transactions for outside analysts, written as a dataset of its own: customers as tokens, rare places coarsened.

    The secret behind the tokens is the setting ``spark.ledgerlake.export.secret``.  Without
    it each export gets a new one, so its tokens match no other export's.
    """
    secret = spark.conf.get("spark.ledgerlake.export.secret", None) or secrets.token_hex(32)
    return written(privacy.pseudonymous_export(written(raw_from_messages(load_messages(spark, root)), "export-input"), secret), "export")
