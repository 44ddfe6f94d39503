"""Jobs that maintain stored tables: the raw load, the fact table and its
incremental merge, and replays of the nightly loaders over the topic's history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import incremental, marts
from ledgerlake.operators.ingest import prepare_messages, valid_events
from ledgerlake.operators.versions import latest_transaction_versions
from ledgerlake.plans.inputs import enriched_from_messages, load_messages
from ledgerlake.plans.loader import LoadTables, constrained_load as load_constrained, incremental_load
from ledgerlake.plans.stream_jobs import lake_schema, run_ingest
from ledgerlake.schemas import FACT_COLUMNS, PARTITION_COLUMNS
from ledgerlake.session import new_work_path
from ledgerlake.sources.lake import merge_by_key, read_table, replace_partitions_from
from ledgerlake.sources.warehouse import register_table

# The replayed history: nightly runs on every day of this range.
HISTORY_FIRST_RUN = dt.date(2025, 6, 1)
HISTORY_LAST_RUN = dt.date(2025, 8, 20)
FACT_PARTITIONS = ["transaction_date"]


def loader_tables(work: str, bronze: str) -> LoadTables:
    return LoadTables(
        bronze=bronze,
        raw=f"{work}/raw",
        audit=f"{work}/load_audit",
        checkpoint=f"{work}/_checkpoints/raw_load",
        work=f"{work}/_staging",
        landed=f"{bronze}_landed",
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path)


def incremental_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after one load of the whole Bronze lake into an empty raw."""
    work = new_work_path(spark, "raw-load")
    lake = run_ingest(spark, root, f"{work}/lake")
    tables = loader_tables(work, lake.bronze)
    incremental_load(spark, tables, lake_schema(spark, root, "bronze"))
    raw = read_raw(spark, tables.raw)
    return raw.select(
        "transaction_id", "status", "amount", "timestamp", "kafka_timestamp", "kafka_partition", "kafka_offset", *PARTITION_COLUMNS
    )


def write_fact(enriched: DataFrame, path: str) -> None:
    """Full refresh: rebuild the fact table from scratch, one folder per date;
    dates the new contents lack disappear."""
    fact = marts.fact_transactions(enriched)
    replace_partitions_from(enriched.sparkSession, path, fact, F.lit(True), FACT_PARTITIONS, f"{path}/_staging")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*FACT_COLUMNS)


def merge_fact(spark: SparkSession, path: str, enriched: DataFrame, as_of, days: int, work: str) -> list[tuple]:
    """Upsert the lookback window of ``enriched`` into the fact table by id.

    Only the dates the updates land in and the dates their ids lived in are
    rewritten; a date the merge empties is dropped.
    """
    updates = incremental.lookback_window(enriched, as_of, days).select(*FACT_COLUMNS)
    return merge_by_key(spark, path, updates, "transaction_id", FACT_PARTITIONS, work)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The fact table built in full from all messages."""
    path = f"{new_work_path(spark, 'fact')}/fact_transactions"
    write_fact(enriched_from_messages(load_messages(spark, root)), path)
    return read_fact(spark, path)


def daily_incremental_fact_runs(spark: SparkSession, root: str) -> DataFrame:
    """The fact after nightly three-day-lookback runs over the whole history."""
    valid = valid_events(load_messages(spark, root))
    return incremental.incremental_fact_replay(valid, HISTORY_FIRST_RUN, HISTORY_LAST_RUN)


def regional_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by country, state and city, read from the fact table by name."""
    work = new_work_path(spark, "regional")
    write_fact(enriched_from_messages(load_messages(spark, root)), f"{work}/fact_transactions")
    database = f"regional_{work.rpartition('-')[2]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work}/_catalog'")
    register_table(spark, f"{database}.fact_transactions", f"{work}/fact_transactions")
    return marts.regional_revenue(spark.table(f"{database}.fact_transactions"))


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of every message in a load of the unchecked topic into an empty raw table."""
    work = new_work_path(spark, "constrained")
    feed = prepare_messages(load_messages(spark, root))
    judged = load_constrained(spark, feed, f"{work}/raw", f"{work}/quarantine", f"{work}/_staging")
    return judged.select("kafka_partition", "kafka_offset", "transaction_id", "outcome", "rules")


def fact_differences(incremental_fact: DataFrame, full_fact: DataFrame) -> DataFrame:
    """Transactions present on one side only, or differing in any fact column
    other than the ingestion clock (nulls equal)."""
    compared = [c for c in FACT_COLUMNS if c not in ("transaction_id", "ingestion_timestamp")]
    inc = incremental_fact.select("transaction_id", *[F.col(c).alias(f"i_{c}") for c in compared], F.lit(True).alias("_i"))
    full = full_fact.select("transaction_id", *[F.col(c).alias(f"f_{c}") for c in compared], F.lit(True).alias("_f"))
    both = inc.join(full, "transaction_id", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}")) for c in compared])
    kind = (
        F.when(F.col("_i").isNull(), F.lit("missing_in_incremental"))
        .when(F.col("_f").isNull(), F.lit("missing_in_full"))
        .when(~same, F.lit("different"))
    )
    return both.select(
        "transaction_id",
        kind.alias("kind"),
        F.col("i_is_successful").alias("incremental_status_success"),
        F.col("f_is_successful").alias("full_status_success"),
    ).filter(F.col("kind").isNotNull())


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the nightly-maintained fact and a full rebuild."""
    messages = load_messages(spark, root)
    replayed = incremental.incremental_fact_replay(valid_events(messages), HISTORY_FIRST_RUN, HISTORY_LAST_RUN)
    full = marts.fact_transactions(enriched_from_messages(messages))
    return fact_differences(replayed, full)


def strict_cursor_replay(spark: SparkSession, root: str) -> DataFrame:
    """What the original day-cursor loader appends, run by run, over the history."""
    bronze = valid_events(load_messages(spark, root))
    return incremental.strict_cursor_replay(bronze, HISTORY_FIRST_RUN, HISTORY_LAST_RUN)


def late_rows_lost_by_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the day-cursor loader never loads over the history."""
    messages = load_messages(spark, root)
    cutoff = dt.datetime.combine(HISTORY_LAST_RUN, dt.time(2, 0))
    universe = latest_transaction_versions(incremental.arrived_before(messages, cutoff))
    loaded = incremental.strict_cursor_replay(valid_events(messages), HISTORY_FIRST_RUN, HISTORY_LAST_RUN)
    lost = universe.join(loaded.select("transaction_id").distinct(), "transaction_id", "left_anti")
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("processing_date")).cast("double") / F.lit(3.6e9)
    return lost.select("transaction_id", *PARTITION_COLUMNS, "kafka_timestamp", lag.alias("lag_hours"))
