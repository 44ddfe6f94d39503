"""Streaming jobs over the transaction topic.

Each job runs its streaming queries with an available-now trigger (process what
the topic holds, then stop) into fresh folders under the shared work folder, and
returns what the sinks wrote.  The same functions take a processing-time trigger
for continuous runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ingest
from ledgerlake.operators.gaps import lost_message_ranges
from ledgerlake.operators.order_stats import median_distinct
from ledgerlake.operators.quality import assert_flag
from ledgerlake.plans.inputs import MESSAGES, load_messages, table_path
from ledgerlake.schemas import BRONZE_COLUMNS, DEAD_LETTER_COLUMNS
from ledgerlake.session import new_work_path, written
from ledgerlake.sources.lake import lake_presence, read_table, table_exists
from ledgerlake.sources.topic import kafka_starting_offsets, read_kafka_stream, read_topic, read_topic_stream
from ledgerlake.streaming.ingest import DEFAULT_TRIGGER, LakePaths, ingest_stream, run_to_completion
from ledgerlake.streaming.metrics import (
    daily_distinct_customers,
    minute_metrics as minute_metrics_agg,
    minute_metrics_windowed,
    write_complete_table,
    write_finalized,
)
from ledgerlake.streaming.velocity import payment_velocity, read_alerts, write_alerts


def lake_schema(spark: SparkSession, root: str, which: str):
    """Schema of the Bronze or dead-letter layout (planning only, no job)."""
    prepared = ingest.prepare_messages(read_topic(spark, table_path(root, MESSAGES)))
    rows = ingest.bronze_rows(prepared) if which == "bronze" else ingest.dead_letter_rows(prepared)
    return rows.schema


def read_lake(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    """Read a lake through its commit log, with the rows landed beside it by batch
    jobs; an empty lake reads as no rows."""
    parts = [read_table(spark, p).select(*columns) for p in (path, f"{path}_landed") if table_exists(spark, p)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema).select(*columns)


def run_ingest(spark: SparkSession, root: str, work: str | None = None, start_offsets: DataFrame | None = None) -> LakePaths:
    """Stream the topic copy under ``root`` into Bronze and dead-letter lakes
    under ``work`` and stop when everything available has been processed."""
    return ingest_topic(spark, table_path(root, MESSAGES), work, start_offsets)


def _metrics_sink(paths: LakePaths, trigger: str | None):
    """Starts the per-minute metrics query on a prepared stream, beside the lakes of ``paths``."""
    table = f"{paths.bronze.rsplit('/', 1)[0]}/minute_metrics"
    return lambda prepared, checkpoint: write_complete_table(minute_metrics_agg(prepared), table, checkpoint, trigger)


def ingest_topic(
    spark: SparkSession,
    topic: str,
    work: str | None = None,
    start_offsets: DataFrame | None = None,
    with_metrics: bool = False,
    files_per_trigger: int | None = None,
) -> LakePaths:
    """Stream the landed topic at ``topic`` into the lakes under ``work``.

    ``files_per_trigger`` limits how many of the topic's files one micro-batch takes, as
    ``max_offsets_per_trigger`` does for messages on a broker.

    Running it again with the same ``work`` resumes from the checkpoints and
    processes only files that arrived since.  ``start_offsets`` (partition,
    start_offset) has the first offset to process of each partition, at most one
    row each; partitions not named start at the earliest.
    With ``with_metrics`` the per-minute metrics query runs beside the two lake
    sinks, with its own checkpoint, into ``<work>/minute_metrics``.
    """
    paths = LakePaths.under(work or new_work_path(spark, "ingest"))
    stream = read_topic_stream(spark, topic, files_per_trigger)
    if start_offsets is not None:
        # Every micro-batch reads the start offsets again, so they are written first.
        starts = written(start_offsets.select("partition", "start_offset"), "start-offsets")
        stream = stream.join(starts, "partition", "left").filter("start_offset is null or offset >= start_offset").drop("start_offset")
    metrics = _metrics_sink(paths, None) if with_metrics else None
    run_to_completion(ingest_stream(stream, paths, trigger=None, metrics_sink=metrics))
    return paths


def ingest_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    work: str,
    topic: str = "transactions",
    start_offsets: dict[int, int] | None = None,
    partitions: int | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    max_offsets_per_trigger: int | None = None,
) -> list:
    """Start the two lake queries and the per-minute metrics on a Kafka topic, from
    chosen offsets when replaying (with the topic's partition count, partitions not
    named start at the earliest offset); returns the running queries."""
    starting = kafka_starting_offsets(start_offsets, topic, partitions) if start_offsets else "latest"
    stream = read_kafka_stream(spark, bootstrap_servers, topic, starting, max_offsets_per_trigger)
    paths = LakePaths.under(work)
    return ingest_stream(stream, paths, trigger=trigger, metrics_sink=_metrics_sink(paths, trigger))


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The Bronze lake after streaming the whole topic (the dead-letter lake and
    the per-minute metrics are written beside it)."""
    paths = ingest_topic(spark, table_path(root, MESSAGES), with_metrics=True)
    return read_lake(spark, paths.bronze, lake_schema(spark, root, "bronze"), BRONZE_COLUMNS)


def dead_letter_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter lake after streaming the whole topic."""
    paths = run_ingest(spark, root)
    return read_lake(spark, paths.dead_letters, lake_schema(spark, root, "dead"), DEAD_LETTER_COLUMNS)


def lost_messages(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Ranges of messages that neither lake of an ingest holds, between others that one does."""
    columns = ["kafka_partition", "kafka_offset", "kafka_timestamp"]
    kept = [read_lake(spark, path, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp", columns) for path in (paths.bronze, paths.dead_letters)]
    return lost_message_ranges(reduce(DataFrame.unionByName, kept))


def sink_totals(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """What each output of the ingest service holds: sink, messages, valid_messages, fraud_messages.

    The two lakes together must account for every message that the minute metrics count.
    """
    fraud = F.count_if(F.coalesce(F.col("is_fraud") == 1, F.lit(False))).alias("fraud_messages")
    lakes = {"bronze": paths.bronze, "dead_letters": paths.dead_letters}
    counted = [
        read_lake(spark, path, "is_valid boolean, is_fraud int", ["is_valid", "is_fraud"])
        .agg(F.count("*").alias("messages"), F.count_if("is_valid").alias("valid_messages"), fraud)
        .select(F.lit(sink).alias("sink"), "*")
        for sink, path in lakes.items()
    ]
    minutes = spark.read.parquet(f"{paths.bronze.rsplit('/', 1)[0]}/minute_metrics")
    totals = {"messages": "total_transactions", "valid_messages": "valid_transactions", "fraud_messages": "fraud_transactions"}
    sums = minutes.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()))
    return reduce(DataFrame.unionByName, [*counted, sums.select(F.lit("minute_metrics").alias("sink"), "*")])


def lake_presence_gate(spark: SparkSession, root: str) -> DataFrame:
    """Committed files, partitions and rows of the Bronze lake; fails the run
    when the lake is missing or empty."""
    paths = run_ingest(spark, root)
    stats = lake_presence(spark, paths.bronze)
    assert_flag(stats, "passed", f"Bronze lake at {paths.bronze} is missing or empty")
    return stats


def replay_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The replay's start point: each partition's median distinct offset."""
    return median_distinct(load_messages(spark, root), "partition", "offset").withColumnRenamed("median", "start_offset")


def replay_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rebuilt in a fresh lake from each partition's median offset on."""
    paths = run_ingest(spark, root, start_offsets=replay_start_offsets(spark, root))
    return read_lake(spark, paths.bronze, lake_schema(spark, root, "bronze"), BRONZE_COLUMNS)


def _metrics_run(spark: SparkSession, root: str, build, sink) -> DataFrame:
    work = new_work_path(spark, "metrics")
    stream = ingest.prepare_messages(read_topic_stream(spark, table_path(root, MESSAGES)))
    query = sink(build(stream), f"{work}/table", f"{work}/_checkpoint", None)
    run_to_completion([query])
    return spark.read.parquet(f"{work}/table")


def minute_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute ingestion metrics, emitted as a complete table."""
    return _metrics_run(spark, root, minute_metrics_agg, write_complete_table)


def minute_metrics_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute metrics finalized by a watermark (appended once per minute)."""
    return _metrics_run(spark, root, minute_metrics_windowed, write_finalized)


def stream_daily_distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Running approximate distinct customers per event date over valid rows."""

    def build(prepared: DataFrame) -> DataFrame:
        return daily_distinct_customers(prepared.filter(F.col("is_valid")))

    return _metrics_run(spark, root, build, write_complete_table)


def watch_velocity(spark: SparkSession, topic: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Alert on all payments that the landed topic holds by now; the same ``work`` resumes where the last run stopped."""
    checked = ingest.validate_transactions(ingest.parse_events(read_topic_stream(spark, topic, files_per_trigger)))
    valid = ingest.add_event_partitions(checked.filter("is_valid"))
    run_to_completion([write_alerts(payment_velocity(valid), f"{work}/alerts", f"{work}/_checkpoint", None)])
    return read_alerts(spark, f"{work}/alerts")


def stream_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Customers with three or more payments within three hours, alerted on as they pay."""
    return watch_velocity(spark, table_path(root, MESSAGES), new_work_path(spark, "velocity"))
