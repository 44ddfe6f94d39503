"""Streaming aggregates over the prepared message stream.

``minute_metrics`` keeps every minute and re-emits the whole table on each
trigger (complete mode), as operators watch it; ``minute_metrics_windowed`` adds
a watermark so finished minutes are emitted once and their state is dropped,
which is what a long-running job needs.  All rows count, valid or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import local_datetime, utc_wallclock
from ledgerlake.operators.marts import approx_distinct
from ledgerlake.sources.lake import set_aside
from ledgerlake.streaming.ingest import apply_trigger

METRICS_TRIGGER = "60 seconds"
# Shuffle width of the stateful metric queries.  Their state is one small row per
# minute or day, so a few state partitions suffice; the first run records the
# width in the checkpoint and every restart keeps it.
STATE_PARTITIONS = 8


def start_stateful(writer, spark, partitions: int | None) -> StreamingQuery:
    """Start a stateful query with its own shuffle width.  The query copies the
    session's settings when it starts, so the session's own width is restored
    right after."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _metric_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_valid")).alias("valid_transactions"),
        F.count_if(~F.col("is_valid")).alias("invalid_transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count_if(F.coalesce(F.col("is_fraud") == F.lit(1), F.lit(False))).alias("fraud_transactions"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    total = F.col("total_transactions").cast("double")
    return df.select(
        "minute",
        "total_transactions",
        "valid_transactions",
        "invalid_transactions",
        "total_amount",
        "avg_amount",
        "fraud_transactions",
        (F.col("valid_transactions").cast("double") / total).alias("valid_rate"),
        (F.col("fraud_transactions").cast("double") / total).alias("fraud_rate"),
    )


def minute_label(ts: Column) -> Column:
    """The UTC minute of an instant as ``yyyy-MM-dd HH:mm``."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd HH:mm")


def minute_metrics(prepared: DataFrame, ingestion: str = "kafka_timestamp") -> DataFrame:
    """Per ingestion minute: counts, valid share, amounts and fraud share."""
    return _with_rates(prepared.groupBy(minute_label(F.col(ingestion)).alias("minute")).agg(*_metric_aggs()))


def minute_metrics_windowed(prepared: DataFrame, ingestion: str = "kafka_timestamp", delay: str = "10 minutes") -> DataFrame:
    """Per-minute metrics over a tumbling event window with a watermark."""
    windowed = (
        prepared.withWatermark(ingestion, delay)
        .groupBy(F.window(F.col(ingestion), "1 minute").alias("w"))
        .agg(*_metric_aggs())
        .withColumn("minute", minute_label(F.col("w.start")))
        .drop("w")
    )
    return _with_rates(windowed)


def daily_distinct_customers(valid: DataFrame) -> DataFrame:
    """Running HLL-sketch estimate of distinct customers per event date, with
    exact row counts; the sketch is the streaming state, so it survives restarts
    through the checkpoint."""
    return valid.groupBy(F.to_date(local_datetime("timestamp")).alias("event_date")).agg(
        approx_distinct("customer_id").alias("approx_customers"),
        F.count(F.lit(1)).alias("transactions"),
    )


def write_complete_table(
    agg: DataFrame, path: str, checkpoint: str, trigger: str | None = METRICS_TRIGGER, partitions: int | None = None
) -> StreamingQuery:
    """Emit the whole aggregate table on every trigger, replacing the Parquet
    snapshot at ``path``; the checkpoint carries the state across restarts.

    Only this run's own snapshots are replaced; one of an earlier run is moved to
    ``<path>_before-<id>``."""
    first = True

    def publish(batch: DataFrame, _batch_id: int) -> None:
        nonlocal first
        if first:
            set_aside(batch.sparkSession, path)
            first = False
        batch.write.mode("overwrite").parquet(path)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stateful(apply_trigger(writer, trigger), agg.sparkSession, partitions)


def write_console(agg: DataFrame, checkpoint: str, trigger: str | None = METRICS_TRIGGER, partitions: int | None = None) -> StreamingQuery:
    """Print the whole aggregate table on every trigger."""
    writer = (
        agg.writeStream.outputMode("complete")
        .format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return start_stateful(apply_trigger(writer, trigger), agg.sparkSession, partitions)


def write_finalized(
    agg: DataFrame, path: str, checkpoint: str, trigger: str | None = METRICS_TRIGGER, partitions: int | None = None
) -> StreamingQuery:
    """Append windows once the watermark finalizes them."""
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return start_stateful(apply_trigger(writer, trigger), agg.sparkSession, partitions)


def write_metrics(
    agg: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    trigger: str | None = METRICS_TRIGGER,
) -> StreamingQuery:
    """Emit a metrics aggregate: the whole table to the console or to a Parquet
    snapshot on every trigger (``console``, ``table``), or finalized windows
    appended to Parquet (``append``, for watermarked aggregates)."""
    if sink == "console":
        return write_console(agg, checkpoint, trigger)
    if path is None:
        raise ValueError(f"the {sink} sink needs a path")
    if sink == "table":
        return write_complete_table(agg, path, checkpoint, trigger)
    if sink == "append":
        return write_finalized(agg, path, checkpoint, trigger)
    raise ValueError(f"unknown metrics sink {sink!r}")
