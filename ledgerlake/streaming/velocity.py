"""Alerts on customers who pay unusually often within a few hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.lake import table_exists
from ledgerlake.streaming.ingest import DEFAULT_TRIGGER, apply_trigger
from ledgerlake.streaming.metrics import start_stateful

ALERT_SCHEMA = "customer_id string, window_start timestamp, transactions long, merchants long"


def payment_velocity(valid: DataFrame, span: str = "3 hours", step: str = "1 hour", limit: int = 3, keep: str | None = None) -> DataFrame:
    """Windows in which a customer made at least ``limit`` different payments.

    ``valid`` is a stream (or table) of valid events with their event time.  A payment
    counts in every window that holds its event time, and once however often it is
    delivered; its merchants are those of all its deliveries.

    The state holds the ids and merchants of each customer's windows.  Without ``keep`` it
    is kept for ever, and a message counts however late it is.  A service that runs for
    long passes the greatest delay it wants to allow, such as "10 days".
    """
    timed = valid.withWatermark("processing_date", keep) if keep else valid
    counted = timed.groupBy("customer_id", F.window("processing_date", span, step).alias("span")).agg(
        F.size(F.collect_set("transaction_id")).cast("long").alias("transactions"),
        F.size(F.collect_set("merchant_name")).cast("long").alias("merchants"),
    )
    return counted.filter(F.col("transactions") >= limit).select("customer_id", F.col("span.start").alias("window_start"), "transactions", "merchants")


def write_alerts(alerts: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, partitions: int | None = None) -> StreamingQuery:
    """Append an alert in the micro-batch in which a window reaches the limit, and whenever it grows.

    A batch repeated after a crash appends its alerts again, which ``read_alerts`` ignores.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stateful(apply_trigger(writer, trigger), alerts.sparkSession, partitions)


def read_alerts(spark, path: str) -> DataFrame:
    """The newest figures of every alerted window.  Counts only grow, so those are the greatest."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(path)
    return alerts.groupBy("customer_id", "window_start").agg(F.max("transactions").alias("transactions"), F.max("merchants").alias("merchants"))
