"""Streaming ingest and metrics: lakes account for every message once across a
restart with files added meanwhile, and the streamed aggregates equal batch ones."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlake.operators import ingest
from ledgerlake.plans.inputs import load_messages
from ledgerlake.plans.stream_jobs import ingest_topic
from ledgerlake.sources.topic import read_topic_stream
from ledgerlake.streaming.ingest import run_to_completion
from ledgerlake.streaming.metrics import daily_distinct_customers, minute_metrics, write_complete_table


def test_restart_loses_and_duplicates_nothing(spark, scratch):
    root = f"{data_root()}/odd"
    table = pq.read_table(f"{root}/txn_messages.parquet")
    topic = f"{scratch}/topic"
    os.makedirs(topic, exist_ok=True)
    n = table.num_rows
    pq.write_table(table.slice(0, n // 2), f"{topic}/part-0.parquet")
    ingest_topic(spark, topic, f"{scratch}/lake")
    pq.write_table(table.slice(n // 2), f"{topic}/part-1.parquet")
    paths = ingest_topic(spark, topic, f"{scratch}/lake")
    bronze = spark.read.parquet(paths.bronze)
    dead = spark.read.parquet(paths.dead_letters)
    assert bronze.count() + dead.count() == n
    keys = bronze.select("kafka_partition", "kafka_offset", "transaction_id").unionByName(
        dead.select("kafka_partition", "kafka_offset", "transaction_id")
    )
    expected = load_messages(spark, root).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset")
    )
    assert keys.groupBy("kafka_partition", "kafka_offset").count().exceptAll(
        expected.groupBy("kafka_partition", "kafka_offset").count()
    ).count() == 0
    assert bronze.filter(~F.col("is_valid")).count() == 0
    assert dead.filter(F.col("is_valid")).count() == 0
    assert bronze.select("data_source").distinct().collect()[0][0] == "kafka_stream"


def test_stream_metrics_equal_batch(spark, scratch):
    root = f"{data_root()}/sf0.001"
    stream = ingest.prepare_messages(read_topic_stream(spark, f"{root}/txn_messages.parquet"))
    q = write_complete_table(minute_metrics(stream), f"{scratch}/metrics", f"{scratch}/_ck", None)
    run_to_completion([q])
    streamed = spark.read.parquet(f"{scratch}/metrics")
    batch = minute_metrics(ingest.prepare_messages(load_messages(spark, root)))
    cols = ["minute", "total_transactions", "valid_transactions", "invalid_transactions", "fraud_transactions"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    assert streamed.agg(F.sum("total_transactions")).first()[0] == load_messages(spark, root).count()


def test_stream_distinct_customers_within_five_percent(spark, scratch):
    root = f"{data_root()}/sf0.01"
    stream = ingest.prepare_messages(read_topic_stream(spark, f"{root}/txn_messages.parquet")).filter("is_valid")
    q = write_complete_table(daily_distinct_customers(stream), f"{scratch}/daily", f"{scratch}/_ck2", None)
    run_to_completion([q])
    approx = {r["event_date"]: r for r in spark.read.parquet(f"{scratch}/daily").collect()}
    valid = ingest.add_event_partitions(
        ingest.validate_transactions(ingest.parse_events(load_messages(spark, root))).filter("is_valid")
    )
    exact = valid.groupBy(F.to_date("processing_date").alias("d")).agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows")
    ).collect()
    for r in exact:
        got = approx[r["d"]]
        assert abs(got["approx_customers"] - r["n"]) <= 0.05 * r["n"]
        assert got["transactions"] == r["rows"]


def test_metrics_resume_from_checkpoint(spark, scratch):
    root = f"{data_root()}/odd"
    table = pq.read_table(f"{root}/txn_messages.parquet")
    topic = f"{scratch}/topic"
    os.makedirs(topic, exist_ok=True)
    n = table.num_rows
    out, ck = f"{scratch}/metrics", f"{scratch}/_metrics_ck"
    for i, (lo, hi) in enumerate([(0, n // 2), (n // 2, n)]):
        pq.write_table(table.slice(lo, hi - lo), f"{topic}/part-{i}.parquet")
        stream = ingest.prepare_messages(read_topic_stream(spark, topic))
        run_to_completion([write_complete_table(minute_metrics(stream), out, ck, None)])
    streamed = spark.read.parquet(out)
    batch = minute_metrics(ingest.prepare_messages(load_messages(spark, root)))
    cols = ["minute", "total_transactions", "valid_transactions", "invalid_transactions", "fraud_transactions"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_ingest_writes_metrics_beside_the_lakes(spark, scratch):
    root = f"{data_root()}/sf0.001"
    paths = ingest_topic(spark, f"{root}/txn_messages.parquet", f"{scratch}/lake", with_metrics=True)
    metrics = spark.read.parquet(f"{scratch}/lake/minute_metrics")
    assert metrics.agg(F.sum("total_transactions")).first()[0] == load_messages(spark, root).count()
    assert spark.read.parquet(paths.bronze).count() + spark.read.parquet(paths.dead_letters).count() == load_messages(spark, root).count()
