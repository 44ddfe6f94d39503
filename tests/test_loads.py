"""Loads under constraints, their export, landed card rows and the named fact table."""

from __future__ import annotations

import datetime as dt

from conftest import data_root
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.operators.ingest import prepare_messages
from ledgerlake.operators.versions import latest_per_key
from ledgerlake.plans import lake_jobs
from ledgerlake.plans.inputs import enriched_from_messages, load_cards, load_messages
from ledgerlake.plans.loader import constrained_load, incremental_load
from ledgerlake.plans.stream_jobs import lake_schema, run_ingest
from ledgerlake.plans.topic_jobs import land_card_export
from ledgerlake.schemas import RAW_COLUMNS
from ledgerlake.session import written
from ledgerlake.sources.lake import merge_by_key, persist_for_reuse, read_table, replace_partitions_from
from ledgerlake.sources.warehouse import append_load


def test_card_rows_landed_beside_a_streamed_lake_reach_the_raw_table(spark, scratch):
    root = f"{data_root()}/odd"
    lake = run_ingest(spark, root, f"{scratch}/lake")
    tables = lake_jobs.loader_tables(scratch, lake.bronze)
    schema = lake_schema(spark, root, "bronze")
    incremental_load(spark, tables, schema)
    streamed = lake_jobs.read_raw(spark, tables.raw).count()
    land_card_export(load_cards(spark, root), lake, "r1", "2025-08-01T00:00:00")
    ids = spark.read.parquet(lake.landed).select("transaction_id").distinct()
    assert ids.count() > 0
    incremental_load(spark, tables, schema)
    raw = lake_jobs.read_raw(spark, tables.raw)
    assert raw.join(ids, "transaction_id", "left_semi").count() == ids.count()
    assert raw.count() == streamed + ids.count()


def test_a_load_repeated_after_a_crash_is_exported_once(spark, scratch):
    path = f"{scratch}/warehouse"
    rows = spark.range(3)
    append_load(rows, path, 1, "a")
    append_load(rows, path, 2, "a")
    append_load(rows, path, 2, "b")
    got = spark.read.parquet(path).groupBy("run_number", "load_id").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", 3), (2, "b", 3)]


def test_broken_rows_stay_out_of_the_raw_table(spark, scratch):
    feed = prepare_messages(load_messages(spark, f"{data_root()}/odd")).persist()
    judged = constrained_load(spark, feed, f"{scratch}/raw", f"{scratch}/quarantine", f"{scratch}/work").persist()
    counts = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
    good = feed.filter("transaction_id <> '' and (isnan(amount) or amount > 0) and customer_id is not null")
    assert judged.count() == feed.count()
    assert counts["loaded"] == good.select("transaction_id").distinct().count() == lake_jobs.read_raw(spark, f"{scratch}/raw").count()
    assert counts["quarantined"] == feed.count() - good.count() == spark.read.parquet(f"{scratch}/quarantine").count()
    columns = ["transaction_id", "amount", "status", "kafka_offset"]
    stored = lake_jobs.read_raw(spark, f"{scratch}/raw").select(columns)
    assert stored.exceptAll(latest_per_key(good.select(*RAW_COLUMNS)).select(columns)).isEmpty()


def test_regional_report_adds_up_at_each_level(spark):
    root = f"{data_root()}/odd"
    report = lake_jobs.regional_revenue_report(spark, root).persist()
    fact = marts.fact_transactions(enriched_from_messages(load_messages(spark, root)))
    totals = report.groupBy("level").agg(F.sum("transactions").alias("n"), F.sum("revenue").alias("money")).collect()
    expected = fact.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert {r["level"]: (r["n"], r["money"]) for r in totals} == dict.fromkeys(["country", "state", "city"], tuple(expected))
    by_country = fact.groupBy(F.trunc("transaction_date", "month").alias("month"), "country").agg(F.count_distinct("customer_id").alias("unique_customers"))
    got = report.filter("level = 'country'").select(by_country.columns)
    assert got.exceptAll(by_country).isEmpty() and by_country.exceptAll(got).isEmpty()


def test_replaced_files_are_kept_and_not_read(spark, scratch):
    path, work = f"{scratch}/table", f"{scratch}/parts"
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    for rows in ([(1, days[0]), (2, days[1])], [(3, days[0])]):
        replace_partitions_from(spark, path, spark.createDataFrame(rows, "id int, day date"), F.lit(True), ["day"], work)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(3, days[0])]
    files = spark.read.option("recursiveFileLookup", "true").parquet(work)
    assert sorted(r["id"] for r in files.collect()) == [1, 2, 3]


def test_stored_rows_are_compressed_tightly(spark):
    assert all(name.endswith(".zstd.parquet") for name in written(spark.range(3), "rows").inputFiles())


def test_a_merge_leaves_the_callers_rows_cached(spark, scratch):
    rows = persist_for_reuse(spark.range(3).selectExpr("id", "id % 2 as part"))
    merge_by_key(spark, f"{scratch}/table", rows, "id", ["part"], f"{scratch}/_staging")
    assert rows.is_cached and rows.storageLevel.useMemory
    rows.unpersist()
