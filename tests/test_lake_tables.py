"""Stored-table operations: key merges that move rows between partitions, drop
emptied partitions and repeat safely; the incremental loader; lake statistics."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlake.operators.versions import latest_transaction_versions
from ledgerlake.plans.inputs import load_messages
from ledgerlake.plans.lake_jobs import loader_tables
from ledgerlake.plans.loader import append_audit, incremental_load, insert_new_into, load_batch
from ledgerlake.plans.stream_jobs import ingest_topic, lake_schema
from ledgerlake.schemas import AUDIT_SCHEMA
from ledgerlake.sources.lake import lake_presence, merge_by_key, read_table, table_name, write_partitioned

D = [dt.date(2025, 7, d) for d in range(1, 7)]


def _table(spark, rows):
    return spark.createDataFrame(rows, "id string, d date, v int, ts int")


def test_merge_moves_keys_and_drops_emptied_partitions(spark, scratch):
    path, work = f"{scratch}/t", f"{scratch}/_w"
    write_partitioned(_table(spark, [("A", D[0], 1, 1), ("B", D[0], 1, 1), ("C", D[1], 1, 1), ("E", D[3], 1, 1)]), path, ["d"])
    updates = _table(spark, [("A", D[2], 2, 2), ("C", D[1], 2, 2), ("E", D[4], 2, 2), ("N", D[5], 2, 2)])
    merge_by_key(spark, path, updates, "id", ["d"], work)
    expected = {("A", D[2], 2), ("B", D[0], 1), ("C", D[1], 2), ("E", D[4], 2), ("N", D[5], 2)}
    got = {(r["id"], r["d"], r["v"]) for r in read_table(spark, path).collect()}
    assert got == expected
    assert f"d={D[3].isoformat()}" not in {r[0] for r in spark.sql(f"SHOW PARTITIONS {table_name(path)}").collect()}
    merge_by_key(spark, path, updates, "id", ["d"], work)
    assert {(r["id"], r["d"], r["v"]) for r in read_table(spark, path).collect()} == expected


def test_merge_with_version_order_ignores_older_updates(spark, scratch):
    path, work = f"{scratch}/t", f"{scratch}/_w"
    write_partitioned(_table(spark, [("A", D[0], 5, 5), ("B", D[0], 1, 1)]), path, ["d"])
    updates = _table(spark, [("A", D[1], 4, 4), ("B", D[1], 2, 2)])
    merge_by_key(spark, path, updates, "id", ["d"], work, newer_first=["ts"])
    got = {(r["id"], r["d"], r["v"]) for r in read_table(spark, path).collect()}
    assert got == {("A", D[0], 5), ("B", D[1], 2)}


def test_loader_over_split_bronze_equals_latest_versions(spark, scratch):
    root = f"{data_root()}/odd"
    table = pq.read_table(f"{root}/txn_messages.parquet")
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    tables = None
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{topic}/part-{i}.parquet")
        lake = ingest_topic(spark, topic, f"{scratch}/lake")
        tables = tables or loader_tables(scratch, lake.bronze)
        incremental_load(spark, tables, lake_schema(spark, root, "bronze"))
    incremental_load(spark, tables, lake_schema(spark, root, "bronze"))
    raw = read_table(spark, tables.raw)
    expected = latest_transaction_versions(load_messages(spark, root))
    cols = ["transaction_id", "status", "kafka_timestamp", "kafka_partition", "kafka_offset", "year", "month", "day"]
    assert raw.count() == expected.count()
    assert raw.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(tables.audit).orderBy("id").collect()
    assert [r["status"] for r in audit] == ["SUCCESS"] * 4
    assert audit[-1]["rows_loaded"] == 0 and audit[-1]["last_loaded_year"] is None
    assert all(r["duration_seconds"] > 0 for r in audit)


def test_replayed_batch_and_audit_are_idempotent(spark, scratch):
    root = f"{data_root()}/sf0.001"
    lake = ingest_topic(spark, f"{root}/txn_messages.parquet", f"{scratch}/lake")
    tables = loader_tables(scratch, lake.bronze)
    batch = spark.read.parquet(lake.bronze)
    first = load_batch(spark, tables, batch)
    append_audit(spark, tables, "batch-0", first, "SUCCESS", 1.0)
    before = read_table(spark, tables.raw).collect()
    again = load_batch(spark, tables, batch)
    append_audit(spark, tables, "batch-0", again, "SUCCESS", 1.0)
    after = read_table(spark, tables.raw).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert spark.read.parquet(tables.audit).count() == 1


def test_failed_run_is_audited(spark, scratch, monkeypatch):
    from ledgerlake.plans import loader

    root = f"{data_root()}/sf0.001"
    lake = ingest_topic(spark, f"{root}/txn_messages.parquet", f"{scratch}/lake")
    tables = loader_tables(scratch, lake.bronze)

    def broken(*_args, **_kwargs):
        # The failure is made up for the test.
        raise RuntimeError("warehouse unavailable")

    monkeypatch.setattr(loader, "load_batch", broken)
    with pytest.raises(Exception):
        incremental_load(spark, tables, lake_schema(spark, root, "bronze"))
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(tables.audit).collect()
    assert len(audit) == 1 and audit[0]["status"] == "FAILED"
    assert "warehouse unavailable" in audit[0]["error_message"]


def test_insert_only_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    _table(spark, [("A", D[0], 1, 1)]).write.parquet(path)
    incoming = _table(spark, [("A", D[0], 9, 9), ("B", D[1], 2, 2)])
    assert insert_new_into(spark, path, incoming, "id") == 1
    assert insert_new_into(spark, path, incoming, "id") == 0
    got = {(r["id"], r["v"]) for r in spark.read.parquet(path).collect()}
    assert got == {("A", 1), ("B", 2)}


def test_insert_only_load_into_a_merged_table(spark, scratch):
    path = f"{scratch}/t"
    merge_by_key(spark, path, _table(spark, [("A", D[0], 1, 1)]), "id", ["d"], f"{scratch}/_w")
    incoming = _table(spark, [("A", D[0], 9, 9), ("B", D[0], 2, 2), ("C", D[1], 3, 3)])
    assert insert_new_into(spark, path, incoming, "id") == 2
    assert insert_new_into(spark, path, incoming, "id") == 0
    assert {(r["id"], r["v"]) for r in read_table(spark, path).collect()} == {("A", 1), ("B", 2), ("C", 3)}


def test_rows_without_a_partition_value_are_merged(spark, scratch):
    path = f"{scratch}/t"
    for version in (1, 2):
        merge_by_key(spark, path, _table(spark, [("A", None, version, 1), ("it's", D[0], version, 1)]), "id", ["d"], f"{scratch}/_w")
        assert {(r["id"], r["d"], r["v"]) for r in read_table(spark, path).collect()} == {("A", None, version), ("it's", D[0], version)}


def test_presence_ignores_uncommitted_files(spark, scratch):
    root = f"{data_root()}/sf0.001"
    assert lake_presence(spark, f"{scratch}/missing").first()["passed"] is False
    lake = ingest_topic(spark, f"{root}/txn_messages.parquet", f"{scratch}/lake")
    before = lake_presence(spark, lake.bronze).first()
    day = next(p for p in sorted(os.listdir(lake.bronze)) if p.startswith("year=2025"))
    month = next(p for p in sorted(os.listdir(f"{lake.bronze}/{day}")) if p.startswith("month="))
    folder = f"{lake.bronze}/{day}/{month}"
    sub = next(p for p in sorted(os.listdir(folder)) if p.startswith("day="))
    committed = next(p for p in os.listdir(f"{folder}/{sub}") if p.endswith(".parquet"))
    # A data file no micro-batch committed, as a crashed writer would leave it.
    pq.write_table(pq.read_table(f"{folder}/{sub}/{committed}"), f"{folder}/{sub}/uncommitted.parquet")
    after = lake_presence(spark, lake.bronze).first()
    assert before["rows"] == after["rows"] > 0 and after["passed"]
    assert spark.read.parquet(lake.bronze).filter(F.col("year").isNull()).count() == 0


def test_rebuild_of_a_range_with_no_rows_drops_it(spark, scratch):
    from ledgerlake.sources.lake import replace_partitions_from

    path, work = f"{scratch}/t", f"{scratch}/_w"
    write_partitioned(_table(spark, [("A", D[0], 1, 1), ("B", D[1], 1, 1)]), path, ["d"])
    empty = _table(spark, [("Z", D[5], 1, 1)])
    in_range = F.col("d") == F.lit(D[0])
    replace_partitions_from(spark, path, empty, in_range, ["d"], work)
    assert {r["id"] for r in read_table(spark, path).collect()} == {"B"}
