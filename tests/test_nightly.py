"""The nightly runner: retries, stopping, and the errors it keeps."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators.order_stats import BUCKET_WIDTH, median_distinct
from ledgerlake.operators.quality import CheckFailed
from ledgerlake.operators.versions import VERSION_ORDER, latest_transaction_versions
from ledgerlake.plans import transform
from ledgerlake.plans.inputs import load_messages
from ledgerlake.plans.lake_jobs import loader_tables
from ledgerlake.plans.nightly import require_fresh_lake, run_steps
from ledgerlake.schemas import PARTITION_COLUMNS
from ledgerlake.sources.lake import merge_by_key, read_table
from topic_builder import event, message, write_topic


def test_errors_are_retried_and_the_last_one_is_kept(spark):
    calls, pauses = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("not yet")

    def broken():
        raise ValueError("no table")

    steps = [("flaky", flaky), ("broken", broken), ("never", flaky)]
    got = [tuple(r) for r in run_steps(spark, steps, retries=2, retry_delay_seconds=300, sleep=pauses.append).collect()]
    assert got == [(1, "flaky", "SUCCESS", None), (2, "broken", "FAILED", "ValueError: no table")]
    assert len(calls) == 3 and pauses == [300] * 4


def test_failed_data_tests_are_named_and_not_retried(spark):
    def tests():
        raise CheckFailed("data tests failed: fact_not_null_amount")

    got = run_steps(spark, [("run_tests", tests)], sleep=lambda _: pytest.fail("retried")).collect()
    assert [(r["status"], r["error"]) for r in got] == [("FAILED", "data tests failed: fact_not_null_amount")]


def test_a_stale_lake_is_reported_before_it_fails_the_run(spark, scratch):
    tables, results = loader_tables(scratch, f"{scratch}/bronze"), f"{scratch}/freshness"
    at = lambda hour: dt.datetime(2025, 6, 1, hour, tzinfo=dt.timezone.utc)
    arrivals = lambda hour, path: spark.createDataFrame([(at(hour),)], "kafka_timestamp timestamp").write.mode("append").parquet(path)
    with pytest.raises(CheckFailed):
        require_fresh_lake(spark, tables, results, at(1))
    arrivals(2, tables.bronze)
    require_fresh_lake(spark, tables, results, at(4))
    with pytest.raises(CheckFailed, match="nothing new"):
        require_fresh_lake(spark, tables, results, at(5))
    # Rows that a batch job landed beside the stream are arrivals as well.
    arrivals(5, tables.landed)
    require_fresh_lake(spark, tables, results, at(6))
    reported = {(r["age_seconds"], r["fresh"]) for r in spark.read.parquet(results).collect()}
    assert reported == {(None, False), (7200.0, True), (10800.0, False), (3600.0, True)}


def test_median_of_distinct_values(spark):
    far = 5 * BUCKET_WIDTH
    groups = {"odd": [3, 1, 1, 2], "even": [1, far + 2], "one": [7, 7], "far": [0, far, far + 1, 2 * far, None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    got = {r["g"]: r["median"] for r in median_distinct(rows, "g", "v").collect()}
    assert got == {"odd": 2, "even": (far + 3) // 2, "one": 7, "far": (2 * far + 1) // 2}


def test_a_later_build_reads_only_recent_days_for_the_fact(spark, scratch, tmp_path, monkeypatch):
    # Made-up payments, one a day from June 1 to 9.
    sent = [
        message(0, day, dt.datetime(2025, 6, day, 12), event(f"T{day}", "C1", "Shop", "Food", 10.0 * day, "SUCCESS", "UPI", f"2025-06-{day:02}T10:00:00", 0))
        for day in range(1, 10)
    ]
    rows = latest_transaction_versions(load_messages(spark, write_topic(str(tmp_path), sent)))
    load = lambda some: merge_by_key(spark, f"{scratch}/raw", some, "transaction_id", PARTITION_COLUMNS, f"{scratch}/_staging", VERSION_ORDER)
    build = lambda day: transform.build_marts(spark, read_table(spark, f"{scratch}/raw"), f"{scratch}/warehouse", dt.date(2025, 6, day))
    load(rows.filter("day < 9"))
    build(8)

    read, merge = [], transform.merge_fact
    monkeypatch.setattr(transform, "merge_fact", lambda spark, path, enriched, *rest: (read.extend(enriched.inputFiles()), merge(spark, path, enriched, *rest)))
    load(rows.filter("day = 9"))
    counts = {r["table_name"]: r["rows"] for r in build(9).collect()}
    assert {int(f.split("/day=")[1].split("/")[0]) for f in read} == {6, 7, 8, 9}
    assert counts["fact_transactions"] == counts["enrich_transactions"] == counts["daily_revenue_summary"] == 9
