"""Physical plans: pruning reaches the lake scan, the newest-version filter runs
map-side, the payload is decoded once, and no Python runs per row."""

from __future__ import annotations

import datetime as dt

from conftest import data_root
from ledgerlake.operators.cursor import partitions_after
from ledgerlake.plans import mart_jobs, raw_jobs, topic_jobs
from ledgerlake.plans.stream_jobs import ingest_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_cursor_prunes_lake_partitions(spark, scratch):
    root = f"{data_root()}/sf0.001"
    lake = ingest_topic(spark, f"{root}/txn_messages.parquet", f"{scratch}/lake")
    bronze = spark.read.parquet(lake.bronze)
    after = partitions_after(bronze, dt.date(2025, 7, 1))
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan.split("PartitionFilters: [", 1)[1]
    assert after.count() == bronze.filter("make_date(year, month, day) > date'2025-07-01'").count()


def test_newest_version_is_limited_before_the_shuffle(spark):
    df = raw_jobs.latest_transaction_versions(spark, f"{data_root()}/sf0.001")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "WindowGroupLimit" in text and "Partial" in text


def test_payload_decoded_once_per_message(spark):
    df = topic_jobs.validate_transactions(spark, f"{data_root()}/sf0.001").filter("is_valid")
    # The decode itself, and two checks that run only for payloads that look odd.
    assert _plan(df).count("from_json(") == 3


def test_no_python_in_core_plans(spark):
    root = f"{data_root()}/sf0.001"
    for df in (
        mart_jobs.daily_revenue_summary(spark, root),
        mart_jobs.dim_customers(spark, root),
        raw_jobs.latest_transaction_versions(spark, root),
        topic_jobs.dead_letter_reasons_daily(spark, root),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
