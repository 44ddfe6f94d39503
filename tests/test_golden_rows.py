"""Six made-up boundary transactions with values worked out by hand: size bands,
time-of-day edges, half-up cents, weekday numbering, null keys and rates."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import pct_rate
from ledgerlake.plans import mart_jobs
from topic_builder import event, message, write_topic

GOLDEN = [
    event("X1", "C1", "Acme", "Food", 99.99, "SUCCESS", "UPI", "2024-01-07T05:59:59", 0),
    event("X2", "C1", "Acme", "Food", 100.00, "FAILED", "Card", "2024-01-07T06:00:00", 0),
    event("X3", "C2", "Acme", "Travel", 1000.00, "PENDING", "NetBanking", "2024-01-07 11:59:59", 1),
    event("X4", "C2", "Bolt", "Bills", 1000.01, "SUCCESS", "Wallet", "2024-01-07T12:00:00.123456", 0),
    event("X5", "C3", "Bolt", None, 99.999, "SUCCESS", "Cash", "2024-01-08T17:59:59", None),
    event("X6", "C3", None, "Food", 1.005, None, "Card", "2024-01-08T18:00:00", 1),
]


@pytest.fixture(scope="module")
def golden_root():
    broker = dt.datetime(2024, 1, 9)
    msgs = [message(0, i, broker + dt.timedelta(seconds=i), e) for i, e in enumerate(GOLDEN)]
    return write_topic(tempfile.mkdtemp(prefix="golden-"), msgs)


def test_enriched_boundaries(spark, golden_root):
    rows = {r["transaction_id"]: r for r in mart_jobs.enrich_transactions(spark, golden_root).collect()}
    staged = {r["transaction_id"]: r for r in mart_jobs.stage_transactions(spark, golden_root).collect()}
    expect = {
        "X1": (Decimal("99.99"), "small", "night", 0),
        "X2": (Decimal("100.00"), "medium", "morning", 0),
        "X3": (Decimal("1000.00"), "medium", "morning", 0),
        "X4": (Decimal("1000.01"), "large", "afternoon", 0),
        "X5": (Decimal("100.00"), "small", "afternoon", 1),
        "X6": (Decimal("1.01"), "small", "evening", 1),
    }
    for tid, (amount, size, tod, dow) in expect.items():
        assert rows[tid]["amount"] == amount
        assert staged[tid]["transaction_size"] == size
        assert rows[tid]["time_of_day"] == tod
        assert rows[tid]["day_of_week"] == dow
    assert rows["X1"]["merchant_id"] == "d29ea3aa65ab2c69559bfc9297497c43"
    assert rows["X5"]["merchant_id"] is None and rows["X6"]["merchant_id"] is None


def test_daily_summary_golden(spark, golden_root):
    got = {r["transaction_date"]: r for r in mart_jobs.daily_revenue_summary(spark, golden_root).collect()}
    d7, d8 = got[dt.date(2024, 1, 7)], got[dt.date(2024, 1, 8)]
    assert (d7["total_transactions"], d7["unique_customers"], d7["unique_merchants"]) == (4, 2, 3)
    assert d7["total_revenue"] == Decimal("2200.00") and d7["avg_transaction_amount"] == Decimal("550.000000")
    assert (d7["min_transaction_amount"], d7["max_transaction_amount"]) == (Decimal("99.99"), Decimal("1000.01"))
    assert (d7["successful_transactions"], d7["failed_transactions"], d7["success_rate"]) == (2, 2, Decimal("50.00"))
    assert (d7["fraud_transactions"], d7["fraud_amount"], d7["fraud_rate"]) == (1, Decimal("1000.00"), Decimal("25.00"))
    assert (d7["upi_count"], d7["card_count"], d7["netbanking_count"], d7["wallet_count"]) == (1, 1, 1, 1)
    assert (d8["total_transactions"], d8["unique_customers"], d8["unique_merchants"]) == (2, 1, 0)
    assert d8["total_revenue"] == Decimal("101.01") and d8["avg_transaction_amount"] == Decimal("50.505000")
    assert (d8["successful_transactions"], d8["failed_transactions"], d8["success_rate"]) == (1, 1, Decimal("50.00"))
    assert (d8["fraud_transactions"], d8["fraud_amount"], d8["fraud_rate"]) == (1, Decimal("1.01"), Decimal("50.00"))
    assert (d8["upi_count"], d8["card_count"], d8["netbanking_count"], d8["wallet_count"]) == (0, 1, 0, 0)


def test_customers_and_merchants_golden(spark, golden_root):
    customers = {r["customer_id"]: r for r in mart_jobs.dim_customers(spark, golden_root).collect()}
    assert {c: r["total_spent"] for c, r in customers.items()} == {
        "C1": Decimal("199.99"), "C2": Decimal("2000.01"), "C3": Decimal("101.01")
    }
    assert all(r["success_rate"] == Decimal("50.00") for r in customers.values())
    assert {c for c, r in customers.items() if r["has_fraud_history"]} == {"C2", "C3"}
    merchants = mart_jobs.stage_merchants(spark, golden_root).collect()
    by_pair = {(r["merchant_name"], r["merchant_category"]): r["merchant_id"] for r in merchants}
    assert by_pair[("Bolt", None)] == "6b3bb205e5434d04fc2bd605fed43322"
    assert len(merchants) == 4
    dims = mart_jobs.dim_merchants(spark, golden_root).collect()
    assert sorted(r["total_transactions"] for r in dims) == [1, 1, 1, 1, 2]


def test_not_null_check_finds_null_merchant_rows(spark, golden_root):
    got = {r["transaction_id"] for r in mart_jobs.check_not_null(spark, golden_root).collect()}
    assert got == {"X5", "X6"}
    assert mart_jobs.check_relationship(spark, golden_root).count() == 0


def test_rate_rounds_exact_quotient(spark):
    row = spark.range(1).select(pct_rate(F.lit(23), F.lit(160)).alias("r")).first()
    assert row["r"] == Decimal("14.38")
