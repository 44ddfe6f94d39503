"""The decode -> validate -> raw -> staged -> enriched -> marts chain, checked
against the plain-Python model on the odd-rows tables and on the smallest scale."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from conftest import data_root
from ledgerlake.plans import mart_jobs, raw_jobs, topic_jobs


def _messages(root: str) -> list[dict]:
    rows = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    for r in rows:
        # Spark returns instants as naive UTC datetimes in this UTC session.
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def case(request):
    root = f"{data_root()}/{request.param}"
    rows = bf.validated(_messages(root))
    return root, rows


def test_parse_and_validate_match_model(spark, case):
    root, expected = case
    got = topic_jobs.validate_transactions(spark, root).collect()
    assert len(got) == len(expected)

    def key(r):
        return (r["kafka_partition"], r["kafka_offset"])

    exp_by = {}
    for e in expected:
        exp_by.setdefault(key(e), []).append(e)
    for g in got:
        candidates = exp_by[key(g)]
        assert any(
            all(_same(g[f], e[f]) for f in bf.EVENT_FIELDS) and g["failed_rules"] == e["failed_rules"]
            for e in candidates
        ), (g, candidates)
        assert g["is_valid"] == (g["failed_rules"] == [])
        assert (g["error_reason"] is None) == g["is_valid"]


def test_every_message_lands_once(spark, case):
    root, expected = case
    checked = topic_jobs.validate_transactions(spark, root)
    n_valid = checked.filter("is_valid").count()
    n_invalid = checked.filter("not is_valid").count()
    assert n_valid + n_invalid == len(expected)
    assert n_valid == sum(1 for e in expected if e["is_valid"])


def test_event_partitions_match_model(spark, case):
    root, expected = case
    got = topic_jobs.add_event_partitions(spark, root).collect()
    exp = {(e["kafka_partition"], e["kafka_offset"]): (e["year"], e["month"], e["day"], e["hour"]) for e in expected}
    for g in got:
        assert (g["year"], g["month"], g["day"], g["hour"]) == exp[(g["kafka_partition"], g["kafka_offset"])]
        if g["year"] is not None:
            assert g["processing_date"].year == g["year"] and g["processing_date"].hour == g["hour"]


def test_latest_versions_match_model(spark, case):
    root, expected = case
    model = bf.latest_versions(expected)
    got = {r["transaction_id"]: r for r in raw_jobs.latest_transaction_versions(spark, root).collect()}
    assert set(got) == set(model)
    for tid, r in got.items():
        m = model[tid]
        assert (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]) == (
            m["kafka_timestamp"], m["kafka_partition"], m["kafka_offset"]
        )
        assert r["status"] == m["status"]


def test_dedup_keeps_one_valid_copy_per_id(spark, case):
    root, expected = case
    valid = {(e["transaction_id"], e["kafka_partition"], e["kafka_offset"]) for e in expected if e["is_valid"]}
    got = raw_jobs.dedup_transactions(spark, root).collect()
    ids = [r["transaction_id"] for r in got]
    assert len(ids) == len(set(ids)) == len({v[0] for v in valid})
    for r in got:
        assert (r["transaction_id"], r["kafka_partition"], r["kafka_offset"]) in valid


def test_enriched_matches_model(spark, case):
    root, expected = case
    model = {r["transaction_id"]: r for r in bf.enriched(bf.latest_versions(expected))}
    got = mart_jobs.enrich_transactions(spark, root).collect()
    assert len(got) == len(model)
    for g in got:
        m = model[g["transaction_id"]]
        assert g["amount"] == m["amount_cents"]
        assert g["merchant_id"] == m["merchant_id"]
        assert g["transaction_date"] == m["transaction_date"]
        assert g["day_of_week"] == m["day_of_week"]
        assert g["time_of_day"] == m["time_of_day"]
        assert g["is_successful"] == m["is_successful"]


def test_daily_summary_matches_model(spark, case):
    root, expected = case
    model = bf.daily_summary(bf.enriched(bf.latest_versions(expected)))
    got = mart_jobs.daily_revenue_summary(spark, root).collect()
    assert [r["transaction_date"] for r in got] == sorted(model)
    for g in got:
        m = model[g["transaction_date"]]
        for k, v in m.items():
            assert g[k] == v, (g["transaction_date"], k, g[k], v)


def test_marts_reconcile(spark, case):
    root, _ = case
    from ledgerlake.plans import quality_jobs

    rows = quality_jobs.mart_totals_reconcile(spark, root).collect()
    assert len(rows) == 4 and all(r["matches"] for r in rows)
    assert len({(r["transactions"], r["amount"]) for r in rows}) == 1
    assert isinstance(rows[0]["amount"], Decimal)


def test_customer_daily_spend_matches_model(spark, case):
    root, expected = case
    model: dict = {}
    for r in bf.enriched(bf.latest_versions(expected)):
        k = (r["customer_id"], r["transaction_date"])
        n, total, ok, fraud = model.get(k, (0, Decimal("0.00"), 0, 0))
        model[k] = (n + 1, total + r["amount_cents"], ok + r["is_successful"], fraud + (r["is_fraud"] == 1))
    got = mart_jobs.customer_daily_spend(spark, root).collect()
    assert {
        (g["customer_id"], g["transaction_date"]): (
            g["transactions"], g["total_spent"], g["successful_transactions"], g["fraud_transactions"]
        )
        for g in got
    } == model
