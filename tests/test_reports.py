"""Reports over the raw table, marts and audit log, each against a plain-Python
computation of the same figures on the odd-rows tables and on sf0.01."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from conftest import data_root
from ledgerlake.plans import mart_jobs, quality_jobs, raw_jobs, topic_jobs

LOOKBACK_FLOOR = dt.date(2025, 7, 27)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    root = f"{data_root()}/{request.param}"
    rows = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    checked = bf.validated(rows)
    raw = bf.latest_versions(checked)
    return root, checked, raw, bf.enriched(raw)


def _fraud(r) -> bool:
    return r["is_fraud"] == 1


def test_dim_customers(spark, case):
    root, _, _, enriched = case
    groups = defaultdict(list)
    for r in enriched:
        groups[(r["customer_id"], r["customer_name"], r["customer_email"])].append(r)
    got = {(g["customer_id"], g["customer_name"], g["customer_email"]): g for g in mart_jobs.dim_customers(spark, root).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g, n = got[k], len(rs)
        total = sum(r["amount_cents"] for r in rs)
        assert (g["total_transactions"], g["total_spent"]) == (n, total)
        assert g["avg_transaction_amount"] == (total / n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert g["max_transaction_amount"] == max(r["amount_cents"] for r in rs)
        assert g["fraud_count"] == sum(map(_fraud, rs)) and g["has_fraud_history"] == (g["fraud_count"] > 0)
        assert g["successful_count"] == sum(r["is_successful"] for r in rs)
        assert g["success_rate"] == bf.rate(g["successful_count"], n)
        assert g["first_transaction_date"] == min(r["local"] for r in rs)
        assert g["last_transaction_date"] == max(r["local"] for r in rs)


def test_dim_merchants_and_fraud_flags(spark, case):
    root, _, _, enriched = case
    groups = defaultdict(list)
    for r in enriched:
        groups[(r["merchant_id"], r["merchant_name"], r["merchant_category"])].append(r)
    dims = {(g["merchant_id"], g["merchant_name"], g["merchant_category"]): g for g in mart_jobs.dim_merchants(spark, root).collect()}
    flags = {(g["merchant_id"], g["merchant_name"], g["merchant_category"]): g for g in mart_jobs.merchant_fraud_flags(spark, root).collect()}
    assert set(dims) == set(groups) == set(flags)
    for k, rs in groups.items():
        n, fraud = len(rs), sum(map(_fraud, rs))
        assert dims[k]["total_revenue"] == sum(r["amount_cents"] for r in rs)
        assert (dims[k]["fraud_rate"], dims[k]["success_rate"]) == (bf.rate(fraud, n), bf.rate(sum(r["is_successful"] for r in rs), n))
        assert (flags[k]["transactions"], flags[k]["fraud_count"]) == (n, fraud)
        assert flags[k]["flagged"] == (fraud / n > 0.10)


def test_dead_letter_reasons(spark, case):
    root, checked, _, _ = case
    per_day = Counter(r["kafka_timestamp"].date() for r in checked)
    broken = Counter((r["kafka_timestamp"].date(), rule) for r in checked for rule in r["failed_rules"])
    got = {(g["arrival_date"], g["rule"]): g for g in topic_jobs.dead_letter_reasons_daily(spark, root).collect()}
    assert set(got) == set(broken)
    for (d, rule), n in broken.items():
        assert got[(d, rule)]["messages"] == n
        assert math.isclose(got[(d, rule)]["share"], n / per_day[d])


def test_load_quality_metrics(spark, case):
    root, _, raw, _ = case
    days = defaultdict(list)
    for r in raw.values():
        days[(r["year"], r["month"], r["day"])].append(r)
    got = {(g["year"], g["month"], g["day"]): g for g in raw_jobs.load_quality_metrics(spark, root).collect()}
    assert set(got) == set(days)
    for k, rs in days.items():
        fraud = sum(map(_fraud, rs))
        assert (got[k]["rows_loaded"], got[k]["fraud_count"]) == (len(rs), fraud)
        assert got[k]["null_merchant_category"] == sum(r["merchant_category"] is None for r in rs)
        assert got[k]["high_fraud"] == (fraud / len(rs) > 0.10)


def test_future_dated_and_conflicts(spark, case):
    root, _, raw, enriched = case
    ahead = {
        k: r for k, r in raw.items() if (r["local"] - r["kafka_timestamp"]) > dt.timedelta(minutes=5)
    }
    got = {g["transaction_id"]: g for g in raw_jobs.future_dated_events(spark, root).collect()}
    assert set(got) == set(ahead)
    for k, g in got.items():
        assert math.isclose(g["ahead_hours"], (ahead[k]["local"] - ahead[k]["kafka_timestamp"]).total_seconds() / 3600)
    pairs = defaultdict(set)
    rows = Counter()
    for r in enriched:
        if r["customer_id"] is not None:
            pairs[r["customer_id"]].add((r["customer_name"], r["customer_email"]))
            rows[r["customer_id"]] += 1
    expected = {c: (len(p), rows[c]) for c, p in pairs.items() if len(p) >= 2}
    got = {g["customer_id"]: (g["variants"], g["transactions"]) for g in mart_jobs.customer_identity_conflicts(spark, root).collect()}
    assert got == expected


def test_merchant_collisions_and_card_replays(spark, case):
    root, _, raw, _ = case
    merchants = {(r["merchant_name"], r["merchant_category"]) for r in raw.values() if r["merchant_name"] is not None}
    by_id = defaultdict(list)
    for name, cat in merchants:
        key = bf.merchant_id(name, cat if cat is not None else "_dbt_utils_surrogate_key_null_")
        by_id[key].append(f"{name}|{cat if cat is not None else ''}")
    expected = {k: sorted(v) for k, v in by_id.items() if len(v) >= 2}
    got = {g["merchant_id"]: g["names"] for g in mart_jobs.merchant_key_collisions(spark, root).collect()}
    assert got == expected
    content = defaultdict(list)
    for r in raw.values():
        tid = r["transaction_id"]
        parts = tid.split("_")
        if len(parts) == 3 and parts[0] == "TXN" and parts[1].isascii() and parts[1].isdigit() and parts[2].isascii() and parts[2].isdigit():
            content[tuple(r[f] for f in bf.EVENT_FIELDS if f != "transaction_id")].append(tid)
    expected = {min(ids): len(ids) for ids in content.values() if len(ids) >= 2}
    got = {g["min_transaction_id"]: g["ids"] for g in raw_jobs.card_replay_duplicates(spark, root).collect()}
    assert got == expected


def test_constraint_rejects_lookback_and_currency(spark, case):
    root, checked, _, enriched = case
    expected = Counter()
    for r in checked:
        a = r["amount"]
        if a is None or (not math.isnan(a) and a <= 0):
            expected[(r["kafka_partition"], r["kafka_offset"], "non_positive_amount")] += 1
        if r["customer_id"] is None:
            expected[(r["kafka_partition"], r["kafka_offset"], "null_customer")] += 1
    got = Counter((g["kafka_partition"], g["kafka_offset"], g["rule"]) for g in topic_jobs.load_constraint_rejects(spark, root).collect())
    assert got == expected
    recent = {r["transaction_id"] for r in enriched if r["transaction_date"] >= LOOKBACK_FLOOR}
    assert {g["transaction_id"] for g in mart_jobs.lookback_window(spark, root).collect()} == recent
    cur = defaultdict(lambda: [0, Decimal("0.00")])
    for r in enriched:
        c = cur[(r["transaction_date"], r["currency"])]
        c[0] += 1
        c[1] += r["amount_cents"]
    got = {(g["transaction_date"], g["currency"]): [g["total_transactions"], g["total_revenue"]] for g in mart_jobs.daily_revenue_by_currency(spark, root).collect()}
    assert got == {k: v for k, v in cur.items()}


def test_duplicates_approx_counts_and_cursors(spark, case):
    root, checked, _, enriched = case
    valid = [r for r in checked if r["is_valid"]]
    ids = Counter(r["transaction_id"] for r in valid)
    got = {g["value"]: g["copies"] for g in quality_jobs.check_unique(spark, root).collect()}
    assert got == {k: n for k, n in ids.items() if n >= 2}
    exact = defaultdict(set)
    for r in enriched:
        exact[r["transaction_date"]].add(r["customer_id"])
    for g in mart_jobs.approx_daily_unique_counts(spark, root).collect():
        n = len(exact[g["transaction_date"]])
        assert abs(g["approx_customers"] - n) <= 0.05 * n
    top = max((r["year"], r["month"], r["day"]) for r in valid)
    g = raw_jobs.latest_partition(spark, root).first()
    assert (g["year"], g["month"], g["day"]) == top
    fresh = quality_jobs.freshness_check(spark, root).first()
    newest = max(r["kafka_timestamp"] for r in valid)
    assert fresh["newest_arrival"] == newest
    assert math.isclose(fresh["age_seconds"], (dt.datetime(2025, 8, 20) - newest).total_seconds())
    assert fresh["fresh"] is (fresh["age_seconds"] <= 7200)


def test_strict_cursor_filter(spark, case):
    root, checked, _, _ = case
    audit = pq.read_table(f"{root}/load_audit.parquet").to_pylist()
    ok = [a for a in audit if a["status"] == "SUCCESS" and a["table_name"] == "raw_transactions"]
    top = max(ok, key=lambda a: a["id"]) if ok else None
    cursor = None
    if top and None not in (top["last_loaded_year"], top["last_loaded_month"], top["last_loaded_day"]):
        cursor = dt.date(top["last_loaded_year"], top["last_loaded_month"], top["last_loaded_day"])
    expected = Counter(
        (r["transaction_id"], r["kafka_partition"], r["kafka_offset"])
        for r in checked
        if r["is_valid"] and (cursor is None or dt.date(r["year"], r["month"], r["day"]) > cursor)
    )
    got = Counter((g["transaction_id"], g["kafka_partition"], g["kafka_offset"]) for g in raw_jobs.strict_cursor_filter(spark, root).collect())
    assert got == expected
