"""Payment features, compromise points and lost message ranges against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute_force
from conftest import data_root
from ledgerlake.operators.gaps import lost_message_ranges
from ledgerlake.plans import mart_jobs
from topic_builder import event, message, write_topic

DAY, WEEK = dt.timedelta(days=1), dt.timedelta(days=7)


def _payments(root: str) -> list[dict]:
    messages = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    return brute_force.enriched(brute_force.latest_versions(brute_force.validated(messages)))


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    """Made-up payments with equal times, times exactly at the limits and missing values."""
    start, rows = dt.datetime(2025, 6, 1, 12), []
    hours = [0, 0, 1, 24, 24, 25, 48, 168, 168.5, 169, 336, 400, 24 * 30, 24 * 31, 24 * 45]
    for customer in ("a", "b", "A"):
        for i, hour in enumerate(hours):
            shop = [("Shop", "Food"), ("Shop", "Toys"), (None, "Food"), ("Mill", "Food"), ("Mill", None)][(i + len(rows) // 20) % 5]
            fraud = {"a": int(i == 8), "b": None, "A": int(i in (7, 12))}[customer]
            at = (start + dt.timedelta(hours=hour)).isoformat()
            rows.append(event(f"{customer}{i}", customer, *shop, 10.01 + i, "SUCCESS", "UPI", at, fraud, device_type=[None, "Mobile", "Web"][i // 3 % 3]))
    return write_topic(str(tmp_path_factory.mktemp("awkward")), [message(0, i, start, row) for i, row in enumerate(rows)])


@pytest.fixture(params=["odd", "awkward"])
def root(request) -> str:
    return f"{data_root()}/odd" if request.param == "odd" else request.getfixturevalue("awkward")


def test_features(spark, root):
    rows = _payments(root)
    of_customer, of_merchant = defaultdict(list), defaultdict(list)
    for r in rows:
        of_customer[r["customer_id"]].append(r)
        of_merchant[r["merchant_id"]].append(r)
    want = {}
    for r in rows:
        before = [x for x in of_customer[r["customer_id"]] if x["local"] < r["local"]]
        recent = [x for x in before if r["local"] - x["local"] <= DAY]
        shops = {x["merchant_id"] for x in before if r["local"] - x["local"] <= WEEK} - {None}
        known = [x for x in of_merchant[r["merchant_id"]] if r["merchant_id"] and 1 <= (r["transaction_date"] - x["transaction_date"]).days <= 30]
        want[r["transaction_id"]] = (
            len(recent),
            sum((x["amount_cents"] for x in recent), Decimal(0)),
            len(shops),
            (r["local"] - max(x["local"] for x in before)).total_seconds() if before else None,
            all(x["device_type"] != r["device_type"] for x in before),
            pytest.approx(sum(x["is_fraud"] == 1 for x in known) / len(known)) if known else None,
        )
    found = mart_jobs.fraud_features(spark, root).collect()
    assert len(found) == len(want)
    assert {r[0]: tuple(r)[1:] for r in found} == want


def test_compromise_points(spark, root):
    rows = _payments(root)
    first = {}
    for r in rows:
        if r["is_fraud"] == 1:
            first[r["customer_id"]] = min(r["local"], first.get(r["customer_id"], r["local"]))
    visitors, victims = defaultdict(set), defaultdict(set)
    for r in rows:
        customer, fraud = r["customer_id"], first.get(r["customer_id"])
        if r["merchant_name"] is not None and (fraud is None or r["local"] < fraud):
            for place in (("shop", r["merchant_name"]), "all"):
                visitors[place].add(customer)
                if fraud and fraud - r["local"] <= WEEK:
                    victims[place].add(customer)
    usual = len(victims["all"]) / len(visitors["all"])
    want = {}
    for place in visitors.keys() - {"all"}:
        n, hit = len(visitors[place]), len(victims[place])
        want[place[1]] = (n, hit, pytest.approx(hit / n), pytest.approx(hit / n / usual) if usual else None)
    found = mart_jobs.compromise_points(spark, root).collect()
    assert len(found) == len(want) and {r[0]: tuple(r)[1:] for r in found} == want


@pytest.mark.parametrize("block", [1, 3, 1_000_000])
def test_lost_ranges(spark, block):
    at = lambda n: dt.datetime(2025, 6, 1) + dt.timedelta(minutes=n)
    stored = {0: [5, 6, 6, 9, 10, 20], 1: [0, 1, 2], 2: [7], 3: [2, 4]}
    rows = [(p, n, at(n)) for p, offsets in stored.items() for n in offsets]
    found = lost_message_ranges(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp"), block)
    assert sorted(map(tuple, found.collect())) == [(0, 7, 8, 2, at(6), at(9)), (0, 11, 19, 9, at(10), at(20)), (3, 3, 3, 1, at(2), at(4))]
    assert found.filter("false").count() == 0
