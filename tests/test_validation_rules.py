"""Validation and decoding on made-up edge messages, each with its expected
broken rules worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ledgerlake.plans import topic_jobs
from topic_builder import event, message, write_topic

OK_TS = "2025-06-03T10:15:30.123456"


def _e(**kw):
    base = event("T", "C", "M", "Food", 10.0, "SUCCESS", "UPI", OK_TS, 0)
    base.update(kw)
    return base


# (payload, expected failed_rules); payloads are invented for the test.
CASES = [
    (_e(), []),
    (_e(amount=0.004), []),
    (_e(customer_id=" "), []),
    (_e(timestamp="2025-06-03T10:15:30Z"), []),
    (_e(timestamp="2025-06-03 10:15:30+05:30"), []),
    (_e(timestamp="2025-06-03T10:15:30.1"), []),
    (_e(amount=99999999.99), []),
    (_e(transaction_id=None), ["missing_transaction_id"]),
    (_e(transaction_id=""), ["missing_transaction_id"]),
    (_e(customer_id=""), ["missing_customer_id"]),
    (_e(timestamp=""), ["missing_timestamp"]),
    (_e(timestamp=None), ["missing_timestamp"]),
    (_e(amount=None), ["missing_amount"]),
    (_e(amount="12.5"), ["missing_amount"]),
    (_e(amount=0), ["non_positive_amount"]),
    (_e(amount=-1.5), ["non_positive_amount"]),
    (_e(amount=float("-inf")), ["non_positive_amount"]),
    (_e(amount=float("nan")), ["amount_out_of_range"]),
    (_e(amount=float("inf")), ["amount_out_of_range"]),
    (_e(amount=1e8), ["amount_out_of_range"]),
    (_e(amount=99999999.995), ["amount_out_of_range"]),
    (_e(timestamp="junk"), ["unparseable_timestamp"]),
    (_e(timestamp="2025-06-31 08:00:00"), ["unparseable_timestamp"]),
    (_e(timestamp="2025-06-03"), ["unparseable_timestamp"]),
    (_e(timestamp=" 2025-06-03 10:15:30"), ["unparseable_timestamp"]),
    (_e(timestamp="2025-06-03T10:15:30.1234567"), ["unparseable_timestamp"]),
    (_e(transaction_id=None, customer_id=None, amount=-1), ["missing_transaction_id", "missing_customer_id", "non_positive_amount"]),
    ("{oops", ["missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount"]),
    ("[1, 2]", ["missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount"]),
    ("null", ["missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount"]),
    ("", ["missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount"]),
    (None, ["missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount"]),
]


@pytest.fixture(scope="module")
def edge_root():
    broker = dt.datetime(2025, 6, 3, 12)
    msgs = [message(0, i, broker, p) for i, (p, _) in enumerate(CASES)]
    # Invalid UTF-8 inside a string field: the bytes become U+FFFD and the row is valid.
    raw = ('{"transaction_id": "T", "customer_id": "C\xff", "amount": 5.0, "timestamp": "%s"}' % OK_TS).encode("latin-1")
    msgs.append(message(0, len(CASES), broker, raw))
    return write_topic(tempfile.mkdtemp(prefix="edge-"), msgs)


def test_rules_per_case(spark, edge_root):
    got = {r["kafka_offset"]: r for r in topic_jobs.validate_transactions(spark, edge_root).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i]["failed_rules"] == expected, (i, CASES[i][0])
        assert got[i]["is_valid"] == (expected == [])
    bad_bytes = got[len(CASES)]
    assert bad_bytes["customer_id"] == "C�" and bad_bytes["is_valid"]


def test_partitions_ignore_zone_suffix(spark, edge_root):
    got = {r["kafka_offset"]: r for r in topic_jobs.add_event_partitions(spark, edge_root).collect()}
    zoned = got[4]
    assert (zoned["year"], zoned["month"], zoned["day"], zoned["hour"]) == (2025, 6, 3, 10)
    assert zoned["processing_date"] == dt.datetime(2025, 6, 3, 10, 15, 30)
    assert got[22]["year"] is None and got[22]["processing_date"] is None


# Fields of the wrong JSON type, each made up for the test.
WRONG_TYPES = [
    '{"customer_id": 123, "amount": 5}',
    '{"customer_id": true, "city": "x"}',
    '{"customer_id": {"a": 1}}',
    '{"customer_id": [1, 2]}',
    '{"customer_id": NaN}',
    '{"is_fraud": 1.0}',
    '{"is_fraud": 2147483648}',
    '{"is_fraud": true}',
    '{"is_fraud": "1"}',
    '{"customer_id": null, "amount": -Infinity}',
    '{"amount": true}',
    '{"amount": [1]}',
    '{"amount": 1e400}',
    '{"amount": "NaN"}',
    '{"amount": "Infinity", "city": 5}',
    '{"failure_reason": "x \\"customer_id\\": 5", "customer_id": "C"}',
    '{"customer_id": "C", "amount": 2, "meta": {"customer_id": 7, "amount": "NaN"}}',
    '{"customer\\u005fid": 7, "city": "\\u0050une"}',
    '{"city": "[Pune]", "amount": 2}',
]

# Texts that hold no single JSON object; made up for the test.
NOT_ONE_OBJECT = [
    "{'customer_id': 'C'}",
    '{"customer_id": "C"} tail',
    '{"customer_id": "C"}{"customer_id": "D"}',
    '{"customer_id": "C"}, {"customer_id": "D"}',
    '{"customer_id": "C"}]',
    '{"customer_id": "C"}], [{"customer_id": "D"}',
    '{"customer_id": "C"}}',
    '{"customer_id": "C",}',
    '{"customer_id": "C", "amount": 1',
    '[{"customer_id": "C"}]',
]


def test_wrong_json_types_read_as_null(spark):
    import math

    import brute_force as bf

    msgs = [message(0, i, dt.datetime(2025, 6, 3), p) for i, p in enumerate(WRONG_TYPES)]
    root = write_topic(tempfile.mkdtemp(prefix="types-"), msgs)
    got = {r["kafka_offset"]: r for r in topic_jobs.parse_events(spark, root).collect()}
    for e in bf.validated([{**m, "timestamp": m["timestamp"].replace(tzinfo=None)} for m in msgs]):
        g = got[e["kafka_offset"]]
        for f in bf.EVENT_FIELDS:
            a, b = g[f], e[f]
            same = a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
            assert same, (WRONG_TYPES[e["kafka_offset"]], f, a, b)


def test_only_single_objects_are_read(spark):
    msgs = [message(0, i, dt.datetime(2025, 6, 3), p) for i, p in enumerate(NOT_ONE_OBJECT)]
    root = write_topic(tempfile.mkdtemp(prefix="objects-"), msgs)
    for row in topic_jobs.parse_events(spark, root).collect():
        assert row["customer_id"] is None and row["amount"] is None, NOT_ONE_OBJECT[row["kafka_offset"]]
