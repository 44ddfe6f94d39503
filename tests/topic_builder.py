"""Builds small topic tables for tests from event dicts (all made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

ENVELOPE = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("value", pa.binary()),
    ]
)


def event(tid, cust, merchant, category, amount, status, method, ts, fraud, **extra) -> dict:
    e = {
        "transaction_id": tid,
        "customer_id": cust,
        "customer_name": f"Name {cust}",
        "customer_email": f"{cust}@example.com",
        "merchant_name": merchant,
        "merchant_category": category,
        "amount": amount,
        "payment_method": method,
        "status": status,
        "failure_reason": None,
        "timestamp": ts,
        "city": "City",
        "state": "State",
        "country": "India",
        "currency": "INR",
        "device_type": "Mobile",
        "ip_address": "10.0.0.1",
        "is_fraud": fraud,
    }
    e.update(extra)
    return e


def message(partition: int, offset: int, broker: dt.datetime, payload) -> dict:
    if isinstance(payload, dict):
        value = json.dumps(payload).encode()
    elif isinstance(payload, str):
        value = payload.encode()
    else:
        value = payload
    return {
        "topic": "transactions",
        "partition": partition,
        "offset": offset,
        "timestamp": broker.replace(tzinfo=dt.timezone.utc),
        "value": value,
    }


def write_topic(folder: str, messages: list[dict], name: str = "txn_messages.parquet") -> str:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    pq.write_table(pa.Table.from_pylist(messages, schema=ENVELOPE), path)
    return folder
