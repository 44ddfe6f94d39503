"""Outputs of the stream jobs against plain-Python computations over the odd-rows
topic: minute metrics, dead letters with their payload text, and a replay from
per-partition median offsets."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from conftest import data_root
from ledgerlake.plans import stream_jobs


@pytest.fixture(scope="module")
def odd():
    root = f"{data_root()}/odd"
    rows = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return root, rows, bf.validated(rows)


def test_minute_metrics(spark, odd):
    root, _, checked = odd
    minutes = defaultdict(list)
    for r in checked:
        minutes[r["kafka_timestamp"].strftime("%Y-%m-%d %H:%M")].append(r)
    got = {g["minute"]: g for g in stream_jobs.minute_metrics(spark, root).collect()}
    assert set(got) == set(minutes)
    for m, rs in minutes.items():
        g = got[m]
        amounts = [r["amount"] for r in rs if r["amount"] is not None]
        assert g["total_transactions"] == len(rs)
        assert g["valid_transactions"] == sum(r["is_valid"] for r in rs)
        assert g["invalid_transactions"] == len(rs) - g["valid_transactions"]
        assert g["fraud_transactions"] == sum(r["is_fraud"] == 1 for r in rs)
        assert math.isclose(g["valid_rate"], g["valid_transactions"] / len(rs))
        if not amounts:
            assert g["avg_amount"] is None
            continue
        total = math.fsum(amounts)
        if math.isnan(total):
            assert math.isnan(g["total_amount"])
        else:
            assert math.isclose(g["total_amount"], total, rel_tol=1e-9) or g["total_amount"] == total
            assert math.isclose(g["avg_amount"], total / len(amounts), rel_tol=1e-9) or g["avg_amount"] == total / len(amounts)


def test_dead_letters_keep_payload_and_day(spark, odd):
    root, rows, checked = odd
    expected = {}
    for m, r in zip(rows, checked):
        if not r["is_valid"]:
            text = None if m["value"] is None else bytes(m["value"]).decode("utf-8", errors="replace")
            expected.setdefault((r["kafka_partition"], r["kafka_offset"]), []).append((text, r["failed_rules"], r["year"], r["month"], r["day"]))
    got = defaultdict(list)
    for g in stream_jobs.dead_letter_rows(spark, root).collect():
        assert g["is_valid"] is False
        got[(g["kafka_partition"], g["kafka_offset"])].append((g["raw_value"], g["failed_rules"], g["year"], g["month"], g["day"]))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in expected.items()}


def test_replay_from_median_offsets(spark, odd):
    root, rows, checked = odd
    offsets = defaultdict(set)
    for m in rows:
        offsets[m["partition"]].add(m["offset"])
    start = {}
    for p, vs in offsets.items():
        s = sorted(vs)
        n = len(s)
        start[p] = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) // 2
    expected = sorted(
        (r["kafka_partition"], r["kafka_offset"]) for r in checked if r["is_valid"] and r["kafka_offset"] >= start[r["kafka_partition"]]
    )
    got = sorted((g["kafka_partition"], g["kafka_offset"]) for g in stream_jobs.replay_from_offsets(spark, root).collect())
    assert got == expected
