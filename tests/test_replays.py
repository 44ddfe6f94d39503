"""The closed-form replays of the nightly loaders against literal day-by-day
loops in plain Python over the odd-rows topic."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from conftest import data_root
from ledgerlake.operators import incremental
from ledgerlake.operators.ingest import valid_events
from ledgerlake.plans.inputs import load_messages

FIRST, LAST = dt.date(2025, 6, 1), dt.date(2025, 8, 20)


def _days():
    d = FIRST
    while d <= LAST:
        yield d
        d += dt.timedelta(days=1)


@pytest.fixture(scope="module")
def odd_rows():
    root = f"{data_root()}/odd"
    rows = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return root, bf.validated(rows)


def test_incremental_fact_replay_equals_nightly_loop(spark, odd_rows):
    root, rows = odd_rows
    valid = [r for r in rows if r["is_valid"]]
    fact: dict[str, dict] = {}
    for d in _days():
        cutoff = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        visible = [r for r in valid if r["kafka_timestamp"] < cutoff]
        enriched = bf.enriched(bf.latest_versions(visible))
        if d == FIRST:
            fact = {r["transaction_id"]: r for r in enriched}
        else:
            for r in enriched:
                if r["transaction_date"] >= d - dt.timedelta(days=3):
                    fact[r["transaction_id"]] = r
    got = incremental.incremental_fact_replay(valid_events(load_messages(spark, root)), FIRST, LAST).collect()
    assert {g["transaction_id"] for g in got} == set(fact)
    for g in got:
        m = fact[g["transaction_id"]]
        assert (g["transaction_date"], g["is_successful"], g["amount"]) == (
            m["transaction_date"], m["is_successful"], m["amount_cents"]
        ), g["transaction_id"]


def test_strict_cursor_replay_equals_run_loop(spark, odd_rows):
    root, rows = odd_rows
    valid = [r for r in rows if r["is_valid"]]
    cursor = None
    expected = set()
    for d in _days():
        start = dt.datetime.combine(d, dt.time(2, 0))
        visible = [r for r in valid if r["kafka_timestamp"] < start]
        new = [r for r in visible if cursor is None or dt.date(r["year"], r["month"], r["day"]) > cursor]
        if new:
            expected |= {(d, r["transaction_id"]) for r in new}
            cursor = max(dt.date(r["year"], r["month"], r["day"]) for r in new)
    got = incremental.strict_cursor_replay(valid_events(load_messages(spark, root)), FIRST, LAST).collect()
    assert {(g["run_date"], g["transaction_id"]) for g in got} == expected
