"""Version history, customer resolution and velocity alerts against plain-Python versions, on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force
from conftest import data_root
from ledgerlake.operators.history import as_of, extend_history, transaction_history
from ledgerlake.operators.ingest import valid_events
from ledgerlake.operators.people import resolve_customers
from ledgerlake.plans import raw_jobs, stream_jobs
from ledgerlake.plans.inputs import load_messages
from topic_builder import event, message, write_topic

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def valid(odd) -> list[dict]:
    messages = pq.read_table(f"{odd}/txn_messages.parquet").to_pylist()
    return [r for r in brute_force.validated(messages) if r["is_valid"]]


def _order(row: dict) -> tuple:
    return row["kafka_timestamp"], row["kafka_partition"], row["kafka_offset"]


def _fields(row) -> tuple:
    return tuple(row[f] for f in brute_force.EVENT_FIELDS)


def _utc(instant: dt.datetime | None) -> dt.datetime | None:
    return instant and instant.replace(tzinfo=UTC)


def test_history(spark, odd, valid):
    deliveries = defaultdict(list)
    for row in sorted(valid, key=_order):
        deliveries[row["transaction_id"]].append(row)
    want = set()
    for tid, rows in deliveries.items():
        versions = [r for before, r in zip([None, *rows], rows) if before is None or _fields(before) != _fields(r)]
        for n, (r, after) in enumerate(zip(versions, [*versions[1:], None]), 1):
            want.add((tid, n, r["status"], r["amount"], r["timestamp"], r["kafka_timestamp"], after and after["kafka_timestamp"], after is None))
    got = [(*r[:5], _utc(r[5]), _utc(r[6]), r[7]) for r in raw_jobs.transaction_history(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(version > 1 for _, version, *_ in want)


def test_reading_the_past(spark, odd, valid):
    events = valid_events(load_messages(spark, odd))
    history = transaction_history(events).persist()
    times = sorted({r["kafka_timestamp"] for r in valid})
    for instant in (times[0] - dt.timedelta(seconds=1), times[len(times) // 2], times[-1]):
        then = brute_force.latest_versions([r for r in valid if r["kafka_timestamp"] <= instant])
        found = as_of(history, instant).collect()
        assert len(found) == len(then) and {_fields(r) for r in found} == {_fields(r) for r in then.values()}
    noon = F.lit(times[len(times) // 2])
    early, late = events.filter(F.col("kafka_timestamp") <= noon), events.filter(F.col("kafka_timestamp") > noon)
    extended = extend_history(transaction_history(early), late)
    assert extended.exceptAll(history).isEmpty() and history.exceptAll(extended).isEmpty()


def _people(rows: list[dict]) -> set[tuple]:
    person: dict[str, str] = {}
    holders = defaultdict(set)
    for r in rows:
        if (r["customer_id"] or "").strip(" "):
            person[r["customer_id"]] = r["customer_id"]
            for names in (["customer_email"], ["customer_name", "city", "state"]):
                texts = tuple((r[n] or "").strip(" ").lower() for n in names)
                if all(texts):
                    holders[texts].add(r["customer_id"])
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            least = min(person[i] for i in ids)
            for i in ids:
                changed |= person[i] != least
                person[i] = least
    return {(i, p, sum(q == p for q in person.values())) for i, p in person.items()}


def test_people_of_the_odd_tables(spark, odd, valid):
    want = _people(list(brute_force.latest_versions(valid).values()))
    assert set(map(tuple, raw_jobs.resolve_customers(spark, odd).collect())) == want


def test_people_linked_over_several_ids(spark):
    # Made-up customers: a chain over emails and addresses, one address that very many share, and blanks.
    chain = [("a", "X@m.example ", None, None, None), ("B", "x@M.example", "Ann", "Pune", "MH"), ("c", "", " ANN", "pune ", "mh"), ("d", None, "Ann", "Pune", "")]
    crowd = [(f"k{i}", "info@shop.example", "Name", None, "S") for i in range(500)]
    rows = [*chain, *crowd, ("  ", "x@m.example", None, None, None), (None, "x@m.example", None, None, None), ("e", " ", " ", " ", " "), ("f", " ", " ", " ", " ")]
    names = ["customer_id", "customer_email", "customer_name", "city", "state"]
    random.Random(1).shuffle(rows)
    found = resolve_customers(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)))
    assert set(map(tuple, found.collect())) == _people([dict(zip(names, r)) for r in rows])


def _alerts(valid: list[dict]) -> set[tuple]:
    ids, merchants = defaultdict(set), defaultdict(set)
    for r in valid:
        hour = r["local"].replace(minute=0, second=0, microsecond=0)
        for back in range(3):
            key = r["customer_id"], hour - dt.timedelta(hours=back)
            ids[key].add(r["transaction_id"])
            merchants[key].update([r["merchant_name"]] if r["merchant_name"] is not None else [])
    return {(*key, len(found), len(merchants[key])) for key, found in ids.items() if len(found) >= 3}


def test_velocity_of_the_odd_tables(spark, odd, valid):
    want = _alerts(valid)
    assert want and set(map(tuple, stream_jobs.stream_velocity_alerts(spark, odd).collect())) == want


def test_alerts_come_with_the_third_payment_and_survive_a_stop(spark, scratch, tmp_path):
    # Made-up payments; one is delivered again, one arrives long after its window, one moves to another time.
    pay = lambda n, tid, ts, **extra: message(0, n, dt.datetime(2025, 6, 1, 9), event(tid, "C1", extra.pop("merchant", "M"), "Food", 5.0, "SUCCESS", "UPI", ts, 0, **extra))
    batches = [
        [pay(1, "T1", "2025-06-01T10:00:00"), pay(2, "T1", "2025-06-01T10:00:00"), pay(3, "T2", "2025-06-01T12:59:59.999999", merchant=None)],
        [pay(4, "T3", "2025-06-01 11:00:00", merchant="N")],
        [pay(5, "T1", "2025-06-01T13:00:00"), pay(6, "T4", "2025-06-01T10:30:00")],
    ]
    topic, seen = str(tmp_path / "topic"), []
    for n, batch in enumerate(batches):
        write_topic(topic, batch, f"part-{n}.parquet")
        os.utime(f"{topic}/part-{n}.parquet", (n + 1, n + 1))
        found = stream_jobs.watch_velocity(spark, topic, scratch)
        seen.append({(r["window_start"].hour, r["transactions"], r["merchants"]) for r in found.collect()})
    assert seen == [set(), {(10, 3, 2)}, {(9, 3, 2), (10, 4, 2), (11, 3, 2)}]
