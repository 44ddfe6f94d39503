"""Fraud patterns, schema drift, column profiles and card exports against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import brute_force
from conftest import data_root
from ledgerlake.operators.patterns import PATTERN_ATTRIBUTES, fraud_patterns
from ledgerlake.operators.profile import profile_columns
from ledgerlake.plans import mart_jobs, raw_jobs, topic_jobs
from ledgerlake.schemas import CARD_COLUMNS, CARD_SCHEMA
from ledgerlake.sources.card_history import NULL_CELL, read_card_csv, write_card_csv
from topic_builder import message, write_topic

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def messages(odd) -> list[dict]:
    return pq.read_table(f"{odd}/txn_messages.parquet").to_pylist()


def _patterns(rows: list[dict]) -> dict[tuple, tuple]:
    covered, fraud = Counter(), Counter()
    for r in rows:
        items = [f"{a}={r[a]}" for a in PATTERN_ATTRIBUTES if r[a] is not None]
        for size in (1, 2, 3):
            for pattern in combinations(sorted(items), size):
                covered[pattern] += 1
                fraud[pattern] += r["is_fraud"] == 1
    usual = Fraction(sum(r["is_fraud"] == 1 for r in rows), len(rows))
    return {p: (n, fraud[p]) for p, n in covered.items() if fraud[p] and 100 * n >= len(rows) and Fraction(fraud[p], n) >= 2 * usual}


def test_patterns_of_the_odd_tables(spark, odd, messages):
    rows = brute_force.enriched(brute_force.latest_versions(brute_force.validated(messages)))
    found = mart_jobs.fraud_patterns(spark, odd).collect()
    want = _patterns(rows)
    assert want and {tuple(r["pattern"]): (r["transactions"], r["fraud_count"]) for r in found} == want and len(found) == len(want)
    usual = sum(r["is_fraud"] == 1 for r in rows) / len(rows)
    assert all(r["lift"] == pytest.approx(r["fraud_count"] / r["transactions"] / usual) for r in found)


def test_patterns_at_the_limits(spark):
    # Made-up payments: "x" covers exactly 1% and "y" has exactly twice the usual share.
    rows = [("x", "m", 1)] * 2 + [("y", "m", 1)] * 2 + [("y", "m", 0)] * 48 + [(None, "m", None)] * 4 + [("z", None, 0)] * 144
    names = [*PATTERN_ATTRIBUTES[:2], "is_fraud"]
    frame = spark.createDataFrame(rows, "payment_method string, device_type string, is_fraud int")
    want = _patterns([dict.fromkeys(PATTERN_ATTRIBUTES) | dict(zip(names, r)) for r in rows])
    found = fraud_patterns(frame, PATTERN_ATTRIBUTES[:2]).collect()
    assert {tuple(r["pattern"]): (r["transactions"], r["fraud_count"]) for r in found} == want
    assert ("payment_method=x",) in want and ("payment_method=y",) in want
    assert fraud_patterns(frame.limit(0), PATTERN_ATTRIBUTES[:2]).count() == 0


def _drift(messages: list[dict]) -> dict[tuple, tuple]:
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    seen = defaultdict(list)
    for m in messages:
        try:
            found = json.loads(bytes(m["value"] or b"").decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if isinstance(found, dict):
            for name in {*found, *brute_force.EVENT_FIELDS}:
                seen[name, kinds[type(found[name])] if name in found else "absent"].append(m["timestamp"])
    return {key: (len(times), min(times), max(times)) for key, times in seen.items()}


def _drift_rows(rows) -> dict[tuple, tuple]:
    return {(r["field"], r["json_type"]): (r["messages"], r["first_seen"].replace(tzinfo=UTC), r["last_seen"].replace(tzinfo=UTC)) for r in rows}


def test_drift_of_the_odd_tables(spark, odd, messages):
    assert _drift_rows(topic_jobs.message_schema_drift(spark, odd).collect()) == _drift(messages)


def test_drift_of_awkward_messages(spark, tmp_path):
    # Made-up payloads.
    payloads = [
        '{"amount": NaN, "status": {"amount": 1}, "extra": [1, {"a": 2}], "is_fraud": true}', '{"amount": "1", "Amount": -Infinity, "city": null}', "{}", "null", "[{}]",
        '{"amount": 1}{"amount": 2}', '{"amount": 1},{"amount": 2}', "{'amount': 1}", '{"amount": 1}]', '{"amount": 1', "7", "", None, '{"a\\u0062": 1e400, "x": 1}', b"\xff",
    ]
    messages = [message(0, n, dt.datetime(2025, 6, 1, 0, n), payload) for n, payload in enumerate(payloads)]
    rows = topic_jobs.message_schema_drift(spark, write_topic(str(tmp_path), messages)).collect()
    assert _drift_rows(rows) == _drift(messages)
    expected = {(r["field"], r["json_type"]): r["expected"] for r in rows}
    assert expected["amount", "number"] and expected["city", "null"]
    assert not any(expected[key] for key in [("amount", "string"), ("amount", "absent"), ("status", "object"), ("extra", "array"), ("Amount", "number")])


def _check_profile(profile: list, rows: list[dict], fields: list[str], numbers: set[str]) -> None:
    assert sorted(r["field"] for r in profile) == sorted(fields)
    for r in profile:
        values = [row[r["field"]] for row in rows]
        known = [v for v in values if v is not None]
        text, counts = r["field"] not in numbers, Counter(known)
        top = max(counts.values(), default=0)
        blanks = sum(not v.strip(" ") for v in known) if text else 0
        assert (r["rows"], r["nulls"], r["blanks"], r["distinct_values"], r["top_count"]) == (len(values), len(values) - len(known), blanks, len(counts), top), r
        assert r["top_value"] == (min((v for v in counts if counts[v] == top), default=None) if text else None)
        if text or not known:
            assert r["min_number"] is r["max_number"] is r["mean_number"] is r["median_number"] is None
        else:
            assert (r["min_number"], r["max_number"]) == (min(known), max(known)) and r["mean_number"] == pytest.approx(sum(known) / len(known))
            assert max(sum(v < r["median_number"] for v in known), sum(v > r["median_number"] for v in known)) <= 0.51 * len(known)


def test_profile_of_the_odd_tables(spark, odd, messages):
    raw = list(brute_force.latest_versions(brute_force.validated(messages)).values())
    _check_profile(raw_jobs.profile_transactions(spark, odd).collect(), raw, brute_force.EVENT_FIELDS, {"amount", "is_fraud"})


def test_profile_of_small_tables(spark):
    rows = [{"a": "é", "n": 5}, {"a": " ", "n": None}, {"a": "", "n": 5}, {"a": None, "n": 7}, {"a": "é", "n": 7}, {"a": " ", "n": 1}]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "a string, n int")
    _check_profile(profile_columns(frame).collect(), rows, ["a", "n"], {"n"})
    _check_profile(profile_columns(frame.limit(0)).collect(), [], ["a", "n"], {"n"})
    _check_profile(profile_columns(frame.select("a")).collect(), rows, ["a"], set())


def test_card_export_reads_back_as_written(spark, scratch):
    # Made-up cells that are awkward in CSV.
    cells = [None, "", " ", "a\nb", "a\r\nb", "\n", '"', '""', 'a"b', "\\", '\\"', "a\\\nb", "a,b", " a ", "é", "\\N", "null", '"a"']
    rows = [tuple(cells[(i + j) % len(cells)] for j in range(len(CARD_COLUMNS))) for i in range(len(cells))]
    write_card_csv(spark.createDataFrame(rows, CARD_SCHEMA).repartition(2), f"{scratch}/csv")
    assert Counter(map(tuple, read_card_csv(spark, f"{scratch}/csv", NULL_CELL).collect())) == Counter(rows)
    others = Counter(tuple(c or None for c in r) for r in rows)
    spark.createDataFrame(rows, CARD_SCHEMA).write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{scratch}/other")
    assert Counter(map(tuple, read_card_csv(spark, f"{scratch}/other").collect())) == others
