"""The export for outside analysts against a plain-Python version, on the odd tables and on made-up rows."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

import pytest

from conftest import data_root
from ledgerlake.operators.privacy import PLACE, SHARED, pseudonymous_export
from ledgerlake.plans import raw_jobs

SECRET = "made up for this test"


def _expected(rows: list[dict], secret: str) -> set[tuple]:
    places, left = {}, rows
    for parts in (3, 2, 1):
        people = defaultdict(set)
        for row in left:
            people[tuple(row[c] for c in PLACE[:parts])].add(row["customer_id"])
        shared = lambda row: len(people[tuple(row[c] for c in PLACE[:parts])]) >= 5
        places |= {row["transaction_id"]: parts for row in left if shared(row)}
        left = [row for row in left if not shared(row)]
    token = lambda row: hmac.new(secret.encode(), row["customer_id"].encode(), hashlib.sha256).hexdigest()
    told = lambda row: [row[c] if i < places.get(row["transaction_id"], 0) else None for i, c in enumerate(PLACE)]
    return {tuple(map(str, (row["transaction_id"], token(row), *(row[c] for c in SHARED), *told(row), row["is_fraud"]))) for row in rows}


def test_export_of_the_odd_tables(spark):
    root = f"{data_root()}/odd"
    rows = [row.asDict() for row in raw_jobs.latest_transaction_versions(spark, root).collect()]
    spark.conf.set("spark.ledgerlake.export.secret", SECRET)
    try:
        got = [tuple(map(str, row)) for row in raw_jobs.pseudonymous_export(spark, root).collect()]
    finally:
        spark.conf.unset("spark.ledgerlake.export.secret")
    assert len(got) == len(rows) and set(got) == _expected(rows, SECRET)


@pytest.mark.parametrize("secret", [SECRET, "long " * 20])
def test_rare_places_are_pooled(spark, secret):
    homes = [("A", "x", "1")] * 5 + [("A", "x", "2")] * 3 + [("A", "x", None)] * 2 + [("A", "y", "3")] * 4 + [("A", None, None)] + [("B", "z", "4")] * 4 + [(None, None, None)] * 6
    rows = [
        {"transaction_id": f"t{i}", "customer_id": f"c{i}", "country": c, "state": s, "city": t, "amount": 1.5, "is_fraud": 0}
        | dict.fromkeys(["merchant_name", "merchant_category", "status", "timestamp"], "m")
        for i, (c, s, t) in enumerate(homes)
    ]
    schema = ", ".join(f"{c} {'double' if c == 'amount' else 'int' if c == 'is_fraud' else 'string'}" for c in rows[0])
    got = pseudonymous_export(spark.createDataFrame([tuple(r.values()) for r in rows], schema), secret).collect()
    assert {tuple(map(str, row)) for row in got} == _expected(rows, secret)
    shown = {int(r["transaction_id"][1:]): tuple(r[c] for c in PLACE) for r in got}
    assert [shown[i] for i in (0, 5, 8, 10, 14, 15)] == [("A", "x", "1"), ("A", "x", None), ("A", "x", None), ("A", None, None), ("A", None, None), (None, None, None)]
