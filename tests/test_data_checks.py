"""Each declared data test finds a fault planted for it in small made-up tables,
and passes on clean ones."""

from __future__ import annotations

import pytest

from ledgerlake.operators.quality import CheckFailed, assert_checks_pass, check_relationship, check_unique, run_checks

RAW = "transaction_id string, customer_id string, amount double"
FACT = "transaction_id string, amount double, merchant_id string"
DIM = "merchant_id string"


def _tables(spark, raw, fact, dim):
    return {
        "raw": spark.createDataFrame(raw, RAW),
        "fact": spark.createDataFrame(fact, FACT),
        "dim_merchants": spark.createDataFrame(dim, DIM),
    }


def test_clean_tables_pass(spark):
    t = _tables(spark, [("a", "c", 1.0), ("b", "c", 2.0)], [("a", 1.0, "m1"), ("b", 2.0, "m2")], [("m1",), ("m2",)])
    rows = run_checks(t).collect()
    assert len(rows) == 9 and all(r["passed"] for r in rows)
    assert_checks_pass(run_checks(t))


def test_each_check_finds_its_fault(spark):
    raw = [("a", "c", 1.0), ("a", "c", 1.0), (None, "c", 1.0), ("d", None, 1.0), ("e", "c", None)]
    fact = [("a", 1.0, "m1"), ("a", 1.0, "m1"), ("a", 1.0, "m1"), (None, 1.0, "m1"), ("f", None, "m1"), ("g", 1.0, None), ("h", 1.0, "zz")]
    got = {r["check_name"]: r["violations"] for r in run_checks(_tables(spark, raw, fact, [("m1",)])).collect()}
    assert got == {
        "source_not_null_transaction_id": 1,
        "source_unique_transaction_id": 1,
        "source_not_null_customer_id": 1,
        "source_not_null_amount": 1,
        "fact_not_null_transaction_id": 1,
        "fact_unique_transaction_id": 1,
        "fact_not_null_amount": 1,
        "fact_not_null_merchant_id": 1,
        "fact_relationship_merchant_id": 1,
    }
    with pytest.raises(CheckFailed):
        assert_checks_pass(run_checks(_tables(spark, raw, fact, [("m1",)])))


def test_unique_and_relationship_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert {(r["value"], r["copies"]) for r in check_unique(df, "v").collect()} == {("a", 3)}
    child = spark.createDataFrame([("x", "m1"), ("y", "m9"), ("z", None)], "id string, m string")
    parent = spark.createDataFrame([("m1",), (None,)], "m string")
    assert [r["id"] for r in check_relationship(child, "m", parent, "m").collect()] == ["y"]
