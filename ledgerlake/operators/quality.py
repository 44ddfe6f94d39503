"""Data tests, load-time constraints, load alerts and quality figures.

Each check returns its violating rows (or one summary row) as a DataFrame, so a
check over a large table is a distributed filter or aggregation and only the
verdict reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a gate or data test fails the calling run."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts.

    A grouped count: partial counts are combined map-side, so a value repeated
    in a large share of rows reaches the reducer as one row per map task.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field``.

    Distinct keys are compared first, so the child's rows, many of which may share one
    key, are only joined with the keys that are missing.
    """
    keys = parent.select(F.col(field).alias("_key")).filter(F.col("_key").isNotNull())
    missing = child.select(F.col(column).alias("_key")).filter(F.col("_key").isNotNull()).distinct().join(keys, "_key", "left_anti")
    return child.join(missing, F.col(column) == F.col("_key"), "left_semi")


@dataclass(frozen=True)
class DataTest:
    """One declared data test: ``kind`` is not_null, unique or relationship."""

    name: str
    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


# The nine declared tests: four on the raw source table, five on the fact.
DECLARED_TESTS = [
    DataTest("source_not_null_transaction_id", "raw", "transaction_id", "not_null"),
    DataTest("source_unique_transaction_id", "raw", "transaction_id", "unique"),
    DataTest("source_not_null_customer_id", "raw", "customer_id", "not_null"),
    DataTest("source_not_null_amount", "raw", "amount", "not_null"),
    DataTest("fact_not_null_transaction_id", "fact", "transaction_id", "not_null"),
    DataTest("fact_unique_transaction_id", "fact", "transaction_id", "unique"),
    DataTest("fact_not_null_amount", "fact", "amount", "not_null"),
    DataTest("fact_not_null_merchant_id", "fact", "merchant_id", "not_null"),
    DataTest("fact_relationship_merchant_id", "fact", "merchant_id", "relationship", "dim_merchants", "merchant_id"),
]


def run_checks(tables: dict[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """One row per test: ``check_name``, ``violations``, ``passed``.

    Not-null tests on the same table share one aggregation pass; unique and
    relationship tests are one grouped count and one anti join each.
    """
    results: list[DataFrame] = []
    by_table: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.kind == "not_null":
            by_table.setdefault(t.table, []).append(t)
    for table, group in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(t.column).isNull()).alias(t.name) for t in group]
        )
        stack = ", ".join(f"'{t.name}', `{t.name}`" for t in group)
        results.append(counts.selectExpr(f"stack({len(group)}, {stack}) as (check_name, violations)"))
    for t in tests:
        if t.kind == "unique":
            v = check_unique(tables[t.table], t.column).agg(F.count(F.lit(1)).alias("violations"))
        elif t.kind == "relationship":
            v = check_relationship(tables[t.table], t.column, tables[t.parent], t.parent_column).agg(
                F.count(F.lit(1)).alias("violations")
            )
        else:
            continue
        results.append(v.select(F.lit(t.name).alias("check_name"), "violations"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def assert_checks_pass(results: DataFrame) -> DataFrame:
    """Fail the calling run when any test failed, after all were computed."""
    rows = results.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"data tests failed: {', '.join(sorted(failed))}")
    return results


# Load-time constraints: a load rejects a non-positive (or missing) amount and a
# missing customer.  NaN is not <= 0, and empty text is not null.
def load_constraints() -> list[tuple[str, Column]]:
    return [
        ("non_positive_amount", F.col("amount").isNull() | (F.col("amount") <= F.lit(0.0))),
        ("null_customer", F.col("customer_id").isNull()),
    ]


def judge_rows(df: DataFrame) -> DataFrame:
    """Add ``rules``, the load constraints that each row breaks; a row without a
    transaction id can't be upserted and breaks ``missing_transaction_id``."""
    no_id = F.coalesce(F.col("transaction_id"), F.lit("")) == F.lit("")
    rules = [("missing_transaction_id", no_id), *load_constraints()]
    return df.withColumn("rules", F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def constraint_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per (input row, broken rule), with the rule name in ``rule``."""
    rules = rules if rules is not None else load_constraints()
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn("_broken", broken).withColumn("rule", F.explode("_broken")).drop("_broken")


def enforce_constraints(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a load into (kept rows, rejected rows with their rules)."""
    rules = rules if rules is not None else load_constraints()
    any_broken = F.lit(False)
    for _, cond in rules:
        any_broken = any_broken | F.coalesce(cond, F.lit(False))
    return df.filter(~any_broken), constraint_rejects(df, rules)


# Load alerts with the default one-hour limit, as SQL over the audit log.
LOAD_ALERTS_SQL = """
SELECT id, table_name, load_timestamp, 'failed' AS alert FROM load_audit WHERE status = 'FAILED'
UNION ALL
SELECT id, table_name, load_timestamp, 'unfinished' FROM load_audit
WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')
UNION ALL
SELECT id, table_name, load_timestamp, 'empty' FROM load_audit
WHERE status = 'SUCCESS' AND (rows_loaded IS NULL OR rows_loaded = 0)
UNION ALL
SELECT id, table_name, load_timestamp, 'slow' FROM load_audit WHERE duration_seconds > 3600
"""


def load_alerts(audit: DataFrame, max_minutes: float = 60) -> DataFrame:
    """One row per (audit row, alert): failed, unfinished, empty or slow."""
    status = F.col("status")
    alerts = [
        ("failed", status == F.lit("FAILED")),
        ("unfinished", status.isNull() | ~status.isin("SUCCESS", "FAILED")),
        ("empty", (status == F.lit("SUCCESS")) & (F.col("rows_loaded").isNull() | (F.col("rows_loaded") == 0))),
        ("slow", F.col("duration_seconds") > F.lit(max_minutes * 60.0)),
    ]
    raised = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in alerts]))
    return audit.select("id", "table_name", "load_timestamp", F.explode(raised).alias("alert"))


def _fraud(c: str = "is_fraud") -> Column:
    return F.coalesce(F.col(c) == F.lit(1), F.lit(False))


def quality_metrics(df: DataFrame, by: Sequence[str] = ("year", "month", "day"), fraud_threshold: float = 0.10) -> DataFrame:
    """Per group: rows, fraud count and share, null categories, and a flag when
    the fraud share exceeds ``fraud_threshold``."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(_fraud()).alias("fraud_count"),
        F.count_if(F.col("merchant_category").isNull()).alias("null_merchant_category"),
    )
    ratio = F.col("fraud_count").cast("double") / F.col("rows_loaded").cast("double")
    return agg.withColumn("fraud_ratio", ratio).withColumn("high_fraud", F.col("fraud_ratio") > F.lit(fraud_threshold))


def merchant_fraud_flags(enriched: DataFrame, fraud_threshold: float = 0.10) -> DataFrame:
    """Per merchant group: transactions, fraud count and share, and a flag above
    ``fraud_threshold``."""
    agg = enriched.groupBy("merchant_id", "merchant_name", "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_fraud()).alias("fraud_count"),
    )
    ratio = F.col("fraud_count").cast("double") / F.col("transactions").cast("double")
    return agg.withColumn("fraud_ratio", ratio).withColumn("flagged", F.col("fraud_ratio") > F.lit(fraud_threshold))


def check_freshness(df: DataFrame, now: Column, max_age_seconds: float = 7200.0, arrival: str = "kafka_timestamp") -> DataFrame:
    """One row: newest arrival, its age at ``now`` and whether it is fresh."""
    newest = df.agg(F.max(arrival).alias("newest_arrival"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("newest_arrival"))).cast("double") / F.lit(1e6)
    return newest.select(
        "newest_arrival",
        age.alias("age_seconds"),
        F.coalesce(age <= F.lit(max_age_seconds), F.lit(False)).alias("fresh"),
    )


def assert_flag(result: DataFrame, flag: str, message: str) -> DataFrame:
    """Fail the calling run when the single result row's ``flag`` is false."""
    row = result.first()
    if row is None or not row[flag]:
        raise CheckFailed(message)
    return result
