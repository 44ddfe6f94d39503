"""The nightly batch: lake presence check, raw load, mart build and data tests,
in order, stopping at the first failed step.

A step that raises an error is retried (twice, five minutes apart, by default);
that includes an empty lake, whose files may still be landing.  A failed data
test is a verdict about data already loaded, which a retry cannot change, so it
fails the step at once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quality import CheckFailed, assert_checks_pass, assert_flag, check_freshness, run_checks
from ledgerlake.plans.lake_jobs import read_fact, read_raw
from ledgerlake.plans.loader import LoadTables, incremental_load
from ledgerlake.plans.transform import build_marts, read_published
from ledgerlake.sources.lake import check_data_present as check_lake, read_table, table_exists

DEFAULT_RETRIES = 2
DEFAULT_RETRY_DELAY_SECONDS = 300.0


def run_steps(
    spark: SparkSession,
    steps: list[tuple[str, Callable[[], object]]],
    retries: int = DEFAULT_RETRIES,
    retry_delay_seconds: float = DEFAULT_RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run steps in order; one row per attempted step: step_order, step, status and the last ``error``."""
    outcomes = []
    for order, (name, step) in enumerate(steps, start=1):
        status, error = "FAILED", None
        for attempt in range(retries + 1):
            try:
                step()
                status, error = "SUCCESS", None
                break
            except CheckFailed as failure:
                error = str(failure)
                break
            except Exception as failure:
                error = f"{type(failure).__name__}: {failure}"
                if attempt == retries:
                    break
                sleep(retry_delay_seconds)
        outcomes.append((order, name, status, error))
        if status != "SUCCESS":
            break
    return spark.createDataFrame(outcomes, "step_order int, step string, status string, error string")


def require_fresh_lake(spark: SparkSession, tables: LoadTables, results: str, now: dt.datetime) -> None:
    """Add the freshness of the lake at ``now`` to the table ``results``, then fail unless it is fresh.

    Rows that batch jobs landed beside the streamed lake count as arrivals, too.
    """
    lakes = [path for path in (tables.bronze, tables.landed) if path and table_exists(spark, path)]
    arrivals = [read_table(spark, path, ["kafka_timestamp"]) for path in lakes]
    arrived = reduce(DataFrame.unionByName, arrivals, spark.createDataFrame([], "kafka_timestamp timestamp"))
    check_freshness(arrived, F.lit(now)).withColumn("checked_at", F.lit(now)).write.mode("append").parquet(results)
    judged = spark.read.parquet(results).filter(F.col("checked_at") == F.lit(now))
    assert_flag(judged, "fresh", f"nothing new in the lake within the allowed time before {now}")


def gated_steps(spark: SparkSession, tables: LoadTables, bronze_schema, warehouse: str, now: dt.datetime) -> list[tuple[str, Callable[[], object]]]:
    """A nightly run at ``now`` that loads and publishes only while the lake is fresh.

    Each run's freshness is kept in ``<warehouse>/freshness``.  A stale night fails at the
    first step, so the tables published last stay as they are.
    """
    steps = dict(nightly_steps(spark, tables, bronze_schema, warehouse, now.date()))
    gate = lambda: require_fresh_lake(spark, tables, f"{warehouse}/freshness", now)
    return [("check_freshness", gate), *((name, steps[name]) for name in ("load_raw", "build_marts"))]


def nightly_steps(
    spark: SparkSession,
    tables: LoadTables,
    bronze_schema,
    warehouse: str,
    run_date: dt.date | None = None,
) -> list[tuple[str, Callable[[], object]]]:
    """The four nightly steps over one lake, raw table and warehouse.

    The results of all data tests are added to ``<warehouse>/data_test_results`` with the
    time of the run, before a failed one fails the step.
    """

    def check_data_present():
        check_lake(spark, tables.bronze)

    def load_raw():
        incremental_load(spark, tables, bronze_schema)

    def build():
        build_marts(spark, read_raw(spark, tables.raw), warehouse, run_date).collect()

    def run_tests():
        raw = read_raw(spark, tables.raw)
        checks = run_checks(
            {
                "raw": raw,
                "fact": read_fact(spark, f"{warehouse}/fact_transactions"),
                "dim_merchants": read_published(spark, "dim_merchants", warehouse),
            }
        )
        results = f"{warehouse}/data_test_results"
        tested_at = dt.datetime.now(dt.timezone.utc)
        checks.withColumn("tested_at", F.lit(tested_at)).write.mode("append").parquet(results)
        assert_checks_pass(spark.read.parquet(results).filter(F.col("tested_at") == F.lit(tested_at)))

    return [
        ("check_data_present", check_data_present),
        ("load_raw", load_raw),
        ("build_marts", build),
        ("run_tests", run_tests),
    ]

