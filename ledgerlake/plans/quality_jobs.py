"""Jobs running the data tests, reconciliations and quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import utc_instant
from ledgerlake.operators import marts, quality
from ledgerlake.operators.ingest import valid_events
from ledgerlake.operators.staging import enrich_transactions, stage_transactions
from ledgerlake.plans.inputs import enriched_from_messages, load_messages, raw_from_messages
from ledgerlake.session import written

FRESHNESS_NOW = "2025-08-20 00:00:00"
FRESHNESS_MAX_AGE_SECONDS = 7200.0


def data_test_results(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """The nine declared tests over the raw table and the fact built from
    ``enriched``, with the merchant dimension as the fact's parent."""
    tables = {
        "raw": raw,
        "fact": marts.fact_transactions(enriched),
        "dim_merchants": marts.dim_merchants(enriched),
    }
    return quality.run_checks(tables)


def data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Results of the nine declared data tests over all messages."""
    raw = written(raw_from_messages(load_messages(spark, root)), "data-tests")
    return data_test_results(raw, enrich_transactions(stage_transactions(raw)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once among the valid (Bronze) rows."""
    return quality.check_unique(valid_events(load_messages(spark, root)), "transaction_id")


def mart_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and money as the fact and the three aggregate marts count them."""
    enriched = written(enriched_from_messages(load_messages(spark, root)), "reconcile")
    return marts.mart_totals(
        marts.fact_transactions(enriched),
        marts.dim_customers(enriched),
        marts.dim_merchants(enriched),
        marts.daily_revenue_summary(enriched),
    )


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Newest arrival in the lake and whether it is within two hours of the run."""
    now = F.lit(FRESHNESS_NOW).cast("timestamp_ntz")
    return quality.check_freshness(valid_events(load_messages(spark, root)), utc_instant(now), FRESHNESS_MAX_AGE_SECONDS)
