"""The transformation run: staging and enriched views, the incremental fact,
the dimensions and the daily summary, in dependency order.

Views are temporary views over the raw table (Catalyst inlines them into every
query that reads them).  The fact is a table partitioned by transaction_date:
built in full on the first run, merged over the lookback window afterwards, and
registered in the catalog like the others.  The
dimensions and the summary are rebuilt in full into a new folder each run and
published by pointing their catalog table at it, so readers switch from the old
contents to the new in one catalog update and never see a half-written table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts, staging
from ledgerlake.operators.incremental import DEFAULT_LOOKBACK_DAYS, as_date
from ledgerlake.plans.lake_jobs import merge_fact, read_fact, write_fact
from ledgerlake.sources.lake import table_exists
from ledgerlake.sources.warehouse import register_table

VIEWS = ["stage_transactions", "stage_merchants", "enrich_transactions"]
REBUILT = ["dim_customers", "dim_merchants", "daily_revenue_summary"]


def warehouse_database(spark: SparkSession, warehouse: str) -> str:
    """The catalog database holding one warehouse folder's published tables."""
    name = "marts_" + hashlib.sha1(warehouse.encode()).hexdigest()[:10]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{warehouse}/_catalog'")
    return name


def publish_table(spark: SparkSession, df: DataFrame, name: str, warehouse: str) -> str:
    """Write ``df`` to a new folder and point the catalog table ``name`` at it."""
    database = warehouse_database(spark, warehouse)
    folder = f"{warehouse}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
    return qualified


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, warehouse: str | None = None) -> DataFrame:
    """Publish a model result as a ``view`` (a temporary view, recomputed by every
    reader) or a ``table`` (rebuilt in full and swapped in atomically)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if warehouse is None:
            raise ValueError("a table needs a warehouse folder")
        return spark.table(publish_table(spark, df, name, warehouse))
    raise ValueError(f"unknown materialization {kind!r}")


def read_published(spark: SparkSession, name: str, warehouse: str) -> DataFrame:
    return spark.table(f"{warehouse_database(spark, warehouse)}.{name}")


def recent_partitions(enriched: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Leave out the raw table's partitions of event days before ``as_of - days``.

    Rows lie in the partition of their transaction date, so no row of the lookback
    window is lost, and the older partitions aren't read.
    """
    day = F.make_date("partition_year", "partition_month", "partition_day")
    return enriched.filter(F.coalesce(day >= F.date_sub(as_date(as_of), days), F.lit(True)))


def build_marts(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: str,
    run_date: dt.date | None = None,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Build every model from ``raw`` and report (table_name, rows) per object.

    ``raw`` should be a stored table: each model reads the columns it needs from it,
    which takes far less time than keeping whole enriched rows for all of them.
    """
    staged = staging.stage_transactions(raw)
    merchants = staging.stage_merchants(raw)
    enriched = staging.enrich_transactions(staged)
    materialize(spark, staged, "stage_transactions", "view")
    materialize(spark, merchants, "stage_merchants", "view")
    materialize(spark, enriched, "enrich_transactions", "view")

    fact_path = f"{warehouse}/fact_transactions"
    if table_exists(spark, fact_path):
        as_of = run_date or dt.date.today()
        merge_fact(spark, fact_path, recent_partitions(enriched, as_of, days), as_of, days, f"{warehouse}/_staging")
    else:
        write_fact(enriched, fact_path)

    register_table(spark, f"{warehouse_database(spark, warehouse)}.fact_transactions", fact_path)

    rebuilt = {
        "dim_customers": marts.dim_customers(enriched),
        "dim_merchants": marts.dim_merchants(enriched),
        "daily_revenue_summary": marts.daily_revenue_summary(enriched),
    }
    for name, df in rebuilt.items():
        materialize(spark, df, name, "table", warehouse)

    counts = [(name, spark.table(name).count()) for name in VIEWS]
    counts.append(("fact_transactions", read_fact(spark, fact_path).count()))
    counts += [(name, read_published(spark, name, warehouse).count()) for name in REBUILT]
    return spark.createDataFrame(counts, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("bigint")
    )
