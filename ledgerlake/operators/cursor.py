"""The day cursor of the incremental loader: where the last successful load
stopped, the greatest event day of a load, and the strict "newer days only" rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.versions import latest_per_key

CURSOR_COLUMNS = ["last_loaded_year", "last_loaded_month", "last_loaded_day"]

# The resume cursor per table, as SQL over the audit log.
LAST_SUCCESSFUL_LOAD_SQL = """
SELECT table_name, id, last_loaded_year, last_loaded_month, last_loaded_day
FROM load_audit
WHERE status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY id DESC) = 1
"""


def last_successful_load(audit: DataFrame) -> DataFrame:
    """Per table, the cursor of its successful load with the greatest id.

    Status is compared exactly; the cursor is copied as stored, even when it lies
    after the load's own timestamp.
    """
    succeeded = audit.filter(F.col("status") == F.lit("SUCCESS"))
    return latest_per_key(succeeded, "table_name", [F.col("id").desc()]).select("table_name", "id", *CURSOR_COLUMNS)


def cursor_date(audit: DataFrame, table: str) -> dt.date | None:
    """The resume day for one table, or None when it has no successful load.

    Loads that found nothing record no day and leave the cursor where it was.  One row
    at most reaches the driver.
    """
    dated = audit.filter(F.col("table_name") == F.lit(table)).dropna(subset=CURSOR_COLUMNS)
    row = last_successful_load(dated).first()
    if row is None:
        return None
    return dt.date(row["last_loaded_year"], row["last_loaded_month"], row["last_loaded_day"])


def latest_partition(df: DataFrame) -> DataFrame:
    """One row: the greatest (year, month, day) present, ignoring undated rows;
    nulls when there is none."""
    dated = df.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    top = dated.agg(F.max(F.struct("year", "month", "day")).alias("_top"))
    return top.select(F.col("_top.year").alias("year"), F.col("_top.month").alias("month"), F.col("_top.day").alias("day"))


def event_day(year: str = "year", month: str = "month", day: str = "day") -> Column:
    return F.make_date(F.col(year), F.col(month), F.col(day))


def partitions_after(df: DataFrame, cursor: dt.date | None) -> DataFrame:
    """Rows whose event day is strictly after ``cursor`` (all rows without one).

    The predicate only reads partition columns, so a partitioned lake scan prunes
    whole day folders.
    """
    if cursor is None:
        return df
    return df.filter(event_day() > F.lit(cursor))
