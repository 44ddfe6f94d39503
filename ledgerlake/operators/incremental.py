"""Incremental maintenance of the fact table and replays of nightly loaders.

The two replays answer "what would a run every day from A to B have produced?"
without running the days one after another.  Each loader's state after day D is a
function of the messages that had arrived by D, so the whole sequence reduces to
a per-transaction computation over arrival days: a window over the (few) daily
versions of each transaction, then a filter.  The cost is one job whatever the
number of days; the real nightly merge is ``ledgerlake.sources.lake.merge_by_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import utc_date, utc_instant
from ledgerlake.operators.cursor import event_day
from ledgerlake.operators.staging import enrich_transactions, stage_transactions
from ledgerlake.operators.versions import VERSION_ORDER, latest_per_key
from ledgerlake.schemas import FACT_COLUMNS, RAW_COLUMNS

DEFAULT_LOOKBACK_DAYS = 3


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def lookback_window(enriched: DataFrame, as_of: dt.date | str | Column, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after ``as_of - days`` (later dates included)."""
    return enriched.filter(F.col("transaction_date") >= F.date_sub(as_date(as_of), days))


def arrived_before(messages: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Messages whose broker time is before ``instant`` (UTC): the topic as a
    run at that instant saw it."""
    text = instant if isinstance(instant, str) else instant.strftime("%Y-%m-%d %H:%M:%S")
    return messages.filter(F.col("timestamp") < utc_instant(F.lit(text).cast("timestamp_ntz")))


def arrived_between(messages: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Messages with broker time in [``start``, ``end``) (UTC); None leaves that
    side open."""
    out = messages
    if end is not None:
        out = arrived_before(out, end)
    if start is not None:
        text = start.strftime("%Y-%m-%d %H:%M:%S")
        out = out.filter(F.col("timestamp") >= utc_instant(F.lit(text).cast("timestamp_ntz")))
    return out


def _day_versions(valid: DataFrame) -> DataFrame:
    """Per (transaction, UTC arrival day) the newest version that arrived that day.

    Only the last version of a day can be current at a nightly run.  The
    row_number filter runs map-side before the shuffle, so a transaction
    redelivered many times costs one row per arrival day.
    """
    with_day = valid.withColumn("_arrival", utc_date(F.col("kafka_timestamp")))
    return latest_per_key(with_day, ["transaction_id", "_arrival"], VERSION_ORDER)


def _current_spans(valid: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each daily version with the run days [``_from``, ``_to``] during which it
    is the newest version visible to a run (runs see arrivals up to their day)."""
    per_day = _day_versions(valid)
    by_txn = Window.partitionBy("transaction_id").orderBy("_arrival")
    spans = per_day.withColumn("_next", F.lead("_arrival").over(by_txn))
    start = F.greatest(F.col("_arrival"), F.lit(first))
    end = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last)), F.lit(last))
    return spans.withColumn("_from", start).withColumn("_to", end).filter(F.col("_from") <= F.col("_to"))


def incremental_fact_replay(valid: DataFrame, first: dt.date, last: dt.date, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The fact after nightly runs on every day from ``first`` to ``last``.

    Run D sees the valid messages that arrived (UTC) on or before D.  The run on
    ``first`` builds the fact from all it sees; each later run merges by id the
    enriched rows dated on or after D - ``days``.  A version current over runs
    [s, e] is therefore last written by run min(e, date + ``days``) when that is
    not before s, or by the first run when s is the first day; each id ends with
    the version written last.  Changes to rows dated before a run's window are
    never picked up, exactly as in the nightly merge.
    """
    spans = _current_spans(valid.select(*RAW_COLUMNS), first, last)
    enriched = enrich_transactions(stage_transactions(spans, keep=("_from", "_to")))
    reach = F.least(F.col("_to"), F.date_add(F.col("transaction_date"), days))
    written = F.when(reach >= F.col("_from"), reach).when(F.col("_from") == F.lit(first), F.lit(first))
    touched = enriched.withColumn("_written", written).filter(F.col("_written").isNotNull())
    return latest_per_key(touched, "transaction_id", [F.col("_written").desc()]).select(*FACT_COLUMNS)


def strict_cursor_replay(bronze: DataFrame, first: dt.date, last: dt.date, run_hour: int = 2) -> DataFrame:
    """(run_date, transaction_id) pairs the original day-cursor loader appends
    when it runs every day from ``first`` to ``last`` at ``run_hour``:00 UTC.

    A run sees rows that arrived before it started, keeps those dated strictly
    after the cursor, and moves the cursor to their greatest day.  The cursor
    after a run therefore equals the greatest event day visible to it, so a row
    is loaded exactly when, at the first run that sees it, its day is after the
    greatest day visible to the previous run.
    """
    shifted = F.col("kafka_timestamp") - F.expr(f"INTERVAL {int(run_hour)} HOURS")
    seen_at = F.greatest(F.date_add(utc_date(shifted), 1), F.lit(first))
    rows = bronze.select(
        "transaction_id",
        event_day().alias("_day"),
        seen_at.alias("run_date"),
    ).filter(F.col("run_date") <= F.lit(last))
    # One row per run day at most: the greatest event day first seen by each run,
    # carried forward to the cursor each run starts from.
    per_run = rows.groupBy("run_date").agg(F.max("_day").alias("_max_day"))
    ordered = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per_run.select("run_date", F.max("_max_day").over(ordered).alias("_cursor"))
    loaded = rows.join(F.broadcast(cursors), "run_date").filter(
        F.col("_cursor").isNull() | (F.col("_day") > F.col("_cursor"))
    )
    return loaded.select("run_date", "transaction_id").distinct()
