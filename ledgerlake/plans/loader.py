"""Incremental Bronze-to-raw loading with an audit trail.

A load run reads Bronze as a file stream with an available-now trigger.  The
stream's checkpoint records which committed Bronze files were read, so a run picks
up exactly the files that landed since the last one, late rows for old days
included (a day cursor would skip them).  Each micro-batch keeps the newest
version of every transaction and upserts it into the raw table by id, newest
version winning, then appends its audit row.

Retry safety: if a run dies after the raw write but before the checkpoint commit,
the next run replays the same batch; the upsert gives the same table again and the
audit row, keyed by the batch, is not written twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quality import judge_rows
from ledgerlake.operators.versions import VERSION_ORDER, latest_per_key
from ledgerlake.schemas import AUDIT_SCHEMA, BRONZE_COLUMNS, PARTITION_COLUMNS, RAW_COLUMNS
from ledgerlake.sources.lake import append_rows, merge_by_key, persist_for_reuse, read_table, replace_partitions_from, table_exists
from ledgerlake.sources.topic import file_stream
from ledgerlake.streaming.ingest import apply_trigger


@dataclass
class LoadTables:
    """Where a loader reads and writes."""

    bronze: str
    raw: str
    audit: str
    checkpoint: str
    work: str
    table_name: str = "raw_transactions"
    landed: str | None = None  # a second Bronze lake, of rows landed without the stream


@dataclass
class RunOutcome:
    rows_loaded: int = 0
    last_day: tuple | None = None
    batches: list[int] = field(default_factory=list)


def _audit_row(spark: SparkSession, tables: LoadTables, run_id: str, outcome: RunOutcome, status: str, duration: float, error: str | None) -> DataFrame:
    year, month, day = outcome.last_day if outcome.last_day else (None, None, None)
    next_id = 1
    if table_exists(spark, tables.audit):
        top = spark.read.schema(AUDIT_SCHEMA).parquet(tables.audit).agg(F.max("id")).first()[0]
        next_id = (top or 0) + 1
    row = (
        next_id,
        tables.table_name,
        year,
        month,
        day,
        dt.datetime.now(dt.timezone.utc),
        outcome.rows_loaded,
        status,
        run_id,
        float(duration),
        error,
    )
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def _already_audited(spark: SparkSession, tables: LoadTables, run_id: str) -> bool:
    if not table_exists(spark, tables.audit):
        return False
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(tables.audit)
    return audit.filter(F.col("run_id") == F.lit(run_id)).limit(1).count() > 0


def append_audit(spark: SparkSession, tables: LoadTables, run_id: str, outcome: RunOutcome, status: str, duration: float, error: str | None = None) -> None:
    """Append one audit row unless a row with this run id already exists."""
    if _already_audited(spark, tables, run_id):
        return
    _audit_row(spark, tables, run_id, outcome, status, duration, error).coalesce(1).write.mode("append").parquet(tables.audit)


def load_batch(
    spark: SparkSession, tables: LoadTables, batch: DataFrame, export: Callable[[DataFrame], None] | None = None
) -> RunOutcome:
    """Upsert one batch of new Bronze rows into raw, then pass them to ``export``;
    returns what it loaded."""
    newest = persist_for_reuse(latest_per_key(batch.select(*RAW_COLUMNS)))
    dated = F.when(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull(), F.struct("year", "month", "day"))
    stats = newest.agg(F.count(F.lit(1)).alias("n"), F.max(dated).alias("top")).first()
    outcome = RunOutcome(rows_loaded=int(stats["n"]))
    if stats["top"] is not None:
        outcome.last_day = (stats["top"]["year"], stats["top"]["month"], stats["top"]["day"])
    if outcome.rows_loaded:
        merge_by_key(
            spark,
            tables.raw,
            newest,
            "transaction_id",
            PARTITION_COLUMNS,
            tables.work,
            newer_first=VERSION_ORDER,
        )
        if export is not None:
            export(newest)
    newest.unpersist()
    return outcome


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    """Audit key of one micro-batch: the same when a crashed batch is replayed."""
    return f"load_{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:8]}_{batch_id}"


def incremental_load(
    spark: SparkSession,
    tables: LoadTables,
    bronze_schema,
    export: Callable[[DataFrame, str], None] | None = None,
) -> RunOutcome:
    """One load run: every committed Bronze file not read before is loaded.

    ``export`` gets each load's rows (the newest version of each transaction in it) and
    the load's id, after the raw write and before the audit row.  A load interrupted in
    between is exported again under the same id, so the export must skip an id it knows.

    Rows landed beside the streamed lake (``tables.landed``) load in a batch of their own.
    An available-now run is one micro-batch, audited inside the batch after the
    raw write (SUCCESS, rows and greatest event day); a run with nothing new
    appends a SUCCESS row with 0 rows; a failure appends FAILED with the error.
    """
    started = time.monotonic()
    outcome = RunOutcome()

    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")

    def on_batch(checkpoint: str, batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs with adaptive execution off; the batch jobs below
        # (newest-version window, merge, partitioned writes) are ordinary batch
        # plans and get the caller's setting back, so shuffles are sized from
        # measured data and partitioned writes are rebalanced.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)
        load_id = batch_run_id(checkpoint, batch_id)
        got = load_batch(spark, tables, batch, export and (lambda rows: export(rows, load_id)))
        append_audit(spark, tables, load_id, got, "SUCCESS", max(time.monotonic() - started, 1e-6))
        outcome.rows_loaded += got.rows_loaded
        if got.last_day and (outcome.last_day is None or got.last_day > outcome.last_day):
            outcome.last_day = got.last_day
        outcome.batches.append(batch_id)

    try:
        lakes = [(tables.bronze, tables.checkpoint)]
        if tables.landed and table_exists(spark, tables.landed):
            lakes.append((tables.landed, f"{tables.checkpoint}_landed"))
        for lake, checkpoint in lakes:
            stream = file_stream(spark, bronze_schema).parquet(lake).select(*BRONZE_COLUMNS)
            writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(partial(on_batch, checkpoint))
            query = apply_trigger(writer, None).start()
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    except Exception as err:
        run_id = f"run_{uuid.uuid4().hex[:8]}"
        append_audit(spark, tables, run_id, outcome, "FAILED", time.monotonic() - started, str(err))
        raise
    if not outcome.batches:
        append_audit(spark, tables, f"run_{uuid.uuid4().hex[:8]}", outcome, "SUCCESS", max(time.monotonic() - started, 1e-6))
    return outcome


def constrained_load(spark: SparkSession, feed: DataFrame, raw: str, quarantine: str, work: str) -> DataFrame:
    """Load an unchecked feed into the raw table, keeping rows that break a load
    constraint out of it; returns what became of every row.

    Broken rows are added to ``quarantine`` with their payload and ``rules``.  Of the
    others the newest version of each transaction is upserted, so a newer delivery
    that breaks a rule never displaces an older good one.  ``outcome`` is ``loaded``,
    ``superseded`` or ``quarantined``.
    """
    path = f"{work}/judged-{uuid.uuid4().hex[:12]}"
    # Stored with a row number, which tells identical deliveries apart from here on.
    judge_rows(feed).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    judged = spark.read.parquet(path)
    broken = F.size("rules") > 0
    judged.filter(broken).drop("_row").write.mode("append").parquet(quarantine)
    newest = latest_per_key(judged.filter(~broken), order_by=[*VERSION_ORDER, "_row"])
    merge_by_key(spark, raw, newest.select(*RAW_COLUMNS), "transaction_id", PARTITION_COLUMNS, work, newer_first=VERSION_ORDER)
    outcome = F.when(broken, "quarantined").when(F.col("_loaded"), "loaded").otherwise("superseded")
    return judged.join(newest.select("_row", F.lit(True).alias("_loaded")), "_row", "left").withColumn("outcome", outcome).drop("_row", "_loaded")


def insert_new_into(spark: SparkSession, path: str, incoming: DataFrame, key: str = "transaction_id") -> int:
    """Insert-only load: append the incoming rows whose key the table at ``path``
    lacks.  Stored rows are never changed, so re-running with the same rows
    appends nothing.  Returns the number of rows appended.

    Only the table's key column is read.  Adaptive execution broadcasts the incoming
    keys when their measured size allows it.
    """
    incoming = persist_for_reuse(incoming)
    if table_exists(spark, path):
        stored = read_table(spark, path, [key]).join(incoming.select(key), key, "left_semi")
        new_rows = incoming.join(stored, key, "left_anti")
    else:
        new_rows = incoming
    new_rows = persist_for_reuse(new_rows)
    n = new_rows.count()
    if n:
        append_rows(new_rows, path)
    new_rows.unpersist()
    incoming.unpersist()
    return n


def rebuild_days(spark: SparkSession, bronze: DataFrame, raw_path: str, first: dt.date, last: dt.date, work: str) -> list[tuple]:
    """Rebuild the raw table's event days ``first`` to ``last`` from Bronze.

    Every raw row of those days is replaced by the newest Bronze version of its
    transaction, newest judged over all of Bronze, so a transaction whose newest
    version moved out of the range leaves it.  Days outside the range are not
    touched.  Only transactions seen in the range are ranked, so the rebuild
    reads the range's partitions plus the ids' other versions.
    """
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    in_range = day.between(F.lit(first), F.lit(last))
    candidates = bronze.filter(in_range).select("transaction_id").distinct()
    versions = latest_per_key(bronze.join(candidates, "transaction_id", "left_semi").select(*RAW_COLUMNS))
    return replace_partitions_from(spark, raw_path, versions, in_range, PARTITION_COLUMNS, work)
