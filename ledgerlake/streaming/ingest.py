"""Streaming ingest: topic -> parse -> validate -> stamp -> Bronze and dead letters.

Each sink is its own streaming query with its own checkpoint, so a restart resumes
each lake exactly where its last committed micro-batch ended: the file sinks'
commit logs make the writes exactly-once, and rows are routed by a deterministic
rule, so Bronze plus dead letters always account for every message once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.operators.ingest import bronze_rows, dead_letter_rows, prepare_messages
from ledgerlake.schemas import PARTITION_COLUMNS
from ledgerlake.session import STORED

DEFAULT_TRIGGER = "30 seconds"


@dataclass(frozen=True)
class LakePaths:
    """Where one ingest pipeline writes: the two lakes and their checkpoints.

    Batch jobs land rows in the lakes at ``landed`` and ``landed_dead_letters``: readers
    of a streamed lake see only the files in its commit log.
    """

    bronze: str
    dead_letters: str
    checkpoints: str

    @property
    def landed(self) -> str:
        return f"{self.bronze}_landed"

    @property
    def landed_dead_letters(self) -> str:
        return f"{self.dead_letters}_landed"

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        return cls(f"{root}/bronze", f"{root}/dead_letters", f"{root}/_checkpoints")


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes everything available and stops; otherwise a
    processing-time interval such as ``"30 seconds"``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_lake_stream(rows: DataFrame, path: str, checkpoint: str, trigger: str | None, name: str) -> StreamingQuery:
    """Append a stream to a Parquet lake partitioned by event day."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .options(**STORED)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return apply_trigger(writer, trigger).start()


def write_bronze(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_lake_stream(bronze_rows(rows), path, checkpoint, trigger, f"bronze_{abs(hash(path)) % 10**8}")


def write_dead_letters(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_lake_stream(dead_letter_rows(rows), path, checkpoint, trigger, f"dead_letters_{abs(hash(path)) % 10**8}")


def ingest_stream(
    messages: DataFrame,
    paths: LakePaths,
    trigger: str | None = DEFAULT_TRIGGER,
    metrics_sink=None,
) -> list[StreamingQuery]:
    """Start the ingest queries over a streaming DataFrame of broker messages.

    ``metrics_sink`` optionally takes the prepared stream and starts the metrics
    query (see ``ledgerlake.streaming.metrics``) with its own checkpoint.
    """
    prepared = prepare_messages(messages)
    queries = [
        write_bronze(prepared, paths.bronze, f"{paths.checkpoints}/bronze", trigger),
        write_dead_letters(prepared, paths.dead_letters, f"{paths.checkpoints}/dead_letters", trigger),
    ]
    if metrics_sink is not None:
        queries.append(metrics_sink(prepared, f"{paths.checkpoints}/metrics"))
    return queries


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
