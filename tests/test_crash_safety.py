"""Files with old dates are read, and merges survive a crash at each point.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import lake
from ledgerlake.sources.topic import publish_events, read_topic, read_topic_stream
from ledgerlake.schemas import EVENT_COLUMNS


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id int, value string, day int")


def _table(spark, path):
    return sorted(tuple(r) for r in lake.read_table(spark, path).select("id", "value", "day").collect())


def _merge(spark, path, updates, scratch):
    lake.merge_by_key(spark, path, updates, "id", ["day"], f"{scratch}/staging")


BEFORE = [(1, "a", 1), (2, "b", 1), (3, "c", 2)]
AFTER = [(1, "a", 1), (2, "new", 3), (3, "new", 2)]


class Crash(RuntimeError):
    """Made up for these tests."""


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_merging_again_mends_a_merge_that_crashed(spark, scratch, monkeypatch, stop_after):
    path, updates = f"{scratch}/table", _rows(spark, (2, "new", 3), (3, "new", 2))
    _merge(spark, path, _rows(spark, *BEFORE), scratch)
    run, changes = type(spark).sql, []

    def failing(session, query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            changes.append(query)
            if len(changes) > stop_after:
                raise Crash
        return run(session, query, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", failing)
        try:
            _merge(spark, path, updates, scratch)
        except Crash:
            pass
    # Nothing is missing in between.
    assert {key for key, *_ in _table(spark, path)} == {1, 2, 3}
    _merge(spark, path, updates, scratch)
    assert _table(spark, path) == AFTER


@pytest.mark.parametrize("stop_at", ["CREATE TABLE", "MSCK", "RENAME"])
def test_a_stored_table_survives_a_crash_while_it_is_named(spark, scratch, monkeypatch, stop_at):
    path = f"{scratch}/table"
    lake.write_partitioned(_rows(spark, *BEFORE), path, ["day"])
    run = type(spark).sql

    def failing(session, query, *args, **kwargs):
        if stop_at in query:
            raise Crash
        return run(session, query, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", failing)
        with pytest.raises(Crash):
            _merge(spark, path, _rows(spark, (2, "new", 3), (3, "new", 2)), scratch)
    assert _table(spark, path) == BEFORE
    _merge(spark, path, _rows(spark, (2, "new", 3), (3, "new", 2)), scratch)
    assert _table(spark, path) == AFTER


def test_leftovers_of_a_crashed_first_write_are_no_table(spark, scratch):
    path = f"{scratch}/table"
    _rows(spark, *BEFORE).write.parquet(f"{path}/_temporary/0/day=1")
    assert not lake.table_exists(spark, path)
    _merge(spark, path, _rows(spark, *BEFORE), scratch)
    assert _table(spark, path) == BEFORE


def test_stream_reads_files_with_old_dates(spark, scratch):
    events = spark.range(3).select(*[F.lit(None).cast("string").alias(c) for c in EVENT_COLUMNS])
    topic, out = f"{scratch}/topic", f"{scratch}/out"

    def read_all():
        query = read_topic_stream(spark, topic).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/cp")
        query.format("parquet").option("path", out).start().awaitTermination()
        return spark.read.parquet(out).count()

    publish_events(events, path=topic)
    assert read_all() == 3
    known = set(os.listdir(_local(topic)))
    publish_events(events, path=topic)
    for name in set(os.listdir(_local(topic))) - known:
        os.utime(f"{_local(topic)}/{name}", (1e9, 1e9))
    assert read_all() == 6
    placed = read_topic(spark, topic).select("partition", "offset")
    assert placed.distinct().count() == 6
