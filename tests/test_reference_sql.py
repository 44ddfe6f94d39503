"""Queries whose result plain SQL can state, compared with DuckDB running that SQL
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_root
from ledgerlake.operators.cursor import LAST_SUCCESSFUL_LOAD_SQL
from ledgerlake.operators.quality import LOAD_ALERTS_SQL
from ledgerlake.plans import raw_jobs, topic_jobs
from ledgerlake.sources.card_history import NORMALIZED_CARD_EVENTS_SQL


def _duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("txn_messages", "card_history", "load_audit"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_last_successful_load(spark, scale):
    root = f"{data_root()}/{scale}"
    assert _rows(raw_jobs.last_successful_load(spark, root).collect()) == _rows(_duck(root, LAST_SUCCESSFUL_LOAD_SQL))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_load_alerts(spark, scale):
    root = f"{data_root()}/{scale}"
    assert _rows(raw_jobs.load_alerts(spark, root).collect()) == _rows(_duck(root, LOAD_ALERTS_SQL))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_normalized_card_events(spark, scale):
    root = f"{data_root()}/{scale}"
    sql = NORMALIZED_CARD_EVENTS_SQL.format(run_id=topic_jobs.CARD_RUN_ID, now=topic_jobs.CARD_RUN_NOW)
    assert _rows(topic_jobs.normalize_card_transactions_job(spark, root).collect()) == _rows(_duck(root, sql))
