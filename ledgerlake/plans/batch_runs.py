"""End-to-end batch runs over a freshly ingested lake: the transformation run
and the nightly pipeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.inputs import load_messages, raw_from_messages
from ledgerlake.plans.lake_jobs import HISTORY_LAST_RUN, loader_tables
from ledgerlake.plans.nightly import nightly_steps, run_steps
from ledgerlake.plans.stream_jobs import lake_schema, run_ingest
from ledgerlake.plans.transform import build_marts as build_all
from ledgerlake.session import new_work_path, written

# The run date of a transformation run over the whole history.
MARTS_RUN_DATE = HISTORY_LAST_RUN


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the seven published models after a first run over the raw
    table of all messages."""
    warehouse = f"{new_work_path(spark, 'marts')}/warehouse"
    raw = written(raw_from_messages(load_messages(spark, root)), "raw")
    return build_all(spark, raw, warehouse, MARTS_RUN_DATE)


def nightly_run(spark: SparkSession, root: str, run_date: dt.date = MARTS_RUN_DATE) -> DataFrame:
    """Outcome of each nightly step over a lake streamed from the whole topic.

    The steps' errors are kept with their outcomes in the work folder."""
    work = new_work_path(spark, "nightly")
    lake = run_ingest(spark, root, f"{work}/lake")
    tables = loader_tables(work, lake.bronze)
    steps = nightly_steps(spark, tables, lake_schema(spark, root, "bronze"), f"{work}/warehouse", run_date)
    outcomes = written(run_steps(spark, steps), "nightly-steps")
    return outcomes.drop("error").orderBy("step_order")
