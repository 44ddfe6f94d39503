"""Library entry points: the two forms of the merchant enrichment agree, models
publish as views or swapped tables, and the lake gate raises on a missing lake."""

from __future__ import annotations

import pytest

from conftest import data_root
from ledgerlake.operators import staging
from ledgerlake.plans.inputs import load_messages, raw_from_messages
from ledgerlake.plans.transform import materialize, read_published
from ledgerlake.sources.lake import LakeEmpty, check_data_present
from ledgerlake.streaming.metrics import write_metrics


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_join_and_inline_merchant_ids_agree(spark, scale):
    raw = raw_from_messages(load_messages(spark, f"{data_root()}/{scale}"))
    staged = staging.stage_transactions(raw)
    cols = ["transaction_id", "merchant_id", "transaction_date", "time_of_day", "day_of_week"]
    inline = staging.enrich_transactions(staged).select(*cols)
    joined = staging.enrich_transactions(staged, staging.stage_merchants(raw)).select(*cols)
    assert inline.count() == joined.count()
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_materialize_view_and_swapped_table(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "n int")
    second = spark.createDataFrame([(3,)], "n int")
    assert materialize(spark, first, "numbers_view", "view").count() == 2
    warehouse = f"{scratch}/warehouse"
    materialize(spark, first, "numbers", "table", warehouse)
    reader = read_published(spark, "numbers", warehouse)
    assert sorted(r["n"] for r in reader.collect()) == [1, 2]
    materialize(spark, second, "numbers", "table", warehouse)
    assert [r["n"] for r in read_published(spark, "numbers", warehouse).collect()] == [3]
    with pytest.raises(ValueError):
        materialize(spark, first, "numbers", "snapshot", warehouse)


def test_gate_raises_on_missing_lake(spark, scratch):
    with pytest.raises(LakeEmpty):
        check_data_present(spark, f"{scratch}/no-lake")


def test_metrics_sink_needs_a_path(spark, scratch):
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        write_metrics(stream.groupBy().count(), f"{scratch}/_ck", sink="table")


def test_warehouse_export_round_trips(spark):
    from ledgerlake.plans.raw_jobs import warehouse_export

    root = f"{data_root()}/odd"
    back = warehouse_export(spark, root)
    cols = ["transaction_id", "customer_name", "amount", "failure_reason", "kafka_offset"]
    source = raw_from_messages(load_messages(spark, root)).select(*cols)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_kafka_starting_offsets_name_every_partition():
    import json

    from ledgerlake.sources.topic import kafka_starting_offsets

    got = json.loads(kafka_starting_offsets({0: 5, 2: 7}, "transactions", partitions=4))
    assert got == {"transactions": {"0": 5, "1": -2, "2": 7, "3": -2}}
    assert json.loads(kafka_starting_offsets({1: 3})) == {"transactions": {"1": 3}}
