"""Turn a crawl into a training mix.

Five stages, each over all that the one before kept: drop low-quality and toxic
documents, exact copies, near copies and benchmark leaks, then mix the sources.  Every
stage is written to the shared work folder and read again, so a lost executor costs no
more than its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontaminate import find_contaminated
from ledgerlake.llm.exact_dedup import first_copies
from ledgerlake.llm.jaccard_join import similar_documents
from ledgerlake.llm.jobs import table
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.quality import keep_documents
from ledgerlake.llm.text_arrays import small_batches
from ledgerlake.session import new_work_path, written


def drop_bad_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are neither of low quality nor toxic."""
    return keep_documents(docs, table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    return first_copies(docs)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells rows apart whose doc_id is null or stands for several texts."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of each group of texts that share 80% of their five-word shingles."""
    keyed = with_row_key(docs)
    with small_batches(spark):
        groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), width=5, percent=80)
    later = written(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_key"), "component_id"), "near-copies")
    heads = later.select(F.col("component_id").alias("row_key"), "component_id").distinct()
    members = written(keyed.select("row_key", "doc_id").join(later.unionByName(heads), "row_key"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select("first.row_key")
    return keyed.join(members.join(first, "row_key", "left_anti"), "row_key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = with_row_key(docs)
    with small_batches(spark):
        leaks = find_contaminated(keyed.select(F.col("row_key").alias("doc_id"), "text"), table(spark, root, "benchmark"))
        leaks = written(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "benchmark-leaks")
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the mix takes, with the words it takes of each, repeats counted."""
    keyed = with_row_key(docs)
    taken = mix_sources(keyed, carry=["row_key"]).filter("taken > 0").select("row_key", "size", "taken")
    return keyed.join(taken, "row_key").select(*docs.columns, "size", "taken")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_bad_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``."""
    work, docs = new_work_path(spark, "pipeline"), table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
