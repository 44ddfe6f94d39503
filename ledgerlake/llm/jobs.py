"""Jobs that apply the corpus operators to the tables of a folder.

Each takes (spark, folder), reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import chat_format, decontaminate, exact_dedup, grid_clusters, jaccard_join, license_scan, mixing, quality, suffix_dedup, url_filter, vector_links, warc
from ledgerlake.session import new_work_path

# Hosts and folders that the crawl takes or leaves; the longest rule that fits decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and read them back: payload size, digest and record type per page."""
    path = new_work_path(spark, "warc")
    warc.write_warc(table(spark, root, "pages")).write.parquet(path)
    records = warc.read_warc(spark.read.parquet(path)).filter("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """One training text for every conversation that is no snapshot of a longer one."""
    return chat_format.format_chats(table(spark, root, "conversations"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document so that the sources meet their weights."""
    return mixing.mix_sources(table(spark, root, "documents"))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group and the kept row of every document, by its text without regard to white space."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    rules = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    return url_filter.judge_urls(table(spark, root, "pages"), spark.sql(f"VALUES {rules} AS rules(host, path, verdict)"))


def keep_good_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are neither of low quality nor toxic, with their scores."""
    return quality.score_documents(table(spark, root, "documents"), table(spark, root, "labels")).filter("kept")


def find_license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in the documents with its family."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontaminate.find_contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_join.similar_documents(table(spark, root, "documents"), width=4, percent=85)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the passages that earlier documents have."""
    return suffix_dedup.remove_repeats(table(spark, root, "documents"))


def group_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.93."""
    return vector_links.link_vectors(table(spark, root, "embeddings"), cosine=0.93)


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings, with their inertia."""
    return grid_clusters.cluster_vectors(table(spark, root, "embeddings"))
