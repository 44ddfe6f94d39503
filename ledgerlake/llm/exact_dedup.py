"""Exact deduplication against a history of already published documents.

The history's distinct digests go into sharded minimal perfect hashes.  A slot
holds the full digest, the winner's id and the number of copies, so a lookup
compares all 32 bytes and never reports a false repeat.  Incoming texts that are
not in the history are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_work_path, written

DIGESTS_PER_SHARD = 8192
NO_ID = 2**63 - 1  # winner of a text that only rows without an id have
INDEX_SCHEMA = "shard long, level_sizes array<int>, bits binary, digests binary, winners array<long>, copies array<long>"
FOUND_SCHEMA = "digest binary, keep_id long, group_size long"


def normalized_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each digest (four 64-bit words a row) in a level of ``size`` bits."""
    mixed = words[:, 0] + words[:, 1] * np.uint64(2 * level + 1) + (words[:, 2] ^ words[:, 3]) * np.uint64(level)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _ranks(words: np.ndarray, level_sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The perfect hash: rank of each digest's own bit, -1 where no level has one."""
    before = np.cumsum(bits) - bits
    found = np.full(len(words), -1, np.int64)
    start = 0
    for level, size in enumerate(level_sizes):
        open_ = np.flatnonzero(found < 0)
        at = start + _positions(words[open_], level, size)
        hit = bits[at] > 0
        found[open_[hit]] = before[at[hit]]
        start += size
    return found


def _as_words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d) for d in digests), np.uint64).reshape(-1, 4)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Each level gives a digest its own bit unless another falls on it; those that meet go on to the next."""
    words = _as_words(rows["digest"])
    left, sizes, levels = np.arange(len(words)), [], []
    while len(left):
        size = 2 * len(left) + 1
        at = _positions(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    bits = np.concatenate(levels).astype(np.int64)
    order = np.argsort(_ranks(words, sizes, bits))
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "level_sizes": [sizes],
            "bits": [np.packbits(bits.astype(bool)).tobytes()],
            "digests": [words[order].tobytes()],
            "winners": [rows["winner"].to_numpy()[order]],
            "copies": [rows["copies"].to_numpy()[order]],
        }
    )


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    keep, size = rows["winner"].to_numpy(np.int64).copy(), rows["copies"].to_numpy(np.int64).copy()
    if len(index) and len(rows):
        shard = index.iloc[0]
        sizes = [int(x) for x in shard["level_sizes"]]
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(sizes)).astype(np.int64)
        words, slots = _as_words(rows["digest"]), np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4)
        at = _ranks(words, sizes, bits)
        same = (at >= 0) & (slots[at] == words).all(axis=1)
        winners = np.asarray(shard["winners"])[at[same]]
        keep[same] = np.where(winners == NO_ID, keep[same], winners)
        size[same] += np.asarray(shard["copies"])[at[same]]
    return pd.DataFrame({"digest": rows["digest"], "keep_id": keep, "group_size": size})


def _distinct(digests: DataFrame, shards: int) -> DataFrame:
    """One row per digest; copies are counted before the shuffle, so a text that fills the table is one row a task."""
    return (
        digests.groupBy("digest")
        .agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("winner"), F.count(F.lit(1)).alias("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    )


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """Sharded minimal perfect hash over the distinct digests of ``history`` (doc_id, digest)."""
    return _distinct(history, shards).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)


def match_history(incoming: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Per distinct incoming digest: the id that stays and the copies, history included.

    A digest in the index keeps the history's winner, unless that has no id; any other keeps
    its smallest incoming id.
    """
    return (
        _distinct(incoming, shards)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInPandas(lambda rows, shard: _look_up(rows, shard), FOUND_SCHEMA)
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the equal texts of a table; the smallest doc_id of each group stays.

    The earlier half of the ids is the history, the later half is looked up in it.  Rows
    without an id belong to the history and stay only where no other row has their text.
    Rows that repeat an id and a text are all marked alike.
    Texts are equal when they agree after every run of ASCII white space became one
    space; a null text counts as an empty one.  Returns for every row of ``docs``:
    doc_id, keep_id, group_size, kept and text_sha256.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "exact-dedup")
    docs.select("doc_id", normalized_digest(F.col("text")).alias("digest")).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    rows, middle = digests.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", 0.5)).first()
    shards = rows // (2 * DIGESTS_PER_SHARD) + 1
    early = F.coalesce(F.col("doc_id") <= F.lit(middle or 0), F.lit(True))
    history = digests.filter(early)
    build_index(history, shards).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    # Every distinct digest of the table is looked up; those of the later half add their copies to the history's.
    match_history(digests.filter(~early), index, shards).write.parquet(f"{work}/later")
    later = spark.read.parquet(f"{work}/later")
    own = _distinct(history, shards).select("digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"))
    groups = own.unionByName(later).groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    groups.write.parquet(f"{work}/groups")
    keep_id = F.when(F.col("keep_id") == NO_ID, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(spark.read.parquet(f"{work}/groups"), "digest").select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def first_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for every different text: one with the smallest doc_id."""
    names = ["doc_id", "text_sha256"]
    marks = exact_duplicates(docs).groupBy(names).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("not kept or n > 1")
    marks = written(marks.select(F.col("doc_id").alias("marked_id"), F.col("text_sha256").alias("marked_text"), "kept"), "copies")
    named = docs.withColumn("text_sha256", F.lower(F.hex(normalized_digest(F.col("text")))))
    same = (F.col("text_sha256") == F.col("marked_text")) & F.col("doc_id").eqNullSafe(F.col("marked_id"))
    single = named.join(marks, same, "left_anti").select(docs.columns)
    if marks.filter("kept").isEmpty():
        return single
    # Only rows that repeat both id and text have to meet.
    repeated = named.join(marks.filter("kept"), same, "left_semi").dropDuplicates(names)
    return single.unionByName(repeated.select(docs.columns))
