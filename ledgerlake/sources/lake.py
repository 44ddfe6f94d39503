"""Partitioned Parquet tables of the lake: reading, writing, presence statistics
and key-based merges that rewrite only the partitions they touch.

Plain Parquet has no MERGE, so an upsert here (1) finds the partitions the update
lands in plus those where its keys live now, (2) writes the new contents of exactly
those to a new folder and (3) points the table's partitions in the catalog at it.  Each
partition switches in one catalog update, and a crash on the way is mended by merging
again.  One writer at a time is assumed.

A merged table is named after its folder and read with ``read_table``.  The catalog must
outlive the session, as a metastore does.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.versions import latest_per_key
from ledgerlake.session import STORED


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a merged table is named after ``path``, or a readable Parquet table with a file lies there.

    Files below folders such as ``_temporary``, which a crashed write leaves, don't count.
    """
    return spark.catalog.tableExists(table_name(path)) or _holds_files(spark, path)


def _holds_files(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    fs, p = _fs(spark, path)
    root = fs.getFileStatus(p).getPath().toString()
    it = fs.listFiles(p, True)
    while it.hasNext():
        parts = it.next().getPath().toString()[len(root) :].split("/")
        if not any(x.startswith(("_", ".")) for x in parts) and (parts[-1] or root).endswith(".parquet"):
            return True
    return False


def persist_for_reuse(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several outputs read, in memory with spill to
    disk; a lost executor's blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by table partition before a partitioned write.

    The rebalance hint lets adaptive execution size the write tasks from the
    measured data: small partitions share a task (few files per folder) and a
    partition holding a large share of rows is split over several tasks, so a hot
    day neither stalls one writer nor becomes thousands of tiny files.
    """
    return df.hint("rebalance", *partition_cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols`` to a new table, or
    add it to a stored one with ``append``."""
    balanced(df, partition_cols).write.options(**STORED).mode(mode).partitionBy(*partition_cols).parquet(path)


def table_name(path: str) -> str:
    """The catalog name of the merged table at ``path``: a database for each parent folder."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"lake_{hashlib.sha1(parent.encode()).hexdigest()[:10]}.`{leaf}`"


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a merged table through the catalog, and any other from its root folder.

    Reading the root (not a glob) makes Spark honour a streaming sink's commit
    log, so files of unfinished micro-batches are ignored.
    """
    name = table_name(path)
    df = spark.table(name) if spark.catalog.tableExists(name) else spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _partition_value(value: object) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def _partition_label(cols: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) for c in cols])


def _touched_partitions(frames: Sequence[DataFrame], partition_cols: Sequence[str]) -> list[tuple]:
    """Distinct partition values of the frames.  The result has one entry per
    table partition at most (days, for this lake), so it is small by construction."""
    union = frames[0].select(*partition_cols)
    for f in frames[1:]:
        union = union.unionByName(f.select(*partition_cols))
    return [tuple(r) for r in union.distinct().collect()]


def _partition_spec(cols: Sequence[str], values: tuple) -> str:
    """The partition as SQL names it."""
    literal = lambda v: "null" if v is None else str(v) if isinstance(v, int) else "'" + _partition_value(v).replace("'", "\\'") + "'"
    return f"PARTITION ({', '.join(f'`{c}`={literal(v)}' for c, v in zip(cols, values, strict=True))})"


def _create_table(spark: SparkSession, path: str, contents: DataFrame, partition_cols: Sequence[str]) -> None:
    """Name the table at ``path`` in the catalog, with the partitions that its folder holds already."""
    name, (parent, _, _) = table_name(path), path.rstrip("/").rpartition("/")
    draft = f"{name.partition('.')[0]}.draft_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in contents.schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]} LOCATION '{parent}/_catalog'")
    spark.sql(f"CREATE TABLE {draft} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
    if _holds_files(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {draft}")
    # Renamed last, so that no reader finds the table without its partitions.
    spark.sql(f"ALTER TABLE {draft} RENAME TO {name}")


def replace_partitions(spark: SparkSession, path: str, contents: DataFrame, partition_cols: Sequence[str], touched: Sequence[tuple], work_root: str) -> None:
    """Give the ``touched`` partitions of the table at ``path`` new ``contents`` (which has rows of no others).

    The new files stay where they are written, in a new folder under ``work_root``.  The
    files they replace stay, too, and removing them is left to the table's owner.
    Partitions get their new rows before others lose them, so a reader in between may see
    a moved row twice but misses none.
    """
    folder = f"{work_root}/{uuid.uuid4().hex}"
    balanced(contents, partition_cols).write.options(**STORED).partitionBy(*partition_cols).parquet(folder)
    switch_partitions(spark, path, folder, contents, partition_cols, touched)


def switch_partitions(spark: SparkSession, path: str, folder: str, contents: DataFrame, partition_cols: Sequence[str], touched: Sequence[tuple]) -> None:
    """Point the ``touched`` partitions at those written to ``folder``, and drop the ones it lacks."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        _create_table(spark, path, contents, partition_cols)
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added, moved, emptied = [], [], []
    for values in touched:
        label = "/".join(f"{c}={_partition_value(v)}" for c, v in zip(partition_cols, values, strict=True))
        spec = _partition_spec(partition_cols, values)
        if path_exists(spark, f"{folder}/{label}"):
            (moved if label in known else added).append((spec, f"{folder}/{label}"))
        else:
            emptied.append(spec)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{spec} LOCATION '{place}'" for spec, place in added))
    for spec, place in moved:
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{place}'")
    if emptied:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(emptied)}")
    spark.catalog.refreshTable(name)


def _move(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def move_into_place(df: DataFrame, path: str, folder: str) -> None:
    """Write ``df`` out of readers' sight, then move it to ``<path>/<folder>`` in one step."""
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    df.write.options(**STORED).parquet(staging)
    fs, source = _fs(df.sparkSession, staging)
    _move(fs, source, _fs(df.sparkSession, f"{path}/{folder}")[1])


def set_aside(spark: SparkSession, path: str) -> None:
    """Move what is stored at ``path``, if anything, to a folder beside it."""
    fs, stored = _fs(spark, path)
    if fs.exists(stored):
        _move(fs, stored, _fs(spark, f"{path}_before-{uuid.uuid4().hex[:12]}")[1])


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    partition_cols: Sequence[str],
    work_root: str,
    newer_first: Sequence[str] | None = None,
) -> list[tuple]:
    """Upsert ``updates`` (unique per key) into the table at ``path``.

    Without ``newer_first`` every update replaces the stored row of its key; with
    it, the row with the greatest ``newer_first`` values wins and an older update
    is ignored.  A key whose partition changes leaves no stale copy behind.
    Returns the partitions that were rewritten.

    Finding the keys' current partitions reads only the key and partition
    columns of the table.
    """
    columns = updates.columns
    # The update is read by several jobs below (touched partitions, the merge
    # itself); keep it rather than recompute it from its sources each time.
    # One that the caller keeps stays kept for the caller's later jobs.
    kept = updates.storageLevel != StorageLevel.NONE
    updates = updates if kept else persist_for_reuse(updates)
    try:
        if not table_exists(spark, path):
            touched = _touched_partitions([updates], partition_cols)
            if touched:
                replace_partitions(spark, path, updates, partition_cols, touched, work_root)
            return touched
        target = read_table(spark, path, columns)
        homes = target.join(updates.select(key), key, "left_semi")
        touched = _touched_partitions([homes, updates], partition_cols)
        if not touched:
            return []
        labels = ["/".join(_partition_value(v) for v in t) for t in touched]
        current = target.filter(_partition_label(partition_cols).isin(labels))
        both = current.withColumn("_incoming", F.lit(0)).unionByName(updates.withColumn("_incoming", F.lit(1)))
        order = [F.col(c).desc() for c in (newer_first or [])] + [F.col("_incoming").desc()]
        merged = latest_per_key(both, key, order).drop("_incoming")
        replace_partitions(spark, path, merged.select(*columns), partition_cols, touched, work_root)
        return touched
    finally:
        if not kept:
            updates.unpersist()


def replace_partitions_from(
    spark: SparkSession,
    path: str,
    contents: DataFrame,
    partition_filter: Column,
    partition_cols: Sequence[str],
    work_root: str,
) -> list[tuple]:
    """Rebuild every partition of the table selected by ``partition_filter`` from
    ``contents``; partitions outside the filter are not touched.

    ``contents`` is computed once: the days it holds are read from the folder it is written to.
    """
    folder = f"{work_root}/{uuid.uuid4().hex}"
    chosen = contents.filter(partition_filter)
    balanced(chosen, partition_cols).write.options(**STORED).partitionBy(*partition_cols).parquet(folder)
    homes = [spark.read.schema(contents.select(*partition_cols).schema).parquet(folder)]
    if table_exists(spark, path):
        homes.append(read_table(spark, path, partition_cols).filter(partition_filter))
    touched = _touched_partitions(homes, partition_cols)
    if touched:
        switch_partitions(spark, path, folder, chosen, partition_cols, touched)
    return touched


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows to a merged table through the catalog, and to any other in its folder."""
    spark, name = rows.sparkSession, table_name(path)
    if spark.catalog.tableExists(name):
        rows.select(*spark.table(name).columns).write.insertInto(name)
    else:
        rows.write.mode("append").parquet(path)


def lake_presence(spark: SparkSession, path: str, partition_cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """One row: committed data files, distinct partitions, rows, and ``passed``
    (rows > 0).  A missing or empty lake gives (0, 0, 0, false)."""
    if not table_exists(spark, path):
        return spark.createDataFrame(
            [(0, 0, 0, False)], "data_files bigint, partitions bigint, rows bigint, passed boolean"
        )
    lake = spark.read.parquet(path)
    stats = lake.agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("data_files"),
        F.count_distinct(F.struct(*partition_cols)).alias("partitions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stats.select(
        F.col("data_files").cast("bigint"),
        F.col("partitions").cast("bigint"),
        F.col("rows").cast("bigint"),
        (F.col("rows") > 0).alias("passed"),
    )


def check_data_present(spark: SparkSession, path: str, partition_cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """The lake's presence figures; raises when the lake is missing or empty, so
    the calling run stops before loading nothing."""
    stats = lake_presence(spark, path, partition_cols)
    row = stats.first()
    if row is None or not row["passed"]:
        raise LakeEmpty(f"no committed rows in {path}")
    return stats


class LakeEmpty(RuntimeError):
    """The lake a run depends on is missing or holds no rows."""
