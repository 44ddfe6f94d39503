"""The relational warehouse: appending loads to a table and reading it back as
the models' source.

``append_jdbc`` / ``read_jdbc`` talk to a database over JDBC (PostgreSQL in
production; Spark partitions the read by a numeric column when given bounds).
``append_catalog_table`` / ``read_catalog_table`` do the same against a table of
Spark's own catalog, for deployments whose warehouse is the lakehouse itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.lake import move_into_place, path_exists, table_name


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to ``table``; each task writes its partition in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read ``table``; with a numeric column and bounds the read is split into
    ``partitions`` parallel range queries."""
    if partition_column and lower is not None and upper is not None and partitions:
        return spark.read.jdbc(url, table, partition_column, lower, upper, partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def append_catalog_table(df: DataFrame, name: str, path: str) -> None:
    """Append rows to catalog table ``name`` stored at ``path`` (created on
    first use)."""
    df.write.mode("append").option("path", path).saveAsTable(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the partitioned Parquet table at ``path`` readable by ``name``: a merged
    table through a view, always as it is, and any other with the partitions it has now."""
    merged = table_name(path)
    if spark.catalog.tableExists(merged):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {merged}")
        return
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def append_load(rows: DataFrame, path: str, run_number: int, load_id: str) -> None:
    """Append one load to the table at ``path``, partitioned by run number and load.

    The load is written aside and moved in as one folder, so a load repeated after a
    crash at any point is there once, under the run that first delivered it.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema("run_number int, load_id string").parquet(path)
        if not stored.filter(F.col("load_id") == F.lit(load_id)).isEmpty():
            return
    move_into_place(rows, path, f"run_number={run_number}/load_id={load_id}")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name)
