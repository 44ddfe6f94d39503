"""Session construction and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or staged merges put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder lives on
shared storage, so a lost executor or a restarted driver finds everything again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clocks, adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Stored rows take about two thirds of the space that Spark's default codec needs.
STORED = {"compression": "zstd"}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlake",
    shuffle_partitions: int | None = None,
    **conf: str,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` sets the initial shuffle width; adaptive execution then
    coalesces it to about 64 MB per task from measured sizes.  On a large cluster
    set it well above the core count (for example a few times the number of
    executor cores), so that no reducer receives more than fits in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder.

    That is ``spark.checkpoint.dir`` when the session names one.  Otherwise the
    jobs work under the catalog's warehouse folder (``spark.sql.warehouse.dir``),
    which a cluster keeps on shared storage for its tables, and the session's
    checkpoint folder is set to it so lineage checkpoints land there too.  On a
    cluster one of the two must be set, since executors don't share local folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local") and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_ledgerlake_work"
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared work folder."""
    return f"{shared_dir(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate that several outputs read to the shared folder, and read it back.

    Unlike a cached table it can't be picked up by a later query over newer inputs.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.options(**STORED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
