"""Exact order statistics per group without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def median_distinct(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the median of its distinct integer values, rounded down: group, ``median``.

    Spark's exact percentile holds all distinct values of a group in one task.  Here they
    are counted by buckets of neighbouring values, running counts find the bucket that
    holds the middle, and only that bucket's values are ranked.
    """
    bucket = F.floor(F.col(value) / F.lit(BUCKET_WIDTH))
    distinct = df.select(group, value).filter(F.col(value).isNotNull()).distinct().withColumn("_bucket", bucket)
    whole = Window.partitionBy(group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        distinct.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bucket", "_n", F.sum("_n").over(whole).alias("_all"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"))
        .withColumns({"_low": F.expr("(_all + 1) div 2"), "_high": F.expr("_all div 2 + 1")})
    )
    middle = counts.filter("_low between _ahead + 1 and _ahead + _n or _high between _ahead + 1 and _ahead + _n")
    rank = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(value)) + F.col("_ahead")
    return (
        distinct.join(middle, [group, "_bucket"])
        .withColumn("_rank", rank)
        .filter("_rank = _low or _rank = _high")
        .groupBy(group)
        .agg(F.floor((F.min(value) + F.max(value)) / 2).alias("median"))
    )
