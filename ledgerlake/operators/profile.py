"""A profile of every column of a table, from one pass over its distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlake.session import written

# Ranks that the sketch of the median may be wrong by, as a share of all values.
MEDIAN_ERROR = 0.001


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, blanks, distinct values, the most frequent value, and the spread of numbers.

    ``blanks`` counts texts that are empty or only spaces.  Of equally frequent texts the
    smallest is ``top_value``; numbers have a ``top_count`` only.  Counts are exact, and
    ``median_number`` comes from a quantile sketch.  An empty table still has all its rows.

    All columns are counted together: every row becomes a (column, value) pair for each
    column, and pairs are counted before the shuffle, so a frequent value costs one row for
    each task.
    """
    stored = written(table, "profiled-table")
    numeric = [f.name for f in table.schema if isinstance(f.dataType, NumericType)]
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in table.columns)))
    values = stored.select(pairs).groupBy("field", "value").agg(F.count("*").alias("n"))
    missing, blank = F.col("value").isNull(), F.col("value").isNotNull() & (F.trim("value") == "")
    counts = values.groupBy("field").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(~missing, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    figures = {"min": F.min, "max": F.max, "mean": F.avg, "median": lambda c: F.approx_percentile(c, 0.5, int(1 / MEDIAN_ERROR))}
    spread = stored.agg(
        F.array(*(F.struct(F.lit(c).alias("field"), *(figure(F.col(c).cast("double")).alias(f"{name}_number") for name, figure in figures.items())) for c in numeric)).alias("spread")
    ).select(F.inline("spread")) if numeric else stored.sparkSession.createDataFrame([], "field string, min_number double, max_number double, mean_number double, median_number double")
    fields = stored.sparkSession.createDataFrame([(c, c not in numeric) for c in table.columns], "field string, is_text boolean")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return (
        F.broadcast(fields).join(counts, "field", "left").join(spread, "field", "left")
        .select(
            "field", *map(zero, ("rows", "nulls", "blanks", "distinct_values")), F.when(F.col("is_text"), F.col("top.value")).alias("top_value"),
            F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"), *(f"{name}_number" for name in figures),
        )
    )
