"""Payment-transaction lake on Spark.

Raw broker messages and card-history exports are parsed, validated and landed in a
day-partitioned Parquet lake (Bronze and dead letters), loaded incrementally into a
deduplicated raw table with an audit trail, and turned into a transaction fact table,
customer and merchant dimensions, daily summaries, stream metrics and data-quality
reports.  Every step is a DataFrame-to-DataFrame function, so batch jobs and
Structured Streaming queries share the same row-level logic and Catalyst plans the
whole chain at once.
"""

from ledgerlake.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
