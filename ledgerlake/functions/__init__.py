"""Column-level helpers shared by the operators (all built-in Spark expressions)."""

from ledgerlake.functions.columns import (
    avg_money,
    keyed_digest,
    local_datetime,
    pct_rate,
    surrogate_key,
    to_cents,
    utc_date,
    utc_wallclock,
    utc_instant,
)

__all__ = [
    "avg_money",
    "keyed_digest",
    "local_datetime",
    "pct_rate",
    "surrogate_key",
    "to_cents",
    "utc_date",
    "utc_wallclock",
    "utc_instant",
]
