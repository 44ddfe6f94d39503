"""Expressions used across the pipeline.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local date-time as the event feeds write it: date, 'T' or one space, time, an
# optional 1-6 digit fraction and an optional zone suffix ('Z' or +HH:mm / -HH:mm)
# that is ignored.
LOCAL_DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"

# Placeholder the merchant surrogate key writes for a null part.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def local_datetime(text: Column | str) -> Column:
    """Zoneless date-time of an event-time text, or null when it does not read.

    The text must match the pattern exactly and the date must exist
    (``2025-06-31`` gives null); the zone suffix is dropped, not applied.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The extract is empty unless the whole text matches; the cast accepts either
    # separator and rejects dates that do not exist.
    return F.regexp_extract(text, LOCAL_DATETIME_PATTERN, 1).try_cast("timestamp_ntz")


def utc_instant(local: Column) -> Column:
    """Read a zoneless date-time as a UTC instant, whatever the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp")


def utc_wallclock(instant: Column) -> Column:
    """The UTC wall-clock (zoneless) reading of an instant."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(instant))


def to_cents(amount: Column) -> Column:
    """Round a double amount half away from zero to a ``decimal(10,2)``.

    Null when the value does not fit (NaN, infinities, 10^8 or more).
    """
    return amount.try_cast("decimal(10,2)")


def pct_rate(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` rounded half up to 2 places, computed in
    exact decimal arithmetic (doubles mis-round fractions such as 23/160)."""
    exact = numerator.cast("decimal(20,0)") * F.lit(100) / denominator.cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(5,2)")


def avg_money(total: Column, count: Column) -> Column:
    """Exact average of a money sum over a row count, rounded half up to 6 places."""
    return F.round(total / count.cast("decimal(20,0)"), 6).cast("decimal(14,6)")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', nulls written as a placeholder."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]))


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as lower-case hex; null for null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
