"""Plain-Python model of the transaction rules, row by row, used as the expected
side of the tests.  It is deliberately naive: no Spark, no vectorization, just the
rules as written."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

EVENT_FIELDS = [
    "transaction_id", "customer_id", "customer_name", "customer_email", "merchant_name",
    "merchant_category", "amount", "payment_method", "status", "failure_reason", "timestamp",
    "city", "state", "country", "currency", "device_type", "ip_address", "is_fraud",
]
RULES = [
    "missing_transaction_id", "missing_customer_id", "missing_timestamp", "missing_amount",
    "non_positive_amount", "amount_out_of_range", "unparseable_timestamp",
]
_LOCAL = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|[+-]\d{2}:\d{2})?")


def decode(value: bytes | None) -> dict:
    event = {f: None for f in EVENT_FIELDS}
    if value is None:
        return event
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return event
    if not isinstance(obj, dict):
        return event
    for f in EVENT_FIELDS:
        v = obj.get(f)
        if f == "amount":
            event[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif f == "is_fraud":
            in_range = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            event[f] = v if in_range else None
        else:
            event[f] = v if isinstance(v, str) else None
    return event


def local_dt(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _LOCAL.fullmatch(text)
    if not m:
        return None
    date, hh, mm, ss, frac = m.groups()
    try:
        d = dt.date.fromisoformat(date)
        return dt.datetime(d.year, d.month, d.day, int(hh), int(mm), int(ss), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def cents(x: float | None) -> Decimal | None:
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    q = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=Context(prec=800))
    return None if abs(q) >= Decimal("100000000") else q


def failed_rules(e: dict) -> list[str]:
    out = []
    if e["transaction_id"] in (None, ""):
        out.append("missing_transaction_id")
    if e["customer_id"] in (None, ""):
        out.append("missing_customer_id")
    if e["timestamp"] in (None, ""):
        out.append("missing_timestamp")
    a = e["amount"]
    if a is None:
        out.append("missing_amount")
    else:
        if not math.isnan(a) and a <= 0:
            out.append("non_positive_amount")
        if (math.isnan(a) or a > 0) and cents(a) is None:
            out.append("amount_out_of_range")
    if e["timestamp"] not in (None, "") and local_dt(e["timestamp"]) is None:
        out.append("unparseable_timestamp")
    return out


def validated(messages: list[dict]) -> list[dict]:
    """messages: dicts with partition, offset, timestamp, value."""
    rows = []
    for m in messages:
        e = decode(m["value"])
        e.update(kafka_timestamp=m["timestamp"], kafka_offset=m["offset"], kafka_partition=m["partition"])
        e["failed_rules"] = failed_rules(e)
        e["is_valid"] = not e["failed_rules"]
        ts = local_dt(e["timestamp"])
        e["local"] = ts
        e["year"], e["month"], e["day"], e["hour"] = (ts.year, ts.month, ts.day, ts.hour) if ts else (None,) * 4
        rows.append(e)
    return rows


def latest_versions(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        if not r["is_valid"]:
            continue
        k = (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"])
        cur = best.get(r["transaction_id"])
        if cur is None or k > (cur["kafka_timestamp"], cur["kafka_partition"], cur["kafka_offset"]):
            best[r["transaction_id"]] = r
    return best


def merchant_id(name: str | None, category: str | None) -> str | None:
    if name is None or category is None:
        return None
    return hashlib.md5(f"{name}-{category}".encode()).hexdigest()


def enriched(raw: dict[str, dict]) -> list[dict]:
    out = []
    for r in raw.values():
        a = r["amount"]
        ts = r["local"]
        hour = ts.hour
        out.append(
            {
                **r,
                "amount_cents": cents(a),
                "is_successful": r["status"] == "SUCCESS",
                "transaction_size": "small" if a < 100 else ("medium" if a <= 1000 else "large"),
                "merchant_id": merchant_id(r["merchant_name"], r["merchant_category"]),
                "transaction_date": ts.date(),
                "transaction_hour": hour,
                "day_of_week": (ts.weekday() + 1) % 7,
                "time_of_day": "morning" if 6 <= hour <= 11 else "afternoon" if 12 <= hour <= 17 else "evening" if hour >= 18 else "night",
            }
        )
    return out


def rate(n: int, d: int) -> Decimal:
    return (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def daily_summary(rows: list[dict]) -> dict:
    days: dict = {}
    for r in rows:
        days.setdefault(r["transaction_date"], []).append(r)
    out = {}
    for d, rs in days.items():
        n = len(rs)
        total = sum(r["amount_cents"] for r in rs)
        succ = sum(1 for r in rs if r["is_successful"])
        fraud = [r for r in rs if r["is_fraud"] == 1]
        out[d] = {
            "total_transactions": n,
            "unique_customers": len({r["customer_id"] for r in rs if r["customer_id"] is not None}),
            "unique_merchants": len({r["merchant_id"] for r in rs if r["merchant_id"] is not None}),
            "total_revenue": total,
            "avg_transaction_amount": (total / n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP),
            "min_transaction_amount": min(r["amount_cents"] for r in rs),
            "max_transaction_amount": max(r["amount_cents"] for r in rs),
            "successful_transactions": succ,
            "failed_transactions": n - succ,
            "success_rate": rate(succ, n),
            "fraud_transactions": len(fraud),
            "fraud_amount": sum((r["amount_cents"] for r in fraud), Decimal("0.00")),
            "fraud_rate": rate(len(fraud), n),
            "upi_count": sum(1 for r in rs if r["payment_method"] == "UPI"),
            "card_count": sum(1 for r in rs if r["payment_method"] == "Card"),
            "netbanking_count": sum(1 for r in rs if r["payment_method"] == "NetBanking"),
            "wallet_count": sum(1 for r in rs if r["payment_method"] == "Wallet"),
        }
    return out
