"""Property test: for random event-time texts and amounts, Spark's validation
agrees with the plain-Python rules on every broken rule."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import brute_force as bf
from ledgerlake.plans import topic_jobs
from topic_builder import event, message, write_topic

digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
fragments = st.sampled_from(["2025-06-", "2024-02-", "T", " ", ":", ".", "Z", "+05:30", "-03:00", "x", "", "1999-12-31 23:59:59"])
timestamps = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "  "]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.one_of(st.just(""), st.builds(lambda n: "." + n, st.text(alphabet="0123456789", min_size=1, max_size=8))),
        st.sampled_from(["", "Z", "+05:30", "-11:00", "+5:30", "z"]),
    ),
    st.lists(st.one_of(fragments, digits), max_size=8).map("".join),
    st.none(),
)
amounts = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e9, max_value=1.1e8),
    st.sampled_from([0.0, 0.004, 0.005, 99.999, 1e8, 99999999.99, 99999999.995, -0.0]),
    st.none(),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate], derandomize=False)
@given(st.lists(st.tuples(timestamps, amounts), min_size=50, max_size=150))
def test_rules_agree_with_model(spark, cases):
    broker = dt.datetime(2025, 6, 3)
    msgs = [
        message(0, i, broker, event(f"T{i}", "C", "M", "Food", a, "SUCCESS", "UPI", ts, 0))
        for i, (ts, a) in enumerate(cases)
    ]
    root = write_topic(tempfile.mkdtemp(prefix="rules-"), msgs)
    got = {r["kafka_offset"]: r["failed_rules"] for r in topic_jobs.validate_transactions(spark, root).collect()}
    expected = bf.validated(
        [{**m, "timestamp": m["timestamp"].replace(tzinfo=None)} for m in msgs]
    )
    for e in expected:
        assert got[e["kafka_offset"]] == e["failed_rules"], (cases[e["kafka_offset"]], got[e["kafka_offset"]], e["failed_rules"])
