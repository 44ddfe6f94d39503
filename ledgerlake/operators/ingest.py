"""Row-level ingest steps: decode, validate, stamp and route each message.

These functions are shared by the streaming ingest, the batch card import and the
batch jobs that recompute the lake's contents, so one rule set decides what is valid
everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlake.functions import local_datetime, to_cents, utc_instant
from ledgerlake.schemas import (
    BRONZE_COLUMNS,
    DEAD_LETTER_COLUMNS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
)

ERROR_REASON = "Validation failed: missing required fields or invalid amount"
DATA_SOURCE = "kafka_stream"
PROCESSING_VERSION = "1.0"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


TEXT_FIELDS = [c for c in EVENT_COLUMNS if c not in ("amount", "is_fraud")]
STRICT_JSON = {"allowSingleQuotes": "false"}


def _may_have_wrong_type(text: Column) -> Column:
    """Whether a payload may hold a field of the wrong JSON type; never false when it does.

    The pattern stops at quotes only: at one that ends the name of a bare value, unless
    the field is a number, or that of an amount given as text.  Names written with escapes
    can't be told apart and count as suspicious.
    """
    escaped = text.contains("\\u00") & text.rlike(r"\\u00[5-7]")
    return text.rlike(r'"(?:(?=\s*:\s*[-0-9tfNI{\[])(?<!(?:amount|is_fraud)")|(?<=amount")\s*:\s*")') | escaped


def _wrong_types(payload: Column) -> Column:
    """Per text field, and for ``amount`` last, whether its value has the wrong JSON type.

    Spark's JSON reader renders any value of a text field as text and takes an amount
    given as the text "NaN" or "Infinity" for a number; the event schema wants null.  Read
    as text, a bare NaN keeps quotes that the text "NaN" loses.
    """
    fields = ", ".join(f"`{c}`: variant" for c in TEXT_FIELDS)
    typed = F.from_json(payload, f"array<struct<{fields}, amount: string>>", STRICT_JSON)
    return F.get(
        F.transform(
            typed,
            lambda e: F.array(*[F.schema_of_variant(e[c]) != "STRING" for c in TEXT_FIELDS], e["amount"].rlike("^[+-]?[IN]")),
        ),
        F.lit(0),
    )


def closes_once(text: Column) -> Column:
    """Whether ``text`` as the only element of a JSON array ends that array nowhere itself.

    Read as the only element of an array, an object with anything after it is an error.
    Only a payload with a closing bracket could end that array early; such a payload must
    also read as the field of an object.
    """
    closed = F.from_json(F.concat(F.lit('{"event":'), text, F.lit("}")), "event string", STRICT_JSON)["event"].isNotNull()
    return F.when(text.contains("]"), closed).otherwise(True)


def parse_events(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decode each broker message into the 18 event fields plus broker metadata.

    A payload that is null, empty, not JSON or not exactly one JSON object gives
    all-null fields; a field of the wrong JSON type is null on its own.  With
    ``keep_payload`` the decoded text is kept as ``raw_value`` for dead letters.
    """
    text = F.col("_text")
    payload = F.concat(F.lit("["), text, F.lit("]"))
    # The decode is a one-row generator so that it runs once per message: filters
    # on the decoded fields cannot be pushed below a generator, which would
    # otherwise re-parse the JSON once per referenced field.
    decoded = F.struct(
        F.from_json(payload, ArrayType(EVENT_SCHEMA), STRICT_JSON).alias("_events"),
        closes_once(text).alias("_closed"),
        F.when(_may_have_wrong_type(text), _wrong_types(payload)).alias("_wrong"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        *([text.alias("raw_value")] if keep_payload else []),
    )
    parsed = messages.withColumn("_text", payload_text(F.col("value"))).select(F.inline(F.array(decoded)))
    flag = {name: i for i, name in enumerate([*TEXT_FIELDS, "amount"])}
    single = F.col("_closed") & (F.size("_events") == 1)

    def field(c: str) -> Column:
        usable = single & ~F.coalesce(F.col("_wrong")[flag[c]], F.lit(False)) if c in flag else single
        return F.when(usable, F.col("_events")[0][c]).alias(c)

    return parsed.select(
        *[field(c) for c in EVENT_COLUMNS],
        "kafka_timestamp",
        "kafka_offset",
        "kafka_partition",
        *(["raw_value"] if keep_payload else []),
    )


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def validation_rules() -> list[tuple[str, Column]]:
    """The validation rules in reporting order, each as (name, broken-when)."""
    amount = F.col("amount")
    present_ts = F.col("timestamp").isNotNull() & (F.col("timestamp") != F.lit(""))
    return [
        ("missing_transaction_id", _missing_text("transaction_id")),
        ("missing_customer_id", _missing_text("customer_id")),
        ("missing_timestamp", _missing_text("timestamp")),
        ("missing_amount", amount.isNull()),
        ("non_positive_amount", amount <= F.lit(0.0)),
        (
            "amount_out_of_range",
            amount.isNotNull() & (amount > F.lit(0.0)) & to_cents(amount).isNull(),
        ),
        ("unparseable_timestamp", present_ts & local_datetime("timestamp").isNull()),
    ]


def validate_transactions(parsed: DataFrame) -> DataFrame:
    """Flag each parsed message valid or invalid and name the rules it breaks.

    ``failed_rules`` lists broken rules in rule order; ``is_valid`` is true exactly
    when it is empty and is never null.
    """
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in validation_rules()]))
    return (
        parsed.withColumn("failed_rules", broken)
        .withColumn("is_valid", F.size("failed_rules") == F.lit(0))
        .withColumn("error_reason", F.when(~F.col("is_valid"), F.lit(ERROR_REASON)))
    )


def add_event_partitions(df: DataFrame) -> DataFrame:
    """Derive ``processing_date`` (event time as a UTC instant) and the
    ``year/month/day/hour`` partition parts from the event-time text."""
    local = F.col("_local")
    return (
        df.withColumn("_local", local_datetime("timestamp"))
        .withColumns(
            {
                "processing_date": utc_instant(local),
                "year": F.year(local),
                "month": F.month(local),
                "day": F.dayofmonth(local),
                "hour": F.hour(local),
            }
        )
        .drop("_local")
    )


def add_ingest_metadata(
    df: DataFrame,
    now: Column | None = None,
    source: str = DATA_SOURCE,
    version: str = PROCESSING_VERSION,
) -> DataFrame:
    """Stamp processing clocks and lineage labels on each row."""
    clock = now if now is not None else F.current_timestamp()
    return df.withColumns(
        {
            "validation_timestamp": clock,
            "ingestion_timestamp": clock,
            "batch_timestamp": clock,
            "data_source": F.lit(source),
            "processing_version": F.lit(version),
        }
    )


def prepare_messages(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Parse, validate and stamp broker messages; the payload is kept for routing."""
    return add_ingest_metadata(
        add_event_partitions(validate_transactions(parse_events(messages, keep_payload=True))),
        now=now,
    )


def split_by_validity(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route each prepared row to exactly one side: (Bronze rows, dead letters)."""
    return bronze_rows(prepared), dead_letter_rows(prepared)


def bronze_rows(prepared: DataFrame) -> DataFrame:
    """Valid rows in the Bronze layout."""
    return prepared.filter(F.col("is_valid")).select(*BRONZE_COLUMNS)


def dead_letter_rows(prepared: DataFrame) -> DataFrame:
    """Invalid rows with their payload text and broken rules."""
    return prepared.filter(~F.col("is_valid")).select(*DEAD_LETTER_COLUMNS)


def valid_events(messages: DataFrame) -> DataFrame:
    """Valid parsed messages with their event partitions (the Bronze rows without
    processing clocks), for batch recomputation of the lake's contents."""
    checked = validate_transactions(parse_events(messages))
    return add_event_partitions(checked.filter(F.col("is_valid")))
