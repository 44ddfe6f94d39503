"""What producers really send, against the declared event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlake.operators.ingest import STRICT_JSON, closes_once, payload_text
from ledgerlake.schemas import EVENT_FIELDS

ABSENT = "absent"


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    other = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
    for spark_name, json_name in other.items():
        kind = kind.when(name == spark_name, json_name)
    return kind.otherwise("number")


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Count the messages by top-level field and JSON type: field, json_type, messages, first_seen, last_seen, expected.

    Payloads that are no single JSON object are left out, as the ingest rejects them whole.
    A declared field that an object lacks counts as "absent", so the messages of each
    declared field add up to all objects.  ``expected`` tells whether the field is declared
    and holds null or its declared type.  A name that occurs twice in an object counts twice.
    """
    text = payload_text(F.col("value"))
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, variant>>", STRICT_JSON)
    # As a generator, so that each message is decoded once.
    decoded = messages.select(F.inline(F.array(F.struct(objects.alias("objects"), closes_once(text).alias("closed"), F.col("timestamp").alias("seen")))))
    fields = F.get("objects", F.lit(0))
    single = decoded.filter(F.col("closed") & (F.size("objects") == 1) & fields.isNotNull()).select("seen", fields.alias("fields"))
    declared = {name: "number" if isinstance(kind, NumericType) else "string" for name, kind in EVENT_FIELDS}
    lacking = F.array_except(F.array(*map(F.lit, declared)), F.map_keys("fields"))
    found = F.concat(
        F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type"))),
        F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit(ABSENT).alias("json_type"))),
    )
    counted = single.select("seen", F.inline(found)).groupBy("field", "json_type").agg(
        F.count("*").alias("messages"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )
    wanted = F.create_map(*(F.lit(part) for pair in declared.items() for part in pair))[F.col("field")]
    return counted.withColumn("expected", F.coalesce(wanted.isNotNull() & F.col("json_type").isin("null") | (F.col("json_type") == wanted), F.lit(False)))
