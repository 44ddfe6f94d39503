"""Declared schemas and column lists of every stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 18 fields of a transaction event, in wire order.  Every field is nullable.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", S),
    ("customer_id", S),
    ("customer_name", S),
    ("customer_email", S),
    ("merchant_name", S),
    ("merchant_category", S),
    ("amount", T.DoubleType()),
    ("payment_method", S),
    ("status", S),
    ("failure_reason", S),
    ("timestamp", S),
    ("city", S),
    ("state", S),
    ("country", S),
    ("currency", S),
    ("device_type", S),
    ("ip_address", S),
    ("is_fraud", T.IntegerType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Broker envelope of one delivered message.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", S, True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

KAFKA_COLUMNS = ["kafka_timestamp", "kafka_offset", "kafka_partition"]
PARSED_COLUMNS = EVENT_COLUMNS + KAFKA_COLUMNS
VALIDATED_COLUMNS = PARSED_COLUMNS + ["is_valid", "error_reason", "failed_rules"]
PARTITION_COLUMNS = ["year", "month", "day"]

# Bronze lake layout: valid deliveries with validation and lineage columns.
BRONZE_COLUMNS = PARSED_COLUMNS + [
    "is_valid",
    "validation_timestamp",
    "error_reason",
    "ingestion_timestamp",
    "processing_date",
    "year",
    "month",
    "day",
    "hour",
    "batch_timestamp",
    "data_source",
    "processing_version",
]

# Dead letters keep the rules each message broke and its payload as text.
DEAD_LETTER_COLUMNS = VALIDATED_COLUMNS + ["raw_value", "year", "month", "day"]

# The raw (Silver) table: newest valid version of each transaction.
RAW_COLUMNS = PARSED_COLUMNS + ["processing_date", "year", "month", "day", "hour"]

STAGED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "customer_name",
    "customer_email",
    "merchant_name",
    "merchant_category",
    "amount",
    "payment_method",
    "status",
    "failure_reason",
    "city",
    "state",
    "country",
    "currency",
    "device_type",
    "ip_address",
    "is_fraud",
    "transaction_timestamp",
    "ingestion_timestamp",
    "is_successful",
    "transaction_size",
    "partition_year",
    "partition_month",
    "partition_day",
]

ENRICHED_COLUMNS = STAGED_COLUMNS + [
    "merchant_id",
    "transaction_hour",
    "day_of_week",
    "transaction_date",
    "time_of_day",
]

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "is_fraud",
    "is_successful",
    "payment_method",
    "transaction_size",
    "time_of_day",
    "city",
    "state",
    "country",
    "transaction_timestamp",
    "transaction_date",
    "transaction_hour",
    "day_of_week",
    "ingestion_timestamp",
]

# Card-history export: every cell is read as text, exactly as in the file.
CARD_COLUMNS = [
    "trans_num",
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "city",
    "state",
    "zip",
    "dob",
    "unix_time",
    "is_fraud",
]
CARD_SCHEMA = T.StructType([T.StructField(c, S, True) for c in CARD_COLUMNS])

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("table_name", S, True),
        T.StructField("last_loaded_year", T.IntegerType(), True),
        T.StructField("last_loaded_month", T.IntegerType(), True),
        T.StructField("last_loaded_day", T.IntegerType(), True),
        T.StructField("load_timestamp", T.TimestampType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("status", S, True),
        T.StructField("run_id", S, True),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("error_message", S, True),
    ]
)
