"""Card-history exports: reading the CSV and mapping its lines to transaction events.

The mapping is a pure projection, so an export of any size is normalized in one
pass with no row numbering: the transaction id is built from the export's own
``trans_num`` and the run id, which keeps ids stable when the same run is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import CARD_COLUMNS, CARD_SCHEMA, EVENT_FIELDS

# Fixed values of every card-feed event.
CARD_CONSTANTS = {
    "payment_method": "Card",
    "status": "SUCCESS",
    "failure_reason": None,
    "country": "USA",
    "currency": "USD",
    "device_type": "Mobile",
    "ip_address": "192.168.1.1",
}

# The normalized events of an export, as SQL; {run_id} and {now} are the run's
# parameters.
NORMALIZED_CARD_EVENTS_SQL = """
SELECT
  'TXN_' || trans_num || '_' || '{run_id}' AS transaction_id,
  coalesce(cc_num, 'UNKNOWN') AS customer_id,
  regexp_replace(coalesce("first", '') || ' ' || coalesce("last", ''), '^\\s+|\\s+$', '', 'g') AS customer_name,
  lower(coalesce("first", 'user')) || '.' || lower(coalesce("last", 'example')) || '@email.com' AS customer_email,
  coalesce(merchant, 'Unknown Merchant') AS merchant_name,
  coalesce(category, 'misc_net') AS merchant_category,
  CASE WHEN regexp_full_match(trim(amt), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(amt) AS DOUBLE) ELSE 0.0 END AS amount,
  'Card' AS payment_method,
  'SUCCESS' AS status,
  CAST(NULL AS VARCHAR) AS failure_reason,
  coalesce(trans_date_trans_time, '{now}') AS "timestamp",
  coalesce(city, 'Unknown') AS city,
  coalesce(state, 'Unknown') AS state,
  'USA' AS country,
  'USD' AS currency,
  'Mobile' AS device_type,
  '192.168.1.1' AS ip_address,
  coalesce(CASE WHEN regexp_full_match(is_fraud, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(is_fraud) AS INTEGER) END, 0) AS is_fraud
FROM card_history
"""

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


# What stands for null in exports that this library writes, so that empty text stays empty text.
NULL_CELL = "\0N"
# Quotes inside a cell are doubled, and outer spaces belong to the cell.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_card_csv(cards: DataFrame, path: str) -> None:
    """Write an export that ``read_card_csv(..., null_cell=NULL_CELL)`` reads back exactly as it was."""
    cards.select(*CARD_COLUMNS).write.options(**_CSV, nullValue=NULL_CELL, emptyValue='""').csv(path)


def read_card_csv(spark: SparkSession, path: str, null_cell: str = "") -> DataFrame:
    """Read an export with a header row and every column declared as text.

    ``null_cell`` is what stands for null, by default an empty cell.  A cell may hold line
    breaks, so each file is read by one task; an export of many files is read in parallel.
    """
    return spark.read.schema(CARD_SCHEMA).options(**_CSV, nullValue=null_cell, emptyValue="", multiLine="true").csv(path)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_card_transactions(cards: DataFrame, run_id: str, now: str) -> DataFrame:
    """Map export lines to the 18-field event, one event per line.

    Missing cells get the feed's defaults; an unreadable amount becomes 0.0, which
    validation later rejects as non-positive.
    """
    first, last = F.col("first"), F.col("last")
    amt = F.trim(F.col("amt"))
    fraud = F.col("is_fraud")
    mapped = {
        "transaction_id": F.concat(F.lit("TXN_"), F.col("trans_num"), F.lit("_"), F.lit(run_id)),
        "customer_id": F.coalesce(F.col("cc_num"), F.lit("UNKNOWN")),
        "customer_name": _strip(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))),
        "customer_email": F.concat(
            F.lower(F.coalesce(first, F.lit("user"))),
            F.lit("."),
            F.lower(F.coalesce(last, F.lit("example"))),
            F.lit("@email.com"),
        ),
        "merchant_name": F.coalesce(F.col("merchant"), F.lit("Unknown Merchant")),
        "merchant_category": F.coalesce(F.col("category"), F.lit("misc_net")),
        "amount": F.when(amt.rlike(_DECIMAL_TEXT), amt.cast("double")).otherwise(F.lit(0.0)),
        "timestamp": F.coalesce(F.col("trans_date_trans_time"), F.lit(now)),
        "city": F.coalesce(F.col("city"), F.lit("Unknown")),
        "state": F.coalesce(F.col("state"), F.lit("Unknown")),
        "is_fraud": F.coalesce(F.when(fraud.rlike(_INTEGER_TEXT), F.trim(fraud).try_cast("int")), F.lit(0)),
    }
    cols = []
    for name, dtype in EVENT_FIELDS:
        expr = mapped[name] if name in mapped else F.lit(CARD_CONSTANTS[name])
        cols.append(expr.cast(dtype).alias(name))
    return cards.select(*cols)
