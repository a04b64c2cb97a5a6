"""Explicit schemas for all datasets the library reads and writes.

All columns are nullable, and all timestamps are UTC values stored without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
NUMBER = DoubleType()
COUNT = LongType()
SMALL_COUNT = IntegerType()
TIME = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extended(schema: StructType, **column_types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns, in the order given."""
    return StructType([schema[name] for name in names])


PAYMENTS = columns(
    payment_id=TEXT,
    bank_code=TEXT,
    amount=NUMBER,
    payment_type=TEXT,
    status=TEXT,
    currency=TEXT,
    event_time=TIME,
    received_at=TIME,
)

# Message payload schemas: the fields producers write and the fields the jobs parse.
PUBLISHED_PAYMENT = subset(
    PAYMENTS,
    "payment_id",
    "bank_code",
    "amount",
    "payment_type",
    "status",
    "currency",
    "event_time",
)
DECODED_PAYMENT = subset(
    PAYMENTS,
    "payment_id",
    "bank_code",
    "amount",
    "payment_type",
    "status",
    "event_time",
)

# The payment columns required to compute window metrics.
METRICS_INPUT = subset(PAYMENTS, "bank_code", "amount", "status", "event_time")

MESSAGES = columns(
    topic_partition=COUNT,
    log_offset=COUNT,
    appended_at=TIME,
    msg_key=BYTES,
    msg_value=BYTES,
)

LOGGED_PAYMENT = extended(
    DECODED_PAYMENT, topic_partition=COUNT, log_offset=COUNT, appended_at=TIME
)

QUARANTINED_MESSAGES = extended(MESSAGES, reason=TEXT)

METRICS = columns(
    bank_code=TEXT,
    window_start=TIME,
    window_end=TIME,
    total_amount=NUMBER,
    success_count=COUNT,
    failed_count=COUNT,
)

FAILURE_REPORT = columns(
    bank_code=TEXT,
    window_end=TIME,
    success_count=COUNT,
    failed_count=COUNT,
    failure_rate=NUMBER,
)

ALERTS = subset(FAILURE_REPORT, "bank_code", "window_end", "failure_rate")

OUTAGES = columns(
    outage_id=COUNT, bank_code=TEXT, started_at=TIME, ended_at=TIME, remark=TEXT
)

BANKS = columns(bank_code=TEXT, bank_name=TEXT, alert_threshold=NUMBER)
