"""Encode and decode JSON payment and alert messages, for both batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from railwatch import schemas
from railwatch.functions.json_values import (
    prevent_filter_pushdown,
    json_type,
    parse_json_object,
    serialize_json_object,
)
from railwatch.functions.outcomes import is_finite
from railwatch.functions.timestamps import parse_iso_time, parse_plain_time

# Message timestamp formats. Values are UTC, with no time zone suffix.
PAYMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
ALERT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reasons a message fails to parse as a payment. The first matching reason is reported.
PARSE_ERROR_REASONS = ("empty", "not_json_object", "no_event_time", "bad_event_time")

# The observation name and counters that :func:`observe_skip_counts` adds to streaming progress reports.
SKIP_COUNTS_METRIC = "skipped_messages"
SKIP_REASONS = (*PARSE_ERROR_REASONS, "ahead")


def to_wire_schema(schema: StructType) -> StructType:
    """Return the JSON payload schema, with timestamp fields typed as strings."""
    return StructType(
        [
            (
                StructField(field.name, schemas.TEXT)
                if field.dataType == schemas.TIME
                else field
            )
            for field in schema
        ]
    )


def parse_payments(messages: DataFrame) -> DataFrame:
    """Add typed payment fields to each message, and a ``reason`` if it is malformed.

    A message is valid if it is a JSON object with a valid ``event_time``. Other missing fields
    become null, as does an amount that is not a JSON number.
    """
    body = parse_json_object(
        F.col("msg_value"), to_wire_schema(schemas.DECODED_PAYMENT)
    )
    parsed = messages.withColumn("body", prevent_filter_pushdown(body)).withColumn(
        "event_time", prevent_filter_pushdown(parse_iso_time(F.col("body.event_time")))
    )
    error_checks = (
        F.coalesce(F.length("msg_value"), F.lit(0)) == 0,
        F.col("body").isNull(),
        F.col("body.event_time").isNull(),
        F.col("event_time").isNull(),
    )
    reason = F.coalesce(
        *(
            F.when(check, name)
            for check, name in zip(error_checks, PARSE_ERROR_REASONS, strict=True)
        )
    )
    fields = [
        f"body.{name}" for name in schemas.DECODED_PAYMENT.names if name != "event_time"
    ]
    return parsed.select(
        *messages.columns, *fields, "event_time", reason.alias("reason")
    )


def decode_payments(
    messages: DataFrame, max_lead: timedelta | None = None
) -> DataFrame:
    """Decode valid messages into typed payments, keeping their partition and offset.

    If ``max_lead`` is set, also drop payments whose event time exceeds their log append time by more than that.
    """
    return _select_valid_payments(parse_payments(messages), max_lead)


def decode_with_skip_counts(
    messages: DataFrame, max_lead: timedelta | None = None
) -> DataFrame:
    """Decode like :func:`decode_payments` and apply :func:`observe_skip_counts`. Use at most once per query."""
    return _select_valid_payments(
        observe_skip_counts(parse_payments(messages), max_lead), max_lead
    )


def observe_skip_counts(
    parsed: DataFrame, max_lead: timedelta | None = None
) -> DataFrame:
    """Report per-micro-batch skip counts for each of ``SKIP_REASONS``, leaving the parsed messages unchanged.

    Counts are collected during decoding, so no second scan is needed. Tasks rerun after an executor loss are
    counted again, so use these metrics for monitoring and the quarantine for exact counts.
    """
    is_future_dated = F.lit(False) if max_lead is None else _is_future_dated(max_lead)
    error_counts = (
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in PARSE_ERROR_REASONS
    )
    return parsed.observe(
        SKIP_COUNTS_METRIC, *error_counts, F.count_if(is_future_dated).alias("ahead")
    )


def _select_valid_payments(parsed: DataFrame, max_lead: timedelta | None) -> DataFrame:
    valid_payments = parsed.filter(F.col("event_time").isNotNull())
    if max_lead is not None:
        valid_payments = valid_payments.filter(~_is_future_dated(max_lead))
    return valid_payments.select(
        "topic_partition", "log_offset", *schemas.DECODED_PAYMENT.names
    )


def _is_future_dated(max_lead: timedelta) -> Column:
    return F.coalesce(
        F.col("event_time") > F.col("appended_at") + max_lead, F.lit(False)
    )


def get_future_dated_payments(messages: DataFrame, max_lead: timedelta) -> DataFrame:
    """Return the payments that :func:`decode_payments` drops for exceeding ``max_lead``, with their log append time."""
    return (
        parse_payments(messages)
        .filter(_is_future_dated(max_lead))
        .select(schemas.LOGGED_PAYMENT.names)
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the malformed messages that :func:`decode_payments` skips, unchanged, with the error reason."""
    malformed = parse_payments(messages).filter(F.col("event_time").isNull())
    return malformed.select(*messages.columns, "reason")


def recover_with_append_time(malformed: DataFrame) -> DataFrame:
    """Recover payments that lack only a valid event time by falling back to the log append time.

    A message is recoverable if it is a JSON object whose ``payment_id`` is a string, even an empty one. Messages
    missing a partition, offset or append time cannot be recovered.
    """
    wire_schema = to_wire_schema(schemas.DECODED_PAYMENT)
    body_schema = StructType(
        [StructField("payment_id", VariantType()), *wire_schema[1:]]
    )
    candidates = malformed.dropna(
        subset=["topic_partition", "log_offset", "appended_at"]
    )
    parsed = candidates.withColumn(
        "body",
        prevent_filter_pushdown(parse_json_object(F.col("msg_value"), body_schema)),
    )
    payments = parsed.filter(json_type(F.col("body.payment_id")) == "string").select(
        "*", "body.*"
    )
    recovered = payments.withColumns(
        {
            "payment_id": F.col("payment_id").cast("string"),
            "event_time": F.col("appended_at"),
        }
    )
    return recovered.select(schemas.LOGGED_PAYMENT.names)


def encode_payments(payments: DataFrame) -> DataFrame:
    """Serialize payments as messages keyed by bank. Non-finite amounts are not valid JSON, so they become null."""
    sanitized = payments.withColumn(
        "amount", F.when(is_finite(F.col("amount")), F.col("amount"))
    )
    return sanitized.select(
        F.col("bank_code").cast("binary").alias("msg_key"),
        serialize_json_object(
            schemas.PUBLISHED_PAYMENT.names, PAYMENT_TIME_FORMAT
        ).alias("msg_value"),
    )


def inspect_payment_messages(messages: DataFrame) -> DataFrame:
    """Return each published payment message's key and value as strings, alongside its parsed fields."""
    body = parse_json_object(
        F.col("msg_value"), to_wire_schema(schemas.PUBLISHED_PAYMENT)
    )
    return messages.withColumn("body", prevent_filter_pushdown(body)).select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string"), "body.*"
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as messages without a key."""
    return alerts.select(
        serialize_json_object(schemas.ALERTS.names, ALERT_TIME_FORMAT).alias(
            "msg_value"
        )
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add parsed alert fields to each message, dropping messages without a valid ``window_end``."""
    body = parse_json_object(F.col("msg_value"), to_wire_schema(schemas.ALERTS))
    alerts = messages.withColumn("body", prevent_filter_pushdown(body)).select(
        *messages.columns,
        "body.bank_code",
        parse_plain_time(F.col("body.window_end")).alias("window_end"),
        "body.failure_rate",
    )
    return alerts.filter(F.col("window_end").isNotNull())
