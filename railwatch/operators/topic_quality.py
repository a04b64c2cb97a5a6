"""Data quality checks on the raw payment topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from railwatch import schemas
from railwatch.functions.json_values import json_type, parse_json_object
from railwatch.functions.outcomes import sum_columns
from railwatch.functions.timestamps import day_of
from railwatch.operators.messages import (
    PARSE_ERROR_REASONS,
    decode_payments,
    parse_payments,
)
from railwatch.operators.ordered import with_preceding_aggregate

# Offsets are packed into 64-bit bitmap words, and words are grouped into blocks of 2**16.
_WORD_BITS = 6
_BLOCK_BITS = 16


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level field and JSON type, flagging whether the schema declares the field."""
    payload = parse_json_object(
        F.col("msg_value"), MapType(schemas.TEXT, VariantType())
    )
    fields = messages.select(
        day_of("appended_at").alias("appended_date"),
        F.explode(payload).alias("field_name", "value"),
    )
    return (
        fields.groupBy(
            "appended_date", "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(F.count("*").alias("message_count"))
        .withColumn("declared", F.col("field_name").isin(schemas.DECODED_PAYMENT.names))
    )


def count_malformed_by_sender(messages: DataFrame) -> DataFrame:
    """Count each sender's malformed messages per day and reason, omitting days with none.

    A malformed payload has no usable bank code, so ``sender`` is the message key, or null if that is not valid UTF-8.
    """
    sender = F.try_validate_utf8(F.col("msg_key").cast("string")).alias("sender")
    grouped = parse_payments(messages).groupBy(
        day_of("appended_at").alias("appended_date"), sender
    )
    counts = grouped.agg(
        F.count("*").alias("message_count"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in PARSE_ERROR_REASONS
        ),
        (F.count("reason") / F.count("*")).alias("unreadable_share"),
    )
    return counts.filter(F.col("unreadable_share") > 0)


def partition_health(messages: DataFrame) -> DataFrame:
    """Report each partition's message count, offset gaps, and keys that are null or do not match the bank code.

    Offsets are packed into bitmaps before the shuffle, 64 per row. A gap is either a run of zeros
    within a bitmap or the offsets skipped since the previous bitmap.
    """
    bank_code = parse_json_object(
        F.col("msg_value"), schemas.columns(bank_code=VariantType())
    )["bank_code"]
    is_key_mismatch = F.try_variant_get(bank_code, "$", "string").cast(
        "binary"
    ) != F.col("msg_key")
    offset_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("log_offset", F.lit(64)).cast("int")
    )
    bitmaps = messages.groupBy(
        "topic_partition", F.shiftright("log_offset", _WORD_BITS).alias("word")
    ).agg(
        F.count("*").alias("message_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.bit_or(offset_bit).alias("present"),
        F.count_if(F.col("msg_key").isNull()).alias("keyless_count"),
        F.count_if(F.when(is_key_mismatch, json_type(bank_code) == "string")).alias(
            "wrong_key_count"
        ),
    )
    bitmaps = with_preceding_aggregate(
        bitmaps,
        "previous_offset",
        F.max,
        F.col("last_offset"),
        keys=["topic_partition"],
        order=["word"],
        blocks=[F.shiftright("word", _BLOCK_BITS)],
    )
    zero_runs = F.split(F.btrim(F.bin("present"), F.lit("0")), "1")
    gap_inside = F.array_max(F.transform(zero_runs, lambda run: F.length(run)))
    gap_before = F.col("first_offset") - F.col("previous_offset") - 1
    offset_span = F.max("last_offset") - F.min("first_offset") + 1
    return bitmaps.groupBy("topic_partition").agg(
        *sum_columns("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (offset_span - F.sum(F.bit_count("present"))).alias("missing_offsets"),
        F.max(F.greatest(gap_inside, gap_before)).alias("longest_gap"),
        *sum_columns("keyless_count", "wrong_key_count"),
    )


def reconcile_with_table(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile the topic with the typed table by payment ID.

    An ID is ``equal`` when both sides have the same set of (bank, amount, status, time) tuples, ignoring
    duplicates; otherwise it is ``differs``, ``topic_only`` or ``table_only``. The sides are unioned and
    aggregated rather than joined, so heavily duplicated IDs cannot cause a join explosion.
    """
    truncated_to_millis = F.window("event_time", "1 millisecond")["start"]
    compare_columns = ["payment_id", "bank_code", "amount", "status", "event_time"]
    topic = decode_payments(messages).select(
        *compare_columns, F.lit(True).alias("in_topic")
    )
    table = payments.withColumn("event_time", truncated_to_millis).select(
        *compare_columns, F.lit(False).alias("in_topic")
    )
    versions = (
        topic.unionByName(table)
        .filter(F.col("payment_id").isNotNull())
        .groupBy(compare_columns)
        .agg(
            F.count_if("in_topic").alias("topic_rows"),
            F.count_if(~F.col("in_topic")).alias("table_rows"),
        )
    )
    match_status = (
        F.when(F.sum("table_rows") == 0, "topic_only")
        .when(F.sum("topic_rows") == 0, "table_only")
        .when(F.min(F.least("topic_rows", "table_rows")) > 0, "equal")
        .otherwise("differs")
    )
    return versions.groupBy("payment_id").agg(
        *sum_columns("topic_rows", "table_rows"), match_status.alias("verdict")
    )
