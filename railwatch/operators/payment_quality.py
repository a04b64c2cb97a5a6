"""Data-quality checks on typed payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.defaults import (
    ALERT_THRESHOLD,
    CURRENCY,
    MAX_AMOUNT,
    MIN_AMOUNT,
    PAYMENT_TYPES,
    WINDOW,
)
from railwatch.functions.outcomes import (
    failure_rate,
    has_outcome,
    is_failure,
    is_success,
    outcome_counts,
)
from railwatch.functions.timestamps import day_of
from railwatch.operators.joins import join_lookup, with_listed_flag
from railwatch.operators.metrics import filter_with_event_time, with_window
from railwatch.operators.volumes import aggregate_totals
from railwatch.sources.folders import materialize

LOWER_CASE_UUID = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"

# Rows that match on all of these columns are duplicates of the same payment.
DEDUP_KEY = ("payment_id", "bank_code", "amount", "status", "event_time")


def check_payments(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``failed_fields``, a comma-separated list of fields that fail validation (empty for a valid row).

    Nulls fail validation, and strings must match exactly.
    """
    checks = {
        "payment_id": F.col("payment_id").rlike(LOWER_CASE_UUID),
        "bank_code": F.col("is_listed"),
        "amount": F.col("amount").between(MIN_AMOUNT, MAX_AMOUNT),
        "payment_type": F.col("payment_type").isin(*PAYMENT_TYPES),
        "status": has_outcome(),
        "currency": F.col("currency") == CURRENCY,
        "event_time": F.col("event_time").isNotNull(),
    }
    failed_fields = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return with_listed_flag(payments, banks).select(
        *payments.columns, F.concat_ws(",", *failed_fields).alias("failed_fields")
    )


def summarize_unlisted_codes(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Aggregate payments for each bank code missing from ``banks``. No listed bank's metrics include them.

    ``likely_code`` is the listed code that matches after trimming and ignoring case, if there is one.
    """
    normalized_code = F.upper(F.trim("bank_code")).alias("spelling")
    unlisted = (
        with_listed_flag(aggregate_totals(payments, "bank_code"), banks)
        .filter(~F.col("is_listed"))
        .drop("is_listed")
    )
    lookup = banks.groupBy(normalized_code).agg(F.min("bank_code").alias("likely_code"))
    return (
        unlisted.select("*", normalized_code)
        .join(lookup, "spelling", "left")
        .select(*unlisted.columns, "likely_code")
    )


def profile_columns(payments: DataFrame) -> DataFrame:
    """Compute null counts and exact distinct counts for each payment column, per arrival date.

    Distinct counts are shuffled by value, so a day's data need not fit in a single task.
    """
    column_names = schemas.PUBLISHED_PAYMENT.names
    counts = payments.groupBy(day_of("received_at").alias("received_date")).agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(f"{name}_filled") for name in column_names),
        *(F.count_distinct(name).alias(f"{name}_distinct") for name in column_names),
    )
    profile_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("row_count"),
            (F.col("row_count") - F.col(f"{name}_filled")).alias("null_count"),
            F.col(f"{name}_distinct").alias("distinct_count"),
        )
        for name in column_names
    )
    return counts.select("received_date", F.inline(F.array(*profile_structs)))


def find_id_conflicts(payments: DataFrame) -> DataFrame:
    """Find payment IDs with multiple banks, multiple amounts, or both a success and a failure.

    Most IDs are unique, so a first pass over 8-byte hashes finds the duplicates, and only those reach
    the expensive distinct counts. A hash collision only adds an extra candidate ID.
    """
    hashed = payments.filter(F.col("payment_id").isNotNull()).withColumn(
        "fingerprint", F.xxhash64("payment_id")
    )
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().filter(F.col("count") > 1).drop("count")
    )
    summary = (
        join_lookup(
            hashed,
            materialize(duplicate_hashes, "repeated-ids"),
            ["fingerprint"],
            "left_semi",
        )
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("bank_code").alias("bank_count"),
            F.count_distinct("amount").alias("amount_count"),
            ((F.count_if(is_success()) > 0) & (F.count_if(is_failure()) > 0)).alias(
                "both_outcomes"
            ),
        )
    )
    return summary.filter(
        (F.col("bank_count") > 1) | (F.col("amount_count") > 1) | F.col("both_outcomes")
    )


def duplicate_impact(
    payments: DataFrame, size: timedelta = WINDOW, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare the failure rate before and after deduplication for each window that contains duplicates.

    ``effect`` is ``false_alert`` if duplicates triggered an alert, ``hidden_alert`` if they masked one, else ``none``.
    """
    deduplicated = (
        filter_with_event_time(payments)
        .groupBy(*DEDUP_KEY)
        .agg(F.count("*").alias("copies"))
    )
    windows = (
        with_window(deduplicated, size)
        .groupBy("bank_code", "window_start")
        .agg(
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            F.sum(F.when(is_success(), F.col("copies")).otherwise(0)).alias(
                "raw_success"
            ),
            F.sum(F.when(is_failure(), F.col("copies")).otherwise(0)).alias(
                "raw_failed"
            ),
            *outcome_counts(),
        )
    )
    raw_rate = failure_rate("raw_failed", "raw_success")
    dedup_rate = failure_rate()
    effect = (
        F.when((raw_rate > threshold) & (dedup_rate <= threshold), "false_alert")
        .when((raw_rate <= threshold) & (dedup_rate > threshold), "hidden_alert")
        .otherwise("none")
    )
    return windows.filter(F.col("surplus_rows") > 0).select(
        "bank_code",
        "window_start",
        "surplus_rows",
        raw_rate.alias("raw_rate"),
        dedup_rate.alias("clean_rate"),
        effect.alias("effect"),
    )
