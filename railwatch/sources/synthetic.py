"""Generate valid synthetic payments in bulk for load testing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.defaults import (
    CURRENCY,
    FAILED,
    MAX_AMOUNT,
    MIN_AMOUNT,
    PAYMENT_TYPES,
    SUCCESS,
)
from railwatch.functions.timestamps import floor_div, time_literal

_PARTS_PER_MILLION = 1_000_000
_ROWS_PER_TASK = 2_000_000


def generate_payments(
    banks: DataFrame,
    rows: int,
    *,
    start: datetime,
    seed: int = 42,
    per_second: int = 100,
    failure_rate: float = 0.05,
) -> DataFrame:
    """Generate ``rows`` evenly spaced payments at a rate of ``per_second``, beginning at ``start``.

    Bank, type and amount are sampled uniformly. Each sampled value is a hash of the seed and row number,
    so the output is deterministic across partitionings and retries, and the rows need no shuffle.
    """
    if rows and banks.isEmpty():
        raise ValueError("cannot draw payments without any bank")
    spark = banks.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)

    def seeded_hash(field: str) -> Column:
        return F.xxhash64(F.lit(seed).cast("long"), F.lit(field), F.col("id"))

    def sample(field: str, choices: Column) -> Column:
        return choices[F.pmod(seeded_hash(field), F.size(choices))]

    bank_codes = banks.agg(F.sort_array(F.collect_set("bank_code"))).scalar()
    cents = MIN_AMOUNT * 100 + F.pmod(
        seeded_hash("amount"), F.lit((MAX_AMOUNT - MIN_AMOUNT) * 100 + 1)
    )
    is_failed = F.pmod(seeded_hash("status"), F.lit(_PARTS_PER_MILLION)) < round(
        failure_rate * _PARTS_PER_MILLION
    )
    elapsed_ms = floor_div(F.col("id") * 1000, per_second)
    return spark.range(rows, numPartitions=num_partitions).select(
        _uuid4(seeded_hash("payment_id"), seeded_hash("payment_id_rest")).alias(
            "payment_id"
        ),
        sample("bank_code", bank_codes).alias("bank_code"),
        (cents / 100.0).alias("amount"),
        sample("payment_type", F.array(*map(F.lit, PAYMENT_TYPES))).alias(
            "payment_type"
        ),
        F.when(is_failed, FAILED).otherwise(SUCCESS).alias("status"),
        F.lit(CURRENCY).alias("currency"),
        F.timestamp_add("MILLISECOND", elapsed_ms, time_literal(start)).alias(
            "event_time"
        ),
    )


def _uuid4(unique_bits: Column, filler_bits: Column) -> Column:
    """Format two 64-bit integers as a version 4 UUID that preserves all of ``unique_bits``.

    xxhash64 is one-to-one on 64-bit row numbers, so the IDs are guaranteed to be collision-free.
    """
    unique_hex, filler_hex = (
        F.lower(F.lpad(F.hex(bits), 16, "0")) for bits in (unique_bits, filler_bits)
    )
    variant = F.substring(
        F.lit("89ab"), F.pmod(filler_bits, F.lit(4)).cast("int") + 1, 1
    )
    return F.concat_ws(
        "-",
        unique_hex.substr(1, 8),
        unique_hex.substr(9, 4),
        F.concat(F.lit("4"), filler_hex.substr(1, 3)),
        F.concat(variant, filler_hex.substr(4, 3)),
        F.concat(unique_hex.substr(13, 4), filler_hex.substr(7, 8)),
    )
