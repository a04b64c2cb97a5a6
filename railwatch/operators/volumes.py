"""Payment volumes: daily totals, subtotals, distinct counts and peak throughput."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from railwatch import schemas
from railwatch.functions.outcomes import (
    failure_rate,
    is_failure,
    is_success,
    payment_totals,
    sum_columns,
)
from railwatch.functions.timestamps import (
    MICROSECOND,
    SECOND,
    day_of,
    epoch_micros,
    from_epoch_micros,
)
from railwatch.operators.joins import with_listed_flag
from railwatch.operators.metrics import filter_with_event_time
from railwatch.operators.ordered import assign_overlapping_blocks
from railwatch.operators.sketches import build_theta_sketches

TOTAL_COLUMNS = ("payment_count", "total_amount", "success_count", "failed_count")

DAILY_TOTALS = schemas.columns(
    event_date=DateType(),
    bank_code=schemas.TEXT,
    payment_count=schemas.COUNT,
    total_amount=schemas.NUMBER,
    success_count=schemas.COUNT,
    failed_count=schemas.COUNT,
    refreshed=BooleanType(),
)

DAILY_REPORT = schemas.columns(
    event_date=DateType(),
    bank_code=schemas.TEXT,
    bank_name=schemas.TEXT,
    payment_count=schemas.COUNT,
    attempted_amount=schemas.NUMBER,
    settled_amount=schemas.NUMBER,
    failed_amount=schemas.NUMBER,
    payment_share=schemas.NUMBER,
)

ID_SKETCHES = schemas.columns(
    bank_code=schemas.TEXT,
    event_date=DateType(),
    row_count=schemas.COUNT,
    sketch=schemas.BYTES,
)

# A sketch keeps the 2**14 smallest hashes: at most 128 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14

# Block size for the peak search, in sliding-window lengths. The overlap duplicates a tenth of the rows.
_SPANS_PER_BLOCK = 10


def aggregate_totals(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the payment count, total amount, and success and failure counts for each group."""
    return payments.groupBy(*keys).agg(
        F.count("*").alias("payment_count"), *payment_totals()
    )


def daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate totals per ``event_date`` and bank, excluding payments without an event time."""
    return aggregate_totals(
        filter_with_event_time(payments),
        day_of("event_time").alias("event_date"),
        "bank_code",
    )


def add_daily_totals(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Add incremental daily totals to the stored totals for the same dates, marking all rows as ``refreshed``."""
    combined = stored.drop("refreshed").unionByName(increments)
    return (
        combined.groupBy("event_date", "bank_code")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .withColumn("refreshed", F.lit(True))
    )


def daily_report(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Report each bank's daily attempted, settled and failed amounts.

    Every listed bank has a row for every date with payments, even if it had none itself. All unlisted
    codes are grouped into one row with a null code and name.
    """
    amount_columns = ["attempted_amount", "settled_amount", "failed_amount"]
    bank_totals = (
        filter_with_event_time(payments)
        .groupBy(day_of("event_time").alias("event_date"), "bank_code")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").alias("attempted_amount"),
            F.sum(F.when(is_success(), F.col("amount"))).alias("settled_amount"),
            F.sum(F.when(is_failure(), F.col("amount"))).alias("failed_amount"),
        )
    )
    active_totals = with_listed_flag(bank_totals, banks).withColumn(
        "bank_code", F.when(F.col("is_listed"), F.col("bank_code"))
    )
    dates = bank_totals.agg(F.collect_set("event_date")).scalar()
    bank_date_spine = banks.select(
        "bank_code", "bank_name", dates.alias("dates")
    ).select("bank_code", "bank_name", F.explode("dates").alias("event_date"))
    report = (
        active_totals.unionByName(bank_date_spine, allowMissingColumns=True)
        .groupBy("event_date", "bank_code")
        .agg(
            F.max("bank_name").alias("bank_name"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["payment_count", *amount_columns]
            ),
        )
    )
    daily_payment_count = F.sum("payment_count").over(Window.partitionBy("event_date"))
    return report.withColumn(
        "payment_share", F.col("payment_count") / daily_payment_count
    )


def _grouping_level(labels: Mapping[int, str]) -> Column:
    """Label the grouping levels of a two-column cube. ``grouping_id`` has a bit set for each rolled-up column."""
    return F.array(*(F.lit(labels[mask]) for mask in range(4)))[
        F.grouping_id().cast("int")
    ].alias("level")


def type_subtotals(payments: DataFrame) -> DataFrame:
    """Aggregate payment totals by bank and type, by bank, by type and overall.

    ``level`` distinguishes a subtotal from a null bank or type. The cube runs on pre-aggregated totals
    to avoid expanding each payment into four rows.
    """
    level = _grouping_level(
        {0b00: "bank_type", 0b01: "bank", 0b10: "type", 0b11: "all"}
    )
    cube = (
        aggregate_totals(payments, "bank_code", "payment_type")
        .cube("bank_code", "payment_type")
        .agg(level, *sum_columns(*TOTAL_COLUMNS))
    )
    return cube.select(
        "level",
        "bank_code",
        "payment_type",
        *TOTAL_COLUMNS,
        failure_rate().alias("failure_rate"),
    )


def id_sketches(payments: DataFrame) -> DataFrame:
    """Build a theta sketch of the payment IDs for each bank and day."""
    valid_payments = (
        filter_with_event_time(payments)
        .filter(F.col("payment_id").isNotNull())
        .withColumn("event_date", day_of("event_time"))
    )
    return build_theta_sketches(
        valid_payments, ["bank_code", "event_date"], "payment_id", _SKETCH_BITS
    )


def estimate_distinct_payments(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payments by bank and day, by bank, by day and overall, from :func:`id_sketches`."""
    level = _grouping_level({0b00: "bank_day", 0b01: "bank", 0b10: "day", 0b11: "all"})
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    cube = sketches.cube("bank_code", "event_date").agg(
        level, *sum_columns("row_count"), estimate.alias("distinct_payments")
    )
    return cube.select(
        "level", "bank_code", "event_date", "row_count", "distinct_payments"
    )


def peak_throughput(
    payments: DataFrame, window_duration: timedelta = SECOND
) -> DataFrame:
    """Find the busiest sliding window of length ``window_duration`` per bank and arrival date.

    Each window's count is the difference of two running counts. A sliding frame would give the
    same result, but re-aggregates the entire frame for every row.
    """
    window_micros = window_duration // MICROSECOND
    arrival_counts = payments.groupBy("bank_code", "received_at").agg(
        F.count("*").alias("arrivals")
    )
    arrival_counts = arrival_counts.select(
        "bank_code", "arrivals", epoch_micros("received_at").alias("position")
    )
    blocks = assign_overlapping_blocks(
        arrival_counts, "position", _SPANS_PER_BLOCK * window_micros, window_micros - 1
    )
    block_window = Window.partitionBy("block", "bank_code").orderBy("position")

    def count_arrivals_through(offset: int) -> Column:
        return F.sum("arrivals").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    load = (
        count_arrivals_through(window_micros - 1)
        - count_arrivals_through(0)
        + F.col("arrivals")
    )
    loads = (
        blocks.withColumn("load", load)
        .filter("is_own")
        .groupBy(
            day_of(from_epoch_micros(F.col("position"))).alias("received_date"),
            "bank_code",
            "load",
        )
        .agg(*sum_columns("arrivals"), F.min("position").alias("position"))
    )
    return loads.groupBy("received_date", "bank_code").agg(
        F.sum("arrivals").alias("payment_count"),
        F.max("load").alias("peak_per_second"),
        from_epoch_micros(F.max_by("position", "load")).alias("peak_start"),
    )
