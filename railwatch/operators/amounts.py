"""Distribution statistics for payment amounts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions.outcomes import (
    failure_rate,
    is_failure,
    is_finite,
    outcome_counts,
    sum_columns,
)
from railwatch.functions.timestamps import day_of, floor_div
from railwatch.operators.joins import join_lookup
from railwatch.operators.metrics import filter_with_event_time
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.operators.sketches import find_heavy_hitters
from railwatch.sources.folders import materialize

BAND_LOWER_BOUNDS = (0, 1_000, 5_000, 10_000, 25_000, 50_000)

# Histogram buckets per doubling of the amount: each is about 1% wide.
_BUCKETS_PER_OCTAVE = 64
# Offset that makes log2 positive for every positive double.
_LOG_OFFSET = 1_100

# A frequent-items sketch tracking n items has a count error below this factor * row count / n.
_SKETCH_ERROR_FACTOR = 4


def _with_finite_amount(payments: DataFrame) -> DataFrame:
    """Filter to finite amounts. Adding zero normalises -0.0 to 0.0 so that both count as the same value."""
    return payments.filter(is_finite(F.col("amount"))).withColumn(
        "amount", F.col("amount") + 0.0
    )


def _bucket(amount: Column) -> Column:
    """Return an order-preserving, log-scale histogram bucket index for any finite double."""
    magnitude = F.floor((F.log2(F.abs(amount)) + _LOG_OFFSET) * _BUCKETS_PER_OCTAVE)
    return F.when(amount > 0, magnitude).when(amount < 0, -magnitude).otherwise(0)


def exact_percentiles(
    payments: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    keys: Sequence[str] = ("bank_code", "payment_type"),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the amount for each group.

    Two passes avoid sorting or collecting an entire group. The first builds a histogram to locate the
    bucket containing each target rank. The second counts the values in those buckets only.
    """
    amounts = _with_finite_amount(payments).select(
        *keys, "amount", _bucket(F.col("amount")).alias("bucket")
    )
    buckets = materialize(
        _find_percentile_buckets(amounts, percents, keys), "percentile-buckets"
    )
    value_counts = (
        join_lookup(amounts, buckets, [*keys, "bucket"])
        .groupBy(*buckets.columns, "amount")
        .count()
    )
    # Sub-partition by the nearest single-precision value to split buckets with many distinct doubles.
    ranked = with_preceding_aggregate(
        value_counts,
        "smaller",
        F.sum,
        F.col("count"),
        keys=[*keys, "bucket"],
        order=["amount"],
        blocks=[F.col("amount").cast("float")],
    )
    running_count = F.coalesce("smaller", F.lit(0)) + F.col("count")
    percentile_exprs = {
        f"p{percent}": F.min(
            F.when(running_count >= _rank_in_bucket(percent), F.col("amount"))
        )
        for percent in percents
    }
    grouped = ranked.groupBy(*keys, "amount_count", "min_amount", "max_amount")
    result = grouped.agg(*(expr.alias(name) for name, expr in percentile_exprs.items()))
    return result.select(
        *keys, "amount_count", "min_amount", *percentile_exprs, "max_amount"
    )


def _rank_in_bucket(percent: int) -> Column:
    """Return a percentile's rank relative to the start of the bucket, using exact integer arithmetic."""
    return floor_div(F.col("amount_count") * percent + 99, 100) - F.col("below")


def _find_percentile_buckets(
    amounts: DataFrame, percents: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Return the buckets containing a target rank, with the group's count, min, max and count ``below`` the bucket."""
    histogram = amounts.groupBy(*keys, "bucket").agg(
        F.count("*").alias("size"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )
    group_spec = Window.partitionBy(*keys)
    stats = {
        "amount_count": F.sum("size").over(group_spec),
        "min_amount": F.min("low").over(group_spec),
        "max_amount": F.max("high").over(group_spec),
        "below": F.sum("size").over(group_spec.orderBy("bucket")) - F.col("size"),
    }
    has_target_rank = reduce(
        or_,
        (_rank_in_bucket(percent).between(1, F.col("size")) for percent in percents),
    )
    return (
        histogram.withColumns(stats)
        .filter(has_target_rank)
        .select(*keys, "bucket", *stats)
    )


def count_failures_by_band(
    payments: DataFrame, lower_bounds: Sequence[int] = BAND_LOWER_BOUNDS
) -> DataFrame:
    """Count payments and failures per type and amount band. Amounts outside all bands share a null band."""
    amount = F.col("amount")
    band_cases = (
        F.when(amount >= bound, bound) for bound in sorted(lower_bounds, reverse=True)
    )
    band = F.when(is_finite(amount), F.coalesce(*band_cases))
    band_counts = payments.groupBy("payment_type", band.alias("band_start")).agg(
        F.count("*").alias("payment_count"), *outcome_counts()
    )
    type_total = F.sum("payment_count").over(Window.partitionBy("payment_type"))
    return band_counts.withColumns(
        {
            "failure_rate": failure_rate(),
            "type_share": F.col("payment_count") / type_total,
        }
    )


def rank_largest_failures(payments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest failed payments per bank and day, after deduplicating resent payments.

    Spark optimises the rank filter into a limit that each task applies before the shuffle.
    """
    failed = _with_finite_amount(filter_with_event_time(payments).filter(is_failure()))
    deduplicated = failed.select(
        "bank_code", "payment_id", "amount", "event_time"
    ).distinct()
    rank_spec = Window.partitionBy("event_date", "bank_code").orderBy(
        F.desc("amount"), "event_time", F.asc_nulls_last("payment_id")
    )
    return (
        deduplicated.withColumn("event_date", day_of("event_time"))
        .withColumn("place", F.row_number().over(rank_spec))
        .filter(F.col("place") <= top_n)
        .select(
            "event_date", "bank_code", "place", "payment_id", "amount", "event_time"
        )
    )


def frequent_amounts(payments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (payment type, amount) pairs that account for at least ``min_share`` of all payments.

    A bounded-size sketch per type avoids shuffling every distinct amount. Its error is less than a
    quarter of ``min_share``, so a threshold of ``0.75 * min_share`` retains every frequent pair and
    excludes all pairs below ``0.5 * min_share``.
    """
    sketch_params = {
        "places": round(2 / min_share),
        "tracked": round(_SKETCH_ERROR_FACTOR * 4 / min_share),
    }
    per_type = find_heavy_hitters(
        _with_finite_amount(payments), ["payment_type"], "amount", **sketch_params
    )
    per_type = materialize(per_type, "frequent-amounts")
    pairs = per_type.select(
        "payment_type", F.inline("heaviest").alias("amount", "estimated_count")
    )
    pairs = pairs.withColumn(
        "total_count", per_type.agg(*sum_columns("row_count")).scalar()
    )
    return pairs.filter(
        F.col("estimated_count") >= 0.75 * min_share * F.col("total_count")
    )
