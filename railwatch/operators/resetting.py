"""A running sum that resets to zero, computed in parallel over hourly buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.functions.timestamps import HOUR, month_of, time_slot
from railwatch.sources.folders import materialize

Transition = Callable[[Column, Column], Column]


def resetting_sum(
    df: DataFrame, *, keys: Sequence[str], time: str, step: Column, limit: int
) -> DataFrame:
    """Accumulate ``step`` per key in time order, resetting to 0 when the sum is negative or at least ``limit``.

    Returns the keys, ``time``, ``step`` and ``entered_with``, the running sum before the row. Rows must
    be unique by keys and time.

    Each sum depends on the previous one, so no built-in aggregate can express this. However, the sum has
    only ``limit`` possible values. Each hour is first reduced to a transition table mapping every starting
    value to its final value, and the hourly tables are composed into monthly ones. Applying these gives the
    starting value of each month, then of each hour, so the hours can be replayed independently. An intermediate
    row holds a single key's steps for one hour, its hourly tables for one month, or its monthly tables.
    """

    def add_or_reset(total: Column, delta: Column) -> Column:
        return (
            F.when((total + delta).between(1, limit - 1), total + delta)
            .otherwise(0)
            .cast("long")
        )

    def collect_sorted(order_column: str, value: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(order_column, value.alias("value")))
        ).alias("parts")

    def explode_start_values(
        df: DataFrame, order_column: str, start: Column, transition: Transition
    ) -> DataFrame:
        starts = _prefix_sums(F.col("parts.value"), start, transition).alias("start")
        return df.select(
            "key",
            F.inline(
                F.arrays_zip(F.col(f"parts.{order_column}").alias(order_column), starts)
            ),
        )

    # Wrap the keys in a struct to make the joins below null-safe.
    grouped = df.groupBy(
        F.struct(*keys).alias("key"),
        month_of(time).alias("month"),
        time_slot(time, HOUR).alias("hour"),
    )
    hourly = materialize(
        grouped.agg(collect_sorted(time, step.cast("long"))), "hourly-steps"
    )
    monthly = hourly.groupBy("key", "month").agg(
        collect_sorted(
            "hour", _build_transition_table(F.col("parts.value"), add_or_reset, limit)
        )
    )
    monthly = materialize(monthly, "monthly-tables")
    per_key = monthly.groupBy("key").agg(
        collect_sorted(
            "month",
            _build_transition_table(
                F.col("parts.value"), _apply_transition_table, limit
            ),
        )
    )

    monthly = monthly.join(
        explode_start_values(
            per_key, "month", F.lit(0).cast("long"), _apply_transition_table
        ),
        ["key", "month"],
    )
    hourly = hourly.join(
        explode_start_values(monthly, "hour", F.col("start"), _apply_transition_table),
        ["key", "hour"],
    )
    replayed = F.arrays_zip(
        F.col(f"parts.{time}").alias(time),
        F.col("parts.value").alias("step"),
        _prefix_sums(F.col("parts.value"), F.col("start"), add_or_reset).alias(
            "entered_with"
        ),
    )
    return hourly.select("key.*", F.inline(replayed))


def _build_transition_table(
    steps: Column, transition: Transition, limit: int
) -> Column:
    """Map each sum from 0 to ``limit`` - 1 to its value after ``steps``. Collapses to one entry once all converge."""

    def apply_step(totals: Column, step: Column) -> Column:
        collapsed = F.when(
            F.array_min(totals) == F.array_max(totals), F.slice(totals, 1, 1)
        ).otherwise(totals)
        return F.transform(collapsed, lambda total: transition(total, step))

    return F.aggregate(
        steps,
        F.sequence(F.lit(0).cast("long"), F.lit(limit - 1).cast("long")),
        apply_step,
    )


def _apply_transition_table(total: Column, exits: Column) -> Column:
    return F.coalesce(F.get(exits, total.cast("int")), exits[0])


def _prefix_sums(steps: Column, start: Column, transition: Transition) -> Column:
    """Return the running sum before each element of ``steps`` (an exclusive scan)."""
    totals = F.aggregate(
        steps,
        F.array(start).cast("array<long>"),
        lambda acc, step: F.array_append(acc, transition(F.element_at(acc, -1), step)),
    )
    return F.slice(totals, 1, F.size(steps))
