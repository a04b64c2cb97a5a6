"""Bounded-size sketches, merged with a two-stage salted aggregation.

Every input task builds one sketch per group. With a million tasks, merging all of a group's sketches
in a single task would be a bottleneck, so they are first merged in parallel within salt buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railwatch.functions.outcomes import sum_columns

_SALT_BUCKETS = 512


def _group_with_salt(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and a salt. The salt is constant per partition, so it adds no sketches to the shuffle."""
    return rows.groupBy(*keys, (F.spark_partition_id() % _SALT_BUCKETS).alias("lane"))


def build_theta_sketches(
    rows: DataFrame, keys: Sequence[str], column: str, lg_k: int
) -> DataFrame:
    """Return each group's ``row_count`` and a theta ``sketch`` of the ``2**lg_k`` smallest hashes of ``column``.

    Unlike a HyperLogLog estimate, a theta sketch depends only on the set of values, not on their order
    or duplicates. Values are hashed first because the sketch would ignore empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(column), lg_k)
    partials = _group_with_salt(rows, keys).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    return partials.groupBy(*keys).agg(
        *sum_columns("row_count"), F.theta_union_agg("sketch", lg_k).alias("sketch")
    )


def find_heavy_hitters(
    rows: DataFrame, keys: Sequence[str], column: str, *, places: int, tracked: int
) -> DataFrame:
    """Return each group's ``row_count`` and ``heaviest``: up to ``places`` most frequent values of ``column``.

    Each value has an approximate count, with an error below ``4 / tracked`` of the group's row count.
    """
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), F.lit(tracked))
    partials = _group_with_salt(rows, keys).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked))
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(places))
    return partials.groupBy(*keys).agg(
        *sum_columns("row_count"), top_k.alias("heaviest")
    )
