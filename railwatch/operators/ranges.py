"""Range aggregations that avoid joining each range to every point it contains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.operators.joins import join_lookup
from railwatch.sources.folders import materialize

# Cells at level n span 64**n positions. With positions in seconds, a top-level cell's parent spans over 100,000 years.
_LEVEL_BITS = 6
_LEVELS = 7


def count_and_min_in_ranges(
    ranges: DataFrame, points: DataFrame, *, range_id: str, key: str
) -> DataFrame:
    """For each range, count the same-key points from ``low`` to ``high`` inclusive and find their minimum ``value``.

    ``ranges`` has ``range_id``, ``key``, ``low`` and ``high``; ``points`` has ``key``, ``position`` and
    ``value``. Returns ``range_id``, ``point_count`` and ``least_value`` for ranges with at least one point.

    Points are pre-aggregated into a segment tree of cells with a fan-out of 64. A range is the union of the
    cells it fully contains without containing their parent, all of which share a parent with one of its endpoints.
    An equi-join therefore matches at most 128 cells per level, regardless of the range's length or point count.
    Many ranges may end in the same cell, which the lookup join handles as a hot key.
    """
    level = F.explode(F.array(*map(F.lit, range(_LEVELS)))).alias("level")
    shift = F.col("level") * _LEVEL_BITS
    parent_shift = shift + _LEVEL_BITS

    cells = (
        points.select(key, "position", "value", level)
        .groupBy(key, "level", _shift_right(F.col("position"), shift).alias("cell"))
        .agg(F.count("*").alias("point_count"), F.min("value").alias("least_value"))
        .withColumn("parent", F.shiftright("cell", _LEVEL_BITS))
    )
    endpoint_parents = F.array(
        *(_shift_right(F.col(endpoint), parent_shift) for endpoint in ("low", "high"))
    )
    probes = (
        ranges.select(range_id, key, "low", "high", level)
        .filter(_shift_right(F.col("high") - F.col("low") + 1, shift) > 0)
        .withColumn("parent", F.explode(F.array_distinct(endpoint_parents)))
    )
    covering_cells = join_lookup(
        probes, materialize(cells, "range-cells"), [key, "level", "parent"]
    ).filter(
        _is_cell_within_range(F.col("cell"), shift)
        & ~_is_cell_within_range(F.col("parent"), parent_shift)
    )
    return covering_cells.groupBy(range_id).agg(
        F.sum("point_count").alias("point_count"),
        F.min("least_value").alias("least_value"),
    )


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _is_cell_within_range(cell: Column, shift: Column) -> Column:
    start = F.call_function("shiftleft", cell, shift)
    end_exclusive = F.call_function("shiftleft", cell + 1, shift)
    return (start >= F.col("low")) & (end_exclusive <= F.col("high") + 1)
