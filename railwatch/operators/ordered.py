"""Skew-resistant window calculations that never process a key's full history in one task.

``Window.partitionBy("bank_code")`` sends all of a bank's rows to one task, which fails when one
bank is a hot key. These operators split each key into blocks, such as days, and share only the
data needed between adjacent blocks to produce the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions.timestamps import floor_div


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    descending: bool = False,
) -> DataFrame:
    """Add column ``name`` containing ``agg_func(value)`` over all preceding rows with the same keys.

    The result is null if no rows precede. ``agg_func`` must give the same result when applied to its
    own partial results, as ``sum``, ``min`` and ``max`` do. ``blocks`` are buckets of the first
    ``order`` column, coarsest first, such as a timestamp truncated to the day and then to the second.

    This is a hierarchical exclusive prefix scan. Each block is reduced to a partial aggregate. The
    partials of preceding blocks are combined recursively and prepended to the block as a carry-in row.
    Each window partition therefore holds either one block's rows or one partial per coarsest block.
    """
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    with_blocks = rows.withColumns(
        {**dict(zip(block_cols, blocks, strict=True)), "_value": value}
    )

    def prefix_scan(
        df: DataFrame, partition_cols: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        ordering = [
            F.desc(column) if descending else F.asc(column) for column in order_cols
        ]
        if partition_cols:
            partials = df.groupBy(*keys, *partition_cols).agg(
                agg_func(F.col("_value")).alias("_value")
            )
            carry_in = prefix_scan(
                partials, partition_cols[:-1], partition_cols[-1:]
            ).select(
                *keys,
                *partition_cols,
                F.col("_before").alias("_value"),
                F.lit(True).alias("_carried"),
            )
            df = df.unionByName(carry_in, allowMissingColumns=True)
            ordering.insert(0, F.asc_nulls_last("_carried"))
        window_spec = Window.partitionBy(*partition_cols, *keys).orderBy(*ordering)
        window_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumn("_before", agg_func(F.col("_value")).over(window_spec))
        return (
            df.filter(F.col("_carried").isNull()).drop("_carried")
            if partition_cols
            else df
        )

    return prefix_scan(with_blocks, block_cols, order).select(
        *rows.columns, F.col("_before").alias(name)
    )


def assign_overlapping_blocks(
    rows: DataFrame, position_col: str, block_size: int, frame_offset: int
) -> DataFrame:
    """Assign ``rows`` to overlapping blocks for a range frame extending ``frame_offset`` ahead (back if negative).

    Adds ``block``, the window partition key, and ``is_own``. Rows near a block boundary are replicated
    to the adjacent block whose frames need them, with ``is_own`` set to false. Filter on ``is_own``
    after computing the window. ``position_col`` must name an integer column.
    """
    if abs(frame_offset) > block_size:
        raise ValueError("a frame may reach into the next block only")
    own_block = floor_div(F.col(position_col), block_size)
    overlap_block = floor_div(F.col(position_col) - frame_offset, block_size)
    blocks = F.when(own_block == overlap_block, F.array(own_block)).otherwise(
        F.array(own_block, overlap_block)
    )
    replicated = rows.select("*", F.posexplode(blocks).alias("_copy", "block"))
    return replicated.withColumn("is_own", F.col("_copy") == 0).drop("_copy")
