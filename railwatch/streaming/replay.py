"""Replay a stored log into a stream, one batch at a time, in arrival order."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch.functions.timestamps import time_literal


def deliveries(
    log_df: DataFrame, arrival_col: str, split_points: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``log_df`` into batches by ``arrival_col`` at the ascending ``split_points``.

    Each split point is the inclusive lower bound of the next batch, so every row belongs to exactly one batch.
    Rows with a null arrival time go in the first batch.
    """
    before_split = [
        F.coalesce(F.col(arrival_col) < time_literal(point), F.lit(True))
        for point in split_points
    ]
    lower = [F.lit(False), *before_split]
    upper = [*before_split, F.lit(True)]
    return [
        log_df.filter(~before_start & before_end)
        for before_start, before_end in zip(lower, upper, strict=True)
    ]


def compute_split_points(
    log_df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    """Return the timestamps that split the time range of ``log_df`` into ``num_batches`` equal intervals."""
    min_time, max_time = log_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time is None:
        return []
    return [
        min_time + (max_time - min_time) * i / num_batches
        for i in range(1, num_batches)
    ]


def replay_with_restarts(
    batches: Iterable[DataFrame],
    write_batch: Callable[[DataFrame], None],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Write each batch, then start the query and wait for it to process the batch and terminate."""
    for batch_df in batches:
        write_batch(batch_df)
        start_query().awaitTermination()


def replay_live(
    batches: Iterable[DataFrame],
    write_batch: Callable[[DataFrame], None],
    query: StreamingQuery,
    on_batch_processed: Callable[[], None] = lambda: None,
) -> None:
    """Feed each batch to a running query and wait until it is processed. Always stop the query on exit."""
    try:
        for batch_df in batches:
            write_batch(batch_df)
            query.processAllAvailable()
            on_batch_processed()
    finally:
        query.stop()
