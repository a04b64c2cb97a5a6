"""Inspect a job's open windows through Spark's state data source.

Executors read the state partitions in parallel. No payments are reprocessed and nothing is written, so the job can
keep running or resume afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.operators.joins import join_null_safe
from railwatch.sources.tables import Table, create_empty_df
from railwatch.streaming.checkpoints import Checkpoint
from railwatch.streaming.windowing import Windowing
from railwatch.streaming.windows import with_window_bounds

# The state store preserves the order of a window's aggregates, but not their names.
_METRIC_VALUES_SCHEMA = schemas.subset(
    schemas.METRICS, "total_amount", "success_count", "failed_count"
)


def open_windows(
    spark: SparkSession, checkpoint_path: str, batch: int | None = None
) -> DataFrame:
    """Read the partial metrics of the windows that were open after the last committed micro-batch.

    Pass ``batch`` to read an earlier batch ID; Spark retains the last 100. The result is empty if no batch has been
    committed. Raises ``CheckpointMismatch`` if the checkpoint does not belong to a window metrics job.
    """
    checkpoint = Checkpoint(spark, checkpoint_path)
    Windowing.saved_in(checkpoint)
    batch = checkpoint.finished_batch() if batch is None else batch
    if batch is None:
        return create_empty_df(spark, schemas.METRICS)
    state_df = (
        spark.read.format("statestore").option("batchId", batch).load(checkpoint_path)
    )
    metrics_df = state_df.select(
        "key.*", F.col("value").cast(_METRIC_VALUES_SCHEMA).alias("figures")
    ).select("*", "figures.*")
    return with_window_bounds(metrics_df).select(schemas.METRICS.names)


def read_stored_and_open_windows(
    spark: SparkSession, checkpoint_path: str, table: Table
) -> DataFrame:
    """Union a job's metrics ``table`` with its open windows, setting ``window_state`` to "stored" or "open".

    If a batch is in progress or has failed, a window may be in both the table and the state store. Such windows are
    returned once, as "stored".
    """
    checkpoint = Checkpoint(spark, checkpoint_path)
    committed_batch = checkpoint.finished_batch()
    open_df = open_windows(spark, checkpoint_path, committed_batch)
    stored_df = table.read(spark).select(schemas.METRICS.names)
    if checkpoint.started_batch() != committed_batch:
        open_df = join_null_safe(
            open_df, stored_df, ["bank_code", "window_start", "window_end"], "left_anti"
        )
    return stored_df.withColumn("window_state", F.lit("stored")).union(
        open_df.withColumn("window_state", F.lit("open"))
    )
