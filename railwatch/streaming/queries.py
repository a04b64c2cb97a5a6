"""Helpers for starting streaming queries that write micro-batches to one or more outputs."""

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railwatch.functions.timestamps import MILLISECOND
from railwatch.session import session_settings
from railwatch.sources.folders import Folder
from railwatch.sources.tables import SINK_LOG, FolderTable, Table, conform_to_schema
from railwatch.sources.versioned import RECENT_VERSIONS, VersionedTable
from railwatch.streaming.checkpoints import Checkpoint, CheckpointMismatch
from railwatch.streaming.clock import CLOCK_OFFSET_YEARS

# Small batches are coalesced into a few tasks to avoid writing one tiny file per state partition.
_ROWS_PER_TASK = 100_000

# On a local filesystem this manager commits with a simple rename; the default spawns several processes per file.
_DISK_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class Run:
    """A query's run configuration, including its checkpoint location and trigger interval (``every``).

    Without ``every``, the query processes all available input and stops. Restarting with the same
    ``checkpoint`` resumes where it stopped or failed. ``settings`` are SQL settings for this query
    only; on the first run, ``spark.sql.shuffle.partitions`` permanently sets the number of state partitions.

    ``fixed`` holds the settings the saved state depends on, which cannot change on restart; each job populates it.
    ``adopt`` accepts a checkpoint from version 0.2, which did not record these settings.
    """

    checkpoint: str
    every: timedelta | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    fixed: Mapping[str, object] = field(default_factory=dict)
    adopt: bool = False

    def fixing(self, job: str, **durations: timedelta) -> "Run":
        """Return a copy that requires its checkpoint to match the ``job`` name and ``durations``."""
        seconds = {
            name: duration.total_seconds() for name, duration in durations.items()
        }
        return replace(
            self, fixed={"job": job, **seconds, "clock_years_ahead": CLOCK_OFFSET_YEARS}
        )

    def with_defaults(self, settings: Mapping[str, str]) -> "Run":
        """Return a copy with ``settings`` as defaults. The run's own settings take precedence."""
        return replace(self, settings={**settings, **self.settings})


@dataclass(frozen=True)
class Batch:
    """The cached rows of one micro-batch.

    ``load`` is a load ID that is stable across retries of the batch and differs between
    checkpoints, so outputs can use it as an idempotency key.
    """

    rows: DataFrame
    size: int
    number: int
    load: str
    _cleanup: ExitStack

    @property
    def spark(self) -> SparkSession:
        """The session that the rows belong to."""
        return self.rows.sparkSession

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch completes."""
        self._cleanup.callback(df.unpersist)
        return df.persist()


def start_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for every non-empty micro-batch.

    Each batch is cached and counted first. This reads the source once regardless of the number of outputs,
    and commits the query's state even if ``handler`` skips a retried batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ExitStack() as cleanup:
            cleanup.callback(batch_df.unpersist)
            if row_count := batch_df.persist().count():
                # Stateful queries disable adaptive execution, but the handler runs ordinary batch queries.
                cleanup.enter_context(
                    session_settings(spark, {"spark.sql.adaptive.enabled": "true"})
                )
                coalesced_df = batch_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
                handler(
                    Batch(
                        coalesced_df,
                        row_count,
                        batch_id,
                        f"{query_id}-{batch_id}",
                        cleanup,
                    )
                )

    return _start(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run,
    )


def start_file_sink(stream: DataFrame, table: FolderTable, run: Run) -> StreamingQuery:
    """Start a query that appends to ``table`` using Spark's file sink, whose metadata log other streams can consume.

    Nothing is cached, so batches can be any size. The log identifies batches only by ID and would silently drop those
    from a second checkpoint, so a table and a checkpoint that were not started together are rejected.
    """
    spark = stream.sparkSession
    checkpoint = Checkpoint(spark, run.checkpoint)
    has_commits = bool(Folder(spark, table.path).find(f"{SINK_LOG}/[0-9]*"))
    if has_commits and checkpoint.started_batch() is None:
        raise CheckpointMismatch(
            f"{table.path} was written with another checkpoint than {run.checkpoint}"
        )
    if not has_commits and checkpoint.finished_batch() is not None:
        raise CheckpointMismatch(
            f"the checkpoint {run.checkpoint} has written to another table than {table.path}"
        )
    table.create_log(spark)
    writer = (
        conform_to_schema(stream, table.schema)
        .writeStream.format("parquet")
        .option("path", table.path)
    )
    return _start(spark, writer.partitionBy(*table.partition_by), run)


def _start(spark: SparkSession, writer: DataStreamWriter, run: Run) -> StreamingQuery:
    if run.fixed:
        Checkpoint(spark, run.checkpoint).hold_to(run.fixed, run.adopt)
    if run.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{run.every // MILLISECOND} milliseconds"
        )
    with session_settings(
        spark, run.with_defaults(_base_settings(spark, run.checkpoint)).settings
    ):
        return writer.option("checkpointLocation", run.checkpoint).start()


def _base_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = {}
    # Every batch commits every state partition, and Spark's default of 200 is far too many for one machine.
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Folder(spark, checkpoint).is_on_disk():
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _DISK_CHECKPOINT_MANAGER
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
    # The last windows of a backlog close in a no-data micro-batch, so those batches must be enabled.
    return {
        **missing_settings,
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }


def start_fan_out(
    stream: DataFrame, outputs: Mapping[str, Callable[[Batch], None]], run: Run
) -> StreamingQuery:
    """Start a query that writes every micro-batch to each named output in order.

    A commit marker in the checkpoint records the last batch written to each output. When a batch is retried
    after a failure between two outputs, those that already committed it are skipped. Kafka cannot
    deduplicate by load ID, but therefore receives duplicates only if its own write is interrupted.
    """

    def write_outputs(batch: Batch) -> None:
        marker_dir = Folder(batch.spark, run.checkpoint) / "receipts"
        committed_loads = dict(marker.split("=") for marker in marker_dir.find())
        for name, write in outputs.items():
            if committed_loads.get(name) == batch.load:
                continue
            write(batch)
            marker = marker_dir / f"{name}={batch.load}"
            if name in committed_loads:
                (marker_dir / f"{name}={committed_loads[name]}").rename(marker)
            else:
                marker.create()

    return start_batches(stream, write_outputs, run)


def start_with_state_table(
    stream: DataFrame,
    state_table: VersionedTable,
    step: Callable[[Batch, DataFrame], DataFrame],
    run: Run,
) -> StreamingQuery:
    """Start a query that persists its state in ``state_table`` between micro-batches.

    ``step`` receives the batch and the current state, writes its outputs under the batch's load
    ID, and returns the new state. The state is saved last, so a batch retried after a failure
    either starts from the same state or is known to be complete. Only recent versions of the
    table are retained.
    """
    state_table = replace(state_table, keep=state_table.keep or RECENT_VERSIONS)

    def update_state(batch: Batch) -> None:
        if not state_table.holds(batch.spark, batch.load):
            state_table.replace(step(batch, state_table.read(batch.spark)), batch.load)

    return start_batches(stream, update_state, run)


def start_appending(stream: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Start a query that appends the stream's rows to ``table``, creating it if it does not exist."""
    table.create(stream.sparkSession)
    return start_fan_out(
        stream, {"table": lambda batch: table.append(batch.rows, batch.load)}, run
    )
