"""Three-stage streaming pipeline: raw messages -> typed payments -> window metrics -> hourly totals.

Each stage appends to its own table through Spark's file sink, and the next stage reads that table's metadata log.
A stage therefore sees upstream batches atomically, needs no file listing, and can be stopped, restarted and scaled
independently. A downstream outage does not affect upstream stages.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import DELAY, WINDOW
from railwatch.functions.outcomes import sum_columns
from railwatch.functions.timestamps import HOUR, floor_time
from railwatch.operators.messages import decode_with_skip_counts
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import Topic
from railwatch.streaming.clock import to_event_time, with_watermark, with_window_between
from railwatch.streaming.queries import Run, start_file_sink
from railwatch.streaming.windowing import Windowing

STAGES = ("payments", "windows", "hours")

TYPED_PAYMENTS = schemas.extended(
    schemas.DECODED_PAYMENT, topic_partition=schemas.COUNT, log_offset=schemas.COUNT
)

HOURLY_TOTALS = schemas.columns(
    bank_code=schemas.TEXT,
    hour_start=schemas.TIME,
    window_count=schemas.COUNT,
    total_amount=schemas.NUMBER,
    success_count=schemas.COUNT,
    failed_count=schemas.COUNT,
)

# How long to wait for one stage to terminate before polling the next.
_POLL_INTERVAL_SECONDS = 1


def closed_hourly_totals(metrics_df: DataFrame) -> DataFrame:
    """Stream hourly totals per bank, emitting an hour once any bank's closed window ends at or after the hour's end.

    Windows close in end-time order, so no more can arrive for that hour and no watermark delay is needed.
    """
    watermarked_df = with_watermark(
        metrics_df.withColumn("event_time", F.col("window_end")), timedelta(0)
    )
    hour_start = floor_time("window_start", HOUR)
    hourly_df = (
        with_window_between(watermarked_df, hour_start, hour_start + HOUR)
        .groupBy("window", "bank_code")
        .agg(
            F.count("*").alias("window_count"),
            *sum_columns("total_amount", "success_count", "failed_count"),
        )
    )
    return hourly_df.withColumn("hour_start", to_event_time("window.start")).select(
        HOURLY_TOTALS.names
    )


@dataclass(frozen=True)
class StagedRollup:
    """Pipeline that runs the three ``STAGES`` on ``source``. Each stage writes to a table at ``<path>/<stage>``."""

    source: Topic
    path: str
    window: timedelta = WINDOW
    delay: timedelta = DELAY

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or HOUR % self.window:
            raise ValueError("an hour must be a whole number of windows")

    def table(self, stage: str) -> FolderTable:
        """Return the output table of ``stage``."""
        stage_schemas = dict(
            zip(STAGES, (TYPED_PAYMENTS, schemas.METRICS, HOURLY_TOTALS), strict=True)
        )
        return FolderTable(f"{self.path}/{stage}", stage_schemas[stage])

    def start(self, spark: SparkSession, stage: str, run: Run) -> StreamingQuery:
        """Start one stage, checkpointing to ``<run.checkpoint>/<stage>``."""
        table = self.table(stage)
        run = replace(run, checkpoint=f"{run.checkpoint}/{stage}")
        if stage == "payments":
            return start_file_sink(
                decode_with_skip_counts(self.source.stream(spark)),
                table,
                run.fixing("typed payments"),
            )
        upstream_table = self.table(STAGES[STAGES.index(stage) - 1])
        upstream_table.create_log(spark)
        if stage == "windows":
            windowing = Windowing.of_run(spark, run, self.window, self.delay)
            return start_file_sink(
                windowing.closed_metrics(upstream_table.stream(spark)), table, run
            )
        return start_file_sink(
            closed_hourly_totals(upstream_table.stream(spark)),
            table,
            run.fixing("hourly totals"),
        )

    def run(
        self, spark: SparkSession, run: Run, stages: tuple[str, ...] = STAGES
    ) -> None:
        """Process the backlog through ``stages`` sequentially, or keep them running concurrently with ``run.every``.

        As soon as one concurrent stage terminates, all are stopped and its exception, if any, is propagated.
        """
        active_queries = []
        try:
            for stage in stages:
                active_queries.append(self.start(spark, stage, run))
                if run.every is None:
                    active_queries.pop().awaitTermination()
            while active_queries and not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS)
                for query in active_queries
            ):
                continue
        finally:
            for query in active_queries:
                query.stop()
