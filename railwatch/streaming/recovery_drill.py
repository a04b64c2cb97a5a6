"""A fault-injection drill that shows the main job recovering from a crash between output writes."""

from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.operators.messages import decode_alerts
from railwatch.sources.topics import Topic
from railwatch.streaming.payment_job import JobOutputs, start_payment_job
from railwatch.streaming.queries import Run


@dataclass
class _UnreachableTopic:
    """A stub alert topic that simulates an outage."""

    refused: bool = False

    def create(self, spark: SparkSession) -> None:
        pass

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        self.refused = True
        raise ConnectionError(
            "recovery drill: the alert topic is unreachable on purpose"
        )


def crash_and_recover(
    spark: SparkSession, source: Topic, outputs: JobOutputs, run: Run
) -> None:
    """Inject a failure between writing metrics and publishing alerts, then restart the job and run it to completion."""
    unreachable_topic = _UnreachableTopic()
    try:
        start_payment_job(
            spark, source, replace(outputs, alerts=unreachable_topic), run
        ).awaitTermination()
    except StreamingQueryException:
        if not unreachable_topic.refused:
            raise
    start_payment_job(spark, source, outputs, run).awaitTermination()


def count_rows_per_output(spark: SparkSession, outputs: JobOutputs) -> DataFrame:
    """Read back the metrics, report and alerts, and count the rows per window in each."""
    keys = ["bank_code", "window_end"]
    count_columns = ["success_count", "failed_count"]
    metrics = outputs.metrics.read(spark).select(
        *keys, *count_columns, F.lit("metrics").alias("output")
    )
    report = outputs.report.read(spark).select(
        *keys, *count_columns, F.lit("report").alias("output")
    )
    alerts = decode_alerts(outputs.alerts.read(spark)).select(
        *keys, F.lit("alert").alias("output")
    )
    combined = metrics.unionByName(report).unionByName(alerts, allowMissingColumns=True)
    return combined.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in count_columns),
        *(
            F.count_if(F.col("output") == name).alias(f"{name}_rows")
            for name in ("metrics", "report", "alert")
        ),
    )
