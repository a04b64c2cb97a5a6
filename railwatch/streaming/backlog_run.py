"""An unattended pipeline run: publish payments, process the backlog, then check the outputs."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.operators.messages import encode_payments
from railwatch.sources.tables import validate_load_name
from railwatch.sources.topics import Topic
from railwatch.streaming.payment_job import JobOutputs, JobSettings, start_payment_job
from railwatch.streaming.queries import Run

logger = logging.getLogger(__name__)


def with_retries[Result](
    name: str, step: Callable[[], Result], max_retries: int = 1
) -> Result:
    """Call ``step``, retrying up to ``max_retries`` times. Raises the last error if every attempt fails."""
    for _ in range(max_retries):
        try:
            return step()
        except Exception:
            logger.warning("step %r failed and is tried again", name, exc_info=True)
    return step()


def publish_process_check(
    payments: DataFrame,
    topic: Topic,
    outputs: JobOutputs,
    run: Run,
    settings: JobSettings | None = None,
) -> DataFrame:
    """Run the publish, process and check steps with one retry each, and return a single row of output counts.

    A retried publish reuses its load name and a retried job resumes from its checkpoint, so neither
    writes duplicates to a folder. Kafka cannot deduplicate loads: a partially failed publish is resent in
    full, and since repeated payments are counted, the duplicates inflate the metrics. If that matters, read
    the topic with the ``deduplicated_metrics`` stream.
    """
    if outputs.metrics is None or outputs.alerts is None:
        raise ValueError("the check needs a metrics table and an alert topic")
    spark = payments.sparkSession
    load = validate_load_name(None)

    def publish() -> None:
        topic.create(spark)
        topic.publish(encode_payments(payments), load)

    def process_backlog() -> None:
        start_payment_job(
            spark, topic, outputs, replace(run, every=None), settings
        ).awaitTermination()

    def count_outputs() -> dict[str, int]:
        sinks = {
            "published_messages": topic,
            "stored_rows": outputs.metrics,
            "alert_count": outputs.alerts,
        }
        return {name: sink.read(spark).count() for name, sink in sinks.items()}

    with_retries("publish", publish)
    with_retries("process", process_backlog)
    counts = with_retries("check", count_outputs)
    return spark.range(1).select(
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items())
    )
