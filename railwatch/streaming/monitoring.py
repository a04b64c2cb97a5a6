"""Record a running query's progress metrics in a table for dashboards."""

import json
import threading
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Self

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from railwatch import schemas
from railwatch.operators.messages import SKIP_COUNTS_METRIC, SKIP_REASONS
from railwatch.sources.tables import Table
from railwatch.streaming.clock import parse_watermark

# ``late_groups_dropped`` counts the partial aggregates (per task, bank and window) that Spark drops as late.
# The skipped message counts are null for queries that do not track them.
PROGRESS = schemas.columns(
    batch_id=schemas.COUNT,
    started_at=schemas.TIME,
    duration_ms=schemas.COUNT,
    input_rows=schemas.COUNT,
    input_rows_per_second=schemas.NUMBER,
    processed_rows_per_second=schemas.NUMBER,
    backlog_rows=schemas.COUNT,
    watermark=schemas.TIME,
    late_groups_dropped=schemas.COUNT,
    state_rows=schemas.COUNT,
    state_bytes=schemas.COUNT,
    saved_offsets=schemas.TEXT,
    **{f"skipped_{reason}": schemas.COUNT for reason in SKIP_REASONS},
)

# How long to wait for a progress report that Spark has generated but not yet delivered to its listeners.
_DELIVERY_SECONDS = 60


class _ProgressCollector(StreamingQueryListener):
    """Buffers the progress report of every batch in one run, since the query itself retains only the last 100."""

    def __init__(self, run_id: str):
        self._run_id = run_id
        self._waiting: dict[int, dict] = {}
        self._taken = -1
        self._arrival = threading.Condition()

    def add(self, report: dict) -> None:
        """Buffer a batch's report, unless it belongs to another run or has already been consumed."""
        if report["runId"] == self._run_id and _is_batch(report):
            with self._arrival:
                if report["batchId"] > self._taken:
                    self._waiting[report["batchId"]] = report
                    self._arrival.notify_all()

    def take(self, last_batch_id: int) -> list[dict]:
        """Wait for the report of ``last_batch_id``, then drain the buffer and return its reports, oldest first."""
        with self._arrival:
            self._arrival.wait_for(
                lambda: max(self._waiting, default=self._taken) >= last_batch_id,
                _DELIVERY_SECONDS,
            )
            self._taken = max(self._waiting, default=self._taken)
            return [self._waiting.pop(batch_id) for batch_id in sorted(self._waiting)]

    def onQueryProgress(self, event) -> None:
        self.add(json.loads(event.progress.json))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def _is_batch(report: Mapping) -> bool:
    """Return whether the report is for an executed batch. Idle queries also report, but without an ``addBatch`` step."""
    return "addBatch" in report["durationMs"]


class ProgressMonitor:
    """Context manager that listens to ``query`` and appends one row per completed micro-batch to ``table``.

    Kafka sources report their offset lag. Folder sources do not, so their backlog is known only
    if ``expected_rows``, the number of rows this run has to read, is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        table: Table,
        expected_rows: int | None = None,
    ):
        self._spark = spark
        self._query = query
        self._table = table
        self._unread = expected_rows
        self._reports = _ProgressCollector(str(query.runId))

    def __enter__(self) -> Self:
        self._table.create(self._spark)
        self._spark.streams.addListener(self._reports)
        for report in self._recent_batches():
            self._reports.add(report)
        return self

    def __exit__(self, *_) -> None:
        try:
            self.record()
        finally:
            self._spark.streams.removeListener(self._reports)

    def _recent_batches(self) -> list[dict]:
        return list(
            filter(
                _is_batch,
                (json.loads(progress.json) for progress in self._query.recentProgress),
            )
        )

    def record(self) -> None:
        """Append a progress row for every batch completed since the last call."""
        reports = self._reports.take(
            max((report["batchId"] for report in self._recent_batches()), default=-1)
        )
        if not reports:
            return
        rows = []
        for report in reports:
            row = flatten_progress(report)
            if self._unread is not None:
                self._unread -= row["input_rows"]
                row["backlog_rows"] = self._unread
            rows.append(row)
        progress_df = self._spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(PROGRESS)), PROGRESS
        )
        self._table.append(
            progress_df.coalesce(1), f"{self._query.id}-{reports[-1]['batchId']}"
        )

    def follow(self, interval: timedelta) -> None:
        """Record progress every ``interval`` until the query terminates, propagating any query failure."""
        while not self._query.awaitTermination(interval.total_seconds()):
            self.record()


def flatten_progress(report: Mapping) -> dict[str, object]:
    """Flatten a Spark progress report into a row matching the ``PROGRESS`` schema."""
    sources = report["sources"]
    state_operators = report["stateOperators"]
    skip_counts = report.get("observedMetrics", {}).get(SKIP_COUNTS_METRIC, {})
    return {
        "batch_id": report["batchId"],
        "started_at": datetime.fromisoformat(report["timestamp"]).replace(tzinfo=None),
        "duration_ms": report["durationMs"]["triggerExecution"],
        "input_rows": report["numInputRows"],
        "input_rows_per_second": report.get("inputRowsPerSecond"),
        "processed_rows_per_second": report.get("processedRowsPerSecond"),
        "backlog_rows": _compute_offset_lag(sources),
        "watermark": parse_watermark(report.get("eventTime", {}).get("watermark")),
        "late_groups_dropped": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "saved_offsets": json.dumps([source["endOffset"] for source in sources]),
        **{f"skipped_{reason}": skip_counts.get(reason) for reason in SKIP_REASONS},
    }


def _compute_offset_lag(sources: list[Mapping]) -> int | None:
    """Sum the lag (latest offset minus consumed offset) over all Kafka partitions, or return None if unknown."""
    if not all(
        source["description"].startswith("Kafka") and source.get("latestOffset")
        for source in sources
    ):
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    )
