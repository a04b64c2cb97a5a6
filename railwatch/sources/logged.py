"""A folder-backed topic whose readers discover files through the sink's metadata log instead of directory listing.

Only Spark's file sink writes that log, so each load is staged in an outbox and copied to the sink by a short-lived
streaming query. The outbox is cleared afterwards, so neither that query nor any reader has to list past loads.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from railwatch import schemas
from railwatch.sources.folders import Folder, write_once
from railwatch.sources.tables import (
    SINK_LOG,
    FolderTable,
    validate_load_name,
    conform_to_schema,
)
from railwatch.sources.topics import add_missing_columns

_OUTBOX = "_publisher/outbox"
_ACCEPTED = "_publisher/accepted"
_PROGRESS = "_publisher/progress"


@dataclass(frozen=True)
class LoggedTopic:
    """A topic stored as Parquet files tracked by a metadata log. Publishing is idempotent per load.

    Unlike ``FolderTopic``, it suits jobs that run for months, but it writes every load twice and supports only one
    publisher at a time. A ``FolderTopic`` on the same ``path`` also reads through the log.
    """

    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _table(self) -> FolderTable:
        return FolderTable(self.path, schemas.MESSAGES)

    def create(self, spark: SparkSession) -> None:
        """Create the folder and its metadata log if missing. Fails if the folder has loads but no log."""
        self._table.create_log(spark)

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Commit the messages as a single log entry, so a running stream receives them in one micro-batch.

        A load interrupted after staging is delivered by the next call, regardless of what that call publishes.
        """
        spark = messages.sparkSession
        load_dir = f"load={validate_load_name(load)}"
        self.create(spark)
        topic = Folder(spark, self.path)
        # The sink would treat this publisher's first batches as replays of the other writer's and skip them.
        if not (topic / _PROGRESS).exists() and topic.find(f"{SINK_LOG}/[0-9]*"):
            raise ValueError(f"another stream writes {self.path}")
        accepted_marker = topic / f"{_ACCEPTED}/{load_dir}"
        staged = None
        if not accepted_marker.exists():
            df = conform_to_schema(add_missing_columns(messages), schemas.MESSAGES)
            staged = write_once(df, f"{topic.path}/{_OUTBOX}/{load_dir}")
            accepted_marker.create()
        delivered_count = _deliver(topic)
        if staged is not None:
            # A query that is stopped externally terminates without an error.
            if (
                delivered_count
                < FolderTable(staged.path, schemas.MESSAGES).read(spark).count()
            ):
                raise RuntimeError(
                    f"the delivery to {self.path} was stopped; the next one will complete it"
                )
            staged.remove()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        return self._table.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files in the metadata log, oldest first."""
        self.create(spark)
        return self._table.stream(spark, self.stream_options)


def _deliver(topic: Folder) -> int:
    """Write all unprocessed outbox files to the sink in one micro-batch and return the row count."""
    outbox = FolderTable(f"{topic.path}/{_OUTBOX}", schemas.MESSAGES).stream(
        topic.spark
    )
    writer = outbox.writeStream.format("parquet").option(
        "checkpointLocation", f"{topic.path}/{_PROGRESS}"
    )
    query = writer.trigger(availableNow=True).start(topic.path)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)
