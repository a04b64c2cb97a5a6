"""Topics backed by Kafka or a folder. Both expose the ``schemas.MESSAGES`` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.functions.timestamps import from_instant
from railwatch.sources.tables import FolderTable, validate_load_name

# Producer settings: wait for all replicas, retry, and send in small batches.
PRODUCER_SETTINGS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
}

# Kafka record header that identifies a message's load.
LOAD_HEADER = "load"


class Topic(Protocol):
    """A log of messages with optional keys."""

    def create(self, spark: SparkSession) -> None:
        """Initialise the topic so it can be read before anything is published."""

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Publish ``msg_value`` and, if present, ``msg_key``. Blocks until all messages are stored."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages stored so far."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting from the earliest."""


def add_missing_columns(messages: DataFrame) -> DataFrame:
    """Add any missing ``schemas.MESSAGES`` columns as typed nulls."""
    missing = [
        column for column in schemas.MESSAGES if column.name not in messages.columns
    ]
    return messages.withColumns(
        {column.name: F.lit(None).cast(column.dataType) for column in missing}
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per load.

    Partitions, offsets and append times are preserved if provided and are null otherwise.
    ``stream_options`` are file source options, such as ``maxBytesPerTrigger``.
    A folder written by Spark's streaming file sink is read through its metadata log and cannot be published to.
    """

    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _table(self) -> FolderTable:
        return FolderTable(self.path, schemas.MESSAGES)

    def create(self, spark: SparkSession) -> None:
        """Create the folder if it does not exist."""
        self._table.create(spark)

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Append the messages atomically, so a running stream receives them in one micro-batch."""
        self._table.append(add_missing_columns(messages), load)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        return self._table.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files, oldest first."""
        return self._table.stream(spark, self.stream_options)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector: security settings, ``maxOffsetsPerTrigger``, ``minPartitions``.
    Kafka cannot deduplicate loads, so retrying a partial write may produce duplicates. Each record therefore carries
    its load name in a header, which lets readers distinguish retry duplicates from intentionally repeated messages.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def consumer_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": "railwatch",
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_SETTINGS,
            **self.options,
        }

    def create(self, spark: SparkSession) -> None:
        """Do nothing: topics are created on the brokers."""

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Send the messages from the executors. Each task flushes before it ends."""
        records = to_kafka_records(messages, validate_load_name(load))
        records.write.format("kafka").options(**self.producer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read from the earliest to the latest offset."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def read_once(self, spark: SparkSession) -> DataFrame:
        """Read like :meth:`read`, applying :func:`deduplicate_retries`. Intended for topics such as alerts."""
        reader = (
            spark.read.format("kafka")
            .options(**self.consumer_options())
            .option("includeHeaders", True)
        )
        return from_kafka_records(deduplicate_retries(reader.load()))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream from the earliest offset, or resume from the query's checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.consumer_options())
        return from_kafka_records(reader.load())


def to_kafka_records(messages: DataFrame, load: str | None = None) -> DataFrame:
    """Convert messages to the Kafka sink schema, adding ``load`` as a record header if given."""
    records = add_missing_columns(messages).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    if load is None:
        return records
    header = F.struct(
        F.lit(LOAD_HEADER).alias("key"), F.lit(load).cast("binary").alias("value")
    )
    return records.withColumn("headers", F.array(header))


def deduplicate_retries(records: DataFrame) -> DataFrame:
    """Keep the earliest Kafka record for each load, key and value. Records without a load header are all kept.

    This removes only retry duplicates if messages are unique within a load, which holds for alerts but not payments.
    """
    load = F.get(F.filter("headers", lambda header: header["key"] == LOAD_HEADER), 0)[
        "value"
    ]
    fallback_key = F.when(load.isNull(), F.struct("partition", "offset"))
    grouped = records.groupBy(
        "key", "value", load.alias("load"), fallback_key.alias("place")
    )
    earliest_df = grouped.agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    )
    return earliest_df.select("key", "value", "first.*")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        from_instant("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
