"""Readers for the tables in a data directory, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railwatch import schemas
from railwatch.sources.folders import Folder
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic


@dataclass(frozen=True)
class DataFolder:
    """A directory containing one Parquet file or subdirectory per table, named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def payments(self) -> DataFrame:
        """Read typed payment events without validation or deduplication."""
        return self._table("payments", schemas.PAYMENTS).read(self.spark)

    def payment_stream(self) -> DataFrame:
        """Read payment events as a stream, starting with all existing rows."""
        return self._table("payments", schemas.PAYMENTS).stream(self.spark)

    def payment_topic(self) -> FolderTopic:
        """Return the raw payment topic."""
        return FolderTopic(self._path("payment_messages"))

    def payment_messages(self) -> DataFrame:
        """Read all messages from the raw payment topic."""
        return self.payment_topic().read(self.spark)

    def clock_fault_messages(self) -> DataFrame:
        """Read additional partitions of the raw payment topic, from producers with intermittent clock faults."""
        return FolderTopic(self._path("clock_fault_messages")).read(self.spark)

    def alert_messages(self) -> DataFrame:
        """Read all messages from the alert topic."""
        return FolderTopic(self._path("alert_messages")).read(self.spark)

    def stored_metrics(self) -> DataFrame:
        """Read the metrics appended by previous runs. The table has no primary key."""
        return self._table("payment_metrics", schemas.METRICS).read(self.spark)

    def outages(self) -> DataFrame:
        """Read the outages recorded manually by operators."""
        return self._table("bank_outages", schemas.OUTAGES).read(self.spark)

    def banks(self) -> DataFrame:
        """Read the bank reference table, with one row per bank code."""
        return self._table("banks", schemas.BANKS).read(self.spark)

    def register_views(self) -> None:
        """Register each existing table as a temporary view of the same name."""
        readers = {
            "payments": self.payments,
            "payment_messages": self.payment_messages,
            "clock_fault_messages": self.clock_fault_messages,
            "alert_messages": self.alert_messages,
            "payment_metrics": self.stored_metrics,
            "bank_outages": self.outages,
            "banks": self.banks,
        }
        for name, read_table in readers.items():
            if Folder(self.spark, self._path(name)).exists():
                read_table().createOrReplaceTempView(name)

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _table(self, name: str, schema: StructType) -> FolderTable:
        return FolderTable(self._path(name), schema)
