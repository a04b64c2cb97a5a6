"""CSV exports for spreadsheets and other consumers outside Spark."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railwatch.sources.folders import Folder
from railwatch.sources.tables import conform_to_schema

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """CSV files with headers under ``path``, partitioned by the ``partition`` column."""

    path: str
    schema: StructType
    partition: str

    def __post_init__(self) -> None:
        if len(self.schema) < 3:
            raise ValueError(
                "an export needs two columns besides its partition, or a null would be an empty line"
            )

    def write(self, rows: DataFrame) -> None:
        """Export ``rows``, overwriting only the partitions present in the data.

        All files are staged before any partition is replaced. Overwritten partitions are archived under
        ``_replaced``, which Spark readers ignore, so a previous export can be restored.
        """
        export_dir = Folder(rows.sparkSession, self.path)
        export_id = uuid.uuid4().hex
        staging_dir = export_dir / f"_staging-{export_id}"
        archive_dir = export_dir / "_replaced" / export_id
        writer = (
            conform_to_schema(rows, self.schema).hint("rebalance", self.partition).write
        )
        writer.options(**_CSV_OPTIONS).partitionBy(self.partition).csv(staging_dir.path)
        for partition_name in staging_dir.find(f"{self.partition}=*"):
            if (export_dir / partition_name).exists():
                archive_dir.create()
                (export_dir / partition_name).rename(archive_dir / partition_name)
            (staging_dir / partition_name).rename(export_dir / partition_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export. Unquoted empty fields become null, and quoted empty fields become empty strings."""
        reader = spark.read.schema(self.schema).options(
            multiLine=True, nullValue="\0", **_CSV_OPTIONS
        )
        return reader.csv(self.path).select(self.schema.names)
