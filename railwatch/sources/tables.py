"""The append-only table protocol and a basic implementation backed by a folder of Parquet files."""

import posixpath
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railwatch.sources.folders import Folder, write_once

# Metadata log in which Spark's file sink records the files of each committed micro-batch.
SINK_LOG = "_spark_metadata"

LOAD_NAME = re.compile(r"[A-Za-z0-9_.-]+")


def validate_load_name(load: str | None) -> str:
    """Return ``load`` if it is a valid folder name, or generate a unique name if it is None."""
    if load is None:
        return uuid.uuid4().hex
    if not LOAD_NAME.fullmatch(load):
        raise ValueError(
            f"a load name may hold only letters, digits, '_', '.' and '-': {load!r}"
        )
    return load


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_cols = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types. Fails if a column is missing."""
    return df.select(schema.names).to(schema)


class Table(Protocol):
    """An append-only table without a primary key."""

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df``, keeping only the table's columns. ``load`` identifies the write across retries."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Fails if the table does not exist."""


@dataclass(frozen=True)
class FolderTable:
    """Parquet files under ``path``, with one ``load=<name>`` folder per append.

    Appending an existing load is a no-op, which gives exactly-once writes across retries.

    Alternatively, a single stream may write the table through Spark's file sink. Readers then discover files through
    the sink's metadata log instead of directory listing, so they never see files from a failed batch.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def create(self, spark: SparkSession) -> None:
        """Create the folder if it does not exist."""
        Folder(spark, self.path).create()

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Atomically append ``df`` as one load."""
        if self.has_log(df.sparkSession):
            raise ValueError(
                f"a stream writes {self.path}, and its readers would never see a load from elsewhere"
            )
        target = f"{self.path}/load={validate_load_name(load)}"
        write_once(conform_to_schema(df, self.schema), target, self.partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all loads. Filters on the partition columns benefit from partition pruning."""
        reader = spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        return reader.parquet(self.path).select(self.schema.names)

    def create_log(self, spark: SparkSession) -> None:
        """Create the sink's metadata log folder, so readers use it even if they start before the writing stream."""
        if not self.has_log(spark):
            if Folder(spark, self.path).find("[!_.]*"):
                raise ValueError(
                    f"{self.path} holds files that a stream's log would hide from its readers"
                )
            (Folder(spark, self.path) / SINK_LOG).create()

    def has_log(self, spark: SparkSession) -> bool:
        """Return whether the table has a file sink metadata log, meaning that a stream writes it."""
        root = Folder(spark, self.path)
        return root.is_folder() and (root / SINK_LOG).exists()

    def loads(self, spark: SparkSession) -> list[str]:
        """List the names of the stored loads."""
        return [
            folder.removeprefix("load=")
            for folder in Folder(spark, self.path).find("load=*")
        ]

    def read_load(self, spark: SparkSession, load: str) -> DataFrame:
        """Read the rows of one stored load."""
        return replace(self, path=f"{self.path}/load={validate_load_name(load)}").read(
            spark
        )

    def stream(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream the rows of an unpartitioned table, oldest file first.

        Without a metadata log, every trigger lists all of the table's loads.
        """
        if self.partition_by:
            raise ValueError("only unpartitioned tables can be streamed")
        reader = spark.readStream.schema(self.schema).options(**(options or {}))
        if self.has_log(spark):
            return reader.parquet(self.path)
        # Use a glob so the path can be a single file or a folder that does not exist yet.
        parent, name = posixpath.split(self.path.rstrip("/"))
        return reader.option("recursiveFileLookup", True).parquet(
            posixpath.join(parent, f"{{{name}}}")
        )
