"""Versioned Parquet tables that support overwrites, for upserts and for state between batches."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railwatch.sources.folders import Folder, WrittenFolder, write_once
from railwatch.sources.tables import (
    validate_load_name,
    conform_to_schema,
    create_empty_df,
)

_VERSION = "version="
_DIGITS = 10
_MANIFEST = "_manifest"

# Retain enough versions for a slow reader to finish while a stream overwrites the table every few seconds.
RECENT_VERSIONS = 100


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each change to a new ``version=<number>_<load>`` folder.

    With a ``partition`` column, a version contains only the changed partitions, and each partition
    is read from the latest version that has it. Files are immutable, so an interrupted write
    loses no data, and writes are idempotent per load.
    Each partitioned version also has a manifest of the partitions current at write time, so readers
    need not list older versions. Concurrent writers are not supported.

    If ``keep`` is set, a version written by this instance is deleted once it has no current rows and is not among the
    latest ``keep``. Its load is then no longer recorded as applied. Versions from earlier runs are never deleted; see
    :meth:`superseded_folders`.
    """

    path: str
    schema: StructType
    partition: str | None = None
    keep: int | None = None
    _written: list[WrittenFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.keep is not None and self.keep < 1:
            raise ValueError("keep must be at least 1")

    def holds(self, spark: SparkSession, load: str) -> bool:
        """Return whether ``load`` has been applied."""
        return bool(
            Folder(spark, self.path).find(
                f"{_VERSION}{'?' * _DIGITS}_{validate_load_name(load)}"
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. A table without versions is empty."""
        folders = self.current_folders(spark)
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def current_folders(self, spark: SparkSession) -> list[str]:
        """List the folders in the current snapshot. All others contain superseded data."""
        current = (
            self._versions(spark)[-1:]
            if self.partition is None
            else self._current_partitions(spark)
        )
        return [f"{self.path}/{folder}" for folder in current]

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the versions that can be expired: those with no current rows that are not among the latest ``keep``."""
        versions = [f"{self.path.rstrip('/')}/{name}" for name in self._versions(spark)]
        current = {
            folder.removeprefix(f"{self.path}/").split("/")[0]
            for folder in self.current_folders(spark)
        }
        return [
            path
            for path in versions[: -(self.keep or 1)]
            if posixpath.basename(path) not in current
        ]

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        spark = df.sparkSession
        load = validate_load_name(load)
        if self.holds(spark, load):
            return
        target = f"{self.path}/{_VERSION}{self._next_number(spark):0{_DIGITS}d}_{load}"
        df = conform_to_schema(df, self.schema)
        if self.partition is None:
            written = write_once(df, target)
        else:
            # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
            written = write_once(
                df.hint("rebalance", self.partition), target, [self.partition]
            )
            if written is not None:
                (written / _MANIFEST).write_text(
                    "\n".join(self._current_partitions(spark))
                )
        if written is not None and self.keep is not None:
            self._written.append(written)
            if len(self._written) > self.keep:
                self._retire(spark)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: str | None = None,
    ) -> None:
        """Write ``merge_fn(existing, changes)``, reading and rewriting only the affected partitions."""
        spark = changes.sparkSession
        if load is not None and self.holds(spark, load):
            return
        if self.partition is None:
            self.replace(merge_fn(self.read(spark), changes), load)
            return
        changes.persist()
        try:
            self.replace(
                merge_fn(self.read(spark).filter(self.is_touched_by(changes)), changes),
                load,
            )
        finally:
            changes.unpersist()

    def _retire(self, spark: SparkSession) -> None:
        superseded = set(self.superseded_folders(spark))
        for version in [
            version for version in self._written if version.path in superseded
        ]:
            version.remove()
            self._written.remove(version)

    def is_touched_by(self, changes: DataFrame) -> Column:
        """Build a filter for the partitions in ``changes``, as strings since some dates can't round-trip via Python."""
        partition_col = F.col(self.partition).cast("string")
        affected_values = [
            row[0] for row in changes.select(partition_col).distinct().collect()
        ]
        is_affected = partition_col.isin(
            [value for value in affected_values if value is not None]
        )
        return (
            is_affected | partition_col.isNull()
            if None in affected_values
            else is_affected
        )

    def _current_partitions(self, spark: SparkSession) -> list[str]:
        """Resolve partitions from the latest manifest, listing any newer versions left without one by interruption."""
        root, newest_first = Folder(spark, self.path), []
        for version in reversed(self._versions(spark)):
            manifest = root / version / _MANIFEST
            if manifest.exists():
                newest_first += filter(None, manifest.read_text().split("\n"))
                break
            newest_first += root.find(f"{version}/{self.partition}=*")
        return sorted(
            {
                posixpath.basename(folder): folder for folder in reversed(newest_first)
            }.values()
        )

    def _versions(self, spark: SparkSession) -> list[str]:
        return Folder(spark, self.path).find(f"{_VERSION}*")

    def _next_number(self, spark: SparkSession) -> int:
        versions = self._versions(spark)
        return int(versions[-1].removeprefix(_VERSION)[:_DIGITS]) + 1 if versions else 0
