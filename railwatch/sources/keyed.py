"""A merge-on-read Parquet table with one row per key and upsert cost proportional to the size of the change."""

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railwatch.operators.joins import join_lookup
from railwatch.sources.folders import Folder, WrittenFolder, write_once
from railwatch.sources.tables import conform_to_schema, create_empty_df

_BASE, _FOLDED, _DELTA = "base", "folded", "delta"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as versioned directories under ``path``: a base snapshot followed by deltas of changed rows.

    Reads resolve each ``key`` from the latest delta containing it, falling back to the base. When there are more than
    ``max_deltas`` deltas, they are compacted into one. The base is rewritten only when the deltas reach
    ``rebase_share`` times its row count, so the amortized cost is also proportional to the changes. Compaction deletes
    directories written by this instance and superseded by the previous compaction; newly superseded ones are retained
    for in-flight readers. Keys must be non-null, and only one job may write to a table at a time.

    ``ordered_by`` names a column that is constant for each key, such as a window start. Base snapshots and compacted
    deltas are sorted by it, so selective filters on that column can skip most files.
    """

    path: str
    schema: StructType
    key: str
    max_deltas: int = 20
    rebase_share: float = 0.1
    ordered_by: str | None = None
    _written: list[WrittenFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read the latest row for each key, optionally filtered by a ``predicate`` on ``ordered_by``.

        The base is not shuffled as long as the deltas are small.
        """
        versions = self._current(spark)
        predicate = F.lit(True) if predicate is None else predicate
        if not versions:
            return create_empty_df(spark, self.schema)
        base_df = self._stored(spark, versions[:1]).filter(predicate)
        if len(versions) == 1:
            return base_df
        delta_df = self._newest_rows(spark, versions[1:], predicate)
        return join_lookup(
            base_df, delta_df.select(self.key), [self.key], "left_anti", unique=True
        ).unionByName(delta_df)

    def rows_for(
        self, keys_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Look up the latest rows for the distinct, existing keys in ``keys_df``.

        ``predicate`` limits the scan to the range known to contain those keys.
        """
        return join_lookup(
            self.read(keys_df.sparkSession, predicate),
            keys_df.select(self.key),
            [self.key],
            "left_semi",
            unique=True,
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. Empty input does not add a version."""
        spark = updates_df.sparkSession
        previous_versions = self._current(spark)
        version_dir = self._write(updates_df, _DELTA if previous_versions else _BASE)
        if spark.read.schema(self.schema).parquet(version_dir.path).isEmpty():
            self._written.pop().remove()
        elif len(previous_versions) > self.max_deltas:
            self._fold(spark)

    def _fold(self, spark: SparkSession) -> None:
        versions = self._current(spark)
        superseded = [
            folder
            for folder in self._written
            if posixpath.basename(folder.path) not in versions
        ]
        delta_df = self._newest_rows(spark, versions[1:], F.lit(True))
        if (
            delta_df.count()
            < self.rebase_share * self._stored(spark, versions[:1]).count()
        ):
            self._write(delta_df, _FOLDED)
        else:
            self._write(self.read(spark), _BASE)
        for folder in superseded:
            folder.remove()
            self._written.remove(folder)

    def _stored(self, spark: SparkSession, versions: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in versions)
        )

    def _newest_rows(
        self, spark: SparkSession, deltas: list[str], predicate: Column
    ) -> DataFrame:
        df = self._stored(spark, deltas).filter(predicate)
        if len(deltas) == 1:
            return df
        latest_row = F.max_by(F.struct(*self.schema.names), "_metadata.file_path")
        return df.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")

    def _write(self, df: DataFrame, kind: str) -> WrittenFolder:
        table = Folder(df.sparkSession, self.path)
        next_version = 1 + max(
            (int(name.split("-")[0]) for name in table.find("[0-9]*")), default=-1
        )
        if self.ordered_by and kind != _DELTA:
            df = df.orderBy(self.ordered_by, self.key)
        self._written.append(
            write_once(
                conform_to_schema(df, self.schema),
                f"{table.path}/{next_version:010d}-{kind}",
            )
        )
        return self._written[-1]

    def _current(self, spark: SparkSession) -> list[str]:
        """List the active version directories: the latest base and any later deltas not superseded by compaction."""
        active_versions = []
        for name in Folder(spark, self.path).find("[0-9]*"):
            if name.endswith(_BASE):
                active_versions = []
            elif name.endswith(_FOLDED):
                active_versions = active_versions[:1]
            active_versions.append(name)
        return active_versions
