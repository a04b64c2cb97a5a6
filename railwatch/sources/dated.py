"""Date-partitioned tables with small-file compaction for completed days.

Each partition consists of *parts*: immutable ``day=<date>/load=<name>`` directories committed by an atomic rename.
Every append adds a part to each partition it touches, so a ten-second trigger creates 8,640 per day. Compaction adds
a merged part containing all their rows, plus a manifest of the parts it supersedes. Once it is committed, readers skip
the superseded parts, and the manifest keeps their loads idempotent even after their files are removed. Appends can run
concurrently with compaction.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railwatch.functions.timestamps import day_of
from railwatch.sources.folders import Folder, write_once
from railwatch.sources.tables import (
    validate_load_name,
    conform_to_schema,
    create_empty_df,
)

# The partition value Spark uses for rows with a null day.
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

# About 100 MB of window metrics.
ROWS_PER_FILE = 5_000_000

# A tilde is not allowed in load names and sorts after every allowed character, so merged parts sort last.
_MERGED_MARKER = "~merged-"

_ARRIVING = "_arriving"
_MERGE_LISTS = "_merges"
_REPLACED = "_replaced"


class Part(NamedTuple):
    """One day's data from a single load or several merged loads. Both fields match the values in its path."""

    day: str
    load: str

    @classmethod
    def at(cls, relative_path: str) -> Self:
        """Parse a relative path of the form ``<any>=<day>/<any>=<load>``."""
        return cls(*(segment.partition("=")[2] for segment in relative_path.split("/")))

    @property
    def folder(self) -> str:
        """The part's path relative to the table root."""
        return f"day={self.day}/load={self.load}"

    @property
    def is_merged(self) -> bool:
        """Whether the part was produced by compaction."""
        return self.load.startswith(_MERGED_MARKER)


def append_by_day(
    df: DataFrame, path: str, load: str | None, file_format: str = "parquet"
) -> list[Part]:
    """Write ``df`` as one part per ``day`` that does not already contain the load, and return its unmerged parts.

    Retrying an interrupted call adds only the missing parts.
    """
    table, load = Folder(df.sparkSession, path), validate_load_name(load)
    staging_dir = write_once(
        df, f"{table.path}/{_ARRIVING}-{uuid.uuid4().hex}-{load}", ["day"], file_format
    )
    parts = [Part.at(f"{day}/load={load}") for day in staging_dir.find("day=*")]
    unmerged = [
        part for part in parts if load not in _list_merged_loads(table, part.day)
    ]
    for part in unmerged:
        if not (target := table / part.folder).exists():
            (table / f"day={part.day}").create()
            (staging_dir / f"day={part.day}").rename(target)
    staging_dir.remove()
    return unmerged


def _merge_manifest_folder(table: Folder, day: str) -> Folder:
    return table / f"day={day}/{_MERGE_LISTS}"


def _merges(manifest_dir: Folder) -> list[str]:
    """List a partition's merge manifests, oldest first, including those left by interrupted merges."""
    return (
        manifest_dir.find(f"{_MERGED_MARKER}{'[0-9]' * 6}")
        if manifest_dir.exists()
        else []
    )


def _get_merge_time(table: Folder, merged_part: Part) -> datetime:
    """Estimate a merged part's commit time from its manifest, which is written just before the commit."""
    return (
        _merge_manifest_folder(table, merged_part.day) / merged_part.load
    ).modified_at()


def _list_merged_loads(table: Folder, day: str) -> set[str]:
    """Return the load names recorded in a partition's latest merge manifest."""
    manifest_dir = _merge_manifest_folder(table, day)
    return {
        load
        for latest in _merges(manifest_dir)[-1:]
        for load in (manifest_dir / latest).read_text().split()
    }


def _list_uncommitted_loads(table: Folder) -> set[str]:
    """Return the names of loads with a part that is staged but not yet committed to its partition."""
    split_paths = (path.split("/day=") for path in table.find(f"{_ARRIVING}-*/day=*"))
    staged_parts = (
        Part(day, staging_name.split("-", 2)[2]) for staging_name, day in split_paths
    )
    missing_parts = (
        part for part in staged_parts if not (table / part.folder).exists()
    )
    return {
        part.load
        for part in missing_parts
        if part.load not in _list_merged_loads(table, part.day)
    }


def _group_by_day(parts: Iterable[Part]) -> dict[str, list[Part]]:
    parts_by_day = defaultdict(list)
    for part in sorted(parts):
        parts_by_day[part.day].append(part)
    return parts_by_day


def _replaced(table: Folder, parts: Iterable[Part]) -> set[Part]:
    """Return the parts superseded by the latest merged part in their partition."""
    superseded = set()
    for day, (*others, last) in _group_by_day(parts).items():
        if others and last.is_merged:
            merged_loads = set(
                (_merge_manifest_folder(table, day) / last.load).read_text().split()
            )
            superseded.update(part for part in others if part.load in merged_loads)
    return superseded


def _day_sort_key(day: str) -> tuple[int, str]:
    """Return a chronological sort key that also handles the signed years Spark writes outside Python's date range."""
    return int(day[:-6]), day[-5:]


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table at ``path``, partitioned by the date of the timestamp column ``dated_by``.

    Streaming loads are nested under the current day's partition, so the table root grows by one entry per day and past
    partitions can be read, compacted or expired independently. Each load is stored exactly once regardless of retries.
    A load committed to only some of its partitions is hidden from readers until it is retried.
    """

    path: str
    schema: StructType
    dated_by: str = "window_end"

    def create(self, spark: SparkSession) -> None:
        """Create the table directory if it does not exist."""
        Folder(spark, self.path).create()

    def append(self, df: DataFrame, load: str | None = None) -> list[Part]:
        """Append ``df`` as one load and return its unmerged parts."""
        return append_by_day(
            self._with_day(conform_to_schema(df, self.schema)), self.path, load
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions."""
        return self._rows_of(spark, self.parts(spark))

    def read_days(
        self, spark: SparkSession, start_date: date, end_date: date
    ) -> DataFrame:
        """Read partitions from ``start_date`` to ``end_date`` inclusive, without listing or opening any others."""
        days = (
            dir_name.removeprefix("day=")
            for dir_name in self._folder(spark).find("day=*")
        )
        selected_days = [
            day for day in days if start_date.isoformat() <= day <= end_date.isoformat()
        ]
        return self._rows_of(
            spark,
            (
                self.parts(spark, f"{{{','.join(selected_days)}}}")
                if selected_days
                else []
            ),
        )

    def parts(self, spark: SparkSession, day_glob: str = "*") -> list[Part]:
        """List the active parts in partitions matching ``day_glob``, excluding partially committed loads."""
        table = self._folder(spark)
        uncommitted_loads = _list_uncommitted_loads(table)
        stored_parts = [Part.at(path) for path in table.find(f"day={day_glob}/load=*")]
        uncommitted_loads |= _list_uncommitted_loads(table)
        superseded = _replaced(table, stored_parts)
        return [
            part
            for part in stored_parts
            if part not in superseded and part.load not in uncommitted_loads
        ]

    def compact(
        self,
        spark: SparkSession,
        before: date | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        grace: timedelta | None = None,
    ) -> list[str]:
        """Run :meth:`merge_days` and :meth:`set_aside_replaced`, and return the compacted days."""
        compacted_days = self.merge_days(spark, before, rows_per_file)
        self.set_aside_replaced(spark, grace)
        return compacted_days

    def merge_days(
        self,
        spark: SparkSession,
        before: date | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> list[str]:
        """Compact each completed day into at most one file per ``rows_per_file`` rows, and return those days.

        A day is complete if it is earlier than ``before``, which defaults to the table's latest day. The null partition
        and days with no new loads since their last merge are skipped. One job rewrites all eligible partitions, then
        each is committed separately, so an interruption leaves each one either fully compacted or unchanged.
        """
        days = _group_by_day(part for part in self.parts(spark) if part.day != NULL_DAY)
        if not days:
            return []
        cutoff = (
            _day_sort_key(before.isoformat())
            if before
            else max(map(_day_sort_key, days))
        )
        eligible = {
            day: parts
            for day, parts in days.items()
            if _day_sort_key(day) < cutoff and not parts[0].is_merged
        }
        if not eligible:
            return []
        table = self._folder(spark)
        df = self._in_files(
            self._rows_of(
                spark, [part for parts in eligible.values() for part in parts]
            ),
            rows_per_file,
        )
        staging_dir = write_once(
            df, f"{table.path}/_merging-{uuid.uuid4().hex}", ["day"]
        )
        try:
            for day, parts in eligible.items():
                manifest_dir = _merge_manifest_folder(table, day)
                merged_part = Part(
                    day, f"{_MERGED_MARKER}{len(_merges(manifest_dir)):06d}"
                )
                merged_loads = _list_merged_loads(table, day).union(
                    part.load for part in parts
                )
                (manifest_dir / merged_part.load).write_text(
                    "\n".join(sorted(merged_loads))
                )
                (staging_dir / f"day={day}").rename(table / merged_part.folder)
        finally:
            staging_dir.remove()
        return list(eligible)

    def set_aside_replaced(
        self, spark: SparkSession, grace: timedelta | None = None
    ) -> None:
        """Archive superseded parts under ``_replaced``, where they are retained but hidden from readers.

        This breaks running queries that listed their files before the merge. To avoid that, set ``grace`` longer than
        the longest query: parts superseded within the grace period are left for a later call. Until then, this class
        and the catalog skip them, but anything reading the directory directly sees duplicate rows.
        """
        table = self._folder(spark)
        candidates = [Part.at(path) for path in table.find("day=*/load=*")]
        if grace:
            cutoff = datetime.now(UTC) - grace
            candidates = [
                part
                for part in candidates
                if not part.is_merged or _get_merge_time(table, part) <= cutoff
            ]
        for day, parts in _group_by_day(_replaced(table, candidates)).items():
            (table / f"{_REPLACED}/day={day}").create()
            for part in parts:
                (table / part.folder).rename(table / f"{_REPLACED}/{part.folder}")

    def _folder(self, spark: SparkSession) -> Folder:
        if not (table := Folder(spark, self.path)).exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return table

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", day_of(self.dated_by))

    def _rows_of(self, spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.path.rstrip('/')}/{part.folder}" for part in parts)
        )

    def _in_files(self, source_df: DataFrame, rows_per_file: int) -> DataFrame:
        """Repartition each day by a hash of source file and row index, so duplicate rows do not skew file sizes."""
        df = self._with_day(
            source_df.withColumn(
                "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
            )
        )
        day = F.col("day").cast("string")
        file_counts = {
            name: math.ceil(count / rows_per_file)
            for name, count in df.groupBy(day).count().collect()
        }
        num_files = F.map_from_arrays(
            F.lit(list(file_counts)), F.lit(list(file_counts.values()))
        )[day]
        repartitioned_df = df.repartition(
            sum(file_counts.values()), "day", F.pmod("_place", num_files)
        )
        return repartitioned_df.drop("_place").sortWithinPartitions(
            "day", self.dated_by
        )
