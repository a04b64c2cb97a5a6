"""Date-partitioned tables registered in Spark's catalog, so other sessions and SQL users can query them by name.

Each part is registered as a partition. Parts are immutable and every query looks them up in the catalog, so readers
need no ``REFRESH TABLE``, and date filters prune partitions before file listing. The files remain the source of
truth: a catalog that is new, or stale after a crash, is synced from them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.defaults import ALERT_THRESHOLD
from railwatch.session import session_settings
from railwatch.sources.dated import NULL_DAY, ROWS_PER_FILE, DatedTable, Part
from railwatch.sources.folders import Folder

_FOLDER_PROPERTY = "railwatch.folder"

# Placeholder location for partitions that must temporarily return no rows.
_EMPTY_LOCATION = "_empty/none"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class NamedTable:
    """An external catalog table ``name`` backed by ``files`` and partitioned by ``day_column`` and ``load_name``.

    Each load or compaction becomes visible in a single catalog update. Dropping the table does not delete its files.
    """

    name: str
    files: DatedTable
    day_column: str = "window_date"

    def create(self, spark: SparkSession) -> None:
        """Create the folder and table if missing, and register existing parts as partitions."""
        self.files.create(spark)
        location = Folder(spark, self.files.path).qualified_path()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.files.schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({self.day_column} DATE, load_name STRING) LOCATION {_sql_string_literal(location)}"
            f" TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_sql_string_literal(location)})"
        )
        if (
            spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{_FOLDER_PROPERTY}')").first()[
                "value"
            ]
            != location
        ):
            raise ValueError(
                f"the name {self.name} is taken by a table that is not the one in {location}"
            )
        self._catch_up(spark)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Atomically append ``df`` as one load, unless that load already exists."""
        self._add(
            df.sparkSession, {part: part.folder for part in self.files.append(df, load)}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows through the catalog."""
        return spark.table(self.name).select(self.files.schema.names)

    def compact(
        self,
        spark: SparkSession,
        before: date | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        grace: timedelta | None = None,
    ) -> list[str]:
        """Compact completed days like :meth:`DatedTable.compact`. Rerun to finish after an interruption."""
        self._catch_up(spark)
        compacted = self.files.merge_days(spark, before, rows_per_file)
        self._catch_up(spark)
        self.files.set_aside_replaced(spark, grace)
        return compacted

    def day_summary(self, spark: SparkSession) -> DataFrame:
        """Return the ``day_rows`` and ``day_files`` counts per day, without reading any data columns."""
        by_day = spark.table(self.name).groupBy(self.day_column)
        return by_day.agg(
            F.count("*").alias("day_rows"),
            F.count_distinct("_metadata.file_path").alias("day_files"),
        )

    def _catch_up(self, spark: SparkSession) -> None:
        """Sync the catalog with the current parts, without readers seeing missing or duplicate rows at any step."""
        registered = {
            Part.at(row[0])
            for row in spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        current = set(self.files.parts(spark))
        stale = registered - current
        changed_days = {part.day for part in stale}
        compacted = {
            part: part.folder
            for part in current
            if part.is_merged and part.day in changed_days
        }
        self._add(
            spark,
            {
                part: _EMPTY_LOCATION if part in compacted else part.folder
                for part in current - registered
            },
        )
        if stale:
            self._point_at_once(
                spark, compacted | dict.fromkeys(stale, _EMPTY_LOCATION)
            )
            spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._partition, stale))}"
            )

    def _partition(self, part: Part) -> str:
        day = "NULL" if part.day == NULL_DAY else _sql_string_literal(part.day)
        return f"PARTITION ({self.day_column} = {day}, load_name = {_sql_string_literal(part.load)})"

    def _add(self, spark: SparkSession, locations: Mapping[Part, str]) -> None:
        if not locations:
            return
        root = Folder(spark, self.files.path).qualified_path()
        clauses = (
            f"{self._partition(part)} LOCATION {_sql_string_literal(f'{root}/{folder}')}"
            for part, folder in locations.items()
        )
        with session_settings(
            spark, {"spark.sql.addPartitionInBatch.size": str(len(locations))}
        ):
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _point_at_once(
        self, spark: SparkSession, locations: Mapping[Part, str]
    ) -> None:
        """Update partition locations in one JVM catalog call, since ``SET LOCATION`` accepts only one partition."""
        root = Folder(spark, self.files.path)
        jvm = spark._jvm
        (root / _EMPTY_LOCATION).create()
        state = spark._jsparkSession.sessionState()
        some = jvm.scala.Some
        table_id = state.sqlParser().parseTableIdentifier(self.name)
        uris = {
            folder: some((root / folder).uri()) for folder in set(locations.values())
        }
        partitions = (
            state.catalog()
            .listPartitions(table_id, jvm.scala.Option.empty())
            .iterator()
        )
        updated = []
        while partitions.hasNext():
            partition = partitions.next()
            part = Part(*map(partition.spec().apply, (self.day_column, "load_name")))
            if part in locations:
                updated.append(
                    _copy_with_field(
                        partition,
                        1,
                        _copy_with_field(partition.storage(), 0, uris[locations[part]]),
                    )
                )
        state.catalog().alterPartitions(table_id, jvm.PythonUtils.toSeq(updated))


def _copy_with_field(record, index: int, value):
    """Copy a JVM catalog case class instance, replacing the field at ``index`` with ``value``."""
    fields = [record.productElement(i) for i in range(record.productArity())]
    fields[index] = value
    return record.copy(*fields)


@dataclass(frozen=True)
class MetricsStore(NamedTable):
    """A catalog table of window metrics, with failure report and alert views that preserve partition pruning."""

    threshold: float = ALERT_THRESHOLD

    @property
    def report_view(self) -> str:
        """Name of the view of all rows with their day and ``failure_rate`` (null if a count is null or they sum to 0)."""
        return f"{self.name}_report"

    @property
    def alerts_view(self) -> str:
        """Name of the view of report rows whose failure rate exceeds the ``threshold`` set at view creation."""
        return f"{self.name}_alerts"

    def create(self, spark: SparkSession) -> None:
        """Create the table and both views if they do not exist."""
        super().create(spark)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.report_view} AS SELECT {', '.join(self.files.schema.names)},"
            f" {self.day_column}, try_divide(double(failed_count), double(failed_count) + success_count)"
            f" AS failure_rate FROM {self.name}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.alerts_view} AS SELECT bank_code, window_end, failure_rate,"
            f" {self.day_column} FROM {self.report_view} WHERE failure_rate > double('{self.threshold!r}')"
        )
