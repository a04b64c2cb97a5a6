"""A JDBC table with exactly-once loads.

Executors cannot share a transaction, so a failed write can leave partial data. They therefore write to a staging
table. A single database transaction then records the load in a ledger and moves its rows to the target table.
The load name is the ledger's primary key, so even concurrent writers cannot commit the same load twice.
"""

import secrets
import zlib
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railwatch import schemas
from railwatch.sources.tables import (
    validate_load_name,
    conform_to_schema,
    create_empty_df,
)

# Maximum number of attempts to stage a load when task retries keep inserting duplicates.
_STAGING_ATTEMPTS = 3


class Transaction:
    """A transaction on one JDBC connection. Only names and counts cross the connection, never table data."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def finds(self, sql: str) -> bool:
        """Return whether the query produces at least one row."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeQuery(sql).next()

    def quoted(self, *columns: str) -> str:
        """Return a comma-separated list of column names, quoted to match how Spark created them."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(f"{quote}{name}{quote}" for name in columns)


@dataclass(frozen=True)
class JdbcTable:
    """A database table without a primary key. ``options`` holds the credentials and any other JDBC options.

    Writes use at most ``connections`` connections. Reads get the same parallelism by range-partitioning on the
    timestamp column ``split_by``. There are two auxiliary tables: ``<name>_staging``, which is empty between loads, and
    the ledger ``<name>_loads``. The target table's definition is never altered, so it can be created externally.
    """

    url: str
    name: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_by: str = "window_start"

    @property
    def staging(self) -> str:
        """The name of the staging table, which holds a load's rows until they are all written."""
        return f"{self.name}_staging"

    @property
    def ledger(self) -> str:
        """The name of the ledger table, which has one row per committed load."""
        return f"{self.name}_loads"

    def create(self, spark: SparkSession) -> None:
        """Create the target, staging and ledger tables if they do not exist."""
        staging_schema = schemas.extended(
            self.schema, load_key=schemas.COUNT, attempt=schemas.COUNT
        )
        self._write(create_empty_df(spark, self.schema), self.name, "ignore")
        self._write(create_empty_df(spark, staging_schema), self.staging, "ignore")
        if not self._has_ledger(spark):
            with self._transaction(spark) as txn:
                txn.execute(
                    f"CREATE TABLE {self.ledger} (load_name VARCHAR(255) NOT NULL PRIMARY KEY,"
                    " row_count BIGINT NOT NULL, stored_at TIMESTAMP NOT NULL)"
                )

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df`` atomically, skipping the load if it is already in the ledger.

        After a database error, the ledger determines the outcome: another writer may have committed the load first,
        or only the commit acknowledgement was lost. Both cases count as success, and the staged rows are deleted.
        """
        spark = df.sparkSession
        df = conform_to_schema(df, self.schema)
        load = validate_load_name(load)
        if not self._has_ledger(spark):
            self.create(spark)
        if self.holds(spark, load):
            return
        keyed_df = df.withColumn(
            "load_key", F.lit(_staging_key(load)).cast("long")
        ).persist()
        try:
            expected_count = keyed_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                attempt_id = secrets.randbits(63)
                self._write(
                    keyed_df.withColumn("attempt", F.lit(attempt_id).cast("long")),
                    self.staging,
                    "append",
                )
                if self._commit(spark, load, attempt_id, expected_count):
                    return
        except Py4JJavaError:
            if not self.holds(spark, load):
                raise
            with self._transaction(spark) as txn:
                self._clear_staged(txn, load)
            return
        finally:
            keyed_df.unpersist()
        raise RuntimeError(
            f"load {load} never reached {self.staging} with exactly its {expected_count} rows"
        )

    def holds(self, spark: SparkSession, load: str) -> bool:
        """Return whether the named load has been committed."""
        with self._transaction(spark) as txn:
            return txn.finds(
                f"SELECT 1 FROM {self.ledger} WHERE load_name = '{validate_load_name(load)}'"
            )

    def loads(self, spark: SparkSession) -> DataFrame:
        """Read the ledger: ``load_name``, ``row_count`` and ``stored_at`` (database server time)."""
        ledger_df = spark.read.jdbc(
            self.url, self.ledger, properties=self._read_options()
        )
        return ledger_df.toDF("load_name", "row_count", "stored_at")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows in parallel, range-partitioned on ``split_by``."""
        properties = self._read_options()
        split_col = f'"{self.split_by}"'
        bounds_query = f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {self.name}) extremes"
        low, high = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        predicates = _time_range_predicates(split_col, low, high, self.connections)
        return conform_to_schema(
            spark.read.jdbc(
                self.url, self.name, predicates=predicates, properties=properties
            ),
            self.schema,
        )

    def _commit(
        self, spark: SparkSession, load: str, attempt_id: int, expected_count: int
    ) -> bool:
        """Move an attempt's rows to the target table and delete the staged rows from all attempts of this load.

        If an executor is lost just after an insert, the task is retried and inserts duplicates. Such an attempt fails
        the row count check and is discarded. Returns whether the load was committed.
        """
        with self._transaction(spark) as txn:
            from_sql = (
                f"FROM {self.staging} WHERE {txn.quoted('attempt')} = {attempt_id}"
            )
            count_matches = txn.finds(
                f"SELECT n FROM (SELECT COUNT(*) AS n {from_sql}) counted WHERE n = {expected_count}"
            )
            if count_matches:
                columns = txn.quoted(*self.schema.names)
                txn.execute(
                    f"INSERT INTO {self.ledger} VALUES ('{load}', {expected_count}, CURRENT_TIMESTAMP)"
                )
                if (
                    txn.execute(
                        f"INSERT INTO {self.name} ({columns}) SELECT {columns} {from_sql}"
                    )
                    != expected_count
                ):
                    raise RuntimeError(
                        f"a stray task added rows to load {load} while it was being stored"
                    )
            self._clear_staged(txn, load)
        return count_matches

    def _clear_staged(self, txn: Transaction, load: str) -> None:
        txn.execute(
            f"DELETE FROM {self.staging} WHERE {txn.quoted('load_key')} = {_staging_key(load)}"
        )

    def _has_ledger(self, spark: SparkSession) -> bool:
        with self._transaction(spark, commit=False) as txn:
            try:
                txn.finds(f"SELECT 1 FROM {self.ledger} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    @contextmanager
    def _transaction(
        self, spark: SparkSession, commit: bool = True
    ) -> Iterator[Transaction]:
        jvm = spark._jvm
        if "driver" in self.options:
            # A JDBC driver added with ``--packages`` is visible only to Spark's class loader until it is registered.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                if commit:
                    connection.commit()
            finally:
                connection.rollback()

    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, properties)


def _staging_key(load: str) -> int:
    """Hash a load name to a numeric key, since some databases cannot compare the text columns Spark creates."""
    return zlib.crc32(load.encode())


def _time_range_predicates(
    column: str, low: datetime | None, high: datetime | None, num_ranges: int
) -> list[str]:
    """Return disjoint SQL predicates covering all rows. Spark cannot partition JDBC reads on TIMESTAMP_NTZ itself."""
    boundaries = (
        []
        if low is None
        else [low + (high - low) * i / num_ranges for i in range(1, num_ranges)]
    )
    upper_bounds = [
        "1 = 0",
        *(f"{column} < {{ts '{boundary}'}}" for boundary in boundaries),
        f"{column} IS NOT NULL",
    ]
    return [
        *(f"NOT ({lower}) AND {upper}" for lower, upper in pairwise(upper_bounds)),
        f"{column} IS NULL",
    ]
