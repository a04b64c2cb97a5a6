"""Intermediate tables in shared storage, and joins that check a table's size before broadcasting it."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from railwatch.llm.expressions import nested_literal
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.session import session_settings
from railwatch.sources.folders import (
    WrittenFolder,
    materialize,
    working_folder,
    write_once,
)

# Broadcast join threshold, in bytes of uncompressed rows.
BROADCAST_BYTES = 24 * 2**20

# A key is hot if it has at least 1/N of the rows, so there are at most N hot keys. Each is salted into N buckets.
_HOT_ONE_IN = 512

# A step's shuffle files are no longer needed once its output is written.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Spark sorts by the partition column unless it can open more writers than there are values: true, false and null.
_WRITER_PER_FOLDER = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class Scratch:
    """Context manager for an operator's intermediate tables, which are deleted on exit.

    Tables are written under ``spark.checkpoint.dir``, so they have no lineage and survive executor loss.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._written: list[WrittenFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._written:
            folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a temporary table that is valid only inside the ``with`` block."""
        with session_settings(self._spark, _RELEASE_SHUFFLES):
            folder = write_once(rows, working_folder(self._spark, self._purpose))
        self._written.append(folder)
        return self._spark.read.schema(rows.schema).parquet(folder.path)

    def store_split(self, rows: DataFrame, partition_col: str) -> DataFrame:
        """Like :meth:`store`, but partition the output by the boolean ``partition_col`` without sorting by it."""
        with session_settings(self._spark, _RELEASE_SHUFFLES | _WRITER_PER_FOLDER):
            folder = write_once(
                rows, working_folder(self._spark, self._purpose), [partition_col]
            )
        self._written.append(folder)
        return self._spark.read.schema(rows.schema).parquet(folder.path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a table that outlives the ``with`` block. Use this for an operator's result."""
        with session_settings(self._spark, _RELEASE_SHUFFLES):
            return materialize(rows, self._purpose)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``table`` if its size is at most ``BROADCAST_BYTES``.

    Larger tables are returned unchanged for a shuffle join. For possible key skew use :func:`broadcast_or_salted_join`.
    """
    row_bytes = F.lit(8 * (len(table.columns) + 2)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | StructType):
            row_bytes += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total_bytes <= BROADCAST_BYTES else table


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    weight: str | None = None,
    by: str = "doc_id",
) -> DataFrame:
    """Join ``rows`` to a materialized ``table``, broadcasting it if small and using :func:`salted_join` otherwise."""
    hinted = broadcast_if_small(table)
    return (
        salted_join(rows, table, key, how, weight, by)
        if hinted is table
        else rows.join(hinted, key, how)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    weight: str | None = None,
    by: str = "doc_id",
) -> DataFrame:
    """Shuffle join ``rows`` to a materialized ``table`` on ``key``, salting hot keys to avoid skew.

    Rows with a hot or null key are salted by a hash of the ``by`` column, and the table's hot-key rows are replicated
    for every salt. Row counts per key come from the table's ``weight`` column if given, and otherwise from ``rows``.
    """
    key_counts = (
        rows.groupBy(key).count()
        if weight is None
        else table.select(key, F.col(weight).alias("count"))
    )
    total_rows = (
        rows.count() if weight is None else key_counts.agg(F.sum("count")).first()[0]
    )
    hot_keys = [
        row[0]
        for row in key_counts.filter(
            F.col("count") * _HOT_ONE_IN >= total_rows
        ).collect()
    ]
    is_hot = F.col(key).isin(hot_keys) | F.col(key).isNull()
    salt = temp_column_name("salt")
    salted = rows.withColumn(
        salt, F.when(~is_hot, 0).otherwise(F.pmod(F.hash(by), F.lit(_HOT_ONE_IN)))
    )
    replicated = table.withColumn(
        salt,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, _HOT_ONE_IN - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [key, salt], how).drop(salt)


def with_row_number(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add a global 0-based row number without a single-partition sort. ``order`` must have no ties."""
    id_col = temp_column_name("place")
    ordered = materialize(
        rows.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id()),
        "row-numbers",
    )
    numbered = with_preceding_aggregate(
        ordered,
        name,
        F.sum,
        F.lit(1),
        keys=[],
        order=[id_col],
        blocks=[F.shiftright(id_col, 20)],
    )
    return numbered.fillna({name: 0}).drop(id_col)


def literal_table(spark: SparkSession, rows: Sequence[dict], fields: str) -> DataFrame:
    """Build a small DataFrame of literals in the JVM. ``fields`` is a schema like ``"id: long, weight: double"``."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{fields}>>"))
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_col``. Rows with a null key are dropped.

    Only the key column is shuffled, unless there are duplicate keys.
    """
    valid_rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = (
        valid_rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return valid_rows
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "repeated-ids"))
    record = F.struct("*")
    deduplicated = (
        valid_rows.join(duplicate_keys, key, "left_semi")
        .select(
            F.col(key).alias("key"),
            record.alias("row"),
            F.struct(order_col, F.to_json(record)).alias("order"),
        )
        .groupBy("key")
        .agg(F.max_by("row", "order").alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        valid_rows.join(duplicate_keys, key, "left_anti")
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized ``exclusions`` table, preserving the schema."""
    excluded_ids = broadcast_if_small(exclusions.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def temp_column_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"
