"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.operators.sketches import find_heavy_hitters

# Broadcast join threshold, in bytes of uncompressed row data.
BROADCAST_BYTES = 64 * 2**20

# A key is hot if it accounts for at least 1 / _HOT_ONE_IN of the rows, so this also bounds the number of hot keys.
_HOT_ONE_IN = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key, handling key skew in ``rows``.

    A table of at most ``BROADCAST_BYTES`` is broadcast to avoid shuffling ``rows``. For a larger table,
    only the entries for hot keys are broadcast, and the remaining keys use a shuffle join. The table is
    read more than once, so it should be materialized or cached.

    Detecting hot keys requires a scan of ``rows``. Set ``unique`` to skip it when their keys are known to be unique.
    """
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(table), keys, how)
    if rows.isStreaming:
        # Hot keys cannot be detected on a stream. Spark fails to cache a micro-batch ordered by a sort-merge join.
        return join_null_safe(rows, table.hint("shuffle_hash"), keys, how)
    hot_key_hashes = [] if unique else _hot_fingerprints(rows, keys)
    if not hot_key_hashes:
        return join_null_safe(rows, table, keys, how)
    is_hot = F.xxhash64(F.struct(*keys)).isin(hot_key_hashes)
    broadcast_joined = join_null_safe(
        rows.filter(is_hot), F.broadcast(table.filter(is_hot)), keys, how
    )
    return broadcast_joined.unionByName(
        join_null_safe(rows.filter(~is_hot), table.filter(~is_hot), keys, how)
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size by scanning the rows, since compressed file size is a poor proxy."""
    variable_width_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols
    )
    fixed_bytes = F.lit(8 * (len(table.columns) + 4))
    return table.agg(F.sum(sum(byte_lengths, fixed_bytes))).first()[0] or 0


def _hot_fingerprints(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, computed in a single pass that shuffles only sketches."""
    hashes = rows.select(
        F.lit(True).alias("everything"),
        F.xxhash64(F.struct(*keys)).alias("fingerprint"),
    )
    summary = find_heavy_hitters(
        hashes,
        ["everything"],
        "fingerprint",
        places=_HOT_ONE_IN,
        tracked=10 * _HOT_ONE_IN,
    )
    hot_keys = summary.select("row_count", F.inline("heaviest")).filter(
        F.col("count") * _HOT_ONE_IN >= F.col("row_count")
    )
    return [row.item for row in hot_keys.collect()]


def filter_listed_banks(rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the rows whose ``bank_code`` exists in the ``banks`` reference table."""
    return join_lookup(rows, banks.select("bank_code"), ["bank_code"], "left_semi")


def with_listed_flag(rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``is_listed``, indicating whether the row's ``bank_code`` exists in the ``banks`` reference table."""
    flagged = join_lookup(
        rows,
        banks.select("bank_code", F.lit(True).alias("is_listed")),
        ["bank_code"],
        "left",
    )
    return flagged.withColumn("is_listed", F.col("is_listed").isNotNull())
