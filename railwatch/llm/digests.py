"""Compute digests of lists that may be too large to fit in one row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# IDs in the same range of 2 ** _ID_BLOCK_BITS values are joined into one string before hashing.
_ID_BLOCK_BITS = 16

_BATCH_ROWS = 10_000


def sha256_of_parts(
    parts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_cols: Sequence[str],
    separator: str = "",
) -> DataFrame:
    """Aggregate ``parts`` by ``keys``, hashing ``text_cols`` and summing the other value columns.

    Each text column becomes the SHA-256 of its values, sorted by ``order_col`` and joined with ``separator``. Hashing
    is sequential, so each group streams through a single task, which holds only one batch in memory at a time.
    """
    schema = parts.drop(order_col).schema
    arrow_schema = to_arrow_schema(schema)
    sum_cols = [name for name in schema.names if name not in (*keys, *text_cols)]

    def hash_group(group: Iterator[dict]) -> dict:
        acc = next(group)
        hashers = {name: hashlib.sha256(acc[name].encode()) for name in text_cols}
        for part in group:
            acc |= {name: acc[name] + part[name] for name in sum_cols}
            for name in text_cols:
                hashers[name].update((separator + part[name]).encode())
        return acc | {name: hashers[name].hexdigest() for name in text_cols}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        )
        for output_rows in batched(
            (hash_group(group) for _, group in groups), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        parts.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .mapInArrow(hash_partition, schema)
    )


def sha256_of_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the ``sha256`` of the distinct integers in ``id_col`` per ``keys``, sorted ascending and comma-joined."""
    blocks = df.groupBy(*keys, F.shiftright(id_col, _ID_BLOCK_BITS).alias("block"))
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    )
    return sha256_of_parts(
        blocks.agg(joined_ids.alias("sha256")), keys, "block", ["sha256"], ","
    )
