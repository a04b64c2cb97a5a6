"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    onset + vowel + suffix
    for onset in "bdfgklmnprstvé"
    for vowel in "aeiou"
    for suffix in ("", "n", "rt", "ß")
]
_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(_VOCABULARY))))


def table(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, repartitioned into ``num_partitions`` unless it is empty."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    arrow_table = pa.table(
        [pa.array(column) for column in zip(*rows, strict=True)], names=column_names
    )
    return spark.createDataFrame(arrow_table, schema).repartition(num_partitions)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text by sampling a synthetic vocabulary with a Zipf-like distribution."""
    return " ".join(rng.choices(_VOCABULARY, cum_weights=_WEIGHTS, k=num_words))


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_ASCII)
    )


def texts_by_id(rows: list[tuple]) -> dict[int, str | None]:
    """Deduplicate as the operators do: drop null IDs and keep the lexicographically greatest text per ID."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], row[1] is not None, row[1]),
    )
    return {row[0]: row[1] for row in sorted_rows}


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Null, empty and wordless texts, a row without an id, a repeated row and an id with two texts."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t ... "),
        (None, "a row without an id"),
        (first_id + 3, "said twice"),
        (first_id + 3, "said twice"),
        (first_id + 4, "an earlier version"),
        (first_id + 4, "the later version"),
    ]


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns to test name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))
