"""Tests for staging tables, size-based broadcasts, deduplication and recovery from executor loss."""

from pathlib import Path

from railwatch.llm import staging
from railwatch.llm.staging import Scratch, broadcast_if_small, deduplicate_by_key
from railwatch.llm.substrings import deduplicate_substrings
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    table,
    texts_by_id,
    with_clashing_columns,
)
from tests.test_executor_loss import losses

__all__ = ["losses"]


def test_scratch_retains_only_result_table_on_exit(spark):
    with Scratch(spark, "made-for-this-test") as scratch:
        result_df = scratch.keep(scratch.store(spark.range(5)).filter("id > 2"))
    assert (
        len(
            list(
                Path(spark.conf.get("spark.checkpoint.dir")).glob(
                    "made-for-this-test-*"
                )
            )
        )
        == 1
    )
    assert sorted(row.id for row in result_df.collect()) == [3, 4]


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 1000)
    small_df, text_df, array_df = (
        spark.range(1).selectExpr(expr)
        for expr in ("id", "repeat('x', 999) t", "sequence(1, 999) a")
    )
    assert broadcast_if_small(small_df) is not small_df
    assert (
        broadcast_if_small(text_df) is text_df
        and broadcast_if_small(array_df) is array_df
    )


def test_deduplication_keeps_one_full_row_per_id(spark):
    result_df = deduplicate_by_key(
        with_clashing_columns(
            table(spark, make_edge_case_rows(0), DOCUMENT_SCHEMA),
            "key",
            "row",
            "count",
            "a.b",
        )
    )
    assert sorted(result_df.collect()) == [
        (*pair, *["mine"] * 4) for pair in texts_by_id(make_edge_case_rows(0)).items()
    ]


def test_recovers_from_executor_loss(spark, losses):
    result_df = deduplicate_substrings(
        table(spark, [(1, "one two three"), (2, "zero one two")], DOCUMENT_SCHEMA),
        min_length=7,
    )
    assert sorted(result_df.select("doc_id", "kept").collect()) == [
        (1, b"one two three"),
        (2, b"zero "),
    ]
    assert len(losses) > 3
