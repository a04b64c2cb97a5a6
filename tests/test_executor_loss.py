"""Tests that multi-step jobs return the same results when executors lose shuffle and cached data between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql
from tests.test_exact_results import JOBS, REFERENCE_SQL


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop every shuffle output and cached block before each write, and return a list that records the write paths."""
    paths, spark_env = [], spark._jsc.sc().env()

    def with_executor_loss(original_write):
        def drop_blocks_and_write(writer, path, *args, **options):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            paths.append(path)
            original_write(writer, path, *args, **options)

        return drop_blocks_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_executor_loss(getattr(DataFrameWriter, method)),
        )
    return paths


@pytest.mark.parametrize(
    "name",
    [
        "stream_restart_resume",
        "stream_dedup_metrics",
        "stream_running_totals",
        "stream_alert_transitions",
        "stream_late_accounting",
        "stream_pending_timeouts",
        "stream_late_corrections",
        "stream_partition_catch_up",
        "metrics_backfill_upsert",
        "co_failing_bank_groups",
    ],
)
def test_lost_partitions_are_recomputed(spark, awkward_dir, losses, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir)
    assert len(losses) > 1
