"""Tests for the windowed aggregation, failure report and alert rule, using hand-written cases."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from railwatch import schemas
from railwatch.operators.history import compact_metrics, filter_invalid_metrics
from railwatch.operators.metrics import (
    failure_alerts,
    failure_report,
    register_metrics_view,
    window_metrics,
)
from railwatch.plans.core import stored_metrics_load_check
from railwatch.sources.data_folder import DataFolder
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, window

EDGE_CASE_PAYMENTS = [
    payment(0, amount=100.0),
    payment(9.999, "FAILED", amount=200.5),
    payment(10, amount=300.25),
    payment(10, amount=300.25),
    payment(1, "PENDING", bank_code="B", amount=400.0),
    payment(2, "failed", bank_code="B", amount=500.0),
    payment(3, bank_code="C", amount=None),
    payment(4, "FAILED", bank_code=None, amount=700.0),
    payment(5, None, bank_code="D", amount=math.nan),
    payment(None, "FAILED", bank_code="D", amount=900.0),
]


def test_window_metrics_count_duplicates_and_sum_all_statuses(spark):
    assert_rows(
        window_metrics(create_df(spark, EDGE_CASE_PAYMENTS, schemas.PAYMENTS)),
        [
            ("A", at(0), at(10), 300.5, 1, 1),
            ("A", at(10), at(20), 600.5, 2, 0),
            ("B", at(0), at(10), 900.0, 0, 0),
            ("C", at(0), at(10), None, 1, 0),
            ("D", at(0), at(10), math.nan, 0, 0),
            (None, at(0), at(10), 700.0, 0, 1),
        ],
    )


def test_custom_duration_windows_are_epoch_aligned(spark):
    rows = [payment(59.999), payment(0, event_time=datetime(1969, 12, 31, 23, 59, 30))]
    metrics_df = window_metrics(
        create_df(spark, rows, schemas.PAYMENTS), timedelta(minutes=1)
    )
    assert_rows(
        metrics_df.select("window_start", "window_end"),
        [(at(0), at(60)), (datetime(1969, 12, 31, 23, 59), datetime(1970, 1, 1))],
    )


def test_alerts_only_when_failure_rate_exceeds_threshold(spark):
    counts = {
        "none": (20, 0),
        "exact": (19, 1),
        "barely": (9499, 501),
        "lone": (0, 1),
        "unrated": (0, 0),
    }
    metrics_df = create_df(
        spark,
        [window(at(0), *pair, bank) for bank, pair in counts.items()],
        schemas.METRICS,
    )
    assert_rows(
        failure_report(metrics_df).select("bank_code", "failure_rate"),
        [
            ("none", 0.0),
            ("exact", 0.05),
            ("barely", 0.0501),
            ("lone", 1.0),
            ("unrated", None),
        ],
    )
    assert_rows(
        failure_alerts(metrics_df), [("barely", at(10), 0.0501), ("lone", at(10), 1.0)]
    )
    assert_rows(failure_alerts(metrics_df, threshold=0.5), [("lone", at(10), 1.0)])


def test_metrics_view_is_queryable_with_sql(spark):
    register_metrics_view(create_df(spark, EDGE_CASE_PAYMENTS, schemas.PAYMENTS))
    assert (
        spark.sql("SELECT * FROM payment_aggregates").columns == schemas.METRICS.names
    )
    assert spark.sql("SELECT sum(failed_count) FROM payment_aggregates").first()[0] == 2


def test_load_check_fails_when_table_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stored_metrics_load_check(spark, str(tmp_path))


def test_compaction_reconciles_row_counts_and_is_idempotent(spark, awkward_dir):
    metrics_df = DataFolder(spark, awkward_dir).stored_metrics()
    compacted = compact_metrics(metrics_df).collect()
    assert (
        sum(row.copies for row in compacted)
        + filter_invalid_metrics(metrics_df).count()
        == metrics_df.count()
    )
    assert_rows(
        compact_metrics(compact_metrics(metrics_df)).drop("copies"),
        [row[:-1] for row in compacted],
    )
