"""Tests that compare the models with simple baselines on holdout data and check for data leakage."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from railwatch.operators.history import deduplicate_windows
from railwatch.plans import learning
from railwatch.sources.data_folder import DataFolder
from tests.compare import assert_rows
from tests.made_up import MIDNIGHT, payment, window, write_tables

PAYMENTS_CUTOFF = datetime(2025, 3, 12)
WINDOWS_CUTOFF = datetime(2025, 2, 10)


@pytest.fixture
def folder(request, data_root):
    """Resolve a sample data scale factor or a fixture name to a data directory."""
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("_dir")
        else str(data_root / request.param)
    )


def log_loss(pairs):
    return -fmean(math.log(risk if failed else 1 - risk) for failed, risk in pairs)


def f1_score(pairs):
    return (
        2
        * sum(label and pred for label, pred in pairs)
        / sum(label + pred for label, pred in pairs)
    )


@pytest.mark.parametrize(
    ("folder", "limit"),
    [("sf0.1", 0.99), ("sf0.001", 1.15), ("awkward_dir", 1.15)],
    indirect=["folder"],
)
def test_risk_model_log_loss_against_constant_rate_baseline(spark, folder, limit):
    payments_df = DataFolder(spark, folder).payments()
    rows = payments_df.filter(
        "status IN ('SUCCESS', 'FAILED') AND event_time IS NOT NULL"
    ).collect()
    train_labels = [
        row.status == "FAILED" for row in rows if row.event_time < PAYMENTS_CUTOFF
    ]
    base_rate = (sum(train_labels) + 1) / (len(train_labels) + 2)
    predictions = learning.failure_risk_model(spark, folder).collect()
    assert len(predictions) == len(rows) - len(train_labels)
    assert all(0 < row.risk < 1 for row in predictions)
    baseline_loss = log_loss((row.failed, base_rate) for row in predictions)
    assert (
        log_loss((row.failed, row.risk) for row in predictions) <= limit * baseline_loss
    )


def test_risk_model_avoids_label_leakage_and_handles_unseen_values(spark, tmp_path):
    rng = random.Random(8)
    failure_rates = {"shaky": 0.4, "solid": 0.02}
    train_rows = [
        payment(0, "FAILED" if rng.random() < rate else "SUCCESS", bank_code=bank)
        for bank, rate in failure_rates.items()
        for _ in range(500)
    ]

    def predict_risks(status, history):
        test_rows = [
            payment(2 * 86_400, status, bank_code=bank)
            for bank in (*failure_rates, "new")
        ]
        test_rows.append(
            payment(
                2 * 86_400, status, bank_code=None, payment_type=None, amount=math.nan
            )
        )
        data_dir = write_tables(
            tmp_path / f"{status}-{len(history)}", payments=history + test_rows
        )
        return {
            row.bank_code: row.risk
            for row in learning.failure_risk_model(spark, data_dir).collect()
        }

    risks = predict_risks("SUCCESS", train_rows)
    assert risks == predict_risks("FAILED", train_rows)
    assert (
        0 < risks["solid"] < risks["new"] < risks["shaky"] < 1 and 0 < risks[None] < 1
    )
    assert all(
        0 < risk < 1
        for history in ([], [payment(0)])
        for risk in predict_risks("FAILED", history).values()
    )


@pytest.mark.parametrize(
    ("folder", "limit"),
    [("sf0.1", 0.75), ("sf0.01", 1.5), ("sf0.001", 1.5), ("awkward_dir", 1.5)],
    indirect=["folder"],
)
def test_forecast_mae_against_bank_mean_baseline(spark, folder, limit):
    windows = deduplicate_windows(DataFolder(spark, folder).stored_metrics()).collect()
    train_volumes = defaultdict(list)
    for row in windows:
        if row.window_start < WINDOWS_CUTOFF:
            train_volumes[row.bank_code].append(row.success_count + row.failed_count)
    bank_means = {bank: fmean(volumes) for bank, volumes in train_volumes.items()}
    global_mean = fmean(
        volume for volumes in train_volumes.values() for volume in volumes
    )
    rows = learning.window_volume_forecast(spark, folder).collect()
    assert len(rows) == sum(row.window_start >= WINDOWS_CUTOFF for row in windows)
    assert all(0 <= row.expected_volume < math.inf for row in rows)
    mae = fmean(abs(row.actual_volume - row.expected_volume) for row in rows)
    assert mae <= limit * fmean(
        abs(row.actual_volume - bank_means.get(row.bank_code, global_mean))
        for row in rows
    )


def test_forecast_captures_seasonality_and_handles_unseen_banks(spark, tmp_path):
    def get_volume(start, level):
        hourly_factor = math.exp(0.6 * math.sin((start.hour + 0.5) * math.pi / 12))
        return round(level * hourly_factor * (0.5 if start.weekday() > 4 else 1))

    starts = [
        WINDOWS_CUTOFF + timedelta(hours=hours) for hours in range(-14 * 24, 7 * 24, 5)
    ]
    levels = {"A": 900, None: 100}
    metrics = [
        window(start, get_volume(start, level), 0, bank)
        for start in starts
        for bank, level in levels.items()
    ]
    metrics.append(window(starts[-1], get_volume(starts[-1], 500), 0, "new"))
    rows = learning.window_volume_forecast(
        spark, write_tables(tmp_path / "full", payment_metrics=metrics)
    ).collect()
    assert all(
        row.expected_volume == pytest.approx(row.actual_volume, rel=0.1) for row in rows
    )

    untrained_df = learning.window_volume_forecast(
        spark, write_tables(tmp_path / "bare", payment_metrics=metrics[-1:])
    )
    assert untrained_df.first().expected_volume == 0


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"], indirect=True)
def test_outage_classifier_outperforms_fixed_threshold(spark, folder):
    windows = deduplicate_windows(DataFolder(spark, folder).stored_metrics()).collect()
    alerts = {
        row[:2]: 19 * row.failed_count > row.success_count
        for row in windows
        if row.window_start >= WINDOWS_CUTOFF
    }
    rows = learning.outage_window_classifier(spark, folder).collect()
    assert len(rows) == len(alerts)
    baseline_f1 = f1_score([(row.down, alerts[row[:2]]) for row in rows])
    assert (
        f1_score([(row.down, row.predicted_down) for row in rows]) >= baseline_f1 + 0.1
    )


def test_outage_classifier_avoids_leakage_from_future_metrics_and_outages(
    spark, tmp_path
):
    rng = random.Random(9)
    starts = [
        WINDOWS_CUTOFF + timedelta(seconds=10 * step) for step in range(-600, 200)
    ]
    outages = [
        {
            "outage_id": outage_id,
            "bank_code": "A",
            "started_at": start,
            "ended_at": start + timedelta(seconds=100),
        }
        for outage_id, start in enumerate(starts[::50])
    ]
    failures = [
        rng.randint(10, 30) if step % 50 < 10 else rng.randint(0, 3)
        for step in range(len(starts))
    ]
    metrics = [
        window(start, 20, failed)
        for start, failed in zip(starts, failures, strict=True)
    ]
    metrics += [window(starts[-1], 0, 0, None)]

    full_dir = write_tables(
        tmp_path / "full", payment_metrics=metrics, bank_outages=outages
    )
    full_df = learning.outage_window_classifier(spark, full_dir)
    assert f1_score(full_df.select("down", "predicted_down").collect()) > 0.9
    partial_dir = write_tables(
        tmp_path / "known", payment_metrics=metrics[:705], bank_outages=outages[:12]
    )
    expected = [
        (row.window_start, row.predicted_down)
        for row in full_df.collect()
        if row.window_start < starts[705]
    ]
    assert_rows(
        learning.outage_window_classifier(spark, partial_dir).select(
            "window_start", "predicted_down"
        ),
        expected,
    )

    unlabelled_df = learning.outage_window_classifier(
        spark, write_tables(tmp_path / "bare", payment_metrics=metrics)
    )
    assert {row.predicted_down for row in unlabelled_df.collect()} == {False}


@pytest.mark.parametrize(
    "folder", ["sf0.1", "sf0.01", "sf0.001", "awkward_dir"], indirect=True
)
def test_clusters_converge_with_low_inertia(spark, folder):
    rows = learning.bank_day_clusters(spark, folder).collect()
    points = np.array([(math.log(row.mean_volume), row.failure_rate) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("volumes", [[10], [10, 10, 20], [1000, 1001, 1002, 9]])
def test_small_input_gets_one_cluster_per_distinct_point(spark, tmp_path, volumes):
    metrics = [
        window(MIDNIGHT, volume, 0, str(bank)) for bank, volume in enumerate(volumes)
    ] + [window(MIDNIGHT, 0, 0)]
    rows = learning.bank_day_clusters(
        spark, write_tables(tmp_path, payment_metrics=metrics)
    ).collect()
    assert sorted(row.mean_volume for row in rows) == sorted(volumes)
    assert len({row.cluster_no for row in rows}) == len(set(volumes))
