"""Tests that jobs match their reference SQL on sample, edge-case and empty datasets."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from railwatch.plans.catalog import Job, all_jobs
from tests.compare import assert_matches_sql


def find_reference_sql(name: str, job: Job) -> str | None:
    """Return ``<NAME>_SQL`` from the job's sibling ``_sql`` module, or None if it is not defined."""
    module_name = f"{job.__module__}_sql"
    constant_name = f"{name.removesuffix('_sql').upper()}_SQL"
    return (
        getattr(import_module(module_name), constant_name, None)
        if find_spec(module_name)
        else None
    )


JOBS = all_jobs()
REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := find_reference_sql(name, job))
}
JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(REFERENCE_SQL))


def test_only_property_tested_jobs_lack_reference_sql():
    assert JOBS_WITHOUT_SQL == [
        "approx_arrival_lag",
        "approx_distinct_payments",
        "audit_sample",
        "bank_day_clusters",
        "failure_risk_model",
        "frequent_amounts",
        "outage_window_classifier",
        "publish_payments",
        "stream_continuous_metrics",
        "stream_failure_alerts",
        "stream_progress_monitor",
        "synthetic_payments",
        "window_volume_forecast",
    ]


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_results_match_reference_sql(request, result, name, folder):
    assert (
        assert_matches_sql(result, REFERENCE_SQL[name], request.getfixturevalue(folder))
        > 0
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_results_match_reference_sql_for_empty_tables(result, name, empty_dir):
    assert_matches_sql(result, REFERENCE_SQL[name], empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITHOUT_SQL if name != "stream_progress_monitor"]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(result):
    assert result.collect() == []
