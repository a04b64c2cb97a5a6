"""Tests on physical query plans, to catch scalability problems that query results cannot reveal."""

import re

import pytest

from railwatch.plans import core, quality, reports
from railwatch.plans.catalog import all_jobs

BATCH_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if not job.__module__.endswith(("main_job", "streams"))
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_window_metrics_prune_columns_and_shuffle_partial_aggregates_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(core.window_metrics(spark, awkward_dir))
    assert extract_operators(plan).count("Exchange") == 1
    assert "partial_sum" in plan and "IsNotNull(event_time)" in plan
    assert (
        "struct<bank_code:string,amount:double,status:string,event_time:timestamp_ntz>"
        in plan
    )


def test_messages_are_parsed_once_and_not_shuffled(spark, awkward_dir, plan_of):
    plan = plan_of(core.decode_payments(spark, awkward_dir))
    assert plan.count("from_json(") == plan.count("RLIKE(") == 1
    assert "Exchange" not in extract_operators(plan)


@pytest.mark.parametrize("job", [reports.largest_failed_payments, quality.audit_sample])
def test_top_n_jobs_use_partial_window_group_limit(spark, awkward_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, awkward_dir)))


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("folder", ["awkward_dir"])
def test_batch_plans_have_no_cross_joins_or_python_udfs(result, plan_of):
    operators = set(extract_operators(plan_of(result)))
    assert not operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
        "MapInPandas",
    }
