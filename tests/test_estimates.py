"""Tests that sketches, samples and synthetic data stay within their documented error bounds."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.operators import amounts, sampling, volumes
from railwatch.plans import core, quality, reports
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.synthetic import generate_payments
from tests.compare import assert_rows
from tests.made_up import MIDNIGHT, at, create_df, payment


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def payments(spark, data_dir):
    return DataFolder(spark, data_dir).payments().collect()


def bank_register(spark, *codes):
    return create_df(spark, [{"bank_code": code} for code in codes], schemas.BANKS)


def test_distinct_estimates_at_every_grouping_level(spark, data_dir, payments):
    ids_by_group = defaultdict(list)
    for row in payments:
        if row.payment_id is not None and row.event_time:
            bank, day = row.bank_code, row.event_time.date()
            for key in (
                ("bank_day", bank, day),
                ("bank", bank, None),
                ("day", None, day),
                ("all", None, None),
            ):
                ids_by_group[key].append(row.payment_id)
    actual = reports.approx_distinct_payments(spark, data_dir).collect()
    assert_rows(
        [row[:4] for row in actual],
        [(*key, len(values)) for key, values in ids_by_group.items()],
    )
    for row in actual:
        exact_count = len(set(ids_by_group[row[:3]]))
        assert abs(row.distinct_payments - exact_count) <= max(2, 0.05 * exact_count)


def test_saturated_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    df = generate_payments(bank_register(spark, "A", "B"), 300_000, start=MIDNIGHT)
    sketches_df = volumes.id_sketches(df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 2**17 + 100
    baseline = volumes.estimate_distinct_payments(sketches_df).collect()
    assert all(
        abs(row.distinct_payments / row.row_count - 1) < 0.05 for row in baseline
    )
    with_duplicates_df = volumes.estimate_distinct_payments(
        volumes.id_sketches(df.union(df).repartition(7, "amount"))
    )
    assert_rows(
        with_duplicates_df.drop("row_count"),
        [(*row[:3], row.distinct_payments) for row in baseline],
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, payments
):
    lags = defaultdict(list)
    for row in payments:
        if row.event_time:
            lag = (row.received_at - row.event_time) // timedelta(milliseconds=1)
            lags[row.received_at.date(), row.bank_code].append(lag)
    actual = quality.approx_arrival_lag(spark, data_dir).collect()
    expected = [
        (*key, len(values), sum(lag > 5000 for lag in values), max(values))
        for key, values in lags.items()
    ]
    assert_rows([row[:5] for row in actual], expected)
    for row in actual:
        sorted_lags = sorted(lags[row[:2]])
        tolerance = 0.002 * len(sorted_lags) + 1
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(sorted_lags, value) + 1
            max_rank = bisect_right(sorted_lags, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_lags)
                <= max_rank + tolerance
            )


def check_frequent_amounts(actual, pairs):
    counts, total = Counter(pairs), len(pairs)
    assert len({row[:2] for row in actual}) == len(actual) > 0
    assert {pair for pair, count in counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.total_count == total
        assert counts[row[:2]] >= 0.001 * total
        assert abs(row.estimated_count - counts[row[:2]]) <= math.ceil(total / 1000)


def test_frequent_amounts(spark, data_dir, payments):
    pairs = [
        (row.payment_type, row.amount)
        for row in payments
        if row.amount is not None and math.isfinite(row.amount)
    ]
    check_frequent_amounts(reports.frequent_amounts(spark, data_dir).collect(), pairs)


def test_frequent_amounts_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(6)
    values = [1.0] * 200 + [2.0] * 99 + [0.0, -0.0] * 100 + [3.0] * 30_000
    values += [rng.uniform(10, 1e6) for _ in range(100_000 - len(values))]
    rng.shuffle(values)
    df = create_df(spark, [{"amount": value} for value in values], schemas.PAYMENTS)
    check_frequent_amounts(
        amounts.frequent_amounts(df).collect(), [(None, value) for value in values]
    )


def test_audit_sample_draws_up_to_twenty_payments_per_stratum(
    spark, data_dir, payments
):
    bank_codes = {
        row.bank_code for row in DataFolder(spark, data_dir).banks().collect()
    }
    strata = defaultdict(set)
    for row in payments:
        if (
            row.payment_id is not None
            and row.bank_code in bank_codes
            and row.status in ("SUCCESS", "FAILED")
        ):
            strata[row.bank_code, row.status].add(row.payment_id)
    sample = quality.audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        key: min(20, len(ids)) for key, ids in strata.items()
    }
    assert all(
        row.payment_id in strata[row[:2]] and row.population == len(strata[row[:2]])
        for row in sample
    )
    downsampled = [row for row in sample if row.population > 20]
    relative_ranks = [
        (sorted(strata[row[:2]]).index(row.payment_id) + 0.5) / row.population
        for row in downsampled
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    rows = [payment(0, payment_id=str(i)) for i in range(200)]
    banks_df = bank_register(spark, "A")

    def draw_sample(payments, seed=42):
        return set(
            sampling.audit_sample(
                create_df(spark, payments, schemas.PAYMENTS), banks_df, seed=seed
            ).collect()
        )

    assert (
        draw_sample(rows)
        == draw_sample(rows[::-1] + rows[:50] * 9)
        != draw_sample(rows, seed=43)
    )


def test_synthetic_payments_are_well_formed_and_match_expected_distributions(
    spark, data_dir, payments
):
    rows = core.synthetic_payments(spark, data_dir).orderBy("event_time").collect()
    total = len(payments)
    codes = [row.bank_code for row in DataFolder(spark, data_dir).banks().collect()]
    assert [row.event_time for row in rows] == [at(i / 100) for i in range(total)]
    assert len({row.payment_id for row in rows}) == total
    uuid4_pattern = re.compile(
        r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    )
    assert all(
        uuid4_pattern.fullmatch(row.payment_id) and row.amount == round(row.amount, 2)
        for row in rows
    )

    distributions = [
        ([row.bank_code for row in rows], dict.fromkeys(codes, 1 / len(codes))),
        (
            [row.payment_type for row in rows],
            dict.fromkeys(["NEFT", "IMPS", "RTGS"], 1 / 3),
        ),
        ([row.status for row in rows], {"SUCCESS": 0.95, "FAILED": 0.05}),
        ([row.currency for row in rows], {"INR": 1}),
        (
            [(row.amount - 100) // 4990.001 for row in rows],
            dict.fromkeys(range(10), 0.1),
        ),
    ]
    for values, probabilities in distributions:
        counts = Counter(values)
        assert set(counts) == set(probabilities)
        for value, probability in probabilities.items():
            assert (
                abs(counts[value] - total * probability)
                <= 5 * math.sqrt(total * probability) + 3
            )


def test_generated_rows_depend_only_on_seed_and_row_index(spark):
    def generate(num_rows, codes="AB", **options):
        return generate_payments(
            bank_register(spark, *codes), num_rows, start=MIDNIGHT, **options
        ).collect()

    assert generate(50) == generate(1000, codes="BA")[:50] != generate(50, seed=1)
    assert generate(4, per_second=3)[-1].event_time == MIDNIGHT + timedelta(seconds=1)
    with pytest.raises(ValueError, match="bank"):
        generate(1, codes="")
