"""Tests for the skew-handling operators against brute-force results on random data."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.operators import joins
from railwatch.operators.amounts import exact_percentiles
from railwatch.operators.components import connected_components
from railwatch.operators.ordered import (
    assign_overlapping_blocks,
    with_preceding_aggregate,
)
from railwatch.operators.ranges import count_and_min_in_ranges
from railwatch.operators.resetting import resetting_sum
from railwatch.session import session_settings
from tests.compare import assert_rows
from tests.made_up import MIDNIGHT, create_df

KEYS = ["hot"] * 3 + ["cold", "", None]


def table(spark, rows, **types):
    return create_df(
        spark,
        [dict(zip(types, row, strict=True)) for row in rows],
        schemas.columns(**types),
    )


@pytest.mark.parametrize(
    ("aggregate", "plain", "keyed", "descending"),
    [(F.sum, sum, True, False), (F.max, max, False, False), (F.min, min, True, True)],
)
def test_preceding_aggregate_spans_block_boundaries(
    spark, aggregate, plain, keyed, descending
):
    rng = random.Random(1)
    positions = rng.sample(range(-900, 900), 300)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, rng.randint(-99, 99)]))
        for position in positions
    ]
    result_df = with_preceding_aggregate(
        table(spark, rows, key=schemas.TEXT, place=schemas.COUNT, value=schemas.COUNT),
        "before",
        aggregate,
        F.col("value"),
        keys=["key"] if keyed else [],
        order=["place"],
        blocks=[F.shiftright("place", 8), F.shiftright("place", 4)],
        descending=descending,
    )

    def aggregate_preceding(key, position):
        preceding_rows = [
            row
            for row in rows
            if (row[1] > position if descending else row[1] < position)
        ]
        values = [
            value
            for row_key, _, value in preceding_rows
            if value is not None and (row_key == key or not keyed)
        ]
        return plain(values) if values else None

    assert_rows(result_df, [(*row, aggregate_preceding(*row[:2])) for row in rows])


def test_replicates_only_rows_within_block_overlap(spark):
    positions_df = table(spark, [(-1,), (0,), (2,), (3,), (7,)], place=schemas.COUNT)

    def get_replicated_rows(overlap):
        return (
            assign_overlapping_blocks(positions_df, "place", 10, overlap)
            .filter("NOT is_own")
            .drop("is_own")
        )

    assert_rows(get_replicated_rows(3), [(0, -1), (2, -1)])
    assert_rows(get_replicated_rows(-3), [(-1, 0), (7, 1)])
    with pytest.raises(ValueError):
        get_replicated_rows(11)


@pytest.mark.parametrize(
    "steps", [[1, 2, 3], [-3, -1, 0, 2, 4], [-(2**40), 5, 7, 2**40]]
)
def test_resetting_sum_carries_across_hours_months_and_gaps(spark, steps):
    rng, limit = random.Random(2), 25
    minutes = sorted(
        {
            60 * hour + rng.randrange(60)
            for hour in rng.sample(range(2000), 500)
            for _ in range(hour % 5 + 1)
        }
    )
    rows = [
        (rng.choice(KEYS), MIDNIGHT + timedelta(minutes=minute), rng.choice(steps))
        for minute in minutes
    ]
    expected, totals = [], {}
    for key, time, step in rows:
        expected.append((key, time, step, totals.get(key, 0)))
        total = max(totals.get(key, 0) + step, 0)
        totals[key] = 0 if total >= limit else total
    steps_df = table(
        spark, rows, key=schemas.TEXT, time=schemas.TIME, change=schemas.COUNT
    )
    assert_rows(
        resetting_sum(
            steps_df, keys=["key"], time="time", step=F.col("change"), limit=limit
        ),
        expected,
    )


def test_range_count_and_min_match_brute_force_for_any_range_length(spark):
    rng = random.Random(3)

    def sample_position():
        return rng.choice([-1, 1]) * rng.choice(
            [0, 1, 64, 4096, 64**3, 10**11]
        ) + rng.randint(-70, 70)

    points = [
        (rng.choice("ab"), sample_position(), rng.randint(0, 10**6)) for _ in range(600)
    ]
    ranges = [
        (range_id, rng.choice("abc"), sample_position(), sample_position())
        for range_id in range(400)
    ]
    matches = {
        range_id: [v for k, p, v in points if k == key and low <= p <= high]
        for range_id, key, low, high in ranges
    }
    result_df = count_and_min_in_ranges(
        table(
            spark,
            ranges,
            number=schemas.COUNT,
            key=schemas.TEXT,
            low=schemas.COUNT,
            high=schemas.COUNT,
        ),
        table(
            spark, points, key=schemas.TEXT, position=schemas.COUNT, value=schemas.COUNT
        ),
        range_id="number",
        key="key",
    )
    assert_rows(
        result_df,
        [
            (range_id, len(values), min(values))
            for range_id, values in matches.items()
            if values
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    keys = [None] * 900 + [7] * 900 + [-7] * 900 + list(range(-100, 2000))
    names = {key: f"name {key}" for key in [None, *range(3000)]}
    expected = {
        "inner": [(key, names[key]) for key in keys if key in names],
        "left": [(key, names.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    skewed_df = table(spark, [(key,) for key in keys], key=schemas.COUNT)
    lookup_df = table(spark, names.items(), key=schemas.COUNT, name=schemas.TEXT)
    assert_rows(joins.join_lookup(skewed_df, lookup_df, ["key"], how), expected[how])


def test_large_lookup_join_avoids_shuffling_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        joined_df = joins.join_lookup(
            skewed_df, spark.range(90_000).toDF("key"), ["key"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


def test_connected_components_converges_on_long_chains(spark):
    nodes = [f"n{index:03}" for index in range(60)]
    random.Random(4).shuffle(nodes)
    chains = [nodes[:50], nodes[50:58], nodes[58:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges_df = table(
        spark,
        edges + [edge[::-1] for edge in edges],
        node=schemas.TEXT,
        neighbour=schemas.TEXT,
    )
    assert_rows(
        connected_components(edges_df),
        [(node, min(chain)) for chain in chains for node in chain],
    )


def test_connected_components_handles_hub_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    edges = [(1500, leaf) for leaf in range(1500)] + [
        (node, node + 1) for node in range(2000, 2003)
    ]
    edges_df = table(
        spark,
        edges + [edge[::-1] for edge in edges],
        node=schemas.COUNT,
        neighbour=schemas.COUNT,
    )
    expected = [(node, 0) for node in range(1501)] + [
        (node, 2000) for node in range(2000, 2004)
    ]
    assert_rows(connected_components(edges_df), expected)


def test_percentiles_are_exact_when_amounts_cluster_in_one_bucket(spark):
    rng = random.Random(5)
    clustered_amounts = [1000 + rng.random() * 1e-3 for _ in range(700)] + [
        1000.0
    ] * 200
    amounts = sorted(clustered_amounts + [-1e308, -5e-324, 0.0, 5e-324, 1.7e308] * 20)
    amounts_df = table(
        spark,
        [(None, amount) for amount in amounts],
        key=schemas.TEXT,
        amount=schemas.NUMBER,
    )
    percentiles = (1, 3, 5, 7, 25, 50, 98, 99, 100)
    (actual,) = exact_percentiles(amounts_df, percentiles, keys=["key"]).collect()
    assert tuple(actual) == (
        None,
        1000,
        amounts[0],
        *(amounts[p * 10 - 1] for p in percentiles),
        amounts[-1],
    )
