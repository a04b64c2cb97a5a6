"""Tests for source mixing: exact word targets, unbiased shards, hypergeometric sampling and index permutation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railwatch.llm import mixing, staging
from railwatch.llm.mixing import MixLayout
from tests.llm.made_up import generate_text, table, with_clashing_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"
LAYOUT = MixLayout(block_words=7, shard_blocks=9)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(1, 40)),
            rng.choice(["a", "a", "b", "c", None]),
        )
        for n in range(400)
    ]
    rows += [
        (400, generate_text(rng, 6000), "a"),
        (401, None, "b"),
        (402, "", "silent"),
        (403, " x\ty\n\nz ", "unweighted"),
    ]
    return rows


@pytest.fixture(scope="module")
def planned(spark, docs):
    docs_df = with_clashing_columns(
        table(spark, [*docs, docs[0], (None, "no id", "a")], SOURCED_DOCUMENT_SCHEMA),
        "size",
        "shard",
        "pieces",
    )
    sizes_df = mixing.document_sizes(docs_df)
    weights_df = table(
        spark,
        [
            ("a", 1.0),
            ("b", 3.0),
            ("c", 0.1),
            (None, 0.3),
            ("silent", 5.0),
            ("absent", 9.0),
        ],
        WEIGHT_SCHEMA,
    )
    targets_df = mixing.source_targets(
        sizes_df, weights_df, total_share=1.2, max_epochs=2
    )
    return docs_df, sizes_df, targets_df, mixing.plan_mix(sizes_df, targets_df, LAYOUT)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes_df = table(
        spark,
        [(1, "a", 10), (2, "b", 30), (3, None, 160)],
        "doc_id long, source string, size long",
    )
    weights_df = table(spark, [("a", 3.0), ("b", 1.0), (None, 2.0)], WEIGHT_SCHEMA)
    # Of 300 words, a's share of 150 is capped at 20. Of the remaining 280, b's 93 is capped at 60, leaving 220.
    targets = mixing.source_targets(sizes_df, weights_df, 1.5, 2).collect()
    assert {row.source: row.target for row in targets} == {"a": 20, "b": 60, None: 220}


def test_sources_meet_targets_and_finish_each_epoch_before_repeating_words(
    docs, planned
):
    _, _, targets_df, plan_df = planned
    use_counts = Counter(
        (p.doc_id, p.first_word + offset)
        for p in plan_df.collect()
        for offset in range(p.n_words)
    )
    for source, size, target in targets_df.collect():
        counts = [
            use_counts[doc_id, pos]
            for doc_id, text, doc_source in docs
            if doc_source == source
            for pos in range(len((text or "").split()))
        ]
        assert len(counts) == size and abs(sum(counts) - target) <= 0.5
        assert not counts or max(counts) - min(counts) <= 1 and max(counts) <= 2
    assert sum(use_counts.values()) == pytest.approx(
        1.2 * sum(row.source_size for row in targets_df.collect()), abs=2
    )


def test_shards_are_balanced_and_unbiased(docs, planned):
    source_by_doc = {doc_id: source for doc_id, _, source in docs}
    source_by_block = {
        (piece.shard, piece.slot): source_by_doc[piece.doc_id]
        for piece in planned[3].collect()
    }
    shard_sizes = Counter(shard for shard, _ in source_by_block)
    assert len(shard_sizes) > 256 and set(shard_sizes.values()) <= {8, 9}
    assert set(source_by_block) == {
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    }
    share = list(source_by_block.values()).count("b") / len(source_by_block)
    counts = Counter(
        shard for (shard, _), source in source_by_block.items() if source == "b"
    )
    variance = sum(
        (counts[shard] - share * size) ** 2 for shard, size in shard_sizes.items()
    ) / len(source_by_block)
    assert variance == pytest.approx(share * (1 - share), rel=0.3)


def test_plan_is_deterministic_and_materialised_text_matches_plan(docs, planned):
    docs_df, sizes_df, targets_df, plan_df = planned
    assert sorted(
        mixing.plan_mix(sizes_df.repartition(5), targets_df, LAYOUT).collect()
    ) == sorted(plan_df.collect())
    words_by_doc = {doc_id: (text or "").split() for doc_id, text, _ in docs}
    mixed_rows = mixing.materialise_mix(docs_df, plan_df).collect()
    assert len(mixed_rows) == plan_df.count() and {
        row.pieces for row in mixed_rows
    } == {"mine"}
    assert all(
        row.text.split() == words_by_doc[row.doc_id][row.first_word :][: row.n_words]
        for row in mixed_rows
    )


def test_thousands_of_sources_meet_targets_in_balanced_shards_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    source_col = F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("source")
    sizes_df = spark.range(6000).select(
        F.col("id").alias("doc_id"), source_col, (1 + F.col("id") % 29).alias("size")
    )
    targets_df = mixing.source_targets(
        sizes_df, sizes_df.select("source", F.lit(1).alias("weight")), 1.3, 2
    )
    plan_df = mixing.plan_mix(
        sizes_df, targets_df, MixLayout(block_words=7, shard_blocks=500)
    ).join(sizes_df, "doc_id")
    n_words_by_source = dict(plan_df.groupBy("source").sum("n_words").collect())
    assert all(
        abs(n_words_by_source[row.source] - row.target) <= 0.5
        for row in targets_df.collect()
    )
    n_blocks = [
        row[1]
        for row in plan_df.groupBy("shard").agg(F.count_distinct("slot")).collect()
    ]
    assert (
        len(n_words_by_source) == 4001
        and len(n_blocks) > 16
        and max(n_blocks) - min(n_blocks) <= 1
    )


def test_hypergeometric_samples_match_expected_distribution(spark):
    sample_col = mixing.sample_hypergeometric(
        F.lit(30).cast("long"),
        F.lit(12).cast("long"),
        F.lit(25).cast("long"),
        F.col("id"),
    )
    counts = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    for k in range(13):
        probability = math.comb(12, k) * math.comb(18, 25 - k) / math.comb(30, 25)
        assert counts.get(k, 0) / 20_000 == pytest.approx(
            probability, abs=0.012 if probability else 0
        )


@pytest.mark.parametrize("size", [1, 2, 97])
def test_blocks_are_permuted(spark, size):
    permuted = [
        row[0]
        for row in spark.range(size)
        .select(mixing.permute_index(F.col("id"), F.lit(size), F.lit(1)))
        .collect()
    ]
    assert sorted(permuted) == list(range(size)) and (
        size < 3 or permuted != sorted(permuted)
    )


def test_empty_table(spark):
    sizes_df = mixing.document_sizes(table(spark, [], SOURCED_DOCUMENT_SCHEMA))
    assert mixing.plan_mix(
        sizes_df,
        mixing.source_targets(sizes_df, table(spark, [], WEIGHT_SCHEMA), 1.5, 2),
    ).isEmpty()
