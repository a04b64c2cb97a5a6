"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railwatch.llm import jaccard_join, minhash, staging
from railwatch.llm.jaccard_join import near_duplicate_classes, similar_pairs
from railwatch.llm.minhash import JoinSettings
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    texts_by_id,
    with_clashing_columns,
    tokenize,
)


def shingles(text):
    terms = tokenize(text)
    starts = range(max(1, len(terms) - 4))
    return (
        frozenset(tuple(terms[start : start + 5]) for start in starts)
        if terms
        else frozenset([text])
    )


def brute_force_similar_pairs(docs):
    sets = {
        doc_id: shingles(text)
        for doc_id, text in texts_by_id(docs).items()
        if text is not None
    }
    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)

    def replace_random_words(text, n_edits):
        terms = text.split()
        for _ in range(n_edits):
            terms[rng.randrange(len(terms))] = f"edit{rng.randrange(10**6)}"
        return " ".join(terms)

    base_text = generate_text(rng, 150)
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [replace_random_words(base_text, rng.randint(0, 3)) for _ in range(60)] + [
        generate_text(rng, 50) for _ in range(30)
    ]
    # Add a chain of near-duplicates with dissimilar endpoints, a pair with similarity exactly 0.8, and one just below.
    texts += [
        " ".join(numbered_words[start : start + 104]) for start in range(0, 60, 8)
    ]
    texts += [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("x", 44), ("x", 54), ("y", 43), ("y", 53))
    ]
    texts += ["Short, text", "short text!", "short", "...", "...", "?", "", None]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows(500)


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_bytes"), [(2**22, staging.BROADCAST_BYTES), (30_000, 0)]
)
def test_classes_and_link_counts_match_brute_force(
    spark, docs, monkeypatch, block_bytes, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    links = brute_force_similar_pairs(docs)
    class_by_doc = {doc_id: doc_id for doc_id in texts_by_id(docs)}
    assert 0.8 in links.values()
    for _ in range(10):
        for a, b in links:
            class_by_doc[a] = class_by_doc[b] = min(class_by_doc[a], class_by_doc[b])
    docs_df = with_clashing_columns(
        table(spark, docs, DOCUMENT_SCHEMA), "class_id", "signature", "block"
    )
    actual = near_duplicate_classes(docs_df, block_bytes=block_bytes).collect()
    expected = [
        (doc_id, class_id, sum(doc_id in pair for pair in links))
        for doc_id, class_id in class_by_doc.items()
    ]
    assert sorted(row[:3] for row in actual) == expected


def test_similar_pairs_use_one_representative_per_shingle_set(spark, docs):
    first_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in reversed(texts_by_id(docs).items())
    }
    expected = {
        pair: value
        for pair, value in brute_force_similar_pairs(docs).items()
        if set(pair) <= set(first_id_by_shingles.values())
    }
    actual = similar_pairs(
        table(spark, docs, DOCUMENT_SCHEMA), block_bytes=50_000
    ).collect()
    assert sorted(actual) == sorted((*pair, value) for pair, value in expected.items())


def test_large_near_duplicate_group_is_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    original = [f"w{n}" for n in range(300)]
    near_duplicates = [
        " ".join([*original[: n % 300], f"edit{n}", *original[n % 300 + 1 :]])
        for n in range(900)
    ]
    # The outlier is too far from the centre to join the clique. It only matches copies whose edit changes few shingles.
    outlier = " ".join(original[:245])
    docs = list(enumerate([*near_duplicates, near_duplicates[0], outlier]))
    tiled_row_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(*args):
        grouped = original_tiles(*args)
        tiled_row_counts.append(sum(row["count"] for row in grouped.count().collect()))
        return grouped

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    actual = near_duplicate_classes(
        table(spark, docs, DOCUMENT_SCHEMA), block_bytes=200_000
    ).collect()
    outlier_set = shingles(outlier)
    matches_outlier = [
        len(outlier_set & doc_set) / len(outlier_set | doc_set) >= 0.8
        for doc_set in map(shingles, [*near_duplicates, near_duplicates[0]])
    ]
    assert 0 < sum(matches_outlier) < len(matches_outlier)
    expected = [
        (doc_id, 0, 900 + is_match) for doc_id, is_match in enumerate(matches_outlier)
    ] + [(901, 0, sum(matches_outlier))]
    assert sorted(row[:3] for row in actual) == expected
    # The group fills 19 blocks, so an all-pairs comparison would replicate each document into 19 tiles.
    assert tiled_row_counts[0] < 2 * len(docs)


@given(*[st.sets(st.integers(0, 11), min_size=size) for size in (1, 1, 0)])
def test_similarity_floor_is_a_lower_bound(first, second, centre):
    floors = [
        minhash.similarity_floor(np.array(list(doc_set)), np.array(list(centre)))
        for doc_set in (first, second)
    ]
    assert len(first & second) / len(first | second) >= min(floors)


def test_unlikely_candidates_are_pruned_before_their_texts_are_read():
    settings = JoinSettings()
    schedule = minhash.pruning_schedule(settings)
    for hash_slice, min_matches in schedule:
        prob_below, prob_at = (
            minhash.probability_at_least(0.8, matches, hash_slice.stop)
            for matches in (min_matches - 1, min_matches)
        )
        assert prob_below < settings.tolerance <= prob_at
    signatures = np.arange(2 * settings.n_hashes, dtype=np.uint16).reshape(2, -1)
    signatures[1, :10] = signatures[0, :10]
    assert not list(
        minhash.find_similar_pairs_in_tile(
            signatures, [None, None], 2, settings, schedule
        )
    )


def test_shingle_set_is_complete_for_very_long_text():
    text = generate_text(random.Random(9), 400_000)
    assert len(minhash.shingle_set(text.encode(), 5)) == len(shingles(text))


def test_empty_table(spark):
    assert near_duplicate_classes(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()
