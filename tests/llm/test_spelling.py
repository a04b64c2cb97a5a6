"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random

import pytest

from railwatch.llm.spelling import (
    count_words,
    group_variants,
    rotations,
    word_occurrences,
)
from tests.compare import assert_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

WORD = "word string, n long"


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (index for index, letter in enumerate(shorter) if letter != longer[index]),
        len(shorter),
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def apply_random_edit(rng: random.Random, word: str) -> str:
    index = rng.randrange(len(word))
    return word[:index] + rng.choice(["", "a", "b"]) + word[index + rng.randrange(2) :]


def test_matches_brute_force_with_repeated_letters_ties_and_long_words(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abＺ😀", k=rng.randint(1, 6))) for _ in range(900)]
    for length in (31, 32, 33, 64, 65, 200):
        base_word = "".join(rng.choices("ab", k=length))
        words += [
            base_word,
            "a" * length,
            *(apply_random_edit(rng, base_word) for _ in range(40)),
        ]
    counts = {word: rng.choice([1, 1, 2, 10, 20, 100, 5000]) for word in words}
    assert_rows(
        group_variants(table(spark, list(counts.items()), WORD)), brute_force(counts)
    )


def test_resolves_variant_chains_to_root_and_drops_invalid_rows(spark):
    chain = {"chain" + "s" * step: 10**step for step in range(12)}
    long_word = "long" * 10_000
    counts = chain | {
        "colour": 19,
        "color": 2,
        "colours": 1,
        long_word: 10,
        long_word[:20_001] + long_word[20_002:]: 1,
    }
    rows = [
        *counts.items(),
        ("colour", 1),
        (None, 5),
        ("", 5),
        ("colors", None),
        ("colon", 0),
    ]
    variants_df = group_variants(
        with_clashing_columns(table(spark, rows, WORD), "rank", "form", "prefix")
    )
    assert_rows(variants_df, brute_force(counts | {"colour": 20}))


def test_rotation_prefix_length_is_bounded_for_long_words():
    assert max(len(prefix) for prefix, *_ in rotations("abc" * 5000)) < 130


def test_counts_latin_letter_tokens_across_all_rows(spark):
    rows = [
        *make_edge_case_rows(1),
        (9, "ÉCOLE école; Said,said2said " + "x " * 200_000 + "ÉCOLE"),
    ]
    docs_df = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA), "word", "n")
    counts_df = count_words(word_occurrences(docs_df, 4), min_length=4)
    assert_rows(counts_df, [("École", 2), ("said", 5), ("twice", 2), ("version", 2)])


def test_handles_empty_vocabulary_and_rejects_ratio_of_one(spark):
    vocabulary_df = count_words(word_occurrences(table(spark, [], DOCUMENT_SCHEMA)))
    assert group_variants(vocabulary_df).collect() == []
    with pytest.raises(ValueError):
        group_variants(vocabulary_df, ratio=1)
