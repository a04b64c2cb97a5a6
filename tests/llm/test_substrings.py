"""Tests for substring deduplication against a brute-force sliding-window reference."""

import os
import random

import numpy as np
import pytest

from railwatch.llm import bwt, staging
from railwatch.llm.substrings import deduplicate_substrings
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    texts_by_id,
    with_clashing_columns,
)


def brute_force(docs, length):
    seen, results = set(), {}
    for doc_id, text in texts_by_id(docs).items():
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - length + 1):
            duplicate_mask[start + 1 : start + 1 + length] |= (
                data[start : start + length] in seen
            )
            seen.add(data[start : start + length])
        spans = np.flatnonzero(np.diff(duplicate_mask)).reshape(-1, 2).tolist()
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask[1:-1]].tobytes(),
        )
    return results


def found(spark, docs, *settings):
    result_df = deduplicate_substrings(
        with_clashing_columns(
            table(spark, docs, DOCUMENT_SCHEMA), "data", "spans", "start"
        ),
        *settings,
    )
    return {
        row.doc_id: (row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in result_df.collect()
    }


@pytest.mark.parametrize("seed", range(25))
def test_suffix_and_lcp_arrays_match_brute_force(seed):
    rng = random.Random(seed)
    strings = [
        rng.choices(range(1, rng.choice([2, 3, 257])), k=rng.randint(0, 40))
        for _ in range(1 + seed % 6)
    ]
    symbols = np.array(
        [symbol for string in strings for symbol in (*string, bwt.SEPARATOR)], np.uint16
    )
    sort_keys = [
        symbol or index - len(symbols) for index, symbol in enumerate(symbols.tolist())
    ]
    order = sorted(range(len(symbols)), key=lambda start: sort_keys[start:])
    lcp = [
        len(os.path.commonprefix([sort_keys[a:], sort_keys[b:]]))
        for a, b in zip(order, order[1:], strict=False)
    ]
    assert bwt.suffix_array(symbols).tolist() == order
    assert bwt.bounded_lcp_array(symbols[np.array(order) - 1], 9).tolist() == [
        0,
        *(min(9, n) for n in lcp),
    ]


def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_text(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 90_000)
    min_length_text = "".join(rng.choices("ABCDEFGH", k=100))
    docs = [
        (
            n,
            f"{generate_text(rng, 40)} {passage[rng.randrange(99) :]} {generate_text(rng, 9)}",
        )
        for n in range(30)
    ]
    docs += [
        (-5, docs[3][1]),
        (40, "ab" * 300),
        (41, "z" * 101),
        (42, f"{long_text}{long_text[:400]}"),
        (43, long_text[250_000:270_000]),
    ]
    docs += [
        (44, min_length_text),
        (45, f"<{min_length_text}>"),
        (46, min_length_text[:99]),
        (47, min_length_text[50:]),
        (48, "é" * 60),
        (49, "è" + "é" * 60),
    ]
    docs += [(50, "\0" * 150), (2**62, passage), *make_edge_case_rows(100)]
    expected = brute_force(docs, 100)
    assert found(spark, docs) == expected
    assert [expected[n][1] for n in (41, 44, 45, 46)] == [
        [[1, 101]],
        [],
        [[1, 101]],
        [],
    ]


def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    rng = random.Random(7)
    docs = [
        (
            n,
            "".join(rng.choices("ab", k=14))
            + "common part"
            + "".join(rng.choices("ab", k=14)),
        )
        for n in range(150)
    ]
    assert found(spark, docs, 16, 400) == brute_force(docs, 16)


def test_empty_input_returns_no_rows(spark):
    assert found(spark, []) == {}
