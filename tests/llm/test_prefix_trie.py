"""Tests for the prefix trie, checked against brute-force prefix enumeration. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from railwatch.llm import queries
from railwatch.llm.prefix_trie import TrieLayout, build_trie
from railwatch.llm.trie_forest import STEP_BYTES, Forest, Node
from tests.compare import assert_rows
from tests.llm.made_up import table, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    """Return the expected report row for each prefix. The last column hashes the ids of conversations ending there."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    bytes_saved = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids = ids_by_prefix[prefix]
        leaf_counts[prefix] = max(leaf_counts[prefix], 1)
        if prefix:
            bytes_saved[prefix] += (len(conv_ids) - 1) * len(prefix[-1][1].encode())
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            bytes_saved[prefix[:-1]] += bytes_saved[prefix]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        key_fields = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append(
            (
                *key_fields,
                len(conv_ids),
                child_counts[prefix],
                leaf_counts[prefix],
                bytes_saved[prefix],
                digest,
            )
        )
    return nodes


def generate_branching_rows(seed: int, count: int) -> list[tuple]:
    """Generate turn rows for conversations that branch from a prefix of an earlier one. A third duplicate the first."""
    rng = random.Random(seed)
    conversations = [[("user", "hot"), ("assistant", "héllo")] * 3]
    for i in range(1, count):
        prefix = rng.choice(conversations)[: rng.randrange(12)]
        suffix = [
            (rng.choice(["user", "assistant"]), rng.choice("aéü") * 2)
            for _ in range(rng.randrange(1, 5))
        ]
        conversations.append(
            conversations[0]
            if i % 3 == 0
            else prefix + suffix[: rng.choice([0, 9]) if prefix else 9]
        )
    conv_ids = rng.sample(range(-count, 10**6), count)
    return [
        (conv_id, 3 * turn, *message)
        for conv_id, turns in zip(conv_ids, conversations, strict=True)
        for turn, message in enumerate(turns)
    ]


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (1, 0, "user", "x" * 2_000_000),
    (2, -5, "", ""),
    (2, 2**40, "user", "x" * 2_000_000),
    (3, 0, "ab", "c"),
    (4, 0, "a", "bc"),
    (5, 0, "user", "tied, second"),
    (5, 0, "user", "tied, first"),
    (5, 0, "user", "tied, first"),
    (2**40, 7, "user", "tied, first"),
    (10, 7, "user", "tied, first"),
    (9, 7, "user", "tied, first"),
    (None, 0, "user", "no conversation"),
]


def test_trie_matches_brute_force_across_bands_partitions_and_merge_levels(spark):
    rows = generate_branching_rows(1, 400)
    conversations = group_conversations(rows)
    trie = build_trie(
        table(spark, rows, TURN_SCHEMA),
        layout=TrieLayout(band_turns=3, stretch_rows=60, fan_in=4),
    )
    assert_rows(trie.nodes, [node[:-1] for node in brute_force(conversations)])

    def get_min_conv_id(prefix):
        return min(
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: len(prefix)] == prefix
        )

    assert_rows(
        trie.endings,
        [
            (conv_id, get_min_conv_id(turns), len(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_report_handles_edge_case_rows_and_empty_conversations(spark):
    long_conv_rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id, n in ((20, 128), (21, 700))
        for turn in range(n)
    ]
    rows = (
        EDGE_CASE_ROWS
        + long_conv_rows
        + [
            (conv_id + 10**7, *rest)
            for conv_id, *rest in generate_branching_rows(2, 60)
        ]
    )
    turns_df = with_clashing_columns(
        table(spark, rows, TURN_SCHEMA), "position", "band", "size", "path", "depth"
    )
    report_df = queries.shared_prefixes(
        turns_df, table(spark, [(1,), (-7,), (-7,), (70_000,), (None,)], "conv_id long")
    )
    assert_rows(
        report_df, brute_force(group_conversations(rows) | {-7: (), 70_000: ()})
    )
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {"bigint"}


def test_empty_table_produces_no_nodes(spark):
    assert queries.shared_prefixes(table(spark, [], TURN_SCHEMA)).collect() == []


def test_contracted_forest_keeps_only_two_boundary_paths():
    paths = sorted(
        bytes([a] * STEP_BYTES + [b] * STEP_BYTES)
        for a in range(30)
        for b in range(30)
        for _ in range(3)
    )
    forest = Forest(
        [Node(0, "", path, [1, 1], i, 1, 1) for i, path in enumerate(paths)],
        whole=False,
    )
    assert [node.depth for node in forest.open] == [0, 1, 2, 1, 2]
    assert sum(node.n_convs for node in forest.open) == len(paths)


def test_layout_rejects_non_terminating_fan_in():
    with pytest.raises(ValueError):
        TrieLayout(fan_in=1)
