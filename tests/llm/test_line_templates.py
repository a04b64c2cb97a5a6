"""Tests for boilerplate removal, using hand-written cases and a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railwatch.llm import staging
from railwatch.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    texts_by_id,
    with_clashing_columns,
)

RULES = TemplateRules(min_documents=3)


def clean_documents(spark, docs, rules=RULES):
    cleaned_df = drop_recurring_lines(
        with_clashing_columns(
            table(spark, docs, DOCUMENT_SCHEMA), "line_no", "leaf", "a.b"
        ),
        rules,
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "line_no",
        "leaf",
        "a.b",
        "n_lines_dropped",
    ]
    return {row.doc_id: row.text for row in cleaned_df.collect()}


def get_ids_with_removed_lines(spark, last_lines):
    """Build one document ending in each line and return the ids of those where the default rules remove it."""
    docs = [(n, f"{n}\n{line}") for n, line in enumerate(last_lines)]
    recurring_rows = find_recurring_lines(table(spark, docs, DOCUMENT_SCHEMA)).collect()
    assert all(row.line_no == 1 for row in recurring_rows)
    return {row.doc_id for row in recurring_rows}


def random_word(rng, prefix):
    """Return the prefix followed by one of 1,000 random suffixes, none of which contains a digit."""
    return prefix + "".join(rng.choices("abcdefghij", k=3))


def generate_footers(rng, count):
    # Synthetic page footers.
    template = "This entry was posted by {} and filed under {}"
    return [
        template.format(random_word(rng, "user"), random_word(rng, "topic"))
        for _ in range(count)
    ]


def counted(docs, rules):
    """Compute the (doc_id, line_no) pairs to remove in pure Python, assuming a parse tree keyed on two tokens."""
    parsed = []
    for doc_id, text in texts_by_id(docs).items():
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := tuple(line.split()):
                masked = tuple(
                    "<*>" if re.search("[0-9@]", token) else token for token in tokens
                )
                leaf_penalties = {(len(masked), masked[:2]): 1}
                for first, second, penalty in ((0, 2, 2), (1, 2, 2), (2, 3, 4)):
                    if second < len(masked):
                        leaf_penalties[
                            len(masked), first, masked[first], masked[second]
                        ] = penalty
                parsed.append((doc_id, text, line_no, tokens, leaf_penalties, masked))
    candidate_counts = Counter(
        leaf for *_, leaf_penalties, _ in parsed for leaf in leaf_penalties
    )
    lines = []
    for *line, leaf_penalties, masked in parsed:
        if frequent_leaves := [
            leaf
            for leaf in leaf_penalties
            if candidate_counts[leaf] >= rules.min_documents
        ]:
            lines.append(
                (
                    *line,
                    max(
                        frequent_leaves,
                        key=lambda leaf: candidate_counts[leaf] / leaf_penalties[leaf],
                    ),
                    masked,
                )
            )
    distinct_lines = {(text, leaf, masked) for _, text, _, _, leaf, masked in lines}
    leaf_sizes = Counter(leaf for _, leaf, _ in distinct_lines)
    support = Counter(
        (leaf, pos_token)
        for _, leaf, masked in distinct_lines
        for pos_token in enumerate(masked)
        if pos_token[1] != "<*>"
    )
    lines_by_template = defaultdict(list)
    for doc_id, text, line_no, tokens, leaf, masked in lines:
        ranked_support = sorted(
            (support[leaf, pos_token] for pos_token in enumerate(masked)), reverse=True
        )
        n_words = len(masked) - masked.count("<*>")
        valid_constant_counts = [
            count
            for count in range(2, n_words + 1)
            if count / n_words >= rules.min_constant_share
        ]
        baseline_support = (
            ranked_support[valid_constant_counts[0] - 1] if valid_constant_counts else 0
        )
        frequent_tokens = [
            pos_token
            for pos_token in enumerate(masked)
            if support[leaf, pos_token] >= rules.min_documents
        ]
        constants = tuple(
            pos_token
            for pos_token in frequent_tokens
            if support[leaf, pos_token] >= baseline_support * rules.min_relative_support
        )
        template = (
            (leaf, constants) if len(constants) in valid_constant_counts else tokens
        )
        majority_tokens = tuple(
            pos_token
            for pos_token in frequent_tokens
            if support[leaf, pos_token] > leaf_sizes[leaf] / 2
        )
        if len(majority_tokens) > max(2, n_words / 2) and majority_tokens[-1][
            0
        ] - majority_tokens[0][0] >= len(majority_tokens):
            template = (leaf, majority_tokens)
        lines_by_template[template].append((doc_id, text, line_no))
    recurring_groups = [
        group
        for group in lines_by_template.values()
        if len({text for _, text, _ in group}) >= rules.min_documents
    ]
    return {
        (doc_id, line_no)
        for group in recurring_groups
        for doc_id, text, line_no in group
        if text != min(group)[1]
    }


def test_generalises_variable_fields_and_keeps_first_occurrence(spark):
    # Synthetic page footers.
    names = ["ann", "bob", "cy", "dee"]
    docs = [
        (
            n,
            f"own text {name}\n\nPosted by {name} in the News  on {n}.5.\n{n} {n}\n© 2024",
        )
        for n, name in enumerate(names)
    ]
    actual = clean_documents(
        spark,
        docs
        + [(9, docs[0][1]), (10, "© 2024"), (11, "same\nsame\nsame")]
        + make_edge_case_rows(20),
    )
    assert actual[0] == actual[9] == docs[0][1]
    assert [actual[n] for n in (1, 2, 3)] == [
        f"own text {names[n]}\n\n{n} {n}" for n in (1, 2, 3)
    ]
    assert actual[10] == "" and actual[11] == "same\nsame\nsame"
    assert {
        doc_id: text for doc_id, text in actual.items() if doc_id >= 20
    } == texts_by_id(make_edge_case_rows(20))


@pytest.mark.parametrize("n_documents", [1_000, 10_000, 50_000])
def test_generalises_word_fields_across_corpus_sizes(spark, n_documents):
    affected_ids = get_ids_with_removed_lines(
        spark, generate_footers(random.Random(1), n_documents)
    )
    assert len(affected_ids) == n_documents - 1 and 0 not in affected_ids


@pytest.mark.parametrize("n_documents", [1_000, 50_000])
def test_short_and_leading_field_templates_are_not_split_across_corpus_sizes(
    spark, n_documents
):
    # Synthetic boilerplate, followed by prose that must be kept even when it starts with a common phrase.
    templates = [
        "Posted by {} in {}",
        "Welcome {} to our site please read the rules",
        "{} commented on this post and liked it",
        "{} {} has joined the group and says hello",
    ]
    rng = random.Random(3)

    def generate_document():
        boilerplate = [
            template.format(random_word(rng, "user"), random_word(rng, "topic"))
            for template in templates
        ]
        rare_words = (random_word(rng, random_word(rng, "")) for _ in range(2))
        prose = [
            generate_text(rng, 8),
            generate_text(rng, 9),
            " ".join(["One of the", *rare_words]),
        ]
        return "\n".join(boilerplate + prose)

    recurring_df = find_recurring_lines(
        table(
            spark,
            [(n, generate_document()) for n in range(n_documents)],
            DOCUMENT_SCHEMA,
        )
    )
    summary_df = recurring_df.groupBy("line_no").agg(
        F.count("*"), F.count_distinct("template_id"), F.min("doc_id")
    )
    assert sorted(summary_df.collect()) == [
        (line_no, n_documents - 1, 1, 1) for line_no in range(len(templates))
    ]


def test_finds_rare_and_common_templates_in_same_leaf_and_keeps_dissimilar_lines(spark):
    rng = random.Random(2)
    # Synthetic lines that all map to the same leaf as the footers.
    rare_lines = [
        f"This entry is closed since {random_word(rng, 'guest')} asked us for that"
        for _ in range(12)
    ]
    dissimilar_lines = [f"This entry {generate_text(rng, 8)}" for _ in range(2_000)]
    affected_ids = get_ids_with_removed_lines(
        spark, rare_lines + generate_footers(rng, 20_000) + dissimilar_lines
    )
    assert affected_ids == set(range(20_012)) - {0, 12}


def test_masked_fields_do_not_prevent_short_template_detection(spark):
    # Synthetic boilerplate, then lines with fewer than two constants, which are only removed if repeated exactly.
    short_templates = [
        "Posted on {0}.5. at 9:{0}",
        "Last updated {0}.5.",
        "Page {0} of 1{0}",
    ]
    lines = [
        template.format(n) for template in short_templates for n in range(10_000)
    ] + ["12 34"] * 10
    lines += [
        template.format(n)
        for template in ("{0} {0} 1{0}", "Total {0}", "{0} kg {0}")
        for n in range(50)
    ]
    assert get_ids_with_removed_lines(spark, lines) == set(range(30_010)) - {
        0,
        10_000,
        20_000,
        30_000,
    }


def test_duplicate_documents_count_once_and_keep_first_can_be_disabled(spark):
    docs = [(n, "a whole document") for n in range(5)] + [
        (n, f"body {'x' * n}\nshared footer") for n in range(5, 8)
    ]
    actual = clean_documents(
        spark, docs, TemplateRules(min_documents=3, keep_first=False)
    )
    assert actual == {n: text.removesuffix("\nshared footer") for n, text in docs}


def test_matches_reference_implementation_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    rng = random.Random(4)

    def random_line():
        return rng.choice(
            [
                generate_text(rng, rng.randint(1, 4)),
                f"ba be {generate_text(rng, 1)} bi bo\t{rng.randrange(9)} bu da",
            ]
        )

    docs = [
        (n, "\n".join(random_line() for _ in range(8))) for n in range(150)
    ] + make_edge_case_rows(200)
    docs.append((150, "\n".join(random_line() for _ in range(20_000))))
    actual = {
        (row.doc_id, row.line_no)
        for row in find_recurring_lines(
            table(spark, docs, DOCUMENT_SCHEMA), RULES
        ).collect()
    }
    assert actual == counted(docs, RULES) and len(actual) > 1000


def test_empty_table(spark):
    assert clean_documents(spark, []) == {}
