"""Tests for phrase search on the positional index, checked against a brute-force scan."""

import random

import pytest

from railwatch.llm import decontamination, staging
from railwatch.llm.decontamination import (
    build_index,
    contamination,
    drop_contaminated,
    find_phrases,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    texts_by_id,
    with_clashing_columns,
    tokenize,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items, window=10):
    item_ids_by_phrase = {}
    for item_id, text in items:
        terms = tokenize(text)
        for start in range(max(1, len(terms) - window + 1) if terms else 0):
            item_ids_by_phrase.setdefault(
                tuple(terms[start : start + window]), set()
            ).add(item_id)
    report = {}
    for doc_id, text in texts_by_id(docs).items():
        terms = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in {len(phrase) for phrase in item_ids_by_phrase}:
            for start in range(len(terms) - length + 1):
                if matched_ids := item_ids_by_phrase.get(
                    tuple(terms[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        report[doc_id] = (len(terms), hit_positions, sorted(item_ids))
    return report


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    passage = generate_text(rng, 25)
    short_passage = generate_text(rng, 14)
    items = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, short_passage),
        (3, "Émile; X-ray"),
        (4, "solo"),
        (None, "no id here"),
    ]
    items += [(5, None), (6, "?!"), (7, "ba " * 12), (8, "a term that occurs nowhere")]
    nine_word_prefix, ten_word_prefix = (
        " ".join(short_passage.split()[:count]) for count in (9, 10)
    )
    docs = [
        (doc_id, generate_text(rng, 60)) for doc_id in range(20)
    ] + make_edge_case_rows(100)
    docs += [
        (
            20,
            f"{generate_text(rng, 30)} {passage.replace(' ', ',  ').replace('b', 'B')}\n{short_passage}",
        ),
        (21, f"{nine_word_prefix} zzz {nine_word_prefix}"),
        (22, f"{generate_text(rng, 60_000)} {ten_word_prefix}"),
        (23, "émile x ray, but Émile x_ray SOLO; no id here"),
        (24, "ba " * 40),
    ]
    return docs, items


@pytest.mark.parametrize("broadcast_bytes", [staging.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, planted, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    docs, items = planted
    docs_df = with_clashing_columns(
        table(spark, docs, DOCUMENT_SCHEMA), "term", "position", "phrase", "n_hit"
    )
    rows = contamination(
        docs_df, with_clashing_columns(table(spark, items, ITEM_SCHEMA), "phrase")
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            {pos for span in row.spans for pos in range(span.start, span.end)},
            row.item_ids,
        )
        for row in rows
    }
    assert actual == brute_force_contamination(docs, items) and len(rows) == len(actual)
    assert all(row.n_hit == len(actual[row.doc_id][1]) for row in rows)
    assert [actual[doc_id][2] for doc_id in (20, 21, 22, 23)] == [
        [1, 2, 10],
        [],
        [2],
        [3, 4],
    ]


def earliest_positions(terms, phrase, start):
    positions = [start]
    for term in phrase[1:]:
        positions.append(
            next(
                (
                    pos
                    for pos in range(positions[-1] + 1, len(terms))
                    if terms[pos] == term
                ),
                10**6,
            )
        )
    return positions


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_proximity_search_matches_brute_force_with_repeated_words(spark, slop):
    rng = random.Random(2)

    def random_text(n_words):
        return " ".join(
            rng.choices(["no", "yes", "so", "rare"], [6, 4, 2, 1], k=n_words)
        )

    docs = [(doc_id, random_text(rng.randrange(40))) for doc_id in range(30)]
    phrases = {random_text(rng.randint(1, 5)) for _ in range(40)} | {
        "no no",
        "no absent",
    }
    expected = []
    for doc_id, terms in ((doc_id, text.split()) for doc_id, text in docs):
        for phrase in phrases:
            for start in (
                pos for pos, term in enumerate(terms) if term == phrase.split()[0]
            ):
                positions = earliest_positions(terms, phrase.split(), start)
                if (n_skipped := positions[-1] - start + 1 - len(positions)) <= slop:
                    expected.append((phrase, doc_id, start, positions, n_skipped))
    phrases_df = table(
        spark, [(phrase,) for phrase in (*phrases, "", None)], "phrase string"
    )
    assert sorted(
        find_phrases(
            build_index(table(spark, docs, DOCUMENT_SCHEMA)), phrases_df, slop
        ).collect()
    ) == sorted(expected)


def test_proximity_match_excludes_skipped_words_and_does_not_reuse_positions(spark):
    docs = [
        (1, "big red fox"),
        (2, "big very red fox"),
        (3, "big so very red fox"),
        (4, "x no y"),
    ]
    items_df = table(spark, [(1, "big red fox"), (2, "no no")], ITEM_SCHEMA)
    report_df = contamination(
        table(spark, docs, DOCUMENT_SCHEMA), items_df, slop=1
    ).drop("n_words")
    assert sorted(report_df.collect()) == [
        (1, 3, [(0, 3)], [1], 3, [1]),
        (2, 3, [(0, 1), (2, 4)], [1], 0, []),
        (3, 0, [], [], 0, []),
        (4, 0, [], [], 0, []),
    ]


def test_contamination_writes_postings_without_sorting(spark, monkeypatch, capsys):
    original_write_once = staging.write_once
    writes = []

    def explain_and_write(df, path, partition_by=()):
        if not writes:
            df.explain()
            writes.append(
                (
                    capsys.readouterr().out,
                    int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
                )
            )
        return original_write_once(df, path, partition_by)

    monkeypatch.setattr(staging, "write_once", explain_and_write)
    original_conf = spark.conf.getAll
    report_df = contamination(
        table(spark, [(1, "a big red fox")], DOCUMENT_SCHEMA),
        table(spark, [(1, "red fox")], ITEM_SCHEMA),
    )
    assert report_df.select("n_words", "n_hit").collect() == [(4, 2)]
    [(plan, max_writers)] = writes
    assert "posexplode" in plan and "Sort" not in plan and max_writers > 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "docs", [[*make_edge_case_rows(100), (1, "No no, Émile")], [(1, None), (2, "")], []]
)
def test_unsorted_index_matches_clustered_index_and_stores_end_markers_separately(
    spark, docs
):
    def collect_index(index):
        return [
            sorted(df.collect())
            for df in (index.postings, index.frequencies, index.lengths())
        ]

    docs = table(spark, docs, DOCUMENT_SCHEMA)
    with staging.Scratch(spark, "unsorted-index") as scratch:
        unsorted_index = build_index(
            docs, scratch.store, lambda df: decontamination._store_unsorted(df, scratch)
        )
        assert collect_index(unsorted_index) == collect_index(build_index(docs))
        file_kinds = (
            unsorted_index.postings.selectExpr("input_file_name()", "term = ''")
            .distinct()
            .collect()
        )
        assert len(dict(file_kinds)) == len(file_kinds)


def test_empty_tables(spark):
    docs = [(1, "some words")]
    items = [(1, "some words")]
    assert contamination(
        table(spark, [], DOCUMENT_SCHEMA), table(spark, items, ITEM_SCHEMA)
    ).isEmpty()
    clean_df = drop_contaminated(
        with_clashing_columns(table(spark, docs, DOCUMENT_SCHEMA), "n_hit"),
        table(spark, [], ITEM_SCHEMA),
    )
    assert clean_df.collect() == [(1, "some words", "mine")]
