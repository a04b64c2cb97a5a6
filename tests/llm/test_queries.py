"""Tests for the built-in corpus jobs, run on the sample data."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from railwatch.llm import queries, queries_sql
from railwatch.llm.line_templates import TemplateRules
from tests.compare import assert_rows
from tests.llm.made_up import table
from tests.llm.test_line_templates import counted
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_substrings import brute_force


def read_rows(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["contamination", "near_duplicates"],
)
def test_results_match_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97


def test_source_mix_meets_per_source_targets(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    sources_pdf = mix_pdf.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first", "source_size": "first"}
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all() and (
        sources_pdf["size"] == sources_pdf["source_size"]
    ).all()
    assert np.allclose(sources_pdf["taken"], sources_pdf["target"], rtol=0, atol=0.5)
    assert sources_pdf["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())


def test_repeated_substrings_match_brute_force(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"), 100)
    assert_rows(
        queries.repeated_substrings(spark, sample_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
            for doc_id, (n_bytes, spans, deduplicated) in expected.items()
        ],
    )


def test_boilerplate_removal_matches_reference_implementation(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    boilerplate_lines = counted(docs, TemplateRules())
    expected = []
    for doc_id, lines in ((doc_id, text.split("\n")) for doc_id, text in docs):
        content_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in boilerplate_lines
        ]
        expected.append(
            (doc_id, len(lines) - len(content_lines), "\n".join(content_lines))
        )
    assert_rows(queries.boilerplate_removal(spark, sample_dir), expected)
    assert boilerplate_lines


def test_nearest_neighbour_recall_on_sample_embeddings(spark, data_root):
    ids, vectors = zip(
        *sorted(read_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")),
        strict=True,
    )
    assert ids == tuple(range(len(ids)))
    neighbours_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        compute_recall(neighbours_df, np.array(vectors), range(0, len(ids), 20)) >= 0.97
    )


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = {
        "": 5,
        "B": 900,
        "a": 40,
        "b": 0,
        "é": 300,
        "Ｚ": 700,
        "😀": 20,
        None: 1000,
    }
    weights, targets = dict(zip(sizes, [3, 1, 2] * 3, strict=False)), Counter()
    remaining_budget = 1.5 * sum(sizes.values())
    while remaining_budget > 1e-9:
        sources_below_cap = [
            source for source in sizes if targets[source] < 2 * sizes[source]
        ]
        for source in sources_below_cap:
            targets[source] += (
                remaining_budget
                * weights[source]
                / sum(map(weights.get, sources_below_cap))
            )
        remaining_budget = sum(
            max(targets[source] - 2 * size, 0) for source, size in sizes.items()
        )
        targets = Counter(
            {
                source: float(min(targets[source], 2 * size))
                for source, size in sizes.items()
            }
        )
    docs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(sizes.items())],
        "doc_id long, source string, size long",
    )
    assert_rows(
        queries.compute_source_targets(docs_df),
        [(source, size, targets[source]) for source, size in sizes.items()],
    )


def test_url_rules_take_precedence_and_model_blocks_only_spam_hosts(spark, data_root):
    for row in queries.url_verdicts(spark, str(data_root / "sf0.1")).collect():
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        if longest_match := max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        ):
            assert (row.rule, row.verdict) == (
                longest_match.name,
                longest_match.verdict,
            )
        else:
            assert (row.rule, row.verdict) == (
                None,
                "block" if "-" in row.host else "allow",
            ), row


def test_licence_scan_detects_sample_licences_without_false_positives(
    spark, sample_dir
):
    family_by_name = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        families = [family for name, family in family_by_name.items() if name in text]
        expected.append(
            (doc_id, families or ["proprietary"] * ("All rights reserved" in text))
        )
    assert_rows(queries.licence_scan(spark, sample_dir).drop("findings"), expected)


def test_chat_round_trip_preserves_conversations(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(path).create_view("conversations")
        expected = connection.sql(queries_sql.CHAT_READ_BACK_SQL)
        assert_rows(
            queries.chat_round_trip(spark.read.parquet(path)).select(expected.columns),
            expected.fetchall(),
        )
