"""Tests for the subword quality classifier, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from railwatch.llm import subwords
from railwatch.llm.quality import score_quality, train_quality_model
from railwatch.llm.subwords import SubwordSettings
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
FAST_SETTINGS = SubwordSettings(steps=2000)


def generate_document(rng, doc_id):
    """Generate text, corrupting every third document with pipe separators or repeated words."""
    text = generate_text(rng, 80)
    if doc_id % 3:
        return text
    return (
        text.replace(" ", " | ")
        if doc_id % 2
        else " ".join(word for word in text.split()[:8] for _ in range(10))
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    return [(doc_id, generate_document(rng, doc_id)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (900, 1),
    ]
    return train_quality_model(
        table(spark, docs + make_edge_case_rows(900), DOCUMENT_SCHEMA),
        table(spark, labels, LABEL_SCHEMA),
        settings=FAST_SETTINGS,
    )


def test_classifies_held_out_documents_correctly(spark, docs, model):
    scored = score_quality(table(spark, docs[200:], DOCUMENT_SCHEMA), model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in scored)


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = with_clashing_columns(
        table(spark, make_edge_case_rows(0), DOCUMENT_SCHEMA), "score", "texts"
    )
    scored = score_quality(docs_df, model).collect()
    score_by_text = {row.text: row.score for row in scored}
    assert len(scored) == len(make_edge_case_rows(0)) and all(
        0 <= row.score <= 1 and row.texts == "mine" for row in scored
    )
    assert score_by_text[None] == score_by_text[""] and all(
        row.score == score_by_text[row.text] for row in scored
    )


def test_long_text_is_scored_without_truncation(model):
    rng = random.Random(3)
    clean = generate_text(rng, 300_000)
    corrupted = generate_text(rng, 900_000).replace(" ", " | ")
    scores = {
        text: subwords.class_probabilities(
            text.encode(), model.bucket_logits(), FAST_SETTINGS
        )[1]
        for text in (clean, f"{clean} {corrupted}", "x" * 5_000_000)
    }
    assert (
        scores[clean] > 0.9
        and scores[f"{clean} {corrupted}"] < 0.5
        and 0 <= scores["x" * 5_000_000] <= 1
    )


def test_training_sample_is_bounded_and_deterministic(spark, docs, monkeypatch):
    samples = []
    monkeypatch.setattr(subwords, "train", lambda texts, *_: samples.append(texts))
    labels_df = table(spark, [(doc_id, 1) for doc_id, _ in docs], LABEL_SCHEMA)
    for num_partitions in (1, 5):
        train_quality_model(
            table(spark, docs, DOCUMENT_SCHEMA, num_partitions),
            labels_df,
            max_examples=40,
        )
    train_quality_model(
        table(spark, docs, DOCUMENT_SCHEMA), labels_df, max_bytes=10_000
    )
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert 0 < sum(map(len, samples[2])) <= 10_000


def test_handles_empty_labels_and_documents(spark, docs):
    untrained = train_quality_model(
        table(spark, docs, DOCUMENT_SCHEMA), table(spark, [], LABEL_SCHEMA)
    )
    assert np.allclose(
        [
            row.score
            for row in score_quality(
                table(spark, docs[:3], DOCUMENT_SCHEMA), untrained
            ).collect()
        ],
        0.5,
    )
    assert score_quality(table(spark, [], DOCUMENT_SCHEMA), untrained).isEmpty()
