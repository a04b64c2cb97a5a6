"""Tests for URL parsing and rules on hand-written cases, and for the classifier on held-out hosts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from railwatch.llm.url_filter import (
    Rule,
    UrlModel,
    extract_host,
    classify_urls,
    seed_url_examples,
    train_url_model,
)
from tests.llm.made_up import generate_text, table, with_clashing_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("allow", "test"),
    Rule("block", "site.test", "/en/"),
    Rule("allow", "www.site.test", "/en/"),
]
BLOCK_ALL = UrlModel(5.0, [0.0])

# Expected (host, path, rule, verdict) for each synthetic URL, using a model that blocks everything.
EXPECTED_DECISIONS = {
    "https://WWW.Site.TEST/en/A?x=/1#y": (
        "www.site.test",
        "/en/A",
        "www.site.test/en/",
        "allow",
    ),
    "http://a.b.site.test/en/": ("a.b.site.test", "/en/", "site.test/en/", "block"),
    "http://site.test/EN/": ("site.test", "/EN/", "test/", "allow"),
    "http://mysite.test/en/": ("mysite.test", "/en/", "test/", "allow"),
    "http://site.test?next=http://other.test/": ("site.test", "", None, "block"),
    "http://site.test:80/en/": ("site.test:80", "/en/", None, "block"),
    "://É.contest/a\nb#c": ("É.contest", "/a\nb", None, "block"),
    "http://test/" + "x" * 100_000: ("test", "/" + "x" * 100_000, "test/", "allow"),
    "site.test/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = with_clashing_columns(
        table(spark, [(url,) for url in EXPECTED_DECISIONS] * 2, "url string"),
        "host",
        "verdict",
        "html",
    )
    rows = classify_urls(pages_df, RULES, BLOCK_ALL).collect()
    assert len(rows) == 2 * len(EXPECTED_DECISIONS) and {row.html for row in rows} == {
        "mine"
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_DECISIONS


def test_classifies_held_out_urls_correctly(spark):
    rng = random.Random(13)

    def generate_labelled_url(index):
        name = generate_text(rng, 3).replace(" ", "")
        spam_urls = [
            f"http://{name}-casino.test/{index}",
            f"http://{name}.test/cheap-pills/{index}",
        ]
        return (
            (rng.choice(spam_urls), True)
            if index % 3 == 0
            else (f"http://{name}.test/{generate_text(rng, 1)}/{index}", False)
        )

    urls = [generate_labelled_url(index) for index in range(500)]
    model = train_url_model(
        table(
            spark,
            [*urls[:400], urls[0], (None, True), ("http://a.test/", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    predictions = classify_urls(
        table(spark, urls[400:], LABELLED_URL_SCHEMA), [], model
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in predictions)


def test_precision_and_recall_on_seed_examples_cross_validated_by_host(spark):
    labelled_df, fold_col, predictions = (
        seed_url_examples(spark),
        F.crc32(extract_host(F.col("url"))) % 4,
        [],
    )
    for fold in range(4):
        model = train_url_model(labelled_df.filter(fold_col != fold))
        predictions += classify_urls(
            labelled_df.filter(fold_col == fold), [], model
        ).collect()
    predicted_positives = [row for row in predictions if row.verdict == "block"]
    hard_negative_errors = [
        row.verdict == "block" for row in predictions if row.kind == "hard_negative"
    ]
    assert sum(row.blocked for row in predicted_positives) >= 0.85 * len(
        predicted_positives
    )
    assert sum(row.blocked for row in predicted_positives) >= 0.55 * sum(
        row.blocked for row in predictions
    )
    assert len(hard_negative_errors) > 50 and sum(hard_negative_errors) <= 0.15 * len(
        hard_negative_errors
    )


def test_block_probability_is_sigmoid_of_distinct_ngram_bucket_weights(spark):
    model = UrlModel(
        -0.5, [random.Random(bucket).uniform(-0.3, 0.3) for bucket in range(101)]
    )
    ngrams = [
        (list(text[start : start + length]),)
        for text in (".aaaa.é.test.", ".xyz.aaaa.")
        for start in range(len(text) - 3)
        for length in (4, 5, 6)
    ]
    hashes = (
        table(spark, ngrams, "ngram array<string>").select(F.hash("ngram")).collect()
    )
    logit = model.intercept + sum(
        model.weights[bucket] for bucket in {row[0] % 101 for row in hashes}
    )
    url = "http://www.AAAA.é.test/en/XYZ/12-aaaa.html?q"
    prediction = classify_urls(table(spark, [(url,)], "url string"), [], model).first()
    assert prediction.block_probability == pytest.approx(1 / (1 + math.exp(-logit)))


def test_handles_empty_inputs(spark):
    untrained = train_url_model(table(spark, [], LABELLED_URL_SCHEMA), n_buckets=4)
    assert (
        classify_urls(table(spark, [("http://a.b/",)], "url string"), [], untrained)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(table(spark, [], "url string"), RULES, untrained).isEmpty()
