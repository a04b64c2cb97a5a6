"""Allow or block pages by URL, applying hand-written rules first and a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Rules and weights are inlined as
literals in one column expression, so classifying a table takes a single pass with no join or shuffle.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.expressions import nested_literal, indices, let, lower_ascii
from railwatch.llm.logistic import fit_logistic
from railwatch.llm.staging import Scratch, literal_table

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (4, 5, 6)
_WORD_DELIMITER = r"[^a-z\x{80}-\x{10FFFF}]+"

# Words common to URLs of all kinds, such as language codes. A model trained on little data would overfit to them.
_STOPWORD_PATTERN = r"(?<=\.)(?:[a-z]{1,2}|www|blog|com|net|org|index|html?|php)\."


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for a lower-case ``host`` and its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking, as an intercept and a weight per n-gram bucket. Blocks above probability ``threshold``."""

    intercept: float
    weights: list[float]
    threshold: float = 0.5


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct n-gram buckets of host and path, each normalized to dot-separated words without stopwords.

    Host and path share a feature space, so even a small training set generalizes a word to either position.
    """

    def hash_ngrams(characters: Column) -> Column:
        def hash_ngrams_at(start: Column) -> Column:
            ngrams = (
                F.slice(characters, start + 1, length) for length in _NGRAM_LENGTHS
            )
            return F.array(
                *(F.pmod(F.hash(ngram), F.lit(n_buckets)) for ngram in ngrams)
            )

        return F.flatten(
            F.transform(
                indices(F.size(characters) - min(_NGRAM_LENGTHS) + 1), hash_ngrams_at
            )
        )

    def featurize(text: Column) -> Column:
        normalized = F.regexp_replace(
            F.concat(F.lit("."), text, F.lit(".")), _WORD_DELIMITER, "."
        )
        # Split into an array, because indexing a string by character position takes linear time.
        return let(
            F.split(F.regexp_replace(normalized, _STOPWORD_PATTERN, ""), ""),
            hash_ngrams,
        )

    return F.array_distinct(F.concat(featurize(host), featurize(lower_ascii(path))))


def seed_url_examples(spark: SparkSession) -> DataFrame:
    """Load a few hundred synthetic seed URLs: ``url``, ``blocked`` and ``kind``. Add labels from your own crawl."""
    lines = (
        files(__package__)
        .joinpath("labelled_urls.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = csv.DictReader(line for line in lines if not line.startswith("#"))
    labelled = literal_table(
        spark, list(rows), "url: string, blocked: string, kind: string"
    )
    return labelled.withColumn("blocked", F.col("blocked").cast("boolean"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_buckets: int = 2**16,
    penalty: float = 0.003,
    false_positive_rate: float = 0.02,
) -> UrlModel:
    """Train on a table of ``url`` and ``blocked``, sampling the first ``max_examples`` rows ordered by URL hash.

    An initial model is fitted with a third of the hosts held out. Their allowed URLs calibrate the threshold, at least
    0.5, so that at most ``false_positive_rate`` of them score above it. The model is then refitted on the full sample.

    Rows with a null in either column are ignored, and duplicate rows count once. If either class is missing, as in an
    empty table, nothing is trained and the model blocks nothing.
    """
    examples = (
        labelled.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    is_held_out = F.pmod(F.xxhash64(extract_host(F.col("url"))), F.lit(3)) == 0
    with Scratch(labelled.sparkSession, "url-model") as scratch:
        sample = scratch.store(
            examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
        )
        initial_model = _fit(sample.filter(~is_held_out), n_buckets, penalty)
        scored_negatives = classify_urls(
            sample.filter(is_held_out & (F.col("label") == 0)), [], initial_model
        )
        threshold = scored_negatives.agg(
            F.percentile("block_probability", 1 - false_positive_rate)
        ).first()[0]
        return replace(
            _fit(sample, n_buckets, penalty), threshold=max(0.5, threshold or 0)
        )


def _fit(sample: DataFrame, n_buckets: int, penalty: float) -> UrlModel:
    weights = [0.0] * n_buckets
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return UrlModel(0.0, weights)
    buckets = _ngram_buckets(
        extract_host(F.col("url")), extract_path(F.col("url")), n_buckets
    )
    fitted = fit_logistic(
        sample.withColumn("features", buckets.cast("array<string>")), penalty
    )
    for bucket, (allow_weight, block_weight) in fitted.weights.items():
        weights[int(bucket)] = round(block_weight - allow_weight, 4)
    return UrlModel(fitted.intercepts[1] - fitted.intercepts[0], weights)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``, replacing columns of those names.

    The longest matching rule applies, with ties going to the first listed. If none matches, ``rule`` is null and the
    URL is blocked if its probability exceeds the model's threshold. Each result depends only on the row's full ``url``,
    so duplicate rows agree. A null URL, or one without ``://``, has an empty host and path and falls back to the model.
    """
    host, path = F.col("host"), F.col("path")
    rule_name = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = F.when(match, rule.name).otherwise(rule_name)
        verdict = F.when(match, rule.verdict).otherwise(verdict)
    weights = nested_literal([weight or 0 for weight in model.weights], "array<double>")
    log_odds = F.aggregate(
        _ngram_buckets(host, path, len(model.weights)),
        F.lit(model.intercept),
        lambda acc, bucket: acc + weights[bucket],
    )
    model_verdict = F.when(
        F.col("block_probability") > model.threshold, "block"
    ).otherwise("allow")
    return (
        pages.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumns(
            {"rule": rule_name, "block_probability": 1 / (1 + F.exp(-log_odds))}
        )
        .withColumn("verdict", F.coalesce(verdict, model_verdict))
    )
