"""Paragraph-level detection of licence notices in documents.

A sparse logistic regression on word n-grams classifies each paragraph as a licence family or as unknown. Its
probabilities are calibrated on held-out wordings. A prediction is confirmed if the paragraph also contains most word
trigrams of one of that family's templates. Both steps ignore version numbers and negated clauses, such as "not licensed
under ...". The model and templates are embedded as literals in one column expression, so a scan needs no shuffle.
"""

import random
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm import licence_notices as notices
from railwatch.llm.expressions import nested_literal, let, word_ngrams
from railwatch.llm.licence_notices import (
    COMMON_WORDS,
    LINE_END,
    LINE_START,
    UNKNOWN,
    VERSION,
    Template,
)
from railwatch.llm.logistic import LinearModel, fit_logistic
from railwatch.llm.staging import Scratch, literal_table

# A paragraph ends at a blank line (ignoring comment markers) or at a line break after a sentence. Other line breaks are
# treated as line wrapping.
_PARAGRAPH_END = r"\n(?:[ \t\r\f#*/]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# These patterns expect lower-cased text. A denial match extends to the end of its clause.
_NEGATION = r"(?:\b(?:not|never|neither|no longer)|n['’]t)"
_DENIAL = (
    _NEGATION + r"(?:\s+\w+){0,3}?\s+(?:under|subject to)\b.*?(?=[.;,]\s|\bbut\b|$)"
)
_NUMBER = r"(?:\bversion\s*|(?:\b|(?<=gpl))v\.?\s*)?(?<!\bcc)\d++(?:\.\d++)*+"
_TERM = r"cc0|[a-z\x{C0}-\x{1FFF}]+"

_MARKS = LINE_START + LINE_END + VERSION
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier over ``families`` (unknown first), with each family's template trigrams."""

    families: list[str]
    linear: LinearModel
    templates: dict[str, list[dict]]
    temperature: float = 1.0
    min_probability: float = 0.5


def generate_notice_examples(
    spark: SparkSession, per_family: int = 240, seed: int = 0
) -> DataFrame:
    """Generate labelled paragraphs from the known wordings, with columns ``family``, ``wording`` and ``text``.

    Each wording is randomly padded with unrelated prose and with text that surrounds notices in real files.
    """
    wordings = defaultdict(list, {UNKNOWN: notices.negative_wordings()})
    for template in notices.notice_templates():
        # Sentences from standard texts have no variants, so oversample them to balance the phrasings of a licence name.
        wordings[template.family] += [template.text] * (
            5 if template in notices.SENTENCE_TEMPLATES else 1
        )
    rng, rows = random.Random(seed), []

    def maybe_pick(texts: Sequence[str], probability: float) -> str:
        return rng.choice(texts) if rng.random() < probability else ""

    for family, texts in wordings.items():
        for i in range(per_family * (5 if family == UNKNOWN else 1)):
            wording = texts[i % len(texts)]
            rights_reserved = "All rights reserved." * (family != UNKNOWN)
            before = (
                maybe_pick(notices.HARD_NEGATIVES, 0.2),
                maybe_pick([rights_reserved], 0.15),
                maybe_pick(notices.NOTICE_PREFIXES, 0.3),
            )
            after = maybe_pick(notices.NOTICE_SUFFIXES, 0.3), maybe_pick(
                notices.HARD_NEGATIVES, 0.2
            )
            rows.append(
                {
                    "family": family,
                    "wording": wording,
                    "text": " ".join([*before, wording, *after]),
                }
            )
    return literal_table(spark, rows, "family: string, wording: string, text: string")


def train_licence_model(
    examples: DataFrame,
    templates: Sequence[Template],
    max_examples: int = 50_000,
    false_alarm_rate: float = 0.01,
) -> LicenceModel:
    """Train on paragraphs labelled with ``family``, sampling the first ``max_examples`` in order of text hash.

    A calibration model is fitted with a fifth of the ``wording`` values held out, or of the texts if that column is
    absent. The held-out set selects the temperature with the lowest log loss, and the probability threshold at which at
    most ``false_alarm_rate`` of unknown paragraphs are assigned a family. The final model is fitted on the full sample.

    Examples containing a null are ignored. Training needs examples of both ``unknown`` and at least one other family.
    Otherwise, for instance with an empty table, the returned model detects nothing.
    """
    spark = examples.sparkSession
    split_key = F.col("wording" if "wording" in examples.columns else "text")
    sample = examples.select(
        "family", "text", (F.pmod(F.hash(split_key), F.lit(5)) == 0).alias("held_out")
    ).dropna()
    sample = sample.orderBy(F.xxhash64("text"), "family", "held_out").limit(
        max_examples
    )
    features = F.filter(
        _ngrams(_tokenise(_normalise_text(F.col("text")))),
        lambda ngram: ~F.forall(
            F.split(ngram, " "), lambda word: word.isin(*COMMON_WORDS)
        ),
    )
    with Scratch(spark, "licence-model") as scratch:
        sample = scratch.store(
            sample.select("family", features.alias("features"), "held_out")
        )
        has_training_rows = dict(
            sample.groupBy("family").agg(F.bool_or(~F.col("held_out"))).collect()
        )
        if UNKNOWN not in has_training_rows or len(has_training_rows) < 2:
            return LicenceModel([UNKNOWN], LinearModel([0.0], {}), {})
        families = [UNKNOWN, *sorted(has_training_rows.keys() - {UNKNOWN})]
        sample = sample.withColumn(
            "label", F.array_position(F.lit(families), F.col("family")).cast("int") - 1
        )
        model = LicenceModel(
            families, _fit(sample), _template_trigrams(spark, templates)
        )
        if not all(has_training_rows.values()):
            return model
        logits = _logits(F.col("features"), _fit(sample.filter(~F.col("held_out"))))
        scored = scratch.store(
            sample.filter("held_out").select("label", logits.alias("logits"))
        )
        return _calibrate(model, scored, false_alarm_rate)


def _fit(examples: DataFrame) -> LinearModel:
    return fit_logistic(examples, penalty=3e-4, l1_share=0.5)


def _template_trigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> dict[str, list[dict]]:
    rows = [asdict(template) for template in templates]
    templates_df = literal_table(
        spark, rows, "family: string, text: string, cites: array<string>, weak: boolean"
    )
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(f"{_TERM}|[{re.escape(_MARKS)}]"), F.lit(0)
    )
    by_family = defaultdict(list)
    for row in templates_df.withColumn(
        "triples", F.array_distinct(word_ngrams(tokens, 3))
    ).collect():
        by_family[row.family].append(
            {"triples": row.triples, "cites": row.cites, "weak": row.weak}
        )
    return dict(by_family)


def _calibrate(
    model: LicenceModel, held_out: DataFrame, false_alarm_rate: float
) -> LicenceModel:
    """Fit the temperature, then the probability threshold, to the ``logits`` and ``label`` of held-out examples."""
    grid = held_out.select(
        "*", F.explode(F.lit(list(_TEMPERATURES))).alias("temperature")
    )
    grid = grid.withColumn("shares", _softmax(F.col("logits"), F.col("temperature")))
    max_family_prob = F.array_max(F.slice("shares", 2, len(model.families)))
    metrics = grid.groupBy("temperature").agg(
        F.avg(-F.log(F.col("shares")[F.col("label")] + 1e-12)).alias("loss"),
        F.percentile(
            F.when(F.col("label") == 0, max_family_prob), 1 - false_alarm_rate
        ).alias("alarming"),
    )
    best = metrics.orderBy("loss", "temperature").first()
    return (
        replace(
            model, temperature=best.temperature, min_probability=best.alarming or 0.5
        )
        if best
        else model
    )


def _normalise_text(text: Column) -> Column:
    """Lower-case the text, standardise the spelling of "license", and remove negated clauses."""
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        f"(?s){_DENIAL}",
        " ",
    )


def _tokenise(normalised: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(normalised, _NUMBER, " "), F.lit(_TERM), F.lit(0)
    )


def _trigrams(normalised: Column) -> Column:
    """Return the text's word trigrams, plus per-line trigrams with markers for line boundaries and version numbers."""

    def line_trigrams(line: Column) -> Column:
        return word_ngrams(
            F.concat(
                F.lit([LINE_START]),
                F.regexp_extract_all(line, pattern, 0),
                F.lit([LINE_END]),
            ),
            3,
        )

    pattern = F.lit(f"{_TERM}|{VERSION}")
    masked = F.regexp_replace(
        F.replace(normalised, F.lit(VERSION), F.lit(" ")), _NUMBER, f" {VERSION} "
    )
    return F.concat(
        word_ngrams(_tokenise(normalised), 3),
        F.flatten(F.transform(F.split(masked, "\n"), line_trigrams)),
    )


def _ngrams(tokens: Column) -> Column:
    return let(
        tokens, lambda unigrams: F.array_union(unigrams, word_ngrams(unigrams, 2))
    )


def _logits(ngrams: Column, linear: LinearModel) -> Column:
    """Add the weights of in-vocabulary n-grams to the intercepts. A set membership filter avoids slow map lookups."""
    weights = nested_literal(linear.weights, "map<string, array<double>>")
    return F.aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(*linear.weights)),
        nested_literal(linear.intercepts, "array<double>"),
        lambda acc, ngram: F.zip_with(
            acc, weights[ngram], lambda left, right: left + right
        ),
    )


def _softmax(logits: Column, temperature: Column | float) -> Column:
    def exponentiate(values: Column) -> Column:
        return F.transform(
            values, lambda logit: F.exp((logit - F.array_max(values)) / temperature)
        )

    def normalise(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(exps, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalise)


def _closest_template(trigrams: Column, templates: Column) -> Column:
    """Return the best template match by trigram containment, breaking ties by ``strong`` and then by ``cites``."""

    def score_template(template: Column) -> Column:
        containment = F.try_divide(
            F.size(F.array_intersect(trigrams, template["triples"])),
            F.size(template["triples"]),
        )
        is_strong = ~template["weak"]
        cites = template["cites"]
        return F.struct(
            containment.alias("similarity"),
            is_strong.alias("strong"),
            cites.alias("cites"),
        )

    return F.array_max(F.transform(templates, score_template))


def _classify_paragraph(
    paragraph: Column, paragraph_no: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Classify a paragraph and compare it with its family's templates. Return null for unknown paragraphs."""
    templates = nested_literal(
        [model.templates.get(family, []) for family in model.families],
        "array<array<struct<triples: array<string>, cites: array<string>, weak: boolean>>>",
    )

    def build_finding(label: Column, probability: Column, closest: Column) -> Column:
        similarity = F.coalesce(closest["similarity"], F.lit(0.0))
        return F.struct(
            paragraph_no.alias("paragraph_no"),
            F.lit(model.families)[label].alias("family"),
            probability.alias("probability"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
            closest["strong"].alias("strong"),
            closest["cites"].alias("cites"),
        )

    def classify(normalised: Column) -> Column:
        def predict(probabilities: Column) -> Column:
            probability = F.array_max(probabilities)
            label = F.array_position(probabilities, probability).cast("int") - 1
            closest = let(
                _trigrams(normalised),
                lambda trigrams: _closest_template(trigrams, templates[label]),
            )
            finding = let(
                closest, lambda match: build_finding(label, probability, match)
            )
            return F.when((label > 0) & (probability >= model.min_probability), finding)

        return let(
            _softmax(
                _logits(_ngrams(_tokenise(normalised)), model.linear), model.temperature
            ),
            predict,
        )

    # Prefilter on keywords: every feature contains one, and a paragraph without features is unknown.
    keywords = {
        word for ngram in model.linear.weights for word in ngram.split(" ")
    } - COMMON_WORDS
    raw_tokens = F.regexp_extract_all(F.lower(paragraph), F.lit(_TERM), F.lit(0))
    spellings = keywords | {
        word.replace("licens", "licenc").replace("gpl", "gplv") for word in keywords
    }
    return F.when(
        F.exists(raw_tokens, lambda word: word.isin(*spellings)),
        let(_normalise_text(paragraph), classify),
    )


def _resolve_licences(confirmed: Column) -> Column:
    """Return a document's confirmed families, excluding those only cited by a full licence text in the document."""
    full_text_findings = F.filter(
        confirmed, lambda finding: F.size(finding["cites"]) > 0
    )
    only_cited = F.array_except(
        F.flatten(full_text_findings["cites"]), full_text_findings["family"]
    )
    strong_findings = F.filter(confirmed, lambda finding: finding["strong"])
    selected_findings = F.when(F.size(strong_findings) > 0, strong_findings).otherwise(
        confirmed
    )
    return F.sort_array(F.array_except(selected_findings["family"], only_cited))


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.9
) -> DataFrame:
    """Add ``findings`` and ``licences`` columns, replacing any existing columns with those names.

    Each finding describes a paragraph assigned to a family: ``paragraph_no`` (zero-based), ``family``, ``probability``,
    ``similarity`` (the highest fraction of a template's word trigrams found in the paragraph), ``confirmed`` (whether
    that reaches ``min_similarity``), and the matched template's ``strong`` and ``cites``. ``licences`` lists the
    confirmed families, sorted. It excludes families that are only cited, and weak matches if there is a strong one.
    Each paragraph gets one family, with ties going to the first by name.

    Each row's result depends only on its full ``text``, of any length, so duplicate rows get identical results. Null
    and empty texts produce empty arrays, and an empty table produces no rows.
    """
    findings = F.transform(
        F.split(F.coalesce("text", F.lit("")), _PARAGRAPH_END),
        lambda paragraph, paragraph_no: _classify_paragraph(
            paragraph, paragraph_no, model, min_similarity
        ),
    )
    scanned = docs.withColumn("findings", F.array_compact(findings))
    return scanned.withColumn(
        "licences",
        let(
            F.filter("findings", lambda finding: finding["confirmed"]),
            _resolve_licences,
        ),
    )
