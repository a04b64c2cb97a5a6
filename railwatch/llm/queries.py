"""Ready-to-run corpus jobs. Each applies one operator to a full table in a data directory and reports per row."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm import (
    chat,
    decontamination,
    jaccard_join,
    licence_notices,
    licences,
    line_templates,
    mixing,
    neighbours,
    prefix_trie,
    quality,
    secret_scan,
    substrings,
    url_filter,
)
from railwatch.llm.digests import sha256_of_ids, sha256_of_parts
from railwatch.llm.staging import broadcast_if_small, with_row_number
from railwatch.llm.subwords import SubwordModel
from railwatch.llm.tables import read_table
from railwatch.llm.url_filter import Rule
from railwatch.operators.joins import join_null_safe

# Minimum score to accept a document. Dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3

# Weights are assigned round-robin by source name. The total budget is 150% of all words, capped at two epochs.
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2

# Default URL allow/block rules. The longest match takes precedence.
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Report the full match for generic rules, so an assignment's span includes the key name that triggered it.
SECRET_RULES = (
    *(replace(rule, whole_match=True) for rule in secret_scan.GENERIC_RULES),
    *secret_scan.FORMAT_RULES,
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and report the matching benchmark items.

    The last two columns also include near matches with one inserted word.
    """
    report = decontamination.contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        slop=1,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("exact_item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        F.col("n_exact").alias("n_hit"),
        F.size("exact_item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_exact") > 0).alias("contaminated"),
        report["n_hit"].alias("n_near_hit"),
        F.size("item_ids").cast("long").alias("n_near_items"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train the quality model on the labels outside the holdout set."""
    return quality.train_quality_model(
        docs, labels.filter(~is_held_out(F.col("doc_id")))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in ten or more documents, and return each document's cleaned text."""
    cleaned = line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "n_lines_dropped", "text")


def compute_source_targets(sizes: DataFrame) -> DataFrame:
    """Assign the default weights to sources in name order, nulls last, and compute each source's target size."""
    sources = with_row_number(
        sizes.select("source").distinct(), "place", F.asc_nulls_last("source")
    )
    weights = sources.withColumn(
        "weight", F.lit(list(SOURCE_WEIGHTS))[F.col("place") % len(SOURCE_WEIGHTS)]
    )
    return mixing.source_targets(sizes, weights, TOTAL_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the number of words sampled from each document."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_source_targets(sizes)
    sampled_words = (
        mixing.plan_mix(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("taken"))
    )
    report = join_null_safe(sizes, broadcast_if_small(targets), ["source"]).join(
        sampled_words, "doc_id", "left"
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document, and report their licence families and matching paragraphs."""
    model = licences.train_licence_model(
        licences.generate_notice_examples(spark), licence_notices.notice_templates()
    )
    return licences.scan_licences(
        read_table(spark, data_dir, "documents"), model
    ).select("doc_id", "licences", "findings")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the default rules, falling back to a model trained on the seed examples."""
    model = url_filter.train_url_model(url_filter.seed_url_examples(spark))
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, model
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus, keeping first occurrences, and report per-document stats."""
    cleaned = substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a five-word shingle Jaccard similarity of at least 0.8."""
    clusters = jaccard_join.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "n_links")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the top 20 neighbours by inner product for every twentieth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash each conversation's turns and loss text."""
    parts = chat.format_chats(conversations).withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "masked": chat.extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.col("masked").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "status",
    )
    return sha256_of_parts(
        parsed, ["conv_id", "status"], "part", ["turns_sha256", "loss_sha256"]
    )


def shared_prefixes(
    turns: DataFrame, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Report every node of the conversation prefix trie, with a hash of the ids of the conversations that end there.

    Token savings assume one token per UTF-8 byte.
    """
    trie = prefix_trie.build_trie(turns, extra_turns)
    end_hashes = sha256_of_ids(
        trie.endings.toDF("member", "conv_id", "depth"), ["conv_id", "depth"], "member"
    )
    nodes = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens").join(
        end_hashes, ["conv_id", "depth"], "left"
    )
    return nodes.withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))
    ).drop("sha256")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the generic rule findings."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), SECRET_RULES
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
