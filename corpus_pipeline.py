"""Build a training mix from raw documents: quality filtering, line and near-duplicate removal, decontamination, mixing.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared folder, so
losing an executor recomputes at most part of one stage. Every stage processes texts without truncation, drops extra
columns regardless of their names, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm import (
    decontamination,
    jaccard_join,
    line_templates,
    mixing,
    quality,
    queries,
)
from railwatch.llm.tables import read_table
from railwatch.sources.folders import CheckpointChain, releasing_materialized

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Without labels, all are kept.

    Rows are scored on their full text only, with null treated as empty, so duplicate rows and null ids may remain.
    """
    scored_df = quality.score_quality(
        docs, queries.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and any documents left blank as a result.

    Texts that were already null or blank are kept. From this stage on, rows with a null id are dropped and rows are
    deduplicated by id, keeping the text that sorts last.
    """
    cleaned_df = line_templates.drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS))
    changed = F.col("n_lines_dropped") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return (
        cleaned_df.filter(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Texts without words are deduplicated by exact match only. Null texts are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources according to their weights and return document chunks, by shard and in training order.

    Null and empty texts produce no chunks, very long texts produce many, and a null source counts as a separate source.
    """
    sizes_df = mixing.document_sizes(docs)
    chunks_df = mixing.plan_mix(sizes_df, queries.compute_source_targets(sizes_df))
    return mixing.materialise_mix(
        docs.select("doc_id", "text", "lang", "source"), chunks_df
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's checkpoint is retained."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain("corpus")
    for _, stage in STAGES:
        with releasing_materialized():
            docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs
