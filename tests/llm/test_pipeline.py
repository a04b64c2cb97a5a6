"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

import random
from pathlib import Path

import corpus_pipeline
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Share this page with your friends today"


def write_folder(spark, data_dir, docs, labels, items):
    rows = [
        (doc_id, text, None, (None, "a", "b")[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in docs
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "n_lines_dropped",
        "class_id",
        "shard",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = {n: generate_text(rng, 120) for n in range(60)} | {
        60: generate_text(rng, 30_000)
    }
    benchmark_text = generate_text(rng, 15)
    docs = [
        (n, f"{text}\n{FOOTER}" if n < 20 else text) for n, text in clean_texts.items()
    ]
    # Inject corrupted texts, a footer-only document, an exact duplicate, a near-duplicate and a leaked benchmark item.
    docs += [(n, generate_text(rng, 120).replace(" ", " | ")) for n in range(100, 130)]
    docs += [
        (200, FOOTER),
        (201, clean_texts[30]),
        (202, f"{clean_texts[31]} ba be"),
        (203, f"{generate_text(rng, 99)} {benchmark_text}"),
    ]
    labels = [(n, 1) for n in [*clean_texts, *range(200, 204)]] + [
        (n, 0) for n in range(100, 125)
    ]
    data_dir = write_folder(
        spark, tmp_path, docs + make_edge_case_rows(300), labels, [(1, benchmark_text)]
    )

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for stage_no, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        input_ids = {row.doc_id for row in docs_df.filter("doc_id < 300").collect()}
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/stage{stage_no}")
        docs_df = spark.read.parquet(f"{data_dir}/stage{stage_no}")
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        removed_ids_by_stage.append(
            input_ids - {row.doc_id for row in docs_df.collect()}
        )
    assert removed_ids_by_stage == [set(range(100, 130)), {200}, {201, 202}, {203}]
    remaining_docs = {
        row.doc_id: (row.text, row.n_chars)
        for row in docs_df.filter("doc_id < 300").collect()
    }
    assert remaining_docs == {
        n: (text, len(text)) for n, text in (clean_texts | {0: docs[0][1]}).items()
    }

    n_words = sum(len((row.text or "").split()) for row in docs_df.collect())
    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect()
    assert abs(sum(len(row.text.split()) for row in mixed_rows) - 1.5 * n_words) <= 2


def test_run_on_empty_tables_returns_no_rows_and_cleans_up_intermediate_files(
    spark, tmp_path
):
    data_dir = write_folder(spark, tmp_path, [], [], [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["corpus"]
