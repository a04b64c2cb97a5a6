"""Document quality scoring with a supervised subword classifier.

The model is trained on a bounded sample of the labelled documents. Scoring reads the full text of every document in a
single pass, without a shuffle.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.llm import subwords
from railwatch.llm.staging import literal_table, deduplicate_by_key
from railwatch.llm.subwords import SubwordModel, SubwordSettings


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_bytes: int = 16 * 2**20,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train a binary classifier on the texts in ``docs``, using the 0/1 ``quality`` per ``doc_id`` in ``labels``.

    The training sample is collected to the driver. It takes labelled documents in id hash order, up to
    ``max_examples`` full texts and ``max_bytes`` in total. Texts larger than ``max_bytes // 16`` are excluded.
    Null labels and ids are ignored, conflicting labels resolve to 0, and null text is treated as empty. With no
    training examples, the model scores every text 0.5.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    doc_sizes = texts.select("doc_id", F.length("text").alias("n_bytes")).filter(
        F.col("n_bytes") <= max_bytes // 16
    )
    rows = (
        doc_sizes.join(doc_labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .take(max_examples)
    )
    totals = accumulate(row.n_bytes for row in rows)
    label_by_id = {
        row.doc_id: int(row.quality)
        for row, total in zip(rows, totals, strict=True)
        if total <= max_bytes
    }
    sample_ids = literal_table(
        docs.sparkSession,
        [{"doc_id": doc_id} for doc_id in label_by_id],
        "doc_id: long",
    )
    sample = sorted(
        texts.join(F.broadcast(sample_ids), "doc_id", "left_semi").collect(),
        key=lambda row: row.doc_id,
    )
    return subwords.train(
        [bytes(row.text) for row in sample],
        [label_by_id[row.doc_id] for row in sample],
        2,
        settings,
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability that ``text`` has quality 1.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. Null text is
    treated as empty. The model is broadcast; its size is fixed by its settings.
    """
    logits = docs.sparkSession.sparkContext.broadcast(model.bucket_logits())
    settings = model.settings

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = (
            subwords.class_probabilities(text.as_py() or b"", logits.value, settings)[1]
            for text in texts
        )
        return pa.array(scores, pa.float64())

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters on the score.
    return docs.withColumn(
        "score", score.asNondeterministic()(F.col("text").cast("binary"))
    )
