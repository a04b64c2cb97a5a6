"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or directory, from ``data_dir`` on any file system that Spark can access.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
    (item_id, text), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn,
    role, text).
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
