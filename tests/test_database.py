"""Tests that JDBC loads are atomic and idempotent under failure, using Derby embedded in the test JVM."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.sources.database import JdbcTable, Transaction
from railwatch.sources.topics import FolderTopic
from railwatch.streaming.payment_job import JobOutputs, start_payment_job
from railwatch.streaming.queries import Run
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message, window

# The table has no primary key, so the duplicate row must be preserved.
WINDOWS = [*(window(at(10 * i), i, 0) for i in range(6)), window(at(0), 0, 0)]


@pytest.fixture
def table(spark, tmp_path):
    jdbc_table = JdbcTable(
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "payment_metrics",
        schemas.METRICS,
    )
    jdbc_table.create(spark)
    return jdbc_table


@pytest.fixture
def rows(spark):
    return create_df(spark, WINDOWS, schemas.METRICS)


def count_staged_rows(spark, table) -> int:
    return spark.read.jdbc(table.url, table.staging).count()


def assert_stored_once(spark, table):
    assert_rows(table.read(spark), [row.values() for row in WINDOWS])
    assert_rows(
        table.loads(spark).select("load_name", "row_count"), [("batch-1", len(WINDOWS))]
    )
    assert count_staged_rows(spark, table) == 0


def test_repeated_load_is_idempotent(spark, table, rows):
    assert not table.holds(spark, "batch-1")
    for _ in range(2):
        table.append(rows, "batch-1")
    assert_stored_once(spark, table)


def test_partial_write_is_not_visible_and_retry_creates_no_duplicates(
    spark, table, rows, monkeypatch
):
    original_write = JdbcTable._write

    def fail_mid_write(self, df, name, mode):
        original_write(self, df.filter(F.col("success_count") < 3), name, mode)
        original_write(
            self,
            df.withColumn(
                "failed_count", F.raise_error("made-up failure").cast("long")
            ),
            name,
            mode,
        )

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up failure"
    ):
        patch.setattr(JdbcTable, "_write", fail_mid_write)
        table.append(rows, "batch-1")
    assert (table.read(spark).count(), count_staged_rows(spark, table)) == (0, 4)
    table.append(rows, "batch-1")
    assert_stored_once(spark, table)


@pytest.mark.parametrize("statement", ["INSERT INTO payment_metrics (", "DELETE"])
def test_transaction_rolls_back_on_failure(spark, table, rows, monkeypatch, statement):
    original_execute = Transaction.execute

    def execute_and_fail(self, sql):
        affected_rows = original_execute(self, sql)
        if sql.startswith(statement):
            raise ConnectionError("made-up failure")
        return affected_rows

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "execute", execute_and_fail)
        table.append(rows, "batch-1")
    assert table.read(spark).count() == table.loads(spark).count() == 0
    table.append(rows, "batch-1")
    assert_stored_once(spark, table)


def test_task_retry_creates_no_duplicates(spark, table, rows, monkeypatch):
    original_write = JdbcTable._write

    def simulate_task_retry(self, df, name, mode):
        monkeypatch.setattr(JdbcTable, "_write", original_write)
        original_write(
            self, df.union(df.filter(F.col("success_count") == 5)), name, mode
        )

    monkeypatch.setattr(JdbcTable, "_write", simulate_task_retry)
    table.append(rows, "batch-1")
    assert_stored_once(spark, table)


def test_only_one_writer_commits_when_both_find_load_missing(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(JdbcTable, "holds", lambda *_: False)
    table.append(rows, "batch-1")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(rows, "batch-1")
    assert_rows(table.read(spark), [row.values() for row in WINDOWS])


def test_append_succeeds_and_clears_staging_when_concurrent_writer_commits_first(
    spark, table, rows, monkeypatch
):
    original_write = JdbcTable._write

    def write_after_concurrent_commit(self, df, name, mode):
        monkeypatch.setattr(JdbcTable, "_write", original_write)
        table.append(rows, "batch-1")
        original_write(self, df, name, mode)

    monkeypatch.setattr(JdbcTable, "_write", write_after_concurrent_commit)
    table.append(rows, "batch-1")
    assert_stored_once(spark, table)


def test_append_to_preexisting_table_creates_load_ledger_and_preserves_rows(
    spark, tmp_path, rows
):
    table = JdbcTable(
        f"jdbc:derby:memory:{tmp_path.name};create=true", "older", schemas.METRICS
    )
    rows.write.jdbc(table.url, table.name)
    table.append(rows, "batch-1")
    assert table.read(spark).count() == 2 * len(WINDOWS)


def test_payment_job_restart_after_post_write_crash_creates_no_duplicates(
    spark, tmp_path, table
):
    class CrashAfterWriteTable(JdbcTable):
        def append(self, df, load=None):
            super().append(df, load)
            raise OSError("made-up crash")

    topic = FolderTopic(f"{tmp_path}/topic")
    run = Run(f"{tmp_path}/checkpoint")
    topic.publish(
        create_df(
            spark,
            map(payment_message, [payment(1), payment(11), payment(25)]),
            schemas.MESSAGES,
        )
    )
    failing_outputs = JobOutputs(
        metrics=CrashAfterWriteTable(table.url, table.name, table.schema)
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_payment_job(spark, topic, failing_outputs, run).awaitTermination()
    start_payment_job(spark, topic, JobOutputs(metrics=table), run).awaitTermination()
    assert_rows(table.read(spark).select("window_start"), [(at(0),), (at(10),)])
