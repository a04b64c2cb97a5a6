"""Tests for date-partitioned tables: compaction of completed days, idempotent loads and catalog access."""

import os
import time
import uuid
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from railwatch import schemas
from railwatch.sources.dated import DatedTable
from railwatch.sources.folders import Folder
from railwatch.sources.named import MetricsStore, NamedTable
from railwatch.sources.topics import FolderTopic
from railwatch.streaming.payment_job import JobOutputs, start_payment_job
from railwatch.streaming.queries import Run
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message, window

DAY = 86_400
GRACE = timedelta(hours=1)

# Two loads spanning three date partitions and the null partition, including one duplicate row.
LOADS = {
    "first": [
        window(at(0), 1, 0),
        window(at(0), 1, 0),
        window(at(DAY), 2, 0),
        dict.fromkeys(schemas.METRICS.names),
    ],
    "second": [
        window(at(10), 3, 1),
        window(at(DAY + 10), 0, 0),
        window(at(2 * DAY), 5, None),
    ],
}
ALL_ROWS = [tuple(row.values()) for rows in LOADS.values() for row in rows]


def populate_table(spark, table):
    table.create(spark)
    for load_id, rows in LOADS.items():
        table.append(create_df(spark, rows, schemas.METRICS).coalesce(1), load_id)


def data_files(path, day="*") -> list[Path]:
    return sorted(Path(path).glob(f"day={day}/load=*/*.parquet"))


def expire_grace_period(path):
    expired_time = time.time() - 2 * GRACE.total_seconds()
    for manifest in Path(path).glob("day=*/_merges/*"):
        os.utime(manifest, (expired_time, expired_time))


@pytest.fixture
def files(tmp_path):
    return DatedTable(f"{tmp_path}/metrics", schemas.METRICS, "window_start")


@pytest.fixture
def store(files):
    return MetricsStore(f"metrics_{uuid.uuid4().hex}", files)


class FaultInjector:
    """Raises on the n-th call across the patched methods, before that call has any effect."""

    def __init__(self, monkeypatch, *methods):
        self.calls_left = None
        for owner, name in methods:
            monkeypatch.setattr(owner, name, self._failing(getattr(owner, name)))

    def _failing(self, method):
        def wrapper(*args):
            if self.calls_left is not None:
                self.calls_left -= 1
                if self.calls_left < 0:
                    self.calls_left = None
                    raise InterruptedError("made-up crash")
            return method(*args)

        return wrapper

    def interrupts(self, action, after_calls: int) -> bool:
        self.calls_left = after_calls
        try:
            action()
        except InterruptedError:
            return True
        self.calls_left = None
        return False


def test_compacts_500_loads_into_few_files_and_still_skips_replayed_loads(spark, files):
    loads = {
        f"batch-{n}": [window(at(10 * n), n, 1, bank) for bank in "AB"]
        for n in range(500)
    }
    for load_id, rows in loads.items():
        (folder := Path(files.path, f"day=2025-03-10/load={load_id}")).mkdir(
            parents=True
        )
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schemas.METRICS)),
            folder / "part-0.parquet",
        )

    assert files.compact(spark, before=date(2025, 3, 11), rows_per_file=400) == [
        "2025-03-10"
    ]
    compacted_files = data_files(files.path)
    assert 1 <= len(compacted_files) <= 3
    assert len(data_files(f"{files.path}/_replaced")) == 500

    files.append(create_df(spark, loads["batch-7"], schemas.METRICS), "batch-7")
    assert data_files(files.path) == compacted_files
    assert_rows(
        files.read(spark),
        [tuple(row.values()) for rows in loads.values() for row in rows],
    )
    assert spark.read.parquet(files.path).count() == 1000


def test_compacts_only_completed_partitions_with_new_loads(spark, files):
    populate_table(spark, files)
    untouched_files = data_files(files.path, "2025-03-12") + data_files(
        files.path, "__*"
    )
    assert files.compact(spark) == ["2025-03-10", "2025-03-11"]
    files_after = data_files(files.path)
    assert len(files_after) == 4 and set(untouched_files) < set(files_after)
    assert files.compact(spark) == [] and data_files(files.path) == files_after

    late_row = window(at(20), 7, 7)
    files.append(create_df(spark, [late_row], schemas.METRICS), "backfill")
    assert_rows(files.read(spark), [*ALL_ROWS, late_row.values()])
    assert files.compact(spark) == ["2025-03-10"]
    populate_table(spark, files)
    assert len(data_files(files.path, "2025-03-10")) == 1
    assert_rows(files.read(spark), [*ALL_ROWS, late_row.values()])
    assert files.read_days(spark, date(2025, 3, 11), date(2025, 3, 31)).count() == 3


def test_compaction_distributes_duplicate_rows_across_files(spark, files):
    files.append(
        create_df(
            spark,
            [window(at(0), 1, 0)] * 8000 + [window(at(DAY), 1, 0)],
            schemas.METRICS,
        )
    )
    files.compact(spark, rows_per_file=500)
    row_counts = [
        pq.read_metadata(file).num_rows for file in data_files(files.path, "2025-03-10")
    ]
    assert (
        sum(row_counts) == 8000 and len(row_counts) <= 16 and max(row_counts) < 8000 / 3
    )


def test_compaction_preserves_concurrent_append(spark, files, monkeypatch):
    populate_table(spark, files)
    late_row = window(at(20), 7, 7)
    write_text = Folder.write_text

    def append_before_write(folder, text):
        files.append(create_df(spark, [late_row], schemas.METRICS), "meanwhile")
        write_text(folder, text)

    monkeypatch.setattr(Folder, "write_text", append_before_write)
    files.compact(spark)
    assert_rows(files.read(spark), [*ALL_ROWS, late_row.values()])


def test_compaction_interrupted_at_any_step_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    injector = FaultInjector(
        monkeypatch,
        (Folder, "rename"),
        (NamedTable, "_point_at_once"),
        (NamedTable, "_partition"),
    )
    for step in count():
        files = DatedTable(f"{tmp_path}/{step}", schemas.METRICS, "window_start")
        table = NamedTable(f"metrics_{uuid.uuid4().hex}", files)
        populate_table(spark, table)
        if not injector.interrupts(
            lambda: table.compact(spark, before=date(2025, 3, 11)), step
        ):
            break
        assert_rows(table.read(spark).union(files.read(spark)), ALL_ROWS * 2)
        table.compact(spark, before=date(2025, 3, 11))
        assert_rows(table.read(spark), ALL_ROWS)
        assert len(data_files(files.path, "2025-03-10")) == 1
    assert step >= 8


def test_load_interrupted_between_partitions_is_not_visible_until_retried(
    spark, store, monkeypatch
):
    injector = FaultInjector(monkeypatch, (Folder, "rename"))
    store.create(spark)
    metrics_df = create_df(spark, LOADS["second"], schemas.METRICS)
    assert injector.interrupts(
        lambda: store.append(metrics_df, "second"), after_calls=3
    )
    assert len(data_files(store.files.path)) == 2
    assert store.compact(spark) == []
    assert store.read(spark).count() == store.files.read(spark).count() == 0
    populate_table(spark, store)
    assert_rows(store.read(spark), ALL_ROWS)
    assert_rows(store.files.read(spark), ALL_ROWS)


def test_other_session_sees_appends_and_compactions_through_catalog(spark, store):
    reader_session = spark.newSession()
    store.create(spark)
    assert reader_session.table(store.report_view).count() == 0
    populate_table(spark, store)
    pre_compaction_df = reader_session.table(store.name).select(schemas.METRICS.names)
    assert reader_session.table(store.name).count() == len(ALL_ROWS)
    store.compact(spark)
    populate_table(spark, store)
    assert_rows(pre_compaction_df, ALL_ROWS)
    rates_df = reader_session.sql(f"SELECT failure_rate FROM {store.report_view}")
    assert_rows(rates_df, [(0.0,), (0.0,), (0.0,), (0.25,), (None,), (None,), (None,)])
    assert_rows(
        reader_session.table(store.alerts_view),
        [("A", at(20), 0.25, date(2025, 3, 10))],
    )


def test_files_listed_before_compaction_stay_readable_during_grace_period(spark, store):
    populate_table(spark, store)
    pre_compaction_df = store.files.read(spark)
    assert store.compact(spark, grace=GRACE) == ["2025-03-10", "2025-03-11"]
    assert store.compact(spark, grace=GRACE) == []
    populate_table(spark, store)
    assert_rows(
        pre_compaction_df.union(store.read(spark)).union(store.files.read(spark)),
        ALL_ROWS * 3,
    )

    expire_grace_period(store.files.path)
    assert store.compact(spark, grace=GRACE) == []
    assert len(data_files(store.files.path, "2025-03-10")) == 1
    assert_rows(store.read(spark), ALL_ROWS)


def test_each_compaction_has_its_own_grace_period(spark, files):
    populate_table(spark, files)
    files.compact(spark, grace=GRACE)
    expire_grace_period(files.path)
    late_row = window(at(20), 7, 7)
    files.append(create_df(spark, [late_row], schemas.METRICS), "backfill")
    between_compactions_df = files.read(spark)
    assert files.compact(spark, grace=GRACE) == ["2025-03-10"]
    replaced_loads = {
        file.parent.name for file in data_files(f"{files.path}/_replaced", "2025-03-10")
    }
    assert replaced_loads == {"load=first", "load=second"}
    assert_rows(
        between_compactions_df.union(files.read(spark)),
        [*ALL_ROWS, tuple(late_row.values())] * 2,
    )


def test_date_filter_prunes_partitions(spark, store):
    populate_table(spark, store)
    store.compact(spark)
    for file in set(data_files(store.files.path)) - set(
        data_files(store.files.path, "2025-03-11")
    ):
        file.write_bytes(b"deliberately corrupted for the test")
    single_day_sql = f"SELECT success_count FROM {store.report_view} WHERE window_date = '2025-03-11'"
    assert_rows(spark.newSession().sql(single_day_sql), [(2,), (0,)])


def test_registers_external_table_from_existing_files(spark, store):
    populate_table(spark, store.files)
    store.files.merge_days(spark)
    store.create(spark)
    assert_rows(store.read(spark), ALL_ROWS)
    spark.sql(f"DROP TABLE {store.name}")
    assert_rows(store.files.read(spark), ALL_ROWS)


def test_supports_extreme_dates_and_special_characters_in_paths(spark, tmp_path):
    table = NamedTable(
        f"metrics_{uuid.uuid4().hex}",
        DatedTable(f"{tmp_path}/o'dd name", schemas.METRICS),
    )
    rows = [window(datetime(year, 1, 1), 1, 0) for year in (1, 1582, 9999)]
    table.create(spark)
    table.append(create_df(spark, rows, schemas.METRICS))
    assert table.compact(spark) == ["0001-01-01", "1582-01-01"]
    assert_rows(table.read(spark), [row.values() for row in rows])


def test_raises_on_table_name_conflict_or_missing_folder(spark, store, tmp_path):
    store.create(spark)
    with pytest.raises(ValueError, match="is taken"):
        MetricsStore(
            store.name, DatedTable(f"{tmp_path}/other", schemas.METRICS)
        ).create(spark)
    with pytest.raises(FileNotFoundError):
        DatedTable(f"{tmp_path}/absent", schemas.METRICS).read(spark)


def test_payment_job_writes_to_catalog_table(spark, store, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(
        create_df(
            spark,
            map(payment_message, [payment(1, "FAILED"), payment(20)]),
            schemas.MESSAGES,
        )
    )
    start_payment_job(
        spark, topic, JobOutputs(metrics=store), Run(f"{tmp_path}/checkpoint")
    ).awaitTermination()
    assert_rows(
        spark.newSession().table(store.alerts_view),
        [("A", at(10), 1.0, date(2025, 3, 10))],
    )
