"""Tests for tables, topics, exports and table maintenance jobs."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from railwatch import schemas
from railwatch.functions.timestamps import month_of
from railwatch.operators import joins, payment_states, volumes
from railwatch.operators.messages import encode_alerts
from railwatch.plans import core, quality, upkeep
from railwatch.plans.core_sql import METRICS_TABLE_APPEND_SQL
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.database import JdbcTable
from railwatch.sources.exports import CsvExport
from railwatch.sources.folders import Folder, materialize, working_folder
from railwatch.sources.keyed import KeyedTable
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    deduplicate_retries,
)
from railwatch.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import at, create_df, payment, payment_message, window, write_tables

EDGE_CASE_WINDOWS = [
    window(at(0), 1, 2),
    window(at(0), 1, 2),
    window(
        datetime(2025, 3, 9, 2, 30, 0, 123_456), None, -1, " Zö'\"", total_amount=None
    ),
    dict.fromkeys(schemas.METRICS.names),
]


def list_files(folder) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@pytest.fixture(params=["folder", "database"])
def metrics_table(request, tmp_path):
    if request.param == "folder":
        return FolderTable(f"{tmp_path}/metrics", schemas.METRICS)
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    return JdbcTable(url, "payment_metrics", schemas.METRICS, connections=3)


def test_create_is_idempotent_and_appends_accumulate(spark, metrics_table):
    metrics_df = create_df(spark, EDGE_CASE_WINDOWS, schemas.METRICS)
    metrics_table.create(spark)
    assert metrics_table.read(spark).count() == 0
    metrics_table.append(metrics_df)
    metrics_table.create(spark)
    metrics_table.append(
        metrics_df.select(*reversed(metrics_df.columns), F.lit(1).alias("extra"))
    )
    assert metrics_table.read(spark).dtypes == metrics_df.dtypes
    assert_rows(metrics_table.read(spark), metrics_df.collect() * 2)


def test_appends_new_windows_on_each_table_backend(spark, data_root, metrics_table):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        core.metrics_table_append(spark, data_dir, metrics_table),
        METRICS_TABLE_APPEND_SQL,
        data_dir,
    )


def test_append_rejects_missing_column(spark, metrics_table):
    with pytest.raises(AnalysisException, match="total_amount"):
        metrics_table.append(
            create_df(spark, EDGE_CASE_WINDOWS, schemas.METRICS).drop("total_amount")
        )


def test_append_is_atomic_and_idempotent_per_load(spark, tmp_path):
    table = FolderTable(str(tmp_path), schemas.METRICS)
    metrics_df = create_df(spark, EDGE_CASE_WINDOWS, schemas.METRICS)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(
            metrics_df.withColumn(
                "failed_count", F.raise_error("made-up failure").cast("long")
            ),
            "first",
        )
    assert table.read(spark).count() == 0
    table.append(metrics_df, "first")
    table.append(metrics_df, "first")
    assert (
        table.read(spark).count()
        == spark.read.parquet(table.path).count()
        == len(EDGE_CASE_WINDOWS)
    )


def test_finds_folders_by_glob_pattern(spark, tmp_path):
    for name in ("b=2/day=ö 1", "b=1/day=2", "b=1/other", "c"):
        (tmp_path / name).mkdir(parents=True)
    folder = Folder(spark, str(tmp_path))
    assert folder.find() == ["b=1", "b=2", "c"]
    assert folder.find("b=*/day=*") == ["b=1/day=2", "b=2/day=ö 1"]
    assert folder.find("absent") == (folder / "absent").find() == []


def test_versioned_table_matches_load_names_exactly(spark, tmp_path):
    table = VersionedTable(str(tmp_path), schemas.METRICS)
    table.replace(create_df(spark, EDGE_CASE_WINDOWS, schemas.METRICS), "day_1")
    assert [table.holds(spark, load) for load in ("day_1", "day", "1", "day_10")] == [
        True,
        False,
        False,
        False,
    ]


def test_retention_removes_only_old_versions_written_by_current_run(spark, tmp_path):
    def write_version(table, version):
        table.replace(
            create_df(spark, [window(at(0), version, 0)], schemas.METRICS),
            f"load{version}",
        )

    previous_run, current_run = (
        VersionedTable(str(tmp_path), schemas.METRICS, keep=2) for _ in range(2)
    )
    write_version(previous_run, 0)
    for version in (0, 1, 2, 3, 4, 4):
        write_version(current_run, version)
    retained_versions = [
        f"version={version:010d}_load{version}" for version in (0, 3, 4)
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == retained_versions
    assert current_run.read(spark).first().success_count == 4


@pytest.mark.parametrize(
    "settings", [{"keep": 0}, {"keep": -1, "partition": "bank_code"}]
)
def test_rejects_non_positive_version_retention(settings):
    with pytest.raises(ValueError, match="keep"):
        VersionedTable("unused", schemas.METRICS, **settings)


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        FolderTable(str(tmp_path), schemas.METRICS).append(
            create_df(spark, [], schemas.METRICS), "x/../../y"
        )


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert working_folder(spark, "a") != working_folder(spark, "a")
    assert materialize(spark.range(3), "numbers").count() == 3
    assert len(list(checkpoint_dir.glob("numbers-*/_SUCCESS"))) == 1


def test_working_folder_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession that reports a cluster master.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        working_folder(cluster_session, "a")


def test_kafka_options_use_earliest_offsets_and_acks_all():
    # The broker address and password are dummy values.
    topic = KafkaTopic(
        "broker.invalid:9092",
        "payments",
        {"kafka.ssl.key.password": "secret", "kafka.retries": "9"},
    )
    assert (
        topic.consumer_options().items()
        >= {"subscribe": "payments", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.producer_options().items()
        >= {"topic": "payments", "kafka.acks": "all", "kafka.retries": "9"}.items()
    )
    assert "secret" not in repr(topic)


def test_converts_between_kafka_records_and_messages(spark):
    records_df = spark.sql(
        "SELECT X'41' AS key, X'7B7D' AS value, 2 AS partition, 7L AS offset,"
        " TIMESTAMP '2025-03-10 00:00:01Z' AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == create_df(spark, [], schemas.MESSAGES).dtypes
    assert_rows(messages_df, [(2, 7, at(1), b"A", b"{}")])
    assert to_kafka_records(messages_df.select("msg_value")).first().asDict() == {
        "key": None,
        "value": b"{}",
    }


def test_alert_records_include_load_header_and_preserve_payload(spark):
    alerts_df = create_df(
        spark,
        [{"bank_code": "A", "window_end": at(10), "failure_rate": 0.5}],
        schemas.ALERTS,
    )
    records_df = to_kafka_records(encode_alerts(alerts_df), "query-7")
    assert (
        dict(records_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    assert records_df.first().asDict(recursive=True) == {
        "key": None,
        "value": b'{"bank_code":"A","window_end":"2025-03-10 00:00:10","failure_rate":0.5}',
        "headers": [{"key": "load", "value": b"query-7"}],
    }


def test_deduplicates_retries_but_keeps_intentional_duplicates(spark):
    def create_record_df(offset, value, load):
        record_df = to_kafka_records(
            create_df(spark, [{"msg_value": value}], schemas.MESSAGES), load
        )
        with_offset_df = record_df.withColumns(
            {"partition": F.lit(offset % 2), "offset": F.lit(offset)}
        )
        return with_offset_df.withColumn("timestamp", F.timestamp_seconds("offset"))

    topic_df = create_record_df(0, b"a", "first")
    later_records = [
        (b"a", "first"),
        (b"b", "first"),
        (b"a", "second"),
        (b"a", None),
        (b"a", None),
    ]
    for offset, (value, load) in enumerate(later_records, start=1):
        topic_df = topic_df.unionByName(
            create_record_df(offset, value, load), allowMissingColumns=True
        )
    assert_rows(
        from_kafka_records(deduplicate_retries(topic_df)).select("log_offset"),
        [(0,), (2,), (3,), (4,), (5,)],
    )


def test_export_overwrites_only_exported_date_partitions(spark, tmp_path):
    schema = schemas.subset(
        volumes.DAILY_REPORT, "event_date", "bank_name", "bank_code"
    )
    export = CsvExport(str(tmp_path), schema, "event_date")
    names = ['a "b", c', "", None, " é ", "one\ntwo", "one\r\ntwo", "#", "\\", "null"]
    day1, day2 = date(2025, 3, 10), date(2025, 3, 11)
    export.write(
        create_df(
            spark,
            [{"event_date": day, "bank_name": "old"} for day in (day1, day2)],
            export.schema,
        )
    )
    export.write(
        create_df(
            spark,
            [{"event_date": day2, "bank_name": name} for name in names],
            export.schema,
        )
    )
    assert_rows(
        export.read(spark),
        [(day1, "old", None), *((day2, name, None) for name in names)],
    )
    (unchanged,) = tmp_path.glob("event_date=2025-03-10/*.csv")
    (replaced,) = tmp_path.glob("_replaced/*/event_date=2025-03-11/*.csv")
    assert (
        unchanged.read_text().splitlines()
        == replaced.read_text().splitlines()
        == ["bank_name,bank_code", "old,"]
    )


def test_failed_export_preserves_previous_output(spark, tmp_path):
    export = CsvExport(str(tmp_path), volumes.DAILY_REPORT, "event_date")
    report_df = create_df(
        spark, [{"event_date": date(2025, 3, 10), "payment_count": 1}], export.schema
    )
    export.write(report_df)
    with pytest.raises(PySparkException, match="made-up failure"):
        export.write(
            report_df.withColumn(
                "bank_name", F.raise_error("made-up failure").cast("string")
            )
        )
    assert_rows(export.read(spark), report_df.collect())


def test_export_rejects_schema_that_could_drop_null_rows():
    with pytest.raises(ValueError, match="two columns"):
        CsvExport(
            "unused",
            schemas.subset(volumes.DAILY_REPORT, "event_date", "bank_name"),
            "event_date",
        )


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(str(tmp_path), volumes.DAILY_TOTALS, partition="event_date")
    initial_df = create_df(
        spark, [payment(-1), payment(1), payment(1, bank_code="B")], schemas.PAYMENTS
    )
    table.replace(
        volumes.daily_totals(initial_df).withColumn("refreshed", F.lit(False))
    )
    files_before = list_files(tmp_path)
    for _ in range(2):
        upkeep.refresh_daily_totals(
            table, create_df(spark, [payment(2)], schemas.PAYMENTS), "second"
        )
    assert files_before <= list_files(tmp_path)
    written_partitions = {
        path.parent.name
        for path in list_files(tmp_path) - files_before
        if path.suffix == ".parquet"
    }
    assert written_partitions == {"event_date=2025-03-10"}
    assert_rows(
        table.read(spark).select(
            F.day("event_date"), "bank_code", "payment_count", "refreshed"
        ),
        [(9, "A", 1, False), (10, "A", 2, True), (10, "B", 1, True)],
    )


def test_merge_prunes_partitions_with_null_and_pre_gregorian_dates(spark, tmp_path):
    table = VersionedTable(str(tmp_path), volumes.DAILY_TOTALS, partition="event_date")
    days = [date(2025, 3, 10), date(2, 1, 1), date(1582, 10, 10), None]
    rows = [{"event_date": day, "payment_count": 1} for day in days]
    table.replace(create_df(spark, rows, table.schema))
    next(tmp_path.glob("*/event_date=2025-03-10/*.parquet")).write_text(
        "corrupted on purpose, and never read"
    )
    table.merge(
        create_df(spark, rows[1:], table.schema),
        lambda old_df, new_df: old_df.unionByName(new_df),
    )
    merged_df = table.read(spark).filter(
        "event_date IS DISTINCT FROM DATE '2025-03-10'"
    )
    assert_rows(merged_df.groupBy("event_date").count(), [(day, 2) for day in days[1:]])


def test_backfill_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(
        str(tmp_path), upkeep.BACKFILLED_METRICS, partition="window_month"
    )
    existing_df = create_df(spark, EDGE_CASE_WINDOWS, schemas.METRICS)
    table.replace(
        existing_df.withColumns(
            {"origin": F.lit("stored"), "window_month": month_of("window_start")}
        )
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        failing_col = F.raise_error("made-up failure").cast("string")
        table.merge(
            table.read(spark),
            lambda old_df, new_df: old_df.withColumn("origin", failing_col),
        )
    assert_rows(table.read(spark).select(schemas.METRICS.names), existing_df.collect())

    for _ in range(2):
        upkeep.backfill_metrics(
            table,
            create_df(
                spark, [payment(1), payment(11, bank_code=None)], schemas.PAYMENTS
            ),
        )
        assert_rows(
            table.read(spark).select(schemas.METRICS.names),
            [
                ("A", at(0), at(10), 100.0, 1, 0),
                (None, at(10), at(20), 100.0, 1, 0),
                *existing_df.collect()[2:],
            ],
        )


def test_merge_messages_is_idempotent(spark, tmp_path):
    table = KeyedTable(str(tmp_path), payment_states.PAYMENT_STATES, "payment_id")
    existing = [
        {**payment(5, "PENDING", payment_id=key), "last_action": "kept"}
        for key in ("tied", "overtaken")
    ]
    table.upsert(create_df(spark, existing, table.schema))
    updates = [
        payment(5, payment_id="tied"),
        payment(6, payment_id="overtaken"),
        payment(1, payment_id="new"),
    ]
    for _ in range(2):
        upkeep.merge_messages(
            table, create_df(spark, map(payment_message, updates), schemas.MESSAGES)
        )
        assert_rows(
            table.read(spark).select("payment_id", "status", "last_action"),
            [
                ("tied", "PENDING", "kept"),
                ("overtaken", "SUCCESS", "updated"),
                ("new", "SUCCESS", "inserted"),
            ],
        )


def test_large_merge_skips_hot_key_detection_on_stored_states(
    spark, tmp_path, monkeypatch
):
    existing = [
        payment(5, payment_id=key) for key in ("tied", "tied", "overtaken", "", None)
    ]
    updates = [
        payment(6, payment_id=key) for key in ("overtaken", *["new"] * 100, None)
    ]
    data_dir = write_tables(
        tmp_path,
        payments=[*existing, payment(None, payment_id="untimed")],
        payment_messages=map(
            payment_message, [*updates, payment(5, payment_id="tied")]
        ),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        joins,
        "_hot_fingerprints",
        lambda *_: pytest.fail("unique keys were searched for hot ones"),
    )
    assert_rows(
        upkeep.payments_upsert(spark, data_dir).select("payment_id", "last_action"),
        [("tied", "kept"), ("", "kept"), ("overtaken", "updated"), ("new", "inserted")],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_reads_edge_case_keys_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def create_states(action, *keys):
        return create_df(
            spark,
            [{**payment(0, payment_id=key), "last_action": action} for key in keys],
            table.schema,
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    table = KeyedTable(str(tmp_path), payment_states.PAYMENT_STATES, "payment_id")
    for df in (
        create_states("kept", None, "", "twice", "twice"),
        create_states("updated"),
        create_states("updated", None, "new"),
    ):
        table.upsert(df)
    matches = [(None, "updated"), ("twice", "kept"), ("twice", "kept")]
    assert_rows(
        table.rows_for(create_states("kept", None, "twice", "absent")).select(
            "payment_id", "last_action"
        ),
        matches,
    )
    assert_rows(
        table.read(spark).select("payment_id", "last_action"),
        [*matches, ("", "kept"), ("new", "updated")],
    )


def test_small_merge_writes_only_changed_rows_and_compacts_deltas(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), payment_states.PAYMENT_STATES, "payment_id", max_deltas=2
    )
    table.upsert(
        create_df(
            spark,
            [
                {**payment(0, payment_id=f"p{n}"), "last_action": "kept"}
                for n in range(2000)
            ],
            table.schema,
        )
    )

    def merge_and_count(seconds):
        updates = [
            payment(seconds, payment_id="p1"),
            payment(0, payment_id="p2"),
            payment(0, payment_id=f"new{seconds}"),
        ]
        upkeep.merge_messages(
            table, create_df(spark, map(payment_message, updates), schemas.MESSAGES)
        )
        return {
            folder.name.lstrip("0"): spark.read.parquet(str(folder)).count()
            for folder in tmp_path.iterdir()
        }

    assert merge_and_count(1) == merge_and_count(1) == {"-base": 2000, "1-delta": 2}
    assert merge_and_count(2) == {"-base": 2000, "1-delta": 2, "2-delta": 2}
    assert_rows(
        table.read(spark)
        .filter("payment_id = 'p1'")
        .select("event_time", "last_action"),
        [(at(2), "updated")],
    )
    assert merge_and_count(3) == {
        "-base": 2000,
        "1-delta": 2,
        "2-delta": 2,
        "3-delta": 2,
        "4-folded": 4,
    }
    row_counts = [merge_and_count(seconds) for seconds in (4, 5, 6)][-1]
    assert row_counts == {
        "-base": 2000,
        "4-folded": 4,
        "5-delta": 2,
        "6-delta": 2,
        "7-folded": 6,
        "8-delta": 2,
    }
    assert table.read(spark).count() == 2006

    # Rewriting the base snapshot is only worthwhile once 10% of the rows have changed.
    bulk_updates = [
        {**payment(7, payment_id=f"p{n}"), "last_action": "updated"}
        for n in range(2, 202)
    ]
    table.upsert(create_df(spark, bulk_updates, table.schema))
    assert sorted(int(folder.name[:10]) for folder in tmp_path.iterdir()) == [
        0,
        7,
        8,
        9,
        10,
    ]
    assert spark.read.parquet(str(tmp_path / f"{10:010d}-base")).count() == 2006
    counts_by_time_df = table.read(spark).groupBy("event_time").count()
    assert_rows(counts_by_time_df, [(at(0), 1805), (at(6), 1), (at(7), 200)])


def test_version_expires_only_when_all_its_partitions_are_superseded(spark, tmp_path):
    table = VersionedTable(
        str(tmp_path), schemas.METRICS, partition="bank_code", keep=2
    )
    for version, banks in enumerate(["AB", "A", "A", "A", "A"]):
        table.replace(
            create_df(
                spark,
                [window(at(0), version, 0, bank) for bank in banks],
                schemas.METRICS,
            ),
            f"load{version}",
        )
    assert sorted(path.name[-5:] for path in tmp_path.iterdir()) == [
        "load0",
        "load3",
        "load4",
    ]
    assert_rows(
        table.read(spark).select("bank_code", "success_count"), [("A", 4), ("B", 0)]
    )

    reopened_table = VersionedTable(
        str(tmp_path), schemas.METRICS, partition="bank_code", keep=1
    )
    reopened_table.replace(
        create_df(spark, [window(at(0), 5, 0, bank) for bank in "AB"], schemas.METRICS),
        "load5",
    )
    assert [path[-5:] for path in reopened_table.superseded_folders(spark)] == [
        "load0",
        "load3",
        "load4",
    ]


def test_read_uses_latest_manifest_and_tolerates_missing_manifest(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(str(tmp_path), schemas.METRICS, partition="bank_code")

    def write_version(version, banks):
        table.replace(
            create_df(
                spark,
                [window(at(0), version, 0, bank) for bank in banks],
                schemas.METRICS,
            ),
            f"l{version}",
        )

    def fail_write(*_):
        raise OSError("interrupted")

    write_version(0, [])
    write_version(1, ["A", "B", None, "a/*"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Folder, "write_text", fail_write)
        write_version(2, "AC")
    expected = [("A", 2), ("B", 1), (None, 1), ("a/*", 1)]
    assert_rows(
        table.read(spark).select("bank_code", "success_count"), [*expected, ("C", 2)]
    )

    write_version(3, "C")
    patterns, original_find = [], Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: patterns.append(pattern)
        or original_find(folder, pattern),
    )
    assert_rows(
        table.read(spark).select("bank_code", "success_count"), [*expected, ("C", 3)]
    )
    assert patterns == ["version=*"]


def test_close_books_is_idempotent_and_reconciles_every_message(spark, tmp_path):
    payments = [
        payment(1, "PENDING"),
        payment(86_400),
        payment(2, None, payment_id="q"),
        payment(3, amount=99.99),
        payment(None),
    ]
    messages = [
        {**payment_message(row), "topic_partition": 0, "log_offset": n}
        for n, row in enumerate(payments)
    ]
    messages_df = create_df(spark, messages, schemas.MESSAGES)
    banks_df = create_df(spark, [{"bank_code": "A"}], schemas.BANKS)
    expected = [
        (at(0).date(), "A", 0, 0.0, 0, 1, 1, 1),
        (at(86_400).date(), "A", 1, 100.0, 0, 0, 0, 0),
    ]
    assert_rows(
        upkeep.close_books(messages_df, banks_df, f"{tmp_path}/books").read(spark),
        expected,
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert_rows(
        upkeep.close_books(messages_df, banks_df, f"{tmp_path}/books").read(spark),
        expected,
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    reasons_df = spark.read.parquet(f"{tmp_path}/books/quarantine").select(
        "log_offset", "reason"
    )
    assert_rows(reasons_df, [(3, "amount_out_of_range"), (4, "no_event_time")])

    with pytest.raises(ValueError, match="exactly once"):
        upkeep.close_books(
            messages_df.union(messages_df.limit(1)), banks_df, f"{tmp_path}/doubled"
        )
    assert not (tmp_path / "doubled/statement").exists()


def test_missing_alerts_are_published_only_once(spark, tmp_path):
    metrics_df = create_df(
        spark,
        [window(at(0), 1, 1, None), window(at(0), 1, 1, None), window(at(0), 1, 0)],
        schemas.METRICS,
    )
    topic = FolderTopic(f"{tmp_path}/alerts")
    for _ in range(2):
        upkeep.publish_lost_alerts(
            metrics_df, create_df(spark, [], schemas.MESSAGES), topic
        )
    assert topic.read(spark).count() == 1


def test_union_of_clean_and_quarantined_payments_equals_input(spark, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("validation-*/clean"))
    quarantined_df = quality.validate_payments(spark, awkward_dir).drop("failed_fields")
    (clean_dir,) = set(checkpoint_dir.glob("validation-*/clean")) - existing_dirs
    combined_df = (
        FolderTable(str(clean_dir), schemas.PAYMENTS)
        .read(spark)
        .unionByName(quarantined_df)
    )
    assert_rows(combined_df, DataFolder(spark, awkward_dir).payments().collect())
