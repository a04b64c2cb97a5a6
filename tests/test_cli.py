"""End-to-end CLI tests using folder-backed topics and tables."""

import json

import pytest

from railwatch import schemas
from railwatch.cli import main, resolve_topic
from railwatch.plans.catalog import all_jobs
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic, KafkaTopic
from railwatch.streaming.upserts import alert_inbox_table
from tests.compare import assert_rows
from tests.made_up import at, create_df, payment, payment_message

# A duplicate failure, an unresolved pending payment, and a much later failure that closes their windows.
TRAFFIC = [
    payment(1, "FAILED", payment_id="resent"),
    payment(1, "FAILED", payment_id="resent"),
    payment(2, "PENDING", payment_id="waiting"),
    payment(100, "FAILED", payment_id="later"),
]


def options(folder, *names):
    return [f"--{name}={folder}/{name}" for name in names]


def test_generate_run_publish_stream_and_check(spark, tmp_path, capsys):
    payments_arg, topic_arg, metrics_arg = options(
        tmp_path, "payments", "topic", "metrics"
    )
    job_args = [topic_arg, metrics_arg, *options(tmp_path, "alerts", "checkpoint")]

    main(
        [
            "generate",
            f"--output={tmp_path}/payments",
            "--rows=6000",
            "--start=2025-03-10",
            "--banks",
            "A",
            "B",
        ]
    )
    main(["run", payments_arg, *job_args])
    counts = json.loads(capsys.readouterr().out)
    assert (counts["published_messages"], counts["stored_rows"]) == (6000, 10)

    main(
        [
            "generate",
            f"--output={tmp_path}/later",
            "--rows=1",
            "--start=2025-03-11",
            "--banks",
            "A",
        ]
    )
    main(["publish", f"--payments={tmp_path}/later", topic_arg])
    main(["stream", *job_args, f"--health={tmp_path}/health"])
    main(["check", metrics_arg])
    assert capsys.readouterr().out == "12\n"
    assert (
        sum(
            row.input_rows for row in spark.read.parquet(f"{tmp_path}/health").collect()
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "table", "columns", "expected"),
    [
        ("landing", "payments", ["status"], [(row["status"],) for row in TRAFFIC]),
        ("clock_guard", "metrics", ["window_end", "failed_count"], [(at(10), 2)]),
        ("late_accounting", "closed", ["window_end", "payment_count"], [(at(10), 3)]),
        ("deduplicated_metrics", "", ["window_end", "failed_count"], [(at(10), 1)]),
        (
            "sliding_failure_rate",
            "",
            ["window_end"],
            [(at(seconds),) for seconds in range(10, 61, 10)],
        ),
        ("running_totals", "", ["payment_count", "last_event_time"], [(4, at(100))]),
        ("alert_transitions", "", ["window_end", "transition"], [(at(10), "raised")]),
        ("failure_bursts", "", ["first_failure", "failed_count"], [(at(1), 2)]),
        ("pending_timeouts", "", ["payment_id", "deadline"], [("waiting", at(62))]),
    ],
)
def test_watch_runs_streaming_jobs_from_payment_topic(
    spark, tmp_path, name, table, columns, expected
):
    FolderTopic(f"{tmp_path}/topic").publish(
        create_df(spark, map(payment_message, TRAFFIC), schemas.MESSAGES)
    )
    main(["watch", name, *options(tmp_path, "topic", "output", "checkpoint")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/output/{table}").select(columns), expected
    )


def test_alert_inbox_consumes_main_job_alert_topic(spark, tmp_path):
    FolderTopic(f"{tmp_path}/topic").publish(
        create_df(spark, map(payment_message, TRAFFIC), schemas.MESSAGES)
    )
    main(["stream", *options(tmp_path, "topic", "metrics", "alerts", "checkpoint")])
    main(
        [
            "watch",
            "alert_inbox",
            f"--topic={tmp_path}/alerts",
            *options(tmp_path / "inbox", "output", "checkpoint"),
        ]
    )
    inbox_df = alert_inbox_table(f"{tmp_path}/inbox/output").read(spark)
    assert_rows(inbox_df.select("window_end", "deliveries"), [(at(10), 1)])


def test_peek_switch_and_compact_on_stopped_job(spark, tmp_path, capsys):
    topic, (metrics, checkpoint) = FolderTopic(f"{tmp_path}/topic"), options(
        tmp_path, "metrics", "checkpoint"
    )
    stream_args = [
        "stream",
        metrics,
        checkpoint,
        "--register=operated",
        *options(tmp_path, "topic", "alerts"),
    ]
    topic.publish(create_df(spark, map(payment_message, TRAFFIC), schemas.MESSAGES))
    main(stream_args)
    main(["peek", checkpoint, f"--output={tmp_path}/open"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/open").select("window_start"), [(at(100),)]
    )

    main(["switch", checkpoint, "--window=60"])
    topic.publish(
        create_df(
            spark,
            map(payment_message, [payment(86_400), payment(86_465)]),
            schemas.MESSAGES,
        )
    )
    main([*stream_args, "--window=60"])
    main(["compact", metrics, "--register=operated"])
    assert capsys.readouterr().out.split() == ["2025-03-10T00:02:00", "2025-03-10"]
    assert_rows(
        spark.table("operated_report").select("window_end"),
        [(at(10),), (at(110),), (at(86_460),)],
    )

    main(
        [
            "compact",
            metrics,
            "--register=operated",
            "--before=2025-03-12",
            "--grace=3600",
        ]
    )
    assert capsys.readouterr().out.split() == ["2025-03-11"]
    assert [
        partition.name for partition in (tmp_path / "metrics/_replaced").iterdir()
    ] == ["day=2025-03-10"]


def test_rollup_runs_all_or_selected_stages(spark, tmp_path):
    payments = [*TRAFFIC, payment(3599), payment(3605)]
    FolderTopic(f"{tmp_path}/topic").publish(
        create_df(spark, map(payment_message, payments), schemas.MESSAGES)
    )
    rollup_args = ["rollup", *options(tmp_path, "topic", "output", "checkpoint")]
    main([*rollup_args, "--stages", "payments"])
    assert [folder.name for folder in (tmp_path / "output").iterdir()] == ["payments"]
    main(rollup_args)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/output/hours").select(
            "window_count", "failed_count"
        ),
        [(3, 3)],
    )


def test_backfill_aligns_time_range_to_window_boundaries(spark, tmp_path):
    payments = [payment(seconds) for seconds in (9.999, 10, 19, 20, 29.999, 30, None)]
    FolderTable(f"{tmp_path}/payments", schemas.PAYMENTS).append(
        create_df(spark, payments, schemas.PAYMENTS)
    )
    range_args = ["--since=2025-03-10T05:30:01+05:30", "--until=2025-03-10T00:00:21"]
    main(["backfill", *range_args, *options(tmp_path, "payments", "metrics")])
    metrics_df = FolderTable(f"{tmp_path}/metrics", schemas.METRICS).read(spark)
    assert_rows(
        metrics_df.select("window_start", "success_count"), [(at(10), 2), (at(20), 2)]
    )


def test_catalog_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(
        [
            "job",
            "stored_metrics_integrity",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 9


def test_sql_registers_existing_tables_and_derived_views(spark, tmp_path):
    payments_df = create_df(spark, [*TRAFFIC, payment(200)], schemas.PAYMENTS)
    FolderTable(f"{tmp_path}/data/payments.parquet", schemas.PAYMENTS).append(
        payments_df
    )
    view_names = ("payments", "payment_aggregates", "failure_report", "failure_alerts")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}" for name in view_names
    )
    main(["sql", f"SELECT {count_subqueries}", *options(tmp_path, "data", "output")])
    assert_rows(spark.read.parquet(f"{tmp_path}/output"), [(5, 3, 3, 2)])


def test_resolve_topic_returns_folder_or_kafka_topic():
    # The broker addresses are placeholders.
    connections = {
        "kafka": {"minPartitions": "64"},
        "folder": {"maxBytesPerTrigger": "1g"},
    }
    servers = "a.invalid:9092,b.invalid:9092"
    assert resolve_topic(f"kafka://{servers}/raw", connections) == KafkaTopic(
        servers, "raw", connections["kafka"]
    )
    assert resolve_topic("hdfs:///topics/raw", connections) == FolderTopic(
        "hdfs:///topics/raw", connections["folder"]
    )
    with pytest.raises(ValueError):
        resolve_topic("kafka://a.invalid:1", {})
