"""The command line. Topics are folders, ``logged:FOLDER`` or ``kafka://servers/name``; tables, folders or JDBC URLs."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.defaults import ALERT_THRESHOLD, DELAY, WINDOW
from railwatch.operators.messages import encode_payments
from railwatch.operators.metrics import (
    filter_to_period,
    register_metrics_view,
    window_metrics,
)
from railwatch.plans.catalog import all_jobs
from railwatch.session import cluster_session, local_session
from railwatch.sources.data_folder import DataFolder
from railwatch.sources.database import JdbcTable
from railwatch.sources.dated import DatedTable
from railwatch.sources.logged import LoggedTopic
from railwatch.sources.named import MetricsStore
from railwatch.sources.synthetic import generate_payments
from railwatch.sources.tables import FolderTable, Table
from railwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from railwatch.streaming.backlog_run import publish_process_check
from railwatch.streaming.cutover import switch_over
from railwatch.streaming.live import LIVE_STREAMS
from railwatch.streaming.monitoring import PROGRESS, ProgressMonitor
from railwatch.streaming.payment_job import JobOutputs, JobSettings, start_payment_job
from railwatch.streaming.queries import Run
from railwatch.streaming.staged import STAGES, StagedRollup
from railwatch.streaming.state import open_windows

_KAFKA_SCHEME = "kafka://"
_LOGGED_SCHEME = "logged:"
_HEALTH_INTERVAL = timedelta(seconds=30)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railwatch").setLevel(logging.INFO)
    args.command(args)


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    parser = argparse.ArgumentParser(
        prog="railwatch", description=__doc__.replace("``", "")
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    parser.add_argument(
        "--connections",
        type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        default={},
        metavar="FILE",
        help='JSON file with connector options, such as credentials, under "jdbc", "kafka" and "folder"',
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.strip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        sub.set_defaults(command=function)
        return sub

    stream = command(_stream)
    _add_job_options(stream)
    _add_live_options(stream)

    watch = command(_watch)
    watch.add_argument(
        "name",
        choices=LIVE_STREAMS,
        metavar="NAME",
        help=f"one of {', '.join(LIVE_STREAMS)}",
    )
    watch.add_argument("--topic", required=True)
    watch.add_argument("--output", required=True, metavar="FOLDER")
    _add_checkpoint_options(watch)
    _add_live_options(watch)

    rollup = command(_rollup)
    rollup.add_argument("--topic", required=True)
    rollup.add_argument("--output", required=True, metavar="FOLDER")
    rollup.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    _add_checkpoint_options(rollup)
    _add_trigger_option(rollup)

    peek = command(_peek)
    peek.add_argument("--checkpoint", required=True, metavar="FOLDER")
    peek.add_argument(
        "--batch",
        type=int,
        help="look at the state after this micro-batch, not after the last",
    )
    _add_output_option(peek)

    switch = command(_switch)
    switch.add_argument("--checkpoint", required=True, metavar="FOLDER")
    switch.add_argument("--window", required=True, type=_seconds, metavar="SECONDS")
    switch.add_argument("--delay", type=_seconds, metavar="SECONDS")

    compact = command(_compact)
    compact.add_argument(
        "--before",
        type=date.fromisoformat,
        metavar="DATE",
        help="by default the newest day",
    )
    compact.add_argument(
        "--report",
        metavar="FOLDER",
        help="merge the days of this stored failure report too",
    )
    compact.add_argument(
        "--grace",
        type=_seconds,
        metavar="SECONDS",
        help="leave replaced files to running queries",
    )
    _add_metrics_options(compact)

    backfill = command(_backfill)
    backfill.add_argument("--payments", required=True, metavar="FOLDER")
    backfill.add_argument(
        "--since", required=True, type=_utc_time, help="start of the first window"
    )
    backfill.add_argument(
        "--until", required=True, type=_utc_time, help="end of the last window"
    )
    backfill.add_argument("--window", type=_seconds, default=WINDOW, metavar="SECONDS")
    _add_metrics_options(backfill)

    run = command(_run)
    run.add_argument("--payments", required=True, metavar="FOLDER")
    _add_job_options(run)

    publish = command(_publish)
    publish.add_argument("--payments", required=True, metavar="FOLDER")
    publish.add_argument("--topic", required=True)

    _add_metrics_options(command(_check))

    generate = command(_generate)
    generate.add_argument("--output", required=True, metavar="FOLDER")
    generate.add_argument("--rows", required=True, type=int)
    generate.add_argument("--banks", required=True, nargs="+", metavar="CODE")
    generate.add_argument(
        "--start", required=True, type=_utc_time, help="first event time"
    )
    generate.add_argument("--per-second", type=int, default=100)
    generate.add_argument("--seed", type=int, default=42)

    job = command(_job)
    job.add_argument("name", choices=all_jobs(), metavar="NAME")
    _add_query_options(job)

    sql = command(_sql)
    sql.add_argument("query", metavar="SELECT")
    _add_query_options(sql)

    command(_jobs)
    return parser


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _utc_time(text: str) -> datetime:
    """Read an ISO-8601 date or time. Without a zone it is in UTC."""
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder with one <table>.parquet per table",
    )
    _add_output_option(parser)


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder, not show its top",
    )


def _add_checkpoint_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
    parser.add_argument(
        "--adopt",
        action="store_true",
        help="version 0.2 made the checkpoint, with the same settings",
    )


def _add_trigger_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, looking for input this often",
    )


def _add_live_options(parser: argparse.ArgumentParser) -> None:
    _add_trigger_option(parser)
    parser.add_argument(
        "--health", metavar="FOLDER", help="record the job's progress in this table"
    )


def _add_metrics_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--metrics", required=True, metavar="TABLE")
    parser.add_argument(
        "--table-name",
        default="payment_metrics",
        help="name of the metrics table in a database",
    )
    parser.add_argument(
        "--register",
        metavar="NAME",
        help="list a metrics folder in Spark's catalog, with its views",
    )


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="where the raw payment messages are"
    )
    _add_metrics_options(parser)
    parser.add_argument("--alerts", required=True, metavar="TOPIC")
    parser.add_argument(
        "--report",
        metavar="FOLDER",
        help="store the failure report as well as logging it",
    )
    parser.add_argument(
        "--log",
        metavar="FOLDER",
        help="where the report is logged; by default in the checkpoint",
    )
    _add_checkpoint_options(parser)
    parser.add_argument("--window", type=_seconds, default=WINDOW, metavar="SECONDS")
    parser.add_argument("--delay", type=_seconds, default=DELAY, metavar="SECONDS")
    parser.add_argument("--threshold", type=float, default=ALERT_THRESHOLD)
    parser.add_argument(
        "--max-lead",
        type=_seconds,
        metavar="SECONDS",
        help="ignore payments dated this far ahead",
    )


def resolve_topic(location: str, connections: dict) -> Topic:
    """Return the topic that a command-line location names."""
    if location.startswith(_LOGGED_SCHEME):
        return LoggedTopic(
            location.removeprefix(_LOGGED_SCHEME), connections.get("folder", {})
        )
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, connections.get("folder", {}))
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}servers/name, got {location}")
    return KafkaTopic(servers, name, connections.get("kafka", {}))


def _get_metrics_table(args: argparse.Namespace) -> Table:
    if args.metrics.startswith("jdbc:"):
        return JdbcTable(
            args.metrics,
            args.table_name,
            schemas.METRICS,
            args.connections.get("jdbc", {}),
        )
    files = DatedTable(args.metrics, schemas.METRICS)
    if args.register:
        return MetricsStore(
            args.register, files, threshold=getattr(args, "threshold", ALERT_THRESHOLD)
        )
    return files


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(args.checkpoint, getattr(args, "every", None), adopt=args.adopt)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return local_session(args.local) if args.local else cluster_session()


def _read_payments(args: argparse.Namespace) -> DataFrame:
    return FolderTable(args.payments, schemas.PUBLISHED_PAYMENT).read(
        _get_spark_session(args)
    )


def _build_job_outputs(args: argparse.Namespace) -> JobOutputs:
    report = DatedTable(args.report, schemas.FAILURE_REPORT) if args.report else None
    return JobOutputs(
        _get_metrics_table(args),
        report,
        resolve_topic(args.alerts, args.connections),
        args.log,
    )


def _build_job_settings(args: argparse.Namespace) -> JobSettings:
    return JobSettings(args.window, args.delay, args.threshold, args.max_lead)


def _await_query(
    spark: SparkSession, query: StreamingQuery, args: argparse.Namespace
) -> None:
    if args.health:
        with ProgressMonitor(
            spark, query, FolderTable(args.health, PROGRESS)
        ) as monitor:
            monitor.follow(_HEALTH_INTERVAL)
    else:
        query.awaitTermination()


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _stream(args: argparse.Namespace) -> None:
    """Stream raw payments into metrics, a failure report and alerts."""
    spark = _get_spark_session(args)
    source = resolve_topic(args.topic, args.connections)
    query = start_payment_job(
        spark,
        source,
        _build_job_outputs(args),
        _build_run_config(args),
        _build_job_settings(args),
    )
    _await_query(spark, query, args)


def _watch(args: argparse.Namespace) -> None:
    """Run one of the further streams from a topic into a folder."""
    spark = _get_spark_session(args)
    messages = resolve_topic(args.topic, args.connections).stream(spark)
    _await_query(
        spark,
        LIVE_STREAMS[args.name](messages, args.output, _build_run_config(args)),
        args,
    )


def _rollup(args: argparse.Namespace) -> None:
    """Stream raw payments into typed payments, window metrics and hourly totals, by stages that restart alone."""
    stages = tuple(stage for stage in STAGES if stage in args.stages)
    StagedRollup(resolve_topic(args.topic, args.connections), args.output).run(
        _get_spark_session(args), _build_run_config(args), stages
    )


def _peek(args: argparse.Namespace) -> None:
    """Show the windows that a job holds open, from its checkpoint alone."""
    _deliver(open_windows(_get_spark_session(args), args.checkpoint, args.batch), args)


def _switch(args: argparse.Namespace) -> None:
    """Switch a stopped job over to another window or delay, and print from when the new window applies."""
    since = switch_over(
        _get_spark_session(args),
        args.checkpoint,
        JobSettings(args.window).window,
        args.delay,
    )
    print(since.isoformat() if since else "from the start")


def _compact(args: argparse.Namespace) -> None:
    """Merge the files of a metrics folder's finished days, and print those days. The job may go on running."""
    spark = _get_spark_session(args)
    table = _get_metrics_table(args)
    if isinstance(table, JdbcTable):
        raise ValueError("a database has no files to merge")
    if args.register:
        table.create(spark)
    print(*table.compact(spark, args.before, grace=args.grace), sep="\n")
    if args.report:
        DatedTable(args.report, schemas.FAILURE_REPORT).compact(
            spark, args.before, grace=args.grace
        )


def _backfill(args: argparse.Namespace) -> None:
    """Append the metrics of a past period, recomputed from a table of payments with the late ones included."""
    payments = filter_to_period(
        _read_payments(args), args.since, args.until, args.window
    )
    table = _get_metrics_table(args)
    table.create(payments.sparkSession)
    table.append(window_metrics(payments, args.window))


def _run(args: argparse.Namespace) -> None:
    """Publish payments, work off the backlog, and print what was stored."""
    topic = resolve_topic(args.topic, args.connections)
    counts = publish_process_check(
        _read_payments(args),
        topic,
        _build_job_outputs(args),
        _build_run_config(args),
        _build_job_settings(args),
    )
    print(json.dumps(counts.first().asDict()))


def _publish(args: argparse.Namespace) -> None:
    """Publish a Parquet table of payments as messages keyed by bank."""
    resolve_topic(args.topic, args.connections).publish(
        encode_payments(_read_payments(args))
    )


def _check(args: argparse.Namespace) -> None:
    """Print the number of rows in the metrics table."""
    print(_get_metrics_table(args).read(_get_spark_session(args)).count())


def _generate(args: argparse.Namespace) -> None:
    """Append made-up, well-formed payments to a table, for load tests."""
    banks = (
        _get_spark_session(args)
        .range(1)
        .select(F.explode(F.lit(args.banks)).alias("bank_code"))
    )
    payments = generate_payments(
        banks, args.rows, start=args.start, seed=args.seed, per_second=args.per_second
    )
    FolderTable(args.output, schemas.PUBLISHED_PAYMENT).append(payments)


def _job(args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    _deliver(all_jobs()[args.name](_get_spark_session(args), args.data), args)


def _sql(args: argparse.Namespace) -> None:
    """Query a data folder's tables and the views payment_aggregates, failure_report and failure_alerts."""
    spark = _get_spark_session(args)
    DataFolder(spark, args.data).register_views()
    if spark.catalog.tableExists("payments"):
        register_metrics_view(spark.table("payments"))
    _deliver(spark.sql(args.query), args)


def _jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")
