"""Entry points for the additional long-running streams, each reading topic messages and writing to an output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railwatch import schemas
from railwatch.operators.messages import decode_payments
from railwatch.sources.dated import DatedTable
from railwatch.sources.tables import FolderTable
from railwatch.sources.topics import FolderTopic
from railwatch.sources.versioned import RECENT_VERSIONS, VersionedTable
from railwatch.streaming import upserts, windows
from railwatch.streaming.accounting import Ledger, start_accounting
from railwatch.streaming.catch_up import start_catching_up
from railwatch.streaming.clock_guard import EXCLUDED_PAYMENTS, start_clock_guard
from railwatch.streaming.corrections import Revisions, start_corrections
from railwatch.streaming.queries import Run, start_appending, start_file_sink
from railwatch.streaming.timeouts import TIMEOUTS, start_pending_timeouts
from railwatch.streaming.transitions import TRANSITIONS, start_alert_transitions


def archive(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Archive raw messages to a folder topic that other jobs consume via its metadata log, without listing files."""
    return start_file_sink(
        messages, FolderTable(folder, schemas.MESSAGES), run.fixing("archive")
    )


def clock_guard(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write windows to ``metrics``, and future-dated or late payments to ``left-out``."""
    excluded_table = FolderTable(f"{folder}/left-out", EXCLUDED_PAYMENTS)
    return start_clock_guard(
        messages, DatedTable(f"{folder}/metrics", schemas.METRICS), excluded_table, run
    )


def landing(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write typed payments to ``payments``, partitioned by date, and malformed messages to ``quarantine``."""
    quarantine = FolderTable(f"{folder}/quarantine", schemas.QUARANTINED_MESSAGES)
    return upserts.start_landing(
        messages, upserts.landing_table(f"{folder}/payments"), quarantine, run
    )


def late_accounting(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write windows to ``closed`` and ``open``, and payments that arrived too late to ``dropped``."""
    payments = decode_payments(messages)
    return start_accounting(payments, Ledger(folder, payments.schema), run)


def late_corrections(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write windows corrected for late data to ``metrics``, revisions to ``changes``, and alert actions to ``alerts``."""
    return start_corrections(
        decode_payments(messages),
        Revisions(folder),
        FolderTopic(f"{folder}/alerts"),
        run,
    )


def partition_catch_up(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write window metrics with a watermark that tracks the slowest partition, for processing a backlog."""
    return start_catching_up(messages, DatedTable(folder, schemas.METRICS), run)


def deduplicated_metrics(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write window metrics after deduplicating resent payments."""
    return windows.start_deduplicated_metrics(
        decode_payments(messages), FolderTable(folder, schemas.METRICS), run
    )


def sliding_failure_rate(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write each bank's failure rate over a one-minute window that slides every ten seconds."""
    rates = windows.sliding_failure_rate(decode_payments(messages))
    return start_appending(
        rates, FolderTable(folder, rates.schema), run.fixing("sliding failure rate")
    )


def running_totals(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Maintain all-time totals per bank and payment type in a versioned table."""
    table = VersionedTable(folder, upserts.RUNNING_TOTALS, keep=RECENT_VERSIONS)
    return upserts.start_running_totals(decode_payments(messages), table, run)


def alert_transitions(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write each bank's alert state transitions."""
    return start_alert_transitions(
        decode_payments(messages), FolderTable(folder, TRANSITIONS), run
    )


def failure_bursts(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write each bank's completed failure bursts."""
    return windows.start_failure_bursts(
        decode_payments(messages), FolderTable(folder, windows.BURSTS), run
    )


def pending_timeouts(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Write pending payments that do not reach a final status within a minute."""
    return start_pending_timeouts(
        decode_payments(messages), FolderTable(folder, TIMEOUTS), run
    )


def alert_inbox(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Deduplicate the alerts from an alert topic into a versioned table."""
    return upserts.start_alert_inbox(messages, upserts.alert_inbox_table(folder), run)


LIVE_STREAMS: dict[str, Callable[[DataFrame, str, Run], StreamingQuery]] = {
    start_stream.__name__: start_stream
    for start_stream in (
        archive,
        clock_guard,
        landing,
        late_accounting,
        late_corrections,
        partition_catch_up,
        deduplicated_metrics,
        sliding_failure_rate,
        running_totals,
        alert_transitions,
        failure_bursts,
        pending_timeouts,
        alert_inbox,
    )
}
