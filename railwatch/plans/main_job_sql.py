"""DuckDB reference queries that compute the expected results of the jobs in ``main_job``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    PARSED_MESSAGES,
    FAILURE_RATE,
    METRIC_AGGREGATES,
    closed_metrics_sql,
    watermark_sql,
    windowed_sql,
)

PAYMENT_STREAM_JOB_SQL = f"WITH {PARSED_MESSAGES} {closed_metrics_sql('decoded')}"

STREAM_FAILURE_REPORT_SQL = f"""
SELECT bank_code, window_end, success_count, failed_count, {FAILURE_RATE} AS failure_rate FROM ({PAYMENT_STREAM_JOB_SQL})
"""

STREAM_MINUTE_METRICS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT *, {ALERT_CONDITION} AS alerted FROM ({closed_metrics_sql("decoded", seconds=60)})
"""

STREAM_GUARDED_METRICS_SQL = f"""
WITH {PARSED_MESSAGES},
plausible AS (SELECT * FROM decoded WHERE event_time <= appended_at + INTERVAL 5 SECOND)
{closed_metrics_sql("plausible")}
"""

STREAM_RESTART_RESUME_SQL = f"""
WITH {PARSED_MESSAGES},
first_run AS (SELECT * FROM decoded WHERE appended_at < '2025-03-11'),
placed AS (
    SELECT *, coalesce(window_end <= {watermark_sql("first_run")}, false) AS closed_early FROM ({windowed_sql("decoded")})
)
SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES}, CASE WHEN closed_early THEN 1 ELSE 2 END AS run_no
FROM placed
WHERE (appended_at < '2025-03-11' OR NOT closed_early) AND window_end <= {watermark_sql("decoded")}
GROUP BY ALL
"""

STREAM_SINK_FAILURE_REPLAY_SQL = f"""
SELECT bank_code, window_end, success_count, failed_count,
       1::BIGINT AS metrics_rows, 1::BIGINT AS report_rows, {ALERT_CONDITION}::BIGINT AS alert_rows
FROM ({PAYMENT_STREAM_JOB_SQL})
"""

PUBLISH_PROCESS_CHECK_RUN_SQL = f"""
SELECT (SELECT count(*) FROM payments) AS published_messages,
       count(*) AS stored_rows,
       count(*) FILTER {ALERT_CONDITION} AS alert_count
FROM ({closed_metrics_sql("payments")})
"""
