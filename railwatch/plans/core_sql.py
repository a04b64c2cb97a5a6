"""DuckDB reference queries that compute the expected results of the jobs in ``core``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    PARSED_MESSAGES,
    FAILURE_RATE,
    metrics_sql,
)

DECODE_PAYMENTS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT topic_partition, log_offset, payment_id, bank_code, amount, payment_type, status, event_time FROM decoded
"""

QUARANTINE_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT topic_partition, log_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN time_text IS NULL THEN 'no_event_time'
            ELSE 'bad_event_time' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM parsed WHERE event_time IS NULL
"""

WINDOW_METRICS_SQL = metrics_sql("payments")

MINUTE_WINDOW_METRICS_SQL = metrics_sql("payments", seconds=60)

FAILURE_REPORT_SQL = f"""
SELECT bank_code, window_end, success_count, failed_count, {FAILURE_RATE} AS failure_rate FROM ({WINDOW_METRICS_SQL})
"""

FAILURE_ALERTS_SQL = f"""
SELECT bank_code, window_end, {FAILURE_RATE} AS failure_rate FROM ({WINDOW_METRICS_SQL}) WHERE {ALERT_CONDITION}
"""

STORED_FAILURE_REPORT_SQL = f"""
SELECT bank_code, window_end, success_count, failed_count, {FAILURE_RATE} AS failure_rate FROM payment_metrics
"""

METRICS_VIEW_SQL = f"""
SELECT bank_code,
       count(*) AS metrics_rows,
       count(*) FILTER (success_count + failed_count > 0) AS rated_rows,
       count(*) FILTER {ALERT_CONDITION} AS alert_rows,
       sum(total_amount) AS total_amount
FROM ({WINDOW_METRICS_SQL}) GROUP BY bank_code
"""

METRICS_TABLE_APPEND_SQL = (
    f"SELECT * FROM payment_metrics UNION ALL {WINDOW_METRICS_SQL}"
)

STORED_METRICS_LOAD_CHECK_SQL = "SELECT count(*) AS row_count FROM payment_metrics"
