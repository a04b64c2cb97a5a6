"""DuckDB reference queries that compute the expected results of the jobs in ``operations``."""

from railwatch.plans.common_sql import (
    PARSED_MESSAGES,
    FAILURE_RATE,
    ROLLUP_AGGREGATES,
    METRIC_AGGREGATES,
    metrics_sql,
    parsed,
    watermark_sql,
    windowed_sql,
)

# An unfinished date partition has one file per batch, provided that one task writes each batch, as with the sample data.
METRICS_STORE_UPKEEP_SQL = f"""
WITH dated AS (
    SELECT *, window_start::DATE AS window_date, {FAILURE_RATE} AS failure_rate,
           coalesce(window_date < (SELECT max(window_start)::DATE FROM payment_metrics), false) AS finished
    FROM payment_metrics
)
SELECT *, CASE WHEN finished THEN ceil(count(*) OVER same_day / 5000000)::BIGINT
               ELSE count(DISTINCT coalesce(second(window_start) // 10, 0)) OVER same_day END AS day_files
FROM dated WINDOW same_day AS (PARTITION BY window_date)
"""

STREAM_WINDOW_CUTOVER_SQL = f"""
WITH first_delivery AS (SELECT * FROM payments WHERE received_at < '2025-03-11'),
sided AS (
    SELECT *, coalesce(event_time < (SELECT date_trunc('minute', max(event_time)) + INTERVAL 1 MINUTE
                                     FROM first_delivery), false) AS before_switch
    FROM payments
),
placed AS (
    SELECT * FROM ({windowed_sql("sided")}) WHERE before_switch
    UNION ALL SELECT * FROM ({windowed_sql("sided", seconds=60)}) WHERE NOT before_switch
)
SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES}
FROM placed
WHERE window_end <= {watermark_sql("payments")}
  AND (received_at < '2025-03-11' OR coalesce(window_end > {watermark_sql("first_delivery")}, true))
GROUP BY ALL
"""

STREAM_OPEN_WINDOWS_SQL = f"""
SELECT *, CASE WHEN window_end <= {watermark_sql("payments")} THEN 'stored' ELSE 'open' END AS window_state
FROM ({metrics_sql("payments")})
"""

STREAM_STAGED_ROLLUP_SQL = f"""
WITH {PARSED_MESSAGES},
first_delivery AS (SELECT * FROM decoded WHERE appended_at < '2025-03-11'),
stored AS (
    SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES}
    FROM ({windowed_sql("decoded")})
    WHERE window_end <= {watermark_sql("decoded")}
      AND (appended_at < '2025-03-11' OR coalesce(window_end > {watermark_sql("first_delivery")}, true))
    GROUP BY ALL
)
SELECT bank_code, date_trunc('hour', window_start) AS hour_start, count(*) AS window_count, {ROLLUP_AGGREGATES}
FROM stored WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(window_end) FROM stored)
GROUP BY ALL
"""

STREAM_SKIP_COUNTS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT count(*) AS input_rows,
       count(*) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS skipped_empty,
       count(*) FILTER (octet_length(msg_value) > 0 AND body IS NULL) AS skipped_not_json_object,
       count(*) FILTER (body IS NOT NULL AND time_text IS NULL) AS skipped_no_event_time,
       count(*) FILTER (time_text IS NOT NULL AND event_time IS NULL) AS skipped_bad_event_time
FROM parsed GROUP BY appended_at < '2025-03-11'
"""

QUARANTINE_REDRIVE_SQL = f"""
WITH {PARSED_MESSAGES},
counted AS (
    SELECT bank_code, amount, status, event_time IS NULL AS recovered, coalesce(event_time, appended_at) AS event_time
    FROM parsed WHERE parsed.event_time IS NOT NULL OR json_type(body, '$.payment_id') = 'VARCHAR'
)
SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES}, count(*) FILTER (recovered) AS recovered_count
FROM ({windowed_sql("counted")}) GROUP BY ALL
"""

STREAM_CLOCK_QUARANTINE_SQL = f"""
WITH {parsed("clock_fault_messages")},
placed AS (
    SELECT *, epoch_us(event_time) - epoch_us(appended_at) AS lead_us,
           (lead_us - (lead_us % 1000 + 1000) % 1000) // 1000 AS lead_ms,
           (appended_at >= '2025-03-11')::INTEGER + (appended_at >= '2025-03-12')::INTEGER AS delivery
    FROM ({windowed_sql("decoded")})
)
SELECT topic_partition, log_offset, appended_at, payment_id, bank_code, amount, payment_type, status, event_time,
       lead_ms,
       CASE WHEN lead_ms > 5000 THEN 'ahead'
            WHEN window_end <= max(event_time) FILTER (lead_ms <= 5000) OVER earlier - INTERVAL 5 SECOND THEN 'late'
       END AS reason
FROM placed
WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY reason IS NOT NULL
"""
