"""DuckDB reference queries that compute the exact expected results of the jobs in ``streams``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    PARSED_MESSAGES,
    FAILURE_RATE,
    SENT_ALERTS,
    METRIC_AGGREGATES,
    closed_metrics_sql,
    metrics_sql,
    watermark_sql,
    windowed_sql,
)

# CTEs for the payments counted by a job that restarts once, at the first midnight.
_COUNTED_WITH_ONE_STOP = f"""
first_delivery AS (SELECT * FROM payments WHERE received_at < '2025-03-11'),
counted AS (
    SELECT payment_id, bank_code, amount, status, event_time FROM ({windowed_sql("payments")})
    WHERE window_end <= {watermark_sql("payments")}
      AND (received_at < '2025-03-11' OR coalesce(window_end > {watermark_sql("first_delivery")}, true))
)"""

STREAM_LATE_ACCOUNTING_SQL = f"""
WITH first_delivery AS (SELECT * FROM payments WHERE received_at < '2025-03-11'),
two_deliveries AS (SELECT * FROM payments WHERE received_at < '2025-03-12'),
placed AS (
    SELECT bank_code,
           CASE WHEN received_at >= '2025-03-11' AND window_end <= {watermark_sql("first_delivery")} THEN 'late'
                WHEN received_at >= '2025-03-12' AND window_end <= {watermark_sql("two_deliveries")} THEN 'late'
                WHEN window_end > {watermark_sql("payments")} THEN 'open'
                ELSE 'counted' END AS place
    FROM ({windowed_sql("payments")})
    UNION ALL SELECT bank_code, 'untimed' FROM payments WHERE event_time IS NULL
)
SELECT bank_code,
       count(*) FILTER (place = 'counted') AS counted,
       count(*) FILTER (place = 'late') AS dropped_late,
       count(*) FILTER (place = 'open') AS still_open,
       count(*) FILTER (place = 'untimed') AS no_time
FROM placed GROUP BY bank_code
"""

STREAM_LAND_PAYMENTS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT event_time::DATE AS event_date, bank_code, count(*) AS payment_count, sum(amount) AS total_amount
FROM decoded GROUP BY ALL
"""

STREAM_SLIDING_FAILURE_RATE_SQL = f"""
WITH copies AS (
    SELECT bank_code, amount, status, window_start - to_seconds(unnest([0, 10, 20, 30, 40, 50])) AS minute_start
    FROM ({windowed_sql("payments")})
),
minutes AS (
    SELECT bank_code, minute_start AS window_start, minute_start + INTERVAL 60 SECOND AS window_end, {METRIC_AGGREGATES}
    FROM copies GROUP BY ALL
)
SELECT * EXCLUDE (total_amount), {FAILURE_RATE} AS failure_rate, {ALERT_CONDITION} AS alerting
FROM minutes WHERE window_end <= {watermark_sql("payments")}
"""

STREAM_DEDUP_METRICS_SQL = f"""
WITH {_COUNTED_WITH_ONE_STOP}
{metrics_sql("(SELECT DISTINCT * FROM counted)")}
"""

STREAM_RUNNING_TOTALS_SQL = f"""
SELECT bank_code, payment_type, count(*) AS payment_count, {METRIC_AGGREGATES}, max(event_time) AS last_event_time
FROM payments GROUP BY ALL
"""

STREAM_BANK_THRESHOLD_ALERTS_SQL = f"""
SELECT bank_code, bank_name, window_end, {FAILURE_RATE} AS failure_rate, coalesce(alert_threshold, 0.05) AS threshold
FROM ({closed_metrics_sql("payments")}) LEFT JOIN banks USING (bank_code)
WHERE failure_rate > threshold
"""

STREAM_ALERT_TRANSITIONS_SQL = f"""
WITH {_COUNTED_WITH_ONE_STOP}
SELECT bank_code, window_end, CASE WHEN {ALERT_CONDITION} THEN 'raised' ELSE 'cleared' END AS transition, {FAILURE_RATE} AS failure_rate
FROM ({metrics_sql("counted")}) WHERE success_count + failed_count > 0
QUALIFY {ALERT_CONDITION} <> lag({ALERT_CONDITION}, 1, false) OVER (PARTITION BY bank_code ORDER BY window_end)
"""

STREAM_FAILURE_BURSTS_SQL = """
WITH failures AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY bank_code ORDER BY event_time) AS gap
    FROM payments WHERE status = 'FAILED' AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECOND) OVER (PARTITION BY bank_code ORDER BY event_time) AS burst
    FROM failures
)
SELECT bank_code, min(event_time) AS first_failure, max(event_time) AS last_failure,
       count(*) AS failed_count, sum(amount) AS failed_amount
FROM numbered GROUP BY bank_code, burst
HAVING last_failure <= (SELECT max(event_time) - INTERVAL 35 SECOND FROM failures)
"""

STREAM_PENDING_TIMEOUTS_SQL = f"""
WITH waits AS (
    SELECT payment_id, event_time AS pending_time, event_time + INTERVAL 60 SECOND AS deadline,
           min(bank_code) AS bank_code
    FROM payments WHERE status = 'PENDING' AND payment_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM waits
WHERE deadline < {watermark_sql("payments")} AND NOT EXISTS (
    SELECT 1 FROM payments outcome
    WHERE outcome.payment_id = waits.payment_id AND status IN ('SUCCESS', 'FAILED')
      AND event_time BETWEEN pending_time AND deadline)
"""

STREAM_ALERT_INBOX_SQL = f"""
WITH {SENT_ALERTS}
SELECT bank_code, window_end, failure_rate, appended_at AS first_seen,
       count(*) OVER (PARTITION BY bank_code, window_end) AS deliveries
FROM sent_alerts
QUALIFY row_number() OVER (PARTITION BY bank_code, window_end ORDER BY appended_at, topic_partition, log_offset) = 1
"""

STREAM_LATE_CORRECTIONS_SQL = f"""
WITH arrivals AS (
    SELECT *, 1 + (received_at >= '2025-03-11')::INTEGER + (received_at >= '2025-03-12')::INTEGER AS delivery
    FROM ({windowed_sql("payments")})
),
marks AS (
    SELECT step, max(event_time) - INTERVAL 5 SECOND AS mark,
           max(event_time) FILTER (delivery < step) - INTERVAL 5 SECOND AS mark_before
    FROM arrivals JOIN range(1, 4) steps(step) ON delivery <= step GROUP BY step
),
published AS (
    SELECT bank_code, window_start, window_end, step, {METRIC_AGGREGATES}
    FROM arrivals JOIN marks ON delivery <= step AND window_end <= mark
    GROUP BY bank_code, window_start, window_end, step, mark_before
    HAVING max(delivery) = step OR window_end > mark_before
)
SELECT bank_code, window_start, window_end, (row_number() OVER history)::INTEGER AS revision,
       total_amount, success_count, failed_count,
       CASE {ALERT_CONDITION}::INTEGER - lag({ALERT_CONDITION}::INTEGER, 1, 0) OVER history
            WHEN 1 THEN 'raise' WHEN -1 THEN 'withdraw' ELSE 'none' END AS alert_action
FROM published WINDOW history AS (PARTITION BY bank_code, window_start ORDER BY step)"""

STREAM_PARTITION_CATCH_UP_SQL = f"""
WITH {PARSED_MESSAGES},
arrivals AS (
    SELECT *, appended_at < CASE WHEN topic_partition % 2 = 0 THEN DATE '2025-03-12' ELSE DATE '2025-03-11' END
              AS is_early
    FROM ({windowed_sql("decoded")})
),
marks AS (
    SELECT min(early) - INTERVAL 5 SECOND AS first_mark, min(overall) - INTERVAL 5 SECOND AS second_mark
    FROM (SELECT max(event_time) FILTER (is_early) AS early, max(event_time) AS overall
          FROM arrivals GROUP BY topic_partition)
)
SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES},
       CASE WHEN window_end <= first_mark THEN 1 ELSE 2 END AS delivery_no
FROM arrivals, marks
WHERE CASE WHEN window_end <= first_mark THEN is_early ELSE window_end <= second_mark END
GROUP BY ALL"""
