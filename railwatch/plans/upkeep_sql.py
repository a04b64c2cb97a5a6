"""DuckDB reference queries that define the exact expected results of the ``upkeep`` jobs."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    DEDUPLICATED_WINDOWS,
    PARSED_MESSAGES,
    FAILURE_RATE,
    SENT_ALERTS,
    ROLLUP_AGGREGATES,
    METRIC_AGGREGATES,
    metrics_sql,
)

DEDUPE_PAYMENTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY payment_id) AS row_count
FROM payments WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY event_time DESC NULLS LAST, received_at DESC NULLS LAST, status DESC NULLS LAST,
             bank_code DESC NULLS LAST, amount DESC NULLS LAST, payment_type DESC NULLS LAST,
             currency DESC NULLS LAST) = 1
"""

PAYMENTS_UPSERT_SQL = f"""
WITH {PARSED_MESSAGES},
both_sides AS (
    SELECT payment_id, bank_code, amount, payment_type, status, event_time, true AS is_stored FROM payments
    UNION ALL
    SELECT payment_id, bank_code, amount, payment_type, status, event_time, false FROM decoded
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY payment_id) THEN 'updated'
            ELSE 'inserted' END AS last_action
FROM both_sides WHERE payment_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY event_time DESC, is_stored DESC, status DESC NULLS LAST, bank_code DESC NULLS LAST,
             amount DESC NULLS LAST, payment_type DESC NULLS LAST) = 1
"""

METRICS_COMPACT_SQL = f"WITH {DEDUPLICATED_WINDOWS} SELECT * FROM kept"

_SAME_WINDOW = """stored.bank_code IS NOT DISTINCT FROM fresh.bank_code
    AND stored.window_start = fresh.window_start AND stored.window_end = fresh.window_end"""

METRICS_BACKFILL_UPSERT_SQL = f"""
WITH fresh AS ({metrics_sql("payments")})
SELECT *, 'stored' AS origin FROM payment_metrics stored WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE {_SAME_WINDOW})
UNION ALL
SELECT *, if(EXISTS (SELECT 1 FROM payment_metrics stored WHERE {_SAME_WINDOW}), 'replaced', 'inserted') FROM fresh
"""

METRICS_RETENTION_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
aged AS (SELECT *, window_start < (SELECT max(window_start)::DATE - 7 FROM kept) AS is_old FROM kept)
SELECT * EXCLUDE (copies, is_old), '10s' AS grain FROM aged WHERE NOT is_old
UNION ALL
SELECT bank_code, hour_start, hour_start + INTERVAL 1 HOUR, {ROLLUP_AGGREGATES}, '1h'
FROM (SELECT *, date_trunc('hour', window_start) AS hour_start FROM aged WHERE is_old) GROUP BY bank_code, hour_start
"""

DAILY_TOTALS_REFRESH_SQL = f"""
SELECT *, event_date IN (
    SELECT event_time::DATE FROM payments WHERE received_at >= '2025-03-12' AND event_time IS NOT NULL) AS refreshed
FROM (
    SELECT event_time::DATE AS event_date, bank_code, count(*) AS payment_count, {METRIC_AGGREGATES}
    FROM payments WHERE event_time IS NOT NULL GROUP BY ALL)
"""

RESEND_LOST_ALERTS_SQL = f"""
WITH {DEDUPLICATED_WINDOWS}, {SENT_ALERTS}
SELECT bank_code, window_end, {FAILURE_RATE} AS failure_rate FROM kept
WHERE {ALERT_CONDITION} AND NOT EXISTS (
    SELECT 1 FROM sent_alerts sent
    WHERE sent.bank_code IS NOT DISTINCT FROM kept.bank_code AND sent.window_end = kept.window_end)
"""

DAILY_SETTLEMENT_CLOSE_SQL = f"""
WITH {PARSED_MESSAGES},
screened AS (
    SELECT *, coalesce(payment_id <> '' AND bank_code IN (SELECT bank_code FROM banks)
                       AND amount BETWEEN 100 AND 50000, false) AS accepted
    FROM decoded
),
ranked AS (
    SELECT *, accepted AND row_number() OVER (
        PARTITION BY accepted, payment_id
        ORDER BY event_time DESC, appended_at DESC, topic_partition DESC, log_offset DESC) = 1 AS is_current
    FROM screened
)
SELECT event_time::DATE AS event_date, bank_code,
       count(*) FILTER (is_current AND status = 'SUCCESS') AS settled_count,
       coalesce(sum(amount) FILTER (is_current AND status = 'SUCCESS'), 0) AS settled_amount,
       count(*) FILTER (is_current AND status = 'FAILED') AS failed_count,
       count(*) FILTER (is_current AND coalesce(status, '') NOT IN ('SUCCESS', 'FAILED')) AS unresolved_count,
       count(*) FILTER (accepted AND NOT is_current) AS superseded_count,
       count(*) FILTER (NOT accepted) AS rejected_count
FROM ranked GROUP BY ALL"""
