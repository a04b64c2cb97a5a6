"""DuckDB reference queries that compute the exact expected results of the jobs in ``quality``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    DEDUPLICATED_WINDOWS,
    PARSED_MESSAGES,
    FAILURE_RATE,
    SENT_ALERTS,
    METRIC_AGGREGATES,
    metrics_sql,
    windowed_sql,
    with_json_body,
)

VALIDATE_PAYMENTS_SQL = """
SELECT *, concat_ws(',',
    if(regexp_full_match(payment_id, '[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}'), NULL, 'payment_id'),
    if(bank_code IN (SELECT bank_code FROM banks), NULL, 'bank_code'),
    if(amount BETWEEN 100 AND 50000, NULL, 'amount'),
    if(payment_type IN ('NEFT', 'IMPS', 'RTGS'), NULL, 'payment_type'),
    if(status IN ('SUCCESS', 'FAILED'), NULL, 'status'),
    if(currency = 'INR', NULL, 'currency'),
    if(event_time IS NOT NULL, NULL, 'event_time')) AS failed_fields
FROM payments WHERE failed_fields <> ''
"""

UNLISTED_BANK_CODES_SQL = f"""
SELECT *, (SELECT min(banks.bank_code) FROM banks
           WHERE upper(trim(banks.bank_code, ' ')) = upper(trim(codes.bank_code, ' '))) AS likely_code
FROM (SELECT bank_code, count(*) AS payment_count, {METRIC_AGGREGATES} FROM payments GROUP BY bank_code) codes
WHERE NOT EXISTS (SELECT 1 FROM banks WHERE banks.bank_code = codes.bank_code)
"""

PAYMENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT received_at::DATE AS received_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
    FROM payments GROUP BY received_date"""
    for name in (
        "payment_id",
        "bank_code",
        "amount",
        "payment_type",
        "status",
        "currency",
        "event_time",
    )
)

PAYMENT_ID_CONFLICTS_SQL = """
SELECT payment_id, count(*) AS row_count,
       count(DISTINCT bank_code) AS bank_count, count(DISTINCT amount) AS amount_count,
       count(DISTINCT status) FILTER (status IN ('SUCCESS', 'FAILED')) = 2 AS both_outcomes
FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id
HAVING bank_count > 1 OR amount_count > 1 OR both_outcomes
"""

DUPLICATE_IMPACT_ON_ALERTS_SQL = f"""
WITH once AS (SELECT DISTINCT payment_id, bank_code, amount, status, event_time FROM payments),
counted AS (
    SELECT bank_code, window_start, version, count(*) AS row_count,
           count(*) FILTER (status = 'SUCCESS') AS success_count, count(*) FILTER (status = 'FAILED') AS failed_count
    FROM (SELECT 'raw' AS version, * FROM ({windowed_sql("payments")})
          UNION ALL BY NAME SELECT 'clean' AS version, * FROM ({windowed_sql("once")}))
    GROUP BY ALL
),
rated AS (SELECT *, {FAILURE_RATE} AS rate, {ALERT_CONDITION} AS alerts FROM counted)
SELECT raw.bank_code, raw.window_start, raw.row_count - clean.row_count AS surplus_rows,
       raw.rate AS raw_rate, clean.rate AS clean_rate,
       CASE WHEN raw.alerts = clean.alerts THEN 'none'
            WHEN raw.alerts THEN 'false_alert'
            ELSE 'hidden_alert' END AS effect
FROM rated raw JOIN rated clean
  ON raw.bank_code IS NOT DISTINCT FROM clean.bank_code AND raw.window_start = clean.window_start
WHERE raw.version = 'raw' AND clean.version = 'clean' AND raw.row_count > clean.row_count
"""

_WITH_MAX_EVENT_TIME = f"""
seen AS (
    SELECT *, max(event_time) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_seen
    FROM ({windowed_sql("payments")})
)"""

LATE_PAYMENTS_SQL = f"""
WITH {_WITH_MAX_EVENT_TIME}
SELECT payment_id, bank_code, amount, status, event_time, received_at, window_end, newest_seen
FROM seen WHERE window_end + INTERVAL 5 SECOND <= newest_seen
"""

WATERMARK_DELAY_SWEEP_SQL = f"WITH {_WITH_MAX_EVENT_TIME}" + " UNION ALL ".join(
    f"""
    SELECT {seconds} AS delay_seconds, count(*) AS late_count, count(*) FILTER (status = 'FAILED') AS late_failed,
           count(DISTINCT (bank_code, window_end)) AS affected_windows,
           count(*) / (SELECT nullif(count(*), 0) FROM seen) AS late_share
    FROM seen WHERE window_end + INTERVAL {seconds} SECOND <= newest_seen"""
    for seconds in (0, 1, 5, 10, 30, 60, 300)
)

FAST_CLOCK_IMPACT_SQL = f"""
WITH seen AS (
    SELECT *, floor((epoch_us(event_time) - epoch_us(received_at)) / 1000)::BIGINT AS lead,
           window_end + INTERVAL 5 SECOND <= max(event_time) OVER earlier AS is_late,
           window_end + INTERVAL 5 SECOND <= max(least(event_time, received_at)) OVER earlier AS is_late_anyway
    FROM ({windowed_sql("payments")})
    WINDOW earlier AS (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT bank_code, count(*) AS payment_count, count(*) FILTER (lead > 0) AS ahead_count,
       greatest(max(lead), 0) AS max_lead_ms, count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (is_late AND NOT is_late_anyway) AS late_by_fast_clocks
FROM seen GROUP BY bank_code
"""

MESSAGE_FIELD_DRIFT_SQL = f"""
SELECT appended_at::DATE AS appended_date, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS message_count,
       field.key IN ('payment_id', 'bank_code', 'amount', 'payment_type', 'status', 'event_time') AS declared
FROM (SELECT * FROM ({with_json_body("payment_messages")}) WHERE body IS NOT NULL), json_each(body) AS field
GROUP BY ALL
"""

TOPIC_PARTITION_HEALTH_SQL = f"""
WITH stepped AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY topic_partition ORDER BY log_offset) - 1 AS gap
    FROM ({with_json_body("payment_messages")})
)
SELECT topic_partition, count(*) AS message_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (msg_key IS NULL) AS keyless_count,
       count(*) FILTER (json_type(body, '$.bank_code') = 'VARCHAR' AND encode(body ->> '$.bank_code') <> msg_key)
           AS wrong_key_count
FROM stepped GROUP BY topic_partition
"""


def _versions_per_id(payments: str) -> str:
    return f"""
    SELECT payment_id, count(*) AS row_count,
           list_sort(list(DISTINCT (bank_code, amount, status, date_trunc('millisecond', event_time)))) AS versions
    FROM {payments} WHERE payment_id IS NOT NULL AND event_time IS NOT NULL GROUP BY payment_id"""


TOPIC_TABLE_RECONCILE_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT payment_id, coalesce(topic.row_count, 0) AS topic_rows, coalesce(typed.row_count, 0) AS table_rows,
       CASE WHEN table_rows = 0 THEN 'topic_only'
            WHEN topic_rows = 0 THEN 'table_only'
            WHEN topic.versions IS NOT DISTINCT FROM typed.versions THEN 'equal'
            ELSE 'differs' END AS verdict
FROM ({_versions_per_id("decoded")}) topic FULL JOIN ({_versions_per_id("payments")}) typed USING (payment_id)
"""

STORED_METRICS_INTEGRITY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM payment_metrics),
counted AS (
    SELECT count(*) FILTER (bank_code IS NULL) AS null_bank,
           count(*) FILTER (bank_code IS NOT NULL AND bank_code NOT IN (SELECT bank_code FROM banks)) AS unknown_bank,
           count(*) FILTER (window_start IS NULL OR window_end IS NULL) AS missing_bound,
           count(*) FILTER (window_end <> window_start + INTERVAL 10 SECOND) AS bad_span,
           count(*) FILTER (epoch_us(window_start) % 10000000 <> 0) AS misaligned,
           count(*) FILTER (coalesce(success_count, -1) < 0 OR coalesce(failed_count, -1) < 0) AS bad_count,
           count(*) FILTER (total_amount IS NULL) AS null_total,
           count(*) - (SELECT count(*) FROM versions) AS repeated_row,
           (SELECT count(*) FROM (
               SELECT 1 FROM versions GROUP BY bank_code, window_start, window_end HAVING count(*) > 1
           )) AS conflicting_window
    FROM payment_metrics
)
SELECT check_name, violations, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE violations)
"""

METRICS_RECONCILE_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
fresh AS ({metrics_sql("payments")}),
compared AS (
    SELECT coalesce(kept.bank_code, fresh.bank_code) AS bank_code,
           coalesce(kept.window_start, fresh.window_start) AS window_start,
           kept.total_amount AS stored_amount, fresh.total_amount AS fresh_amount,
           kept.success_count AS stored_success, fresh.success_count AS fresh_success,
           kept.failed_count AS stored_failed, fresh.failed_count AS fresh_failed
    FROM kept FULL JOIN fresh
      ON kept.bank_code IS NOT DISTINCT FROM fresh.bank_code AND kept.window_start = fresh.window_start
)
SELECT *,
       CASE WHEN stored_success IS NULL THEN 'missing'
            WHEN fresh_success IS NULL THEN 'orphan'
            WHEN stored_success <> fresh_success OR stored_failed <> fresh_failed THEN 'counts_differ'
            WHEN stored_amount IS NOT DISTINCT FROM fresh_amount THEN 'equal'
            WHEN abs(stored_amount - fresh_amount) <= 0.005 THEN 'equal'
            ELSE 'amount_differs' END AS verdict
FROM compared
WHERE window_start BETWEEN (SELECT min(window_start) FROM fresh) AND (SELECT max(window_start) FROM kept)
"""

ALERT_DELIVERY_AUDIT_SQL = f"""
WITH {DEDUPLICATED_WINDOWS}, {SENT_ALERTS},
due AS (SELECT bank_code, window_end FROM kept WHERE {ALERT_CONDITION}),
sent AS (SELECT bank_code, window_end, count(*) AS messages FROM sent_alerts GROUP BY ALL)
SELECT coalesce(due.bank_code, sent.bank_code) AS bank_code, coalesce(due.window_end, sent.window_end) AS window_end,
       coalesce(messages, 0) AS deliveries,
       CASE WHEN due.window_end IS NULL THEN 'unfounded'
            WHEN messages IS NULL THEN 'lost'
            WHEN messages = 1 THEN 'delivered'
            ELSE 'repeated' END AS verdict
FROM due FULL JOIN sent ON due.bank_code IS NOT DISTINCT FROM sent.bank_code AND due.window_end = sent.window_end
"""

ALERT_DELIVERY_LATENCY_SQL = f"""
WITH {SENT_ALERTS},
lags AS (
    SELECT window_end, floor((epoch_us(appended_at) - epoch_us(window_end)) / 1000)::BIGINT AS lag_ms
    FROM sent_alerts QUALIFY row_number() OVER (PARTITION BY bank_code, window_end ORDER BY appended_at) = 1
)
SELECT window_end::DATE AS window_date, count(*) AS alert_count, count(*) FILTER (lag_ms < 0) AS early_count,
       count(*) FILTER (lag_ms BETWEEN 0 AND 15000) AS timely_count, avg(lag_ms) AS mean_ms, max(lag_ms) AS max_ms
FROM lags GROUP BY ALL
"""

UNREADABLE_BY_SENDER_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT appended_at::DATE AS appended_date, try(decode(msg_key)) AS sender, count(*) AS message_count,
       count(*) FILTER (msg_value IS NULL OR octet_length(msg_value) = 0) AS "empty",
       count(*) FILTER (octet_length(msg_value) > 0 AND body IS NULL) AS not_json_object,
       count(*) FILTER (body IS NOT NULL AND time_text IS NULL) AS no_event_time,
       count(*) FILTER (time_text IS NOT NULL AND event_time IS NULL) AS bad_event_time,
       count(*) FILTER (event_time IS NULL) / count(*) AS unreadable_share
FROM parsed GROUP BY appended_date, sender HAVING unreadable_share > 0
"""
