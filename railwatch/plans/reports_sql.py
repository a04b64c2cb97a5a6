"""DuckDB reference queries that compute the exact expected results of the jobs in ``reports``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    IS_ALIGNED_WINDOW,
    DEDUPLICATED_WINDOWS,
    FAILURE_RATE,
    ROLLUP_AGGREGATES,
    METRIC_AGGREGATES,
)

METRICS_ROLLUP_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
periods AS (
    SELECT grain, bank_code, date_trunc(grain, window_start) AS period_start, count(*) AS window_count, {ROLLUP_AGGREGATES}
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM kept) GROUP BY ALL
)
SELECT *, {FAILURE_RATE} AS failure_rate FROM periods
"""

DAILY_BANK_REPORT_EXPORT_SQL = """
WITH active AS (
    SELECT event_time::DATE AS event_date, banks.bank_code, count(*) AS payments,
           sum(amount) AS attempted, sum(amount) FILTER (status = 'SUCCESS') AS settled,
           sum(amount) FILTER (status = 'FAILED') AS failed
    FROM payments LEFT JOIN banks ON payments.bank_code = banks.bank_code
    WHERE event_time IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT bank_code, bank_name, unnest((SELECT list(DISTINCT event_date) FROM active)) AS event_date FROM banks
),
lines AS (SELECT * FROM listed FULL JOIN active USING (event_date, bank_code))
SELECT event_date, bank_code, bank_name, coalesce(payments, 0) AS payment_count,
       coalesce(attempted, 0) AS attempted_amount, coalesce(settled, 0) AS settled_amount,
       coalesce(failed, 0) AS failed_amount,
       coalesce(payments, 0) / sum(payments) OVER (PARTITION BY event_date) AS payment_share
FROM lines
"""

PAYMENT_TYPE_SUBTOTALS_SQL = f"""
SELECT *, {FAILURE_RATE} AS failure_rate FROM (
    SELECT ['bank_type', 'bank', 'type', 'all'][grouping(bank_code, payment_type) + 1] AS level,
           bank_code, payment_type, count(*) AS payment_count, {METRIC_AGGREGATES}
    FROM payments GROUP BY CUBE (bank_code, payment_type))
WHERE payment_count > 0
"""

PEAK_THROUGHPUT_SQL = """
WITH loads AS (
    SELECT received_at::DATE AS received_date, bank_code, received_at,
           count(*) OVER (PARTITION BY bank_code ORDER BY received_at
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 999999 MICROSECOND FOLLOWING) AS load
    FROM payments
)
SELECT received_date, bank_code, count(*) AS payment_count, max(load) AS peak_per_second,
       first(received_at ORDER BY load DESC, received_at) AS peak_start
FROM loads GROUP BY ALL
"""

BANK_STATUS_BOARD_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
latest AS (
    SELECT bank_code, window_end, {FAILURE_RATE} AS failure_rate,
           date_diff('second', window_end, (SELECT max(window_end) FROM kept)) AS age_seconds,
           max(window_end) FILTER {ALERT_CONDITION} OVER (PARTITION BY bank_code) AS last_alert_end
    FROM kept QUALIFY row_number() OVER (PARTITION BY bank_code ORDER BY window_end DESC) = 1
)
SELECT bank_code, bank_name, window_end, failure_rate, age_seconds, last_alert_end
FROM banks LEFT JOIN latest USING (bank_code)
"""

ROLLING_FAILURE_RATE_SQL = f"""
WITH {DEDUPLICATED_WINDOWS}
SELECT *, rolling_failed / nullif(rolling_failed + rolling_success, 0) AS rolling_rate FROM (
    SELECT bank_code, window_start, count(*) OVER span AS window_count,
           (sum(success_count) OVER span)::BIGINT AS rolling_success,
           (sum(failed_count) OVER span)::BIGINT AS rolling_failed
    FROM kept
    WINDOW span AS (PARTITION BY bank_code ORDER BY window_start RANGE INTERVAL 119 SECOND PRECEDING))
"""

BANK_SILENT_SPANS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT bank_code, window_start, window_end
    FROM payment_metrics WHERE bank_code IS NOT NULL AND {IS_ALIGNED_WINDOW}
),
gaps AS (
    SELECT bank_code, lag(window_end) OVER (PARTITION BY bank_code ORDER BY window_start) AS silent_from,
           window_start AS silent_until
    FROM seen QUALIFY silent_until >= silent_from + INTERVAL 30 SECOND
),
starts AS (SELECT DISTINCT window_start FROM seen)
SELECT *, (SELECT count(*) FROM starts
           WHERE window_start >= silent_from AND window_start < silent_until) AS active_windows
FROM gaps
"""

BANK_DAILY_AVAILABILITY_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
days AS (
    SELECT window_start::DATE AS window_date, bank_code, count(*) AS rated_windows,
           count(*) FILTER {ALERT_CONDITION} AS alert_windows, count(*) FILTER (NOT {ALERT_CONDITION}) / count(*) AS availability,
           sum(failed_count) / sum(failed_count + success_count) AS failure_rate
    FROM kept WHERE success_count + failed_count > 0 GROUP BY ALL
)
SELECT today.*, rank() OVER (PARTITION BY today.window_date ORDER BY today.failure_rate DESC) AS worst_rank,
       yesterday.failure_rate AS previous_rate
FROM days today LEFT JOIN days yesterday
  ON today.bank_code IS NOT DISTINCT FROM yesterday.bank_code AND today.window_date = yesterday.window_date + 1
"""

AMOUNT_PERCENTILES_SQL = """
WITH ranked AS (
    SELECT bank_code, payment_type, amount,
           count(*) OVER (PARTITION BY bank_code, payment_type ORDER BY amount) AS at_or_below,
           count(*) OVER (PARTITION BY bank_code, payment_type) AS total
    FROM payments WHERE isfinite(amount)
)
SELECT bank_code, payment_type, count(*) AS amount_count, min(amount) AS min_amount,
       min(amount) FILTER (100 * at_or_below >= 50 * total) AS p50,
       min(amount) FILTER (100 * at_or_below >= 95 * total) AS p95,
       min(amount) FILTER (100 * at_or_below >= 99 * total) AS p99,
       max(amount) AS max_amount
FROM ranked GROUP BY ALL
"""

AMOUNT_BAND_FAILURES_SQL = f"""
WITH bands AS (
    SELECT payment_type,
           CASE WHEN NOT isfinite(amount) THEN NULL
                WHEN amount >= 50000 THEN 50000 WHEN amount >= 25000 THEN 25000 WHEN amount >= 10000 THEN 10000
                WHEN amount >= 5000 THEN 5000 WHEN amount >= 1000 THEN 1000 WHEN amount >= 0 THEN 0 END AS band_start,
           count(*) AS payment_count, {METRIC_AGGREGATES}
    FROM payments GROUP BY ALL
)
SELECT * EXCLUDE (total_amount), {FAILURE_RATE} AS failure_rate,
       payment_count / sum(payment_count) OVER (PARTITION BY payment_type) AS type_share
FROM bands
"""

LARGEST_FAILED_PAYMENTS_SQL = """
SELECT event_date, bank_code,
       (row_number() OVER (PARTITION BY event_date, bank_code
                           ORDER BY amount DESC, event_time, payment_id NULLS LAST))::INTEGER AS place,
       payment_id, amount, event_time
FROM (SELECT DISTINCT event_time::DATE AS event_date, bank_code, payment_id, amount, event_time
      FROM payments WHERE status = 'FAILED' AND event_time IS NOT NULL AND isfinite(amount))
QUALIFY place <= 5
"""

PENDING_RESOLUTION_TIMES_SQL = """
WITH waits AS (
    SELECT payment_id, event_time AS since, min(bank_code) AS bank_code
    FROM payments WHERE status = 'PENDING' AND payment_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
ended AS (
    SELECT waits.bank_code, first(status ORDER BY event_time, status) AS outcome,
           (epoch_us(min(event_time)) - epoch_us(since)) // 1000 AS waited
    FROM waits LEFT JOIN (SELECT * FROM payments WHERE status IN ('SUCCESS', 'FAILED')) outcomes
      ON outcomes.payment_id = waits.payment_id AND event_time >= since
    GROUP BY waits.payment_id, since, waits.bank_code
)
SELECT bank_code, count(*) AS wait_count, count(*) FILTER (outcome = 'SUCCESS') AS succeeded_count,
       count(*) FILTER (outcome = 'FAILED') AS failed_count, count(*) FILTER (outcome IS NULL) AS unresolved_count,
       avg(waited) AS mean_wait_ms, max(waited) AS max_wait_ms
FROM ended GROUP BY bank_code
"""
