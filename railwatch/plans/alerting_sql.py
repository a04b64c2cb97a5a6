"""DuckDB reference queries that define the exact results of the jobs in ``alerting``."""

from railwatch.plans.common_sql import (
    ALERT_CONDITION,
    DEDUPLICATED_WINDOWS,
    FAILURE_RATE,
    SENT_ALERTS,
    windowed_sql,
)

_VALID_OUTAGES = "outages AS (SELECT * FROM bank_outages WHERE bank_code IS NOT NULL AND started_at < ended_at)"

ALERT_EPISODES_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
alerting AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_end) OVER (PARTITION BY bank_code ORDER BY window_start) AS opens
    FROM kept WHERE {ALERT_CONDITION}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bank_code ORDER BY window_start) AS episode FROM alerting
)
SELECT bank_code, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
       sum(numbered.failed_count)::BIGINT AS failed_count,
       max(numbered.failed_count / (numbered.failed_count + success_count)) AS peak_rate
FROM numbered GROUP BY bank_code, episode
"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE {SENT_ALERTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bank_code ORDER BY window_end) AS number
    FROM (SELECT DISTINCT bank_code, window_end FROM sent_alerts)
),
walk AS (
    SELECT bank_code, number, window_end AS notified_at FROM numbered WHERE number = 1
    UNION ALL
    SELECT next.bank_code, next.number, if(window_end >= notified_at + INTERVAL 60 SECOND, window_end, notified_at)
    FROM walk JOIN numbered next ON next.bank_code IS NOT DISTINCT FROM walk.bank_code AND next.number = walk.number + 1
)
SELECT bank_code, notified_at AS window_end, count(*) - 1 AS suppressed_count FROM walk GROUP BY ALL
"""

NETWORK_WIDE_FAILURES_SQL = f"""
WITH {DEDUPLICATED_WINDOWS}
SELECT window_start, count(*) AS rated_banks, count(*) FILTER {ALERT_CONDITION} AS alerting_banks,
       sum(failed_count) / sum(failed_count + success_count) AS network_rate,
       first(bank_code ORDER BY failed_count DESC, bank_code) FILTER {ALERT_CONDITION} AS worst_bank
FROM kept JOIN banks USING (bank_code) WHERE success_count + failed_count > 0
GROUP BY window_start HAVING alerting_banks >= 3 AND 3 * alerting_banks >= rated_banks
"""

ALERT_DRILLDOWN_SQL = f"""
WITH counted AS (
    SELECT *,
           count(*) FILTER (status = 'SUCCESS') OVER (PARTITION BY bank_code, window_end) AS success_count,
           count(*) FILTER (status = 'FAILED') OVER (PARTITION BY bank_code, window_end) AS failed_count,
           count(*) FILTER (status = 'FAILED') OVER (PARTITION BY bank_code, window_end, payment_type) AS type_failures
    FROM ({windowed_sql("payments")})
)
SELECT bank_code, window_end, {FAILURE_RATE} AS failure_rate, payment_id, payment_type, amount, event_time, type_failures
FROM counted WHERE status = 'FAILED' AND {ALERT_CONDITION}
"""

FAILURE_STREAKS_SQL = """
WITH outcomes AS (
    SELECT DISTINCT bank_code, payment_id, status, event_time
    FROM payments WHERE status IN ('SUCCESS', 'FAILED') AND event_time IS NOT NULL
),
placed AS (
    SELECT *,
           count(*) FILTER (status = 'SUCCESS') OVER (PARTITION BY bank_code ORDER BY event_time) AS successes_so_far,
           min(event_time) FILTER (status = 'SUCCESS') OVER (
               PARTITION BY bank_code ORDER BY event_time
               RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
    FROM outcomes
)
SELECT bank_code, min(event_time) AS streak_start, max(event_time) AS streak_end, count(*) AS streak_length,
       min(next_success) AS recovered_at
FROM placed WHERE status = 'FAILED' GROUP BY bank_code, successes_so_far HAVING streak_length >= 3
"""

_RULE_COUNTS = " UNION ALL ".join(f"""
    SELECT {percent} AS threshold_pct, {volume} AS min_payments,
           count(*) FILTER (rated >= {volume} AND 100 * failed_count > {percent} * rated) AS alert_count,
           count(*) FILTER (rated >= {volume} AND 100 * failed_count > {percent} * rated AND down) AS true_alerts,
           count(*) FILTER (down) AS down_windows
    FROM labelled""" for percent in (5, 10, 20, 40) for volume in (1, 10, 50))

_LABELLED_WINDOWS = f"""{DEDUPLICATED_WINDOWS}, {_VALID_OUTAGES},
labelled AS (
    SELECT *, success_count + failed_count AS rated, EXISTS (
        SELECT 1 FROM outages
        WHERE outages.bank_code = kept.bank_code AND window_start < ended_at AND window_end > started_at) AS down
    FROM kept
)"""

OUTAGE_FAILURE_COST_SQL = f"""
WITH {_LABELLED_WINDOWS}
SELECT *, failed_count - payment_count * usual_rate AS excess_failures FROM (
    SELECT bank_code, count(*) FILTER (down) AS down_windows, (sum(rated) FILTER (down))::BIGINT AS payment_count,
           (sum(labelled.failed_count) FILTER (down))::BIGINT AS failed_count,
           sum(labelled.failed_count) FILTER (NOT down) / nullif(sum(rated) FILTER (NOT down), 0) AS usual_rate
    FROM labelled GROUP BY bank_code HAVING down_windows > 0)
"""

ALERT_RULE_BACKTEST_SQL = f"""
WITH {_LABELLED_WINDOWS}
SELECT *, true_alerts / nullif(alert_count, 0) AS alert_precision, true_alerts / nullif(down_windows, 0) AS alert_recall
FROM ({_RULE_COUNTS})
"""

BANK_THRESHOLD_ADVICE_SQL = f"""
WITH {_LABELLED_WINDOWS},
tried AS (
    SELECT bank_code, pct::INTEGER AS threshold_pct,
           count(*) FILTER (NOT down) AS healthy_windows,
           count(*) FILTER (NOT down AND 100 * failed_count > pct * rated) AS false_alerts,
           count(*) FILTER (down) AS down_windows,
           count(*) FILTER (down AND 100 * failed_count > pct * rated) AS caught_windows
    FROM (SELECT *, unnest(range(101)) AS pct FROM labelled)
    WHERE rated > 0 AND bank_code IN (SELECT bank_code FROM banks) GROUP BY ALL
)
SELECT * FROM tried WHERE healthy_windows > 0 AND 100 * false_alerts <= healthy_windows
QUALIFY row_number() OVER (PARTITION BY bank_code ORDER BY threshold_pct) = 1
"""

OUTAGE_DETECTION_DELAY_SQL = f"""
WITH {SENT_ALERTS}, {_VALID_OUTAGES}
SELECT outage_id, outages.bank_code, count(DISTINCT window_end) AS alert_windows, min(appended_at) AS first_alert_at,
       floor((epoch_us(first_alert_at) - epoch_us(started_at)) / 1000)::BIGINT AS delay_ms
FROM outages LEFT JOIN sent_alerts
  ON outages.bank_code = sent_alerts.bank_code
 AND window_end > started_at AND window_end - INTERVAL 10 SECOND < ended_at
GROUP BY outage_id, outages.bank_code, started_at
"""

BASELINE_FAILURE_ANOMALIES_SQL = f"""
WITH {DEDUPLICATED_WINDOWS},
weighed AS (
    SELECT bank_code, window_start, success_count + failed_count AS payment_count, failed_count,
           sum(failed_count) OVER history AS past_failed, sum(success_count + failed_count) OVER history AS past_rated
    FROM kept
    WINDOW history AS (PARTITION BY bank_code ORDER BY window_start::DATE
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
scored AS (
    SELECT * EXCLUDE (past_failed, past_rated), (past_failed + 1) / (past_rated + 2) AS baseline_rate,
           (failed_count - payment_count * baseline_rate)
               / sqrt(payment_count * baseline_rate * (1 - baseline_rate)) AS z_score
    FROM weighed WHERE past_rated > 0 AND payment_count > 0
)
SELECT * FROM scored WHERE z_score > 4
"""

FAILURE_SHIFT_DETECTION_SQL = f"""
WITH RECURSIVE {DEDUPLICATED_WINDOWS},
steps AS (
    SELECT bank_code, window_start, 19 * failed_count - success_count AS step,
           row_number() OVER (PARTITION BY bank_code ORDER BY window_start) AS number
    FROM kept
),
walk AS (
    SELECT bank_code, number, window_start, window_start AS rising_since, greatest(step, 0) AS score
    FROM steps WHERE number = 1
    UNION ALL
    SELECT next.bank_code, next.number, next.window_start,
           if(score BETWEEN 1 AND 199, rising_since, next.window_start),
           greatest(if(score < 200, score, 0) + step, 0)
    FROM walk JOIN steps next ON next.bank_code IS NOT DISTINCT FROM walk.bank_code AND next.number = walk.number + 1
)
SELECT bank_code, window_start, rising_since, score / 20 AS excess_failures FROM walk WHERE score >= 200
"""

CO_FAILING_BANK_GROUPS_SQL = f"""
WITH RECURSIVE {DEDUPLICATED_WINDOWS},
severe AS (
    SELECT bank_code, window_start, count(*) OVER (PARTITION BY bank_code) AS moments
    FROM kept JOIN banks USING (bank_code)
    WHERE failed_count >= 3 AND 5 * failed_count > failed_count + success_count
),
links AS (
    SELECT one.bank_code, other.bank_code AS partner
    FROM severe one JOIN severe other ON one.window_start = other.window_start AND one.bank_code <> other.bank_code
    GROUP BY one.bank_code, partner, one.moments, other.moments
    HAVING count(*) >= 3 AND 5 * count(*) >= one.moments + other.moments - count(*)
),
reach AS (
    SELECT bank_code, bank_code AS reached FROM banks
    UNION
    SELECT reach.bank_code, partner FROM reach JOIN links ON links.bank_code = reached
)
SELECT bank_code, min(reached) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.bank_code = reach.bank_code) AS link_count
FROM reach GROUP BY bank_code
"""
