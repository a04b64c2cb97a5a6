"""DuckDB SQL fragments shared by the reference queries that compute expected results.

The queries read the tables of a data folder as views of the same name. They are written for
clarity rather than speed, and share no logic with the Spark code that they validate.
"""

METRIC_AGGREGATES = """
    sum(amount) AS total_amount,
    count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count"""

FAILURE_RATE = "failed_count / nullif(failed_count + success_count, 0)"

ALERT_CONDITION = "(20 * failed_count > failed_count + success_count)"


def windowed_sql(payments: str, seconds: int = 10) -> str:
    """Build a query that adds tumbling window bounds to ``payments``, dropping rows with a null event time."""
    return f"""
    SELECT *,
           time_bucket(INTERVAL {seconds} SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
           window_start + INTERVAL {seconds} SECOND AS window_end
    FROM {payments} WHERE event_time IS NOT NULL"""


def metrics_sql(payments: str, seconds: int = 10) -> str:
    """Build a query that aggregates ``payments`` into metrics per bank and window."""
    return f"""
    SELECT bank_code, window_start, window_end, {METRIC_AGGREGATES}
    FROM ({windowed_sql(payments, seconds)}) GROUP BY ALL"""


def watermark_sql(payments: str) -> str:
    """Build a scalar subquery for the watermark after all of ``payments`` has been read."""
    return f"(SELECT max(event_time) - INTERVAL 5 SECOND FROM {payments})"


def closed_metrics_sql(payments: str, seconds: int = 10) -> str:
    """Build a query for the window metrics that a stream emits when all of ``payments`` arrives in one batch."""
    return f"SELECT * FROM ({metrics_sql(payments, seconds)}) WHERE window_end <= {watermark_sql(payments)}"


def with_json_body(messages: str) -> str:
    """Build a query that adds ``body`` to ``messages``: the payload text if it is a JSON object, otherwise null."""
    return f"""
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM {messages})"""


def json_number(field: str) -> str:
    """Build an expression that extracts ``field`` from ``body`` if it is a JSON number, and is null otherwise."""
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (body ->> '$.{field}')::DOUBLE END"""


def parsed(messages: str) -> str:
    """Build the CTEs ``parsed`` (all ``messages`` with their payment fields) and ``decoded`` (the valid ones)."""
    return rf"""
parsed AS (
    SELECT *,
           body ->> '$.payment_id' AS payment_id,
           body ->> '$.bank_code' AS bank_code,
           {json_number("amount")} AS amount,
           body ->> '$.payment_type' AS payment_type,
           body ->> '$.status' AS status,
           body ->> '$.event_time' AS time_text,
           regexp_extract(
               time_text, '^(\d{{4}}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS part,
           try_strptime(part['day'] || ' ' || part['clock'], '%Y-%m-%d %H:%M:%S')
               + to_milliseconds(rpad(part['fraction'], 3, '0')::INTEGER)
               - to_minutes(coalesce(try_cast(part['sign'] || '60' AS INTEGER) * try_cast(part['hours'] AS INTEGER)
                                     + try_cast(part['sign'] || part['minutes'] AS INTEGER), 0)) AS event_time
    FROM ({with_json_body(messages)})
),
decoded AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)"""


PARSED_MESSAGES = parsed("payment_messages")

SENT_ALERTS = rf"""
sent_alerts AS (
    SELECT * FROM (
        SELECT topic_partition, log_offset, appended_at,
               body ->> '$.bank_code' AS bank_code,
               CASE WHEN regexp_full_match(body ->> '$.window_end', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(body ->> '$.window_end', '%Y-%m-%d %H:%M:%S') END AS window_end,
               {json_number("failure_rate")} AS failure_rate
        FROM ({with_json_body("alert_messages")}))
    WHERE window_end IS NOT NULL
)"""

IS_ALIGNED_WINDOW = "epoch_us(window_start) % 10000000 = 0 AND window_end = window_start + INTERVAL 10 SECOND"

DEDUPLICATED_WINDOWS = f"""
kept AS (
    SELECT *, count(*) OVER (PARTITION BY bank_code, window_start) AS copies
    FROM payment_metrics
    WHERE {IS_ALIGNED_WINDOW} AND success_count >= 0 AND failed_count >= 0
    QUALIFY row_number() OVER (
        PARTITION BY bank_code, window_start
        ORDER BY success_count DESC, failed_count DESC, total_amount DESC NULLS LAST) = 1
)"""

ROLLUP_AGGREGATES = """
    sum(total_amount) AS total_amount,
    sum(success_count)::BIGINT AS success_count,
    sum(failed_count)::BIGINT AS failed_count"""
