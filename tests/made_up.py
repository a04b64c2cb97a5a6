"""Test data builders. All payments, banks and messages here are synthetic."""

import json
import math
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railwatch import schemas

MIDNIGHT = datetime(2025, 3, 10)

TABLE_SCHEMAS = {
    "payments": schemas.PAYMENTS,
    "payment_messages": schemas.MESSAGES,
    "payment_metrics": schemas.METRICS,
    "alert_messages": schemas.MESSAGES,
    "bank_outages": schemas.OUTAGES,
    "banks": schemas.BANKS,
    "clock_fault_messages": schemas.MESSAGES,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dictionaries; missing keys become nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def payment(
    seconds: float | None, status: str | None = "SUCCESS", **fields: object
) -> dict:
    """Return a valid payment with no ingestion lag, applying ``fields`` as overrides."""
    event_time = None if seconds is None else at(seconds)
    defaults = {
        "payment_id": "p",
        "bank_code": "A",
        "amount": 100.0,
        "payment_type": "NEFT",
        "currency": "INR",
    }
    return {
        **defaults,
        "status": status,
        "event_time": event_time,
        "received_at": event_time or MIDNIGHT,
        **fields,
    }


def window(
    start: datetime,
    success: int | None,
    failed: int | None,
    bank: str | None = "A",
    **fields: object,
) -> dict:
    """Return a metrics row for a ten-second window, applying ``fields`` as overrides."""
    bounds = {"window_start": start, "window_end": start + timedelta(seconds=10)}
    metrics = {"total_amount": 1.0, "success_count": success, "failed_count": failed}
    return {"bank_code": bank, **bounds, **metrics, **fields}


def payment_body(row: Mapping) -> dict:
    """Return the JSON payload that a producer would publish for a payment."""
    body = {name: row[name] for name in schemas.PUBLISHED_PAYMENT.names}
    body["event_time"] = row["event_time"] and row["event_time"].isoformat(
        timespec="milliseconds"
    )
    body["amount"] = (
        row["amount"]
        if row["amount"] is not None and math.isfinite(row["amount"])
        else None
    )
    return body


def payment_message(row: Mapping) -> dict:
    """Encode a payment as a message with no partition or offset."""
    return {
        "msg_key": _key(row["bank_code"]),
        "msg_value": json.dumps(payment_body(row)).encode(),
    }


def _key(bank: str | None) -> bytes | None:
    return None if bank is None else bank.encode()


# Includes codes that differ only in case or whitespace, and two that sort differently in UTF-16 and code point order.
_REGISTERED_BANKS = ["HOT", "B", "C", "D", "E", "F", "Ｚ", "\U0001f3e6"]
_UNREGISTERED_BANKS = [None, "", "hot", " B", "ZZ"]

# Deliberately corrupted message values.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b"not json",
    b"\xff\xfe",
    b'{"event_time": "2025-03-10T00:0',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with a high proportion of edge cases.

    The data is heavily skewed towards one bank, one payment ID, one timestamp and one metrics window.
    Events span midnight, daylight-saving transitions and window boundaries, and any column can be null.
    """
    rng = random.Random(seed)
    payments = _generate_payments(rng, 2500)
    metrics = _generate_metrics(rng)
    names = [
        'Say "hi", Ltd.',
        " padded ",
        "",
        None,
        "two\nlines",
        "back\\slash",
        "Crédit",
        "#hash",
    ]
    thresholds = [None, 0.0, 0.25, 0.5, None, 1.0, 0.1, None]
    banks = [
        {"bank_code": code, "bank_name": name, "alert_threshold": threshold}
        for code, name, threshold in zip(
            [*_REGISTERED_BANKS, "IDLE"],
            [*names, "Idle"],
            [*thresholds, None],
            strict=True,
        )
    ]
    return {
        "payments": payments,
        "payment_messages": _generate_messages(
            rng, rng.sample(payments, 500) + _generate_payments(rng, 1000)
        ),
        "payment_metrics": metrics,
        "alert_messages": _generate_alerts(rng, metrics),
        "bank_outages": _generate_outages(rng, metrics),
        "banks": banks,
        "clock_fault_messages": _generate_messages(
            rng, [_with_clock_fault(rng, row) for row in payments[:1200]]
        ),
    }


def _with_clock_fault(rng: random.Random, row: dict) -> dict:
    clock_skews = [
        timedelta(seconds=5),
        timedelta(seconds=5.001),
        timedelta(hours=5.5),
        timedelta(days=-90),
    ]
    faulty_times = [
        *(row["received_at"] + skew for skew in clock_skews),
        datetime(2190, 1, 1),
        datetime(1969, 12, 31, 23, 59, 50),
    ]
    return (
        {**row, "event_time": rng.choice(faulty_times)} if rng.random() < 0.2 else row
    )


def _random_bank(rng: random.Random) -> str | None:
    return (
        "HOT"
        if rng.random() < 0.4
        else rng.choice(_REGISTERED_BANKS + _UNREGISTERED_BANKS)
    )


def _generate_payments(rng: random.Random, count: int) -> list[dict]:
    peak_times = [
        datetime(2025, 3, 9, 2, 30),
        MIDNIGHT,
        *(MIDNIGHT + timedelta(days=days) for days in (1, 2, 2.5)),
    ]
    edge_case_amounts = [
        None,
        0.0,
        -0.0,
        -12.5,
        100.0,
        1000.0,
        50_000.0,
        50_000.01,
        1e-320,
        499.0,
        499.0,
    ]
    rows = []
    while len(rows) < count:
        step_ms = rng.choice([1, 1000, 5000])
        time = rng.choice(peak_times) + timedelta(
            milliseconds=rng.randint(-100_000, 100_000) // step_ms * step_ms
        )
        lag = timedelta(
            microseconds=rng.choice(
                [0, 1, 999_999, 1_000_000, -3_000_500, rng.randint(0, 40_000_000)]
            )
        )
        row = {
            "payment_id": (
                "hot"
                if rng.random() < 0.3
                else str(uuid.UUID(int=rng.getrandbits(128), version=4))
            ),
            "bank_code": _random_bank(rng),
            "amount": (
                rng.choice(edge_case_amounts)
                if rng.random() < 0.3
                else round(rng.uniform(100, 50_000), 2)
            ),
            "payment_type": rng.choice(["NEFT", "IMPS", "RTGS", "NEFT", "imps", ""]),
            "status": rng.choices(
                ["SUCCESS", "FAILED", "PENDING", "failed", ""], [10, 6, 3, 1, 1]
            )[0],
            "currency": rng.choice(["INR"] * 9 + ["inr"]),
            "event_time": time + timedelta(microseconds=rng.choice([0] * 9 + [250])),
            "received_at": (
                at(86_405) if rng.random() < 0.2 and time < at(86_405) else time + lag
            ),
        }
        if rng.random() < 0.01:
            row["amount"] = rng.choice([math.nan, math.inf, -math.inf])
        if rng.random() < 0.15:
            row[rng.choice(schemas.PUBLISHED_PAYMENT.names)] = None
        if rng.random() < 0.02:
            row["payment_id"] = rng.choice(
                ["", "5181D403-E539-4E2F-A72D-A4A7E110ECB3", f"{uuid.UUID(int=1)}\n"]
            )
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(
                {
                    **row,
                    "received_at": row["received_at"]
                    + timedelta(seconds=rng.choice([0, 2, 90, 86_400])),
                }
            )
        if row["status"] == "PENDING" and row["event_time"] and rng.random() < 0.7:
            resolved_at = row["event_time"] + timedelta(
                seconds=rng.choice([-0.001, 0, 30, 60, 60.001])
            )
            outcome = {
                "status": rng.choice(["SUCCESS", "FAILED"]),
                "bank_code": _random_bank(rng),
            }
            rows.append(
                {
                    **row,
                    **outcome,
                    "event_time": resolved_at,
                    "received_at": resolved_at,
                }
            )
    rng.shuffle(rows)
    return rows


def _assign_log_positions(rng: random.Random, messages: Iterable[dict]) -> list[dict]:
    offsets = {0: -70, 1: 2**31 - 100, 2: 2**40}
    records = []
    for message in messages:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices(
            [1, 2, 30, 64 + partition, 2**23 * partition + 5], [200, 10, 3, 2, 1]
        )[0]
        records.append(
            {**message, "topic_partition": partition, "log_offset": offsets[partition]}
        )
    return records


def _generate_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    messages = []
    for row in payments:
        body = payment_body(row)
        if body["event_time"] and rng.random() < 0.3:
            time = row["event_time"]
            india_time = (time + timedelta(hours=5, minutes=30)).isoformat(
                timespec="microseconds"
            ) + "+05:30"
            brazil_time = (time - timedelta(hours=3)).isoformat(
                timespec="seconds"
            ) + "-03:00"
            time_strings = [
                time.isoformat(sep=" "),
                time.isoformat() + "Z",
                india_time,
                brazil_time,
                "2025-02-30T00:00:00",
                "now",
            ]
            body["event_time"] = rng.choice(time_strings)
        if rng.random() < 0.2:
            body[rng.choice(["amount", "extra", "Status"])] = rng.choice(
                ["12.5", 7, True, None, [1], {"amount": 1.5}]
            )
        if rng.random() < 0.05:
            del body[rng.choice(list(body))]
        value = json.dumps(
            body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()
        if rng.random() < 0.08:
            value = rng.choice(
                [
                    *_MALFORMED_PAYLOADS,
                    value[:-1],
                    value + b" x",
                    value + value,
                    b"[" + value + b"]",
                ]
            )
        key = row["bank_code"] if rng.random() < 0.9 else _random_bank(rng)
        messages.append(
            {
                "appended_at": row["received_at"],
                "msg_key": _key(key),
                "msg_value": value,
            }
        )
    return _assign_log_positions(rng, messages)


def _generate_metrics(rng: random.Random) -> list[dict]:
    days = [
        datetime(2024, 12, 31),
        *(datetime(2025, 2, day) for day in (8, 9, 10, 11)),
        datetime(2025, 3, 3),
    ]
    base_times = [*days, datetime(2025, 3, 9), datetime(2025, 3, 9, 2), MIDNIGHT]
    rows = []
    for base_time in base_times:
        for step in range(-12, 12):
            start = base_time + timedelta(seconds=10 * step)
            degraded_banks = rng.choice(
                [
                    ("B", "C"),
                    ("C", "D"),
                    ("E", "Ｚ"),
                    _REGISTERED_BANKS if step == 3 else (),
                    (),
                ]
            )
            for bank in _REGISTERED_BANKS + _UNREGISTERED_BANKS:
                if bank != "HOT" and bank not in degraded_banks and rng.random() < 0.45:
                    continue
                failed = (
                    rng.randint(8, 30)
                    if bank in degraded_banks
                    else rng.choice([0, 1, 1, 2, 2])
                )
                success = rng.choice([0, 19, 19, 20, 38])
                row = window(
                    start,
                    success,
                    failed,
                    bank,
                    total_amount=rng.choice([None, 5.0, 7.25]),
                )
                rows.append(row)
                if rng.random() < 0.2:
                    partial_metrics = rng.choice(
                        [
                            {},
                            {"success_count": 0},
                            {"failed_count": 0},
                            {"total_amount": None},
                        ]
                    )
                    rows.append({**row, **partial_metrics})
                if rng.random() < 0.05:
                    misaligned = {
                        name: row[name] + timedelta(microseconds=1)
                        for name in ("window_start", "window_end")
                    }
                    wrong_duration = {"window_end": start + timedelta(minutes=1)}
                    null_field = {rng.choice(schemas.METRICS.names): None}
                    overrides = rng.choice(
                        [misaligned, wrong_duration, {"failed_count": -1}, null_field]
                    )
                    rows.append({**row, "success_count": 999, **overrides})
    return rows + [window(MIDNIGHT, 19, 1, "HOT")] * 800


def _generate_alerts(rng: random.Random, metrics: list[dict]) -> list[dict]:
    messages = []
    for row in metrics:
        if row["window_end"] is None or rng.random() < 0.4:
            continue
        end = row["window_end"] + timedelta(seconds=rng.choice([0] * 8 + [1, 7]))
        end_string = rng.choice(
            [f"{end:%Y-%m-%d %H:%M:%S}"] * 20
            + [end.isoformat(), "2025-02-29 00:00:00", None]
        )
        rate = rng.choice([0.5, 0.25, 1, None, "0.5"])
        body = {
            "bank_code": row["bank_code"],
            "window_end": end_string,
            "failure_rate": rate,
        }
        value = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.03
            else json.dumps(body).encode()
        )
        for _ in range(rng.choice([1, 1, 2])):
            lag = timedelta(seconds=rng.choice([5, 5, 6.0005, -20, 5e6]))
            messages.append({"appended_at": end + lag, "msg_value": value})
    return _assign_log_positions(rng, messages)


def _generate_outages(rng: random.Random, metrics: list[dict]) -> list[dict]:
    window_starts = [row["window_start"] for row in metrics if row["window_start"]]
    rows = []
    for _ in range(120):
        started_at = rng.choice(window_starts) + timedelta(
            seconds=rng.choice([0, 0, 10, 0.000001, -3.5])
        )
        ended_at = started_at + timedelta(
            seconds=rng.choice([-5, 0, 0.000001, 10, 20, 45, 100])
        )
        rows.append(
            {
                "bank_code": _random_bank(rng),
                "started_at": started_at,
                "ended_at": rng.choice([ended_at] * 9 + [None]),
            }
        )
    rows.append(
        {
            "bank_code": "F",
            "started_at": datetime(2025, 2, 9),
            "ended_at": datetime(9999, 12, 31),
        }
    )
    rows.append(
        {
            "bank_code": "E",
            "started_at": datetime(1900, 1, 1),
            "ended_at": datetime(2025, 2, 10, 0, 0, 30),
        }
    )
    rows.append({"bank_code": "B", "started_at": None, "ended_at": MIDNIGHT})
    return [{**row, "outage_id": outage_id} for outage_id, row in enumerate(rows)]
