"""Generate a small synthetic dataset dominated by edge cases.

One account, one domain, one title and one event ID are hot keys. Nullable fields are often null.
Timestamps tie and fall on window boundaries, rows arrive late or duplicated, and some messages are deliberately malformed.
One site's timestamps are in 1969, and some events on the partitioned topic have future timestamps.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from foliowatch.schemas import EVENT_FIELDS, INPUT_SCHEMAS
from tests.support.rows import make_arrow_table, at, page, page_id

Rows = list[dict[str, Any]]

# The last two names sort differently by code point than by UTF-16 code unit.
ACCOUNTS = [
    "ada",
    "Ada",
    "ada ",
    "",
    "~guest",
    None,
    *(f"user{i}" for i in range(20)),
    "～",
    "😀",
]
DOMAINS = ["aa.example"] * 4 + [
    "AA.example",
    "aa.example ",
    "bb.example",
    "ü.example",
    "",
    None,
]
WORDS = [
    "Storm",
    "storm",
    "flood",
    "coast",
    "the",
    "File",
    "of",
    "vote",
    "élection",
    "выборы",
    "a_b",
    "x\ty",
]
RARE_WORDS = [f"word{first}{second}" for first in "abcdef" for second in "uvwxyz"]
EDGE_CASE_TITLES = [
    *(
        None,
        "",
        " ",
        "_ _",
        "abc",
        "abcd",
        "x" * 39,
        "x" * 40,
        "😀😀😀",
        'say "hi" \\ there',
        "two  spaces",
    ),
    *(
        "Cheap_pills",
        "cheap  PILLS ",
        "Census 1984",
        "1a2a3a4a5a6a7",
        "1a2a3a\n4a5a6a7",
        "call +1 (555) 010-0199",
    ),
    *(
        "http:// nothing",
        "HTTP://loud.example",
        "٣٣٣٣٣٣٣",
        "line\u2028break",
        " ".join(RARE_WORDS),
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    '{"page_title": "cut',
    "[1, 2]",
    "null",
    '"text"',
    "{}",
]
LIVE_START_MINUTE = 4 * 60


def write_tables(data_dir: Path, tables: dict[str, Rows]) -> Path:
    """Write each input table as a directory of Parquet files. Tables not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_arrow_table(rows[part::2], schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return data_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate all input tables from the given random seed."""
    rng = random.Random(seed)
    deliveries = _generate_deliveries(rng)
    tables = {
        "page_creations": deliveries,
        "page_events": _generate_history(rng, deliveries),
        "page_messages": [_generate_message(rng, row) for row in deliveries],
        "feed_events": [_generate_feed_event(rng, row) for row in deliveries],
        "page_reviews": _generate_reviews(rng, deliveries),
        "read_requests": [
            _generate_request(rng, request_id, deliveries) for request_id in range(400)
        ],
    }
    pre_epoch_rows = _make_pre_epoch_deliveries()
    return tables | {
        "page_creations": pre_epoch_rows + deliveries,
        "page_messages": [_generate_message(rng, row) for row in pre_epoch_rows]
        + tables["page_messages"],
        "topic_records": [
            _generate_topic_record(rng, row) for row in pre_epoch_rows + deliveries
        ],
    }


def _make_pre_epoch_deliveries() -> Rows:
    """Build the earliest deliveries: enough events in the last hour of 1969 to trigger every windowed alert type."""
    last_hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    pages = (
        [(minute, "Old", False) for minute in (5, 15, 25, 35)]
        + [(59, "Old", False)] * 14
        + [(59, "Moon", True)] * 70
    )
    return [
        page(
            last_hour + timedelta(minutes=minute, seconds=i / 2),
            user_is_bot=is_bot,
            page_title=title,
        )
        | {"user_name": "elder", "domain": "old.example", "page_id": page_id(5000 + i)}
        | {"arrival_seq": i - len(pages), "arrived_at": at(LIVE_START_MINUTE)}
        for i, (minute, title, is_bot) in enumerate(pages)
    ]


def _generate_topic_record(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    partition = rng.choice([0, 0, 1, 2])
    appended_at = row["arrived_at"].replace(microsecond=0)
    future_time = appended_at + timedelta(
        seconds=rng.choice([59.999, 60, 60.001, 10**9])
    )
    message = _generate_message(
        rng, row | {"dt": future_time} if rng.random() < 0.03 else row
    )
    offset = 10**6 // (partition + 1) + row["arrival_seq"]
    return {
        **message,
        "topic_partition": partition,
        "topic_offset": offset,
        "appended_at": appended_at,
    }


def _generate_title(rng: random.Random, account: str | None) -> str | None:
    # Adjacent accounts share a host, which links them into rings (connected components).
    host_id = ACCOUNTS.index(account) + rng.randrange(2) if account in ACCOUNTS else 99
    title_weights = {
        "Storm hits the coast": 25,
        " ".join(rng.choices(WORDS, k=rng.randint(1, 4))): 35,
        " ".join(rng.sample(RARE_WORDS + WORDS, rng.choice([2, 20]))): 12,
        rng.choice(EDGE_CASE_TITLES): 20,
        f"see https://{rng.choice(['Shop', 'shop'])}{host_id}.example/x": 8,
    }
    return rng.choices(list(title_weights), list(title_weights.values()))[0]


def _generate_event(rng: random.Random, dt: datetime | None) -> dict[str, Any]:
    account = "HotBot" if rng.random() < 0.4 else rng.choice(ACCOUNTS)
    return {
        "page_title": _generate_title(rng, account),
        "page_id": rng.choices(
            [page_id(0), None, page_id(rng.randrange(1500))], [20, 5, 75]
        )[0],
        "user_name": account,
        "user_is_bot": rng.choices([account == "HotBot", True, None], [88, 6, 6])[0],
        "user_edit_count": rng.choice([None, 0, 1, 2, 3, 900]),
        "domain": rng.choice(DOMAINS),
        "dt": dt,
    }


def _generate_deliveries(rng: random.Random) -> Rows:
    rows, arrived_at = [], at(LIVE_START_MINUTE)
    for i in range(1800):
        in_burst = i % 600 > 250
        gap_seconds = (
            rng.choice([0, 0, 0.25, 2])
            if in_burst
            else rng.choices([15, 60, 300, 1800], [70, 27, 2.5, 0.5])[0]
        )
        arrived_at += timedelta(seconds=gap_seconds)
        dt = arrived_at - timedelta(
            seconds=rng.choices([0, -20, 45, 200, 4000, 20000], [75, 3, 10, 6, 4, 2])[0]
        )
        window_boundaries = [
            dt.replace(second=0, microsecond=0),
            dt.replace(minute=0, second=0, microsecond=0),
        ]
        event = _generate_event(
            rng, rng.choices([dt, *window_boundaries, None], [80, 13, 4, 3])[0]
        )
        delivered_event = rng.choice(rows) if rows and rng.random() < 0.06 else event
        rows.append({**delivered_event, "arrival_seq": 3 * i, "arrived_at": arrived_at})
    return rows


def _generate_history(rng: random.Random, deliveries: Rows) -> Rows:
    older_events = [
        _generate_event(
            rng, at(LIVE_START_MINUTE, -round(rng.expovariate(1 / 90000), 1))
        )
        for _ in range(1200)
    ]
    replayed_events = [
        {**row, "domain": rng.choice([row["domain"], "gone.example"])}
        for row in deliveries[:60]
    ]
    low_activity_events = [
        {**_generate_event(rng, at(-i)), "user_name": f"rare{num_pages}"}
        for num_pages in (1, 4, 5)
        for i in range(num_pages)
    ]
    events_by_key = {
        (row["user_name"], row["dt"]): row
        for row in older_events + replayed_events + low_activity_events
    }
    return [row for key, row in events_by_key.items() if None not in key]


def _fields(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    fields = {name: row[name] for name in EVENT_FIELDS} | {
        "dt": row["dt"] and row["dt"].isoformat()
    }
    invalid_overrides = [
        {"user_is_bot": "yes"},
        {"user_edit_count": 2**31},
        {"user_edit_count": "7"},
        {"dt": "2024-02-30T00:00Z"},
    ]
    return fields | (rng.choice(invalid_overrides) if rng.random() < 0.08 else {})


def _generate_payload(rng: random.Random, document: dict[str, Any]) -> str | None:
    return (
        rng.choice(MALFORMED_PAYLOADS)
        if rng.random() < 0.05
        else json.dumps(document, ensure_ascii=rng.random() < 0.5)
    )


def _generate_message(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    text = _generate_payload(rng, {"extra": {"dt": "ignored"}, **_fields(rng, row)})
    payload = None if text is None else text.encode()
    return {
        "message_seq": row["arrival_seq"],
        "appended_at": row["arrived_at"],
        "payload": payload,
    }


def _generate_feed_event(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    fields = _fields(rng, row)
    performer = {
        "user_text": fields["user_name"],
        **{key: fields[key] for key in ("user_is_bot", "user_edit_count")},
    }
    body = {
        "page_id": 17,
        "page_title": fields["page_title"],
        "dt": fields["dt"],
        "meta": {
            "id": fields["page_id"],
            "domain": "canary" if rng.random() < 0.03 else fields["domain"],
        },
        **({"performer": performer} if rng.random() < 0.97 else {}),
    }
    return {
        "feed_seq": row["arrival_seq"],
        "received_at": row["arrived_at"],
        "event_type": rng.choices(["message", "Message", "ping", None], [94, 2, 2, 2])[
            0
        ],
        "body": _generate_payload(rng, body),
    }


def _generate_reviews(rng: random.Random, deliveries: Rows) -> Rows:
    rows_with_links = [
        row for row in deliveries if "https://" in (row["page_title"] or "")
    ]
    reviews = [
        {
            "page_id": row["page_id"],
            "reviewed_at": row["arrived_at"]
            + timedelta(seconds=rng.choice([-1, 0, 600, 3600, 3601])),
            "is_spam": row["page_id"] != page_id(0)
            and row["user_name"] in ("ada", "user7", "user15"),
        }
        for row in rng.sample(deliveries, 200) + rows_with_links
    ]
    reviews_with_nulls = [{**row, rng.choice(list(row)): None} for row in reviews[::10]]
    conflicting_reviews = [{**row, "is_spam": False} for row in reviews[::3]]
    return reviews + reviews_with_nulls + conflicting_reviews


def _generate_request(
    rng: random.Random, request_id: int, deliveries: Rows
) -> dict[str, Any]:
    endpoints = [
        "domains",
        "user_pages",
        "page",
        "domain_pages",
        "domain_pages",
        "hourly_report",
        "editor_patterns",
    ]
    known_id = rng.choice(deliveries)["page_id"] or page_id(10**6)
    return {
        "request_id": request_id,
        "requested_at": at(rng.randrange(0, 1000, 20)),
        "endpoint": rng.choice(endpoints * 4 + ["Page", None]),
        "user_name": rng.choice([*ACCOUNTS, "nobody", *["HotBot"] * 10]),
        "page_id": rng.choice(
            [known_id, known_id, known_id.upper(), known_id[:-1], f"{known_id}\n", None]
        ),
        "domain": rng.choice([*DOMAINS, "nowhere.example"]),
        "from_ts": rng.choice([None, rng.choice(deliveries[:1200])["dt"]]),
        "to_ts": rng.choice([None, rng.choice(deliveries[600:])["dt"]]),
        "row_limit": rng.choice([None, None, 0, 1, 7, 1000, 1001]),
        "hours_back": rng.choice([None, None, 0, 1, 30, 168, 169]),
        "min_pages": rng.choice([None, -1, 0, 1, 5, 6, 31, 32, 10**6]),
    }
