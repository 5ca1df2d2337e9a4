"""Fuzz tests that compare parsing of randomly corrupted messages against Python's JSON parser."""

from __future__ import annotations

import json
import random

from foliowatch.schemas import INPUT_SCHEMAS
from foliowatch.sources.feed import FIELD_PATHS, classify_feed_events, feed_to_messages
from foliowatch.sources.messages import validate_messages
from tests.support.compare import collect_sorted_rows
from tests.support.rows import NOON, make_dataframe

VALID_VALUES = {
    "user_name": "Adä",
    "user_is_bot": False,
    "user_edit_count": 7,
    "domain": "aa",
    "page_id": "id",
}
INVALID_VALUES = [
    "canary",
    "",
    1,
    2**31,
    -(2**31),
    2**70,
    1.0,
    float("inf"),
    True,
    None,
    [],
    [{}],
    {"domain": "x"},
]
COMPARED_COLUMNS = list(VALID_VALUES)


def generate_corrupted_json(rng, document):
    def mutate(value):
        if rng.random() < 0.1:
            return rng.choice(INVALID_VALUES)
        if isinstance(value, dict):
            return {
                key: mutate(value[key]) for key in rng.sample(list(value), len(value))
            }
        return value

    text = json.dumps(mutate(document), ensure_ascii=rng.random() < 0.5)
    split_index = rng.randrange(len(text) + 1)
    head = text[:split_index]
    tail = text[split_index:]
    return rng.choice(
        [text, text, head, head + tail[1:], head + rng.choice('{}[],:" \n\\0x') + tail]
    )


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_nested_value(document, path):
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document


def agrees(field, value, parsed):
    if field == "user_is_bot":
        return parsed is (value if isinstance(value, bool) else None)
    if field == "user_edit_count":
        return parsed == (
            value if type(value) is int and -(2**31) <= value < 2**31 else None
        )
    return parsed == value if isinstance(value, str | None) else parsed is not None


def test_corrupted_message_parsing_matches_python_json(spark):
    rng = random.Random(1)
    payloads = [
        generate_corrupted_json(rng, {**VALID_VALUES, "extra": {"list": [1]}})
        for _ in range(10_000)
    ]
    rows = [
        (message_seq, NOON, payload.encode())
        for message_seq, payload in enumerate(payloads)
    ]
    parsed = validate_messages(
        make_dataframe(spark, rows, INPUT_SCHEMAS["page_messages"])
    )
    for payload, (_, reason, *values) in zip(
        payloads,
        collect_sorted_rows(parsed, "message_seq", "reason", *COMPARED_COLUMNS),
        strict=True,
    ):
        document = parse_json_object(payload)
        assert (reason in ("empty", "malformed")) == (document is None), payload
        assert all(
            map(
                agrees,
                COMPARED_COLUMNS,
                (get_nested_value(document, field) for field in COMPARED_COLUMNS),
                values,
            )
        ), payload


def test_corrupted_feed_event_parsing_matches_python_json(spark):
    rng = random.Random(2)
    performer = {"user_text": "Adä", "user_is_bot": False, "user_edit_count": 7}
    body = {
        "page_title": "Title",
        "dt": NOON.isoformat(),
        "meta": {"id": "id", "domain": "aa"},
        "performer": performer,
    }
    payloads = [generate_corrupted_json(rng, body) for _ in range(10_000)]
    rows = [
        (feed_seq, NOON, "message", payload)
        for feed_seq, payload in enumerate(payloads)
    ]
    feed = make_dataframe(spark, rows, INPUT_SCHEMAS["feed_events"])
    parsed_by_seq = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            validate_messages(feed_to_messages(feed)), "message_seq", *COMPARED_COLUMNS
        )
    }
    for payload, (feed_seq, outcome) in zip(
        payloads,
        collect_sorted_rows(classify_feed_events(feed), "feed_seq", "outcome"),
        strict=True,
    ):
        document = parse_json_object(payload)
        fields = {
            field: get_nested_value(document, path)
            for field, path in FIELD_PATHS.items()
        }
        if document is None or fields["domain"] == "canary":
            assert (
                outcome == ("malformed" if document is None else "canary")
                and feed_seq not in parsed_by_seq
            ), payload
        else:
            assert outcome == (
                "incomplete" if None in fields.values() else "complete"
            ), payload
            assert all(
                map(
                    agrees,
                    COMPARED_COLUMNS,
                    (fields[field] for field in COMPARED_COLUMNS),
                    parsed_by_seq[feed_seq],
                )
            ), payload
