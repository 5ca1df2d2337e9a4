"""Tests for the feed and topic sources. The malformed messages are synthetic test data."""

from __future__ import annotations

import json

from foliowatch.schemas import ARRIVAL_ORDER, EVENT_FIELDS, INPUT_SCHEMAS
from foliowatch.sources.feed import classify_feed_events, feed_to_messages
from foliowatch.sources.messages import (
    from_kafka_records,
    validate_messages,
    parse_messages,
    partition_offset_columns,
)
from foliowatch.sources.tables import read_table
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.rows import NOON, at, make_dataframe

VALID_EVENT = dict(
    zip(
        EVENT_FIELDS,
        ["Tïtle", "id", "ada", False, 7, "aa", "2024-05-06T12:00:00Z"],
        strict=True,
    )
)
FEED_EVENT_BODY = {
    "page_title": "Tïtle",
    "page_id": 17,
    "dt": "2024-05-06T14:00:00+02:00",
    "meta": {"id": "id", "domain": "aa", "dt": "ignored"},
    "performer": {"user_text": "ada", "user_is_bot": False, "user_edit_count": 7},
}
JSON_INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"whole":true} junk',
    ',{"seal":true}]}',
    "]}",
    ',{"x":',
)
DUPLICATE_KEY_SUFFIX = ',"x":{"a":1,"a":2}}'


def payload(**overrides):
    return json.dumps(VALID_EVENT | overrides).encode()


def inspect_payloads(spark, payloads):
    rows = [(seq, NOON, data) for seq, data in enumerate(payloads)]
    return validate_messages(
        make_dataframe(spark, rows, INPUT_SCHEMAS["page_messages"])
    )


def feed(spark, events):
    return make_dataframe(
        spark,
        [(seq, NOON, *event) for seq, event in enumerate(events)],
        INPUT_SCHEMAS["feed_events"],
    )


def test_payload_other_than_single_json_object_is_malformed_with_null_fields(spark):
    malformed = [
        *(
            payload()[:-1],
            payload() + b" x",
            payload() + payload(),
            payload() + b"," + payload(),
        ),
        *(
            b"[" + payload() + b"]",
            b"null",
            b"7",
            b" ",
            b"{'page_id': 'id'}",
            b'{"page_id": "id",}',
        ),
        *(
            b'{"page_id": "\xff"}',
            b'{"page_id": "id", "extra": NaN}',
            b'{"user_is_bot": "yes", "page_id": "cut',
        ),
        *(payload() + suffix.encode() for suffix in JSON_INJECTION_SUFFIXES),
    ]
    assert collect_sorted_rows(
        inspect_payloads(spark, malformed), *EVENT_FIELDS, "reason"
    ) == [(*[None] * 7, "malformed")] * len(malformed)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_fields = [("user_is_bot", value) for value in ("true", 1, [True], {"a": 1})]
    invalid_fields += [("user_edit_count", value) for value in ("7", 2**31, 1.5, True)]
    parsed_df = inspect_payloads(
        spark, [payload(**{field: value}) for field, value in invalid_fields]
    )
    events = [VALID_EVENT | {"dt": NOON, field: None} for field, _ in invalid_fields]
    expected = [(seq, *event.values(), None) for seq, event in enumerate(events)]
    assert (
        collect_sorted_rows(parsed_df, "message_seq", *EVENT_FIELDS, "reason")
        == expected
    )


def test_duplicate_key_with_type_mismatch_is_still_valid(spark):
    message = payload(user_is_bot="yes")[:-1] + DUPLICATE_KEY_SUFFIX.encode()
    assert collect_sorted_rows(
        inspect_payloads(spark, [message]), "page_id", "user_is_bot", "reason"
    ) == [("id", None, None)]
    body = (
        json.dumps(FEED_EVENT_BODY | {"performer": {"user_is_bot": "yes"}})[:-1]
        + DUPLICATE_KEY_SUFFIX
    )
    events_df = feed(
        spark,
        [
            ("message", body),
            *(
                ("message", json.dumps(FEED_EVENT_BODY) + suffix)
                for suffix in JSON_INJECTION_SUFFIXES
            ),
        ],
    )
    assert collect_sorted_rows(feed_to_messages(events_df), "message_seq") == [(0,)]
    assert collect_sorted_rows(classify_feed_events(events_df), "outcome") == [
        ("incomplete",)
    ] + [("malformed",)] * len(JSON_INJECTION_SUFFIXES)


def test_rejection_reason_is_first_validation_failure(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b'{"Page_Id": "id"}': "no_page_id",
        payload(user_name=None, dt=None): "no_user_name",
        payload(domain=None): "no_domain",
        payload(dt=None): "no_dt",
        payload(dt="yesterday"): "bad_dt",
        payload(dt=1714996800): "bad_dt",
        payload(user_name="", page_title=None): None,
    }
    assert (
        dict(collect_sorted_rows(inspect_payloads(spark, reasons), "payload", "reason"))
        == reasons
    )


def test_feed_events_are_classified_by_first_matching_rule(spark):
    outcomes = {
        ("message", json.dumps(FEED_EVENT_BODY)): "complete",
        (
            "message",
            json.dumps(
                FEED_EVENT_BODY
                | {"performer": FEED_EVENT_BODY["performer"] | {"user_is_bot": "no"}}
            ),
        ): "complete",
        ("message", json.dumps(FEED_EVENT_BODY | {"performer": None})): "incomplete",
        ("message", json.dumps(FEED_EVENT_BODY | {"meta": "flat"})): "incomplete",
        ("message", json.dumps({"meta": {"domain": "canary"}})): "canary",
        ("message", json.dumps(FEED_EVENT_BODY)[:-1]): "malformed",
        ("message", None): "malformed",
        ("Message", json.dumps(FEED_EVENT_BODY)): "not_message",
        (None, "broken"): "not_message",
    }
    events_df = feed(spark, outcomes)
    assert collect_sorted_rows(
        classify_feed_events(events_df), "feed_seq", "outcome"
    ) == list(enumerate(outcomes.values()))
    assert collect_sorted_rows(feed_to_messages(events_df), "message_seq") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_feed_event_is_flattened_to_seven_field_message(spark):
    ((message,),) = collect_sorted_rows(
        feed_to_messages(feed(spark, [("message", json.dumps(FEED_EVENT_BODY))])),
        "payload",
    )
    assert json.loads(message) == VALID_EVENT | {"dt": "2024-05-06T12:00:00.000000Z"}


def test_each_feed_body_is_parsed_once(spark, data_dirs):
    messages_df = feed_to_messages(
        read_table(spark, data_dirs["awkward"], "feed_events")
    )
    from_json_calls = get_physical_plan(messages_df).split("from_json(")[1:]
    assert (
        sum("page_title" in call.partition("faulty")[0] for call in from_json_calls)
        == 1
    )


def test_kafka_records_are_ordered_by_time_then_partition_then_offset(spark):
    positions = [
        (at(-60), 0, 900),
        (NOON, 0, 2**40),
        (NOON, 1, 10),
        (NOON, 1, 11),
        (at(0, 0.001), 0, 2**40 + 1),
    ]
    records_df = make_dataframe(
        spark,
        [
            (*position, payload(page_title=str(index)))
            for index, position in enumerate(positions)
        ],
        "timestamp timestamp, partition int, offset bigint, value binary",
    )
    parsed_df = parse_messages(from_kafka_records(records_df))
    assert [
        row[-1] for row in collect_sorted_rows(parsed_df, *ARRIVAL_ORDER, "page_title")
    ] == list("01234")
    assert (
        collect_sorted_rows(parsed_df.select("arrived_at", *partition_offset_columns()))
        == positions
    )
