"""Strict parsing and lossless serialization of JSON messages."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    when,
)

# The sentinel field name is random so that producers can't forge it.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# ISO 8601 date and time of day. Groups: year, month, day, hour, minute, second, fraction, zone.
_ISO_EXTENDED_PATTERN = r"\A(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
_ISO_BASIC_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?:(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?:\d\d)?)?\z"
# Fast path: nearly all messages use this format, which Spark can cast directly.
_RFC3339_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``, which is null unless the text is exactly one JSON object.

    Fields that are missing or don't match their schema type are null; the other fields are preserved.

    Spark ignores content after the first JSON value and returns partial results for truncated input.
    To detect both cases, the text is wrapped in an array and followed by a sentinel. The sentinel
    parses as the second element only if the text is exactly one complete value.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    # The explode blocks predicate pushdown, which would reparse the text for every field a later filter references.
    parsed_df = df.withColumn(
        output_col, explode(array(_open(envelope, f"{fields_ddl}, ")))
    )
    payload = get(col(output_col)[_SENTINEL], 0).dropFields(_SENTINEL)
    return parsed_df.withColumn(
        output_col, when(_is_json_object(col(output_col)), payload)
    )


def _open(envelope: Column, fields_ddl: str = "") -> Column:
    return from_json(
        envelope,
        f"{_SENTINEL} array<struct<{fields_ddl}{_SENTINEL}:boolean>>, faulty string",
        _READ_OPTIONS,
    )


def _is_json_object(document: Column) -> Column:
    """Check whether a parsed document is exactly one valid JSON object, regardless of its field types."""
    values = document[_SENTINEL]
    is_single_object = (
        (size(values) == 2) & get(values, 1)[_SENTINEL] & get(values, 0).isNotNull()
    )
    # Spark marks both syntax errors and type mismatches as corrupt. Reparse those few without payload fields to tell which.
    is_well_formed = (
        document["faulty"].isNull() | _open(document["faulty"])["faulty"].isNull()
    )
    return coalesce(is_single_object & is_well_formed, lit(False))


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other text."""
    replacement = "$1-$2-$3T$4:$5:$6.$7$8"
    normalized = coalesce(
        *(
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern in (_ISO_EXTENDED_PATTERN, _ISO_BASIC_PATTERN)
        )
    )
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    with_zone = regexp_replace(with_seconds, r"(\.\d*)\z", "$1Z")
    return (
        when(text.rlike(_RFC3339_PATTERN), text)
        .otherwise(with_zone)
        .try_cast("timestamp")
    )


def to_json_message(*fields: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize the fields as one line of ASCII JSON, with full-precision UTC timestamps."""
    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "writeNonAsciiCharacterAsCodePoint": "true",
    }
    return to_json(struct(*fields), {**_WRITE_OPTIONS, **options})
