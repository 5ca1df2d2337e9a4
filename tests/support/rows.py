"""Builders for small test datasets. All names, titles and addresses in the tests are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliowatch.schemas import INPUT_SCHEMAS

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def page_id(index: int) -> str:
    """Return a deterministic event UUID for the given index."""
    return str(uuid.UUID(int=0xABC << 100 | index))


def page(dt: datetime | None = NOON, **overrides: Any) -> dict[str, Any]:
    """Build a page event with default values and optional field overrides."""
    defaults = {
        "page_title": "Plain",
        "user_name": "ada",
        "user_is_bot": False,
        "user_edit_count": 500,
        "domain": "aa",
    }
    return {**defaults, "dt": dt, **overrides}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from mappings or tuples using a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from mappings or tuples using a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def deliveries(spark: SparkSession, pages: Iterable[Mapping]) -> DataFrame:
    """Build a ``page_creations`` DataFrame. By default, events have unique IDs and arrive in order with no delay."""
    rows = (
        {
            "arrival_seq": index,
            "arrived_at": event["dt"] or NOON,
            "page_id": page_id(index),
            **event,
        }
        for index, event in enumerate(pages)
    )
    return make_dataframe(spark, rows, INPUT_SCHEMAS["page_creations"])


def make_stored_events(spark: SparkSession, pages: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of historical events with the ``page_events`` schema."""
    rows = ({"page_id": page_id(index), **event} for index, event in enumerate(pages))
    return make_dataframe(spark, rows, INPUT_SCHEMAS["page_events"])
