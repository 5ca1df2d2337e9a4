"""What the ready-made queries must return, according to the SQL beside them."""

from __future__ import annotations

import pyarrow as pa

from foliowatch.plans import all_queries, expected_sql
from tests.support.compare import assert_same_rows, connect, run_sql

QUERIES = all_queries()

# Columns whose values are a query's free choice, and which its SQL therefore leaves out.
NONDETERMINISTIC_COLUMNS = {
    "bot_alert_topic_messages": ["message"],
    "stream_keyword_burst_alerts": ["sample_pages"],
    "stream_provisional_spike_alerts": ["sample_pages"],
}
# Columns that a query estimates and its SQL counts exactly.
ESTIMATED_COLUMNS = {
    "approx_rolling_authors": ["authors_24h", "authors_168h"],
    "approx_unique_authors_rollup": ["unique_authors"],
    "serve_active_domains": ["unique_authors"],
    "stream_language_activity": ["unique_authors"],
}


def assert_matches_sql(name: str, result: pa.Table, data_dir: str) -> None:
    """Require a result to be what the named query's SQL gives."""
    expected = run_sql(data_dir, expected_sql(QUERIES[name]))
    assert_same_rows(
        result.drop_columns(NONDETERMINISTIC_COLUMNS.get(name, [])),
        expected,
        ESTIMATED_COLUMNS.get(name, ()),
    )


def count_application_output_rows(output_name: str, data_dir: str) -> int:
    """Count the rows of one output of the live application, with the parsed messages as deliveries."""
    with connect(data_dir) as connection:
        parsed = expected_sql(QUERIES["parse_page_messages"])
        columns = (
            "message_seq AS arrival_seq, NULL AS arrived_at, * EXCLUDE (message_seq)"
        )
        connection.execute(
            f"CREATE OR REPLACE VIEW page_creations AS SELECT {columns} FROM ({parsed})"
        )
        connection.execute(
            "CREATE TABLE no_events AS SELECT * FROM page_events LIMIT 0"
        )
        connection.execute(
            "CREATE OR REPLACE VIEW page_events AS SELECT * FROM no_events"
        )
        return (
            connection.sql(expected_sql(QUERIES[f"stream_{output_name}"]))
            .to_arrow_table()
            .num_rows
        )
