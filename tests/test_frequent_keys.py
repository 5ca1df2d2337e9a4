"""Tests for flagging rows with frequent keys."""

from __future__ import annotations

import pytest

from foliowatch.operators.frequent_keys import flag_frequent_keys
from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_dataframe


@pytest.mark.parametrize(
    ("max_words", "most_strays"),
    [(1, 1000), (1000, 10)],
    ids=["full filter", "roomy filter"],
)
def test_flags_all_frequent_key_rows_with_bounded_false_positives(
    spark, max_words, most_strays
):
    frequent_keys = [None, *range(200)] * 3
    rare_keys = [*range(200, 700)] * 2
    df = make_dataframe(
        spark, enumerate([*frequent_keys, *rare_keys]), "id bigint, key bigint"
    )
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            flag_frequent_keys(df, ["key"], 3, "often", max_words), "id", "often"
        )
    ]
    assert len(flags) == len(frequent_keys) + len(rare_keys)
    assert all(flags[: len(frequent_keys)])
    assert sum(flags[len(frequent_keys) :]) <= most_strays
