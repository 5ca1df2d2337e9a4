"""Small synthetic corpora for tests. All names, addresses and numbers are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ño".split()
COMMON_WORDS = "the of and to in".split()
# Output and intermediate column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    "spans kept score n_tokens leaks fingerprint component component_id row id_hash text_hash ranges draw rank "
    "length offset sequence_id piece start group serial shard block floor host path verdict quality _salt _place a.b"
).split()


def generate_text(seed: int | str, words: int) -> str:
    """Generate text from synthetic words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return (
            rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        ) + rng.choice(["."] + [""] * 9)

    return " ".join(generate_word() for _ in range(words))


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return with_clashing_columns(
        table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` that is not already present."""
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate ids, a duplicate row, and null, empty, blank, non-ASCII and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, generate_text("no id", 120)),
        (None, None),
        (903, generate_text("twice", 120)),
        (903, generate_text("twice", 120)),
        (904, generate_text("one id", 120)),
        (904, generate_text("two texts", 120)),
        (905, "日本語の文章 😀 e\u0301 \x00 İß"),
        (-906, generate_text("long", 60_000)),
    ]


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as plain tuples, sorted by ``sort_nulls_last``."""

    def structs_to_tuples(value: object) -> object:
        if isinstance(value, dict):
            return tuple(map(structs_to_tuples, value.values()))
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    return sort_nulls_last(
        map(structs_to_tuples, df.select(*columns).toArrow().to_pylist())
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
