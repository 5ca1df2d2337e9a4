"""Tests for the corpus pipeline on a synthetic corpus with one case per stage. The email address is fictitious."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from foliowatch.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text("item", 30)


def generate_low_quality_text(seed):
    return "!! ".join(generate_text(seed, 80).upper().split())


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, labels),
        "benchmark": table(
            spark, {"item_id": pa.int64(), "text": pa.string()}, benchmark_items
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path, monkeypatch):
    clean_rows = [
        (doc_id, generate_text(doc_id, 20 + 15 * doc_id)) for doc_id in range(100)
    ]
    low_quality_rows = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(100, 150)
    ]
    duplicate_row = (200, clean_rows[99][1].replace(" ", "  "))
    contaminated_row = (201, f"{generate_text(201, 90)} {BENCHMARK_ITEM}")
    pii_row = (202, f"{generate_text(202, 200)} ada@mail.example")
    labels = [
        *((i, int(i < 100)) for i in range(140)),
        *((i, 1) for i, _ in make_edge_case_rows()),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        duplicate_row,
        contaminated_row,
        pii_row,
        *make_edge_case_rows(),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert (
                docs.dtypes
                == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            assert docs.filter("n_chars != length(text) OR score != 'extra'").isEmpty()
            inputs[name] = collect(docs, "doc_id", "text")
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir)

    assert inputs["quality"] == sort_nulls_last(rows)
    assert (
        {*clean_rows, duplicate_row, contaminated_row, pii_row}
        <= set(inputs["near_dedup"])
        <= set(rows) - set(low_quality_rows)
    )
    blank_rows = [row for row in inputs["near_dedup"] if not (row[1] or "").strip()]
    assert inputs["decontamination"] == sort_nulls_last(
        set(inputs["near_dedup"]) - {duplicate_row, *blank_rows[1:]}
    )
    assert inputs["pii"] == sort_nulls_last(
        set(inputs["decontamination"]) - {contaminated_row}
    )
    assert inputs["packing"] == [
        (i, (text or "").replace("ada@mail.example", "<EMAIL>"))
        for i, text in inputs["pii"]
    ]
    assert collect(pieces.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in inputs["packing"]
    ]


def test_build_resumes_from_failed_stage_and_writes_all_tokens(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, generate_text(doc_id, 10 * doc_id)) for doc_id in range(40)]
    data_dir = write_corpus(spark, tmp_path, rows, [], [])
    output_dir = tmp_path / "corpus"
    stage_calls = []

    def drop_first(spark, docs, sf_dir):
        stage_calls.append("drop_first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("fail_once")
        return (
            docs
            if stage_calls.count("fail_once") > 1
            else docs.filter("assert_true(doc_id < 30, 'disk lost') IS NULL")
        )

    stages = [
        ("drop_first", drop_first),
        ("fail_once", fail_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="disk lost"):
        corpus_pipeline.build_corpus(spark, data_dir, str(output_dir))
    counts = corpus_pipeline.build_corpus(spark, data_dir, str(output_dir))

    sequences = collect(
        spark.read.parquet(str(output_dir / "sequences")), "doc_ids", "offsets", "ids"
    )
    unpacked = [
        (doc_id, piece.tolist())
        for doc_ids, offsets, ids in sequences
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    assert sorted(unpacked) == [
        (i, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for i, text in rows[1:]
    ]
    assert stage_calls == ["drop_first", "fail_once", "fail_once"]
    assert counts == {"drop_first": 39, "fail_once": 39, "sequences": len(sequences)}


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces.collect() == []
