"""Tests for the built-in corpus queries on a realistic sample."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from foliowatch.llm import queries
from foliowatch.llm.__main__ import main
from foliowatch.llm.token_counts import UnigramVocabulary
from foliowatch.plans import expected_sql
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.parallel import computed_ahead


@pytest.fixture(scope="module")
def results(request, spark, data_dirs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus-results")

    def run_query(session, name):
        main(
            [name, "--data", data_dirs["sample"], "--output", str(output_dir / name)],
            session,
        )
        return pq.read_table(output_dir / name)

    with computed_ahead(request, spark, run_query, "name") as futures:
        yield futures


@pytest.fixture
def result(results, name):
    return results[(name,)].result()


@pytest.fixture
def sample(data_dirs):
    return lambda table, *columns: dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dirs['sample']}/{table}.parquet"), *columns
        )
    )


@pytest.fixture
def texts(sample):
    return sample("documents", "doc_id", "text")


def of(name):
    return pytest.mark.parametrize("name", [name])


@of("personal_data")
def test_tagger_preserves_regex_spans_and_adds_cards_with_invalid_checksums(
    result, texts
):
    assert result.num_rows == len(texts)
    for doc_id, *counts, digest, reported_spans in collect_sorted_rows(result):
        spans = brute_force.find_pii_spans(texts[doc_id])
        expected_prefix = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert counts == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in brute_force.PII_PATTERNS
        ]
        assert digest == hashlib.sha256(
            expected_prefix.encode()
        ).hexdigest() and reported_spans.startswith(expected_prefix)
        assert bool(reported_spans) == bool(
            spans or re.search(r"\b\d{16}\b", texts[doc_id])
        )


@of("token_counts")
def test_token_counts_match_reference_tokenizer(result, texts):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        queries.tokenizer_file(queries.TOKEN_COUNT_VOCABULARY)
    )
    tokenizer = brute_force.build_unigram_tokenizer(vocabulary)
    assert collect_sorted_rows(result) == [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in texts.items()
    ]


@of("nearest_vectors")
def test_nearest_vectors_match_reference_sql(result, data_dirs):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{data_dirs['sample']}/embeddings.parquet")
        )
        assert_same_rows(
            result,
            connection.sql(expected_sql(queries.nearest_vectors)).to_arrow_table(),
        )


@of("quality_scores")
def test_quality_predictions_match_held_out_labels(result, texts, sample):
    labels = sample("labels", "doc_id", "quality")
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts
    ]
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    held_out = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in labels
    ]
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.95


@of("repeated_passages")
def test_repeated_passages_match_brute_force(result, texts):
    encoded = [text.encode() for text in texts.values()]
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        + (len(shared_spans), sum(end - start for start, end in shared_spans))
        for doc_id, text, spans, shared_spans in zip(
            texts,
            encoded,
            brute_force.find_repeated_spans(encoded, 400),
            brute_force.find_shared_spans(encoded, 51),
        )
        for deduplicated_text in [brute_force.remove_spans(text, spans)]
    ]


def test_reports_shared_passages_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(num_words))
        for letter, num_words in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit}",
        f"{at_limit} seven {at_limit} seven",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result = queries.repeated_passages(spark, str(tmp_path)).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "n_removed", "n_shared_passages", "n_shared_bytes"
    ) == [
        *((doc_id, 0, 1, len(over_limit)) for doc_id in (0, 1)),
        *((doc_id, 0, 0, 0) for doc_id in (2, 3, 4, 5)),
    ]


@of("benchmark_leaks")
def test_flags_exactly_the_documents_containing_benchmark_items(result, texts, sample):
    items = [item.lower() for item in sample("benchmark", "item_id", "text").values()]
    match_counts = {
        doc_id: sum(map(text.lower().__contains__, items))
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(result, "doc_id", "contaminated", "n_items") == [
        (i, count > 0, count) for i, count in match_counts.items()
    ]


@of("near_copies")
def test_near_duplicate_groups_match_brute_force(result, texts):
    fingerprints = dict(collect_sorted_rows(result, "doc_id", "fingerprint"))
    assert all(
        fingerprints[doc_id] == f"{brute_force.fingerprint(text):016x}"
        for doc_id, text in texts.items()
    )
    components = brute_force.find_connected_components(
        {doc_id: int(hex_value, 16) for doc_id, hex_value in fingerprints.items()}, 3
    )
    assert dict(collect_sorted_rows(result, "doc_id", "component_id")) == components


@of("page_articles")
def test_extracted_articles_match_html_article_elements(result, sample):
    pages = sample("pages", "page_id", "html")
    articles = zip(pages, map(brute_force.article_element_text, pages.values()))
    assert collect_sorted_rows(result, "page_id", "text", "n_chars") == [
        (page_id, text, len(text)) for page_id, text in articles
    ]


@of("packed_sequences")
def test_packs_all_tokens_with_near_optimal_sequence_count(result, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for doc_id, text in texts.items()
        for ids in [
            np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        ]
        for start in range(0, len(ids), 2048)
    ]
    assert (
        collect_sorted_rows(result.drop_columns(["sequence_id", "offset"])) == expected
    )
    assert (
        len(result["sequence_id"].unique())
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 2
    )


@of("url_verdicts")
def test_longest_matching_rule_takes_precedence(result, sample):
    urls = sample("pages", "page_id", "url")
    assert result.num_rows == len(urls)
    for page_id, host, path, *decision in collect_sorted_rows(
        result, "page_id", "host", "path", "rule", "verdict"
    ):
        assert host + path == re.split("[?#]", urls[page_id].partition("://")[2])[0]
        matching_rules = [
            [rule.host + rule.path, rule.verdict]
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert decision == max(
            matching_rules, key=lambda match: len(match[0]), default=[None, decision[1]]
        )
