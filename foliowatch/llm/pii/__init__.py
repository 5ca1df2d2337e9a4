"""Detect and mask personally identifiable information (PII).

Regex patterns with checksums detect email addresses, IP addresses, card numbers and phone numbers in standard
formats. A character-level BiLSTM-CRF, trained on labelled spans, adds what they miss. Every text is
scanned in full, in one pass without a shuffle. For PII types that require evidence, such as nine digits, the LSTM
starts at anchor positions that any qualifying span must overlap, and expands to the span's boundaries. This
produces the same spans as scoring every window, which is what it does for the other types.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from foliowatch.llm.common.batches import as_text, map_chunks
from foliowatch.llm.pii.examples import LEARNED_KINDS, build_labelled_passages
from foliowatch.llm.pii.patterns import Span
from foliowatch.llm.pii.spans import (
    SPANS_TYPE,
    all_spans,
    find_evidence_anchors,
    masked,
    spans_to_arrow,
)
from foliowatch.llm.pii.tagger import Tagger, train_tagger

# Large enough that the tagger's batches of windows are nearly always full.
CHUNK_BYTES = 1 << 21


def train_corpus_tagger(docs: DataFrame, max_passages: int = 3000) -> Tagger:
    """Train a tagger on at most ``max_passages`` passages of an unlabelled corpus.

    For manually labelled spans of any type, use ``train_tagger`` instead.
    """
    return train_tagger(build_labelled_passages(docs, max_passages), LEARNED_KINDS)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of ``kind``, ``start`` and ``end`` structs, using end-exclusive code point offsets.

    Regex matches come first, in the order email, ip, card, phone, and are never modified by the
    tagger. Null and empty texts have no spans, and identical texts produce identical spans.
    """

    def detect_in_chunk(chunk: pa.Array) -> pa.Array:
        return spans_to_arrow(_detect_spans(chunk.to_pylist(), tagger))

    return docs.withColumn(
        "spans", map_chunks(detect_in_chunk, as_text("text"), SPANS_TYPE, CHUNK_BYTES)
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``. Null text becomes an empty string."""

    def mask_chunk(chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        return pa.array(map(masked, texts, _detect_spans(texts, tagger)), pa.string())

    return docs.withColumn(
        "text", map_chunks(mask_chunk, as_text("text"), "string", CHUNK_BYTES)
    )


def _detect_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    anchors = (find_evidence_anchors(text, tagger.kinds) for text in texts)
    return list(map(all_spans, texts, tagger.spans(texts, anchors)))
