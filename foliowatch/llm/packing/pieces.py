"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from foliowatch.llm.common.batches import CHUNK_BYTES, as_text, map_chunks
from foliowatch.llm.common.memo import WordCache, as_strings

ID_TYPE = np.dtype("<u4")
# Larger chunks have a higher proportion of duplicate words.
WORD_CHUNK_BYTES = 1 << 23
WORD_BATCH_SIZE = 128
# Letters that remain letters under any normalization, and punctuation that never starts a contraction or special token.
LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
TRAILING_PUNCTUATION = '.,;:!?)"*#$%&'


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity`` into pieces of that size.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``, encoded as little-endian uint32. A null or empty text produces one piece containing only
    ``end_id``. Duplicate rows are preserved, and other columns are ignored. ``tokenizer_file`` is a
    ``tokenizers`` library file, which is read on the driver and serialized with the tasks.
    """
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        documents = (
            np.append(ids.values, end_id).astype(ID_TYPE)
            for ids in encoder.encode(texts)
        )
        pieces = [
            [ids[i : i + capacity].tobytes() for i in range(0, len(ids), capacity)]
            for ids in documents
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = map_chunks(
        tokenize_and_split,
        as_text("text"),
        "array<binary>",
        WORD_CHUNK_BYTES if encoder.by_word else CHUNK_BYTES,
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class TextEncoder:
    """Tokenizes text on executors. Each task lazily loads its own tokenizer.

    A tokenizer that uses an end-of-word suffix, ignores case and whitespace, and splits off punctuation encodes
    words independently of context. In that case each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_mark = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe_texts = (
            f"One{TRAILING_PUNCTUATION}{string.whitespace}TWO",
            f"one {TRAILING_PUNCTUATION} two",
        )
        raw_ids, normalized_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in probe_texts
        )
        self.by_word = bool(self._end_mark) and raw_ids == normalized_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        return _encode_by_parts(
            texts,
            lambda words: _encode_by_parts(
                _normalize_words(words), self._memo.values_of
            ),
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(self._end_mark)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        ids = []
        for mask, encode in (
            (~is_alpha, self._encode_each),
            (is_alpha, self._encode_together),
        ):
            selected = as_strings(words.filter(mask))
            ids += (
                encode(selected[i : i + WORD_BATCH_SIZE])
                for i in range(0, len(selected), WORD_BATCH_SIZE)
            )
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one string (twice as fast), provided each yields one end-of-word token."""
        ids = self._encode_each([" ".join(words)]).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def _encode_by_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode the distinct parts, and reassemble the token ids for each text."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten().dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(split_texts.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``. Only affects Latin-letter words with optional trailing punctuation."""
    stems = pc.ascii_lower(pc.ascii_rtrim(words, TRAILING_PUNCTUATION))
    suffixes = pc.utf8_ltrim(words, LATIN_LETTERS)
    can_normalize = pc.equal(pc.ascii_rtrim(suffixes, TRAILING_PUNCTUATION), "")
    return pc.if_else(
        can_normalize,
        pc.binary_join_element_wise(stems, suffixes, pa.scalar(" ", words.type)),
        words,
    )
