"""Counting the tokens of a unigram tokenizer without producing them.

A unigram tokenizer cuts each word into the pieces whose scores add up to most. Here an Aho-Corasick
automaton lists the pieces in a word, and the Viterbi pass carries only the best score and its number
of tokens: no lattice, no back pointers. A task counts each word once, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from foliowatch.llm.common.batches import as_text, map_chunks, sizes_to_offsets
from foliowatch.llm.common.memo import WordCache, as_strings

WORD_START = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# The larger a chunk, the more of its words are repeats.
CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores. With ``byte_fallback`` an unknown character takes a token per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Read the pieces that text can match, and their scores, from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved = (model.is_control, model.is_unknown, model.is_byte)
        ordinary = (
            piece for piece in ids if not any(is_kind(piece) for is_kind in reserved)
        )
        scores = {
            model.id_to_piece(piece): model.get_score(piece) for piece in ordinary
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, in one pass without a shuffle. Null and empty texts have 0.

    The counts are those of the ``tokenizers`` library's Unigram model behind its Metaspace
    pre-tokenizer. Every space starts a word; of two paths with equal scores the one with the longer
    last piece wins; and without byte fallback, neighbouring unknown characters make one token.
    Texts are taken as they are, so normalize them first if the tokenizer does.
    """
    spaced = replace(as_text("text"), lit(WORD_START), lit(" "))
    return docs.withColumn(
        "n_tokens",
        map_chunks(TokenCounter(vocabulary).count_texts, spaced, "long", CHUNK_BYTES),
    )


class TokenCounter:
    """Counts tokens inside a task, which builds its own automaton on first use."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        counts = self._memo.values_of(words.dictionary).take(words.indices).to_numpy()
        offsets = split.offsets.to_numpy()
        # Splitting finds an empty first word in a text that is empty or starts with a space. It isn't one.
        no_first_word = pc.equal(pc.list_element(split, 0), "").to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            np.diff(sizes_to_offsets(counts)[offsets])
            - counts[offsets[:-1]] * no_first_word
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_words, pa.int32())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Maps a piece to its length, score and tokens, and whether it fuses with a like one before it."""
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score, 1, False))
        return automaton

    def _admit(self, characters: set[str]) -> None:
        """Add the characters that are no piece as unknown ones, so that every position can be reached."""
        by_bytes = self._vocabulary.byte_fallback
        for character in characters:
            if character not in self._automaton:
                tokens = len(character.encode()) if by_bytes else 1
                self._automaton.add_word(
                    character, (1, self._unknown_score, tokens, not by_bytes)
                )
        self._automaton.make_automaton()

    def _count_words(self, words: pa.Array) -> pa.Array:
        marked = [WORD_START + word for word in as_strings(words)]
        self._admit(set("".join(marked)))
        return pa.array(np.fromiter(map(self._count_word, marked), np.int32))

    def _count_word(self, word: str) -> int:
        """Matches come by end, and there longest first, so only a strictly better one may replace another."""
        best = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best)
        last_unknown = -2
        for last, (length, score, tokens, fuses) in self._automaton.iter(word):
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                counts[end] = counts[end - length] + tokens
                if fuses:
                    counts[end] -= last_unknown == last - 1
                    last_unknown = last
        return counts[-1]
