"""Character-level tagger: an LSTM scores overlapping text windows, and a CRF decodes the scores into spans."""

from __future__ import annotations

import itertools
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from foliowatch.llm.common.batches import as_text, sizes_to_offsets, to_padded_matrix
from foliowatch.llm.common.learning import Weights, optimize_with_adam
from foliowatch.llm.common.words import BMP_SIZE, to_code_points
from foliowatch.llm.pii import crf, lstm
from foliowatch.llm.pii.patterns import Span
from foliowatch.llm.pii.spans import Anchors

# Each window predicts tags for its core. The margins overlap adjacent windows and provide context.
CORE, MARGIN = 144, 24
WINDOW = CORE + 2 * MARGIN
WINDOW_BATCH_SIZE = 512
# Most training steps use a random crop of each window. This is cheaper and exposes the model to spans at the edges.
TRAINING_LENGTHS = (*[64] * 7, WINDOW)

# Symbol vocabulary: padding between texts, any digit, each other printable ASCII character (case-insensitive),
# and the major Unicode categories for everything else.
GAP, DIGIT = 0, 1
LITERAL_CHARACTERS = string.ascii_lowercase + string.punctuation + " \n"
UNICODE_CATEGORIES = "LMNPSZC"


def _encode_character(character: str) -> int:
    if character.isdecimal():
        return DIGIT
    if character.isascii() and character.lower() in LITERAL_CHARACTERS:
        return 2 + LITERAL_CHARACTERS.index(character.lower())
    return (
        2
        + len(LITERAL_CHARACTERS)
        + UNICODE_CATEGORIES.index(unicodedata.category(character)[0])
    )


_SYMBOLS = np.array([_encode_character(chr(code)) for code in range(BMP_SIZE)], np.int8)


@dataclass(frozen=True)
class Tagger:
    """A trained LSTM-CRF tagger. Tag ``i`` (starting at 1) maps to the span kind ``kinds[i - 1]``."""

    weights: Weights
    kinds: tuple[str, ...]

    def spans(
        self, texts: Sequence[str], anchors: Iterable[Anchors] | None = None
    ) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch.

        If per-text ``anchors`` are given, return exactly the spans that overlap an anchor. This lets the LSTM
        skip windows that cannot affect those spans.
        """
        text_windows = [_split_into_windows(_encode_text(text)) for text in texts]
        offsets = sizes_to_offsets(np.array([len(windows) for windows in text_windows]))
        anchor_mask = (
            np.ones((offsets[-1], CORE), bool)
            if anchors is None
            else _build_anchor_mask(anchors, offsets)
        )
        tags = self._tags(
            np.concatenate(text_windows),
            offsets,
            np.flatnonzero(anchor_mask.any(axis=1)),
        )
        return [
            list(
                self._runs(
                    tags[start:end].ravel()[: len(text)], anchor_mask[start:end].ravel()
                )
            )
            for text, (start, end) in zip(texts, itertools.pairwise(offsets))
        ]

    def _tags(
        self, windows: np.ndarray, window_offsets: np.ndarray, seed_indices: np.ndarray
    ) -> np.ndarray:
        """Decode core tags for the seeds and their chains: consecutive windows whose own best paths contain a span."""
        scores = self._chain_scores(windows, seed_indices)
        tags = np.full((len(windows), CORE), crf.OUTSIDE_TAG, np.int8)
        if indices := sorted(scores):
            continues_chain = (np.diff(indices, prepend=-2) == 1) & ~np.isin(
                indices, window_offsets
            )
            chain_scores = np.stack([scores.pop(index) for index in indices], axis=2)
            tags[indices] = crf.viterbi_decode(
                chain_scores, self.weights["transitions"], continues_chain
            ).T
        return tags

    def _chain_scores(
        self, windows: np.ndarray, seed_indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return core scores for windows containing a span, expanding from the seeds until every chain is complete.

        The search radius doubles on each pass, so long chains need only a few passes.
        """
        unvisited = np.ones(len(windows), bool)
        span_mask = np.zeros(len(windows), bool)
        scores, pending, radius = {}, seed_indices, 1
        while len(pending):
            for start in range(0, len(pending), WINDOW_BATCH_SIZE):
                indices = pending[start : start + WINDOW_BATCH_SIZE]
                emissions = lstm.tag_scores(self.weights, windows[indices].T)
                span_mask[indices] = has_span = crf.has_spans(
                    emissions, self.weights["transitions"]
                )
                scores.update(
                    zip(
                        indices[has_span].tolist(),
                        np.moveaxis(emissions[MARGIN:-MARGIN, :, has_span], 2, 0),
                    )
                )
            unvisited[pending] = False
            frontier = np.flatnonzero(
                unvisited & (np.roll(span_mask, 1) | np.roll(span_mask, -1))
            )
            pending = np.intersect1d(
                frontier[:, None] + np.arange(1 - radius, radius),
                np.flatnonzero(unvisited),
            )
            radius *= 2
        return scores

    def _runs(self, tags: np.ndarray, anchor_mask: np.ndarray) -> Iterator[Span]:
        if tags.any():
            boundaries = np.flatnonzero(
                np.diff(tags, prepend=crf.OUTSIDE_TAG, append=crf.OUTSIDE_TAG)
            )
            for start, end in itertools.pairwise(boundaries.tolist()):
                if tags[start] != crf.OUTSIDE_TAG and anchor_mask[start:end].any():
                    yield Span(self.kinds[tags[start] - 1], start, end)


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    max_windows: int = 12_000,
    hidden_size: int = 12,
    steps: int = 900,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Executors split the texts into windows, and at most ``max_windows`` are sampled by hash. Spans of other
    kinds or with null fields are ignored. With no training text, the tagger predicts no spans.
    """
    sample = (
        _build_training_windows(labelled_df, kinds)
        .orderBy(xxhash64("symbols", "tags"))
        .limit(max_windows)
        .toArrow()
    )
    symbols, tags = (
        to_padded_matrix(sample[name], WINDOW).T for name in ("symbols", "tags")
    )
    rng = np.random.default_rng(seed)
    weights = _init_tagger_weights(len(kinds) + 1, hidden_size, rng)

    def compute_batch_gradients() -> Weights:
        length = rng.choice(TRAINING_LENGTHS)
        start = rng.integers(WINDOW - length + 1)
        indices = rng.integers(len(sample), size=32)
        return compute_loss_and_gradients(
            weights,
            *(array[start : start + length, indices] for array in (symbols, tags)),
        )[1]

    optimize_with_adam(
        weights, compute_batch_gradients, steps if len(sample) else 0, rate=0.03
    )
    return Tagger(weights, tuple(kinds))


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tagged windows and its gradients with respect to all weights."""
    caches: list[lstm.StepCache] = []
    scores = lstm.tag_scores(weights, symbols, caches)
    loss, score_grads, transition_grads = crf.compute_crf_loss_and_gradients(
        scores, weights["transitions"], tags
    )
    return loss, {
        **lstm.gradients(weights, symbols, caches, score_grads),
        "transitions": transition_grads,
    }


def _init_tagger_weights(
    num_tags: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights with similar letter embeddings, a penalty on tag changes and a bias to the outside tag."""
    weights = lstm.init_weights(int(_SYMBOLS.max()) + 1, num_tags, 8, hidden_size, rng)
    letters = _encode_text(string.ascii_lowercase + "é")
    weights["embedding"][letters] = (
        weights["embedding"][letters[0]] + 0.2 * weights["embedding"][letters]
    )
    weights["output"][:] = 0
    weights["output"][:, crf.OUTSIDE_TAG, -1] = 0.1
    return {**weights, "transitions": 5 * (np.eye(num_tags, dtype=np.float32) - 1)}


def _build_training_windows(labelled_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, tags = [], []
            for row in batch.to_pylist():
                char_tags = np.full(len(row["text"]), crf.OUTSIDE_TAG, np.int8)
                for span in row["spans"] or ():
                    char_tags[span["start"] : span["end"]] = 1 + kinds.index(
                        span["kind"]
                    )
                symbols.extend(_split_into_windows(_encode_text(row["text"])))
                tags.extend(_split_into_windows(char_tags))
            yield pa.record_batch(
                [pa.array(rows, pa.list_(pa.int8())) for rows in (symbols, tags)],
                ["symbols", "tags"],
            )

    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*kinds) & span["start"].between(0, span["end"]),
    )
    examples_df = labelled_df.select(
        as_text("text").alias("text"), valid_spans.alias("spans")
    )
    return examples_df.mapInArrow(
        generate_windows, "symbols array<tinyint>, tags array<tinyint>"
    )


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOLS.take(to_code_points(text), mode="clip")


def _build_anchor_mask(
    anchors: Iterable[Anchors], window_offsets: np.ndarray
) -> np.ndarray:
    """Build a (window, core position) mask of the anchors. ``window_offsets`` holds each text's first window index."""
    mask = np.zeros(window_offsets[-1] * CORE, bool)
    for text_anchors, offset in zip(anchors, (window_offsets * CORE).tolist()):
        for start, end in text_anchors:
            mask[offset + start : offset + end] = True
    return mask.reshape(-1, CORE)


def _split_into_windows(values: np.ndarray) -> np.ndarray:
    """Split values into overlapping windows whose cores cover them. Pad with zeros (``GAP`` or the outside tag)."""
    num_windows = -(-len(values) // CORE)
    padded = np.zeros(num_windows * CORE + WINDOW, np.int8)
    padded[MARGIN : MARGIN + len(values)] = values
    return sliding_window_view(padded, WINDOW)[: num_windows * CORE : CORE]
