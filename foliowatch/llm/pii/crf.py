"""A linear-chain conditional random field (CRF) over emission scores indexed by (position, tag, window).

``transitions[a, b]`` is the score of tag ``b`` following tag ``a``. Texts begin and end outside any span.
"""

from __future__ import annotations

import numpy as np

OUTSIDE_TAG = 0


def compute_crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the true tags and its gradients with respect to scores and transitions.

    A training window may begin and end inside a span, so its first and last tags are unconstrained.
    """
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for position in range(len(exp_scores)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_scores /= scales
    for position in range(len(exp_scores) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_scores[position] * backward[position]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def has_spans(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return, for each window, whether any path scores higher than the all-``OUTSIDE_TAG`` path."""
    relative_transitions = (transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG])[
        :, :, None
    ]
    relative_scores = scores - scores[:, OUTSIDE_TAG, None]
    best_scores = relative_scores[0] + relative_transitions[OUTSIDE_TAG]
    for step_scores in relative_scores[1:]:
        best_scores = (best_scores[:, None] + relative_transitions).max(
            axis=0
        ) + step_scores
    return (best_scores + relative_transitions[:, OUTSIDE_TAG]).max(axis=0) > 0


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Decode window chains into tags (position, window). ``is_continuation`` flags windows that follow another.

    All windows are decoded in parallel, once for each possible preceding tag. A second
    Viterbi pass across windows then selects the boundary tags. The result is the optimal
    path through each chain, regardless of its length.
    """
    seq_len, num_tags, num_windows = scores.shape
    backpointers = np.empty((seq_len, num_tags, num_tags, num_windows), np.int8)
    window_scores = transitions[:, :, None] + scores[0]
    for position in range(1, seq_len):
        path_scores = window_scores[:, :, None] + transitions[:, :, None]
        backpointers[position], window_scores = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[position],
        )

    path = np.empty((seq_len, num_windows), np.int8)
    chains = np.split(
        np.moveaxis(window_scores, 2, 0), np.flatnonzero(~is_continuation)[1:]
    )
    path[-1] = [
        tag for chain in chains for tag in _decode_window_end_tags(chain, transitions)
    ]
    preceding_tags = np.where(is_continuation, np.roll(path[-1], 1), OUTSIDE_TAG)
    for position in range(seq_len - 1, 0, -1):
        path[position - 1] = backpointers[
            position, preceding_tags, path[position], np.arange(num_windows)
        ]
    return path


def _decode_window_end_tags(
    chain_scores: np.ndarray, transitions: np.ndarray
) -> list[int]:
    """Return the end tag of each window in a chain, given best scores indexed by (window, preceding tag, end tag)."""
    best_scores = chain_scores[0, OUTSIDE_TAG].astype(np.float64)
    backpointers = []
    for window_scores in chain_scores[1:]:
        path_scores = best_scores[:, None] + window_scores
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    end_tags = [(best_scores + transitions[:, OUTSIDE_TAG]).argmax()]
    for backpointer in reversed(backpointers):
        end_tags.append(backpointer[end_tags[-1]])
    return end_tags[::-1]
