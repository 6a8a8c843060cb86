"""Batched Viterbi decoding over the words of many texts, with a uniform state-switch penalty.

Texts are split into *segments*, which are processed in lockstep, one word at a time. Each segment
starts from a guessed boundary value and is recomputed if its neighbour's output differs. The result
is exact, and because a path soon becomes independent of its start, two passes usually suffice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from stallwise.llm.common.ragged import parent_indices, concat_ranges
from stallwise.llm.common.words import TokenizedBatch

SEGMENT_WORDS = 512


def viterbi_decode(
    scores: np.ndarray,
    words: TokenizedBatch,
    penalty: float,
    segment_words: int = SEGMENT_WORDS,
) -> np.ndarray:
    """Decode each word's state from ``scores`` (state by distinct word). Ties do not switch state."""
    segment_counts = -(-words.counts // segment_words)
    text_ids = parent_indices(segment_counts)
    segment_indices = concat_ranges(0, segment_counts)
    segment_starts = words.bounds[text_ids] + segment_indices * segment_words
    lengths = np.minimum(words.bounds[text_ids + 1] - segment_starts, segment_words)
    continuations = np.flatnonzero(segment_indices)

    path, best_prev_state = np.empty((2, len(words.codes)), np.int64)
    switched = np.empty((len(words.codes), len(scores)), bool)

    def step_forward(path_scores: np.ndarray, positions: np.ndarray) -> None:
        path_scores -= path_scores.max(axis=0)
        best_prev_state[positions], switched[positions] = (
            path_scores.argmax(axis=0),
            (path_scores < -penalty).T,
        )
        np.maximum(path_scores, -penalty, out=path_scores)
        path_scores += scores.take(words.codes[positions], axis=1)

    def backtrack(states: np.ndarray, positions: np.ndarray) -> None:
        path[positions] = states[0]
        np.copyto(
            states[0], best_prev_state[positions], where=switched[positions, states[0]]
        )

    def sweep(
        step: Callable[[np.ndarray, np.ndarray], None],
        inputs: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Apply ``step`` to all segments until each one's input matches its neighbour's output."""
        dependents = continuations if direction > 0 else continuations - 1
        outputs = np.empty_like(inputs)
        stale = np.arange(len(segment_starts))
        while len(stale):
            stale = stale[np.argsort(-lengths[stale])]
            values = inputs.take(stale, axis=1)
            starts = segment_starts[stale]
            active_counts = np.searchsorted(
                -lengths[stale], -np.arange(lengths[stale[0]])
            )
            for offset, n_active in list(enumerate(active_counts.tolist()))[
                ::direction
            ]:
                step(values[:, :n_active], starts[:n_active] + offset)
            outputs[:, stale] = values
            new_inputs = outputs[:, dependents - direction]
            stale = dependents[(inputs[:, dependents] != new_inputs).any(axis=0)]
            inputs[:, dependents] = new_inputs
        return outputs

    path_scores = sweep(
        step_forward, np.zeros((len(scores), len(segment_starts)), scores.dtype), 1
    )
    sweep(backtrack, path_scores.argmax(axis=0, keepdims=True), -1)
    return path
