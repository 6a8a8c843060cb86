"""A skip-chain conditional random field (CRF), with inference by loopy belief propagation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from stallwise.llm.personal_data.mentions import (
    CONTEXT_FEATURES,
    EDGE_KINDS,
    LABELS,
    SHAPES,
    MentionGraph,
)
from stallwise.llm.personal_data.patterns import Span, find_pattern_spans

# The number of passes is fixed, so that a text's labels do not depend on the rest of its batch.
MESSAGE_PASSES = 10
DAMPING = 0.3
TRAINING_STEPS = 120
LEARNING_RATE = 0.7
PRIOR_VARIANCE = 25.0

ALLOWED_LABEL_MASK = np.array(
    [
        [label in ("none", *allowed) for label in LABELS]
        for _, allowed in SHAPES.values()
    ]
)


class SkipChainCRF(NamedTuple):
    """A skip-chain CRF, parameterized by its log potentials."""

    by_shape: np.ndarray  # Indexed by shape and label
    by_clue: np.ndarray  # Indexed by shape, context feature and label
    agreement: (
        np.ndarray
    )  # Indexed by edge kind; applies when both endpoints have the same label

    def beliefs(self, graph: MentionGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return each mention's label marginals and each edge's probability of matching labels."""
        nodes, (src, dst, edge_kinds) = graph.nodes, graph.edges
        # Split the shape potential across all words and occurrences of a name. Otherwise many
        # occurrences without a cue would outweigh the single one that has a cue.
        unary = self.by_shape[nodes.shape] / nodes.sharers[:, None]
        unary = np.where(
            ALLOWED_LABEL_MASK[nodes.shape],
            unary + self.by_clue[nodes.shape, nodes.clue],
            -np.inf,
        )

        sender = np.concatenate([src, dst])
        receiver = np.concatenate([dst, src])
        coupling = np.expm1(self.agreement[np.tile(edge_kinds, 2)])
        unary = log_beliefs = np.ascontiguousarray(unary.T)
        messages = np.zeros((len(LABELS), len(sender)))
        for _ in range(MESSAGE_PASSES):
            # Cavity distribution: the sender's belief excluding the message from the receiver.
            cavity = _softmax(
                log_beliefs[:, sender] - np.roll(messages, len(edge_kinds), axis=1)
            )
            messages = DAMPING * messages + (1 - DAMPING) * np.log1p(coupling * cavity)
            log_beliefs = unary + [
                np.bincount(receiver, row, unary.shape[1]) for row in messages
            ]

        cavity_agreement = np.sum(
            cavity[:, : len(edge_kinds)] * cavity[:, len(edge_kinds) :], axis=0
        )
        coupling = coupling[: len(edge_kinds)]
        return _softmax(log_beliefs).T, (1 + coupling) * cavity_agreement / (
            1 + coupling * cavity_agreement
        )


def fit_crf(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChainCRF:
    """Fit a CRF with AdaGrad, maximizing the annotated spans' likelihood under a Gaussian prior."""
    examples = list(examples)
    graph = MentionGraph.of((text, find_pattern_spans(text)) for text, _ in examples)
    nodes, (src, dst, edge_kinds) = graph.nodes, graph.edges
    true_labels = np.zeros(len(nodes.text), np.int64)
    for node_idx, (text_idx, start, end) in enumerate(
        zip(nodes.text, nodes.start, nodes.end)
    ):
        span_labels = (
            span.kind
            for span in examples[text_idx][1]
            if span.start < end and start < span.end
        )
        true_labels[node_idx] = LABELS.index(next(span_labels, "none"))

    weight_shapes = [
        ALLOWED_LABEL_MASK.shape,
        (len(SHAPES), len(CONTEXT_FEATURES), len(LABELS)),
        len(EDGE_KINDS),
    ]
    crf = SkipChainCRF(*map(np.zeros, weight_shapes))
    squared_grad_sums = [np.ones(shape) for shape in weight_shapes]
    for _ in range(TRAINING_STEPS):
        marginals, agreement_probs = crf.beliefs(graph)
        error = np.eye(len(LABELS))[true_labels] - marginals
        gradients = SkipChainCRF(*(-weights / PRIOR_VARIANCE for weights in crf))
        np.add.at(gradients.by_shape, nodes.shape, error / nodes.sharers[:, None])
        np.add.at(
            gradients.by_clue,
            (nodes.shape, nodes.clue),
            error * (nodes.clue > 0)[:, None],
        )
        np.add.at(
            gradients.agreement,
            edge_kinds,
            (true_labels[src] == true_labels[dst]) - agreement_probs,
        )
        for weights, gradient, squared_grad_sum in zip(
            crf, gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
