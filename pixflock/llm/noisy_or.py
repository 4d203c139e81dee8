"""Fit a sentence-level noisy-OR model to document labels, using sparse term counts from a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixflock.llm.arrays import counts_to_bounds, sigmoid

START_BIAS, LOWEST_BIAS = -7.0, -12.0
STEPS = 40
# Pseudo-count of non-toxic sentences per term. Shrinks a rare term's weight when other terms explain its documents.
DOUBT = 0.25
# A term is retained if its marginal log-likelihood gain, times its sentence count, reaches this threshold.
MIN_GAIN = 3.0


def fit_noisy_or(
    bags: pa.Table, class_weights: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit the model and return the term weights and bias. Terms are indexed from most to least informative.

    ``bags`` holds each document's ``toxic`` label and the term occurrences (``hits``) in its sentences.
    Expectation-maximisation distributes each toxic label over the document's sentences. Terms that only
    co-occur with toxic terms are then pruned, because many small weights would accumulate in a long text.
    """
    state = _TrainingState(bags, class_weights, n_terms)
    state.improve(STEPS)
    state.prune()
    state.improve(STEPS)
    return state.weights, float(state.bias)


class _TrainingState:
    """EM state. Only sentences containing a term are tracked; one leak probability per document covers the rest."""

    def __init__(self, bags: pa.Table, class_weights: np.ndarray, n_terms: int):
        hits = bags["hits"].combine_chunks()
        sentence_pos, self.term = (
            field.to_numpy() for field in hits.flatten().flatten()
        )
        sentence_keys, self.sentence = np.unique(
            pc.list_parent_indices(hits).to_numpy() << 32 | sentence_pos,
            return_inverse=True,
        )
        self.document = sentence_keys >> 32
        self.toxic = bags["toxic"].to_numpy()
        self.importance = class_weights[self.toxic.astype(int)] / class_weights[1]

        self.kept = np.ones(n_terms, bool)
        self.bias = START_BIAS
        labels = self.toxic[self.document]
        self.weights = (
            np.log(self._by_term(labels) / (self._by_term(~labels) + DOUBT)) - self.bias
        ).clip(0)

    def improve(self, steps: int) -> None:
        """Run EM steps: compute sentence posteriors given document labels, then update term odds towards them."""
        # Terms in a sentence are updated simultaneously, so divide each step by the mean terms per sentence.
        terms_per_sentence = self._by_term(
            np.bincount(self.sentence, minlength=len(self.document))
        ) / self._by_term(1.0)
        for _ in range(steps):
            logits, hazards = self._predict()
            posterior_scale = self.toxic / -np.expm1(-hazards)
            posteriors = np.minimum(sigmoid(logits) * posterior_scale[self.document], 1)
            target_odds = self._by_term(posteriors) / (
                self._by_term(1 - posteriors)
                + DOUBT * sigmoid(self.bias + self.weights)
            )
            current_odds = self._by_term(sigmoid(logits)) / self._by_term(
                sigmoid(-logits)
            )
            weight_step = (
                np.log(target_odds / current_odds).clip(-2, 2) / terms_per_sentence
            )

            leak_ratio = (self.importance @ posterior_scale + DOUBT) / (
                self.importance.sum() + DOUBT
            )
            bias_step = max(np.log(leak_ratio), LOWEST_BIAS - self.bias)
            self.weights, self.bias = (self.weights + weight_step - bias_step).clip(
                0
            ) * self.kept, self.bias + bias_step

    def prune(self) -> None:
        """Remove redundant terms, starting with the least informative."""
        logits, hazards = self._predict()
        order = self.term.argsort(kind="stable")
        bounds = counts_to_bounds(np.bincount(self.term, minlength=len(self.kept)))
        for term in reversed(range(len(self.kept))):
            sentences = self.sentence[order[bounds[term] : bounds[term + 1]]]
            documents, doc_index = np.unique(
                self.document[sentences], return_inverse=True
            )
            pruned_logits = logits[sentences] - self.weights[term]
            hazard_reduction = np.bincount(
                doc_index,
                np.logaddexp(0, logits[sentences]) - np.logaddexp(0, pruned_logits),
            )
            pruned_hazards = (hazards[documents] - hazard_reduction).clip(1e-9)
            loss = self._likelihood(documents, hazards[documents]) - self._likelihood(
                documents, pruned_hazards
            )
            if loss * len(sentences) < MIN_GAIN:
                logits[sentences], hazards[documents] = pruned_logits, pruned_hazards
                self.kept[term], self.weights[term] = False, 0

    def _predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tracked sentence's logit and each document's hazard, -log P(no sentence is toxic)."""
        logits = self.bias + np.bincount(
            self.sentence, self.weights[self.term], len(self.document)
        )
        tracked_hazards = np.bincount(
            self.document, np.logaddexp(0, logits), len(self.toxic)
        )
        return logits, (tracked_hazards + np.logaddexp(0, self.bias)).clip(1e-9)

    def _likelihood(self, documents: np.ndarray, hazards: np.ndarray) -> float:
        return self.importance[documents] @ np.where(
            self.toxic[documents], np.log(-np.expm1(-hazards)), -hazards
        )

    def _by_term(self, values: np.ndarray | float) -> np.ndarray:
        """Return, for each term, the weighted sum of ``values`` over the sentences that contain it."""
        return (
            np.bincount(
                self.term,
                (self.importance[self.document] * values)[self.sentence],
                len(self.kept),
            )
            + 1e-12
        )
