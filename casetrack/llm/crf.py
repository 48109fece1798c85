"""A linear-chain conditional random field for span tagging (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, and each timestep is vectorised across all of them. Each token has one
feature per template. Sequences are implicitly padded with the `OUTSIDE` tag at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from casetrack.llm.arrays import lengths_to_offsets, run_start_mask

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FEATURE_BITS = 18
STEPS, RATE, PENALTY = 80, 0.3, 0.3


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, tag) and transition weights per (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: Iterable[np.ndarray], tags: np.ndarray, lengths: np.ndarray):
        """Maximise the L2-regularised likelihood of the tags using Adam on the exact gradient."""
        lengths = lengths[lengths > 0]
        num_tags = len(TAGS)
        feature_ids, features = np.unique_inverse(np.array(list(features)))
        observed_transitions = np.zeros((num_tags, num_tags))
        padded_tags = np.insert(tags, lengths_to_offsets(lengths), OUTSIDE)
        np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)
        params, moment1, moment2 = np.zeros((3, num_tags + len(feature_ids), num_tags))
        for step in range(1, STEPS + 1):
            model = cls(params[num_tags:], params[:num_tags])
            tag_probs, expected_transitions = model.marginals(
                model.emissions(features), lengths
            )
            residuals = np.tile((tag_probs - np.eye(num_tags)[tags]).T, len(features))
            feature_grads = [
                np.bincount(features.ravel(), residual, len(feature_ids))
                for residual in residuals
            ]
            gradient = np.vstack(
                [
                    expected_transitions - observed_transitions,
                    np.transpose(feature_grads),
                ]
            )
            gradient += PENALTY * params
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            params = params - RATE * (1 - step / STEPS) * moment1 / (
                np.sqrt(moment2) + 1e-2
            )
        weights = np.zeros((1 << FEATURE_BITS, num_tags), np.float32)
        weights[feature_ids] = params[num_tags:]
        return cls(weights, params[:num_tags])

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score of each token for each tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def marginals(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward to get token tag probabilities and expected transition counts."""
        offsets = lengths_to_offsets(lengths)
        exp_transitions = np.exp(self.transitions)
        first = offsets[:-1]
        last = offsets[1:] - 1
        timesteps = _indices_by_timestep(lengths)[1:]
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = exp_emissions.copy()
        backward = np.empty_like(exp_emissions)
        forward[first] *= exp_transitions[OUTSIDE]
        backward[last] = exp_transitions[:, OUTSIDE]
        for idx in timesteps:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_transitions * exp_emissions[idx]
            )
        transition_counts = np.zeros_like(exp_transitions)
        for idx in reversed(timesteps):
            weighted_backward = exp_emissions[idx] * backward[idx]
            prev_forward = forward[idx - 1]
            prev_backward = weighted_backward @ exp_transitions.T
            transition_counts += exp_transitions * (
                (
                    prev_forward
                    / (prev_forward * prev_backward).sum(axis=1, keepdims=True)
                ).T
                @ weighted_backward
            )
            backward[idx - 1] = _normalize_rows(prev_backward)
        tag_probs = _normalize_rows(forward * backward)
        transition_counts[OUTSIDE] += tag_probs[first].sum(axis=0)
        transition_counts[:, OUTSIDE] += tag_probs[last].sum(axis=0)
        return tag_probs, transition_counts

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely tags, running Viterbi only on candidate spans."""
        tags = np.full(len(emissions), OUTSIDE)
        candidates = self._undecided(emissions)
        sequence_ids = np.searchsorted(lengths_to_offsets(lengths), candidates, "right")
        run_starts = np.flatnonzero(
            run_start_mask(sequence_ids, candidates - np.arange(len(candidates)))
        )
        tags[candidates] = self._viterbi(
            emissions[candidates], np.diff(run_starts, append=len(candidates))
        )
        return tags

    def _undecided(self, emissions: np.ndarray) -> np.ndarray:
        """Return the indices of tokens in any span whose upper-bound score beats `OUTSIDE`."""
        rel_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_inner = rel_transitions[BEGIN:, BEGIN:].max()
        boundary_score = (
            rel_transitions[OUTSIDE, BEGIN:].max()
            + rel_transitions[BEGIN:, OUTSIDE].max()
            - max_inner
        )
        gains = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
        )
        prefix_sums = np.append(0, np.cumsum(gains + max_inner, dtype=float))
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return np.flatnonzero(
            suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + boundary_score > 0
        )

    def _viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(lengths)
        timesteps = _indices_by_timestep(lengths)[1:]
        best_scores = emissions.astype(float)
        backpointers = np.zeros(emissions.shape, np.int8)
        best_scores[offsets[:-1]] += self.transitions[OUTSIDE]
        for idx in timesteps:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for idx in reversed(timesteps):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, its token index in every sequence that is long enough."""
    starts_by_length = lengths_to_offsets(lengths)[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts_by_length[:count] + step for step, count in enumerate(active_counts)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
