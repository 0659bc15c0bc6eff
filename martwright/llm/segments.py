"""Maximal-scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Minimum segment score, in nats, included in the tail fit.
_TAIL_START = 4.0
# Excess scores above this are right-censored, so a mislabelled sequence cannot flatten the fit.
_TAIL_LENGTH = 8.0
# Pseudo-count, in segments, for the prior decay rate of 1 (theoretical for log-likelihood ratios).
_PRIOR_WEIGHT = 20


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments as (start, end, score), end exclusive, in linear time.

    Implements Ruzzo and Tompa (1999). The loop iterates only over positive scores.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    # Each entry also stores the index of the nearest earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, end, prev_index = position, position + 1, len(stack) - 1
        while True:
            while (
                prev_index >= 0
                and prefix_sums[stack[prev_index][0]] >= prefix_sums[start]
            ):
                prev_index = stack[prev_index][2]
            if prev_index < 0 or prefix_sums[stack[prev_index][1]] >= prefix_sums[end]:
                break
            merge_index = prev_index
            start, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, prev_index))
    return [
        (start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in stack
    ]


@dataclass(frozen=True)
class GumbelDistribution:
    """Gumbel null distribution of segment scores (Karlin and Altschul, 1990 and 1993).

    In a background sequence of length n, the expected number of segments scoring at least s is
    ``n * density * exp(-decay * s)``.
    """

    decay: float
    density: float

    @classmethod
    def fit(cls, scores: Sequence[float], length: int) -> GumbelDistribution:
        """Fit the distribution to segment scores from background sequences of total ``length``."""
        excess = np.array(
            [score - _TAIL_START for score in scores if score >= _TAIL_START]
        )
        uncensored_count = np.count_nonzero(excess < _TAIL_LENGTH) + _PRIOR_WEIGHT
        decay = float(
            uncensored_count / (np.minimum(excess, _TAIL_LENGTH).sum() + _PRIOR_WEIGHT)
        )
        return cls(
            decay, (len(excess) + 1) * math.exp(decay * _TAIL_START) / (length + 1)
        )

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that a background sequence has a segment of at least ``score``."""
        return -math.expm1(-math.exp(-self._normalised(score, length)))

    def surprise(
        self, scores: Sequence[float], length: int, significance: float
    ) -> float:
        """Return the surprisal (negative log p-value) of a sequence's top segments combined.

        The highest-scoring segment is always included. Other significant segments are combined
        with it using the sum statistic, where that lowers the overall p-value.
        """
        if not scores:
            return 0.0
        top_score, *other_scores = sorted(scores, reverse=True)
        total = self._normalised(top_score, length)
        surprisal = total if total > 30 else -math.log(self.p_value(top_score, length))
        for count, score in enumerate(other_scores, start=2):
            if self.p_value(score, length) > significance:
                break
            total += self._normalised(score, length)
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            surprisal = max(
                surprisal, total - (count - 1) * math.log(total) + log_factorials
            )
        return surprisal

    def _normalised(self, score: float, length: int) -> float:
        return self.decay * score - math.log(self.density * length)
