"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one score ``s = dot(w, x)``: ``P(grade >= g) = sigmoid(s - threshold_g)``, with
thresholds that increase with the grade. An L1 penalty performs feature selection. The penalty is
scaled down by the naive Bayes log-count ratio (Wang and Manning, ACL 2012) for features that occur
on only one side of a threshold, which favors a few discriminative words over many common ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sheetfeed.llm.arrays import Ragged, bounded_slices, offsets_from_lengths

# Each round adds the features with the largest gradients to the active set.
ROUNDS = 8
FEATURES_PER_ROUND = 200
STEPS_PER_ROUND = 60
# Passes over all features process this many entries at a time to bound memory usage.
ENTRIES_PER_PARTITION = 2**19
RIDGE_PENALTY = 0.01
# Additive smoothing of feature sums on both sides of a threshold, so one occurrence has little effect.
PRIOR_SUM = 1.0
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class Examples:
    """Sparse feature rows and their levels. A level is the zero-based rank of the row's grade."""

    features: Ragged
    values: np.ndarray
    levels: np.ndarray

    def parts(self) -> Iterator["Examples"]:
        offsets = self.features.offsets
        for rows in bounded_slices(self.features.lengths, ENTRIES_PER_PARTITION):
            values = self.values[offsets[rows.start] : offsets[rows.stop]]
            yield Examples(self.features[rows], values, self.levels[rows])

    def only(self, selected: np.ndarray, n_features: int) -> "Examples":
        """Return the same rows with only the selected features, reindexed in the given order."""
        index_map = np.full(n_features, -1, np.int32)
        chunks = []
        index_map[selected] = np.arange(len(selected))
        for part in self.parts():
            reindexed = index_map[part.features.values]
            is_selected = reindexed >= 0
            lengths = Ragged(is_selected, part.features.offsets).sums()
            chunks.append((reindexed[is_selected], part.values[is_selected], lengths))
        features, values, lengths = map(np.concatenate, zip(*chunks, strict=True))
        return Examples(
            Ragged(features.astype(np.intp), offsets_from_lengths(lengths)),
            values,
            self.levels,
        )

    def one_sidedness(self, n_features: int) -> np.ndarray:
        """Return half the maximum absolute log ratio of each feature's rates below and above a threshold."""
        max_log_ratios = np.zeros(n_features, np.float32)
        for level in range(1, self.levels.max(initial=0) + 1):
            below, above = (
                self._scaled_sums(level, side, n_features) for side in (False, True)
            )
            below /= above
            np.maximum(
                max_log_ratios,
                np.abs(np.log(below, out=below), out=below),
                out=max_log_ratios,
            )
        return max_log_ratios / 2

    def steepness(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the absolute gradient of the negative log likelihood with respect to each weight."""
        gradient = np.zeros(len(weights), np.float32)
        for part in self.parts():
            _, entry_grads, _ = part._terms(weights, thresholds)
            np.add.at(gradient, part.features.values, entry_grads.astype(np.float32))
        return np.abs(gradient, out=gradient)

    def loss(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the L2-regularized negative log likelihood and its weight and threshold gradients."""
        loss, entry_grads, threshold_grads = self._terms(weights, thresholds)
        weight_grads = (
            np.bincount(self.features.values, entry_grads, len(weights))
            + RIDGE_PENALTY * weights
        )
        return loss + RIDGE_PENALTY / 2 * weights @ weights, np.append(
            weight_grads, threshold_grads
        )

    def _scaled_sums(
        self, level: int, at_or_above: bool, n_features: int
    ) -> np.ndarray:
        """Return each feature's smoothed sum on one side of a level, scaled to the total row count."""
        sums = np.full(n_features, PRIOR_SUM, np.float32)
        row_fraction = np.mean((self.levels >= level) == at_or_above)
        for part in self.parts():
            mask = np.repeat(
                (part.levels >= level) == at_or_above, part.features.lengths
            )
            scaled = (part.values[mask] / row_fraction).astype(np.float32)
            np.add.at(sums, part.features.values[mask], scaled)
        return sums

    def _terms(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log likelihood and its per-entry and per-threshold gradient terms."""
        score = scores(self.features, self.values, weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = score - bounds[self.levels]
        upper_margin = bounds[self.levels + 1] - score
        gaps = np.diff(bounds)[self.levels]
        # A level's probability is sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        p_below = sigmoid(-lower_margin)
        p_above = sigmoid(-upper_margin)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        entry_grads = np.repeat(p_above - p_below, self.features.lengths) * self.values
        bound_grads = np.bincount(self.levels, p_below + gap_term, len(bounds))
        bound_grads -= np.bincount(self.levels + 1, p_above + gap_term, len(bounds))
        return losses.sum(), entry_grads, bound_grads[1:-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def scores(features: Ragged, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return Ragged(weights[features.values] * values, features.offsets).sums()


def fit(
    examples: Examples, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and one threshold per level except the lowest. Every level must be present."""
    cumulative_probs = np.cumsum(np.bincount(examples.levels))[:-1] / max(
        len(examples.levels), 1
    )
    weights = np.zeros(n_features)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    log_ratios = examples.one_sidedness(n_features)
    for _ in range(ROUNDS if len(thresholds) else 0):
        abs_gradient = examples.steepness(weights, thresholds)
        abs_gradient *= log_ratios
        candidates = np.flatnonzero((abs_gradient > penalty) & (weights == 0))
        new_features = candidates[
            np.argsort(-abs_gradient[candidates], kind="stable")[:FEATURES_PER_ROUND]
        ]
        active = np.union1d(np.flatnonzero(weights), new_features)
        active_examples = examples.only(active, n_features)
        penalties = penalty / log_ratios[active]
        weights[active], thresholds = _run_proximal_gradient(
            active_examples, weights[active], thresholds, penalties
        )
    return weights, thresholds


def _run_proximal_gradient(
    examples: Examples,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalties: np.ndarray,
) -> list[np.ndarray]:
    """Run accelerated proximal gradient descent, preconditioned so rarer features take larger steps."""
    n = len(weights)
    sum_squares = np.bincount(
        examples.features.values, examples.values.astype(float) ** 2, n
    )
    scale = np.append(sum_squares + 1, np.full(len(thresholds), len(examples.levels)))
    min_offsets = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    current = lookahead = np.append(weights, thresholds)
    step_size = 1.0
    for step in range(STEPS_PER_ROUND):
        loss, gradient = examples.loss(*np.split(lookahead, [n]))
        step_size *= 1.25
        while True:
            updated = lookahead - step_size * gradient / scale
            shrinkage = step_size * penalties / scale[:n]
            updated[:n] -= np.clip(updated[:n], -shrinkage, shrinkage)
            updated[n:] = np.maximum.accumulate(updated[n:] - min_offsets) + min_offsets
            delta = updated - lookahead
            loss_bound = loss + gradient @ delta + scale @ delta**2 / (2 * step_size)
            if examples.loss(*np.split(updated, [n]))[0] <= loss_bound + 1e-9 * abs(
                loss
            ):
                break
            step_size /= 2
        current, lookahead = updated, updated + step / (step + 3) * (updated - current)
        lookahead[n:] = np.maximum.accumulate(lookahead[n:] - min_offsets) + min_offsets
    return np.split(current, [n])
