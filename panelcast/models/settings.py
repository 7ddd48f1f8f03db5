"""Hyperparameters for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

MAX_ROUNDS = 15_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with squared-error loss.

    The first tree is the initial estimate. Each later tree fits the residuals and is scaled by `learning_rate`.
    Validation stops early once a metric hasn't improved for `patience` trees, which is checked every
    `leg_rounds` rounds. Early stopping and `max_bins` apply only to the global model, not to per-group models.
    """

    rounds: int = MAX_ROUNDS
    patience: int = 200
    learning_rate: float = 0.02
    feature_fraction: float = 0.8
    max_leaves: int | None = 10
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    leg_rounds: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.rounds <= MAX_ROUNDS:
            raise ValueError(
                f"rounds must be from 1 to {MAX_ROUNDS}, not {self.rounds}"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                "learning_rate and feature_fraction must be above 0 and at most 1"
            )
        if min(self.patience, self.depth, self.min_leaf_rows, self.leg_rounds) < 1:
            raise ValueError(
                "patience, the trees' depth, min_leaf_rows and leg_rounds must be at least 1"
            )

    @property
    def depth(self) -> int:
        """The effective depth limit. Trees grow level-wise, so a full tree of this depth must fit in `max_leaves`."""
        if self.max_leaves is None:
            return self.max_depth
        return min(self.max_depth, self.max_leaves.bit_length() - 1)
