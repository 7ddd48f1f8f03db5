"""Time series smoothers. Each maps an array of values (NaN where missing) to one result per row."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd


def _triangular_window(size: int) -> np.ndarray:
    edge_distance = np.minimum(np.arange(size), np.arange(size)[::-1])
    return edge_distance + (1.0 if size % 2 else 0.5)


def _cosine_sum(*coeffs: float) -> Callable[[int], np.ndarray]:
    return lambda size: sum(
        coeff * np.cos(k * np.pi * _distance_from_centre(size))
        for k, coeff in enumerate(coeffs)
    )


def _distance_from_centre(size: int) -> np.ndarray:
    """Return each position's distance from the window centre, normalised to 1 at the edges."""
    return np.abs(np.linspace(-1, 1, size)) if size > 1 else np.zeros(1)


def _bohman(size: int) -> np.ndarray:
    x = _distance_from_centre(size)
    return np.where(x < 1, (1 - x) * np.cos(np.pi * x) + np.sin(np.pi * x) / np.pi, 0.0)


def _parzen(size: int) -> np.ndarray:
    x = _distance_from_centre(size) * (size - 1) / size
    return np.where(x <= 0.5, 1 - 6 * x**2 + 6 * x**3, 2 * (1 - x) ** 3)


def _trailing_counts(counts: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling sum of `counts` over the last `size` rows."""
    sums = np.cumsum(counts)
    sums[size:] = sums[size:] - sums[:-size]
    return sums


# Standard parameter-free symmetric window functions, keyed by their conventional names.
WINDOW_SHAPES: dict[str, Callable[[int], np.ndarray]] = {
    "boxcar": np.ones,
    "triang": _triangular_window,
    "bartlett": np.bartlett,
    "hann": np.hanning,
    "hamming": np.hamming,
    "blackman": np.blackman,
    "blackmanharris": _cosine_sum(0.35875, 0.48829, 0.14128, 0.01168),
    "nuttall": _cosine_sum(0.3635819, 0.4891775, 0.1365995, 0.0106411),
    "flattop": _cosine_sum(
        0.21557895, 0.41663158, 0.277263158, 0.083578947, 0.006947368
    ),
    "barthann": lambda size: _cosine_sum(0.62, 0.38)(size)
    - 0.24 * _distance_from_centre(size),
    "bohman": _bohman,
    "parzen": _parzen,
    "cosine": lambda size: np.sin(np.pi * (np.arange(size) + 0.5) / size),
    "lanczos": lambda size: np.sinc(_distance_from_centre(size)),
}

# Weights below this fraction of the latest value's weight have no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-30


@dataclass(frozen=True)
class _RollingSmoother:
    window: int
    min_periods: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.min_periods <= self.window:
            raise ValueError(
                f"min_periods must be from 1 to the window's length: {self}"
            )

    @property
    def memory(self) -> int:
        """Maximum lookback, in rows."""
        return self.window


@dataclass(frozen=True)
class RollingMean(_RollingSmoother):
    """Weighted mean over the last `window` rows, requiring at least `min_periods` non-missing values.

    In partial windows or windows with gaps, each value keeps the weight for its lag: the shape is not stretched to fit.
    """

    shape: str = "boxcar"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.shape not in WINDOW_SHAPES:
            raise ValueError(
                f"unknown window shape {self.shape!r}; choose from {', '.join(WINDOW_SHAPES)}"
            )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        weights = WINDOW_SHAPES[self.shape](self.window)
        weights = np.where(np.abs(weights) < 1e-15, 0.0, weights)
        is_valid = ~np.isnan(values)
        weighted_sum = np.convolve(np.where(is_valid, values, 0.0), weights)[
            : len(values)
        ]
        if self.shape == "triang":
            # A triangular window is a sum of boxcar windows, which are exact for integers.
            half_width = (self.window + 1) // 2
            peak_width = 2 - self.window % 2
            total_weight = (
                reduce(_trailing_counts, (half_width, half_width, peak_width), is_valid)
                / peak_width
            )
        else:
            total_weight = np.convolve(is_valid, weights)[: len(values)]
        is_defined = (_trailing_counts(is_valid, self.window) >= self.min_periods) & (
            total_weight != 0
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(values), np.nan),
            where=is_defined,
        )


@dataclass(frozen=True)
class RollingMedian(_RollingSmoother):
    """Exact median over the last `window` rows, requiring at least `min_periods` non-missing values."""

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return (
            pd.Series(values)
            .rolling(self.window, min_periods=self.min_periods)
            .median()
            .to_numpy()
        )


@dataclass(frozen=True)
class ExponentialMean:
    """Exponentially weighted moving average, with weights `(1 - alpha) ** lag` and lags measured in rows.

    Missing rows count towards the lag and are forward-filled with the last result, regardless of gap length.
    """

    alpha: float

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(f"alpha must be above 0 and at most 1: {self}")

    @property
    def memory(self) -> int:
        """Effective lookback, in rows before the latest non-missing value."""
        return (
            1
            if self.alpha == 1
            else math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log1p(-self.alpha))
        )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return pd.Series(values).ewm(alpha=self.alpha).mean().to_numpy()


Smoother = RollingMean | RollingMedian | ExponentialMean


def smooth_series(
    smoother: Smoother | None, series: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Smooth each series independently, or return them unchanged if `smoother` is None.

    For exponential means, the pandas call overhead exceeds the compute time for years of daily data, so series are
    batched as DataFrame columns. They are bucketed by length, which keeps the padding smaller than the data.
    """
    if not isinstance(smoother, ExponentialMean):
        return list(map(smoother, series) if smoother else series)
    smoothed, length_buckets = list(series), {}
    for i, values in enumerate(series):
        length_buckets.setdefault(len(values).bit_length(), []).append(i)
    for indices in length_buckets.values():
        padded = np.full((len(indices), max(len(series[i]) for i in indices)), np.nan)
        for row, i in zip(padded, indices, strict=True):
            row[: len(series[i])] = series[i]
        means = pd.DataFrame(padded.T).ewm(alpha=smoother.alpha).mean().to_numpy().T
        for row, i in zip(means, indices, strict=True):
            smoothed[i] = row[: len(series[i])]
    return smoothed
