"""Per-series grid search for exponential smoothing parameters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, min_by, posexplode, try_divide

from panelcast.functions.metrics import MAE
from panelcast.operators.windows import FeatureBundle, add_features, exponential_means
from panelcast.panel import SALES, Holdout, Panel

ALPHA_GRID = tuple(step / 100 for step in range(1, 100))

# Errors within this tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9
_CHUNK_SIZE = 64


def select_best_candidates(
    daily_df: DataFrame,
    alphas: Sequence[float],
    shifts: Sequence[int],
    holdout: Holdout = Holdout(),
    panel: Panel = SALES,
) -> DataFrame:
    """Select the EWMA alpha and shift with the lowest holdout MAE for each daily series.

    A candidate must forecast every holdout row. Ties go to the smallest shift, then the largest alpha.
    """
    candidates = exponential_means(panel.target, alphas, shifts)
    candidates.sort(key=lambda candidate: (candidate.shift, -candidate.smoother.alpha))
    target = col(panel.target)
    history_df = daily_df.select(*panel.row_key, target).filter(
        col(panel.time) <= holdout.end
    )
    is_scored = holdout.contains(panel.time) & target.isNotNull()
    errors_df = (
        add_features(
            history_df, [FeatureBundle("forecasts", candidates)], panel, keep=is_scored
        )
        .select(*panel.keys, target, posexplode("forecasts").alias("place", "forecast"))
        .groupBy(*panel.keys, "place")
        .agg(
            count("*").alias("n_holdout"),
            count("forecast").alias("n_forecast"),
            MAE("forecast", target),
        )
        .filter(col("n_forecast") == col("n_holdout"))
    )
    min_mae = F.min("mae").over(Window.partitionBy(*panel.keys))
    tied_df = errors_df.withColumn("lowest", min_mae).filter(
        col("mae") <= col("lowest") + _TIE_TOLERANCE
    )
    best_idx = F.min("place")
    return tied_df.groupBy(*panel.keys, "n_holdout").agg(
        get(
            lit([candidate.smoother.alpha for candidate in candidates]), best_idx
        ).alias("alpha"),
        get(lit([candidate.shift for candidate in candidates]), best_idx).alias(
            "shift"
        ),
        min_by("mae", "place").alias("mae"),
    )


def fit_alpha(
    daily_df: DataFrame,
    alphas: Sequence[float] = ALPHA_GRID,
    min_scored: int = 10,
    panel: Panel = SALES,
) -> DataFrame:
    """Select the alpha with the lowest one-step-ahead mean squared error for each daily series."""
    if not all(0 < alpha <= 0.999 for alpha in alphas):
        raise ValueError("alphas must be above 0 and at most 0.999")
    keys = list(panel.keys)
    inverse_decay = (1 - np.array(alphas)) ** -np.arange(1, _CHUNK_SIZE + 1)[:, None]

    def search_alphas(series: pa.Table) -> pa.Table:
        values = series.sort_by(panel.time)[panel.target].to_numpy()
        observed = values[~np.isnan(values)]
        # Each observation after the first is forecast by the EWMA at the previous observation.
        residuals = (
            np.concatenate(list(_iter_ewma(values, inverse_decay)))[:-1]
            - observed[1:, None]
        )
        sse = np.einsum("ij,ij->j", residuals, residuals)
        result = {
            "n_scored": [len(residuals)],
            "alpha": [float(alphas[sse.argmin()])],
            "error": [sse.min()],
        }
        return pa.table({**{key: series[key][:1] for key in keys}, **result})

    schema = f"{daily_df.select(*keys).schema.toNullable().toDDL()}, n_scored bigint, alpha double, error double"
    fitted_df = (
        daily_df.select(*panel.row_key, panel.target)
        .groupBy(*keys)
        .applyInArrow(search_alphas, schema)
    )
    eligible_df = fitted_df.filter(col("n_scored") >= min_scored)
    return eligible_df.select(
        *keys, "n_scored", "alpha", try_divide("error", "n_scored").alias("mse")
    )


def _iter_ewma(values: np.ndarray, inverse_decay: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of exponentially weighted means, with one row per non-missing value and one column per alpha.

    Weighting rows by the inverse decay lets the means be computed from cumulative sums. The sums are rescaled
    at the start of each chunk, well before they could overflow.
    """
    weighted_sum = weight_total = np.zeros_like(inverse_decay)
    for start in range(0, len(values), len(inverse_decay)):
        chunk = values[start : start + len(inverse_decay), None]
        is_observed = ~np.isnan(chunk)
        weights = inverse_decay[: len(chunk)]
        weighted_sum = weighted_sum[-1] / inverse_decay[-1] + np.cumsum(
            np.where(is_observed, chunk, 0) * weights, axis=0
        )
        weight_total = weight_total[-1] / inverse_decay[-1] + np.cumsum(
            is_observed * weights, axis=0
        )
        yield weighted_sum[is_observed[:, 0]] / weight_total[is_observed[:, 0]]
