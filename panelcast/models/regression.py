"""Per-series ridge regression on trend, annual seasonality and weekday, with prediction intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    datediff,
    greatest,
    lit,
    percentile,
    pmod,
    rint,
    sin,
    sqrt,
)

from panelcast.functions.values import to_units
from panelcast.models.baselines import SEASON
from panelcast.panel import SALES, Holdout, Panel
from panelcast.sources.scratch import checkpoint

ORIGIN_DATE = date(2017, 1, 1)
_DAYS_PER_YEAR = 365.25

# Each series gets one pseudo-residual of this size, so its estimated standard deviation is never zero.
_PRIOR_ERROR = 0.5
# Lower bound on log-scale values. Smaller ones would round to -1 when converted back to units.
_MIN_LOG = -30.0


def fit_series(
    observations_df: DataFrame, penalty: float = 1.0, panel: Panel = SALES
) -> DataFrame:
    """Fit each series and return `n_train`, `coefficients` and `squared_error`. The intercept is not penalised."""
    keys = list(panel.keys)

    def fit_ridge(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        day = series["day"].to_numpy()
        label = series["label"].to_numpy()
        years = day / _DAYS_PER_YEAR
        angle = 2 * np.pi * years
        design_matrix = np.column_stack(
            [np.ones(len(day)), years, np.sin(angle), np.cos(angle), np.eye(7)[day % 7]]
        )
        penalty_matrix = np.diag([0.0] + [penalty] * (design_matrix.shape[1] - 1))
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty_matrix, design_matrix.T @ label
        )
        squared_error = np.sum((design_matrix @ coefficients - label) ** 2)
        result = {
            "n_train": [len(day)],
            "coefficients": [coefficients],
            "squared_error": [squared_error],
        }
        return pa.table({**{key: series[key][:1] for key in keys}, **result})

    train_df = observations_df.select(*keys, _day(panel).alias("day"), "label")
    key_schema = train_df.select(*keys).schema.toNullable().toDDL()
    return train_df.groupBy(*keys).applyInArrow(
        fit_ridge,
        f"{key_schema}, n_train bigint, coefficients array<double>, squared_error double",
    )


def predict_series(
    df: DataFrame, models_df: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Add `n_train`, the log-scale `prediction` and the residual standard deviation (`spread`) to each row.

    For series without a model, `n_train` is 0 and the other two columns are null.
    """
    day = _day(panel)
    coefficients = col("coefficients")
    years = day / _DAYS_PER_YEAR
    angle = 2 * math.pi * years
    trend = coefficients[0] + coefficients[1] * years
    seasonality = coefficients[2] * sin(angle) + coefficients[3] * cos(angle)
    weekday_effect = coefficients[4 + pmod(day, lit(7))]
    return df.join(models_df, list(panel.keys), "left").select(
        *df.columns,
        coalesce("n_train", lit(0)).alias("n_train"),
        (trend + seasonality + weekday_effect).alias("prediction"),
        sqrt((col("squared_error") + _PRIOR_ERROR**2) / (col("n_train") + 1)).alias(
            "spread"
        ),
    )


def predict_percentiles(
    observations_df: DataFrame,
    percents: Sequence[int] = (10, 50, 90),
    holdout: Holdout = Holdout(),
    panel: Panel = SALES,
) -> DataFrame:
    """Forecast percentiles `p{percent}` in original units for each holdout observation, using only training rows.

    Each percentile is the series' prediction plus a multiple of its `spread`. The multipliers are calibrated on
    a backtest of the same forecast one year earlier. Unseen series fall back to the percentiles across all series.
    """
    quantiles = [percent / 100 for percent in percents]
    observations_df = checkpoint(
        observations_df.filter(holdout.uses(panel.time)).select(
            *panel.row_key, "actual", "label"
        )
    )
    train_df = observations_df.filter(holdout.trains_on(panel.time))

    backtest_holdout = Holdout.from_origin(
        holdout.start - timedelta(SEASON), holdout.end - timedelta(SEASON)
    )
    backtest_df = predict_series(
        train_df.filter(backtest_holdout.contains(panel.time)),
        fit_series(
            train_df.filter(backtest_holdout.trains_on(panel.time)), panel=panel
        ),
        panel,
    )
    standardised_residual = (col("label") - col("prediction")) / col("spread")
    multipliers = _percentiles(backtest_df, standardised_residual, quantiles) or [
        NormalDist().inv_cdf(q) for q in quantiles
    ]
    global_percentiles = _percentiles(train_df, col("label"), quantiles) or [0.0] * len(
        quantiles
    )

    predictions_df = predict_series(
        observations_df.filter(holdout.contains(panel.time)),
        fit_series(train_df, panel=panel),
        panel,
    )
    percentile_exprs = []
    for percent, multiplier, fallback in zip(
        percents, multipliers, global_percentiles, strict=True
    ):
        log_value = coalesce(
            col("prediction") + multiplier * col("spread"), lit(fallback)
        )
        percentile_exprs.append(
            to_units(greatest(log_value, lit(_MIN_LOG))).alias(f"p{percent}")
        )
    return predictions_df.select(*panel.row_key, "actual", *percentile_exprs)


def _day(panel: Panel) -> Column:
    return datediff(panel.time, lit(ORIGIN_DATE))


def _percentiles(
    df: DataFrame, value: Column, quantiles: Sequence[float]
) -> list[float] | None:
    """Compute percentiles of values rounded to two decimals.

    Rounding keeps cardinality low and, unlike an approximate quantile sketch, gives deterministic results.
    """
    counts_df = df.groupBy((rint(value * 100) / 100).alias("value")).count()
    return counts_df.agg(percentile("value", quantiles, col("count"))).first()[0]
