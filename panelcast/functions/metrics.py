"""Forecast error metrics, defined as aggregates over predicted and actual columns.

Like SQL aggregates, they ignore rows where either value is null and return null if no rows remain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when

from panelcast.functions.values import as_column, percent, to_log, to_units


@dataclass(frozen=True)
class MeanForm:
    """A metric expressed as `finish(mean(term))` over arrays, so tasks can accumulate partial sums per batch."""

    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[Column], Column] = as_column


@dataclass(frozen=True)
class Metric:
    """A named aggregate over (predicted, actual) and its optimisation direction.

    The optional `mean_form` lets learning curves pre-aggregate instead of emitting a row per input row and tree.
    """

    name: str
    aggregate: Callable[[Column, Column], Column]
    higher_is_better: bool = False
    mean_form: MeanForm | None = None

    def __call__(self, predicted: Column | str, actual: Column | str) -> Column:
        return (
            self.aggregate(as_column(predicted), as_column(actual))
            .cast("double")
            .alias(self.name)
        )


def smape_term(predicted: Column, actual: Column) -> Column:
    """Return the per-row symmetric absolute percentage error (0 to 200), or 0 if both values are zero."""
    denominator = F.abs(predicted) + F.abs(actual)
    return when(denominator == 0, 0.0).otherwise(
        200 * (F.abs(predicted - actual) / denominator)
    )


def smape(predicted: Column, actual: Column) -> Column:
    return avg(smape_term(predicted, actual))


def mae(predicted: Column, actual: Column) -> Column:
    return avg(F.abs(predicted - actual))


def bias(predicted: Column, actual: Column) -> Column:
    return avg(predicted - actual)


def mse(predicted: Column, actual: Column) -> Column:
    error = predicted - actual
    return avg(error * error)


def rmse(predicted: Column, actual: Column) -> Column:
    return sqrt(mse(predicted, actual))


def wape(predicted: Column, actual: Column) -> Column:
    """Return the total absolute error as a percentage of the sum of absolute actuals."""
    return percent(
        F.sum(F.abs(predicted - actual)),
        F.sum(F.abs(when(predicted.isNotNull(), actual))),
    )


def r2(predicted: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null if the actuals are constant."""
    actual = when(predicted.isNotNull(), actual)
    return when(
        F.min(actual) < F.max(actual),
        1 - try_divide(mse(predicted, actual), var_pop(actual)),
    )


def _smape_terms_from_log(predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    predicted = np.expm1(predicted)
    actual = np.expm1(actual)
    denominator = np.abs(predicted) + np.abs(actual)
    return 200 * np.divide(
        np.abs(predicted - actual),
        denominator,
        out=np.zeros(len(denominator)),
        where=denominator != 0,
    )


# Metrics for values on the original scale.
SMAPE = Metric("smape", smape)
MAE = Metric("mae", mae)
BIAS = Metric("bias", bias)
RMSE = Metric("rmse", rmse)
WAPE = Metric("wape", wape)
R2 = Metric("r2", r2, higher_is_better=True)
MAE_LOG_FROM_UNITS = Metric(
    "mae_log", lambda predicted, actual: mae(to_log(predicted), to_log(actual))
)

# Metrics for values on the log scale used by the models.
MAE_LOG = Metric(
    "mae_log",
    mae,
    mean_form=MeanForm(lambda predicted, actual: np.abs(predicted - actual)),
)
RMSE_LOG = Metric(
    "rmse_log",
    rmse,
    mean_form=MeanForm(lambda predicted, actual: (predicted - actual) ** 2, sqrt),
)
SMAPE_FROM_LOG = Metric(
    "smape",
    lambda predicted, actual: smape(to_units(predicted), to_units(actual)),
    mean_form=MeanForm(_smape_terms_from_log),
)
