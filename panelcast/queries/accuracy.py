"""Evaluate and blend forecasts produced by planners and external tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.dates import calendar_columns
from panelcast.functions.metrics import R2, RMSE, WAPE, Metric
from panelcast.operators import accuracy
from panelcast.queries import sql_parts as sql
from panelcast.sources.tables import read_forecasts, read_history

_FORECAST_ACTUAL_CTES = f"""{sql.days()}, {sql.FORECASTS_CTE},
matched AS (SELECT forecasts.*, sales AS a FROM forecasts LEFT JOIN days USING (store, item, date)),
pairs AS (FROM matched WHERE a IS NOT NULL)"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMAPE, MAE in units and log-scale MAE per forecast source and quarter."""
    return accuracy.accuracy_by_quarter(
        read_forecasts(spark, data_dir), read_history(spark, data_dir)
    )


QUARTERLY_ACCURACY_SQL = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT source, date_trunc('quarter', date)::DATE AS quarter_start, count(*) AS n_forecasts, count(a) AS n_pairs,
       {sql.SMAPE} AS smape, avg(abs(p - a)) AS mae,
       avg(CASE WHEN p > -1 AND a > -1 THEN abs(ln(1 + p) - ln(1 + a)) END) AS mae_log
FROM matched GROUP BY ALL"""


def custom_metric(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] = (RMSE, WAPE, R2)
) -> DataFrame:
    """Evaluate the sources on each metric and flag the best, respecting the metric's `higher_is_better`."""
    return accuracy.compare_sources(
        _read_forecast_actual_pairs(spark, data_dir), metrics
    )


SOURCE_COMPARISON_SQL = f"""
WITH {_FORECAST_ACTUAL_CTES},
scores AS (
    SELECT source, unnest(['rmse', 'wape', 'r2']) AS metric,
           unnest([sqrt(avg((p - a) ** 2)), 100 * sum(abs(p - a)) / nullif(sum(abs(a)), 0),
                   if(count(DISTINCT a) > 1, 1 - avg((p - a) ** 2) / var_pop(a), NULL)]) AS value
    FROM pairs GROUP BY source)
SELECT *, metric = 'r2' AS higher_is_better,
       (abs(value - if(metric = 'r2', max(value) OVER peers, min(value) OVER peers)) <= 1e-9) IS TRUE AS is_best
FROM scores WINDOW peers AS (PARTITION BY metric)"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source's error by store, item, weekday and month to show where it underperforms."""
    dimensions = {
        "store": col("store"),
        "item": col("item"),
        **calendar_columns("date", ("dayofweek", "month")),
    }
    return accuracy.error_by_dimension(
        _read_forecast_actual_pairs(spark, data_dir), dimensions
    )


ERROR_BREAKDOWN_SQL = f"""
WITH {_FORECAST_ACTUAL_CTES},
cells AS (
    SELECT *, unnest(['store', 'item', 'dayofweek', 'month']) AS dimension,
           unnest([store, item, isodow(date) - 1, month(date)]) AS level
    FROM (SELECT *, sum(abs(p - a)) OVER (PARTITION BY source) AS whole FROM pairs))
SELECT source, dimension, level, count(*) AS n_pairs, {sql.SMAPE} AS smape, avg(p - a) AS bias,
       100 * sum(abs(p - a)) / nullif(max(whole), 0) AS error_pct
FROM cells GROUP BY ALL"""


def worst_forecast_series(
    spark: SparkSession, data_dir: str, top_n: int = 25
) -> DataFrame:
    """Return the `top_n` series with the largest total absolute error, in units, for each source."""
    return accuracy.worst_series(_read_forecast_actual_pairs(spark, data_dir), top_n)


WORST_SERIES_SQL = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY abs_error DESC, store, item))::INT AS place,
       store, item, n_pairs, abs_error, smape
FROM (SELECT source, store, item, count(*) AS n_pairs, round(sum(abs(p - a)), 4) AS abs_error, {sql.SMAPE} AS smape
      FROM pairs GROUP BY ALL)
QUALIFY place <= 25"""


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the post-holdout forecasts, weighting each source inversely to its holdout error per store."""
    return accuracy.blend(
        read_forecasts(spark, data_dir), read_history(spark, data_dir), within="store"
    )


BLENDED_FORECASTS_SQL = f"""
WITH {_FORECAST_ACTUAL_CTES},
weights AS (SELECT source, store, 1 / (1 + avg((p - a) ** 2)) AS weight FROM pairs WHERE {sql.IN_HOLDOUT} GROUP BY ALL)
SELECT store, item, date, count(*) AS n_sources, sum(weight * p) / sum(weight) AS blended
FROM forecasts JOIN weights USING (source, store) WHERE date > DATE '2017-03-31' GROUP BY ALL"""


def smape_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each source's SMAPE to separate real differences from noise."""
    return accuracy.bootstrap_smape(
        _read_forecast_actual_pairs(spark, data_dir), seed=seed
    )


def _read_forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.match_forecasts_to_actuals(
        read_forecasts(spark, data_dir), read_history(spark, data_dir)
    )
