"""Baselines and lightweight challenger models to compare against the boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.values import to_log, to_units
from panelcast.models import baselines, clusters, effects, regression, smoothing
from panelcast.operators import daily
from panelcast.panel import SALES
from panelcast.plans.recipe import DEFAULT_ALPHAS, DEFAULT_LAGS
from panelcast.queries import sql_parts as sql
from panelcast.sources.csv_files import export_forecast
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.tables import read_history, read_history_and_horizon


def seasonal_naive_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal naive forecast (same weekday last year) on the holdout, per store and item."""
    return baselines.seasonal_naive_errors(
        daily.deduplicate_daily(read_history(spark, data_dir))
    )


SEASONAL_NAIVE_ERRORS_SQL = f"""
WITH {sql.days()},
pairs AS (SELECT *, sales AS a, lag(if(sales > -1, sales, NULL), 364) OVER ({sql.SERIES_WINDOW}) AS p FROM days)
SELECT store, item, count(*) AS n_holdout, count(p) AS n_scored, {sql.SMAPE} AS smape,
       avg(abs(ln(1 + p) - y)) AS mae_log
FROM pairs WHERE {sql.IN_HOLDOUT} AND y IS NOT NULL GROUP BY ALL"""


def seasonal_naive_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export a seasonal naive forecast for the full horizon from last year's sales, without fitting a model."""
    forecast_df = baselines.seasonal_naive(
        daily.log_daily_rows(*read_history_and_horizon(spark, data_dir))
    )
    return export_forecast(
        forecast_df, f"{work_dir or new_scratch_path(spark, 'baseline')}/forecast.csv"
    )


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {sql.days(sql.COMBINED)}
SELECT id, exp(coalesce(lag(y, 364) OVER ({sql.SERIES_WINDOW}), avg(y) OVER (PARTITION BY store, item), 0)) - 1 AS sales
FROM days QUALIFY id IS NOT NULL"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two baselines on each historical quarter, using only sales from before that quarter."""
    return baselines.backtest_by_quarter(
        daily.labelled_observations(read_history(spark, data_dir))
    )


QUARTERLY_BACKTEST_SQL = f"""
WITH {sql.days()},
seen AS (SELECT *, date_trunc('quarter', date)::DATE AS fold_start, date_trunc('month', date) AS period FROM days
         WHERE y IS NOT NULL),
periods AS (SELECT store, item, fold_start, period, sum(y) AS total, count(*) AS size FROM seen GROUP BY ALL),
means AS (
    SELECT now.store, now.item, now.period, method, sum(past.total) / sum(past.size) AS m
    FROM (SELECT *, unnest(['same_month', 'last_quarter']) AS method FROM periods) now
    LEFT JOIN periods past ON past.store = now.store AND past.item = now.item AND if(method = 'same_month',
        month(past.period) = month(now.period) AND past.period < now.period,
        past.fold_start + INTERVAL 3 MONTH = now.fold_start)
    GROUP BY ALL)
SELECT fold_start, method, count(*) AS n_obs, count(m) AS n_scored, avg(abs(m - y)) AS mae_log, {sql.SMAPE} AS smape
FROM (SELECT *, sales AS a, if(abs(m) < 1e-9, 0, exp(m) - 1) AS p FROM seen JOIN means USING (store, item, period))
GROUP BY ALL"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast recursively from the same weekday in the last four weeks, using predictions where sales are unknown."""
    return baselines.forecast_recursively(*read_history_and_horizon(spark, data_dir))


def ewm_grid_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the 60 default EWMA (alpha, lag) pairs for the lowest holdout error per series."""
    daily_df = daily.log_daily_rows(read_history(spark, data_dir))
    return smoothing.select_best_candidates(
        daily_df, DEFAULT_ALPHAS, DEFAULT_LAGS
    ).withColumnRenamed("mae", "mae_log")


BEST_SMOOTHING_SQL = f"""
WITH RECURSIVE {sql.days()}, {sql.smoothed("days", DEFAULT_ALPHAS)},
tries AS (
    SELECT *, unnest({list(DEFAULT_LAGS)}) AS shift
    FROM (SELECT *, unnest({list(DEFAULT_ALPHAS)}::DOUBLE[]) AS alpha FROM days WHERE {sql.IN_HOLDOUT} AND y IS NOT NULL)),
errors AS (
    SELECT t.store, t.item, count(*) AS n_holdout, t.alpha, shift, avg(abs(mean - y)) AS mae_log
    FROM tries t LEFT JOIN smoothed s
        ON s.store = t.store AND s.item = t.item AND s.alpha = t.alpha AND s.n = t.n - shift
    GROUP BY ALL HAVING count(mean) = count(*)),
tied AS (FROM errors QUALIFY mae_log <= min(mae_log) OVER (PARTITION BY store, item) + 1e-9)
FROM tied QUALIFY row_number() OVER (PARTITION BY store, item ORDER BY shift, alpha DESC) = 1"""


def fit_smoothing_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing factor with the lowest one-step-ahead error on log sales for each series."""
    return smoothing.fit_alpha(daily.log_daily_rows(read_history(spark, data_dir)))


def per_series_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the horizon with a per-series regression on trend, seasonality and weekday."""
    history_df, horizon_df = read_history_and_horizon(spark, data_dir)
    forecast_df = regression.predict_series(
        horizon_df, regression.fit_series(daily.labelled_observations(history_df))
    )
    return forecast_df.select("id", "n_train", to_units("prediction").alias("sales"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lower, middle and upper quantiles for each holdout day, for setting safety stock."""
    return regression.predict_percentiles(
        daily.labelled_observations(read_history(spark, data_dir))
    )


def seasonal_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster series by monthly sales profile so that similar series can share a model or a plan."""
    profiles_df = clusters.seasonal_profiles(
        daily.labelled_observations(read_history(spark, data_dir))
    )
    return clusters.cluster_profiles(profiles_df, n_clusters)


def store_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate store and item effects on sales, used to forecast items that a store has never sold."""
    return effects.fit_effects(
        daily.labelled_observations(read_history(spark, data_dir))
    ).factors


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast horizon series with no sales history using their store and item effects."""
    history_df, horizon_df = read_history_and_horizon(spark, data_dir)
    known_series_df = (
        history_df.filter(to_log("sales").isNotNull() & col("date").isNotNull())
        .select(*SALES.keys)
        .distinct()
    )
    cold_start_df = horizon_df.join(
        known_series_df, known_series_df.columns, "left_anti"
    )
    forecast_df = effects.fit_effects(daily.labelled_observations(history_df)).predict(
        cold_start_df
    )
    return forecast_df.select("id", "n_factors", to_units("prediction").alias("sales"))
