"""Data quality checks to run on the history and horizon before forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import daily, profiling
from panelcast.plans.recipe import DEFAULT_LAGS
from panelcast.queries import sql_parts as sql
from panelcast.sources.tables import read_history, read_history_and_horizon


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct series with their date ranges and missing-day counts."""
    return profiling.list_series(read_history(spark, data_dir))


SERIES_CATALOG_SQL = f"""
WITH {sql.days()}
SELECT store, item, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       max(date) - min(date) + 1 - count(*) AS missing_days, coalesce(max(step) - 1, 0) AS longest_gap
FROM (SELECT *, date - lag(date) OVER ({sql.SERIES_WINDOW}) AS step FROM days) GROUP BY store, item"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the training, validation, unused and test splits."""
    return profiling.describe_splits(
        daily.assign_splits(
            daily.union_history_and_horizon(*read_history_and_horizon(spark, data_dir))
        )
    )


SPLIT_COUNTS_SQL = f"""
SELECT {sql.SPLIT_LABEL} AS train_or_test, count(*) AS n_rows, count({sql.LOG_SALES}) AS n_labelled,
       count(DISTINCT (store, item)) FILTER (store IS NOT NULL AND item IS NOT NULL) AS n_series,
       min(date) AS first_date, max(date) AS last_date
FROM {sql.COMBINED} GROUP BY 1"""


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each store's history that would corrupt lag features or the log target."""
    return profiling.count_quality_issues(read_history(spark, data_dir), by="store")


HISTORY_QUALITY_SQL = f"""
SELECT store, count(*) AS n_rows, count(*) FILTER (NOT ({sql.KEYS_NOT_NULL})) AS n_null_key,
       count(*) FILTER (isfinite(sales) IS NOT TRUE) AS n_missing,
       count(*) FILTER (isfinite(sales) AND sales <= -1) AS n_no_log,
       count(*) FILTER ({sql.KEYS_NOT_NULL}) - count(DISTINCT (item, date)) FILTER ({sql.KEYS_NOT_NULL}) AS n_surplus,
       count(DISTINCT (item, date)) FILTER ({sql.KEYS_NOT_NULL} AND figures > 1) AS n_conflicts
FROM (SELECT *, count(DISTINCT sales) FILTER (isfinite(sales)) OVER (PARTITION BY store, item, date) AS figures
      FROM demand_history)
GROUP BY store"""


def horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which horizon series are new, have stopped selling, or lack enough history for the default lags."""
    return profiling.lag_coverage(
        daily.log_daily_rows(*read_history_and_horizon(spark, data_dir)), DEFAULT_LAGS
    )


HORIZON_COVERAGE_SQL = f"""
WITH {sql.days(sql.COMBINED)},
lagged AS (
    SELECT *, list_count([{sql.each("lag(y, {}) OVER series", DEFAULT_LAGS)}]) AS n_lags
    FROM days WINDOW series AS ({sql.SERIES_WINDOW}))
SELECT store, item, count(id) AS n_ids, count(y) AS n_values, max(date) FILTER (y IS NOT NULL) AS last_value_date,
       (min(date) FILTER (id IS NOT NULL) - last_value_date)::INT AS days_ahead,
       count(id) FILTER (n_lags = 10) AS n_all_lags, count(id) FILTER (n_lags = 0) AS n_no_lags
FROM lagged GROUP BY store, item HAVING n_ids > 0"""
