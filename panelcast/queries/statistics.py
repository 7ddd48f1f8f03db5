"""Grouped sales statistics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, month

from panelcast.functions.values import finite_or_null
from panelcast.operators import daily, distributions, statistics
from panelcast.operators.ordering import top_n_rows
from panelcast.panel import SALES, Holdout
from panelcast.queries import sql_parts as sql
from panelcast.sources.tables import read_history, read_history_and_horizon

ROBUST_REDUCERS: Mapping[str, distributions.Reducer] = {
    "trimmed": distributions.trimmed_mean(percent=10),
    "mad": distributions.median_deviation,
    "mode": distributions.mode,
}

_SERIES_MONTH = [*SALES.keys, "month"]
_SUMMARY = """avg(y) AS sales_mean, median(y) AS sales_median, max(y) AS sales_max, min(y) AS sales_min,
    stddev_samp(y) AS sales_std"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, min, max and standard deviation of log sales per store, item and calendar month."""
    daily_df = _with_month(daily.log_daily_rows(read_history(spark, data_dir)))
    # Repartition first: each series is spread across partitions, so partial aggregation would emit as many rows, but wider.
    return statistics.summarise(
        daily_df.repartition(*SALES.keys), _SERIES_MONTH, "sales"
    )


MONTHLY_STATS_SQL = f"""
WITH {sql.days()}
SELECT store, item, month(date)::INT AS month, count(y) AS n_values, {_SUMMARY} FROM days GROUP BY ALL"""


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-series monthly statistics, computed from training rows only, to every history and horizon row."""
    daily_df = _with_month(
        daily.log_daily_rows(*read_history_and_horizon(spark, data_dir)).select(
            *SALES.row_key, "sales"
        )
    )
    return statistics.add_group_statistics(
        daily_df, _SERIES_MONTH, learn_from=Holdout().trains_on("date")
    ).drop("sales")


ATTACHED_STATS_SQL = f"""
WITH {sql.days(sql.COMBINED)},
stats AS (SELECT store, item, month(date)::INT AS month, {_SUMMARY} FROM days WHERE year(date) <> 2017 GROUP BY ALL)
SELECT * FROM (SELECT store, item, date, month(date)::INT AS month FROM days)
LEFT JOIN stats USING (store, item, month)"""


def custom_group_stat(
    spark: SparkSession,
    data_dir: str,
    reducers: Mapping[
        str, distributions.Reducer | distributions.ArrayReducer
    ] = ROBUST_REDUCERS,
) -> DataFrame:
    """Aggregate daily sales per store and calendar month with `reducers`, by default three robust statistics."""
    daily_df = _with_month(daily.deduplicate_daily(read_history(spark, data_dir)))
    return distributions.reduce_groups(daily_df, ["store", "month"], "sales", reducers)


ROBUST_STATS_SQL = f"""
WITH {sql.days()},
ranked AS (
    SELECT store, month(date)::INT AS month, sales, count(*) OVER peers AS size, median(sales) OVER peers AS middle,
           row_number() OVER (peers ORDER BY sales) AS place,
           count(*) OVER (PARTITION BY store, month(date), sales) AS frequency
    FROM days WHERE sales IS NOT NULL WINDOW peers AS (PARTITION BY store, month(date)))
SELECT store, month, count(*) AS n_values,
       avg(sales) FILTER (place > size // 10 AND place <= size - size // 10) AS sales_trimmed,
       median(abs(sales - middle)) AS sales_mad, first(sales ORDER BY frequency DESC, sales) AS sales_mode
FROM ranked GROUP BY ALL"""


def callable_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR, mean absolute change and longest zero run of each series' sales using Python functions."""
    reducers = {
        "iqr": _interquartile_range,
        "step": _mean_absolute_change,
        "zero_run": _longest_zero_run,
    }
    daily_df = daily.deduplicate_daily(read_history(spark, data_dir))
    return distributions.reduce_in_order(
        daily_df, SALES.keys, [SALES.time], SALES.target, reducers
    )


SERIES_STATS_SQL = f"""
WITH {sql.days()},
steps AS (
    SELECT *, abs(sales - lag(sales) OVER series) AS step, count(*) FILTER (sales <> 0) OVER series AS run
    FROM days WHERE sales IS NOT NULL WINDOW series AS ({sql.SERIES_WINDOW})),
runs AS (SELECT *, count(*) FILTER (sales = 0) OVER (PARTITION BY store, item, run) AS zeros FROM steps)
SELECT store, item, count(sales) AS n_values, quantile_cont(sales, 0.75) - quantile_cont(sales, 0.25) AS sales_iqr,
       avg(step) AS sales_step, max(zeros)::DOUBLE AS sales_zero_run
FROM (SELECT DISTINCT store, item FROM days) LEFT JOIN runs USING (store, item) GROUP BY ALL"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' total sales as a percentage of the overall, store and item totals."""
    keys_by_output_col = {
        "pct_of_all": [],
        "pct_of_store": ["store"],
        "pct_of_item": ["item"],
    }
    return statistics.add_shares(
        _series_totals(spark, data_dir), "total", keys_by_output_col
    )


SHARES_SQL = f"""
WITH {sql.days()}
SELECT *, 100 * total / nullif(sum(total) OVER (), 0) AS pct_of_all,
       100 * total / nullif(sum(total) OVER (PARTITION BY store), 0) AS pct_of_store,
       100 * total / nullif(sum(total) OVER (PARTITION BY item), 0) AS pct_of_item
FROM (SELECT store, item, coalesce(sum(sales), 0) AS total FROM days GROUP BY ALL)"""


def top_k(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the top `count` series by total units sold."""
    return top_n_rows(
        _series_totals(spark, data_dir), [desc("total"), *SALES.keys], count, "place"
    )


BEST_SELLERS_SQL = f"""
WITH {sql.days()}
SELECT (row_number() OVER (ORDER BY total DESC, store, item))::INT AS place, *
FROM (SELECT store, item, coalesce(sum(sales), 0) AS total FROM days GROUP BY ALL) QUALIFY place <= 25"""


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of sales per store and calendar month."""
    history_df = _with_month(
        read_history(spark, data_dir).dropna(subset=["store", "date"])
    )
    return statistics.approximate_quantiles(
        history_df, ["store", "month"], "sales", percents=(10, 50, 90, 99)
    )


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series, stores and items with positive sales by month, by year and overall, to size jobs."""
    positive_sales_df = SALES.keyed(read_history(spark, data_dir)).filter(
        finite_or_null("sales") > 0
    )
    keys_by_output_col = {
        "n_series": ["store", "item"],
        "n_stores": ["store"],
        "n_items": ["item"],
    }
    return statistics.approximate_distinct_by_period(
        positive_sales_df, "date", keys_by_output_col
    )


def _interquartile_range(values: np.ndarray) -> float:
    return np.quantile(values, 0.75) - np.quantile(values, 0.25)


def _mean_absolute_change(values: np.ndarray) -> float | None:
    return np.abs(np.diff(values)).mean() if len(values) > 1 else None


def _longest_zero_run(values: np.ndarray) -> int:
    return np.diff(np.flatnonzero(values), prepend=-1, append=len(values)).max() - 1


def _series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = daily.deduplicate_daily(read_history(spark, data_dir))
    return daily_df.groupBy(*SALES.keys).agg(
        coalesce(F.sum("sales"), lit(0.0)).alias("total")
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month("date"))
