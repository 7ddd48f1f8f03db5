"""Jobs that build time series window features, individually or as complete feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.operators import daily, windows
from panelcast.operators.ordering import repartition_by_row_count
from panelcast.operators.profiling import profile_features
from panelcast.operators.smoothers import ExponentialMean, RollingMean
from panelcast.operators.table_scope import add_table_scope_features
from panelcast.operators.windows import FeatureBundle, Feature
from panelcast.panel import SALES, SPLIT, Holdout, Panel
from panelcast.plans.recipe import DEFAULT_ALPHAS, DEFAULT_LAGS, FeatureConfig
from panelcast.queries import sql_parts as sql
from panelcast.sources.tables import read_history, read_history_and_horizon, read_table

NOISELESS_CONFIG = FeatureConfig(noise=0.0)

_PLAIN_WINDOWS = (91, 182, 364, 546)
_TRIANGULAR_WINDOWS = (91, 98, 119, 182)
_LONG_WINDOWS = (364, 546)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten default lag features for each series, in units and without noise."""
    daily_df = daily.deduplicate_daily(*read_history_and_horizon(spark, data_dir)).drop(
        "id"
    )
    return windows.add_features(daily_df, windows.lags("sales", DEFAULT_LAGS))


LAGS_SQL = f"""
WITH {sql.days(sql.COMBINED)}
SELECT store, item, date, sales, {sql.each("lag(sales, {0}) OVER series AS sales_lag_{0}", DEFAULT_LAGS)}
FROM days WINDOW series AS ({sql.SERIES_WINDOW})"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted rolling means of log sales over windows ending at the previous row."""
    features = windows.rolling_means("sales", _PLAIN_WINDOWS)
    history_df, horizon_df = read_history_and_horizon(spark, data_dir)
    daily_df = repartition_by_row_count(
        _log_sales(history_df, horizon_df),
        history_df.count() + horizon_df.count(),
        *SALES.keys,
    )
    return windows.add_features(daily_df, features).drop("sales")


_PLAIN_MEANS = ", ".join(
    f"if(count(y) OVER {sql.trailing_window(n)} >= 2, avg(y) OVER {sql.trailing_window(n)}, NULL) AS sales_rmean_{n}"
    for n in _PLAIN_WINDOWS
)
ROLLING_MEANS_SQL = (
    f"WITH {sql.days(sql.COMBINED)} SELECT store, item, date, {_PLAIN_MEANS} FROM days"
)


def rolling_triangular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means of log sales with triangular weights that peak mid-window."""
    features = windows.rolling_means(
        "sales", _TRIANGULAR_WINDOWS, min_periods=10, shape="triang"
    )
    return _build_log_sales_features(features, read_history(spark, data_dir))


_TRIANGULAR_MEANS = ", ".join(
    f"{sql.weighted_mean(sql.trailing_window(n), sql.triangular_weight(n))} AS sales_rmean_{n}"
    for n in _TRIANGULAR_WINDOWS
)
TRIANGULAR_MEANS_SQL = (
    f"WITH {sql.days()} SELECT store, item, date, {_TRIANGULAR_MEANS} FROM days"
)


def rolling_weighted_mean(
    spark: SparkSession,
    data_dir: str,
    shapes: Sequence[str] = ("hamming", "blackman", "bartlett"),
) -> DataFrame:
    """Compute a trailing 364-row weighted mean of log sales for each window shape."""
    features = [
        Feature(f"sales_{shape}", 1, RollingMean(364, 10, shape)) for shape in shapes
    ]
    return _build_log_sales_features(features, read_history(spark, data_dir))


_WEIGHTED_MEANS = ", ".join(
    f"{sql.weighted_mean(sql.trailing_window(364), weight)} AS sales_{shape}"
    for shape, weight in {
        "hamming": "0.54 - 0.46 * cos(2 * pi() * j / 363)",
        "blackman": "0.42 - 0.5 * cos(2 * pi() * j / 363) + 0.08 * cos(4 * pi() * j / 363)",
        "bartlett": "1 - abs(2 * j / 363 - 1)",
    }.items()
)
WEIGHTED_MEANS_SQL = (
    f"WITH {sql.days()} SELECT store, item, date, {_WEIGHTED_MEANS} FROM days"
)


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing medians of log sales, which are robust to outliers such as bulk orders."""
    features = windows.rolling_medians("sales", _LONG_WINDOWS, min_periods=10)
    return _build_log_sales_features(features, read_history(spark, data_dir))


_MEDIANS = ", ".join(
    f"if(count(y) OVER {sql.trailing_window(n)} >= 10, median(y) OVER {sql.trailing_window(n)}, NULL) AS sales_rmed_{n}"
    for n in _LONG_WINDOWS
)
ROLLING_MEDIANS_SQL = (
    f"WITH {sql.days()} SELECT store, item, date, {_MEDIANS} FROM days"
)


def ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast- and slow-decaying exponentially weighted means (EWMAs) of log sales up to the previous row."""
    features = windows.exponential_means("sales", alphas=(0.9, 0.5, 0.01))
    return _build_log_sales_features(
        features, *read_history_and_horizon(spark, data_dir)
    )


EXPONENTIAL_MEANS_SQL = f"""
WITH RECURSIVE {sql.days(sql.COMBINED)}, {sql.smoothed("days", (0.9, 0.5, 0.01))}
SELECT d.store, d.item, date, max(mean) FILTER (alpha = 0.9) AS sales_lag_1_ewm_0p9,
       max(mean) FILTER (alpha = 0.5) AS sales_lag_1_ewm_0p5,
       max(mean) FILTER (alpha = 0.01) AS sales_lag_1_ewm_0p01
FROM days d JOIN smoothed s ON s.store = d.store AND s.item = d.item AND s.n = d.n - 1 GROUP BY ALL"""


def table_scope_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features of log sales, lagged within each series but windowed over the globally sorted table."""
    features = [
        *windows.rolling_means("sales", _LONG_WINDOWS, min_periods=10, shape="triang"),
        Feature("sales_flat_364", 1, RollingMean(364, 10)),
        *windows.rolling_medians("sales", [364], min_periods=10),
    ]
    daily_df = _log_sales(*read_history_and_horizon(spark, data_dir))
    return add_table_scope_features(daily_df, features).drop("sales")


TABLE_SCOPE_ROLLING_SQL = f"""
WITH {sql.days(sql.COMBINED)}, shifted AS (SELECT *, lag(y) OVER ({sql.SERIES_WINDOW}) AS x FROM days)
SELECT store, item, date,
       {sql.weighted_mean("short", sql.triangular_weight(364), "x")} AS sales_rmean_364,
       {sql.weighted_mean("long", sql.triangular_weight(546), "x")} AS sales_rmean_546,
       if(count(x) OVER short >= 10, avg(x) OVER short, NULL) AS sales_flat_364,
       if(count(x) OVER short >= 10, median(x) OVER short, NULL) AS sales_rmed_364
FROM shifted
WINDOW short AS (ORDER BY store, item, date ROWS 363 PRECEDING),
       long AS (ORDER BY store, item, date ROWS 545 PRECEDING)"""


def table_scope_ewm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60 default EWMAs, lagged within each series but smoothed over the globally sorted table."""
    ewm_bundle = FeatureBundle(
        "ewms", windows.exponential_means("sales", DEFAULT_ALPHAS, DEFAULT_LAGS)
    )
    return add_table_scope_features(
        _log_sales(*read_history_and_horizon(spark, data_dir)), [ewm_bundle]
    ).drop("sales")


# Only the latest 48 values are needed: at these alphas, older values have a combined weight below 1e-14.
TABLE_SCOPE_EWM_SQL = f"""
WITH {sql.days(sql.COMBINED)},
placed AS (SELECT *, row_number() OVER (ORDER BY store, item, date) AS place FROM days),
shifted AS (
    SELECT store, item, date, place, unnest({list(DEFAULT_LAGS)}) AS shift, unnest(lags) AS x
    FROM (SELECT *, [{sql.each("lag(y, {}) OVER series", DEFAULT_LAGS)}] AS lags
          FROM placed WINDOW series AS ({sql.SERIES_WINDOW}))),
recent AS (
    SELECT shift, place, list(struct_pack(place, x)) OVER (PARTITION BY shift ORDER BY place ROWS 47 PRECEDING) AS xs
    FROM shifted WHERE x IS NOT NULL),
means AS (
    SELECT shift, place, alpha,
           list_sum([v.x * pow(1 - alpha, place - v.place) FOR v IN xs])
           / list_sum([pow(1 - alpha, place - v.place) FOR v IN xs]) AS mean
    FROM (SELECT *, unnest({list(DEFAULT_ALPHAS)}) AS alpha FROM recent))
SELECT store, item, date, list(mean ORDER BY alpha DESC, shift) AS ewms
FROM (SELECT *, unnest({list(DEFAULT_ALPHAS)}) AS alpha FROM shifted) ASOF LEFT JOIN means USING (shift, alpha, place)
GROUP BY ALL"""


def noisy_features(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute the default lags and rolling means of log sales, with deterministic noise to reduce overfitting."""
    feature_config = FeatureConfig(ewm_alphas=(), seed=seed)
    features_df = feature_config.build(
        daily.partitioned_log_daily_rows(read_history(spark, data_dir)).select(
            *SALES.row_key, "sales"
        )
    )
    return features_df.select(
        *SALES.row_key, *windows.names(feature_config.window_features)
    )


def store_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales history to daily totals per store and build window features on them."""
    store_panel = Panel(("store",), "date", "total")
    item_sales_df = daily.deduplicate_daily(
        read_history(spark, data_dir)
    ).withColumnRenamed("sales", "total")
    store_totals_df = daily.roll_up(item_sales_df, store_panel).withColumnRenamed(
        "n_values", "n_items"
    )
    features = [
        *windows.lags("total", [364]),
        *windows.rolling_means("total", [91]),
        Feature("total_ewm", 1, ExponentialMean(0.9)),
    ]
    return windows.add_features(store_totals_df, features, store_panel)


STORE_FEATURES_SQL = f"""
WITH RECURSIVE {sql.days()},
totals AS (
    SELECT store, 0 AS item, date, count(sales) AS n_items, sum(sales) AS y,
           row_number() OVER (PARTITION BY store ORDER BY date) AS n
    FROM days GROUP BY store, date),
{sql.smoothed("totals", [0.9])}
SELECT store, date, n_items, y AS total, lag(y, 364) OVER ({sql.SERIES_WINDOW}) AS total_lag_364,
       if(count(y) OVER recent >= 2, avg(y) OVER recent, NULL) AS total_rmean_91,
       lag(mean) OVER ({sql.SERIES_WINDOW}) AS total_ewm
FROM totals JOIN smoothed USING (store, item, n) WINDOW recent AS {sql.trailing_window(91)}"""


def panel_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into a gap-filled daily series per supplier, with lag and rolling mean features."""
    supplier_panel = Panel(("l_suppkey",), "date", "quantity")
    order_lines_df = read_table(spark, data_dir, "lineitem").select(
        "l_suppkey",
        col("l_shipdate").cast("date").alias("date"),
        col("l_quantity").alias("quantity"),
    )
    n_days = daily.count_spanned_days(order_lines_df, supplier_panel)
    shipments_df = repartition_by_row_count(
        daily.roll_up(order_lines_df, supplier_panel), n_days, *supplier_panel.keys
    )
    filled_df = daily.fill_gaps(shipments_df, supplier_panel).fillna({"quantity": 0.0})
    features = [
        *windows.lags("quantity", [364]),
        *windows.rolling_means("quantity", [364]),
    ]
    return windows.add_features(filled_df.drop("is_added"), features, supplier_panel)


SUPPLIER_PANEL_SQL = """
WITH shipped AS (
    SELECT l_suppkey, l_shipdate::DATE AS date, sum(l_quantity) FILTER (isfinite(l_quantity)) AS shipped
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT l_suppkey, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM shipped GROUP BY l_suppkey),
dense AS (SELECT l_suppkey, date, coalesce(shipped, 0) AS quantity FROM grid LEFT JOIN shipped USING (l_suppkey, date))
SELECT *, lag(quantity, 364) OVER (PARTITION BY l_suppkey ORDER BY date) AS quantity_lag_364,
       if(count(*) OVER past >= 2, avg(quantity) OVER past, NULL) AS quantity_rmean_364
FROM dense WINDOW past AS (PARTITION BY l_suppkey ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING)"""


def matrix_sql(series_cte: str, tag: str) -> str:
    """Build the reference SQL for the default feature table.

    `series_cte` must define a CTE named `series` with `n`, `y`, `label` and the column named by `tag`.
    """
    rolling_means_sql = ", ".join(
        sql.weighted_mean(sql.trailing_window(n), sql.triangular_weight(n))
        for n in _LONG_WINDOWS
    )
    ewms_sql = ", ".join(
        f"lag(means[{alpha_idx + 1}], {lag}) OVER ({sql.SERIES_WINDOW})"
        for alpha_idx in range(len(DEFAULT_ALPHAS))
        for lag in DEFAULT_LAGS
    )
    return f"""
    WITH RECURSIVE {series_cte}, {sql.smoothed("series", DEFAULT_ALPHAS)},
    levels AS (SELECT store, item, n, list(mean ORDER BY alpha DESC) AS means FROM smoothed GROUP BY ALL)
    SELECT store, item, date, {tag}, label, {sql.calendar(without="year")},
           [{sql.each(f"lag(y, {{}}) OVER ({sql.SERIES_WINDOW})", DEFAULT_LAGS)}] AS lags, [{rolling_means_sql}] AS rmeans, [{ewms_sql}] AS ewms
    FROM series JOIN levels USING (store, item, n)"""


def validation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation feature table, masking holdout sales first to prevent target leakage."""
    return NOISELESS_CONFIG.build_packed(_validation_days(spark, data_dir)).drop(
        "sales"
    )


VALIDATION_MATRIX_SQL = matrix_sql(
    f"""{sql.days(f"(FROM {sql.HISTORY} WHERE year(date) <> 2017 OR {sql.IN_HOLDOUT})")},
    series AS (
        SELECT store, item, date, n, y AS label, if({sql.IN_HOLDOUT}, NULL, y) AS y,
               if({sql.IN_HOLDOUT}, 'val', 'train') AS train_or_test
        FROM days)""",
    tag="train_or_test",
)


def forecast_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the final fit and forecast from the full history and horizon, without masking."""
    daily_df = daily.log_daily_rows(*read_history_and_horizon(spark, data_dir)).drop(
        "actual"
    )
    return NOISELESS_CONFIG.build_packed(daily_df).drop("sales")


FORECAST_MATRIX_SQL = matrix_sql(
    f"{sql.days(sql.COMBINED)}, series AS (SELECT *, y AS label FROM days)", tag="id"
)


def table_scope_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `forecast_matrix` with means computed over the globally sorted table, for models tuned on such features."""
    daily_df = daily.partitioned_log_daily_rows(
        *read_history_and_horizon(spark, data_dir), ranged=True
    ).drop("actual")
    return (
        replace(NOISELESS_CONFIG, scope="table")
        .build_packed(daily_df, in_ranges=True)
        .drop("sales")
    )


TABLE_SCOPE_MATRIX_SQL = f"""
SELECT matrix.* REPLACE ([sales_rmean_364, sales_rmean_546] AS rmeans, across.ewms AS ewms)
FROM ({FORECAST_MATRIX_SQL}) matrix JOIN ({TABLE_SCOPE_ROLLING_SQL}) USING (store, item, date)
JOIN ({TABLE_SCOPE_EWM_SQL}) across USING (store, item, date)"""


def feature_profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each window feature on training and holdout rows: warm-up nulls, drift and fit to the target."""
    return profile_features(
        NOISELESS_CONFIG.build_packed(_validation_days(spark, data_dir)),
        NOISELESS_CONFIG.bundles,
    )


FEATURE_PROFILE_SQL = f"""
SELECT train_or_test, feature, count(*) AS n_rows, count(*) - count(x) AS n_null, avg(x) AS mean,
       stddev_samp(x) AS std, avg(abs(x - label)) AS mae,
       CASE WHEN stddev_samp(x) FILTER (label IS NOT NULL) >= 1e-9
             AND stddev_samp(label) FILTER (x IS NOT NULL) >= 1e-9 THEN corr(x, label) END AS correlation
FROM (SELECT train_or_test, label, unnest({windows.names(NOISELESS_CONFIG.window_features)}) AS feature,
             unnest(lags || rmeans || ewms) AS x
      FROM ({VALIDATION_MATRIX_SQL}))
GROUP BY train_or_test, feature"""


def _log_sales(history_df: DataFrame, horizon_df: DataFrame | None = None) -> DataFrame:
    return daily.log_daily_rows(history_df, horizon_df).select(*SALES.row_key, "sales")


def _build_log_sales_features(
    features: Sequence[Feature],
    history_df: DataFrame,
    horizon_df: DataFrame | None = None,
) -> DataFrame:
    return windows.add_features(_log_sales(history_df, horizon_df), features).drop(
        "sales"
    )


def _validation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    masked_df = daily.hide_holdout(
        daily.partitioned_log_daily_rows(
            read_history(spark, data_dir).filter(Holdout().uses(SALES.time))
        )
    )
    return masked_df.select(*SALES.row_key, "sales", SPLIT, "label")
