"""Jobs that use the logs and tree ensembles saved by earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.models.stopping import early_stopping
from panelcast.operators.daily import log_daily_rows
from panelcast.plans.scoring import StoredModel
from panelcast.queries import sql_parts as sql
from panelcast.sources.tables import read_history, read_history_and_horizon, read_table


def tree_scores_sql(input_sql: str, order_col: str = "n") -> str:
    """Build the CTEs for `scores`, which holds each tree's score for each row of `input_sql`.

    The input must have the columns of `days`, plus `withheld`, the name of a feature to treat as missing.
    Lags are offsets on `order_col`: `n` for row-based lags, or `date` for calendar-day lags.
    """
    return f"""cases AS ({input_sql}),
    nodes AS (SELECT *, try_cast(regexp_extract(feature, '^sales_lag_([0-9]+)$', 1) AS INT) AS lag FROM model_nodes),
    walk AS (
        SELECT store, item, date, n, withheld, unnest((SELECT list(DISTINCT tree) FROM nodes)) AS tree,
               1::BIGINT AS node, 0::DOUBLE AS score
        FROM cases
        UNION ALL
        SELECT w.store, w.item, w.date, w.n, withheld, tree, 2 * node + (CASE feature
                   WHEN withheld THEN NULL WHEN 'dayofweek' THEN isodow(w.date) - 1
                   WHEN 'dayofyear' THEN dayofyear(w.date) WHEN 'month' THEN month(w.date)
                   ELSE d.y END > threshold IS TRUE)::INT, nodes.score
        FROM walk w JOIN nodes USING (tree, node)
        LEFT JOIN days d ON d.store = w.store AND d.item = w.item AND d.{order_col} = w.{order_col} - lag),
    scores AS (
        SELECT cases.*, tree, score
        FROM walk ANTI JOIN nodes USING (tree, node) JOIN cases USING (store, item, date, withheld))"""


def read_stored_model(spark: SparkSession, data_dir: str) -> StoredModel:
    return StoredModel(read_table(spark, data_dir, "model_nodes"))


def best_iteration(
    spark: SparkSession, data_dir: str, patience: int = 200
) -> DataFrame:
    """Apply early stopping to every training run, using its logged MAE and SMAPE."""
    return early_stopping(
        read_table(spark, data_dir, "tuning_logs"),
        ["run_id"],
        ["mae", "smape"],
        patience,
    )


EARLY_STOPPING_SQL = """
WITH logs AS (
    SELECT run_id, iteration, min(mae) FILTER (isfinite(mae)) AS mae, min(smape) FILTER (isfinite(smape)) AS smape
    FROM tuning_logs GROUP BY ALL),
bests AS (
    SELECT *, (min(struct_pack(loss, iteration)) FILTER (loss IS NOT NULL)
               OVER (PARTITION BY run_id, metric ORDER BY iteration)).iteration AS best
    FROM (SELECT run_id, iteration, unnest(['mae', 'smape']) AS metric, unnest([mae, smape]) AS loss FROM logs)),
stops AS (
    SELECT *, iteration::BIGINT - best >= 200 IS TRUE AS stalled FROM bests
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY stalled DESC, if(stalled, 1, -1) * iteration::BIGINT, metric) = 1)
SELECT s.run_id, if(stalled, metric, 'none') AS stopped_by, s.iteration AS stop_iteration, best AS best_iteration,
       mae, smape
FROM stops s LEFT JOIN logs ON logs.run_id = s.run_id AND logs.iteration = best"""


def predict_at_iteration(
    spark: SparkSession, data_dir: str, last_tree: int = 50
) -> DataFrame:
    """Score the horizon with the saved ensemble, both in full and truncated after `last_tree`."""
    model = read_stored_model(spark, data_dir)
    features_df = model.feature_rows(
        log_daily_rows(*read_history_and_horizon(spark, data_dir)),
        keep=col("id").isNotNull(),
    )
    return features_df.select(
        "id",
        model.in_units().alias("sales"),
        model.in_units(last_tree).alias(f"sales_at_{last_tree}"),
    )


SAVED_MODEL_FORECAST_SQL = f"""
WITH RECURSIVE {sql.days(sql.COMBINED)}, {tree_scores_sql("SELECT *, '' AS withheld FROM days WHERE id IS NOT NULL")}
SELECT id, exp(coalesce(sum(score), 0)) - 1 AS sales,
       exp(coalesce(sum(score) FILTER (tree <= 50), 0)) - 1 AS sales_at_50
FROM demand_horizon LEFT JOIN scores USING (id) GROUP BY id"""


def explain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved ensemble's forecasts into a base value and per-feature contributions, on the log scale."""
    return read_stored_model(spark, data_dir).explain(
        log_daily_rows(*read_history_and_horizon(spark, data_dir))
    )


FORECAST_CONTRIBUTIONS_SQL = f"""
WITH RECURSIVE {sql.days(sql.COMBINED)}, {tree_scores_sql("SELECT *, '' AS withheld FROM days WHERE id IS NOT NULL")},
moves AS (
    SELECT id, parent.feature, count(*) AS n_moves, sum(child.score - coalesce(parent.score, 0)) AS worth
    FROM walk JOIN cases USING (store, item, date) JOIN nodes child USING (tree, node)
    LEFT JOIN nodes parent ON parent.tree = child.tree AND parent.node = child.node // 2 GROUP BY ALL),
totals AS (SELECT id, sum(worth) FILTER (feature IS NULL) AS base, sum(worth) AS total FROM moves GROUP BY id)
SELECT id, feature, coalesce(n_moves, 0) AS n_moves, coalesce(worth, 0) AS contribution, coalesce(base, 0) AS base,
       exp(coalesce(total, 0)) - 1 AS sales
FROM (SELECT id, unnest((SELECT list_distinct(list(feature)) FROM model_nodes)) AS feature FROM demand_horizon)
LEFT JOIN moves USING (id, feature) LEFT JOIN totals USING (id)"""


def stored_model_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ensemble's holdout errors at each iteration, to help choose where to truncate it."""
    return read_stored_model(spark, data_dir).curve(
        log_daily_rows(read_history(spark, data_dir))
    )


_HOLDOUT_DAYS = f"FROM days WHERE {sql.IN_HOLDOUT} AND y IS NOT NULL"

SAVED_MODEL_CURVE_SQL = f"""
WITH RECURSIVE {sql.days()}, {tree_scores_sql(f"SELECT *, '' AS withheld {_HOLDOUT_DAYS}")},
sums AS (
    SELECT tree, y, sales AS a, sum(score) OVER (PARTITION BY store, item, date ORDER BY tree) AS s, exp(s) - 1 AS p
    FROM scores)
SELECT tree AS iteration, avg(abs(s - y)) AS mae_log, {sql.SMAPE} AS smape
FROM (SELECT DISTINCT tree FROM model_nodes) LEFT JOIN sums USING (tree) GROUP BY tree"""


def stored_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ensemble's feature importance: split count, share of gain and holdout error when masked."""
    return read_stored_model(spark, data_dir).importance(
        log_daily_rows(read_history(spark, data_dir))
    )


_WITHHELD_FEATURE_EXPR = (
    "unnest((SELECT list_distinct(list(feature) || ['']) FROM model_nodes)) AS withheld"
)

SAVED_MODEL_IMPORTANCE_SQL = f"""
WITH RECURSIVE {sql.days()}, {tree_scores_sql(f"SELECT *, {_WITHHELD_FEATURE_EXPR} {_HOLDOUT_DAYS}")},
errors AS (
    SELECT withheld AS feature, avg(abs(s - y)) AS mae
    FROM (SELECT withheld, store, item, date, y, sum(score) AS s FROM scores GROUP BY ALL) GROUP BY withheld),
splits AS (
    SELECT feature, count(*) AS split, coalesce(sum(gain) FILTER (isfinite(gain)), 0) AS saved
    FROM model_nodes WHERE feature IS NOT NULL GROUP BY feature)
SELECT feature, split, 100 * saved / nullif(sum(saved) OVER (), 0) AS gain,
       (SELECT mae FROM errors WHERE feature = '') AS mae_full, mae AS mae_without
FROM splits LEFT JOIN errors USING (feature)"""
