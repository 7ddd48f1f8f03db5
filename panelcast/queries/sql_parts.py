"""DuckDB SQL fragments shared by several job definitions."""

from __future__ import annotations

from collections.abc import Iterable

KEYS_NOT_NULL = "store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL"
SERIES_WINDOW = "PARTITION BY store, item ORDER BY date"
IN_HOLDOUT = "date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'"
LOG_SALES = "CASE WHEN isfinite(sales) AND sales > -1 THEN ln(1 + sales) END"
SMAPE = "avg(CASE WHEN p = 0 AND a = 0 THEN 0 ELSE 200 * abs(p - a) / (abs(p) + abs(a)) END)"

HISTORY = "(SELECT store, item, date, sales, NULL::BIGINT AS id FROM demand_history)"
COMBINED = """(
    SELECT date, store, item, CASE WHEN NOT isnan(sales) THEN sales END AS sales,
           'train' AS train_or_test, NULL::BIGINT AS id
    FROM demand_history
    UNION ALL SELECT date, store, item, NULL, 'test', id FROM demand_horizon)"""
SPLIT_LABEL = f"CASE WHEN {IN_HOLDOUT} THEN 'val' WHEN year(date) = 2017 THEN 'no_train' ELSE train_or_test END"

LATEST_REPORTS_CTE = f"""winners AS (
    SELECT store, item, date, report_id, withdrawn, CASE WHEN isfinite(sales) THEN sales END AS sales
    FROM demand_reports WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY reported_at DESC, report_id DESC) = 1)"""

FORECASTS_CTE = f"""forecasts AS (
    SELECT source, store, item, date, max(predicted) AS p FROM planner_forecasts
    WHERE {KEYS_NOT_NULL} AND source IS NOT NULL AND isfinite(predicted) GROUP BY ALL)"""

_CALENDAR = {
    "dayofmonth": "day(date)",
    "dayofyear": "dayofyear(date)",
    "dayofweek": "isodow(date) - 1",
    "month": "month(date)",
    "year": "year(date)",
    "weekofyear": "weekofyear(date)",
    "is_month_start": "day(date) = 1",
    "is_month_end": "date = last_day(date)",
}


def each(template: str, values: Iterable) -> str:
    """Format the template with each value and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def calendar(without: str = "") -> str:
    return ", ".join(
        f"({expr})::INT AS {name}"
        for name, expr in _CALENDAR.items()
        if name != without
    )


def days(source: str = HISTORY) -> str:
    """Build the `days` CTE: deduplicated daily rows with log sales `y` and the per-series row number `n`."""
    return f"""days AS (
        SELECT *, {LOG_SALES} AS y, row_number() OVER ({SERIES_WINDOW}) AS n
        FROM (SELECT store, item, date, max(sales) FILTER (isfinite(sales)) AS sales, max(id) AS id
              FROM {source} WHERE {KEYS_NOT_NULL} GROUP BY ALL))"""


def trailing_window(window_size: int) -> str:
    return f"({SERIES_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


def triangular_weight(window_size: int) -> str:
    """Build the triangular weight expression for offset `j` from the latest row in the window frame."""
    return f"{2 - window_size % 2} * least(j, {window_size - 1} - j) + 1"


def weighted_mean(frame: str, weight_expr: str, value_expr: str = "y") -> str:
    """Build a weighted mean over a window frame, which is null with fewer than 10 non-null values.

    `weight_expr` is written in terms of `j`, the zero-based offset from the latest row in the frame.
    """
    weight_expr = weight_expr.replace("j", "(place - 1)")
    reversed_values = f"list_reverse(list({value_expr}) OVER {frame})"
    return f"""CASE WHEN count({value_expr}) OVER {frame} >= 10 THEN
        list_sum(list_transform({reversed_values}, lambda v, place: v * ({weight_expr})))
        / list_sum(list_transform({reversed_values}, lambda v, place: (v IS NOT NULL)::INT * ({weight_expr}))) END"""


def smoothed(table: str, alphas: Iterable[float]) -> str:
    """Build the recursive `smoothed` CTE: the exponentially weighted `mean` of `y` through row `n`, per alpha."""
    return f"""smoothed AS (
        SELECT store, item, unnest({list(alphas)}::DOUBLE[]) AS alpha, 0::BIGINT AS n,
               NULL::DOUBLE AS mean, 0::DOUBLE AS weight
        FROM {table} WHERE n = 1
        UNION ALL
        SELECT s.store, s.item, alpha, d.n,
               coalesce((coalesce(mean, 0) * weight * (1 - alpha) + y) / (weight * (1 - alpha) + 1), mean),
               weight * (1 - alpha) + (y IS NOT NULL)::INT
        FROM smoothed s JOIN {table} d ON d.store = s.store AND d.item = s.item AND d.n = s.n + 1)"""
