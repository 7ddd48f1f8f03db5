"""Jobs that union, split, sort and preview the history and horizon tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.dates import calendar_columns
from panelcast.operators import daily, ordering, windows
from panelcast.panel import SALES, SPLIT, Holdout
from panelcast.plans.forecast import StagedForecast
from panelcast.queries import sql_parts as sql
from panelcast.sources.csv_files import write_csv
from panelcast.sources.scratch import new_scratch_path, store
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import read_history, read_history_and_horizon

_SORT_COLUMNS = ("store", "item", "date", "sales", "id")


def prepare_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run stage 1: tag history and horizon rows with their source, union them and write the result as CSV."""
    return _run_until("prepare_panel", spark, data_dir, work_dir)


COMBINED_PANEL_SQL = f"SELECT * FROM {sql.COMBINED}"


def base_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run stage 2: add calendar columns, log sales and split labels, and write the table sorted by series."""
    return _run_until("base_features", spark, data_dir, work_dir)


BASE_FEATURES_SQL = f"""
SELECT date, store, item, {sql.LOG_SALES} AS sales, {sql.SPLIT_LABEL} AS train_or_test, id, {sql.calendar()}
FROM {sql.COMBINED}"""


def csv_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by series and date, export it as CSV and read it back."""
    daily_df = daily.deduplicate_daily(read_history(spark, data_dir))
    return write_csv(
        daily_df, f"{work_dir or new_scratch_path(spark, 'export')}/days.csv"
    )


def stage_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize the deduplicated daily history for downstream jobs, or reuse a complete table in `work_dir`."""
    table = StoredTable(
        spark, f"{work_dir or new_scratch_path(spark, 'tables')}/days", SALES.row_key
    )
    if not table.exists():
        table.create(daily.deduplicate_daily(read_history(spark, data_dir)))
    return table.read()


DAILY_ROWS_SQL = f"WITH {sql.days()} SELECT store, item, date, sales FROM days"


def time_split(
    spark: SparkSession, data_dir: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Label every history and horizon row as `train`, `val`, `no_train` or `test`."""
    return daily.assign_splits(
        daily.union_history_and_horizon(*read_history_and_horizon(spark, data_dir)),
        holdout,
    )


LABELLED_SPLITS_SQL = (
    f"SELECT * REPLACE ({sql.SPLIT_LABEL} AS train_or_test) FROM {sql.COMBINED}"
)


def split_filter(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = ("train", "val")
) -> DataFrame:
    """Return the rows in the given splits, which default to those used for validation."""
    return daily.filter_splits(time_split(spark, data_dir), *splits)


VALIDATION_SPLITS_SQL = (
    f"FROM ({LABELLED_SPLITS_SQL}) WHERE train_or_test IN ('train', 'val')"
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with eight calendar features for every date in the history or horizon."""
    dates_df = (
        daily.union_history_and_horizon(*read_history_and_horizon(spark, data_dir))
        .select("date")
        .dropna()
        .distinct()
    )
    return dates_df.withColumns(calendar_columns("date"))


DATE_TABLE_SQL = (
    f"SELECT DISTINCT date, {sql.calendar()} FROM {sql.COMBINED} WHERE date IS NOT NULL"
)


def mask_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows for validation, with holdout log sales set to null and the originals kept in `label`."""
    masked_df = daily.hide_holdout(daily.log_daily_rows(read_history(spark, data_dir)))
    return masked_df.select(*SALES.row_key, SPLIT, "sales", "label")


MASKED_HOLDOUT_SQL = f"""
WITH {sql.days()}
SELECT store, item, date, if({sql.IN_HOLDOUT}, 'val', 'train') AS train_or_test,
       if({sql.IN_HOLDOUT}, NULL, y) AS sales, y AS label
FROM days WHERE year(date) <> 2017 OR {sql.IN_HOLDOUT}"""


def sort_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all history and horizon rows sorted by store, item and date, with a global row number."""
    panel_df = daily.union_history_and_horizon(
        *read_history_and_horizon(spark, data_dir)
    ).select(*_SORT_COLUMNS)
    numbered_df = ordering.add_global_row_number(
        panel_df, ordering.nulls_last(*_SORT_COLUMNS), "position"
    )
    return store(numbered_df, f"{work_dir or new_scratch_path(spark, 'panel')}/sorted")


SORTED_PANEL_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.each("{} NULLS LAST", _SORT_COLUMNS)}) AS position, {sql.each("{}", _SORT_COLUMNS)}
FROM {sql.COMBINED}"""


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first history and horizon rows in store, item and date order."""
    panel_df = daily.union_history_and_horizon(
        *read_history_and_horizon(spark, data_dir)
    ).select(*_SORT_COLUMNS)
    head_df = ordering.top_n_rows(
        panel_df, ordering.nulls_last(*_SORT_COLUMNS), count, "position"
    )
    return head_df.withColumn("position", col("position").cast("bigint"))


FIRST_ROWS_SQL = f"{SORTED_PANEL_SQL} QUALIFY position <= 5"


def sample_rows(
    spark: SparkSession, data_dir: str, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of daily rows for spot checks."""
    return ordering.draw_sample(
        daily.deduplicate_daily(read_history(spark, data_dir)),
        SALES.row_key,
        count,
        seed,
    )


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the missing dates of each series, so that a lag of N rows equals a lag of N days."""
    dense_df = daily.fill_gaps(daily.deduplicate_daily(read_history(spark, data_dir)))
    return windows.add_features(
        dense_df.withColumn("last_known", windows.last_known()),
        windows.lags("sales", [364]),
    )


FILLED_CALENDAR_SQL = f"""
WITH {sql.days()},
grid AS (
    SELECT store, item, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY store, item)
SELECT store, item, date, n IS NULL AS is_added, sales,
       last_value(sales IGNORE NULLS) OVER ({sql.SERIES_WINDOW}) AS last_known, sales_lag_364
FROM grid LEFT JOIN days USING (store, item, date)
LEFT JOIN (SELECT store, item, date + 364 AS date, sales AS sales_lag_364 FROM days) USING (store, item, date)"""


def _run_until(
    stage: str, spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    work_dir = work_dir or new_scratch_path(spark, "stages")
    return (
        StagedForecast(
            spark, lambda: read_history_and_horizon(spark, data_dir), work_dir
        )
        .run(stage)
        .read(spark)
    )
