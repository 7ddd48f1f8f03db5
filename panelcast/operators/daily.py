"""Convert raw history and horizon rows to daily rows: one row per series and day.

Window features and per-series fits take daily rows. However many raw rows a series has, its daily row
count is bounded by its date range, so a skewed series cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    when,
)

from panelcast.functions.dates import calendar_columns
from panelcast.functions.values import finite_or_null, nan_to_null, to_log
from panelcast.panel import SALES, SPLIT, Holdout, Panel

# Target row count per packing buffer and per task. A task can group and sort this many narrow rows without spilling.
_PACKED_ROWS = 500_000


def tag_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumn(SPLIT, lit(origin))


def union_history_and_horizon(
    history: DataFrame, horizon: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Union the history (`train`) and horizon (`test`), keeping all rows. NaN targets in the history become null."""
    train = tag_origin(
        history.withColumn(panel.target, nan_to_null(panel.target)), "train"
    )
    return train.unionByName(tag_origin(horizon, "test"), allowMissingColumns=True)


def assign_splits(
    df: DataFrame, holdout: Holdout = Holdout(), panel: Panel = SALES
) -> DataFrame:
    """Set the split to `val` within the holdout and to `no_train` on the unused days after it."""
    return df.withColumn(SPLIT, holdout.label(panel.time, otherwise=col(SPLIT)))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(col(SPLIT).isin(*splits))


def add_base_features(
    df: DataFrame, holdout: Holdout = Holdout(), panel: Panel = SALES
) -> DataFrame:
    """Add the calendar columns, log-transform the target and assign the splits."""
    columns = {panel.target: to_log(panel.target), **calendar_columns(panel.time)}
    return assign_splits(df, holdout, panel).withColumns(columns)


def deduplicate_daily(
    history: DataFrame, horizon: DataFrame | None = None, panel: Panel = SALES
) -> DataFrame:
    """Return one row per series and day, with its largest finite value, and its `id` if a horizon is given.

    Rows with a null key column are dropped. Duplicate and conflicting rows are partially aggregated before the shuffle.
    """
    return _aggregate_by_row_key(_keyed_values(history, horizon, panel), panel)


def partitioned_log_daily_rows(
    history: DataFrame,
    horizon: DataFrame | None = None,
    panel: Panel = SALES,
    ranged: bool = False,
) -> DataFrame:
    """Return the same rows as `log_daily_rows`, with each series in a single partition."""
    return log_transform_target(
        partitioned_daily_rows(history, horizon, panel, ranged), panel
    )


def partitioned_daily_rows(
    history: DataFrame,
    horizon: DataFrame | None = None,
    panel: Panel = SALES,
    ranged: bool = False,
) -> DataFrame:
    """Return the rows of `deduplicate_daily` partitioned by series, so window features need no second shuffle.

    Each task deduplicates its rows and packs each series' days into arrays, so the key is not shuffled with every
    row. If `ranged` is true, the result is range-partitioned by series key instead of hash-partitioned.
    """
    df = _keyed_values(history, horizon, panel)
    keys = list(panel.keys)
    array_cols = df.columns[len(keys) :]

    def pack_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_day = pa.Table.from_batches(buffer).group_by(
            panel.row_key, use_threads=False
        )
        daily = by_day.aggregate(
            [(name, "max") for name in array_cols[1:]]
        ).rename_columns([*keys, *array_cols])
        series = daily.sort_by(panel.time).group_by(keys, use_threads=False)
        return (
            series.aggregate([(name, "list") for name in array_cols])
            .rename_columns([*keys, *array_cols])
            .to_batches()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _PACKED_ROWS:
                yield from pack_buffer(buffer)
                buffer = []
        if buffer:
            yield from pack_buffer(buffer)

    schema = df.select(
        *keys, *(array(name).alias(name) for name in array_cols)
    ).schema.toNullable()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * max(
        math.ceil(df.count() / _PACKED_ROWS / parallelism), 1
    )
    packed = df.mapInArrow(pack_partition, schema)
    packed = (
        packed.repartitionByRange(n_partitions, *keys)
        if ranged
        else packed.repartition(n_partitions, *keys)
    )
    return _aggregate_by_row_key(
        packed.select(*keys, inline(arrays_zip(*array_cols))), panel
    )


def log_transform_target(daily: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Log-transform the target and copy it to `label`, keeping the original value in `actual`."""
    log_target = to_log(panel.target)
    return daily.withColumns(
        {"actual": col(panel.target), "label": log_target, panel.target: log_target}
    )


def log_daily_rows(
    history: DataFrame, horizon: DataFrame | None = None, panel: Panel = SALES
) -> DataFrame:
    """Deduplicate to daily rows and log-transform the target."""
    return log_transform_target(deduplicate_daily(history, horizon, panel), panel)


def labelled_observations(history: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Return the rows of `log_daily_rows` that have a label and can be used for training."""
    return log_daily_rows(
        history.filter(finite_or_null(panel.target) > -1), panel=panel
    )


def hide_holdout(
    daily: DataFrame, holdout: Holdout = Holdout(), panel: Panel = SALES
) -> DataFrame:
    """Keep the `train` and `val` rows of `log_daily_rows`, and set the target of `val` rows to null.

    Features are derived from the target, so this prevents holdout leakage. `label` is kept for scoring.
    """
    train_val = assign_splits(
        tag_origin(daily.filter(holdout.uses(panel.time)), "train"), holdout, panel
    )
    return train_val.withColumn(
        panel.target, when(col(SPLIT) == "train", col(panel.target))
    )


def fill_gaps(daily: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Add rows for the dates missing from each series' date range, with a null target and `is_added` set."""
    day = col(panel.time)
    fill_end = coalesce(date_sub(lead(day).over(panel.window()), 1), day)
    exploded = daily.withColumn("_until", fill_end).withColumn(
        "_day", explode(sequence(day, "_until"))
    )
    is_added = col("_day") != day
    return exploded.select(
        *panel.keys,
        col("_day").alias(panel.time),
        is_added.alias("is_added"),
        when(~is_added, col(panel.target)).alias(panel.target),
    )


def count_spanned_days(df: DataFrame, panel: Panel = SALES) -> int:
    """Return the number of daily rows after gap filling."""
    span = datediff(F.max(panel.time), F.min(panel.time)) + 1
    return (
        panel.keyed(df)
        .groupBy(*panel.keys)
        .agg(span.alias("_span"))
        .agg(F.sum("_span"))
        .first()[0]
        or 0
    )


def roll_up(df: DataFrame, panel: Panel) -> DataFrame:
    """Aggregate to daily rows of a coarser panel, with the sum and count (`n_values`) of each day's finite values."""
    value = finite_or_null(panel.target)
    grouped = panel.keyed(df).groupBy(*panel.row_key)
    return grouped.agg(
        count(value).alias("n_values"), F.sum(value).cast("double").alias(panel.target)
    )


def _keyed_values(
    history: DataFrame, horizon: DataFrame | None, panel: Panel
) -> DataFrame:
    df = history.select(
        *panel.row_key, finite_or_null(panel.target).cast("double").alias(panel.target)
    )
    if horizon is not None:
        df = df.unionByName(
            horizon.select(*panel.row_key, "id"), allowMissingColumns=True
        )
    return panel.keyed(df)


def _aggregate_by_row_key(df: DataFrame, panel: Panel) -> DataFrame:
    aggregates = [
        F.max(name).alias(name) for name in df.columns if name not in panel.row_key
    ]
    return df.groupBy(*panel.row_key).agg(*aggregates)
