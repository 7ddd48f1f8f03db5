"""Profiling and data quality reports for validating a panel before relying on its features or forecasts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    lag,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from panelcast.functions.values import finite_or_null
from panelcast.operators import windows
from panelcast.panel import SALES, SPLIT, Panel

# A column with a standard deviation below this is treated as constant, so its correlation is undefined.
_ZERO_VARIANCE_TOLERANCE = 1e-9

# `value` covers all non-null feature values. `x` and `y` are the feature and label where both are non-null.
_MOMENTS_SCHEMA = (
    "place bigint, n_rows bigint, n_values bigint, n_pairs bigint, value double, x double, y double, "
    "value_value double, x_x double, y_y double, x_y double, distance double"
)


def list_series(history: DataFrame, panel: Panel = SALES) -> DataFrame:
    """List each series with its date range, observed and missing day counts, and longest gap."""
    series_dates = panel.keyed(history).select(*panel.row_key).distinct()
    gap = datediff(panel.time, lag(panel.time).over(panel.window())) - 1
    gaps = series_dates.withColumn("gap", coalesce(gap, lit(0)).cast("bigint"))
    return gaps.groupBy(*panel.keys).agg(
        F.min(panel.time).alias("first_date"),
        F.max(panel.time).alias("last_date"),
        count("*").alias("n_days"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").alias("longest_gap"),
    )


def describe_splits(df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Report the size and date range of each split. The target must be in its original units."""
    series_stats = df.groupBy(SPLIT, *panel.keys).agg(
        count("*").alias("n_rows"),
        count_if(finite_or_null(panel.target) > -1).alias("n_labelled"),
        F.min(panel.time).alias("first_date"),
        F.max(panel.time).alias("last_date"),
    )
    return series_stats.groupBy(SPLIT).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_labelled").alias("n_labelled"),
        call_function("count", *map(col, panel.keys)).alias("n_series"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def count_quality_issues(
    history: DataFrame, by: str, panel: Panel = SALES
) -> DataFrame:
    """Count the rows that would invalidate lags or the log target, for each value of the key column `by`.

    `n_surplus` counts duplicate rows for a series and day, and `n_conflicts` counts days with conflicting values.
    """
    value = finite_or_null(panel.target)
    daily_stats = history.groupBy(*panel.row_key).agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_missing"),
        count_if(value <= -1).alias("n_no_log"),
        (F.min(value) < F.max(value)).alias("disagrees"),
    )
    has_full_key = least(*[col(name).isNotNull() for name in panel.row_key])
    return daily_stats.groupBy(by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(has_full_key, 0).otherwise(col("n_rows"))).alias("n_null_key"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_no_log").alias("n_no_log"),
        F.sum(when(has_full_key, col("n_rows") - 1).otherwise(0)).alias("n_surplus"),
        count_if(has_full_key & col("disagrees")).alias("n_conflicts"),
    )


def lag_coverage(
    daily: DataFrame, offsets: Sequence[int], panel: Panel = SALES
) -> DataFrame:
    """Report staleness and lag availability for each daily series that has horizon rows."""
    lags = windows.lags(panel.target, offsets)
    n_lags = sum(
        (col(name).isNotNull().cast("int") for name in windows.names(lags)), lit(0)
    )
    is_horizon = col("id").isNotNull()
    day = col(panel.time)
    last_value_date = F.max(when(col(panel.target).isNotNull(), day))
    by_series = windows.add_features(daily, lags, panel).groupBy(*panel.keys)
    return by_series.agg(
        count("id").alias("n_ids"),
        count(panel.target).alias("n_values"),
        last_value_date.alias("last_value_date"),
        datediff(F.min(when(is_horizon, day)), last_value_date).alias("days_ahead"),
        count_if(is_horizon & (n_lags == len(lags))).alias("n_all_lags"),
        count_if(is_horizon & (n_lags == 0)).alias("n_no_lags"),
    ).filter(col("n_ids") > 0)


def profile_features(
    df: DataFrame, bundles: Sequence[windows.FeatureBundle], by: str = SPLIT
) -> DataFrame:
    """Compute each feature's null count, mean, standard deviation, and MAE and correlation with `label`, per group."""
    values = concat(*windows.names(bundles)).cast("array<double>")
    inputs = df.select(by, col("label").cast("double"), values.alias("_values"))
    partials = inputs.mapInArrow(
        _batch_moments,
        f"{inputs.select(by).schema.toNullable().toDDL()}, {_MOMENTS_SCHEMA}",
    )
    count_columns = {"value": "n_values", "x": "n_pairs", "y": "n_pairs"}
    window = Window.partitionBy(by, "place")
    mean_offsets = {
        f"{name}_offset": try_divide(name, n)
        - try_divide(F.sum(name).over(window), F.sum(n).over(window))
        for name, n in count_columns.items()
    }

    def covariance(left: str, right: str) -> Column:
        """Combine within-batch and between-batch co-moments, which avoids catastrophic cancellation."""
        n = col(count_columns[left])
        total = F.sum(f"{left}_{right}") + F.sum(
            n * col(f"{left}_offset") * col(f"{right}_offset")
        )
        return when(F.sum(n) > 1, total / (F.sum(n) - 1))

    moments = (
        partials.withColumns(mean_offsets)
        .groupBy(by, "place")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - F.sum("n_values")).alias("n_null"),
            try_divide(F.sum("value"), F.sum("n_values")).alias("mean"),
            sqrt(covariance("value", "value")).alias("std"),
            try_divide(F.sum("distance"), F.sum("n_pairs")).alias("mae"),
            covariance("x", "y").alias("covariance"),
            sqrt(covariance("x", "x")).alias("value_std"),
            sqrt(covariance("y", "y")).alias("label_std"),
        )
    )
    has_variance = least("value_std", "label_std") >= _ZERO_VARIANCE_TOLERANCE
    correlation = when(
        has_variance, col("covariance") / (col("value_std") * col("label_std"))
    )
    feature = lit(windows.names(windows.flatten_features(bundles)))[col("place")]
    return moments.select(
        by,
        feature.alias("feature"),
        "n_rows",
        "n_null",
        "mean",
        "std",
        "mae",
        correlation.alias("correlation"),
    )


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts, sums and co-moments about the batch means for each batch, group and feature."""

    def sum_and_centre(
        values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        masked = np.where(mask, values, 0.0)
        total = masked.sum(axis=0)
        return total, np.subtract(
            masked, total / np.maximum(mask.sum(axis=0), 1), out=masked, where=mask
        )

    for batch in batches:
        group_keys, labels, feature_arrays = batch.columns
        groups, flat_values = (
            group_keys.dictionary_encode("encode"),
            feature_arrays.flatten(),
        )
        columns = (flat_values, flat_values.is_valid(), labels, labels.is_valid())
        matrices = [
            column.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for column in columns
        ]
        for code, group_key in enumerate(groups.dictionary):
            values, has_value, label, has_label = (
                matrix[groups.indices.to_numpy() == code] for matrix in matrices
            )
            has_pair, (n_rows, n_features) = has_value & has_label, values.shape
            masked_inputs = ((values, has_value), (values, has_pair), (label, has_pair))
            sums, (value, x, y) = zip(
                *(sum_and_centre(*args) for args in masked_inputs), strict=True
            )
            comoments = [
                np.einsum("ij,ij->j", *pair)
                for pair in ((value, value), (x, x), (y, y), (x, y))
            ]
            abs_error = np.abs(values - label).sum(axis=0, where=has_pair)
            counts = [
                np.arange(n_features),
                np.full(n_features, n_rows),
                has_value.sum(axis=0),
                has_pair.sum(axis=0),
            ]
            names = [
                batch.column_names[0],
                *(field.split()[0] for field in _MOMENTS_SCHEMA.split(",")),
            ]
            yield pa.record_batch(
                [
                    pa.repeat(group_key, n_features),
                    *counts,
                    *sums,
                    *comoments,
                    abs_error,
                ],
                names=names,
            )
