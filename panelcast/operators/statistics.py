"""Grouped statistics using Spark's built-in aggregates. For exact ranks in very large groups, see `distributions`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    month,
    percentile_approx,
    stddev_samp,
    when,
    xxhash64,
    year,
)

from panelcast.functions.values import finite_or_null, percent
from panelcast.panel import SALES, Panel
from panelcast.sources.scratch import checkpoint

Aggregates = Mapping[str, Callable[[Column], Column]]

# The exact median holds a group's distinct values in memory, which is fine for groups within a single series.
SUMMARY_AGGREGATES: Aggregates = {
    "mean": avg,
    "median": median,
    "max": F.max,
    "min": F.min,
    "std": stddev_samp,
}


def summarise(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    aggregates: Aggregates = SUMMARY_AGGREGATES,
) -> DataFrame:
    """Return one row per group, with `n_values` and a `{target}_{name}` column for each aggregate."""
    agg_exprs = [
        agg_func(col(target)).alias(f"{target}_{name}")
        for name, agg_func in aggregates.items()
    ]
    return df.groupBy(*by).agg(count(target).alias("n_values"), *agg_exprs)


def add_group_statistics(
    daily_df: DataFrame,
    by: Sequence[str],
    learn_from: Column,
    aggregates: Aggregates = SUMMARY_AGGREGATES,
    panel: Panel = SALES,
) -> DataFrame:
    """Add group statistics to every daily row, computed from the rows matching `learn_from`.

    Groups within a series are small enough for a window function. Larger groups are aggregated and joined back.
    """
    if set(panel.keys) <= set(by):
        masked_target = when(learn_from, col(panel.target))
        window = Window.partitionBy(*by)
        return daily_df.withColumns(
            {
                f"{panel.target}_{name}": agg_func(masked_target).over(window)
                for name, agg_func in aggregates.items()
            }
        )
    summary_df = summarise(daily_df.filter(learn_from), by, panel.target, aggregates)
    stat_cols = [f"{panel.target}_{name}" for name in aggregates]
    return daily_df.join(summary_df, list(by), "left").select(
        *daily_df.columns, *stat_cols
    )


def add_shares(
    df: DataFrame, value_col: str, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column for each entry in `groups`, holding `value_col` as a percentage of the group total.

    An empty column list means the whole table. Totals are joined back, since a window would put each group in one task.
    """
    df = checkpoint(df)
    result = df
    for name, by in groups.items():
        totals_df = df.groupBy(*by).agg(F.sum(value_col).alias("_whole"))
        joined_df = (
            result.join(totals_df, list(by), "left")
            if by
            else result.withColumn("_whole", totals_df.scalar())
        )
        result = joined_df.withColumn(name, percent(value_col, "_whole")).drop("_whole")
    return result.select(*df.columns, *groups)


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles `p{percent}` of each group's finite values, with a relative rank error of 1/accuracy."""
    quantiles = percentile_approx(value_col, [pct / 100 for pct in percents], accuracy)
    quantiles_df = (
        df.filter(finite_or_null(value_col).isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
    )
    percentile_cols = [
        col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percents)
    ]
    return quantiles_df.select(*by, "n_values", *percentile_cols)


def approximate_distinct_by_period(
    df: DataFrame,
    time_col: str,
    column_sets: Mapping[str, Sequence[str]],
    precision: int = 14,
) -> DataFrame:
    """Estimate the distinct count of each column set per month, per year and overall (`all`), to about 1%.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    sketches = [
        hll_sketch_agg(xxhash64(*cols), precision).alias(name)
        for name, cols in column_sets.items()
    ]
    monthly_df = df.groupBy(
        year(time_col).alias("year"), month(time_col).alias("month")
    ).agg(count("*").alias("n_rows"), *sketches)
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in column_sets
    ]
    by_period = monthly_df.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)
