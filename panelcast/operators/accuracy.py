"""Evaluate forecasts from multiple sources against actual sales.

Forecasts have a `source`, the series keys, the date and a `predicted` value. Source names are matched exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from panelcast.functions.metrics import (
    BIAS,
    MAE,
    MAE_LOG_FROM_UNITS,
    SMAPE,
    Metric,
    mse,
    smape_term,
)
from panelcast.functions.noise import row_hash
from panelcast.operators.daily import deduplicate_daily
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.ordering import spread, top_n_rows
from panelcast.operators.statistics import add_shares
from panelcast.panel import SALES, Holdout, Panel
from panelcast.sources.scratch import checkpoint

# Metric values within this tolerance of the best value are tied for best.
_TIE_TOLERANCE = 1e-9


def deduplicate_forecasts(forecasts: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Keep the largest finite forecast for each source, series and day."""
    source_panel = Panel(("source", *panel.keys), panel.time, "predicted")
    return deduplicate_daily(forecasts, panel=source_panel).filter(
        col("predicted").isNotNull()
    )


def with_actuals(
    forecasts: DataFrame, history: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Deduplicate the forecasts and left join each day's `actual`, which is null if missing."""
    # The calendar bounds the number of distinct dates, so broadcast them to filter the history before its shuffle.
    forecast_dates = broadcast(forecasts.select(panel.time).distinct())
    actuals = deduplicate_daily(
        history.join(forecast_dates, panel.time, "left_semi"), panel=panel
    )
    actuals = actuals.withColumnRenamed(panel.target, "actual")
    return deduplicate_forecasts(forecasts, panel).join(actuals, panel.row_key, "left")


def match_forecasts_to_actuals(
    forecasts: DataFrame, history: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Join forecasts to actuals, dropping forecasts that have no actual."""
    return with_actuals(forecasts, history, panel).filter(col("actual").isNotNull())


def accuracy_by_quarter(
    forecasts: DataFrame, history: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Compute total and matched forecast counts and error metrics for each source and quarter."""
    quarter_start = trunc(panel.time, "quarter").alias("quarter_start")
    return (
        with_actuals(forecasts, history, panel)
        .groupBy("source", quarter_start)
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count("actual").alias("n_pairs"),
            *[
                metric("predicted", "actual")
                for metric in (SMAPE, MAE, MAE_LOG_FROM_UNITS)
            ],
        )
    )


def score(
    pairs: DataFrame, by: Sequence[Column | str], metrics: Sequence[Metric]
) -> DataFrame:
    """Return one row per group, with `n_pairs` and a column for each metric."""
    metric_columns = [metric("predicted", "actual") for metric in metrics]
    return pairs.groupBy(*by).agg(F.count("*").alias("n_pairs"), *metric_columns)


def compare_sources(pairs: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per source and metric, flagging the best sources according to `higher_is_better`."""
    metric_structs = [
        struct(
            lit(metric.name).alias("metric"),
            metric("predicted", "actual").alias("value"),
            lit(metric.higher_is_better).alias("higher_is_better"),
        )
        for metric in metrics
    ]
    scores = (
        pairs.groupBy("source")
        .agg(array(*metric_structs).alias("entries"))
        .select("source", inline("entries"))
    )
    loss = when(col("higher_is_better"), -col("value")).otherwise(col("value"))
    is_best = loss <= F.min(loss).over(Window.partitionBy("metric")) + _TIE_TOLERANCE
    return scores.withColumn("is_best", coalesce(is_best, lit(False)))


def error_by_dimension(pairs: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Compute each source's error per dimension level, and that level's share of the source's absolute error."""
    levels = [
        struct(lit(name).alias("dimension"), level.cast("bigint").alias("level"))
        for name, level in dimensions.items()
    ]
    exploded = pairs.select("source", "predicted", "actual", inline(array(*levels)))
    errors = score(
        exploded, ["source", "dimension", "level"], [SMAPE, BIAS, _ABSOLUTE_ERROR]
    )
    return add_shares(errors, "abs_error", {"error_pct": ["source", "dimension"]}).drop(
        "abs_error"
    )


def worst_series(pairs: DataFrame, count: int = 25, panel: Panel = SALES) -> DataFrame:
    """Return each source's top `count` series by absolute error, rounded so that float noise cannot break ties."""
    errors = score(pairs, ["source", *panel.keys], [_ABSOLUTE_ERROR, SMAPE])
    rounded = errors.withColumn("abs_error", F.round("abs_error", 4))
    return top_n_rows(
        rounded, [desc("abs_error"), *panel.keys], count, "place", by=["source"]
    )


def blend(
    forecasts: DataFrame,
    history: DataFrame,
    within: str,
    holdout: Holdout = Holdout(),
    panel: Panel = SALES,
) -> DataFrame:
    """Compute a weighted average of the sources' forecasts for the days after the holdout.

    For each value of the key column `within`, a source's weight is 1 / (1 + its holdout MSE).
    A source with no scored holdout forecasts for that value is excluded from its average.
    """
    predicted = col("predicted")
    pairs = match_forecasts_to_actuals(
        forecasts.filter(holdout.contains(panel.time)), history, panel
    )
    weights = pairs.groupBy("source", within).agg(
        (1 / (1 + mse(predicted, col("actual")))).alias("weight")
    )
    future_forecasts = deduplicate_forecasts(
        forecasts.filter(col(panel.time) > holdout.end), panel
    )
    weighted_mean = try_divide(F.sum(col("weight") * predicted), F.sum("weight"))
    blended = least(greatest(weighted_mean, F.min(predicted)), F.max(predicted))
    weighted = future_forecasts.join(weights, ["source", within])
    return weighted.groupBy(*panel.row_key).agg(
        F.count("*").alias("n_sources"), blended.alias("blended")
    )


def bootstrap_smape(
    pairs: DataFrame,
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = 0,
    block_size: int = 10_000,
    panel: Panel = SALES,
) -> DataFrame:
    """Compute each source's SMAPE with a percentile bootstrap confidence interval (`low`, `high`).

    A source's pairs are hashed into blocks that are resampled independently. Each block's sample size is
    Poisson-distributed, so the combined samples form a Poisson bootstrap of the source.
    """
    term = smape_term(col("predicted"), col("actual"))
    terms = checkpoint(
        pairs.select(
            "source", row_hash(panel.row_key, seed).alias("bits"), term.alias("term")
        )
    )
    source_stats = checkpoint(
        terms.groupBy("source").agg(
            F.count("*").alias("n_pairs"), avg("term").alias("smape")
        )
    )
    block_column = pmod("bits", ceil(col("n_pairs") / block_size)).alias("block")
    blocks = terms.join(broadcast_if_small(source_stats), "source").select(
        "source", block_column, "term"
    )

    def resample_block(block: pa.Table) -> pa.Table:
        source = block["source"][0].as_py()
        block_id = block["block"][0].as_py()
        rng = np.random.default_rng([seed, zlib.crc32(source.encode()), block_id])
        values = np.sort(block["term"].to_numpy())
        sample_sizes = rng.poisson(len(values), n_resamples)
        totals = [rng.choice(values, size).sum() for size in sample_sizes]
        return pa.table(
            {"source": [source], "draws": [sample_sizes], "totals": [totals]}
        )

    resampled = (
        spread(blocks, "source", "block")
        .groupBy("source", "block")
        .applyInArrow(
            resample_block, "source string, draws array<bigint>, totals array<double>"
        )
    )
    means = (
        resampled.select(
            "source",
            posexplode(arrays_zip("draws", "totals")).alias("resample", "part"),
        )
        .groupBy("source", "resample")
        .agg(try_divide(F.sum("part.totals"), F.sum("part.draws")).alias("mean"))
    )
    tail_prob = (1 - confidence) / 2
    bounds = means.groupBy("source").agg(
        percentile("mean", tail_prob).alias("low"),
        percentile("mean", 1 - tail_prob).alias("high"),
    )
    return source_stats.join(bounds, "source")


_ABSOLUTE_ERROR = Metric(
    "abs_error", lambda predicted, actual: F.sum(F.abs(predicted - actual))
)
