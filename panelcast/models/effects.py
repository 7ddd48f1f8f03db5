"""Decomposition of series levels into multiplicative store and item factors."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    size,
    stddev_samp,
    struct,
)

from panelcast.panel import SALES, Panel
from panelcast.sources.scratch import checkpoint, new_scratch_path, small_table, store

# MLlib broadcasts a coefficient for each store and item on every iteration. Above this limit, they stay in a table.
MAX_BROADCAST_MEMBERS = 1_000_000

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Effects:
    """The global `mean` level and a `factors` table with one row per key column (`kind`) and value (`member`)."""

    mean: float
    factors: DataFrame
    panel: Panel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the log-scale level as `prediction` and the number of key values with a fitted factor as `n_factors`."""
        keys, joined_df = self.panel.keys, df
        for key in keys:
            factors_df = self.factors.filter(col("kind") == key)
            joined_df = joined_df.join(
                factors_df.select(
                    col("member").alias(key), log("factor").alias(f"_{key}")
                ),
                key,
                "left",
            )
        matched_effects = array_compact(array(*[f"_{key}" for key in keys]))
        level = aggregate(
            matched_effects, lit(self.mean), lambda total, effect: total + effect
        )
        return joined_df.select(
            *df.columns,
            size(matched_effects).alias("n_factors"),
            level.alias("prediction"),
        )


def fit_effects(
    observations: DataFrame, penalty: float = 1.0, panel: Panel = SALES
) -> Effects:
    """Fit a `factor` and count the series for each key value.

    A series' level is its mean label. The effects come from a ridge regression of the centred levels on the one-hot
    encoded keys. Multiplying factors gives an estimate for unseen store-item combinations.
    """
    if penalty <= 0:
        raise ValueError("without a penalty the effects are not unique")
    feature_names = array(*[concat_ws("=", lit(key), key) for key in panel.keys])
    series_df = checkpoint(
        observations.groupBy(*panel.keys).agg(avg("label").alias("level"))
    )
    members = array(
        *[
            struct(lit(key).alias("kind"), col(key).alias("member"))
            for key in panel.keys
        ]
    )
    counts_df = (
        series_df.select(inline(members))
        .groupBy("kind", "member")
        .agg(count("*").alias("n_series"))
    )

    n_series, mean, stddev = series_df.agg(
        count("*"), avg("level"), stddev_samp("level")
    ).first()
    if not stddev:
        return Effects(mean or 0.0, counts_df.withColumn("factor", lit(1.0)), panel)
    train_df = series_df.select(
        feature_names.alias("names"), ((col("level") - mean) / stddev).alias("label")
    )
    if counts_df.count() <= MAX_BROADCAST_MEMBERS:
        effects_df = _ridge_with_mllib(train_df, penalty / n_series)
    else:
        effects_df = _ridge_with_joins(train_df, penalty)
    joined_df = counts_df.withColumn("name", concat_ws("=", "kind", "member")).join(
        effects_df, "name"
    )
    return Effects(
        mean,
        joined_df.select(
            *counts_df.columns, exp(stddev * col("effect")).alias("factor")
        ),
        panel,
    )


def _ridge_with_mllib(df: DataFrame, penalty_per_row: float) -> DataFrame:
    """Fit an `effect` per `name`. Labels must have unit standard deviation, as MLlib divides the penalty by it."""
    encoder = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=MAX_BROADCAST_MEMBERS
    ).fit(df)
    model = LinearRegression(
        regParam=penalty_per_row,
        fitIntercept=False,
        standardization=False,
        solver="l-bfgs",
        tol=1e-13,
        maxIter=5000,
    ).fit(encoder.transform(df))
    effects = zip(
        encoder.vocabulary, model.coefficients.toArray().tolist(), strict=True
    )
    return small_table(df.sparkSession, effects, "name string, effect double")


def _ridge_with_joins(df: DataFrame, penalty: float) -> DataFrame:
    """Solve the same ridge regression by preconditioned conjugate gradients, storing each vector as a column."""
    spark = df.sparkSession
    exploded_df = df.withColumn("name", explode("names"))
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned = residual / col("diagonal")
    state = exploded_df.groupBy("name").agg(
        F.sum("label").alias("residual"), (count("*") + penalty).alias("diagonal")
    )
    state = state.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    prev_rho = math.inf
    for _ in range(_MAX_ITERATIONS):
        rho, squared_residual = state.agg(
            F.sum(residual * preconditioned), F.sum(residual * residual)
        ).first()
        # Each effect's distance from the optimum is bounded by the residual norm divided by the penalty.
        if math.sqrt(squared_residual) <= _TOLERANCE * penalty:
            return state.select("name", "effect")
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        row_sums_df = (
            exploded_df.join(state, "name")
            .groupBy("names")
            .agg(F.sum(direction).alias("sum"))
        )
        grouped_by_name = row_sums_df.select(
            explode("names").alias("name"), "sum"
        ).groupBy("name")
        product_df = state.join(
            grouped_by_name.agg(F.sum("sum").alias("product")), "name"
        )
        state = store(
            product_df.withColumn("product", product + penalty * direction),
            new_scratch_path(spark, "effects"),
        )
        step_size = rho / state.agg(F.sum(direction * product)).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * product,
        }
        state = state.withColumns(updates).drop("product")
        prev_rho = rho
    raise RuntimeError(
        f"the effects did not converge in {_MAX_ITERATIONS} passes; a larger penalty would help"
    )
