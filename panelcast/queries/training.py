"""Jobs that fit, validate and compare gradient-boosted trees.

These jobs take `rounds`, the maximum number of boosting rounds. Learning curves and comparisons default to a small
number. All others default to `MAX_ROUNDS`, which the `PANELCAST_ROUNDS` environment variable can override to
shorten a trial run.
"""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from panelcast.functions.metrics import mae
from panelcast.functions.values import to_units
from panelcast.models.baselines import SEASON
from panelcast.models.settings import MAX_ROUNDS, BoostingParams
from panelcast.operators import windows
from panelcast.operators.daily import partitioned_log_daily_rows
from panelcast.panel import SALES, SPLIT, Holdout
from panelcast.plans import experiments, forecast, scorecard
from panelcast.plans.training import Model, ModelData, Settings, is_labelled, validate
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.tables import read_history, read_history_and_horizon, read_table

ROUNDS_ENV_VAR = "PANELCAST_ROUNDS"
RATE_VARIABLE = "PANELCAST_EARLY_STOP_RATE"
PATIENCE_VARIABLE = "PANELCAST_EARLY_STOP_PATIENCE"
# Enough boosting rounds for a learning curve or a comparison to show a difference.
MIN_COMPARISON_ROUNDS = 20
# Enough boosting rounds, at the default learning rate, to beat the seasonal naive baseline (last year's sales).
MIN_ACCURACY_ROUNDS = 80


def job_settings(rounds: int | None = None, at_least: int = 1) -> Settings:
    """Return the default settings with the given `rounds`, or with the default rounds floored at `at_least`."""
    if rounds is None:
        rounds = max(int(os.environ.get(ROUNDS_ENV_VAR, MAX_ROUNDS)), at_least)
    return Settings().with_rounds(rounds)


def early_stopping_settings(
    learning_rate: float | None = None, patience: int | None = None
) -> BoostingParams:
    """Return boosting parameters for the maximum rounds; unset arguments come from the environment, then defaults."""
    if learning_rate is None:
        learning_rate = float(
            os.environ.get(RATE_VARIABLE, BoostingParams.learning_rate)
        )
    if patience is None:
        patience = int(os.environ.get(PATIENCE_VARIABLE, BoostingParams.patience))
    return BoostingParams(
        learning_rate=learning_rate,
        patience=patience,
        leg_rounds=min(5 * patience, BoostingParams.leg_rounds),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows for validating an external model, with `numeric` features and `active` indicators."""
    model_data = ModelData.for_validation(
        _read_daily_history(spark, data_dir), Settings()
    )
    encoded_df = model_data.vocabulary.encode_sparse(model_data.matrix())
    return encoded_df.select(*SALES.row_key, SPLIT, "label", "numeric", "active")


def gbt_fit(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Fit a fixed number of trees on the full history and return their nodes."""
    settings = job_settings(rounds)
    model_data = ModelData.prepare(
        _read_daily_history(spark, data_dir), settings.recipe, by_series=True
    )
    return model_data.trainer().fit(settings.boosting).to_table(spark)


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Run stage 3: fit on the training years and select the number of trees on the holdout.

    Saves the model along with the predicted and actual holdout values.
    """
    return _validation_stage(
        spark, data_dir, work_dir or new_scratch_path(spark, "stages"), rounds
    ).read(spark)


def early_stopped_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learning_rate: float | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Fit up to the maximum rounds with early stopping on the holdout, and return the saved MAE and SMAPE curves.

    `naive_mae` and `model_mae` compare the seasonal naive baseline (same weekday last year) with the model, on rows
    that have both predictions. The learning rate defaults to 0.02 and the patience to 200, which can take thousands
    of trees. For a trial run, override them through the arguments or the environment variables
    `PANELCAST_EARLY_STOP_RATE` and `PANELCAST_EARLY_STOP_PATIENCE`.
    """
    params = early_stopping_settings(learning_rate, patience)
    daily_df = _read_daily_history(spark, data_dir)
    path = f"{work_dir or new_scratch_path(spark, 'validated')}/model"
    validation = validate(daily_df, Settings(boosting=params), by_series=True)
    validation.model.save(path)
    model = Model.load(spark, path)

    points = sort_array(collect_list(struct("iteration", "mae_log", "smape")))
    curves_df = model.curves.groupBy("dataset", "n_rows").agg(points.alias("points"))
    model_data = validation.data
    scored_df = model_data.scored(
        model.ensemble.cut(model.best_round),
        [*SALES.keys, SALES.target, SPLIT, "label"],
    )
    comparison_df = windows.add_features(
        scored_df, [windows.Feature("naive", SEASON)], arranged=True
    )
    comparison_df = comparison_df.filter(is_labelled()).withColumnRenamed(
        "prediction", "model"
    )
    mae_exprs = [
        mae(col(name), col("label")).alias(f"{name}_mae") for name in ("naive", "model")
    ]
    mae_df = (
        comparison_df.dropna(subset="naive")
        .groupBy(col(SPLIT).alias("dataset"))
        .agg(*mae_exprs)
    )
    return curves_df.join(mae_df, "dataset", "left").select(
        "dataset",
        "n_rows",
        lit(float(params.learning_rate)).alias("learning_rate"),
        lit(params.patience).alias("patience"),
        lit(model.stopped_by.removesuffix("_log")).alias("stopped_by"),
        lit(model.best_round).alias("best_round"),
        col("points.mae_log").alias("mae_curve"),
        col("points.smape").alias("smape_curve"),
        "naive_mae",
        "model_mae",
    )


def refit_and_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Run stage 4: refit on the full history with the validated number of trees, and export the forecast."""
    work_dir = work_dir or new_scratch_path(spark, "stages")
    validated_model = _validation_stage(spark, data_dir, work_dir, rounds).model(spark)
    daily_df = partitioned_log_daily_rows(*read_history_and_horizon(spark, data_dir))
    write_fn = partial(
        forecast.write_forecast, daily_df, validated_model, by_series=True
    )
    return forecast.ensure_stage(spark, work_dir, "refit_and_forecast", write_fn).read(
        spark
    )


def forecast_without_stages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Validate, refit and forecast in a single run, flagging rows whose store and item both have a one-hot indicator."""
    history_df, horizon_df = read_history_and_horizon(spark, data_dir)
    path = f"{work_dir or new_scratch_path(spark, 'forecast')}/forecast.csv"
    model, forecast_df = forecast.forecast_in_one_go(
        history_df, horizon_df, path, job_settings(rounds)
    )
    encoded_df = model.vocabulary.encode_sparse(horizon_df, SALES.keys)
    return forecast_df.join(
        encoded_df.select(
            "id", (size("active") == len(SALES.keys)).alias("has_indicators")
        ),
        "id",
    )


def forecast_scorecard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Forecast outlet sales for Q1 2018 and evaluate the exported file against the actuals reported later."""
    history_df = read_table(spark, data_dir, "outlet_history")
    settings = job_settings(rounds, at_least=MIN_ACCURACY_ROUNDS)
    horizon_df = scorecard.full_horizon(history_df, date(2018, 1, 1), date(2018, 3, 31))
    pipeline = forecast.StagedForecast(
        spark,
        lambda: (history_df, horizon_df),
        work_dir or new_scratch_path(spark, "stages"),
        settings,
    )
    forecast_df = pipeline.run().read(spark)
    scorecard_df = scorecard.judge(
        forecast_df,
        history_df,
        horizon_df,
        read_table(spark, data_dir, "outlet_reports"),
    )
    scorecard.report(scorecard_df, pipeline.outputs["train_and_validate"].notes)
    return scorecard_df


def learning_curve(
    spark: SparkSession, data_dir: str, rounds: int = MIN_COMPARISON_ROUNDS
) -> DataFrame:
    """Compute the training and holdout errors after each boosting round."""
    return experiments.error_curves(
        _read_daily_history(spark, data_dir), Settings().with_rounds(rounds)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train and validate a model, and return its top 25 features by gain with their split counts."""
    return validate(
        _read_daily_history(spark, data_dir), job_settings(rounds), by_series=True
    ).model.top_features(25)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Save and reload a validated model, and return the predictions of both the original and the reloaded model."""
    validation = validate(
        _read_daily_history(spark, data_dir), job_settings(rounds), by_series=True
    )
    path = f"{work_dir or new_scratch_path(spark, 'validated')}/model"
    validation.model.save(path)
    models = {"before": validation.model, "after": Model.load(spark, path)}
    return validation.holdout.select(
        *SALES.row_key,
        "actual",
        *[
            to_units(model.prediction()).alias(f"pred_{suffix}")
            for suffix, model in models.items()
        ],
        *[
            lit(model.best_round).alias(f"round_{suffix}")
            for suffix, model in models.items()
        ],
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rounds: int = MIN_COMPARISON_ROUNDS,
) -> DataFrame:
    """Run a grid search over two depths and two learning rates on the holdout, and save the best model."""
    settings = Settings().with_rounds(rounds)
    param_grid = [
        replace(settings.boosting, max_leaves=None, max_depth=depth, learning_rate=rate)
        for depth in (3, 5)
        for rate in (0.02, 0.1)
    ]
    best_model, results_df = experiments.tune(
        _read_daily_history(spark, data_dir), settings, param_grid
    )
    best_model.save(f"{work_dir or new_scratch_path(spark, 'tuned')}/model")
    return results_df


def backtest_boosted_trees(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Backtest on two holdouts: the forecast period one year earlier, and the last three months of history."""
    folds = [
        Holdout.from_origin(date(2017, 1, 1), date(2017, 3, 31)),
        Holdout.from_origin(date(2017, 10, 1), date(2017, 12, 31)),
    ]
    return experiments.backtest(
        _read_daily_history(spark, data_dir), job_settings(rounds), folds
    )


def feature_family_ablation(
    spark: SparkSession, data_dir: str, rounds: int = MIN_COMPARISON_ROUNDS
) -> DataFrame:
    """Measure the separate effects of noise, exponentially weighted means, rolling medians and monthly statistics."""
    settings = Settings().with_rounds(rounds)
    variants = {
        "default": settings.recipe,
        "no_noise": replace(settings.recipe, noise=0.0),
        "no_ewm": replace(settings.recipe, ewm_alphas=()),
        "with_median": replace(settings.recipe, median_windows=(364, 546)),
        "with_stats": replace(settings.recipe, monthly_stats=True),
    }
    return experiments.compare_recipes(
        _read_daily_history(spark, data_dir), settings, variants
    )


def per_store_models(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Fit and validate a separate model for each store, regardless of skew in store sizes."""
    return experiments.validate_per_group(
        _read_daily_history(spark, data_dir), job_settings(rounds), by="store"
    )


def _read_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioned_log_daily_rows(read_history(spark, data_dir))


def _validation_stage(
    spark: SparkSession, data_dir: str, work_dir: str, rounds: int | None
) -> forecast.StageOutput:
    write_fn = partial(
        forecast.write_validation,
        _read_daily_history(spark, data_dir),
        settings=job_settings(rounds),
        by_series=True,
    )
    return forecast.ensure_stage(spark, work_dir, "train_and_validate", write_fn)
