"""Tests for the training jobs, using small ensembles evaluated on holdout data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from panelcast.functions.metrics import MAE_LOG
from panelcast.models.settings import BoostingParams
from panelcast.operators.daily import log_daily_rows
from panelcast.panel import SALES, Holdout
from panelcast.plans.recipe import FeatureConfig
from panelcast.plans.training import (
    EVAL_METRICS,
    Model,
    Settings,
    curves_by_split,
    validate,
)
from panelcast.queries import sql_parts, training
from panelcast.queries.challengers import SEASONAL_NAIVE_FORECAST_SQL
from panelcast.sources.tables import read_history
from tests.comparing import assert_close, assert_same_rows, run_sql, to_pandas

ROUNDS = 2
SERIES_KEYS = ["store", "item"]


@pytest.fixture(scope="module")
def train(observed):
    return observed[observed.date.dt.year != 2017]


@pytest.fixture(scope="module")
def holdout(observed):
    return observed[observed.date.between("2017-01-01", "2017-03-31")]


@pytest.fixture(scope="module")
def constant_error(train, holdout):
    return (holdout.y - train.y.mean()).abs().mean()


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def pairs(spark, odd_dir, work_dir):
    return to_pandas(
        training.train_and_validate(spark, odd_dir, str(work_dir), ROUNDS),
        *SALES.row_key,
    )


def log_mae(predicted, actual):
    assert np.isfinite(predicted).all()
    return (np.log1p(predicted) - np.log1p(actual)).abs().mean()


def assert_follows_last_year(forecast, horizon, holdout, observed):
    assert (
        sorted(forecast.id) == sorted(horizon.id) and np.isfinite(forecast.sales).all()
    )
    means = (
        horizon.merge(forecast)
        .assign(y=lambda pdf: np.log1p(pdf.sales))
        .groupby(SERIES_KEYS)
        .y.mean()
    )
    means, last_year_means = means.align(
        holdout.groupby(SERIES_KEYS).y.mean(), join="inner"
    )
    assert (means - last_year_means).abs().mean() < 0.8 * (
        observed.y.mean() - last_year_means
    ).abs().mean()


def test_settings_json_roundtrip():
    holdout = Holdout.from_origin(date(2016, 1, 1), date(2016, 2, 1))
    settings = Settings(
        FeatureConfig(median_windows=(14,), scope="table"),
        BoostingParams(max_leaves=None),
        holdout,
    )
    assert Settings.from_json(settings.to_json()) == settings
    assert Settings.from_json('{"boosting": {"rounds": 5}}') == Settings().with_rounds(
        5
    )
    with pytest.raises(TypeError):
        Settings.from_json('{"bosting": {}}')


def test_job_settings_use_default_rounds_unless_overridden(monkeypatch):
    monkeypatch.delenv(training.ROUNDS_ENV_VAR, raising=False)
    assert training.job_settings() == Settings()
    monkeypatch.setenv(training.ROUNDS_ENV_VAR, "7")
    assert [
        training.job_settings(*args).boosting.rounds for args in ((), (3, 9), (None, 9))
    ] == [7, 3, 9]


def test_assembled_inputs_contain_only_features(spark, odd_dir, train, holdout):
    assembled = to_pandas(training.assemble_features(spark, odd_dir))
    assert not {
        "date",
        "year",
        "id",
        "sales",
        "label",
        "actual",
        "train_or_test",
    } & set(FeatureConfig().inputs)
    assert assembled.train_or_test.value_counts().to_dict() == {
        "train": len(train),
        "val": len(holdout),
    }
    assert set(assembled.numeric.map(len)) == {77} and set(
        assembled.active.map(len)
    ) == {4}


def test_fitted_trees_respect_max_leaves(spark, odd_dir, observed):
    nodes = to_pandas(training.gbt_fit(spark, odd_dir, ROUNDS), "tree", "node")
    leaf_counts = nodes[nodes.feature.isna()].tree.value_counts()
    assert sorted(leaf_counts.index) == [1, 2] and leaf_counts.max() <= 10
    assert_close(nodes.score[0], observed.y.mean())


def test_validation_scores_all_holdout_rows_and_beats_constant_baseline(
    pairs, holdout, constant_error
):
    assert pairs[SALES.row_key].equals(holdout[SALES.row_key].reset_index(drop=True))
    assert pairs.true_y_val.tolist() == holdout.sales.tolist()
    assert pairs.best_round.nunique() == 1 and 1 <= pairs.best_round[0] <= ROUNDS
    assert log_mae(pairs.pred_y_val, pairs.true_y_val) < 0.8 * constant_error


def test_trees_are_independent_of_held_out_sales_and_row_order(
    spark, odd_dir, pairs, work_dir
):
    history_df = read_history(spark, odd_dir).repartition(3)
    modified_df = history_df.withColumn(
        "sales", expr("if(year(date) = 2017, nullif(day(date), 5), sales)")
    )
    refitted = validate(
        log_daily_rows(modified_df), Settings().with_rounds(ROUNDS)
    ).model
    saved = Model.load(spark, f"{work_dir}/train_and_validate/version=1/model")
    assert [node[:3] for node in refitted.ensemble.nodes] == [
        node[:3] for node in saved.ensemble.nodes
    ]
    assert_close(
        [node[3:] for node in refitted.ensemble.nodes],
        [node[3:] for node in saved.ensemble.nodes],
    )


def test_custom_metric_triggers_early_stopping(spark, sample_dir):
    config = FeatureConfig(lags=(91,), mean_windows=(), ewm_alphas=(), noise=0)
    settings = Settings(
        config,
        BoostingParams(
            rounds=1000, patience=3, max_depth=1, feature_fraction=1, leg_rounds=3
        ),
    )
    inverted_metric = replace(MAE_LOG, higher_is_better=True)
    model = validate(
        log_daily_rows(read_history(spark, sample_dir)), settings, [inverted_metric]
    ).model
    assert (model.stopped_by, model.best_round, len(model.ensemble.trees)) == (
        "mae_log",
        1,
        4,
    )
    assert model.curves.count() == 2 * 4


def test_incremental_fit_curves_match_recomputed_curves(spark, sample_dir, tmp_path):
    config = FeatureConfig(lags=(91,), mean_windows=(), ewm_alphas=(), noise=0)
    validation = validate(
        log_daily_rows(read_history(spark, sample_dir)),
        Settings(config, BoostingParams(5, leg_rounds=2)),
    )
    validation.model.save(str(tmp_path))
    expected_df = curves_by_split(
        validation.model.ensemble, validation.rows, config, EVAL_METRICS
    )
    assert_same_rows(Model.load(spark, str(tmp_path)).curves, expected_df)


def test_trees_are_independent_of_parallelism(
    spark, odd_dir, pairs, work_dir, configure, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 13)
    for setting in (
        "shuffle.partitions",
        "files.minPartitionNum",
        "leafNodeDefaultParallelism",
    ):
        configure(f"spark.sql.{setting}", 13)
    refitted = validate(
        log_daily_rows(read_history(spark, odd_dir)), Settings().with_rounds(ROUNDS)
    ).model
    saved = Model.load(spark, f"{work_dir}/train_and_validate/version=1/model")
    assert_same_rows(refitted.ensemble.to_table(spark), saved.ensemble.to_table(spark))


def test_early_stopped_fit_beats_seasonal_naive_baseline(spark, sample_dir):
    curves_df = training.early_stopped_fit(
        spark, sample_dir, learning_rate=0.5, patience=5
    )
    train, holdout = curves_df.sort("dataset").collect()
    assert (
        holdout.stopped_by in ("mae", "smape") and holdout.model_mae < holdout.naive_mae
    )
    assert {len(curve) for row in (train, holdout) for curve in row[6:8]} == {
        holdout.best_round + holdout.patience
    }
    assert np.argmin(holdout[f"{holdout.stopped_by}_curve"]) + 1 == holdout.best_round
    assert train.mae_curve[-1] < train.mae_curve[0]


def test_scorecard_joins_forecast_with_baseline_and_latest_reports(spark, sample_dir):
    scorecard_df = training.forecast_scorecard(spark, sample_dir, rounds=ROUNDS)
    query = f"""
    WITH demand_history AS (FROM outlet_history), demand_reports AS (FROM outlet_reports), {sql_parts.LATEST_REPORTS_CTE},
    demand_horizon AS (
        SELECT *, row_number() OVER (ORDER BY store, item, date) AS id
        FROM (SELECT *, DATE '2018-01-01' + unnest(range(90))::INT AS date
              FROM (SELECT DISTINCT store, item FROM demand_history WHERE {sql_parts.KEYS_NOT_NULL})))
    SELECT store, item, date, naive.sales AS baseline, if(withdrawn, NULL, winners.sales) AS actual
    FROM demand_horizon JOIN ({SEASONAL_NAIVE_FORECAST_SQL}) naive USING (id)
    LEFT JOIN winners USING (store, item, date)"""
    assert_same_rows(scorecard_df.drop("predicted"), run_sql(sample_dir, query))
    assert np.isfinite(to_pandas(scorecard_df).predicted).all()


def test_refit_reuses_saved_validation(
    spark, odd_dir, pairs, work_dir, horizon, holdout, observed
):
    forecast = to_pandas(
        training.refit_and_forecast(spark, odd_dir, str(work_dir), rounds=99)
    )
    assert_follows_last_year(forecast, horizon, holdout, observed)
    final_model = Model.load(spark, f"{work_dir}/refit_and_forecast/version=1/model")
    assert len(final_model.ensemble.trees) == pairs.best_round[0]
    assert_close(final_model.ensemble.nodes[0].score, observed.y.mean())


def test_forecast_without_stages_reuses_validation_indicators(
    spark, odd_dir, tmp_path, days, horizon, holdout, observed
):
    forecast = to_pandas(
        training.forecast_without_stages(spark, odd_dir, str(tmp_path), ROUNDS)
    )
    assert_follows_last_year(forecast, horizon, holdout, observed)
    seen = days[~days.date.between("2017-04-01", "2017-12-31")]
    merged = horizon.merge(forecast)
    assert (
        merged.has_indicators
        == (merged.store.isin(seen.store) & merged["item"].isin(seen["item"]))
    ).all()
    assert [path.name for path in tmp_path.iterdir()] == ["forecast.csv"]


def test_training_error_decreases_each_iteration(spark, odd_dir, train, holdout, pairs):
    curves = to_pandas(
        training.learning_curve(spark, odd_dir, 3), "dataset", "iteration"
    )
    train_curve, holdout_curve = (
        curve.set_index("iteration") for _, curve in curves.groupby("dataset")
    )
    assert train_curve.n_rows.to_dict() == dict.fromkeys([1, 2, 3], len(train))
    assert holdout_curve.n_rows.to_dict() == dict.fromkeys([1, 2, 3], len(holdout))
    assert (np.diff(train_curve.rmse_log) < 0).all() and (
        curves.rmse_log >= curves.mae_log
    ).all()
    # A longer fit starts with the same trees as a shorter one, so their errors match at the same round.
    assert_close(
        holdout_curve.mae_log[pairs.best_round[0]],
        log_mae(pairs.pred_y_val, pairs.true_y_val),
    )


def test_importance_ranks_used_features_first(spark, odd_dir):
    ranking = to_pandas(training.feature_importance(spark, odd_dir, ROUNDS), "place")
    assert ranking.place.tolist() == list(range(1, 26)) and ranking.feature.is_unique
    assert ranking.sort_values(
        ["gain", "feature"], ascending=[False, True]
    ).place.is_monotonic_increasing
    assert (
        ranking.gain.sum() == pytest.approx(100)
        and ((ranking.gain > 0) == (ranking.split > 0)).all()
    )
    assert ranking.gain[ranking.feature.str.startswith("sales_")].sum() > 0


def test_model_roundtrip_preserves_predictions(spark, odd_dir, pairs):
    result = to_pandas(
        training.model_roundtrip(spark, odd_dir, rounds=ROUNDS), *SALES.row_key
    )
    assert result.pred_before.equals(result.pred_after) and result.round_before.equals(
        result.round_after
    )
    assert_close(result.pred_after, pairs.pred_y_val)


def test_tuning_saves_trial_with_lowest_smape(
    spark, odd_dir, tmp_path, train, holdout, constant_error
):
    trials = to_pandas(
        training.tune_boosted_trees(spark, odd_dir, str(tmp_path), ROUNDS), "trial"
    )
    assert trials.iloc[:, :3].values.tolist() == [
        [1, 3, 0.02],
        [2, 3, 0.1],
        [3, 5, 0.02],
        [4, 5, 0.1],
    ]
    assert set(trials.n_train) == {len(train)} and set(trials.n_val) == {len(holdout)}
    assert (trials.mae_log < 0.8 * constant_error).all() and trials.smape.is_unique
    best = trials.loc[trials.smape.idxmin()]
    saved = Model.load(spark, f"{tmp_path}/model").settings.boosting
    assert trials.trial[trials.is_best].tolist() == [best.trial]
    assert (saved.max_depth, saved.learning_rate) == (
        best.max_depth,
        best.learning_rate,
    )


def test_each_backtest_fold_trains_on_earlier_days_only(spark, odd_dir, observed):
    folds = to_pandas(training.backtest_boosted_trees(spark, odd_dir, ROUNDS)).groupby(
        "fold_start"
    )
    for (start, fold), end in zip(folds, ("2017-03-31", "2017-12-31"), strict=True):
        fold_train = observed[observed.date < start]
        fold_holdout = observed[observed.date.between(start, end)]
        assert len(fold) == len(fold_holdout) and set(fold.n_train) == {len(fold_train)}
        assert (
            log_mae(fold.predicted, fold.actual)
            < 0.8 * (fold_holdout.y - fold_train.y.mean()).abs().mean()
        )


def test_all_ablation_variants_beat_constant_baseline(
    spark, odd_dir, holdout, constant_error
):
    variants = to_pandas(training.feature_family_ablation(spark, odd_dir, 1)).set_index(
        "variant"
    )
    feature_counts = {
        "default": 77,
        "no_noise": 77,
        "no_ewm": 17,
        "with_median": 79,
        "with_stats": 82,
    }
    assert variants.n_features.to_dict() == feature_counts and set(variants.n_val) == {
        len(holdout)
    }
    assert (variants.mae_log < constant_error).all()


def test_each_store_uses_its_own_model(spark, odd_dir, train, holdout, constant_error):
    result = to_pandas(
        training.per_store_models(spark, odd_dir, ROUNDS), *SALES.row_key
    )
    assert result.actual.tolist() == holdout.sales.tolist()
    assert (
        result.n_train.tolist()
        == result.store.map(train.store.value_counts()).fillna(0).tolist()
    )
    assert result.predicted.isna().any() and result.predicted.isna().equals(
        result.n_train == 0
    )
    assert (
        log_mae(result.dropna().predicted, result.dropna().actual)
        < 0.7 * constant_error
    )


def test_early_stopping_uses_default_learning_rate_and_patience_unless_overridden(
    monkeypatch,
):
    def resolve_params(**overrides):
        params = training.early_stopping_settings(**overrides)
        return params.rounds, params.learning_rate, params.patience

    monkeypatch.delenv(training.RATE_VARIABLE, raising=False)
    monkeypatch.delenv(training.PATIENCE_VARIABLE, raising=False)
    assert resolve_params() == (15_000, 0.02, 200)
    monkeypatch.setenv(training.RATE_VARIABLE, "0.3")
    monkeypatch.setenv(training.PATIENCE_VARIABLE, "7")
    assert resolve_params() == (15_000, 0.3, 7) and resolve_params(
        learning_rate=0.1, patience=9
    ) == (15_000, 0.1, 9)
