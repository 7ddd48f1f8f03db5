"""Test the challenger models against brute-force reference implementations or by holdout accuracy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from panelcast.models import clusters, regression
from panelcast.operators.daily import labelled_observations
from panelcast.panel import SALES
from panelcast.queries import challengers
from panelcast.sources.scratch import small_table
from panelcast.sources.tables import read_history
from tests.comparing import assert_close, assert_same_rows, to_pandas

SERIES_KEYS = ["store", "item"]


def test_baseline_export_is_sorted_by_series_with_integer_ids(
    spark, odd_dir, horizon, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    challengers.seasonal_naive_export(spark, odd_dir, str(tmp_path))
    exported = pd.concat(
        pd.read_csv(file, dtype=str)
        for file in sorted(tmp_path.glob("forecast.csv/*.csv"))
    )
    assert list(exported.columns) == ["id", "sales"]
    assert exported.id.tolist() == horizon.id.astype(str).tolist()


def test_recursive_forecast(spark, odd_dir, observed, horizon):
    values = {
        (row.store, row.item, row.date): (row.y, 0) for row in observed.itertuples()
    }
    expected = {}
    for row in horizon.itertuples():
        lag_keys = [
            (row.store, row.item, row.date - timedelta(lag)) for lag in (7, 14, 21, 28)
        ]
        inputs = [values[key] for key in lag_keys if key in values]
        forecast = np.mean([value for value, _ in inputs]) if inputs else np.nan
        expected[row.id] = (
            len(inputs),
            sum(is_forecast for _, is_forecast in inputs),
            np.expm1(forecast),
        )
        if inputs:
            values.setdefault((row.store, row.item, row.date), (forecast, 1))
    result = to_pandas(challengers.recursive_forecast(spark, odd_dir), "id")
    assert result.id.tolist() == sorted(expected)
    assert_close(result.drop(columns="id"), [expected[key] for key in sorted(expected)])


def test_fitted_alpha_minimizes_mse_over_grid(spark, odd_dir, days):
    result = to_pandas(challengers.fit_smoothing_alpha(spark, odd_dir)).set_index(
        SERIES_KEYS
    )
    eligible_series = {
        key: y for key, y in days.groupby(SERIES_KEYS).y if y.count() > 10
    }
    assert set(result.index) == eligible_series.keys()
    for key, y in eligible_series.items():
        mse_by_alpha = {
            step / 100: ((y.ewm(alpha=step / 100).mean().shift() - y) ** 2).mean()
            for step in range(1, 100)
        }
        actual = result.loc[key]
        assert actual.n_scored == y.count() - 1
        assert_close(
            [actual.mse, actual.mse],
            [mse_by_alpha[actual.alpha], min(mse_by_alpha.values())],
        )


def test_per_series_regression(spark, odd_dir, observed, horizon):
    def build_design_matrix(dates):
        years = (dates - pd.Timestamp("2017-01-01")).dt.days.to_numpy() / 365.25
        angle = 2 * np.pi * years
        weekdays = np.eye(7)[dates.dt.dayofweek]
        return np.column_stack(
            [np.ones(len(dates)), years, np.sin(angle), np.cos(angle), weekdays]
        )

    result = horizon.merge(
        to_pandas(challengers.per_series_regression(spark, odd_dir)),
        how="outer",
        validate="1:1",
    )
    history = dict(iter(observed.groupby(SERIES_KEYS)))
    for key, forecast in result.groupby(SERIES_KEYS):
        if key not in history:
            assert (forecast.n_train == 0).all() and forecast.sales.isna().all()
            continue
        train = history[key]
        coefs = np.linalg.lstsq(
            np.vstack([build_design_matrix(train.date), np.eye(11)[1:]]),
            [*train.y, *[0] * 10],
        )[0]
        assert (forecast.n_train == len(train)).all()
        assert_close(
            forecast.sales,
            np.expm1(build_design_matrix(forecast.date) @ coefs),
            tolerance=1e-8,
        )


def test_intervals_cover_holdout_and_beat_constant_baseline(spark, odd_dir, observed):
    result = to_pandas(challengers.forecast_intervals(spark, odd_dir), *SALES.row_key)
    holdout = observed[observed.date.between("2017-01-01", "2017-03-31")]
    quantiles = np.array([0.1, 0.5, 0.9])
    bounds = result[["p10", "p50", "p90"]].to_numpy()

    def pinball_loss(predicted):
        residuals = holdout.y.to_numpy()[:, None] - predicted
        return np.maximum(quantiles * residuals, (quantiles - 1) * residuals).mean()

    assert_close(result.actual, holdout.sales)
    assert (
        np.isfinite(bounds).all()
        and (bounds > -1).all()
        and (np.diff(bounds) >= 0).all()
    )
    assert 0.7 <= result.actual.between(result.p10, result.p90).mean() <= 0.9
    assert pinball_loss(np.log1p(bounds)) < 0.5 * pinball_loss(
        np.quantile(observed.y[observed.date.dt.year != 2017], quantiles)
    )


def test_intervals_do_not_leak_holdout_year_without_calibration_period(
    spark, sample_dir
):
    history = read_history(spark, sample_dir).where("date >= '2016-09-01'")
    perturbed = history.withColumn(
        "sales", expr("if(year(date) = 2017 AND sales > 0, sales * 9, sales)")
    )
    before, after = (
        regression.predict_percentiles(labelled_observations(df)).drop("actual")
        for df in (history, perturbed)
    )
    assert_same_rows(before, after)
    assert before.where("p10 < p50 AND p50 < p90").count() == before.count() > 0


def test_seasonal_clusters(spark, odd_dir, observed):
    result = to_pandas(
        challengers.seasonal_clusters(spark, odd_dir), *SERIES_KEYS
    ).set_index(SERIES_KEYS)
    monthly_means = (
        observed.groupby([*SERIES_KEYS, observed.date.dt.month])
        .y.mean()
        .unstack()
        .dropna()
    )
    profiles = result[clusters.PROFILE_COLUMNS]
    assert profiles.index.equals(monthly_means.index)
    assert_close(profiles, monthly_means.sub(monthly_means.mean(axis=1), axis=0))
    centroids = profiles.groupby(result.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster).all()
    assert_close(result.distance, distances.min(axis=1))
    assert result.distance.sum() < 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    schema = ", ".join(f"{name} double" for name in clusters.PROFILE_COLUMNS)
    profiles = small_table(spark, [[0.0] * 12, [1.0, -1.0] * 6, [0.0] * 12], schema)
    clustered = clusters.cluster_profiles(profiles).select("cluster", "distance")
    assert sorted(clustered.collect()) == [(0, 0), (0, 0), (1, 0)]
    assert clusters.cluster_profiles(profiles.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ridge(observed):
    """Closed-form ridge solution: the mean of the series means, and each store's and item's effect and series count."""
    means = observed.groupby(SERIES_KEYS).y.mean().reset_index()
    one_hot = pd.get_dummies(means[SERIES_KEYS], columns=SERIES_KEYS, dtype=float)
    design = one_hot.to_numpy()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (means.y - means.y.mean()),
    )
    return (
        means.y.mean(),
        pd.DataFrame({"effect": effects, "n_series": one_hot.sum()}).sort_index(),
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["mllib", "joins"])
def test_store_and_item_effects_match_ridge_solution(
    spark, odd_dir, ridge, monkeypatch, max_broadcast
):
    monkeypatch.setattr("panelcast.models.effects.MAX_BROADCAST_MEMBERS", max_broadcast)
    _, expected = ridge
    result = to_pandas(challengers.store_item_effects(spark, odd_dir))
    result = result.set_index(
        result.kind + "_" + result.member.astype(str)
    ).sort_index()
    assert result.n_series.to_dict() == expected.n_series.to_dict()
    assert_close(np.log(result.factor), expected.effect, tolerance=1e-5)


def test_cold_start_forecast_uses_store_and_item_effects(
    spark, odd_dir, ridge, observed, horizon
):
    mean, ridge_effects = ridge
    cold_start = horizon[
        ~horizon.set_index(SERIES_KEYS).index.isin(
            observed.set_index(SERIES_KEYS).index
        )
    ].sort_values("id")
    effects = [
        (f"{key}_" + cold_start[key].astype(str)).map(ridge_effects.effect)
        for key in SERIES_KEYS
    ]
    result = to_pandas(challengers.cold_start_forecast(spark, odd_dir), "id")
    assert result.id.tolist() == cold_start.id.tolist()
    assert (
        result.n_factors.tolist()
        == sum(effect.notna().astype(int) for effect in effects).tolist()
    )
    assert_close(
        np.log1p(result.sales),
        mean + sum(effect.fillna(0) for effect in effects),
        tolerance=1e-5,
    )
