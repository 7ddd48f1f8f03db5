from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth

from panelcast.operators import windows
from panelcast.operators.daily import log_daily_rows
from panelcast.operators.table_scope import add_table_scope_features
from panelcast.operators.windows import FeatureBundle, Feature
from panelcast.panel import SALES, Panel
from panelcast.plans.recipe import FeatureConfig
from panelcast.queries.features import noisy_features
from panelcast.sources.scratch import small_table
from panelcast.sources.tables import read_history
from tests.comparing import assert_close, assert_same_rows, to_pandas

PANEL = Panel(("key",), "day", "y")


def make_panel(spark, values_by_key):
    rows = [
        (key, date(2020, 1, 1) + timedelta(3 * step), value)
        for key, values in values_by_key.items()
        for step, value in enumerate(values)
    ]
    return small_table(spark, reversed(rows), "key string, day date, y double")


@pytest.fixture(scope="module")
def gappy(spark):
    """Build series of varying lengths, including all-null series and consecutive series shorter than the shifts."""
    rng = np.random.default_rng(1)
    series_specs = [
        (300, 0.1),
        (1, 0),
        (2, 0),
        (250, 1),
        (260, 1),
        (40, 0.5),
        (3, 0),
        (3, 0),
        (400, 0.97),
        (200, 0),
    ]
    values_by_key = {
        f"series {i}": [
            None if rng.random() < null_rate else rng.normal(3, 2)
            for _ in range(length)
        ]
        for i, (length, null_rate) in enumerate(series_specs)
    }
    return make_panel(spark, values_by_key)


def test_features_do_not_leak_across_series(spark):
    df = make_panel(spark, {"a": [1, 2, 3, 4], "b": [100, 200, 300, 400]})
    features = [
        *windows.lags("y", [1]),
        *windows.rolling_means("y", [3], 1),
        *windows.exponential_means("y", [0.5]),
    ]
    series_b = to_pandas(windows.add_features(df, features, PANEL), "key", "day")[4:]
    assert_close(series_b.y_lag_1, [None, 100, 200, 300])
    assert_close(series_b.y_rmean_3, [None, 100, 150, 200])
    assert_close(series_b.y_lag_1_ewm_0p5, [None, 100, 500 / 3, 1700 / 7])


def test_vectorised_features_match_native_spark_windows(gappy):
    means = windows.rolling_means("y", [4, 50, 64, 65, 128, 191], 3, shift=2)
    native_features = [FeatureBundle("lags", windows.lags("y", [0, 2, 1000])), *means]
    predicate = dayofmonth("day") > 10
    vectorised_df = windows.add_features(
        gappy, [*native_features, *windows.rolling_medians("y", [5])], PANEL, predicate
    )
    assert_same_rows(
        vectorised_df.drop("y_rmed_5"),
        windows.add_features(gappy, native_features, PANEL, predicate),
    )


def test_rolling_mean_preserves_large_values_after_extreme_outlier(spark):
    df = make_panel(spark, {"a": [1e30, 1, 1, 1, 2e6, 2e6, 1]})
    means = to_pandas(
        windows.add_features(df, windows.rolling_means("y", [2]), PANEL), "day"
    ).y_rmean_2
    assert_close(means, [None, None, 5e29, 1, 1, 1_000_000.5, 2e6])


def test_rolling_mean_preserves_precision_after_extreme_outlier(spark):
    df = make_panel(spark, {"a": [1e20, 0.1, 0.2, 0.3, 0.4]})
    means_df = windows.add_features(df, windows.rolling_means("y", [2], shift=0), PANEL)
    assert_close(to_pandas(means_df, "day").y_rmean_2, [None, 5e19, 0.15, 0.25, 0.35])


@pytest.mark.parametrize(("ranges", "batch_rows"), [(1, 10_000), (8, 37)])
def test_table_scope_applies_grouped_shift_then_global_window(
    gappy, configure, ranges, batch_rows
):
    configure("spark.sql.shuffle.partitions", ranges)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    features = [
        *windows.lags("y", [50]),
        *windows.rolling_means("y", [600], 3),
        *windows.rolling_medians("y", [7], 2),
        *windows.exponential_means("y", [0.95, 0.01], [5]),
        *windows.exponential_means("y", [0.9], [50]),
    ]
    result = to_pandas(add_table_scope_features(gappy, features, PANEL), "key", "day")
    grouped = result.groupby("key").y
    assert len(result) == gappy.count()
    assert_close(result.y_lag_50, grouped.shift(50))
    assert_close(result.y_rmean_600, grouped.shift(1).rolling(600, 3).mean())
    assert_close(result.y_rmed_7, grouped.shift(1).rolling(7, 2).median())
    assert_close(result.y_lag_5_ewm_0p95, grouped.shift(5).ewm(alpha=0.95).mean())
    assert_close(result.y_lag_5_ewm_0p01, grouped.shift(5).ewm(alpha=0.01).mean())
    assert_close(result.y_lag_50_ewm_0p9, grouped.shift(50).ewm(alpha=0.9).mean())


def test_feature_config_supports_custom_panel_and_table_scope(spark):
    df = make_panel(spark, {"a": [1, 2, 3, 4], "b": [100, 200, 300, 400]})
    config = FeatureConfig(
        PANEL,
        (1,),
        (3,),
        "boxcar",
        min_periods=1,
        ewm_alphas=(0.5,),
        ewm_shifts=(1,),
        noise=0,
        scope="table",
    )
    series_b = to_pandas(config.build(df, keep=col("key") == "b"), "day")
    assert_close(series_b.y_lag_1, [None, 100, 200, 300])
    assert_close(series_b.y_rmean_3, [2.5, 51.5, 150, 200])
    assert_close(
        series_b.y_lag_1_ewm_0p5,
        [2.428571, 70.304348, 145.763636, 228.714286],
        tolerance=1e-6,
    )


def test_feature_rejects_negative_shift():
    with pytest.raises(ValueError, match="ahead"):
        Feature("tomorrow", -1)


def test_noise_is_gaussian_and_independent(spark, odd_dir):
    noisy = to_pandas(noisy_features(spark, odd_dir), *SALES.row_key).set_index(
        SALES.row_key
    )
    clean = FeatureConfig(ewm_alphas=(), noise=0).build(
        log_daily_rows(read_history(spark, odd_dir))
    )
    clean = to_pandas(clean, *SALES.row_key).set_index(SALES.row_key)[noisy.columns]
    pd.testing.assert_frame_equal(noisy.isna(), clean.isna())
    noise = noisy - clean
    std_error = noise.count() ** -0.5
    assert len(noise.columns) == 12
    assert (noise.mean().abs() < 6 * std_error).all()
    assert ((noise.std() - 1.6).abs() < 5 * std_error).all()
    assert (noise.kurt().abs() < 20 * std_error).all()
    assert (noise.corrwith(noise.shift()).abs() < 4 * std_error).all()
    assert (noise.corr() - np.eye(12)).abs().max().max() < 4 * std_error.max()


def test_noise_depends_on_seed_but_not_partitioning(gappy):
    def get_noisy_values(df, seed):
        return to_pandas(
            windows.add_noise(df, [Feature("y", 0)], 1.0, seed, PANEL), "key", "day"
        ).y.dropna()

    baseline = get_noisy_values(gappy, 1)
    assert (baseline == get_noisy_values(gappy.repartition(5), 1)).all()
    assert (baseline != get_noisy_values(gappy, 2)).all()


@pytest.mark.parametrize("scope", ["series", "table"])
def test_packed_feature_table_compresses_better_than_date_sorted_table(
    spark, tmp_path, scope
):
    rng = np.random.default_rng(2)
    panel_df = make_panel(
        spark, {f"series {i}": rng.normal(3, 2, 1800).tolist() for i in range(20)}
    )
    packed_df = (
        FeatureConfig(PANEL, noise=0, scope=scope).build_packed(panel_df).coalesce(1)
    )

    def measure_size(df, name):
        df.write.parquet(str(tmp_path / name), compression="snappy")
        return sum(path.stat().st_size for path in (tmp_path / name).glob("*.parquet"))

    assert measure_size(packed_df, "built") < 0.85 * measure_size(
        packed_df.sortWithinPartitions("key", "day"), "dated"
    )
