"""Test that training balances load across cores and avoids unnecessary data movement, deserialization and counts."""

import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD

from panelcast.models import binned
from panelcast.models.matrix import to_feature_major
from panelcast.operators import daily, windows
from panelcast.panel import SALES
from panelcast.plans.recipe import FeatureConfig
from panelcast.plans.training import ModelData

N_ROWS = 8000
SMALL_FEATURE_CONFIG = FeatureConfig(lags=(7,), mean_windows=(), ewm_alphas=())


@pytest.fixture(scope="module")
def history(spark):
    """Sales history with 40 series of 200 days each."""
    date_expr = "DATE '2016-01-01' + int(id / 40) AS date"
    sales_expr = "double(pmod(hash(id), 9)) AS sales"
    return spark.range(N_ROWS).selectExpr(
        "1L AS store", "id % 40 AS item", date_expr, sales_expr
    )


def test_partition_count_is_multiple_of_core_count(spark, history, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(daily, "_PACKED_ROWS", N_ROWS // (cores + 1))
    assert daily.partitioned_daily_rows(history).rdd.getNumPartitions() == 2 * cores


@pytest.mark.parametrize(
    ("per_core", "fewest", "merged"),
    [(1, 0, 1), (5, 1, 5), (5, 2, 1), (6, 2, 3), (2, 3, 1)],
)
def test_partitions_are_coalesced_evenly_across_tasks(spark, per_core, fewest, merged):
    cores = spark.sparkContext.defaultParallelism
    rdd = spark.sparkContext.range(cores * per_core, numSlices=cores * per_core)
    partitions = (
        binned._coalesce_evenly(rdd, fewest * cores * binned._MOST_TASK_ROWS)
        .glom()
        .collect()
    )
    assert list(map(len, partitions)) == [merged] * (cores * per_core // merged)


def test_training_input_is_compact_and_cached_deserialized(history, monkeypatch):
    data = ModelData.prepare(
        daily.partitioned_log_daily_rows(history), FeatureConfig(), by_series=True
    )
    input_rdds, coalesce = [], RDD.coalesce
    monkeypatch.setattr(
        RDD,
        "coalesce",
        lambda rdd, n_partitions: input_rdds.append(rdd) or coalesce(rdd, n_partitions),
    )
    trainer = data.trainer()
    assert (
        0
        < sum(len(field) for record in input_rdds[0].collect() for field in record)
        < 30 * N_ROWS
    )
    with trainer.cached():
        assert trainer.blocks.getStorageLevel().deserialized
        assert sum(block.bins.size for block in trainer.blocks.collect()) == 77 * N_ROWS


def test_to_feature_major_transposes_with_single_copy():
    values = np.random.default_rng(0).normal(size=(30_001, 5))
    values[::7, 2] = np.nan
    arrays = pa.array(values.tolist(), from_pandas=True)
    tracemalloc.start()
    matrix = to_feature_major(arrays, 5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(matrix, values.T, equal_nan=True) and peak < 1.5 * values.nbytes
    )
    assert np.array_equal(
        to_feature_major(pa.chunked_array([arrays[:2500], arrays[2500:]]), 5),
        matrix,
        equal_nan=True,
    )


def test_prepartitioned_input_skips_shuffle_and_count(history, monkeypatch):
    daily_df = daily.partitioned_log_daily_rows(history)
    counted_dfs = []
    count = type(history).count
    monkeypatch.setattr(
        type(history), "count", lambda df: counted_dfs.append(df) or count(df)
    )
    data = ModelData.prepare(daily_df, SMALL_FEATURE_CONFIG, by_series=True)
    assert data.arranged() is data.days and not any(
        df is data.days for df in counted_dfs
    )


def test_ewm_batches_series_by_length_and_matches_per_series_results(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [40, 1, 63, 900, 32, 1, 50]
    series = [
        np.where(rng.random(size) < 0.3, np.nan, rng.normal(size=size))
        for size in sizes
    ]
    (feature,) = windows.exponential_means("sales", [0.3], [0])
    expected = np.concatenate([feature.smoother(values) for values in series])
    keys = np.repeat(range(len(sizes)), sizes)
    shapes = []
    ewm = pd.DataFrame.ewm
    batch = pa.record_batch(
        {
            "store": keys,
            "item": keys,
            "sales": np.concatenate(series),
            "_keep": keys >= 0,
        }
    )
    monkeypatch.setattr(
        pd.DataFrame,
        "ewm",
        lambda pdf, alpha: shapes.append(pdf.shape) or ewm(pdf, alpha=alpha),
    )
    ((_, values),) = windows.with_feature_values(iter([batch]), [feature], SALES)
    assert np.array_equal(values[feature], expected, equal_nan=True) and shapes == [
        (63, 4),
        (1, 2),
        (900, 1),
    ]
