"""Test that training makes few passes over the daily rows and never moves the full feature matrix through Spark."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelcast.functions import noise
from panelcast.models import binned
from panelcast.models.ensemble import Ensemble, Node
from panelcast.models.settings import BoostingParams
from panelcast.operators import windows
from panelcast.operators.daily import log_daily_rows
from panelcast.panel import SALES, Holdout
from panelcast.plans import training
from panelcast.plans.recipe import FeatureConfig
from panelcast.plans.training import ModelData, Settings
from panelcast.sources.scratch import checkpoint, small_table
from tests.comparing import assert_close, assert_same_rows

FEATURE_CONFIG = FeatureConfig(
    lags=(7, 14), mean_windows=(12,), ewm_alphas=(0.5,), ewm_shifts=(7, 140)
)
SETTINGS = Settings(
    FEATURE_CONFIG,
    BoostingParams(rounds=2, max_depth=2),
    Holdout.from_origin(date(2016, 4, 1), date(2016, 4, 9)),
)


@pytest.fixture(scope="module")
def history(spark):
    """Sales history with 4 series of 100 days each."""
    sales_expr = "nullif(double(pmod(hash(id), 9) + 3 * (id % 4)), 5) AS sales"
    date_expr = "DATE '2016-01-01' + int(id / 4) AS date"
    return spark.range(400).selectExpr(
        "1L AS store", "id % 4 AS item", date_expr, sales_expr
    )


@pytest.fixture(scope="module")
def next_day(history):
    return history.filter("date = '2016-01-01'").selectExpr(
        "item AS id", "store", "item", "date + 100 AS date"
    )


@pytest.fixture
def widened(spark, monkeypatch):
    """Count the feature rows that pass through Spark, with the binning sample reduced to about 20 rows."""
    counter = spark.sparkContext.accumulator(0)
    build_packed = FeatureConfig.build_packed

    def build_packed_spy(*args, **kwargs):
        df = build_packed(*args, **kwargs)
        return df.mapInArrow(
            lambda batches: (counter.add(len(batch)) or batch for batch in batches),
            df.schema,
        )

    monkeypatch.setattr(FeatureConfig, "build_packed", build_packed_spy)
    monkeypatch.setattr(training, "sample_size", lambda max_bins: 20)
    return counter


@pytest.fixture
def arranged_once(monkeypatch):
    """Fail the test if training materializes the daily rows before partitioning them, or reshuffles them."""
    monkeypatch.setattr(
        training,
        "store",
        lambda *_: pytest.fail("the days were stored before they were arranged"),
    )
    monkeypatch.setattr(
        FeatureConfig, "arrange", lambda *_: pytest.fail("the days were shuffled again")
    )


@pytest.mark.parametrize(
    "edges",
    [[], [-5e29], [0.5], [-5e29, 0, 1e-12, 2e-12, 1, 700], np.linspace(-3, 3, 254)],
)
def test_binner_matches_searchsorted(edges):
    edges = np.array(edges, float)
    extremes = [np.nan, np.inf, -np.inf, 1e300, -1e20]
    values = np.concatenate(
        [
            edges,
            np.nextafter(edges, np.inf),
            extremes,
            np.random.default_rng(0).normal(0, 2, 9999),
        ]
    )
    assert (
        binned._make_binner(edges)(values)
        == np.searchsorted(edges, np.fmax(values, -1e30))
    ).all()


@pytest.mark.parametrize(
    "change", [{}, {"monthly_stats": True}, {"scope": "table"}], ids=str
)
def test_in_task_and_precomputed_features_give_same_trees(history, change):
    settings = replace(SETTINGS, recipe=replace(FEATURE_CONFIG, **change))
    data = ModelData.for_validation(log_daily_rows(history), settings)
    train_df = data.matrix("train")
    reference = binned.BinnedTrainer(
        train_df, data.recipe.numeric, data.vocabulary, train_df, train_df.count()
    )
    actual, expected = (
        trainer.fit(settings.boosting).nodes
        for trainer in (data.trainer("train", settings), reference)
    )
    assert [(*node[:3], node.level) for node in actual] == [
        (*node[:3], node.level) for node in expected
    ]
    assert_close([node[3:6] for node in actual], [node[3:6] for node in expected])


def test_fit_materializes_features_only_for_sample(history, widened):
    assert (
        len(
            ModelData.prepare(log_daily_rows(history), FEATURE_CONFIG)
            .trainer()
            .fit(SETTINGS.boosting)
            .trees
        )
        == 2
    )
    assert 0 < widened.value < 50


def test_validation_materializes_features_only_for_sample_and_holdout(history, widened):
    assert (
        training.validate(log_daily_rows(history), SETTINGS).model.curves.count() == 4
    )
    assert 0 < widened.value < 100


def test_in_task_scoring_matches_prediction_column(history, widened):
    data = ModelData.prepare(log_daily_rows(history), FEATURE_CONFIG)
    trees = data.trainer().fit(SETTINGS.boosting)
    scored = data.scored(trees, SALES.row_key)
    assert scored.count() == 400 and widened.value < 50
    expected = FEATURE_CONFIG.build(data.days).select(
        *SALES.row_key, trees.prediction(FEATURE_CONFIG.inputs).alias("prediction")
    )
    assert_same_rows(scored, expected)


def test_rebatching_preserves_series_boundaries_with_string_keys(
    history, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    daily_df = log_daily_rows(
        history.withColumn("item", lit(["1", "01", "a", "A"])[col("item").cast("int")])
    )
    partitioned_df = FEATURE_CONFIG.arrange(daily_df, 1)
    assert_same_rows(
        FEATURE_CONFIG.build(partitioned_df, arranged=True),
        FEATURE_CONFIG.build(daily_df),
    )
    monkeypatch.setattr(windows, "_CHUNK_ROWS", 50)
    chunks = windows._rebatch_by_series(
        iter(partitioned_df.toArrow().to_batches()), SALES.keys
    )
    assert [(len(batch), list(starts)) for batch, starts in chunks] == [(100, [0])] * 4


def test_refit_materializes_sample_and_horizon_features_once(
    history, next_day, widened
):
    _, predictions = training.refit(
        log_daily_rows(history, next_day), training.Model(SETTINGS, None, None, 1)
    )
    count_before = widened.value
    assert len(predictions.collect()) == 4 and widened.value == count_before < 50


def test_warm_start_curve_is_planned_quickly_with_many_features(spark):
    config = FeatureConfig()
    matrix = spark.range(3).selectExpr(
        "double(id) AS label", "array_repeat(nullif(double(id), 9), 77) AS numeric"
    )
    df = config.unpack(checkpoint(matrix))
    trees = Ensemble(
        Node(tree_id, 1, name, 0.5, 1.0, 0.0)
        for tree_id, name in enumerate(config.numeric, 1)
    )
    curve = trees.curve(
        df, config.numeric, training.EVAL_METRICS, trees.prediction(config.numeric)
    )
    assert [point.mae_log for point in curve.collect()] == [1.0] * 77


def test_speculative_root_split_saves_passes_without_changing_trees(
    history, monkeypatch
):
    passes, original_sum = [], binned._added_up
    monkeypatch.setattr(
        binned, "_added_up", lambda partials: passes.append(1) or original_sum(partials)
    )
    trainer = ModelData.prepare(log_daily_rows(history), FEATURE_CONFIG).trainer()
    params = BoostingParams(rounds=3, max_depth=2)
    trees = trainer.fit(params)
    assert len(passes) == 2 + 1 + 1
    monkeypatch.setattr(
        trainer, "_root_after", lambda tree, root: np.array([root[0], root[0] ** 2])
    )
    assert trainer.fit(params).nodes == trees.nodes and len(passes) == 4 + 3 * 2


def test_in_task_noise_matches_spark_expression(history):
    hashes = history.select(noise.row_hash(SALES.row_key, 3).alias("bits"))
    draws = hashes.select(
        "bits", *(noise.normal_draw("bits", name, 1.6).alias(name) for name in "ab")
    ).toArrow()
    assert_close(
        list(noise.normal_draws(draws["bits"].to_numpy(), "ab", 1.6)),
        [draws["a"], draws["b"]],
        1e-14,
    )
    noisy, clean = (
        replace(FEATURE_CONFIG, noise=scale).build_narrow(history, lit(True))[1]
        for scale in (1.6, 0)
    )
    assert noisy.columns == clean.columns


def test_residual_histograms_score_only_rows_in_requested_nodes(monkeypatch):
    block = binned._Block(
        np.arange(100, dtype=np.uint8)[None],
        np.zeros((0, 100), np.int16),
        np.full(100, 3.0),
    )
    stump = {
        n: Node(1, n, 9 if n == 1 else None, None, None, float(n)) for n in (1, 2, 3)
    }
    outputs = []
    original_scores = binned._Block.scores
    monkeypatch.setattr(
        binned._Block,
        "scores",
        lambda *args: outputs.append(original_scores(*args)) or outputs[-1],
    )
    ((counts, totals),) = binned._build_residual_histograms(
        [stump], stump, [2], [0], 0, False, block
    )
    assert list(map(len, outputs)) == [10] and counts[:11].tolist() == totals[
        :11
    ].tolist() == [1] * 10 + [0]
