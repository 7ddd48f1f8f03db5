from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    var_pop,
)

from panelcast.functions.metrics import MAE_LOG, RMSE_LOG, SMAPE_FROM_LOG, Metric, mse
from panelcast.models import boosting, ensemble, grouped
from panelcast.models.ensemble import Ensemble, Node
from panelcast.models.settings import BoostingParams
from panelcast.operators.encoding import Vocabulary
from panelcast.sources.scratch import small_table
from tests.comparing import assert_close, assert_same_rows, to_pandas

NUMERIC = ["x", "idle"]
FEATURES = ["x", "idle", "item"]
SETTINGS = BoostingParams(
    rounds=3, learning_rate=0.5, feature_fraction=1, max_depth=2, min_leaf_rows=5
)


@pytest.fixture(scope="module")
def rows(spark):
    """Three stores with skewed row counts. The label depends on the nullable feature `x` and is higher for item 2."""
    rng = np.random.default_rng(0)
    records = []
    for store, size in ((1, 900), (2, 80), (3, 1)):
        for step in range(size):
            item = step % 5
            x = None if step % 7 == 3 else rng.uniform(0, 4)
            label = store + (x or -1) + 3 * (item == 2) + rng.normal(0, 0.1)
            records.append(
                (
                    store,
                    item,
                    date(2015, 1, 1) + timedelta(step),
                    x,
                    rng.uniform(0, 4),
                    label,
                )
            )
    df = small_table(
        spark,
        records,
        "store bigint, item bigint, date date, x double, idle double, label double",
    )
    return df.withColumn("numeric", array(*NUMERIC))


def squared_errors(trees, df):
    """Return the sum of squared errors of the mean baseline, followed by the sum after each tree."""
    curve = to_pandas(trees.curve(df, FEATURES, [Metric("mse", mse)]), "iteration")
    return np.array([df.agg(var_pop("label")).first()[0], *curve.mse]) * df.count()


def gains(trees):
    return [
        sum(node.gain or 0 for node in tree.values()) for tree in trees.trees.values()
    ]


def make_trainer(df):
    return boosting.Trainer(df, NUMERIC, Vocabulary.fit(df, ["item"]))


def test_boosting_params_enforce_leaf_and_round_limits():
    assert [
        BoostingParams(max_leaves=leaves).depth for leaves in (10, 16, 1000, None)
    ] == [3, 4, 5, 5]
    with pytest.raises(ValueError):
        BoostingParams(rounds=15_001)


def test_assemble_features_keeps_rows_with_null_and_unseen_values(spark):
    df = small_table(
        spark,
        [([1.5], 7), ([None], 8), ([2.5], 9), ([3.5], None)],
        "numeric array<double>, item int",
    )
    vocabulary = Vocabulary.fit(df.where("item != 8"), ["item"])
    vectors = boosting.assemble_features(df, 1, vocabulary).select(
        vector_to_array("features")
    )
    assert [vector for (vector,) in vectors.collect()] == [
        [1.5, 1, 0],
        [-1e30, 0, 0],
        [2.5, 0, 1],
        [3.5, 0, 0],
    ]


def test_ensemble_predictions_match_mllib(rows):
    trainer = make_trainer(rows)
    trees = trainer.fit(SETTINGS)
    model = boosting.fit_regressor(trainer.vectors, SETTINGS)
    vectors = boosting.assemble_features(rows, len(NUMERIC), trainer.vocabulary)
    result = to_pandas(
        model.transform(vectors).select(
            "prediction", trees.prediction(FEATURES).alias("from_nodes")
        )
    )
    assert_close(result.from_nodes, result.prediction)
    assert ("item", "2") in {(node.feature, node.level) for node in trees.nodes}


def test_gains_equal_squared_error_reduction_per_tree(rows):
    trees = make_trainer(rows).fit(SETTINGS)
    errors = squared_errors(trees, rows)
    assert_close(gains(trees), -np.diff(errors))
    assert errors[-1] < 0.2 * errors[0]


def test_incremental_fit_preserves_learning_rate_without_refitting_trees(
    rows, monkeypatch
):
    tree_counts = []
    fit_regressor = boosting.fit_regressor

    def fit_regressor_spy(*args):
        model = fit_regressor(*args)
        tree_counts.append(model.getNumTrees)
        return model

    monkeypatch.setattr(boosting, "fit_regressor", fit_regressor_spy)
    incremental_model = make_trainer(rows).fit(
        replace(SETTINGS, rounds=7, learning_rate=0.1, leg_rounds=3)
    )
    assert list(incremental_model.trees) == [1, 2, 3, 4, 5, 6, 7] and tree_counts == [
        3,
        1 + 3,
        1 + 1,
    ]

    pdf = to_pandas(rows)
    columns = ensemble.to_columns(rows.select(FEATURES).toArrow())
    staged_predictions = [
        incremental_model.cut(tree_id).score(columns, len(pdf))
        for tree_id in incremental_model.trees
    ]
    for before, after in pairwise(staged_predictions):
        for update, residuals in (pdf.label - before).groupby(
            np.round(after - before, 12)
        ):
            # Leaf update = learning rate * mean residual. Any of the ten synthetic rows in the leaf dilute the mean.
            assert any(
                update
                == pytest.approx(0.1 * residuals.sum() / (len(residuals) + n), abs=1e-3)
                for n in (0, 5, 10)
            )


def test_trees_are_independent_of_one_hot_column_count(spark, rows):
    def fit_nodes(n_levels):
        vocabulary = Vocabulary.fit(spark.range(n_levels).toDF("item"), ["item"])
        return boosting.Trainer(rows, NUMERIC, vocabulary).fit(SETTINGS).to_table(spark)

    assert_same_rows(fit_nodes(600), fit_nodes(500))


def test_string_and_numeric_categories_give_same_predictions(rows):
    string_df = rows.withColumn("item", concat(lit("0"), "item"))
    actual, expected = (
        df.select(make_trainer(df).fit(SETTINGS).prediction(FEATURES))
        for df in (string_df, rows)
    )
    assert_close(actual.collect(), expected.collect())


def test_model_fit_on_empty_input_predicts_zero(rows):
    trees = make_trainer(rows.limit(0)).fit(SETTINGS)
    assert rows.select(trees.prediction(FEATURES)).distinct().collect() == [(0.0,)]


def test_in_task_metric_curves_match_spark_aggregation(rows):
    trees = Ensemble(
        [
            Node(1, 1, "x", 2.0, 1.0, 0.0),
            Node(1, 3, None, None, None, 3.0),
            Node(2, 1, *[None] * 3, 0.5),
        ]
    )
    metrics = [MAE_LOG, RMSE_LOG, SMAPE_FROM_LOG]
    df = rows.withColumn(
        "label", expr("CASE item WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE label END")
    )
    spark_metrics = [replace(metric, mean_form=None) for metric in metrics]
    assert_same_rows(
        trees.curve(df, FEATURES, metrics), trees.curve(df, FEATURES, spark_metrics)
    )


@pytest.mark.parametrize("offset", [15, -1e6])
def test_grouped_trainer_splits_any_feature_range_and_separates_nulls(rows, offset):
    shifted_df = rows.withColumns(
        {"label": coalesce("x", lit(50.0)), "x": col("x") + offset}
    )
    shifted_df = shifted_df.withColumns(
        {"numeric": array(*NUMERIC), "store": concat(lit("S0"), "store")}
    )
    models = grouped.GroupedTrainer(shifted_df, "store", NUMERIC, ["store"]).fit(
        replace(SETTINGS, rounds=1, max_depth=3)
    )
    scored = to_pandas(
        grouped.predict_per_group(
            shifted_df, models, "store", ["x", "store"], ["store", "label"]
        )
    )
    assert (scored.prediction - scored.label)[scored.store == "S01"].abs().max() < 0.7


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0], ids=["broadcast", "shuffled"])
def test_grouped_trees_are_independent_of_block_size(rows, monkeypatch, max_broadcast):
    monkeypatch.setattr(grouped, "_TREES_PER_LEG", 2)
    monkeypatch.setattr(grouped, "_MAX_BROADCAST_ROWS", max_broadcast)
    params = replace(SETTINGS, feature_fraction=0.7)
    single_block, multi_block = (
        grouped.GroupedTrainer(
            rows, "store", NUMERIC, ["item"], block_rows=block_rows
        ).fit(params)
        for block_rows in (10_000, 50)
    )
    assert_same_rows(
        *[
            models.select("group", "n_train", inline("nodes"))
            for models in (multi_block, single_block)
        ]
    )


def test_each_group_is_scored_only_by_its_own_model(rows):
    def fit_predict(train_df):
        models = grouped.GroupedTrainer(train_df, "store", NUMERIC, ["item"]).fit(
            SETTINGS
        )
        scored = grouped.predict_per_group(
            rows, models, "store", FEATURES, ["store", "date", "label"], block_rows=100
        )
        return to_pandas(scored, "store", "date").set_index("store")

    all_stores = fit_predict(rows)
    without_store_2 = fit_predict(rows.where("store != 2"))
    assert all_stores.groupby("store").n_train.max().to_dict() == {1: 900, 2: 80, 3: 1}
    assert (
        (all_stores.prediction - all_stores.label) ** 2
    ).mean() < 0.2 * all_stores.label.var()
    assert_close(without_store_2.prediction[[1, 3]], all_stores.prediction[[1, 3]])
    assert (
        without_store_2.prediction[2].isna().all()
        and (without_store_2.n_train[2] == 0).all()
    )


def test_from_table_rejects_ensemble_over_node_limit(spark, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", 2)
    nodes = Ensemble(
        Node(tree, 1, None, None, None, 0.5) for tree in range(3)
    ).to_table(spark)
    with pytest.raises(ValueError, match="at most 2"):
        Ensemble.from_table(nodes)
