"""Test that disk usage, task memory and job runtime stay bounded on large tables."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, count, count_if, std

from panelcast.models import grouped
from panelcast.models.ensemble import NODE_SCHEMA
from panelcast.operators import ordering, windows
from panelcast.operators.profiling import profile_features
from panelcast.plans.scoring import StoredModel
from panelcast.queries import features
from panelcast.sources.scratch import checkpoint, small_table
from tests.comparing import assert_close, to_pandas


@pytest.fixture(scope="module")
def history(spark):
    """Sales history with 4 series of 100 days each."""
    return spark.range(400).selectExpr(
        "1L AS store",
        "id % 4 AS item",
        "DATE '2016-01-01' + int(id / 4) AS date",
        "double(id) AS sales",
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_grouped_trainer_does_not_checkpoint_feature_rows(history, monkeypatch):
    checkpointed, checkpoint = [], grouped.checkpoint
    monkeypatch.setattr(
        grouped,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    train_df = history.selectExpr(
        "*",
        "array(sales, if(item = 0, double('inf'), NULL)) AS numeric",
        "sales AS label",
    )
    trainer = grouped.GroupedTrainer(train_df, "item", ["x", "void"], ["store"])
    assert {df.count() for df in checkpointed} == {4}
    assert sorted(trainer.ranges.collect()) == [
        (item, [item, None], [396 + item, None]) for item in range(4)
    ]


def test_long_rolling_means_sort_once_with_bounded_partition_size(
    spark, sample_dir, capsys, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    means = features.rolling_mean(spark, sample_dir)
    plan = get_query_plan(means, capsys)
    assert plan.count("Sort [") == 1
    assert (
        int(re.search(r"hashpartitioning\(.*?(\d+)\)", plan)[1]) >= means.count() / 100
    )


def test_partition_count_accounts_for_gap_filled_rows(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    order_lines = spark.range(6).selectExpr(
        "id % 3 AS l_suppkey",
        "DATE '2016-01-01' + 999 * int(id / 3) AS l_shipdate",
        "1D AS l_quantity",
    )
    order_lines.write.parquet(str(tmp_path / "lineitem.parquet"))
    plan = get_query_plan(features.panel_from_order_lines(spark, str(tmp_path)), capsys)
    assert (
        re.search(r"hashpartitioning\(l_suppkey#\w+, 30\)", plan)
        and plan.count("Sort [") == 2
    )


def make_reports(history):
    reported_at_expr = "TIMESTAMP_NTZ '2017-01-01 00:00:00' AS reported_at"
    return history.where("sales < 2").selectExpr(
        "*", reported_at_expr, "item AS report_id", "item = 0 AS withdrawn"
    )


def test_requests_join_history_with_bounded_partition_size(
    spark, history, capsys, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    model = StoredModel(
        small_table(spark, [(1, 1, "sales_lag_7", 0.0, 1.0, 0.0, None)], NODE_SCHEMA)
    )
    requests = spark.range(150).selectExpr(
        "id", "1L AS store", "2L AS item", "DATE '2016-01-09' AS date"
    )
    result = model.request_rows(checkpoint(requests), checkpoint(history))
    assert (
        len(
            re.findall(
                r"hashpartitioning\(store#\w+, item#\w+, date#\w+, 11\)",
                get_query_plan(result, capsys),
            )
        )
        == 2
    )
    assert_close(to_pandas(result).sales_lag_7, [np.log1p(6)] * 150)


def test_profile_features_merges_batch_statistics_without_explode(
    history, capsys, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    lags_expr = "array(if(sales % 3 = 0, NULL, 1e6 + sqrt(sales)), 0.1D, NULL) AS lags"
    df = history.selectExpr(
        "nullif(item % 2, 1) AS part", "nullif(sales % 7, 0) AS label", lags_expr
    )
    profile = profile_features(
        df, [windows.FeatureBundle("lags", windows.lags("y", [1, 2, 3]))], "part"
    )
    assert "Generate" not in get_query_plan(profile, capsys)
    x = col("lags")[0]
    result = to_pandas(profile, "part").set_index("feature")
    expected = df.groupBy("part").agg(
        count("*"),
        count_if(x.isNull()),
        avg(x),
        std(x),
        avg(F.abs(x - col("label"))),
        corr(x, "label"),
    )
    assert_close(result.loc["y_lag_1"], to_pandas(expected, "part"))
    assert_close(
        result.loc["y_lag_2", ["mean", "std", "correlation"]], [[0.1, 0, None]] * 2
    )
    assert_close(result.loc["y_lag_3", "n_null":], [[200, None, None, None, None]] * 2)
