"""Test that feature queries shuffle the daily rows only once, packed by series."""

import pytest

from panelcast.operators import daily, table_scope, windows
from panelcast.queries import features
from panelcast.sources.tables import read_history_and_horizon
from tests.comparing import assert_same_rows


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange ")


@pytest.mark.parametrize("ranged", [False, True])
def test_partitioned_daily_rows_match_unpartitioned(
    spark, odd_dir, monkeypatch, configure, ranged
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    monkeypatch.setattr(daily, "_PACKED_ROWS", 3000)
    inputs = read_history_and_horizon(spark, odd_dir)
    assert_same_rows(
        daily.partitioned_log_daily_rows(*inputs, ranged=ranged),
        daily.log_daily_rows(*inputs),
    )


def test_table_scope_windows_shuffle_once(spark, sample_dir, capsys, monkeypatch):
    counts, checkpoint = [], table_scope.checkpoint
    monkeypatch.setattr(
        table_scope,
        "checkpoint",
        lambda df: counts.append(count_shuffles(df, capsys)) or checkpoint(df),
    )
    assert count_shuffles(
        features.table_scope_windows(spark, sample_dir), capsys
    ) == 0 and counts == [1]


def test_range_partitions_are_merged_above_tail_size_limit(
    spark, sample_dir, monkeypatch
):
    inputs = read_history_and_horizon(spark, sample_dir)
    means = windows.rolling_means("sales", [9])
    expected = table_scope.add_table_scope_features(
        daily.log_daily_rows(*inputs), means
    )
    monkeypatch.setattr(table_scope, "MAX_TAIL_BYTES", 1)
    result = table_scope.add_table_scope_features(
        daily.partitioned_log_daily_rows(*inputs, ranged=True), means, in_ranges=True
    )
    assert result.rdd.getNumPartitions() == 1
    assert_same_rows(result, expected)


def test_validation_matrix_shuffles_once(spark, sample_dir, capsys):
    assert count_shuffles(features.validation_matrix(spark, sample_dir), capsys) == 1


def test_noisy_features_shuffle_once(spark, sample_dir, capsys):
    assert count_shuffles(features.noisy_features(spark, sample_dir), capsys) == 1
