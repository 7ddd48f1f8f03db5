from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from panelcast.functions.metrics import Metric
from panelcast.operators import accuracy
from panelcast.queries.accuracy import QUARTERLY_ACCURACY_SQL, smape_confidence_interval
from panelcast.sources.scratch import small_table
from tests.comparing import assert_same_rows, run_sql

PAIRS_SCHEMA = "source string, store bigint, item bigint, date date, predicted double, actual double"


def make_pairs(spark, pairs_by_source):
    rows = [
        (source, 1, 1, date(2017, 1, 1) + timedelta(offset), *pair)
        for source, pairs in pairs_by_source.items()
        for offset, pair in enumerate(pairs)
    ]
    return small_table(spark, rows, PAIRS_SCHEMA)


def test_custom_metrics_respect_higher_is_better(spark):
    pairs = make_pairs(
        spark,
        {
            "steady": [(4, 5), (6, 5)],
            "lucky": [(5, 5), (50, 5)],
            "twin": [(6, 5), (4, 5)],
        },
    )
    metrics = [
        Metric(
            "hits",
            lambda predicted, actual: count_if(predicted == actual),
            higher_is_better=True,
        ),
        Metric(
            "worst miss", lambda predicted, actual: F.max(F.abs(predicted - actual))
        ),
    ]
    best = (
        accuracy.compare_sources(pairs, metrics)
        .filter("is_best")
        .select("metric", "source")
    )
    assert sorted(best.collect()) == [
        ("hits", "lucky"),
        ("worst miss", "steady"),
        ("worst miss", "twin"),
    ]


@pytest.mark.parametrize("block_size", [10_000, 150])
def test_bootstrap_matches_normal_interval_and_is_deterministic(spark, block_size):
    predicted, actual = np.random.default_rng(0).gamma(2, 5, (2, 2000))
    pairs = make_pairs(spark, {"plan": zip(predicted, actual, strict=True)})
    interval = accuracy.bootstrap_smape(pairs, block_size=block_size).first()
    smape_terms = 200 * abs(predicted - actual) / (predicted + actual)
    std_error = smape_terms.std(ddof=1) / len(smape_terms) ** 0.5
    assert interval.low == pytest.approx(
        smape_terms.mean() - 1.96 * std_error, abs=std_error / 2
    )
    assert interval.high == pytest.approx(
        smape_terms.mean() + 1.96 * std_error, abs=std_error / 2
    )
    assert accuracy.bootstrap_smape(
        pairs.repartition(3), block_size=block_size
    ).first() == pytest.approx(interval)


def test_returns_interval_for_every_source_with_pairs(spark, odd_dir):
    intervals = smape_confidence_interval(spark, odd_dir).toArrow()
    query = f"""SELECT source, sum(n_pairs)::BIGINT AS n_pairs, sum(smape * n_pairs) / sum(n_pairs) AS smape
        FROM ({QUARTERLY_ACCURACY_SQL}) WHERE n_pairs > 0 GROUP BY source"""
    assert_same_rows(
        intervals.select(["source", "n_pairs", "smape"]), run_sql(odd_dir, query)
    )
    assert all(
        0 <= row["low"] <= row["smape"] <= row["high"] <= 200
        for row in intervals.to_pylist()
    )
