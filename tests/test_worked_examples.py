"""Small test cases with hand-calculated results. All CSV lines, including the malformed ones, are synthetic."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col
from panelcast.models.smoothing import select_best_candidates
from panelcast.operators import accuracy, daily, profiling
from panelcast.plans.scoring import StoredModel
from panelcast.sources import raw_lines
from panelcast.sources.scratch import small_table
from panelcast.sources.tables import SCHEMAS

MONDAY = date(2017, 1, 2)
SATURDAY = date(2017, 1, 7)
APRIL = date(2017, 4, 3)


@pytest.fixture
def table(spark):
    return lambda name, rows: small_table(spark, rows, SCHEMAS[name])


@pytest.fixture
def series(table):
    """Return a factory that builds a single-series history from a mapping of date to log sales."""
    return lambda log_sales: table(
        "demand_history", [(day, 1, 1, math.expm1(y)) for day, y in log_sales.items()]
    )


@pytest.fixture
def lines(table):
    def make_lines(*texts, kind="train"):
        return table(
            "input_lines",
            [
                (n, "a.csv", kind, n, text)
                for n, text in enumerate(["header", *texts], 1)
            ],
        )

    return make_lines


@pytest.fixture
def model(table):
    """Return a model predicting log sales of 2 on weekdays and 3 on weekends, plus 1 if sales_lag_1 exceeds 1.5."""
    nodes = [
        (1, 1, "dayofweek", 4.5, 3, 2.25),
        (1, 2, None, None, None, 2),
        (1, 3, None, None, None, 3),
    ]
    nodes += [(2, 1, "sales_lag_1", 1.5, 1, 0), (2, 3, None, None, None, 1)]
    return StoredModel(table("model_nodes", nodes))


def assert_rows(df, expected):
    assert [tuple(row) for row in df.sort(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_single_nonconforming_value_widens_inferred_type(lines):
    result_df = raw_lines.infer_types(
        lines('2017-01-01,"1",2,NA', "2017-02-30, -3 ,2.5,", "too,few")
    )
    expected = [
        (1, 0, 2, "string", 1),
        (2, 0, 2, "bigint", 0),
        (3, 0, 2, "double", 0),
        (4, 2, 0, None, 0),
    ]
    assert_rows(result_df.drop("file_name"), expected)


def test_invalid_line_reports_first_failed_check(lines):
    input_df = lines(
        "2017-01-01,1,2,NA",
        " \r",
        "x,y,z",
        "2017-02-29,x,2,y",
        "2016-02-29,-1,2,y",
        "2016-02-29,1,2,inf",
    )
    invalid_df = raw_lines.select_invalid_lines(
        raw_lines.parse_lines(input_df.union(lines("x", kind="Train")))
    )
    expected = [
        (2, "bad_kind"),
        (4, "field_count"),
        (5, "bad_date"),
        (6, "bad_key"),
        (7, "bad_sales"),
    ]
    assert_rows(invalid_df.select("line_no", "reason"), expected)


def test_blend_weights_sources_by_holdout_error(table):
    holdout_rows = [("exact", MONDAY, 1, 1, 10), ("off by 2", MONDAY, 1, 1, 12)]
    future_rows = [
        ("exact", APRIL, 1, 1, 30),
        ("off by 2", APRIL, 1, 1, 60),
        ("untested", APRIL, 1, 1, 999),
    ]
    history_df = table("demand_history", [(MONDAY, 1, 1, 10)])
    blended_df = accuracy.blend(
        table("planner_forecasts", holdout_rows + future_rows), history_df, "store"
    )
    assert_rows(
        blended_df.select("n_sources", "blended"), [(2, (30 + 60 / 5) / (1 + 1 / 5))]
    )


def test_aggregates_errors_by_store(spark):
    rows = [("plan", 1, 3, 1), ("plan", 1, 0, 0), ("plan", 2, 2, 8)]
    predictions_df = small_table(
        spark, rows, "source string, store int, predicted double, actual double"
    )
    result_df = accuracy.error_by_dimension(predictions_df, {"store": col("store")})
    expected = [(1, 2, 50, 1, 25), (2, 1, 120, -6, 75)]
    assert_rows(
        result_df.select("level", "n_pairs", "smape", "bias", "error_pct"), expected
    )


def test_selects_ewm_candidate_with_lowest_holdout_mae(series):
    history_df = series(
        {
            date(2016, 12, 29) + timedelta(step): y
            for step, y in enumerate([1, 4, 9, 3.2])
        }
    )
    result_df = select_best_candidates(
        daily.log_daily_rows(history_df), (0.9, 0.5), (1, 2, 7)
    )
    assert_rows(
        result_df.select("n_holdout", "alpha", "shift", "mae"),
        [(1, 0.5, 2, 3.2 - (4 + 1 / 2) / 1.5)],
    )


def test_counts_data_quality_issues_per_store(table):
    rows = [(MONDAY, 1, 1, sales) for sales in (5, 5, 6, math.nan)]
    rows += [
        (SATURDAY, 1, 1, -1),
        (None, 1, 1, None),
        (MONDAY, None, 1, 2),
        (MONDAY, None, 1, 3),
    ]
    result_df = profiling.count_quality_issues(table("demand_history", rows), "store")
    assert_rows(result_df, [(None, 2, 2, 0, 0, 0, 0), (1, 6, 1, 2, 1, 3, 1)])


def test_stored_model_learning_curve_and_feature_importance(model, series):
    df = daily.log_daily_rows(series({MONDAY: 2, SATURDAY: 4}))
    saturday_smape = 200 * (math.e**4 - math.e**3) / (math.e**4 + math.e**3 - 2)
    assert_rows(model.curve(df), [(1, 0.5, saturday_smape / 2), (2, 0, 0)])
    assert_rows(
        model.importance(df),
        [("dayofweek", 1, 75, 0, 0.5), ("sales_lag_1", 1, 25, 0, 0.5)],
    )


def test_explain_decomposes_forecast_into_base_value_and_contributions(
    model, series, table
):
    df = daily.log_daily_rows(
        series({MONDAY: 2}),
        table("demand_horizon", [(0, SATURDAY, 1, 1), (1, APRIL, 1, 1)]),
    )
    expected = [
        (0, "dayofweek", 1, 0.75, 2.25, math.expm1(4)),
        (0, "sales_lag_1", 1, 1, 2.25, math.expm1(4)),
        (1, "dayofweek", 1, -0.25, 2.25, math.expm1(2)),
        (1, "sales_lag_1", 0, 0, 2.25, math.expm1(2)),
    ]
    assert_rows(model.explain(df), expected)
