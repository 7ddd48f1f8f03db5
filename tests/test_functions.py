from datetime import date

import pytest
from pyspark.sql.functions import log1p

from panelcast.functions import metrics
from panelcast.functions.dates import calendar_columns, week_start
from panelcast.functions.values import finite_or_null, nan_to_null, to_log, to_units
from panelcast.operators import daily
from panelcast.panel import SPLIT, Holdout
from panelcast.sources.scratch import small_table
from tests.odd_tables import INF, NAN


def test_calendar_columns_at_month_and_iso_year_boundaries(spark):
    expected = [
        (date(2016, 1, 1), 1, 1, 4, 1, 2016, 53, 1, 0),
        (date(2016, 2, 28), 28, 59, 6, 2, 2016, 8, 0, 0),
        (date(2016, 2, 29), 29, 60, 0, 2, 2016, 9, 0, 1),
        (date(2016, 12, 31), 31, 366, 5, 12, 2016, 52, 0, 1),
        (date(2018, 12, 31), 31, 365, 0, 12, 2018, 1, 0, 1),
        (None,) * 9,
    ]
    df = small_table(spark, [row[:1] for row in expected], "date date")
    assert df.withColumns(calendar_columns("date")).collect() == expected


def test_weeks_start_on_monday(spark):
    df = small_table(spark, [(date(2017, 1, 1),), (date(2017, 1, 2),)], "date date")
    assert df.select(week_start("date")).collect() == [
        (date(2016, 12, 26),),
        (date(2017, 1, 2),),
    ]


def test_non_finite_and_invalid_log_inputs_become_null(spark):
    df = small_table(spark, zip([0.0, -0.5, -1.0, NAN, INF, -INF, None]), "x double")
    rows = df.select(
        finite_or_null("x"), nan_to_null("x"), to_units(to_log("x"))
    ).collect()
    assert list(zip(*rows, strict=True)) == [
        (0.0, -0.5, -1.0, None, None, None, None),
        (0.0, -0.5, -1.0, None, INF, -INF, None),
        (0.0, -0.5, None, None, None, None, None),
    ]


def test_metrics_include_zero_pairs_and_skip_nulls(spark):
    rows = [(0.0, 0.0), (0.0, 5.0), (3.0, 1.0), (2.0, 2.0), (None, 9.0), (9.0, None)]
    df = small_table(spark, rows, "p double, a double")
    metric_fns = [
        metrics.SMAPE,
        metrics.MAE,
        metrics.BIAS,
        metrics.RMSE,
        metrics.WAPE,
        metrics.R2,
    ]
    result = df.agg(
        *[metric("p", "a") for metric in metric_fns],
        metrics.SMAPE("a", "p"),
        metrics.SMAPE_FROM_LOG(log1p("p"), log1p("a")),
    )
    assert list(result.first()) == pytest.approx(
        [75, 1.75, -0.75, 7.25**0.5, 87.5, 1 - 29 / 14, 75, 75]
    )


def test_metrics_with_zero_denominator_are_null(spark):
    df = small_table(spark, [(1.0, 0.0), (2.0, 0.0)], "p double, a double")
    assert df.agg(metrics.WAPE("p", "a"), metrics.R2("p", "a")).first() == (None, None)


@pytest.mark.parametrize(
    ("holdout", "labels"),
    [
        (Holdout(), ["train", "val", "val", "no_train", "train", "train"]),
        (
            Holdout.from_origin(date(2017, 3, 31), date(2017, 4, 1)),
            ["train", "train", "val", "val", "no_train", "train"],
        ),
    ],
)
def test_assign_splits_uses_holdout_dates(spark, holdout, labels):
    dates = [
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2017, 3, 31),
        date(2017, 4, 1),
        date(2018, 1, 1),
        None,
    ]
    tagged_df = daily.tag_origin(small_table(spark, zip(dates), "date date"), "train")
    assert [
        row[SPLIT] for row in daily.assign_splits(tagged_df, holdout).collect()
    ] == labels


def test_holdout_rejects_out_of_order_dates():
    with pytest.raises(ValueError, match="order"):
        Holdout(start=date(2017, 4, 1))
