from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql.functions import avg, count, pandas_udf, var_pop, year

from panelcast.operators import distributions, statistics
from panelcast.queries import sql_parts
from panelcast.queries.statistics import approx_distinct_series, approx_group_quantiles
from panelcast.sources.scratch import small_table
from tests.comparing import assert_close, run_sql, to_pandas
from tests.odd_tables import INF, NAN


def test_custom_reducers_receive_all_finite_values(spark, monkeypatch):
    monkeypatch.setattr(distributions, "_RUN", 7)
    monkeypatch.setattr(distributions, "_MAX_WINDOW_ROWS", 100)
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(0, 50, 999),
        "tied": rng.integers(-2, 3, 500) * 1.0,
        None: np.array([4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN, INF]
    ]

    @pandas_udf("double")
    def value_range(values: pd.Series) -> float:
        return values.max() - values.min()

    reducers = {
        "p37": (distributions.quantile(0.37), lambda x: np.quantile(x, 0.37)),
        "core": (
            distributions.trimmed_mean(25),
            lambda x: np.sort(x)[len(x) // 4 : len(x) - len(x) // 4].mean(),
        ),
        "variance": (distributions.from_aggregate(var_pop), np.var),
        "span": (distributions.from_aggregate(value_range), np.ptp),
        "levels": (
            distributions.Reducer(lambda values: values.reduce(count("*"))),
            lambda x: len(set(x)),
        ),
        "std": (np.std, np.std),
        "largest": (lambda sorted_values: sorted_values[-1], max),
    }
    df = small_table(spark, rows, "name string, x double")
    result = distributions.reduce_groups(
        df, ["name"], "x", {name: pair[0] for name, pair in reducers.items()}
    )
    actual = {row.name: row for row in result.collect()}
    assert actual.keys() == groups.keys()
    for group, values in groups.items():
        assert actual[group].n_values == len(values)
        for name, (_, reference_fn) in reducers.items():
            assert_close(actual[group][f"x_{name}"], reference_fn(values))


def test_python_reducers_receive_ordered_finite_values_per_group(spark):
    rows = [
        ("a", 3, 1.0),
        ("a", 1, 7.0),
        ("a", 2, NAN),
        ("a", 4, 4.0),
        (None, 1, 2.0),
        ("b", 1, None),
    ]
    functions = {
        "sorted": lambda x: x.sort(),
        "first": lambda x: x[0],
        "std": np.std,
        "nan": lambda _: NAN,
    }
    df = small_table(spark, rows, "key string, step int, x double")
    assert distributions.reduce_in_order(df, ["key"], ["step"], "x", functions).sort(
        "key"
    ).collect() == [
        (None, 1, None, 2, 0, None),
        ("a", 3, None, 7, 6**0.5, None),
        ("b", 0, None, None, None, None),
    ]


def test_cross_series_group_statistics_are_joined_to_every_row(spark):
    train_date = date(2016, 1, 1)
    holdout_date = date(2017, 1, 1)
    rows = [
        (1, 1, train_date, 1.0),
        (1, 2, train_date, 3.0),
        (1, 1, holdout_date, 99.0),
        (2, 1, holdout_date, 5.0),
    ]
    daily_df = small_table(
        spark, rows, "store bigint, item bigint, date date, sales double"
    )
    result = statistics.add_group_statistics(
        daily_df, ["store"], year("date") < 2017, {"mean": avg}
    )
    assert sorted(result.collect()) == sorted(
        (*row, 2.0 if row[0] == 1 else None) for row in rows
    )


def test_approximate_quantiles_have_bounded_rank_error(spark, odd_dir):
    query = """SELECT store, month(date) AS month, list(sales) AS sales FROM demand_history
        WHERE store IS NOT NULL AND date IS NOT NULL AND isfinite(sales) GROUP BY ALL"""
    groups = to_pandas(approx_group_quantiles(spark, odd_dir)).merge(
        run_sql(odd_dir, query).to_pandas(), how="outer"
    )
    for group in groups.itertuples():
        assert group.n_values == len(group.sales)
        for quantile, value in (
            (0.1, group.p10),
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            assert (group.sales < value).sum() <= (
                quantile + 0.002
            ) * group.n_values + 1
            assert (group.sales <= value).sum() >= (
                quantile - 0.002
            ) * group.n_values - 1


def test_small_distinct_counts_are_exact(spark, odd_dir):
    query = f"""SELECT period, count(*), count(DISTINCT (store, item)), count(DISTINCT store), count(DISTINCT item)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM demand_history
              WHERE {sql_parts.KEYS_NOT_NULL} AND isfinite(sales) AND sales > 0) GROUP BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(odd_dir, query).to_pylist()]
    assert sorted(approx_distinct_series(spark, odd_dir).collect()) == sorted(expected)


def test_large_distinct_counts_are_within_tolerance(spark):
    df = spark.range(400_000).selectExpr(
        "id % 150000 AS item", "make_date(2017, 1 + id div 200000, 1) AS date"
    )
    estimates = statistics.approximate_distinct_by_period(
        df, "date", {"n_items": ["item"]}
    ).collect()
    assert len(estimates) == 4
    assert all(abs(row.n_items / 150_000 - 1) < 0.03 for row in estimates)
