"""Compute exact, user-defined statistics over groups of any size.

A `Reducer` receives every group's values as a distributed frequency table, so a skewed group, such as a store with
a third of all sales, never has to fit in one task. It takes a `Distribution` and returns one row per group,
typically through `Distribution.reduce` or `Distribution.reduce_ranked`:

    @Reducer
    def count_zero_days(values):
        return values.reduce(F.sum(F.when(F.col("value") == 0, F.col("n"))))

A function of a NumPy array, such as `np.std`, also works. It can't be distributed, so each group must fit in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelcast.functions.values import finite_or_null
from panelcast.operators.ordering import spread
from panelcast.sources.scratch import checkpoint

# If a group has more distinct values than this, values are bucketed into bands and ranked in one window per band.
_MAX_WINDOW_ROWS = 1_000_000
_BANDS_PER_FACTOR_OF_E = 256
# Maximum run length when expanding a value's count back into individual rows.
_RUN = 100_000


@dataclass(frozen=True)
class Distribution:
    """A frequency table: `counts` holds the count `n` of each `value` per `group`, at most `longest` rows per group."""

    counts: DataFrame
    longest: int

    def reduce(self, aggregate: Column) -> DataFrame:
        """Compute each group's `result` from an aggregate expression over `value` and `n`."""
        return self.counts.groupBy("group").agg(aggregate.alias("result"))

    def reduce_ranked(self, aggregate: Column) -> DataFrame:
        """Like `reduce`, but also expose `below` (the group's count of smaller values) and `size` (its total count)."""
        return self._ranked().groupBy("group").agg(aggregate.alias("result"))

    def relative_to(self, results: DataFrame, value: Column) -> Distribution:
        """Return the distribution of an expression over `value` and the group's `result` from another reducer."""
        joined = self.counts.join(results, "group")
        counts = joined.groupBy("group", value.alias("value")).agg(
            F.sum("n").alias("n")
        )
        return Distribution(checkpoint(counts), self.longest)

    def _ranked(self) -> DataFrame:
        def count_below(order_by: str, *partition_by: str) -> Column:
            return F.sum("n").over(
                Window.partitionBy("group", *partition_by).orderBy(order_by)
            ) - col("n")

        group_size = F.sum("n").over(Window.partitionBy("group"))
        if self.longest <= _MAX_WINDOW_ROWS:
            return self.counts.withColumns(
                {"below": count_below("value"), "size": group_size}
            )
        band = floor(signum("value") * log1p(F.abs("value")) * _BANDS_PER_FACTOR_OF_E)
        banded = self.counts.withColumn("band", band)
        band_counts = banded.groupBy("group", "band").agg(F.sum("n").alias("n"))
        offsets = band_counts.select(
            "group",
            "band",
            count_below("band").alias("start"),
            group_size.alias("size"),
        )
        return banded.join(offsets, ["group", "band"]).withColumn(
            "below", col("start") + count_below("value", "band")
        )


@dataclass(frozen=True)
class Reducer:
    """A statistic computed in Spark from a `Distribution`."""

    compute: Callable[[Distribution], DataFrame]

    def __call__(self, values: Distribution) -> DataFrame:
        return self.compute(values)


ArrayReducer = Callable[[np.ndarray], float | None]


def reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    reducers: Mapping[str, Reducer | ArrayReducer],
) -> DataFrame:
    """Return `n_values` and a `{target}_{name}` column per reducer for each group that has finite values.

    An `ArrayReducer` receives the group's values in ascending order.
    """
    counts = (
        df.where(finite_or_null(target).isNotNull())
        .groupBy(*by, target)
        .agg(count("*").alias("n"))
    )
    counts = checkpoint(
        counts.select(struct(*by).alias("group"), col(target).alias("value"), "n")
    )
    (max_distinct,) = counts.groupBy("group").count().agg(F.max("count")).first()
    values = Distribution(counts, max_distinct or 0)
    result = values.reduce(F.sum("n")).withColumnRenamed("result", "n_values")
    for name, reducer in reducers.items():
        reduced = (
            reducer(values)
            if isinstance(reducer, Reducer)
            else _apply_to_groups(reducer, values)
        )
        result = result.join(
            reduced.withColumnRenamed("result", f"{target}_{name}"), "group", "left"
        )
    return result.select("group.*", *result.columns[1:])


def reduce_in_order(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    target: str,
    reducers: Mapping[str, ArrayReducer],
) -> DataFrame:
    """Reduce each group's finite values to `n_values` and a `{target}_{name}` column per reducer.

    Values are passed as an array sorted by `order_by`, so each group must fit in a task, as a daily series does.
    Groups with no finite values are kept, with null results. NaN and None results become null.
    """
    columns = [f"{target}_{name}" for name in reducers]

    @arrow_udf(", ".join(f"`{column}` double" for column in columns))
    def reduce_udf(groups: pa.Array) -> pa.Array:
        arrays = [group.values.to_numpy() for group in groups]
        return pa.StructArray.from_arrays(
            [_apply_to_arrays(reducer, arrays) for reducer in reducers.values()],
            columns,
        )

    value = finite_or_null(target).cast("double")
    entries = sort_array(
        collect_list(when(value.isNotNull(), struct(*order_by, value.alias("_value"))))
    )
    # Partial aggregation into lists doesn't reduce the shuffle size, so repartition the raw rows first.
    groups = spread(df, *by).groupBy(*by).agg(entries["_value"].alias("_values"))
    result = groups.select(
        *by,
        size("_values").cast("bigint").alias("n_values"),
        reduce_udf("_values").alias("_all"),
    )
    return result.select(*by, "n_values", "_all.*")


def quantile(probability: float) -> Reducer:
    """Return a reducer for the exact quantile, linearly interpolated between the two nearest values."""

    @Reducer
    def reducer(values: Distribution) -> DataFrame:
        rank = (col("size") - 1) * probability
        lower = _value_at_rank(floor(rank))
        upper = _value_at_rank(ceil(rank))
        fraction = F.max(rank - floor(rank))
        return values.reduce_ranked(lower * (1 - fraction) + upper * fraction)

    return reducer


median = quantile(0.5)


def trimmed_mean(percent: int) -> Reducer:
    """Return a reducer for the mean after trimming `percent` of the values from each tail, rounding the count down."""

    @Reducer
    def reducer(values: Distribution) -> DataFrame:
        n_trimmed = expr(f"size * {percent:d} div 100")
        end_rank = least(col("below") + col("n"), col("size") - n_trimmed)
        n_retained = greatest(end_rank - greatest("below", n_trimmed), lit(0))
        return values.reduce_ranked(
            try_divide(F.sum(col("value") * n_retained), F.sum(n_retained))
        )

    return reducer


@Reducer
def median_deviation(values: Distribution) -> DataFrame:
    """Compute the median absolute deviation (MAD)."""
    return median(
        values.relative_to(median(values), F.abs(col("value") - col("result")))
    )


@Reducer
def mode(values: Distribution) -> DataFrame:
    """Return the most frequent value, choosing the smallest on a tie."""
    return values.reduce(max_by("value", struct("n", -col("value"))))


def from_aggregate(aggregate: Callable[[Column], Column]) -> Reducer:
    """Build a reducer from any Spark aggregate function over the raw values, such as `F.skewness`."""

    @Reducer
    def reducer(values: Distribution) -> DataFrame:
        run_starts = sequence(lit(0), col("n") - 1, lit(_RUN))
        runs = values.counts.withColumn("start", explode(run_starts)).repartition(
            "group", "value", "start"
        )
        run_length = least(col("n") - col("start"), lit(_RUN)).cast("int")
        exploded = runs.select(
            "group", explode(array_repeat("value", run_length)).alias("value")
        )
        return exploded.groupBy("group").agg(aggregate(col("value")).alias("result"))

    return reducer


def _apply_to_groups(reducer: ArrayReducer, values: Distribution) -> DataFrame:
    """Apply `reducer` to each group. Only the frequency table is shuffled; values are expanded inside the UDF."""

    @arrow_udf("double")
    def reduce_udf(groups: pa.Array) -> pa.Array:
        return _apply_to_arrays(
            reducer,
            (np.repeat(*map(np.asarray, group.values.flatten())) for group in groups),
        )

    return values.reduce(reduce_udf(sort_array(collect_list(struct("value", "n")))))


def _apply_to_arrays(reducer: ArrayReducer, arrays: Iterable[np.ndarray]) -> pa.Array:
    """Apply `reducer` to a copy of each non-empty array, so it can safely mutate its input."""
    results = [reducer(values.copy()) if len(values) else None for values in arrays]
    return pa.array(np.array(results, float), from_pandas=True)


def _value_at_rank(rank: Column) -> Column:
    return F.max(
        when(rank.between(col("below"), col("below") + col("n") - 1), col("value"))
    )
