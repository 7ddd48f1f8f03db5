"""Lags, rolling means and medians, and exponentially weighted means of each series.

Offsets are in rows, not days; call `daily.fill_gaps` first to make the two equivalent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lag, last, lit, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from panelcast.functions.noise import normal_draw, row_hash
from panelcast.operators.smoothers import (
    ExponentialMean,
    RollingMean,
    RollingMedian,
    Smoother,
    smooth_series,
)
from panelcast.panel import SALES, Panel

# Unweighted means are built from block sums whose block sizes are powers of this number.
_BLOCK_SIZE_BASE = 4
# Pre-sorted series are buffered into one chunk until it reaches this many rows.
_CHUNK_ROWS = 15_000


@dataclass(frozen=True)
class Feature:
    """A feature column: the target lagged by `shift` rows and optionally smoothed."""

    name: str
    shift: int
    smoother: Smoother | None = None

    def __post_init__(self) -> None:
        if self.shift < 0:
            raise ValueError(f"a feature can't look ahead: {self}")


@dataclass(frozen=True)
class FeatureBundle:
    """Features packed into one array column, which Spark transfers much faster than dozens of scalar columns."""

    name: str
    features: Sequence[Feature]


def lags(target: str, offsets: Iterable[int]) -> list[Feature]:
    return [Feature(f"{target}_lag_{offset}", offset) for offset in offsets]


def rolling_means(
    target: str,
    window_sizes: Iterable[int],
    min_periods: int = 2,
    shift: int = 1,
    shape: str = "boxcar",
) -> list[Feature]:
    return [
        Feature(f"{target}_rmean_{n}", shift, RollingMean(n, min_periods, shape))
        for n in window_sizes
    ]


def rolling_medians(
    target: str, window_sizes: Iterable[int], min_periods: int = 2, shift: int = 1
) -> list[Feature]:
    return [
        Feature(f"{target}_rmed_{n}", shift, RollingMedian(n, min_periods))
        for n in window_sizes
    ]


def exponential_means(
    target: str, alphas: Iterable[float] = (0.9,), shifts: Sequence[int] = (1,)
) -> list[Feature]:
    """Return one feature per (alpha, shift) pair. Names encode 0.95 as `0p95`, since a dot would need quoting."""
    return [
        Feature(
            f"{target}_lag_{shift}_ewm_{str(alpha).replace('.', 'p')}",
            shift,
            ExponentialMean(alpha),
        )
        for alpha in alphas
        for shift in shifts
    ]


def names(features: Iterable[Feature | FeatureBundle]) -> list[str]:
    return [feature.name for feature in features]


def flatten_features(features: Iterable[Feature | FeatureBundle]) -> list[Feature]:
    return [
        feature
        for spec in features
        for feature in (spec.features if isinstance(spec, FeatureBundle) else [spec])
    ]


def add_features(
    daily_df: DataFrame,
    features: Sequence[Feature | FeatureBundle],
    panel: Panel = SALES,
    keep: Column | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Add any number of features to daily rows with at most one shuffle.

    Features are computed from all rows, but only rows matching `keep` are returned. Set `arranged` if each series is
    already contiguous and sorted by date within one partition. This skips both the shuffle and the sort.
    """
    if arranged:
        return _add_features_without_shuffle(daily_df, features, panel, keep)
    if all(
        _is_spark_native(feature.smoother) for feature in flatten_features(features)
    ):
        result = _with_spark_windows(daily_df, features, panel)
        return result if keep is None else result.where(keep)
    return _with_arrow_windows(daily_df, features, panel, keep)


def with_feature_values(
    batches: Iterator[pa.RecordBatch],
    features: Sequence[Feature],
    panel: Panel,
    step: int = 1,
) -> Iterator[tuple[pa.Table, dict[Feature, np.ndarray]]]:
    """Yield the `_keep` rows of a pre-sorted partition in chunks, with each feature's values (NaN if missing).

    Within a series, rows that are `step` apart are adjacent in the output.
    """
    smoothers = {feature.smoother for feature in features}
    shifts = {feature.shift for feature in features}
    for chunk, starts in _rebatch_by_series(batches, panel.keys):
        indices = np.flatnonzero(chunk["_keep"].fill_null(False).to_numpy())
        if not len(indices):
            continue
        series_start = starts[np.searchsorted(starts, indices, "right") - 1]
        if step > 1:
            indices = indices[
                np.lexsort(((indices - series_start) % step, series_start))
            ]
        series = np.split(chunk[panel.target].to_numpy().astype(float), starts[1:])
        # Shifts past the start of a series map to index -1, the trailing NaN sentinel.
        smoothed = {
            smoother: np.concatenate([*smooth_series(smoother, series), [np.nan]])
            for smoother in smoothers
        }
        lag_indices = {
            shift: np.where(indices - shift >= series_start, indices - shift, -1)
            for shift in shifts
        }
        yield chunk.take(indices), {
            feature: smoothed[feature.smoother].take(lag_indices[feature.shift])
            for feature in features
        }


def add_noise(
    df: DataFrame,
    features: Sequence[Feature | FeatureBundle],
    stddev: float,
    seed: int,
    panel: Panel = SALES,
) -> DataFrame:
    """Add independent Gaussian noise to each feature value. The noise is deterministic for a given seed."""
    if not stddev or not features:
        return df

    def with_noise(spec: Feature | FeatureBundle) -> Column:
        if isinstance(spec, Feature):
            return col(spec.name) + normal_draw("_bits", spec.name, stddev)
        draws = [normal_draw("_bits", name, stddev) for name in names(spec.features)]
        return array(*[get(spec.name, i) + draw for i, draw in enumerate(draws)])

    hashed_df = df.withColumn("_bits", row_hash(panel.row_key, seed))
    return hashed_df.withColumns(
        {spec.name: with_noise(spec) for spec in features}
    ).drop("_bits")


def last_known(panel: Panel = SALES) -> Column:
    """Forward-fill the target with the series' latest non-null value on or before each row's date."""
    return last(panel.target, ignorenulls=True).over(
        panel.window().rowsBetween(Window.unboundedPreceding, 0)
    )


def schema_with_features(
    df: DataFrame, features: Iterable[Feature | FeatureBundle]
) -> StructType:
    """Return the schema of `df` with a field appended for each feature or bundle."""
    fields = [StructField(field.name, field.dataType) for field in df.schema]
    for spec in features:
        fields.append(
            StructField(
                spec.name,
                (
                    ArrayType(DoubleType())
                    if isinstance(spec, FeatureBundle)
                    else DoubleType()
                ),
            )
        )
    return StructType(fields)


def to_arrow(
    spec: Feature | FeatureBundle, get_values: Callable[[Feature], np.ndarray]
) -> pa.Array:
    """Build the Arrow array for a feature or bundle, converting NaN to null."""
    if isinstance(spec, Feature):
        return pa.array(get_values(spec), from_pandas=True)
    matrix = np.stack([get_values(feature) for feature in spec.features]).T
    offsets = np.arange(0, matrix.size + 1, len(spec.features), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def row_interleave_step(features: Iterable[Feature | FeatureBundle]) -> int:
    """Return the row stride at which values repeat across shifts, e.g. 7 if the shifts are whole weeks apart.

    Rows that far apart share most of their values. Stored adjacently, they compress much better than in date order,
    where the repeats fall outside the match window of the fast codecs used for Parquet files and shuffles.
    """
    base_shifts: dict[Smoother | None, int] = {}
    return (
        math.gcd(
            *(
                f.shift - base_shifts.setdefault(f.smoother, f.shift)
                for f in flatten_features(features)
            )
        )
        or 1
    )


def _is_spark_native(smoother: Smoother | None) -> bool:
    return smoother is None or (
        isinstance(smoother, RollingMean) and smoother.shape == "boxcar"
    )


def _with_spark_windows(
    daily_df: DataFrame, features: Sequence[Feature | FeatureBundle], panel: Panel
) -> DataFrame:
    """Add lags and unweighted rolling means using Spark window functions and a single sort.

    A sliding frame would be summed again for every row. Instead, each row gets trailing block sums over 4, 16, 64, ...
    rows, each built from four blocks of the previous size, and a window sum adds up a few consecutive blocks. Sums are
    never subtracted, so a very large value causes no precision loss once it leaves the window.
    """
    series_window = panel.window()
    target_col = col(panel.target)
    max_window = max(
        (
            feature.smoother.window
            for feature in flatten_features(features)
            if feature.smoother
        ),
        default=0,
    )
    block_sizes = [1]
    while block_sizes[-1] * _BLOCK_SIZE_BASE < max_window:
        block_sizes.append(block_sizes[-1] * _BLOCK_SIZE_BASE)

    def lag_or_zero(col_name: str, offset: int) -> Column:
        return lag(col_name, offset, 0).over(series_window) if offset else col(col_name)

    def sum_blocks(size: int, shift: int, available_sizes: Sequence[int]) -> Column:
        block_sums = []
        for block_size in reversed(available_sizes):
            n_blocks, size = divmod(size, block_size)
            block_sums += [
                lag_or_zero(f"_sum_{block_size}", shift + block_size * i)
                for i in range(n_blocks)
            ]
            shift += block_size * n_blocks
        return sum(block_sums[1:], block_sums[0])

    def build_column(spec: Feature | FeatureBundle) -> Column:
        if isinstance(spec, FeatureBundle):
            return array(*map(build_column, spec.features))
        if spec.smoother is None:
            return lag(target_col, spec.shift).over(series_window)
        size, shift = spec.smoother.window, spec.shift
        count = lag_or_zero("_count", shift) - lag_or_zero("_count", shift + size)
        return when(
            count >= spec.smoother.min_periods,
            sum_blocks(size, shift, block_sizes) / count,
        )

    df = daily_df
    if max_window:
        cumulative = series_window.rowsBetween(Window.unboundedPreceding, 0)
        df = df.withColumns(
            {
                "_sum_1": coalesce(target_col, lit(0.0)),
                "_count": F.count(target_col).over(cumulative),
            }
        )
        for prev_size, block_size in pairwise(block_sizes):
            df = df.withColumn(
                f"_sum_{block_size}", sum_blocks(block_size, 0, [prev_size])
            )
    return df.select(
        *daily_df.columns, *[build_column(spec).alias(spec.name) for spec in features]
    )


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch pre-sorted rows at series boundaries, yielding each chunk with the start index of each series."""

    def find_series_starts(table: pa.Table) -> np.ndarray:
        is_first = np.arange(table.num_rows) == 0
        for key in keys:
            is_first[1:] |= (
                pc.not_equal(table[key][1:], table[key][:-1])
                .fill_null(False)
                .to_numpy()
            )
            is_first[1:] |= np.diff(table[key].is_null().to_numpy())
        return np.flatnonzero(is_first)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            table = pa.Table.from_batches(buffer)
            starts = find_series_starts(table)
            if starts[-1]:
                yield table.slice(0, starts[-1]), starts[:-1]
                buffer = table.slice(starts[-1]).to_batches()
    if any(map(len, buffer)):
        table = pa.Table.from_batches(buffer)
        yield table, find_series_starts(table)


def _add_features_without_shuffle(
    arranged: DataFrame,
    features: Sequence[Feature | FeatureBundle],
    panel: Panel,
    keep: Column | None,
) -> DataFrame:
    schema = schema_with_features(arranged, features)
    input_cols = arranged.columns
    column_names = schema.names
    step = row_interleave_step(features)

    def append_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, values in with_feature_values(
            batches, flatten_features(features), panel, step
        ):
            feature_arrays = [to_arrow(spec, values.get) for spec in features]
            yield from pa.table(
                chunk.select(input_cols).columns + feature_arrays, names=column_names
            ).combine_chunks().to_batches()

    return arranged.withColumn("_keep", lit(True) if keep is None else keep).mapInArrow(
        append_features, schema
    )


def _with_arrow_windows(
    daily_df: DataFrame,
    features: Sequence[Feature | FeatureBundle],
    panel: Panel,
    keep: Column | None,
) -> DataFrame:
    """Add features with a vectorised per-series UDF, supporting the weighted and recursive windows that Spark lacks.

    Within a series, shifting and smoothing commute, so each smoother runs once for all its shifts. Output rows are
    interleaved by `row_interleave_step`.
    """
    schema = schema_with_features(daily_df, features)
    input_cols = daily_df.columns
    column_names = schema.names
    smoothers = {feature.smoother for feature in flatten_features(features)}
    has_filter = keep is not None
    step = row_interleave_step(features)

    def append_features(series: pa.Table) -> pa.Table:
        series = series.sort_by(panel.time)
        size, indices = series.num_rows, np.arange(series.num_rows)
        values = series[panel.target].to_numpy().astype(float)
        padding = np.full(size, np.nan)
        padded = {
            smoother: np.concatenate(
                [padding, smoother(values) if smoother else values]
            )
            for smoother in smoothers
        }
        if has_filter:
            indices = np.flatnonzero(series["_keep"].fill_null(False).to_numpy())
        indices = indices[np.argsort(indices % step, kind="stable")]
        series = series.select(input_cols).take(indices)

        def get_shifted_values(feature: Feature) -> np.ndarray:
            return padded[feature.smoother][max(size - feature.shift, 0) :][indices]

        return pa.table(
            series.columns + [to_arrow(spec, get_shifted_values) for spec in features],
            names=column_names,
        )

    flagged_df = daily_df.withColumn("_keep", keep) if has_filter else daily_df
    return flagged_df.groupBy(*panel.keys).applyInArrow(append_features, schema)
