"""Window features that are shifted within each series but smoothed over the whole sorted table.

This matches `groupby(keys).shift(k).rolling(n)` in pandas, where windows at the start of a series include
the end of the previous series. It exists for compatibility with models tuned on such features.

The table is range-partitioned and sorted, and partitions are smoothed in parallel. Lookback is bounded, so each
partition needs only a short tail of the preceding values. The first pass collects the tails and the second smooths.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number, spark_partition_id

from panelcast.operators.windows import (
    FeatureBundle,
    Feature,
    row_interleave_step,
    schema_with_features,
    to_arrow,
    flatten_features,
)
from panelcast.panel import SALES, Panel
from panelcast.sources.scratch import checkpoint

# The tails of all partitions are broadcast. If they could exceed this size, fewer partitions are used.
MAX_TAIL_BYTES = 128 * 2**20

Tails = dict[int, np.ndarray]


def add_table_scope_features(
    daily_df: DataFrame,
    features: Sequence[Feature | FeatureBundle],
    panel: Panel = SALES,
    in_ranges: bool = False,
) -> DataFrame:
    """Add the features to daily rows, smoothing across series boundaries.

    Output rows are interleaved by `row_interleave_step`. Set `in_ranges` if Spark has just range-partitioned the
    input by series key. This skips the shuffle unless there are too many partitions.
    """
    spark = daily_df.sparkSession
    lookbacks: dict[int, int] = {}
    for feature in flatten_features(features):
        lookbacks[feature.shift] = max(
            lookbacks.get(feature.shift, 1),
            feature.smoother.memory if feature.smoother else 1,
        )
    bytes_per_partition = 2 * 8 * max(sum(lookbacks.values()), 1)
    max_partitions = max(MAX_TAIL_BYTES // bytes_per_partition, 1)

    def index_and_checkpoint(df: DataFrame) -> DataFrame:
        # Range boundaries are sampled. Checkpoint so that both passes, and any retry, see the same partitions.
        sorted_df = df.withColumn(
            "_row", row_number().over(panel.window())
        ).sortWithinPartitions(*panel.row_key)
        return checkpoint(sorted_df.withColumn("_range", spark_partition_id()))

    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max_partitions
    )
    ranged = index_and_checkpoint(
        daily_df
        if in_ranges
        else daily_df.repartitionByRange(n_partitions, *panel.keys)
    )
    if ranged.rdd.getNumPartitions() > max_partitions:
        ranged = index_and_checkpoint(
            ranged.drop("_row", "_range").repartitionByRange(
                max_partitions, *panel.keys
            )
        )
    broadcast_tails = spark.sparkContext.broadcast(
        _preceding_tails_by_partition(ranged, lookbacks, panel.target)
    )
    schema = schema_with_features(daily_df, features)
    column_names = schema.names
    step = row_interleave_step(features)

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tails = None
        for batch, shifted in _with_shifted_target(batches, lookbacks, panel.target):
            tails = tails or broadcast_tails.value[batch["_range"][0].as_py()]
            values = {
                shift: np.concatenate([tails[shift], shifted[shift]])
                for shift in lookbacks
            }
            row_num = batch["_row"].to_numpy()
            order = np.lexsort((row_num % step, np.cumsum(row_num == 1)))
            feature_arrays = [
                to_arrow(spec, partial(_compute_trailing_feature_values, values, order))
                for spec in features
            ]
            passthrough = batch.drop_columns(["_row", "_range"]).take(order)
            yield pa.record_batch(
                passthrough.columns + feature_arrays, names=column_names
            )
            tails = {
                shift: _tail(values[shift], lookbacks[shift]) for shift in lookbacks
            }

    return ranged.mapInArrow(smooth_partition, schema)


def _preceding_tails_by_partition(
    ranged: DataFrame, lookbacks: Mapping[int, int], target: str
) -> dict[int, Tails]:
    """For each partition and shift, return the tail of the values in all preceding partitions."""

    def compute_partition_tails(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = None
        tails = dict.fromkeys(lookbacks, np.empty(0))
        for batch, shifted in _with_shifted_target(batches, lookbacks, target):
            partition_id = batch["_range"][0].as_py()
            tails = _extend_tails(tails, shifted, lookbacks)
        if partition_id is not None:
            tails_array = pa.array(
                [list(tails.values())], pa.list_(pa.list_(pa.float64()))
            )
            yield pa.record_batch({"number": [partition_id], "tails": tails_array})

    tails_df = ranged.select(target, "_row", "_range").mapInArrow(
        compute_partition_tails, "number bigint, tails array<array<double>>"
    )
    preceding_tails, tails = {}, dict.fromkeys(lookbacks, np.empty(0))
    for partition_id, partition_tails in sorted(tails_df.collect()):
        preceding_tails[partition_id] = tails
        tails = _extend_tails(
            tails, dict(zip(lookbacks, partition_tails, strict=True)), lookbacks
        )
    return preceding_tails


def _with_shifted_target(
    batches: Iterator[pa.RecordBatch], lookbacks: Mapping[int, int], target: str
) -> Iterator[tuple[pa.RecordBatch, Tails]]:
    """Yield each batch with the target shifted within its series. The partition must start at a series boundary."""
    max_shift = max(lookbacks, default=0)
    history = np.full(max_shift, np.nan)
    for batch in batches:
        values = np.concatenate([history, batch[target].to_numpy(zero_copy_only=False)])
        row_num, size = batch["_row"].to_numpy(), batch.num_rows
        yield batch, {
            shift: np.where(row_num > shift, values[max_shift - shift :][:size], np.nan)
            for shift in lookbacks
        }
        history = values[size:]


def _compute_trailing_feature_values(
    values: Tails, order: np.ndarray, feature: Feature
) -> np.ndarray:
    shifted = values[feature.shift]
    return (feature.smoother(shifted) if feature.smoother else shifted)[-len(order) :][
        order
    ]


def _extend_tails(
    tails: Tails, new_values: Tails, lookbacks: Mapping[int, int]
) -> Tails:
    return {
        shift: _tail(np.concatenate([tails[shift], new_values[shift]]), n_rows)
        for shift, n_rows in lookbacks.items()
    }


def _tail(values: np.ndarray, lookback: int) -> np.ndarray:
    """Return the history later results need: `lookback` rows up to the last non-NaN value, plus trailing NaNs.

    Trailing NaNs are capped at `lookback`, since a longer gap gives the same results.
    """
    valid_indices = np.flatnonzero(~np.isnan(values))
    end = valid_indices[-1] + 1 if len(valid_indices) else 0
    return values[max(end - lookback, 0) : end + lookback]
