"""Helpers for materialising intermediate tables and joining lookup tables without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from panelcast.operators.joins import broadcast_if_small
from panelcast.session import unless_set
from panelcast.sources.scratch import new_scratch_path, store

# Keep Arrow batches small: text rows are wide, and executors hold several off-heap copies of a batch at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back, so it is computed only once."""
    with unless_set(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return store(df, new_scratch_path(df.sparkSession, label))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def look_up(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join `key` to the first column of `lookup_df` (null-safe), adding the rest as the struct `output_column`."""
    key_column, *value_columns = lookup_df.columns
    join_key = unique_column_name(df, f"{output_column}_key")
    right_df = broadcast_if_small(lookup_df).select(
        col(key_column).alias(join_key), struct(*value_columns).alias(output_column)
    )
    return df.join(right_df, key.eqNullSafe(col(join_key)), "left").drop(join_key)
