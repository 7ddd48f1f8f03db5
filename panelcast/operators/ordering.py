"""Repartition, sort, number, preview and sample rows without moving a whole table to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from panelcast.functions.noise import row_hash
from panelcast.sources.scratch import checkpoint, small_table

SortKeys = Sequence[Column | str]

# Sorting or hashing this many narrow rows takes about 150 MB.
ROWS_PER_TASK = 1_000_000


def nulls_last(*columns: str) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for compute-heavy work on few or narrow rows.

    Without an explicit partition count, Spark coalesces partitions based on their size in bytes.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *by: str) -> DataFrame:
    """Hash-partition into enough partitions to process `n_rows` in memory, with at least one per core.

    Spark sizes partitions by compressed bytes, which would put many millions of daily rows in each task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), parallelism), *by)


def sort_balanced(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so that repeated sort keys don't cause skew."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .sort(*order_by, "_origin")
        .drop("_origin")
    )


def add_global_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str, first: int = 1
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at `first`. The result keeps the sort order.

    Rows are numbered within each range partition, so only one row per partition is collected and broadcast.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    ordered = checkpoint(sort_balanced(df, order_by).withColumns(id_columns))
    offsets = []
    for partition_id, min_id, n_rows in sorted(
        ordered.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    ):
        offsets.append((partition_id, first - min_id))
        first += n_rows
    lookup = broadcast(
        small_table(df.sparkSession, offsets, "_range int, _offset bigint")
    )
    return ordered.join(lookup, "_range").select(
        (col("_slot") + col("_offset")).alias(output_col), *df.columns
    )


def top_n_rows(
    df: DataFrame, order_by: SortKeys, count: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows in sort order, overall or per group, ranked from 1 in `rank_col`.

    In both cases, Spark applies the limit within each partition before the shuffle.
    """
    candidates = df if by else df.sort(*order_by).limit(count)
    ranked = candidates.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    other_columns = [column for column in df.columns if column not in by]
    return ranked.filter(col(rank_col) <= count).select(*by, rank_col, *other_columns)


def draw_sample(
    df: DataFrame, key: Sequence[str], count: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `count` rows, numbered in `draw`. `key` identifies a row; `seed` makes the sample reproducible."""
    return top_n_rows(df, [row_hash(key, seed), *key], count, "draw")
