"""Prepare the smaller side of a join whose other side may have skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, first, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within `MAX_BROADCAST_BYTES`; otherwise return `df` unchanged.

    Estimating the size triggers a scan, so `df` should come from a materialized table.
    """
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType | DateType):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def aggregate_for_join(df: DataFrame, join_key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `join_key`, for joining back to a large table.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. The key is therefore
    passed through an aggregate, which hides from the optimizer that the result is already partitioned by it.
    """
    return (
        df.groupBy(col(join_key).alias("_key"))
        .agg(first(join_key).alias(join_key), *aggregates)
        .drop("_key")
    )
