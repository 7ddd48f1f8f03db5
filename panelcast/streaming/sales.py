"""Tables maintained incrementally from the stream of sales reports.

The latest report per series and day is held in Spark's RocksDB state store. There is no watermark, since a
correction may arrive years late. Aggregates and windows are never updated with deltas: the groups affected by a
micro-batch are recomputed from their current daily rows, using partition pruning to read only the relevant partitions.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from panelcast.functions.dates import calendar_columns, week_start
from panelcast.functions.metrics import MAE, SMAPE
from panelcast.functions.values import to_log
from panelcast.operators.accuracy import deduplicate_forecasts, score
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.reports import RANK, winning_reports
from panelcast.panel import SALES
from panelcast.sources.scratch import checkpoint
from panelcast.sources.stored_table import StoredTable
from panelcast.streaming.job import StreamJob

# Partition granularity of the daily table. Late corrections leave a small file in every partition, so finer
# partitioning only pays off for a large retail chain. These values must not change after a job's first run.
PARTITION_WEEKS = 13
SERIES_BUCKETS = 16


class LatestSales(StreamJob):
    """Maintains the current, non-withdrawn daily rows with their latest report, log sales and calendar features."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = StoredTable(spark, f"{folder}/days", SALES.row_key)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return winning_reports(stream_df).drop("reported_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df.withColumns(
            {"log_sales": to_log("sales"), **calendar_columns("date")}
        )
        self.days.upsert(enriched_df, deleted="withdrawn")

    def read(self) -> DataFrame:
        return self.days.read()


class GroupSummary(StreamJob):
    """Maintains aggregates of the current daily rows by `group`. A group's rows must share one `partition`."""

    def __init__(
        self, spark: SparkSession, folder: str, group: Sequence[str], partition: Column
    ) -> None:
        super().__init__(spark, folder)
        self.group = list(group)
        self.days = StoredTable(
            spark, f"{folder}/days", SALES.row_key, partition=partition
        )
        self.summaries = StoredTable(spark, f"{folder}/summaries", group)

    @abstractmethod
    def summarise(self, daily_df: DataFrame) -> DataFrame:
        """Aggregate complete groups of daily rows into summary rows."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            winning_reports(stream_df)
            .withColumn("week_start", week_start("date"))
            .drop(*RANK)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        self.days.upsert(batch_df, deleted="withdrawn")
        groups_df = checkpoint(batch_df.select(*self.group).distinct())
        affected_df = self.days.read(touching=groups_df).join(
            broadcast_if_small(groups_df), self.group, "left_semi"
        )
        self.summaries.replace(groups_df, self.summarise(affected_df))

    def read(self) -> DataFrame:
        return self.summaries.read()


class WeeklyTotals(GroupSummary):
    """Maintains sales totals per store and week (Monday to Sunday)."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_weeks: int = PARTITION_WEEKS
    ) -> None:
        super().__init__(
            spark, folder, ["store", "week_start"], _week_bucket(partition_weeks)
        )

    def summarise(self, daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.filter(col("sales").isNotNull())
            .groupBy(*self.group)
            .agg(
                count("*").alias("n_values"),
                count_distinct("item").alias("n_items"),
                F.sum("sales").alias("total"),
            )
        )


class WeeklyAccuracy(GroupSummary):
    """Maintains forecast error metrics per source and week."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecasts_df: DataFrame,
        partition_weeks: int = PARTITION_WEEKS,
    ) -> None:
        super().__init__(spark, folder, ["week_start"], _week_bucket(partition_weeks))
        self.forecasts = forecasts_df

    def summarise(self, daily_df: DataFrame) -> DataFrame:
        actuals_df = daily_df.filter(col("sales").isNotNull()).withColumnRenamed(
            "sales", "actual"
        )
        # Distinct dates are bounded by the calendar, so they are safe to broadcast to pre-filter the forecasts.
        forecasts_df = self.forecasts.join(
            broadcast(actuals_df.select("date").distinct()), "date", "left_semi"
        )
        return score(
            deduplicate_forecasts(forecasts_df).join(actuals_df, SALES.row_key),
            ["source", "week_start"],
            [SMAPE, MAE],
        )


class SeriesLevels(GroupSummary):
    """Maintains each series' exponentially weighted mean and rolling mean of log sales as of its latest date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alpha: float = 0.9,
        window: int = 91,
        buckets: int = SERIES_BUCKETS,
    ) -> None:
        super().__init__(
            spark, folder, SALES.keys, pmod(xxhash64(*SALES.keys), lit(buckets))
        )
        self.alpha, self.window = alpha, window

    def summarise(self, daily_df: DataFrame) -> DataFrame:
        value, age = col("value"), col("age")
        newest_first = Window.partitionBy(*self.group).orderBy(desc("date"))
        ranked_df = daily_df.withColumns(
            {"value": to_log("sales"), "age": row_number().over(newest_first) - 1}
        )
        # Weights are relative to the latest non-null value, so a long run of trailing nulls can't underflow them all.
        value_age = when(value.isNotNull(), age)
        weighted_df = ranked_df.withColumn(
            "weight",
            F.pow(1 - self.alpha, value_age - F.min(value_age).over(newest_first)),
        )
        value_in_window = when(age < self.window, value)
        return weighted_df.groupBy(*self.group).agg(
            count("*").alias("n_days"),
            F.max("date").alias("last_date"),
            try_divide(F.sum(col("weight") * value), F.sum("weight")).alias(
                "sales_ewm"
            ),
            when(count(value_in_window) >= 2, avg(value_in_window)).alias(
                f"sales_rmean_{self.window}"
            ),
        )


def _week_bucket(n_weeks: int) -> Column:
    return floor(unix_date("week_start") / (7 * n_weeks))
