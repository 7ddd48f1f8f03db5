"""Schemas and readers for the input tables. Each is a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "demand_history": "date date, store bigint, item bigint, sales double",
    "demand_horizon": "id bigint, date date, store bigint, item bigint",
    "demand_reports": (
        "report_id bigint, reported_at timestamp_ntz, date date, store bigint, item bigint, "
        "sales double, withdrawn boolean"
    ),
    "input_lines": "line_id bigint, file_name string, kind string, line_no bigint, line string",
    "planner_forecasts": "source string, date date, store bigint, item bigint, predicted double",
    "tuning_logs": "run_id bigint, iteration int, mae double, smape double",
    "model_nodes": "tree bigint, node bigint, feature string, threshold double, gain double, score double",
}
SCHEMAS |= {
    "outlet_history": SCHEMAS["demand_history"],
    "outlet_reports": SCHEMAS["demand_reports"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history."""
    return read_table(spark, data_dir, "demand_history")


def read_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast horizon."""
    return read_table(spark, data_dir, "demand_horizon")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' change feed of new daily sales, corrections and withdrawals."""
    return read_table(spark, data_dir, "demand_reports")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical forecasts from planners and external tools."""
    return read_table(spark, data_dir, "planner_forecasts")


def read_history_and_horizon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_horizon(spark, data_dir)
