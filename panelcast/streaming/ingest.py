"""Streaming ingestion of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.raw_lines import (
    select_invalid_lines,
    summarise_files,
    select_valid_rows,
    parse_lines,
)
from panelcast.sources.scratch import cached
from panelcast.sources.stored_table import StoredTable
from panelcast.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Appends valid lines to `rows` and invalid lines to `quarantine`, and tracks per-file load statistics.

    Each micro-batch is parsed once. Its partial statistics are appended to `accounts`, so the stream is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rows = StoredTable(spark, f"{folder}/rows", ["line_id"])
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", ["line_id"])
        self.accounts = StoredTable(spark, f"{folder}/accounts", ["file_name"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            self.rows.append_once(select_valid_rows(parsed_df), batch_id)
            self.quarantine.append_once(select_invalid_lines(parsed_df), batch_id)
            self.accounts.append_once(summarise_files(parsed_df), batch_id)

    def read(self) -> DataFrame:
        agg_fns = {
            "n_skipped": F.sum,
            "n_good": F.sum,
            "n_bad": F.sum,
            "first_date": F.min,
            "last_date": F.max,
        }
        return (
            self.accounts.read()
            .groupBy("file_name")
            .agg(*[fn(name).alias(name) for name, fn in agg_fns.items()])
        )
