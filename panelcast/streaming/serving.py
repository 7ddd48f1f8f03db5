"""Streaming inference for forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.dates import quarter_index
from panelcast.operators.daily import deduplicate_daily
from panelcast.operators.ordering import repartition_by_row_count
from panelcast.plans.scoring import StoredModel
from panelcast.sources.scratch import cached
from panelcast.sources.stored_table import StoredTable
from panelcast.streaming.job import StreamJob


class RequestScorer(StreamJob):
    """Appends one forecast per request, scored by a saved ensemble using features from the history.

    The daily history is written once, partitioned by quarter. A micro-batch reads only the quarters its lags need.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: StoredModel,
        history_df: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.model, panel = model, model.panel
        self.days = StoredTable(
            spark, f"{folder}/days", panel.row_key, partition=quarter_index(panel.time)
        )
        if not self.days.exists():
            self.days.create(
                repartition_by_row_count(
                    deduplicate_daily(history_df, panel=panel),
                    history_df.count(),
                    *panel.keys,
                )
            )
        self.forecasts = StoredTable(spark, f"{folder}/forecasts", ["id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self.model
        with cached(batch_df) as requests_df:
            features_df = model.request_rows(
                requests_df, self.days.read(touching=model.days_wanted(requests_df))
            )
            self.forecasts.append_once(
                features_df.select("id", model.in_units().alias(model.panel.target)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.forecasts.read()
