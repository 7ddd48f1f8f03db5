"""Scoring with an ensemble that was fitted elsewhere and saved as a table of nodes.

Such an ensemble predicts the log target from a few calendar parts and from lags named like `sales_lag_91`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, date_sub, explode, lit, when

from panelcast.functions.dates import calendar_columns
from panelcast.functions.metrics import MAE_LOG, SMAPE_FROM_LOG
from panelcast.functions.values import to_log, to_units
from panelcast.models.ensemble import Ensemble, importance
from panelcast.operators import windows
from panelcast.operators.ordering import repartition_by_row_count
from panelcast.panel import SALES, Holdout, Panel

CALENDAR_PARTS = ("dayofweek", "dayofyear", "month")


class StoredModel:
    """A saved ensemble, and the features that it asks for."""

    def __init__(self, nodes: DataFrame, panel: Panel = SALES) -> None:
        self.nodes, self.panel = nodes, panel
        self.ensemble = Ensemble.from_table(nodes)
        pattern = re.compile(rf"{re.escape(panel.target)}_lag_(0|[1-9][0-9]{{0,6}})")
        matches = map(pattern.fullmatch, self.ensemble.feature_names())
        self.lags = windows.lags(
            panel.target, sorted(int(match[1]) for match in matches if match)
        )
        self.features = [*CALENDAR_PARTS, *windows.names(self.lags)]

    def in_units(self, last_tree: int | None = None) -> Column:
        """The forecast for feature rows, from all the trees or from those numbered up to `last_tree`."""
        ensemble = self.ensemble if last_tree is None else self.ensemble.cut(last_tree)
        return to_units(ensemble.prediction(self.features))

    def feature_rows(self, days: DataFrame, keep: Column) -> DataFrame:
        """The `log_days` for which `keep` holds, with lags that count rows."""
        lagged = windows.add_features(days, self.lags, self.panel, keep)
        return lagged.withColumns(calendar_columns(self.panel.time, CALENDAR_PARTS))

    def days_wanted(self, requests: DataFrame) -> DataFrame:
        """The distinct days that the requests' lags look at. The calendar bounds their number."""
        time = self.panel.time
        earlier = array(*[date_sub(time, lag.shift) for lag in self.lags]).cast(
            "array<date>"
        )
        return requests.select(explode(earlier).alias(time)).distinct()

    def request_rows(self, requests: DataFrame, days: DataFrame) -> DataFrame:
        """The requests with lags that count days, looked up in daily rows, so that none affects another."""
        panel, day = self.panel, col(self.panel.time)
        offsets = lit([lag.shift for lag in self.lags]).cast("array<int>")
        wanted = requests.select(
            "id", *panel.keys, day.alias("requested"), explode(offsets).alias("offset")
        )
        wanted = wanted.withColumn(panel.time, date_sub("requested", "offset"))
        wanted_days = broadcast(self.days_wanted(requests))
        series = requests.select(*panel.keys).distinct()
        relevant = days.join(wanted_days, panel.time, "left_semi").join(
            series, series.columns, "left_semi"
        )
        # Size estimates overlook that each request has become many rows. The days are hashed, as no key repeats there.
        n_rows = days.count() + len(self.lags) * requests.count()
        wanted, relevant = (
            repartition_by_row_count(rows, n_rows, *panel.row_key)
            for rows in (wanted, relevant)
        )
        found = relevant.hint("shuffle_hash").join(wanted, panel.row_key)
        values = found.select(
            "id",
            col("requested").alias(panel.time),
            "offset",
            to_log(panel.target).alias("value"),
        )
        lags = [
            F.max(when(col("offset") == lag.shift, col("value"))).alias(lag.name)
            for lag in self.lags
        ]
        return (
            values.unionByName(requests.select("id", day), allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max(day).alias(panel.time), *lags)
            .withColumns(calendar_columns(panel.time, CALENDAR_PARTS))
        )

    def forecast(self, days: DataFrame) -> DataFrame:
        """The series, `id` and forecast in units of each horizon row of `log_days`."""
        rows = self.feature_rows(days, keep=col("id").isNotNull())
        return rows.select(
            *self.panel.keys, "id", self.in_units().alias(self.panel.target)
        )

    def explain(self, days: DataFrame) -> DataFrame:
        """For each horizon row of `log_days` and each feature, what that adds to the row's log-scale forecast."""
        parts = self.ensemble.explain(
            self.feature_rows(days, keep=col("id").isNotNull()), self.features, ["id"]
        )
        return parts.withColumn(self.panel.target, to_units("prediction")).drop(
            "prediction"
        )

    def curve(self, days: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
        """The holdout errors after each tree; null if the holdout is empty."""
        errors = self.ensemble.curve(
            self._holdout_rows(days, holdout), self.features, [MAE_LOG, SMAPE_FROM_LOG]
        )
        trees = self.nodes.select(col("tree").alias("iteration")).distinct()
        return trees.join(errors.drop("n_rows"), "iteration", "left")

    def importance(self, days: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
        """Each feature's splits and share of the gain, and the holdout error with it and without it."""
        errors = self.ensemble.withholding(
            self._holdout_rows(days, holdout), self.features, MAE_LOG
        )
        named = errors.withColumnsRenamed(
            {"full": "mae_full", "without": "mae_without"}
        )
        return importance(self.nodes).join(named, "feature", "left")

    def _holdout_rows(self, days: DataFrame, holdout: Holdout) -> DataFrame:
        time = self.panel.time
        known = days.filter(col(time) <= holdout.end)
        return self.feature_rows(
            known, holdout.contains(time) & col("label").isNotNull()
        )
