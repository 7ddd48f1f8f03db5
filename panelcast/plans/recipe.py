"""Model feature configuration and feature table construction."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, month

from panelcast.functions.dates import CALENDAR_FEATURES, calendar_columns
from panelcast.functions.noise import normal_draws, row_hash
from panelcast.models.matrix import MatrixReader
from panelcast.operators import windows
from panelcast.operators.statistics import SUMMARY_AGGREGATES, add_group_statistics
from panelcast.operators.table_scope import add_table_scope_features
from panelcast.operators.windows import FeatureBundle, Feature
from panelcast.panel import SALES, Panel

# Default lags and smoothing factors. All lags are whole weeks and exceed the 90-day forecast horizon.
DEFAULT_LAGS = (91, 98, 105, 112, 119, 126, 182, 364, 546, 728)
DEFAULT_ALPHAS = (0.95, 0.9, 0.8, 0.7, 0.6, 0.5)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature configuration for a model. The defaults give 77 numeric features and one-hot encode four columns.

    `noise` is the standard deviation of the Gaussian noise added to lag and rolling features to reduce overfitting.
    With `scope="table"`, windows cross series boundaries; see `operators.table_scope`.
    """

    panel: Panel = SALES
    lags: tuple[int, ...] = DEFAULT_LAGS
    mean_windows: tuple[int, ...] = (364, 546)
    mean_shape: str = "triang"
    median_windows: tuple[int, ...] = ()
    min_periods: int = 10
    rolling_shift: int = 1
    ewm_alphas: tuple[float, ...] = DEFAULT_ALPHAS
    ewm_shifts: tuple[int, ...] = DEFAULT_LAGS
    monthly_stats: bool = False
    calendar: tuple[str, ...] = (
        "dayofmonth",
        "dayofyear",
        "weekofyear",
        "is_month_start",
        "is_month_end",
    )
    categorical: tuple[str, ...] = ("store", "item", "dayofweek", "month")
    noise: float = 1.6
    seed: int = 0
    scope: Literal["series", "table"] = "series"

    def __post_init__(self) -> None:
        if self.scope not in ("series", "table"):
            raise ValueError(f"scope must be 'series' or 'table', not {self.scope!r}")

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> FeatureConfig:
        """Rebuild a config from `dataclasses.asdict` output, including after a JSON round trip."""
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
        if panel := kwargs.get("panel"):
            kwargs["panel"] = Panel(
                tuple(panel["keys"]), panel["time"], panel["target"]
            )
        return cls(**kwargs)

    @property
    def bundles(self) -> list[FeatureBundle]:
        """Window features bundled by kind, omitting empty bundles."""
        target = self.panel.target
        rolling_args = (self.min_periods, self.rolling_shift)
        features_by_kind = {
            "lags": windows.lags(target, self.lags),
            "rmeans": windows.rolling_means(
                target, self.mean_windows, *rolling_args, self.mean_shape
            ),
            "rmeds": windows.rolling_medians(
                target, self.median_windows, *rolling_args
            ),
            "ewms": windows.exponential_means(target, self.ewm_alphas, self.ewm_shifts),
        }
        return [
            FeatureBundle(kind, features)
            for kind, features in features_by_kind.items()
            if features
        ]

    @property
    def window_features(self) -> list[Feature]:
        return windows.flatten_features(self.bundles)

    @property
    def noisy_bundles(self) -> list[FeatureBundle]:
        return (
            [bundle for bundle in self.bundles if bundle.name != "ewms"]
            if self.noise
            else []
        )

    @property
    def calendar_parts(self) -> list[str]:
        return [
            part
            for part in CALENDAR_FEATURES
            if part in (*self.calendar, *self.categorical)
        ]

    @property
    def stats(self) -> list[str]:
        return (
            [f"{self.panel.target}_{name}" for name in SUMMARY_AGGREGATES]
            if self.monthly_stats
            else []
        )

    @property
    def numeric(self) -> list[str]:
        """Numeric feature names. Excludes one-hot indicators and the date, id, split and target columns."""
        return [*self.calendar, *self.stats, *windows.names(self.window_features)]

    @property
    def inputs(self) -> list[str]:
        """Names of the model's input columns."""
        return list(dict.fromkeys([*self.numeric, *self.categorical]))

    def arrange(self, daily_df: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition `log_daily_rows` output by series, add `stats`, and sort each partition by series and date."""
        partitioned_df = daily_df.repartition(n_partitions, *self.panel.keys)
        return self._with_stats(partitioned_df).sortWithinPartitions(
            *self.panel.row_key
        )

    def build(
        self, daily_df: DataFrame, keep: Column | None = None, arranged: bool = False
    ) -> DataFrame:
        """Add one column per feature to `log_daily_rows` output, returning only the rows matching `keep`.

        Features read only the target column, so nulling it masks that day from all of them. Set `arranged` if the input
        comes from `arrange`. Checkpointing that input lets any number of feature tables share one shuffle and sort.
        """
        feature_exprs = [
            f"{bundle.name}[{i}] AS `{feature.name}`"
            for bundle in self.bundles
            for i, feature in enumerate(bundle.features)
        ]
        return (
            self.build_packed(daily_df, keep, arranged)
            .selectExpr("*", *feature_exprs)
            .drop(*windows.names(self.bundles))
        )

    def build_matrix(
        self, daily_df: DataFrame, keep: Column | None = None, arranged: bool = False
    ) -> DataFrame:
        """Like `build`, but pack all numeric features into the `numeric` array column that the learners expect."""
        bundle_cols = windows.names(self.bundles)
        numeric = concat(
            array(*self.calendar, *self.stats).cast("array<double>"), *bundle_cols
        )
        return (
            self.build_packed(daily_df, keep, arranged)
            .withColumn("numeric", numeric)
            .drop(*bundle_cols)
        )

    def build_narrow(
        self, arranged: DataFrame, keep: Column
    ) -> tuple[DataFrame, MatrixReader]:
        """Return a narrow DataFrame and a reader that expands it to the `build_matrix` values in a Python worker.

        Window features and their noise are computed in the consuming task, since transferring them through Spark costs
        several times as much as computing them. Rows must reach the reader unfiltered and in their original order.
        """
        if self.scope == "table":
            return self.build_matrix(
                arranged, keep, arranged=True
            ), MatrixReader.of_arrays(len(self.numeric))
        panel = self.panel
        features = self.window_features
        precomputed_cols = [*self.calendar, *self.stats]
        noisy_features = windows.flatten_features(self.noisy_bundles)
        stddev = self.noise

        def read_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
            for chunk, values in windows.with_feature_values(batches, features, panel):
                draws = normal_draws(
                    chunk["_bits"].to_numpy(), windows.names(noisy_features), stddev
                )
                for feature, draw in dict(
                    zip(noisy_features, draws, strict=True)
                ).items():
                    values[feature] += draw
                yield chunk, [
                    *(
                        chunk[name].to_numpy().astype(float)
                        for name in precomputed_cols
                    ),
                    *map(values.get, features),
                ]

        helper_cols = {"_keep": keep, "_bits": row_hash(panel.row_key, self.seed)}
        narrow_df = arranged.withColumns(
            helper_cols | calendar_columns(panel.time, self.calendar_parts)
        )
        return narrow_df, MatrixReader(
            [*panel.keys, panel.target, "_keep", "_bits", *precomputed_cols],
            read_features,
            widens=True,
        )

    def unpack(self, matrix_df: DataFrame) -> DataFrame:
        """Add one column per feature to `build_matrix` output, keeping the `numeric` array."""
        existing_cols = set(matrix_df.columns)
        feature_exprs = [
            f"numeric[{i}] AS `{name}`"
            for i, name in enumerate(self.numeric)
            if name not in existing_cols
        ]
        return matrix_df.selectExpr("*", *feature_exprs)

    def build_packed(
        self,
        daily_df: DataFrame,
        keep: Column | None = None,
        arranged: bool = False,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Like `build`, but with one array column per kind of window feature: `lags`, `rmeans`, `rmeds`, `ewms`.

        See `add_table_scope_features` for `in_ranges`.
        """
        panel, bundles = self.panel, self.bundles
        daily_df = daily_df if arranged else self._with_stats(daily_df)
        if self.scope == "series":
            features_df = windows.add_features(daily_df, bundles, panel, keep, arranged)
        else:
            features_df = add_table_scope_features(daily_df, bundles, panel, in_ranges)
            features_df = features_df if keep is None else features_df.filter(keep)
        calendar_cols = [
            expr.alias(name)
            for name, expr in calendar_columns(panel.time, self.calendar_parts).items()
        ]
        features_df = windows.add_noise(
            features_df, self.noisy_bundles, self.noise, self.seed, panel
        )
        return features_df.select(
            *daily_df.columns, *calendar_cols, *windows.names(bundles)
        )

    def _with_stats(self, daily_df: DataFrame) -> DataFrame:
        if not self.monthly_stats:
            return daily_df
        df = daily_df.withColumn("_month", month(self.panel.time))
        return add_group_statistics(
            df, [*self.panel.keys, "_month"], lit(True), panel=self.panel
        ).drop("_month")
