"""Validate gradient-boosted trees on a holdout set and refit them on the full history to forecast."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from threading import Lock
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod

from panelcast.functions.dates import calendar_columns
from panelcast.functions.metrics import MAE_LOG, SMAPE_FROM_LOG, Metric
from panelcast.functions.noise import row_hash
from panelcast.functions.values import to_units
from panelcast.models.binned import BinnedTrainer, sample_size
from panelcast.models.boosting import Trainer
from panelcast.models.ensemble import Ensemble, importance, to_columns
from panelcast.models.settings import BoostingParams
from panelcast.models.stopping import early_stopping
from panelcast.operators.daily import hide_holdout
from panelcast.operators.encoding import MAX_BROADCAST_LEVELS, Vocabulary
from panelcast.operators.ordering import top_n_rows
from panelcast.panel import SPLIT, Holdout
from panelcast.plans.recipe import FeatureConfig
from panelcast.session import without_batch_byte_limit
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint, new_scratch_path, small_table, store

log = logging.getLogger(__name__)

EVAL_METRICS = (MAE_LOG, SMAPE_FROM_LOG)

# Feature rows are about 30x wider than daily rows, so tasks are sized by row count. Small tables use smaller
# partitions, up to `_FEW_TASKS` of them.
_MOST_ROWS_PER_TASK = 250_000
_FEWEST_ROWS_PER_TASK = 15_000
_FEW_TASKS = 8


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input data, fully determines a forecast.

    Both learners use the same tree-growing algorithm but sample independently. The cost of `mllib` scales with rows
    times one-hot features, while `binned` scales with the row count only.
    """

    recipe: FeatureConfig = FeatureConfig()
    boosting: BoostingParams = BoostingParams()
    holdout: Holdout = Holdout()
    learner: Literal["binned", "mllib"] = "binned"

    def __post_init__(self) -> None:
        if self.learner not in ("binned", "mllib"):
            raise ValueError(
                f"learner must be 'binned' or 'mllib', not {self.learner!r}"
            )

    @classmethod
    def from_json(cls, json_str: str) -> Settings:
        """Parse settings from JSON, using defaults for omitted fields."""
        fields: dict[str, Any] = json.loads(json_str)
        holdout_dates = {
            name: date.fromisoformat(value)
            for name, value in fields.pop("holdout", {}).items()
        }
        feature_config = FeatureConfig.from_dict(fields.pop("recipe", {}))
        boosting_params = BoostingParams(**fields.pop("boosting", {}))
        return cls(feature_config, boosting_params, Holdout(**holdout_dates), **fields)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    def with_rounds(self, rounds: int) -> Settings:
        return replace(self, boosting=replace(self.boosting, rounds=rounds))


@dataclass(frozen=True)
class ModelData:
    """Daily rows prepared for training, with the feature config and vocabulary used to build their features."""

    days: DataFrame
    recipe: FeatureConfig
    vocabulary: Vocabulary
    # The cache and its lock are shared across threads and with copies that use a different feature config.
    _arrangements: dict[tuple, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        daily_df: DataFrame,
        recipe: FeatureConfig,
        vocabulary: Vocabulary | None = None,
        by_series: bool = False,
    ) -> ModelData:
        """Materialize the output of `log_daily_rows` and fit a vocabulary on it unless one is provided.

        Set `by_series` if each series is already in a single partition, as in `partitioned_log_daily_rows`. The rows
        are then sorted without a shuffle, and only that `arranged` form is checkpointed.
        """
        spark = daily_df.sparkSession
        panel = recipe.panel
        layout_cache = {}
        with without_batch_byte_limit(spark):
            if by_series:
                daily_df = layout_cache[panel, False] = checkpoint(
                    daily_df.sortWithinPartitions(*panel.row_key)
                )
            else:
                daily_df = store(daily_df, new_scratch_path(spark, "days"))
        if vocabulary is None:
            with_calendar_df = daily_df.withColumns(
                calendar_columns(panel.time, recipe.calendar_parts)
            )
            vocabulary = Vocabulary.fit(with_calendar_df, recipe.categorical)
        return cls(daily_df, recipe, vocabulary, layout_cache)

    @classmethod
    def for_validation(
        cls, daily_df: DataFrame, settings: Settings, by_series: bool = False
    ) -> ModelData:
        masked_df = hide_holdout(daily_df, settings.holdout, settings.recipe.panel)
        return cls.prepare(masked_df, settings.recipe, by_series=by_series)

    @cached_property
    def tasks(self) -> int:
        """Number of shuffle partitions for the daily rows. The row count only runs when a shuffle is needed."""
        # MLlib samples each partition to compute its bins. Deriving the partition count from the row count alone
        # makes training reproducible on any cluster and independent of masked values.
        n_rows = self.days.count()
        return math.ceil(
            max(
                n_rows / _MOST_ROWS_PER_TASK,
                min(n_rows / _FEWEST_ROWS_PER_TASK, _FEW_TASKS),
                1,
            )
        )

    def arranged(self) -> DataFrame:
        """Partition and sort the daily rows for the feature config, checkpointing once for reuse by every pass."""
        cache_key = (self.recipe.panel, self.recipe.monthly_stats)
        with self._lock:
            if cache_key not in self._arrangements:
                self._arrangements[cache_key] = checkpoint(
                    self.recipe.arrange(self.days, self.tasks)
                )
            return self._arrangements[cache_key]

    def labelled(self, split: str | None = None) -> DataFrame:
        """Return the labelled feature rows, optionally filtered to one split."""
        return self.recipe.build(self.arranged(), is_labelled(split), arranged=True)

    def matrix(self, split: str | None = None) -> DataFrame:
        """Return the `labelled` rows with features packed into the `numeric` array, unpersisted for single-pass use."""
        return self.recipe.build_matrix(
            self.days.repartition(self.tasks, *self.recipe.panel.keys),
            is_labelled(split),
        )

    def trainer(
        self, split: str | None = None, settings: Settings = Settings()
    ) -> BinnedTrainer | Trainer:
        """Create a trainer for the `labelled` rows using the configured learner."""
        return self.trainer_and_rows(split, settings, None)[0]

    def trainer_and_rows(
        self, split: str | None, settings: Settings, scoring_filter: Column | None
    ) -> tuple[BinnedTrainer | Trainer, DataFrame | None]:
        """Return the `trainer` and the checkpointed feature rows that match `scoring_filter`.

        The scoring rows and the trainer's binning sample are built in a single pass.
        """
        feature_config = self.recipe
        train_filter = is_labelled(split)
        boosting_params = settings.boosting
        if settings.learner == "mllib":
            scoring_df = (
                None
                if scoring_filter is None
                else checkpoint(
                    feature_config.build(self.arranged(), scoring_filter, arranged=True)
                )
            )
            return (
                Trainer(self.matrix(split), feature_config.numeric, self.vocabulary),
                scoring_df,
            )
        daily_df = self.arranged()
        n_rows = self.days.filter(train_filter).count()
        sample_filter = pmod(
            row_hash(feature_config.panel.row_key, boosting_params.seed),
            lit(max(n_rows, 1)),
        ) < sample_size(boosting_params.max_bins)
        if scoring_filter is None:
            sample_df = feature_config.build_matrix(
                daily_df, train_filter & sample_filter, arranged=True
            )
            scoring_df = None
        else:
            with without_batch_byte_limit(daily_df.sparkSession):
                combined_df = checkpoint(
                    feature_config.build_matrix(
                        daily_df,
                        (train_filter & sample_filter) | scoring_filter,
                        arranged=True,
                    )
                )
            sample_df = combined_df.filter(train_filter & sample_filter)
            scoring_df = feature_config.unpack(combined_df.filter(scoring_filter)).drop(
                "numeric"
            )
        if self.vocabulary.width <= MAX_BROADCAST_LEVELS:
            train_df, reader = feature_config.build_narrow(daily_df, train_filter)
        else:
            # The vocabulary is too large to broadcast, so build the features before the join shuffles the rows.
            train_df = feature_config.build_matrix(
                daily_df, train_filter, arranged=True
            )
            reader = None
        return (
            BinnedTrainer(
                train_df,
                feature_config.numeric,
                self.vocabulary,
                sample_df,
                n_rows,
                boosting_params.max_bins,
                reader,
            ),
            scoring_df,
        )

    def scored(self, ensemble: Ensemble, columns: Sequence[str]) -> DataFrame:
        """Return `columns` and the ensemble's `prediction` for every daily row, building features in the scoring task."""
        narrow_df, reader = self.recipe.build_narrow(self.arranged(), lit(True))
        numeric_cols, categorical_cols, columns = (
            self.recipe.numeric,
            list(self.recipe.categorical),
            list(columns),
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, numeric_values in reader.read(batches):
                inputs = dict(
                    zip(numeric_cols, numeric_values, strict=True)
                ) | to_columns(chunk.select(categorical_cols))
                predictions = pa.array(ensemble.score(inputs, chunk.num_rows))
                yield from chunk.select(columns).append_column(
                    "prediction", predictions
                ).combine_chunks().to_batches()

        schema = f"{narrow_df.select(*columns).schema.toNullable().toDDL()}, prediction double"
        return narrow_df.select(
            *dict.fromkeys([*reader.columns, *categorical_cols, *columns])
        ).mapInArrow(score_batches, schema)

    def both_splits(self, holdout_df: DataFrame) -> DataFrame:
        """Union the materialized holdout rows with the `labelled` training rows, which are recomputed on each read."""
        split_dfs = {"train": self.labelled("train"), "val": holdout_df}
        # A literal split column lets the optimizer prune the other side of the union when filtering by split.
        train_df, holdout_df = (
            df.withColumn(SPLIT, lit(split)) for split, df in split_dfs.items()
        )
        return train_df.unionByName(holdout_df)


@dataclass(frozen=True)
class Model:
    """A fitted tree ensemble with everything needed for scoring or refitting.

    A validated model also records `stopped_by`, the metric that triggered early stopping (or `none`), and `curves`,
    the metric values per `iteration` and `dataset`.
    """

    settings: Settings
    vocabulary: Vocabulary
    ensemble: Ensemble
    best_round: int
    stopped_by: str = "none"
    curves: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        settings = Settings.from_json(files.read_text(spark, f"{path}/settings.json"))
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        ensemble = Ensemble.from_table(spark.read.parquet(f"{path}/nodes"))
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        curves_df = (
            spark.read.parquet(f"{path}/curves")
            if files.exists(spark, f"{path}/curves")
            else None
        )
        return cls(
            settings,
            vocabulary,
            ensemble,
            metadata["best_round"],
            metadata.get("stopped_by", "none"),
            curves_df,
        )

    def save(self, path: str) -> None:
        spark = self.vocabulary.levels.sparkSession
        feature_config = self.settings.recipe
        self.ensemble.to_table(spark).coalesce(1).write.parquet(f"{path}/nodes")
        self.vocabulary.save(f"{path}/vocabulary")
        files.create_text(spark, f"{path}/settings.json", self.settings.to_json())
        if self.curves is not None:
            self.curves.coalesce(1).write.parquet(f"{path}/curves")
        features = {
            "numeric": feature_config.numeric,
            "categorical": feature_config.categorical,
        }
        metadata = {
            "best_round": self.best_round,
            "stopped_by": self.stopped_by,
            **features,
        }
        files.create_text(spark, f"{path}/model.json", json.dumps(metadata))

    def prediction(self) -> Column:
        """Return the log-scale prediction column for rows built with the model's feature config."""
        return self.ensemble.cut(self.best_round).prediction(
            self.settings.recipe.inputs
        )

    def forecast(self, daily_df: DataFrame) -> DataFrame:
        """Return the series keys, date, `id` and forecast in units for each horizon row from `log_daily_rows`."""
        return self.forecast_rows(
            self.settings.recipe.build(daily_df, keep=col("id").isNotNull())
        )

    def forecast_rows(self, features_df: DataFrame) -> DataFrame:
        """Like `forecast`, but for horizon rows with precomputed features."""
        panel = self.settings.recipe.panel
        return features_df.select(
            *panel.row_key, "id", to_units(self.prediction()).alias(panel.target)
        )

    def top_features(self, count: int = 25) -> DataFrame:
        """Return the top numeric and one-hot features by share of total gain. Unused features have a gain of 0."""
        levels_df = self.vocabulary.levels
        numeric_df = small_table(
            levels_df.sparkSession, zip(self.settings.recipe.numeric), "feature string"
        )
        importance_df = importance(
            self.ensemble.cut(self.best_round).to_table(levels_df.sparkSession)
        )
        all_features_df = (
            numeric_df.union(levels_df.select("feature"))
            .join(importance_df, "feature", "left")
            .fillna(0)
        )
        return top_n_rows(all_features_df, [desc("gain"), "feature"], count, "place")


@dataclass(frozen=True)
class ValidationResult:
    """A validated model with its holdout `metrics`, labelled feature `rows` for both splits, and source `data`."""

    model: Model
    metrics: dict[str, float | None]
    rows: DataFrame
    data: ModelData

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(is_labelled("val"))

    def pairs(self) -> DataFrame:
        """Return the actual and predicted values for each holdout row, in units."""
        return self.holdout.select(
            *self.model.settings.recipe.panel.row_key,
            col("actual").alias("true_y_val"),
            to_units(self.model.prediction()).alias("pred_y_val"),
            lit(self.model.best_round).alias("best_round"),
        )

    def report(self) -> dict[str, Any]:
        """Log and return the holdout metrics and the most important features."""
        top_features = self.model.top_features().collect()
        log.info(
            "holdout metrics with %d trees: %s", self.model.best_round, self.metrics
        )
        for rank, feature, n_splits, gain in top_features:
            log.info(
                "%2d. %-28s %6d splits %7.3f%% of the gain",
                rank,
                feature,
                n_splits,
                gain,
            )
        stopping_summary = {
            "best_round": self.model.best_round,
            "stopped_by": self.model.stopped_by,
        }
        return {
            **stopping_summary,
            **self.metrics,
            "top_features": [row.asDict() for row in top_features],
        }


def is_labelled(split: str | None = None) -> Column:
    has_label = col("label").isNotNull()
    return has_label if split is None else has_label & (col(SPLIT) == split)


def validate(
    daily_df: DataFrame,
    settings: Settings = Settings(),
    metrics: Sequence[Metric] = EVAL_METRICS,
    by_series: bool = False,
) -> ValidationResult:
    """Fit on the training split of `log_daily_rows` output and select the number of trees on the holdout.

    Metrics take log-scale values and are evaluated on both splits during a single training run. Training ends after
    the batch of rounds in which any holdout metric triggers early stopping. The ensemble and learning curves are
    truncated at the stopping iteration. See `ModelData.prepare` for `by_series`.
    """
    spark = daily_df.sparkSession
    metric_names = [metric.name for metric in metrics]
    metrics_to_maximise = [metric.name for metric in metrics if metric.higher_is_better]
    schema = curve_schema(metrics)
    data = ModelData.for_validation(daily_df, settings, by_series)
    trainer, holdout_df = data.trainer_and_rows("train", settings, is_labelled("val"))
    features_df = data.both_splits(holdout_df)

    ensemble, curve_points, stopping_result = Ensemble([]), [], None
    with closing(
        watched_legs(trainer, settings, features_df, metrics)
    ) as round_batches:
        for ensemble, batch_curves_df in round_batches:
            curve_points += batch_curves_df.collect()
            val_curve_df = small_table(spark, curve_points, schema).filter(
                col("dataset") == "val"
            )
            stopping_result = early_stopping(
                val_curve_df,
                ["dataset"],
                metric_names,
                settings.boosting.patience,
                metrics_to_maximise,
            ).first()
            log.info("after %d trees: %s", max(ensemble.trees), stopping_result)
            if stopping_result and stopping_result.stopped_by != "none":
                break

    if stopping_result is None or stopping_result.best_iteration is None:
        last_iteration = max(ensemble.trees, default=1)
        log.warning(
            "the holdout has nothing to score; keeping all %d trees", last_iteration
        )
        stopping_result = Row(
            stopped_by="none",
            stop_iteration=last_iteration,
            best_iteration=last_iteration,
            **dict.fromkeys(metric_names),
        )
    curves_df = small_table(
        spark,
        (
            point
            for point in curve_points
            if point.iteration <= stopping_result.stop_iteration
        ),
        schema,
    )
    truncated_ensemble = ensemble.cut(stopping_result.stop_iteration)
    model = Model(
        settings,
        data.vocabulary,
        truncated_ensemble,
        stopping_result.best_iteration,
        stopping_result.stopped_by,
        curves_df,
    )
    return ValidationResult(
        model, {name: stopping_result[name] for name in metric_names}, features_df, data
    )


def watched_legs(
    trainer: BinnedTrainer | Trainer,
    settings: Settings,
    features_df: DataFrame,
    metrics: Sequence[Metric],
) -> Iterator[tuple[Ensemble, DataFrame]]:
    """Fit on the `train` split in batches of boosting rounds.

    After each batch, yield the cumulative ensemble and that batch's learning curves for both splits.
    """
    inputs = settings.recipe.inputs
    ensemble = Ensemble([])
    tracks_train_metrics = isinstance(trainer, BinnedTrainer) and all(
        metric.mean_form for metric in metrics
    )
    round_batches = (
        trainer.watched_legs(settings.boosting, metrics)
        if tracks_train_metrics
        else trainer.legs(settings.boosting)
    )
    with closing(round_batches):
        for batch in round_batches:
            base_prediction = ensemble.prediction(inputs) if ensemble.trees else None
            if tracks_train_metrics:
                new_trees, train_curve_df = batch
                curves_df = _union_splits(
                    train_curve_df,
                    new_trees.curve(
                        features_df.filter(is_labelled("val")),
                        inputs,
                        metrics,
                        base_prediction,
                    ),
                )
            else:
                new_trees, curves_df = batch, curves_by_split(
                    batch, features_df, settings.recipe, metrics, base_prediction
                )
            ensemble = Ensemble([*ensemble.nodes, *new_trees.nodes])
            yield ensemble, curves_df


def curve_schema(metrics: Sequence[Metric]) -> str:
    return ", ".join(
        [
            "iteration int, dataset string, n_rows bigint",
            *(f"`{metric.name}` double" for metric in metrics),
        ]
    )


def curves_by_split(
    ensemble: Ensemble,
    features_df: DataFrame,
    recipe: FeatureConfig,
    metrics: Sequence[Metric],
    start: Column | None = None,
) -> DataFrame:
    """Compute the ensemble's learning curves on the training and holdout splits, identified by `dataset`."""
    split_dfs = (features_df.filter(is_labelled(split)) for split in ("train", "val"))
    return _union_splits(
        *(
            ensemble.curve(split_df, recipe.inputs, metrics, start)
            for split_df in split_dfs
        )
    )


def refit(
    daily_df: DataFrame,
    validated_model: Model,
    reuse_vocabulary: bool = False,
    by_series: bool = False,
) -> tuple[Model, DataFrame]:
    """Refit on all labelled `log_daily_rows` output with the validated tree count; return the model and its forecast.

    With `reuse_vocabulary`, stores and items not seen during validation get no one-hot feature.
    See `ModelData.prepare` for `by_series`.
    """
    settings = validated_model.settings.with_rounds(validated_model.best_round)
    data = ModelData.prepare(
        daily_df,
        settings.recipe,
        validated_model.vocabulary if reuse_vocabulary else None,
        by_series,
    )
    trainer, horizon_df = data.trainer_and_rows(None, settings, col("id").isNotNull())
    model = Model(
        settings,
        data.vocabulary,
        trainer.fit(settings.boosting),
        validated_model.best_round,
    )
    return model, model.forecast_rows(horizon_df)


def _union_splits(train: DataFrame, holdout: DataFrame) -> DataFrame:
    def add_dataset_column(curve_df: DataFrame, split: str) -> DataFrame:
        return curve_df.select(
            col("iteration").cast("int"),
            lit(split).alias("dataset"),
            *curve_df.columns[1:],
        )

    return add_dataset_column(train, "train").union(add_dataset_column(holdout, "val"))
