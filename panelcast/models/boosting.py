"""Gradient boosting on a full table with MLlib. Suitable for vocabularies of a few hundred indicators.

MLlib supports neither patience-based early stopping nor warm starts. Training therefore runs in batches of rounds
("legs"), each an MLlib fit to the residuals of the previous legs. The caller can stop after any leg, and no tree is
fitted twice.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count, lit, transform

from panelcast.models.ensemble import Ensemble, Node
from panelcast.models.settings import BoostingParams
from panelcast.operators.encoding import Vocabulary
from panelcast.sources import scratch

log = logging.getLogger(__name__)

# MLlib rejects missing values. This is smaller than any real value, so they go left at every split, as in scoring.
_MISSING_SENTINEL = -1e30
# Maximum probability that a node's feature subset contains none of the features that identify dummy rows.
_DUMMY_MISS_PROBABILITY = 1e-9


class Trainer:
    """Trainer that prepares rows once and fits their `label` with any settings.

    The features are the vocabulary's indicators and the `numeric` array, whose nullable elements have the given
    names. MLlib stores an integer per row and feature, regardless of how sparse the indicators are.
    """

    def __init__(
        self, df: DataFrame, numeric: Sequence[str], vocabulary: Vocabulary
    ) -> None:
        self.numeric = list(numeric)
        self.vocabulary = vocabulary
        # Checkpoint because MLlib reads its input several times and would ship the full feature plan with every job.
        self.vectors = scratch.checkpoint(
            assemble_features(df, len(numeric), vocabulary).select("label", "features")
        )

    def cached(self) -> AbstractContextManager[None]:
        """Return a no-op context for repeated fits, since the vectors are already checkpointed."""
        return nullcontext()

    def fit(self, settings: BoostingParams) -> Ensemble:
        """Fit all `settings.rounds` trees."""
        return Ensemble(node for leg in self.legs(settings) for node in leg.nodes)

    def legs(self, settings: BoostingParams) -> Iterator[Ensemble]:
        """Lazily fit and yield the trees of each leg (a batch of boosting rounds)."""
        if self.vectors.isEmpty():
            log.warning(
                "there are no labelled rows to learn from; the model will predict no sales"
            )
            return
        model = fit_regressor(self.vectors, settings)
        yield self._trees(model, done=0)
        scored_df = model.transform(self.vectors).withColumn("own", col("features"))
        for n_fitted in range(
            settings.leg_rounds, settings.rounds, settings.leg_rounds
        ):
            residuals_df = scratch.checkpoint(
                scored_df.select(
                    (col("label") - col("prediction")).alias("label"), "own"
                )
            )
            n_rows, squared_error = residuals_df.agg(
                count("*"), F.sum(col("label") ** 2)
            ).first()
            if n_rows < 2 * settings.min_leaf_rows:
                return
            padded_df = _add_dummy_rows(
                residuals_df, 1 + math.sqrt(squared_error), settings
            )
            model = fit_regressor(padded_df, settings, n_fitted)
            yield self._trees(model, n_fitted)
            scored_df = model.transform(padded_df).filter(col("decoy") == 0)

    def _trees(self, model: GBTRegressionModel, done: int) -> Ensemble:
        """Extract a leg's trees with feature names. Python can only access their nodes through the saved model.

        Each node's `gain` is converted to its split's reduction in squared error, given the tree's step size.
        """
        spark = self.vectors.sparkSession
        n_numeric = len(self.numeric)
        model_path = scratch.new_scratch_path(spark, "regressor")
        model.save(model_path)
        saved_nodes = {
            (index, node.id): node
            for index, node in spark.read.parquet(f"{model_path}/data").collect()
        }
        indicators = self.vocabulary.look_up(
            {node.split.featureIndex - n_numeric for node in saved_nodes.values()}
        )

        def walk(
            tree_index: int, weight: float, saved_id: int, node_id: int
        ) -> Iterator[Node]:
            node = saved_nodes[tree_index, saved_id]
            tree_id = tree_index + max(done, 1)
            if node.leftChild < 0:
                yield Node(tree_id, node_id, None, None, None, weight * node.prediction)
                return
            index = node.split.featureIndex
            values = node.split.leftCategoriesOrThreshold
            left = node.leftChild
            right = node.rightChild
            threshold = values[0]
            if node.split.numCategories > 0:
                # A categorical split lists the categories that go left.
                left, right, threshold = (
                    (left, right, 0.5) if 0 in values else (right, left, 0.5)
                )
            if index >= n_numeric + self.vocabulary.width:
                # Skip this split: only dummy rows take the other branch.
                yield from walk(tree_index, weight, left, node_id)
                return
            feature, level = (
                (self.numeric[index], None)
                if index < n_numeric
                else indicators[index - n_numeric]
            )
            scale = 2 if tree_index else 1
            gain = node.gain * node.rawCount / scale * weight * (2 - weight * scale)
            yield Node(
                tree_id,
                node_id,
                feature,
                threshold,
                gain,
                weight * node.prediction,
                level,
            )
            yield from walk(tree_index, weight, left, 2 * node_id)
            yield from walk(tree_index, weight, right, 2 * node_id + 1)

        tree_weights = list(enumerate(model.treeWeights))[1 if done else 0 :]
        return Ensemble(
            node
            for tree_index, weight in tree_weights
            for node in walk(tree_index, weight, 0, 1)
        )


def assemble_features(
    df: DataFrame, n_numeric: int, vocabulary: Vocabulary
) -> DataFrame:
    """Add a `features` vector: the `numeric` array followed by the one-hot indicators in vocabulary order."""
    spans = vocabulary.spans()
    imputed = array_to_vector(
        transform("numeric", lambda value: coalesce(value, lit(_MISSING_SENTINEL)))
    )
    feature_columns = [
        imputed.alias("_numeric", metadata={"ml_attr": {"num_attrs": n_numeric}})
    ]
    for column, span in spans.items():
        # Unseen values get the index after the last category, which the encoder drops.
        index = coalesce(col(f"_{column}_position") - span.start, lit(len(span)))
        feature_columns.append(
            index.alias(f"_{column}", metadata=_nominal_metadata(len(span) + 1))
        )
    encoded_df = vocabulary.with_positions(df, list(spans)).select(
        *df.columns, *feature_columns
    )
    one_hot_columns = [f"_{column}_indicators" for column in spans]
    if spans:
        encoder = OneHotEncoder(
            inputCols=[f"_{column}" for column in spans], outputCols=one_hot_columns
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembler = VectorAssembler(
        inputCols=["_numeric", *one_hot_columns], outputCol="features"
    )
    return assembler.transform(encoded_df).select(*df.columns, "features")


def fit_regressor(
    vectors: DataFrame, settings: BoostingParams, done: int = 0
) -> GBTRegressionModel:
    """Fit the next leg after `done` trees. Legs after the first include one extra tree for the dummy rows."""
    # MLlib only truncates its growing lineage if a checkpoint directory is set.
    scratch.enable_checkpoints(vectors.sparkSession)
    return GBTRegressor(
        lossType="squared",
        maxIter=min(settings.leg_rounds, settings.rounds - done) + (done > 0),
        # Trees after the first are fitted to the loss gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.depth,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed + done,
    ).fit(vectors)


def _add_dummy_rows(
    errors: DataFrame, scale: float, settings: BoostingParams
) -> DataFrame:
    """Append dummy rows to neutralise MLlib's first tree, which ignores the learning rate.

    There is one dummy group per tree level, with labels so far above `scale` that every split isolates a group.
    The real rows stay in a single leaf with a mean residual of 0, so the tree can be dropped. The dummy rows then
    have zero residuals, so they only shrink the value of the leaf they fall into, by their share of its rows.
    """
    spark = errors.sparkSession
    levels = range(1, settings.depth + 1)
    dummy_rows = [
        (scale * 10**level, level)
        for level in levels
        for _ in range(settings.min_leaf_rows)
    ]
    metadata = errors.schema["own"].metadata
    zeros = array_to_vector(array_repeat(lit(0.0), metadata["ml_attr"]["num_attrs"]))
    dummy_df = (
        scratch.small_table(spark, dummy_rows, "label double, decoy int")
        .coalesce(1)
        .withColumn("own", zeros)
    )
    padded_df = errors.withColumn("decoy", lit(0)).unionByName(dummy_df)
    padded_df = padded_df.withMetadata("own", metadata).withMetadata(
        "decoy", _nominal_metadata(len(levels) + 1)
    )
    n_copies = math.ceil(
        math.log(
            _DUMMY_MISS_PROBABILITY,
            max(1 - settings.feature_fraction, _DUMMY_MISS_PROBABILITY),
        )
    )
    return VectorAssembler(
        inputCols=["own", *["decoy"] * n_copies], outputCol="features"
    ).transform(padded_df)


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}
