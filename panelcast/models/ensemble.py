"""Tree ensembles stored as a flat node table, with methods for scoring DataFrames.

Node 1 is a tree's root, and the children of node n are 2n and 2n + 1. A row goes to 2n + 1 if its feature
value exceeds the node's threshold. Otherwise it goes to 2n, as it does for missing values and unknown features.
If that child does not exist, the tree predicts the current node's score. A tree without a root predicts 0.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from panelcast.functions.metrics import Metric
from panelcast.functions.values import finite_or_null, percent
from panelcast.sources.scratch import small_table

# Ensembles are sent to every executor, so their size is capped. The limit fits 15,000 full trees of depth 6.
MAX_NODES = 2_000_000

NODE_SCHEMA = "tree bigint, node bigint, feature string, threshold double, gain double, score double, level string"


class Node(NamedTuple):
    """A tree node. If `level` is set, it splits on the one-hot indicator for that category of `feature`."""

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    gain: float | None
    score: float
    level: str | None = None


Tree = dict[int, Node]
Columns = Mapping[str, np.ndarray]


class Ensemble:
    """An additive tree ensemble: the prediction is the sum of the tree scores.

    The scoring methods take `features`, the columns available to the trees. Any other feature is treated as unknown.
    """

    def __init__(self, nodes: Iterable[Node]) -> None:
        self.nodes = sorted(nodes, key=lambda node: (node.tree, node.node))
        self.trees: dict[int, Tree] = {}
        for node in self.nodes:
            self.trees.setdefault(node.tree, {})[node.node] = node

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> Ensemble:
        fields = [
            field
            for field in StructType.fromDDL(NODE_SCHEMA)
            if field.name in nodes_df.columns
        ]
        records = nodes_df.select(
            *[col(field.name).cast(field.dataType) for field in fields]
        ).take(MAX_NODES + 1)
        if len(records) > MAX_NODES:
            raise ValueError(f"an ensemble may have at most {MAX_NODES} nodes")
        return cls(Node(*record) for record in records)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return small_table(spark, self.nodes, NODE_SCHEMA)

    def cut(self, last_tree: int) -> Ensemble:
        """Return the ensemble truncated after tree number `last_tree`."""
        return Ensemble(node for node in self.nodes if node.tree <= last_tree)

    def feature_names(self) -> set[str]:
        return {node.feature for node in self.nodes if node.feature is not None}

    def score(self, columns: Columns, size: int) -> np.ndarray:
        """Return predictions for a batch of `size` rows."""
        return sum(
            (_predict_subtree(tree, columns) for tree in self.trees.values()),
            np.zeros(size),
        )

    def prediction(self, features: Collection[str]) -> Column:
        """Return the prediction as a column. Only features used by the trees are sent to the Python workers."""

        @arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(
                self.score(
                    to_columns(pa.RecordBatch.from_struct_array(inputs)), len(inputs)
                )
            )

        return predict(struct(*self._used(features) or [lit(0).alias("_nothing")]))

    def curve(
        self,
        df: DataFrame,
        features: Collection[str],
        metrics: Sequence[Metric],
        start: Column | None = None,
    ) -> DataFrame:
        """Evaluate the metrics against `label` after each tree (`iteration`), in one pass over the labelled rows.

        `start` is the initial prediction from any earlier trees.
        """
        used_features = self._used(features)
        sum_cols = [f"sum_{i}" for i in range(len(metrics))]
        terms = [metric.mean_form.term for metric in metrics if metric.mean_form]

        def iter_staged_predictions(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            columns = to_columns(batch.select(used_features))
            predictions = batch["_start"].to_numpy()
            for tree_number, tree in self.trees.items():
                predictions = predictions + _predict_subtree(tree, columns)
                yield tree_number, predictions

        def sum_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_rows = np.zeros(len(self.trees), np.int64)
            sums = np.zeros((len(terms), len(self.trees)))
            for batch in batches:
                n_rows += batch.num_rows
                for i, (_, predictions) in enumerate(iter_staged_predictions(batch)):
                    sums[:, i] += [
                        term(predictions, batch["label"].to_numpy()).sum()
                        for term in terms
                    ]
            yield pa.record_batch(
                [np.array(list(self.trees), np.int64), n_rows, *sums],
                ["variant", "n", *sum_cols],
            )

        def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _append_predictions(batch.select(["label"]), *stage)
                for batch in batches
                for stage in iter_staged_predictions(batch)
            )

        # Select `start` last: Spark's planning time doubles for each of its input columns selected after it.
        input_df = df.select(
            "label",
            *used_features,
            lit(0.0 if start is None else start).alias("_start"),
        )
        input_df = input_df.filter(col("label").isNotNull())
        if len(terms) == len(metrics):
            schema = ", ".join(
                ["variant bigint", "n bigint", *(f"{name} double" for name in sum_cols)]
            )
            staged_df, n_rows = input_df.mapInArrow(sum_terms, schema).filter(
                col("n") > 0
            ), F.sum("n")
            means = [F.sum(name) / n_rows for name in sum_cols]
            metric_exprs = [
                metric.mean_form.finish(mean).alias(metric.name)
                for metric, mean in zip(metrics, means, strict=True)
            ]
        else:
            staged_df, n_rows = input_df.mapInArrow(
                score_rows, _scored_schema(input_df.select("label"))
            ), count("*")
            metric_exprs = [metric("prediction", "label") for metric in metrics]
        return staged_df.groupBy(col("variant").alias("iteration")).agg(
            n_rows.alias("n_rows"), *metric_exprs
        )

    def explain(
        self, df: DataFrame, features: Collection[str], key: Sequence[str]
    ) -> DataFrame:
        """Decompose each row's `prediction` into a `base` value and a `contribution` per `feature` in the ensemble.

        The score change of each parent-to-child transition is attributed to the parent's feature, and `n_moves`
        counts these transitions. The base is the sum of the root scores and the changes from nodes without a feature.
        """
        used_features = self._used(features)
        feature_names = sorted(self.feature_names())
        index_by_feature = {name: i for i, name in enumerate([*feature_names, None])}
        root_score_sum = sum(tree[1].score for tree in self.trees.values() if 1 in tree)

        def compute_contributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = to_columns(batch.select(used_features))
                size = batch.num_rows
                counts = np.zeros((len(index_by_feature), size), np.int64)
                contributions = np.zeros((len(index_by_feature), size))
                for tree in self.trees.values():
                    for node, child, mask in _iter_transitions(tree, columns, size):
                        counts[index_by_feature[node.feature]] += mask
                        contributions[index_by_feature[node.feature]] += np.where(
                            mask, child.score - node.score, 0.0
                        )
                feature_idx, row_idx = np.indices((len(feature_names), size)).reshape(
                    2, -1
                )
                output_columns = {
                    "feature": pa.array(feature_names, pa.string()).take(feature_idx),
                    "n_moves": counts[feature_idx, row_idx],
                    "contribution": contributions[feature_idx, row_idx],
                    "base": root_score_sum + contributions[-1, row_idx],
                    "prediction": root_score_sum + contributions.sum(axis=0)[row_idx],
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_idx) for name in key} | output_columns
                )

        output_fields = "feature string, n_moves bigint, contribution double, base double, prediction double"
        schema = f"{df.select(*key).schema.toNullable().toDDL()}, {output_fields}"
        return df.select(*dict.fromkeys([*key, *used_features])).mapInArrow(
            compute_contributions, schema
        )

    def withholding(
        self, df: DataFrame, features: Collection[str], metric: Metric
    ) -> DataFrame:
        """Ablate each `feature` in the ensemble, returning the metric with all features (`full`) and `without` it."""
        used_features = self._used(features)
        feature_names = sorted(self.feature_names())
        features_per_tree = [
            {node.feature for node in tree.values()} for tree in self.trees.values()
        ]

        def score_ablations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns, full_predictions = to_columns(
                    batch.select(used_features)
                ), np.zeros(batch.num_rows)
                deltas = dict.fromkeys(feature_names, 0.0)
                for tree, tree_features in zip(
                    self.trees.values(), features_per_tree, strict=True
                ):
                    scores = _predict_subtree(tree, columns)
                    full_predictions = full_predictions + scores
                    for name in tree_features.intersection(used_features):
                        remaining_columns = {
                            other: values
                            for other, values in columns.items()
                            if other != name
                        }
                        deltas[name] = deltas[name] + (
                            _predict_subtree(tree, remaining_columns) - scores
                        )
                baseline_batch = batch.select(["label"]).append_column(
                    "full", pa.array(full_predictions)
                )
                for i, name in enumerate(feature_names):
                    yield _append_predictions(
                        baseline_batch, i, full_predictions + deltas[name]
                    )

        schema = _scored_schema(df.select("label", col("label").alias("full")))
        metrics_df = (
            df.select("label", *used_features)
            .mapInArrow(score_ablations, schema)
            .groupBy("variant")
            .agg(
                metric("full", "label").alias("full"),
                metric("prediction", "label").alias("without"),
            )
        )
        feature = lit(feature_names).cast("array<string>")[col("variant")]
        return metrics_df.select(feature.alias("feature"), "full", "without")

    def _used(self, features: Collection[str]) -> list[str]:
        return sorted(self.feature_names().intersection(features))


def importance(nodes_df: DataFrame) -> DataFrame:
    """Return the split count and percentage of total gain for each feature or one-hot indicator in a node table."""
    name = (
        concat_ws("_", "feature", "level")
        if "level" in nodes_df.columns
        else col("feature")
    )
    splits_df = nodes_df.filter(col("feature").isNotNull()).select(
        name.alias("feature"), finite_or_null("gain").alias("gain")
    )
    totals_df = splits_df.groupBy("feature").agg(
        count("*").alias("split"), F.sum("gain").alias("gain")
    )
    return totals_df.withColumn(
        "gain",
        percent(coalesce("gain", lit(0.0)), splits_df.agg(F.sum("gain")).scalar()),
    )


def to_columns(batch: pa.RecordBatch | pa.Table) -> Columns:
    """Convert the batch's columns to NumPy arrays, with nulls as NaN."""
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }


def _predict_subtree(
    tree: Tree, columns: Columns, number: int = 1, parent_score: float = 0.0
) -> np.ndarray | float:
    """Return each row's prediction from the subtree rooted at node `number`."""
    node = tree.get(number)
    if node is None:
        return parent_score
    left_scores = _predict_subtree(tree, columns, 2 * number, node.score)
    if node.feature not in columns or node.threshold is None:
        return left_scores
    return np.where(
        _goes_right(node, columns),
        _predict_subtree(tree, columns, 2 * number + 1, node.score),
        left_scores,
    )


def _goes_right(node: Node, columns: Columns) -> np.ndarray:
    if node.feature not in columns or node.threshold is None:
        return np.False_
    values = columns[node.feature]
    return (
        values if node.level is None else values == values.dtype.type(node.level)
    ) > node.threshold


def _iter_transitions(
    tree: Tree, columns: Columns, size: int
) -> Iterator[tuple[Node, Node, np.ndarray]]:
    """Yield (parent, child, mask) for each edge, where the mask selects the rows that follow that edge."""
    stack = [(tree[1], np.ones(size, bool))] if 1 in tree else []
    while stack:
        node, node_mask = stack.pop()
        goes_right = _goes_right(node, columns)
        for child_number, child_mask in (
            (2 * node.node, node_mask & ~goes_right),
            (2 * node.node + 1, node_mask & goes_right),
        ):
            if child_number in tree:
                yield node, tree[child_number], child_mask
                stack.append((tree[child_number], child_mask))


def _append_predictions(
    batch: pa.RecordBatch, variant: int, predictions: np.ndarray
) -> pa.RecordBatch:
    variant_batch = batch.append_column("variant", pa.repeat(variant, batch.num_rows))
    return variant_batch.append_column("prediction", pa.array(predictions))


def _scored_schema(passthrough_df: DataFrame) -> str:
    return f"{passthrough_df.schema.toNullable().toDDL()}, variant bigint, prediction double"
