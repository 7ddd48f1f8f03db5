"""Per-group boosted tree ensembles that scale to many groups and skewed group sizes.

MLlib fits one model at a time, so a model per store would take thousands of fits. This module instead
hash-partitions each group's rows into blocks of bounded size and fits all groups at once. Single-block groups
are fitted locally within a task. Larger groups grow one tree level per pass: each block builds a residual
histogram, Spark aggregates the histograms, candidate splits are found per feature, and the best ones are
joined back to the blocks. Both paths produce the same trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, NumericType, StructType

from panelcast.functions.values import finite_or_null
from panelcast.models.ensemble import NODE_SCHEMA, Ensemble, Node, to_columns
from panelcast.models.histograms import (
    Block,
    FeatureLayout,
    Split,
    find_best_splits,
    split_leaves,
)
from panelcast.models.settings import BoostingParams
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.ordering import spread
from panelcast.panel import SALES, Panel
from panelcast.sources.scratch import checkpoint, new_scratch_path, store

# Maximum rows per block. Larger groups are split into smaller blocks so that each pass uses every core.
BLOCK_ROWS = 500_000
_CUTS_PER_BLOCK = 4

# Each group uses equal-width bins over its own range of finite values, so no group affects another's model. Bin 0
# is reserved for missing values. The step count is prime to keep integer values off the bin edges.
_STEPS = 251

# Checkpoint the blocks with updated residuals after this many trees, so that passes don't get progressively slower.
_TREES_PER_LEG = 10
_MAX_BROADCAST_ROWS = 1_000_000

_NODES_TYPE = f"array<struct<{NODE_SCHEMA}>>"
_MODEL_SCHEMA = f"group bigint, nodes {_NODES_TYPE}"
_BLOCK_SCHEMA = "group bigint, block bigint, bins binary, levels binary, errors binary"
_CELL_SCHEMA = (
    "group bigint, node bigint, column bigint, value bigint, n bigint, error double"
)
_SPLIT_SCHEMA = f"{_CELL_SCHEMA}, gain double, left_n bigint, left_error double"


class GroupedTrainer:
    """Partitions rows into blocks and fits one model of `label` for each value of the column `by`.

    The features are the array column `numeric`, whose elements have the given names, and a one-hot indicator
    for each level of the `categorical` columns. Non-integer `categorical` and `by` columns are hash-encoded.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: str,
        numeric: Sequence[str],
        categorical: Sequence[str],
        panel: Panel = SALES,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        self.layout = FeatureLayout(tuple(numeric), tuple(categorical))
        levels = (
            F.array(*[_encode_as_integer(rows, name) for name in categorical])
            .cast("array<bigint>")
            .alias("levels")
        )
        # Feature rows are much wider than their inputs, so recompute them on each pass instead of persisting them.
        rows = rows.select(
            *_partitioning_columns(rows, by, panel), "numeric", levels, "label"
        )
        summary_df = checkpoint(_compute_feature_ranges(rows, len(numeric)))
        self.ranges = broadcast_if_small(summary_df.drop("size"))
        bounds_df = broadcast_if_small(
            checkpoint(summary_df.select("group", _pack_bounds()))
        )
        binned_df = rows.join(bounds_df, "group").select(
            "group", "bits", _bin_features(), "levels", "label"
        )
        self.sizes = summary_df.select(
            "group", "size", _n_blocks(col("size"), block_rows)
        )
        self.large = self.sizes.where(col("blocks") > 1)
        self.n_large = self.large.count()
        self.rows = _assign_blocks(binned_df, self.large, self.n_large)

    def fit(self, settings: BoostingParams) -> DataFrame:
        """Fit the models and return one row per `group`, with its row count `n_train` and its tree `nodes`."""
        model_dfs = [
            self._fit_alone(settings),
            *(self._fit_together(settings) if self.n_large else []),
        ]
        nodes_df = (
            reduce(DataFrame.union, model_dfs)
            .groupBy("group")
            .agg(flatten(collect_list("nodes")).alias("nodes"))
        )
        models_df = self.sizes.join(nodes_df, "group").join(self.ranges, "group")
        return models_df.select(
            "group",
            col("size").alias("n_train"),
            transform("nodes", self._unbin).alias("nodes"),
        )

    def _unbin(self, node: Column) -> Column:
        """Convert a numeric split's threshold from a bin index to that bin's upper edge."""
        feature_idx = (
            array_position(lit(list(self.layout.numeric)), node["feature"]) - 1
        ).cast("int")
        low = get("lows", feature_idx)
        high = get("highs", feature_idx)
        split_bin = node["threshold"]
        upper_edge = when(split_bin == 0, -sys.float_info.max).otherwise(
            low + (high - low) * (split_bin - 1) / _STEPS
        )
        return node.withField(
            "threshold", when(node["level"].isNull(), upper_edge).otherwise(split_bin)
        )

    def _blocks(self, condition: Column) -> GroupedData:
        return spread(self.rows.where(condition), "group", "block").groupBy(
            "group", "block"
        )

    def _fit_alone(self, settings: BoostingParams) -> DataFrame:
        """Fit each single-block group locally within a task."""
        layout = self.layout
        schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))

        def fit_group(rows: pa.Table) -> pa.Table:
            block = Block(layout, **_to_feature_major(rows))
            nodes = []
            for tree_number in range(1, settings.rounds + 1):
                tree = {}
                for _ in range(settings.depth):
                    splits = find_best_splits(
                        block.histogram(tree, tree_number, settings), layout, settings
                    )
                    tree = split_leaves(tree, tree_number, splits, layout, settings)
                block.subtract(tree)
                nodes.extend(tree.values())
            return pa.table([rows["group"][:1], [nodes]], schema)

        return self._blocks(col("blocks") == 1).applyInArrow(fit_group, _MODEL_SCHEMA)

    def _fit_together(self, settings: BoostingParams) -> Iterator[DataFrame]:
        """Run distributed training for multi-block groups, yielding the trees from each checkpoint interval."""
        layout, blocks = self.layout, self._blocks(col("blocks") > 1).applyInArrow(
            _pack_block, _BLOCK_SCHEMA
        )
        max_nodes = self.n_large * _TREES_PER_LEG * 2 ** (settings.depth + 1)

        def join_models(blocks: DataFrame, models_df: DataFrame) -> DataFrame:
            if max_nodes <= _MAX_BROADCAST_ROWS:
                return blocks.join(broadcast(models_df), "group")
            return blocks.join(
                _replicate_per_block(models_df, self.large), ["group", "block"]
            )

        def materialise(models_df: DataFrame) -> DataFrame:
            # A checkpoint would preserve the optimizer's size estimate, which is squared on every pass.
            if max_nodes <= _MAX_BROADCAST_ROWS:
                return models_df.sparkSession.createDataFrame(
                    models_df.toArrow(), models_df.schema
                )
            return store(models_df, new_scratch_path(models_df.sparkSession, "trees"))

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record, block in _unpack_blocks(batches, layout):
                for tree in _deserialise_ensemble(record["nodes"][0]).trees.values():
                    block.subtract(tree)
                yield record.drop_columns(["errors", "nodes"]).append_column(
                    "errors", [block.errors.tobytes()]
                )

        for first_tree in range(1, settings.rounds + 1, _TREES_PER_LEG):
            blocks = checkpoint(blocks)
            models_df = self.large.select(
                "group", F.array().cast(_NODES_TYPE).alias("nodes")
            )
            for tree_number in range(
                first_tree, min(first_tree + _TREES_PER_LEG, settings.rounds + 1)
            ):
                for _ in range(settings.depth):
                    models_df = materialise(
                        _grow_tree_level(
                            join_models(blocks, models_df),
                            models_df,
                            tree_number,
                            layout,
                            settings,
                        )
                    )
            yield models_df
            blocks = join_models(blocks, models_df).mapInArrow(
                update_residuals, _BLOCK_SCHEMA
            )


def predict_per_group(
    rows: DataFrame,
    models_df: DataFrame,
    by: str,
    features: Sequence[str],
    passthrough_cols: Sequence[str],
    panel: Panel = SALES,
    block_rows: int = BLOCK_ROWS // 5,
) -> DataFrame:
    """Return each row's `passthrough_cols`, its group's `n_train` and its `prediction` (null without a model)."""
    inputs = [
        (
            name
            if isinstance(rows.schema[name].dataType, NumericType)
            else _encode_as_integer(rows, name)
        )
        for name in features
    ]
    rows = checkpoint(
        rows.select(
            *_partitioning_columns(rows, by, panel),
            *passthrough_cols,
            struct(*inputs).alias("inputs"),
        )
    )
    sizes_df = _compute_group_sizes(rows, block_rows)
    large_groups_df = sizes_df.where(col("blocks") > 1)

    def predict_block(block: pa.Table, model: pa.Table) -> pa.Table:
        n_train = 0
        prediction = pa.nulls(block.num_rows, pa.float64())
        if model.num_rows:
            n_train = model["n_train"][0].as_py()
            columns = to_columns(pa.Table.from_struct_array(block["inputs"]))
            prediction = pa.array(
                _deserialise_ensemble(model["nodes"][0]).score(columns, block.num_rows)
            )
        output = block.select(passthrough_cols).append_column(
            "n_train", pa.repeat(n_train, block.num_rows)
        )
        return output.append_column("prediction", prediction)

    schema = f"{rows.select(*passthrough_cols).schema.toNullable().toDDL()}, n_train bigint, prediction double"
    blocks = _assign_blocks(rows, large_groups_df, large_groups_df.count()).groupBy(
        "group", "block"
    )
    replicated_models = checkpoint(_replicate_per_block(models_df, sizes_df)).groupBy(
        "group", "block"
    )
    return blocks.cogroup(replicated_models).applyInArrow(predict_block, schema)


def _grow_tree_level(
    blocks: DataFrame,
    models_df: DataFrame,
    number: int,
    layout: FeatureLayout,
    settings: BoostingParams,
) -> DataFrame:
    """Add one level to tree `number` of each model. Each block must already be joined to its group's `nodes`."""
    schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record, block in _unpack_blocks(batches, layout):
            completed_trees = _deserialise_ensemble(record["nodes"][0]).trees
            current_tree = completed_trees.pop(number, {})
            for tree in completed_trees.values():
                block.subtract(tree)
            histogram = pa.record_batch(block.histogram(current_tree, number, settings))
            yield histogram.add_column(
                0, "group", pa.repeat(record["group"][0], histogram.num_rows)
            )

    def find_candidate_splits(histogram: pa.Table) -> pa.Table:
        splits = find_best_splits(
            to_columns(histogram.sort_by("value")), layout, settings
        )
        return pa.Table.from_pylist(
            [
                {"group": histogram["group"][0].as_py(), **split._asdict()}
                for split in splits
            ]
        )

    def apply_best_splits(candidates: pa.Table, model: pa.Table) -> pa.Table:
        trees = _deserialise_ensemble(model["nodes"][0]).trees
        splits = [
            Split(**record) for record in candidates.drop_columns("group").to_pylist()
        ]
        trees[number] = split_leaves(
            trees.get(number, {}), number, splits, layout, settings
        )
        return pa.table(
            [
                model["group"],
                [[node for tree in trees.values() for node in tree.values()]],
            ],
            schema,
        )

    histograms_df = (
        blocks.mapInArrow(build_histograms, _CELL_SCHEMA)
        .groupBy("group", "node", "column", "value")
        .agg(F.sum("n").alias("n"), F.sum("error").alias("error"))
    )
    candidates_df = histograms_df.groupBy("group", "column").applyInArrow(
        find_candidate_splits, _SPLIT_SCHEMA
    )
    return (
        candidates_df.groupBy("group")
        .cogroup(models_df.groupBy("group"))
        .applyInArrow(apply_best_splits, _MODEL_SCHEMA)
    )


def _encode_as_integer(rows: DataFrame, name: str) -> Column:
    """Cast an integer column to bigint, or hash a column of any other type."""
    is_integral = isinstance(rows.schema[name].dataType, IntegralType)
    return (col(name).cast("bigint") if is_integral else xxhash64(name)).alias(name)


def _partitioning_columns(rows: DataFrame, by: str, panel: Panel) -> list[Column]:
    return [
        _encode_as_integer(rows, by).alias("group"),
        xxhash64(*panel.row_key).alias("bits"),
    ]


def _compute_feature_ranges(rows: DataFrame, n_numeric: int) -> DataFrame:
    """Return each group's `size` and the finite minimum (`lows`) and maximum (`highs`) of each `numeric` feature."""

    def compute_partial_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            run_starts = np.flatnonzero(
                np.append(True, group_ids[1:] != group_ids[:-1])
            )
            values = (
                batch["numeric"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(group_ids), n_numeric)
            )
            values = np.where(np.isfinite(values), values, np.nan)
            lows, highs = (
                list(ufunc.reduceat(values, run_starts)) for ufunc in (np.fmin, np.fmax)
            )
            sizes = np.diff(run_starts, append=len(group_ids))
            yield pa.record_batch(
                {
                    "group": group_ids[run_starts],
                    "size": sizes,
                    "lows": lows,
                    "highs": highs,
                }
            )

    schema = "group bigint, size bigint, lows array<double>, highs array<double>"
    range_exprs = [
        F.array(
            *[agg_fn(finite_or_null(col(name)[i])) for i in range(n_numeric)]
        ).alias(name)
        for name, agg_fn in (("lows", F.min), ("highs", F.max))
    ]
    partial_ranges_df = rows.select("group", "numeric").mapInArrow(
        compute_partial_ranges, schema
    )
    return partial_ranges_df.groupBy("group").agg(
        F.sum("size").alias("size"), *range_exprs
    )


def _pack_bounds() -> Column:
    """Pack `lows` and `highs` into one binary value, which is much cheaper than arrays to send with every row."""

    @arrow_udf("binary")
    def to_bytes(bounds: pa.Array) -> pa.Array:
        return pa.array(
            [
                group_bounds.values.to_numpy(zero_copy_only=False).tobytes()
                for group_bounds in bounds
            ],
            pa.binary(),
        )

    return to_bytes(concat("lows", "highs")).alias("bounds")


def _bin_features() -> Column:
    """Encode each value in `numeric` as a one-byte bin index, using the ranges in `bounds`."""

    @arrow_udf("binary")
    def to_bytes(numeric: pa.Array, bounds: pa.Array) -> pa.Array:
        values = (
            numeric.flatten().to_numpy(zero_copy_only=False).reshape(len(numeric), -1)
        )
        low, high = np.hsplit(
            np.frombuffer(b"".join(bounds.to_numpy(False))).reshape(len(numeric), -1), 2
        )
        steps = np.ceil(_STEPS * (values - low) / np.where(high > low, high - low, 1))
        bins = (
            np.nan_to_num(1 + np.clip(steps, 0, _STEPS))
            .astype(np.uint8)
            .reshape(len(numeric), -1)
        )
        return pa.Array.from_buffers(
            pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    return to_bytes("numeric", "bounds").alias("bins")


def _compute_group_sizes(rows: DataFrame, block_rows: int) -> DataFrame:
    size = count("*")
    return checkpoint(
        rows.groupBy("group").agg(size.alias("size"), _n_blocks(size, block_rows))
    )


def _n_blocks(size: Column, block_rows: int) -> Column:
    return (
        when(size <= block_rows, 1)
        .otherwise(ceil(size * _CUTS_PER_BLOCK / block_rows))
        .alias("blocks")
    )


def _assign_blocks(rows: DataFrame, large: DataFrame, n_large: int) -> DataFrame:
    """Assign each row to a `block` by its hash. Only multi-block groups need a block count lookup."""
    lookup_df = large.select("group", "blocks")
    joined_df = rows.join(
        broadcast(lookup_df) if n_large <= _MAX_BROADCAST_ROWS else lookup_df,
        "group",
        "left",
    )
    return (
        joined_df.fillna({"blocks": 1})
        .withColumn("block", pmod("bits", "blocks"))
        .drop("bits")
    )


def _replicate_per_block(models_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return models_df.join(sizes_df, "group").select(
        *models_df.columns, block_ids.alias("block")
    )


def _to_feature_major(rows: pa.Table) -> dict[str, np.ndarray]:
    """Convert rows to the arrays of a `Block`, with each feature's values contiguous in memory."""
    bins = np.frombuffer(b"".join(rows["bins"].to_numpy()), np.uint8).reshape(
        rows.num_rows, -1
    )
    levels = (
        rows["levels"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
    return {
        "bins": bins.T.copy(),
        "levels": levels.T.copy(),
        "errors": rows["label"].to_numpy(),
    }


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialise a block into a single record, so that later passes avoid row-by-row conversion."""
    packed = {
        name: [array.tobytes()] for name, array in _to_feature_major(rows).items()
    }
    return pa.table({"group": rows["group"][:1], "block": rows["block"][:1], **packed})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], layout: FeatureLayout
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            bins, levels, residuals = (
                np.frombuffer(batch[name][row_idx].as_buffer(), dtype)
                for name, dtype in (
                    ("bins", np.uint8),
                    ("levels", np.int64),
                    ("errors", np.float64),
                )
            )
            n_rows = len(residuals)
            yield batch.slice(row_idx, 1), Block(
                layout, bins.reshape(-1, n_rows), levels.reshape(-1, n_rows), residuals
            )


def _deserialise_ensemble(nodes: pa.ListScalar) -> Ensemble:
    return Ensemble(Node(**node) for node in nodes.as_py())
