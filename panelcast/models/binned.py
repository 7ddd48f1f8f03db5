"""Histogram-based gradient boosting on a full table, at a cost independent of the number of one-hot indicators.

Each row has one active indicator per categorical column, so it is stored as one byte per numeric feature and one
vocabulary index per categorical column. For each tree level, Spark aggregates residuals by bin and by indicator. All
rows are used and every indicator is a split candidate, but rows are never expanded to the full vocabulary width.
"""

from __future__ import annotations

import copy
import logging
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from panelcast.functions.metrics import Metric
from panelcast.models.ensemble import Ensemble, Node, Tree
from panelcast.models.histograms import N_BINS, TIE_FACTOR
from panelcast.models.matrix import MatrixReader, to_feature_major
from panelcast.models.settings import BoostingParams
from panelcast.operators.encoding import Vocabulary
from panelcast.session import without_batch_byte_limit
from panelcast.sources import scratch

log = logging.getLogger(__name__)

# Smaller than any real value, so missing values go left at every split, as they do in scoring.
_MISSING_SENTINEL = -1e30
_BLOCK_ROWS, _MOST_TASK_ROWS = 50_000, 2_500_000
# Above this many partitions, partial sums are combined with a two-level tree reduction.
_MAX_DIRECT_SUMS = 64
# Intervals, in trees, for re-caching blocks with updated residuals and for checkpointing to truncate their lineage.
_TREES_PER_CACHE, _TREES_PER_CHECKPOINT = 20, 400
# With a serialised storage level, Spark would decompress and copy all blocks for every level of every tree.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Bins are first looked up on a uniform grid with this many steps. Steps containing a bin edge are marked `_UNSURE`.
_GRID_STEPS, _UNSURE = 16_384, N_BINS - 1


class _Block(NamedTuple):
    """A block of rows in feature-major layout: bin indices, active indicator positions and residuals (`errors`).

    During training, a node's `feature` is a histogram cell index: `N_BINS` cells per numeric feature, then one per
    indicator. The residuals start as the labels, which are only saved to `set_aside` on the first residual update.
    """

    bins: np.ndarray
    positions: np.ndarray
    errors: np.ndarray
    set_aside: np.ndarray = np.empty(0)

    @property
    def labels(self) -> np.ndarray:
        return self.set_aside if len(self.set_aside) else self.errors

    def take(self, rows: np.ndarray) -> _Block:
        """Return the features and residuals at the given row indices."""
        return _Block(
            *(
                values.take(rows, axis=-1)
                for values in (self.bins, self.positions, self.errors)
            )
        )

    def members(self, tree: Tree) -> dict[int, np.ndarray]:
        """Return a boolean mask of the rows that reach each node."""
        masks = {1: np.ones(len(self.errors), bool)}
        for node_id, node in sorted(tree.items()):
            if node.feature is not None:
                column, split_bin = divmod(node.feature, N_BINS)
                if column < len(self.bins):
                    right = self.bins[column] > split_bin
                else:
                    right = (
                        self.positions == node.feature - N_BINS * len(self.bins)
                    ).any(axis=0)
                masks[2 * node_id], masks[2 * node_id + 1] = (
                    masks[node_id] & ~right,
                    masks[node_id] & right,
                )
        return masks

    def scores(self, tree: Tree) -> np.ndarray:
        """Return the tree's prediction for each row."""
        masks = self.members(tree)
        leaves = [node for node in tree.values() if node.feature is None]
        leaf_indices = np.zeros(len(self.errors), np.min_scalar_type(len(leaves)))
        for index, leaf in enumerate(leaves):
            leaf_indices += masks[leaf.node] * leaf_indices.dtype.type(index)
        return np.array([leaf.score for leaf in leaves]).take(leaf_indices)

    def after(self, trees: Sequence[Tree]) -> _Block:
        """Return the block with the trees' predictions subtracted from its residuals."""
        residuals = self.errors
        for tree in trees:
            residuals = residuals - self.scores(tree)
        return self._replace(errors=residuals, set_aside=self.labels)


class BinnedTrainer:
    """Trainer that prepares rows once and fits their `label` with any settings that share the same `max_bins`.

    The features are the vocabulary's indicators and the `numeric` array, whose nullable elements have the given names.
    If a `reader` is given, it supplies the numeric values instead. `sample` should hold about `sample_size` rows. Its
    arrays determine the bin edges and help avoid passes over the data, but are never used to choose a split.
    """

    def __init__(
        self,
        rows: DataFrame,
        numeric: Sequence[str],
        vocabulary: Vocabulary,
        sample: DataFrame,
        n_rows: int,
        max_bins: int = BoostingParams.max_bins,
        reader: MatrixReader | None = None,
    ) -> None:
        if not 2 <= max_bins <= N_BINS:
            raise ValueError(
                f"max_bins must be from 2 to {N_BINS}, not {max_bins}; the learner 'mllib' takes more"
            )
        self.numeric = list(numeric)
        self.vocabulary = vocabulary
        self.n_rows = n_rows
        self.max_bins = max_bins
        to_blocks = (
            _blocks_of_narrow_rows if reader and reader.widens else _blocks_of_wide_rows
        )
        reader = reader or MatrixReader.of_arrays(len(numeric))
        # Out-of-vocabulary values share the position after the last indicator.
        position_columns = [f"_{name}_position" for name in vocabulary.columns]
        positions = [
            coalesce(name, lit(vocabulary.width)).alias(name)
            for name in position_columns
        ]
        position_type = np.int16 if vocabulary.width < 2**15 else np.int32
        encoded_df, sample = (
            vocabulary.with_positions(df, vocabulary.columns) for df in (rows, sample)
        )
        encoded_df = encoded_df.select(
            *dict.fromkeys(reader.columns), col("label").cast("double"), *positions
        )
        with without_batch_byte_limit(rows.sparkSession):
            table = sample.select(
                "numeric", lit(0.0).alias("label"), *positions
            ).toArrow()
            values = to_feature_major(table["numeric"], len(numeric))
            self.edges = [
                _compute_bin_edges(np.fmax(column, _MISSING_SENTINEL), max_bins)
                for column in values
            ]
            self._sample = _to_block(
                list(map(_make_binner, self.edges)),
                position_columns,
                position_type,
                table,
                values,
            )
            self.blocks = to_blocks(
                encoded_df,
                n_rows,
                partial(
                    _bin_batches, self.edges, position_columns, position_type, reader
                ),
            )
        self._usable = list(range(len(self.numeric)))
        self._spark = rows.sparkSession
        scratch.enable_checkpoints(self._spark)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the binned rows for all fits inside the context. Lost partitions are recomputed."""
        if self.blocks.is_cached:
            yield
            return
        self.blocks.persist(_STORAGE_LEVEL)
        try:
            yield
        finally:
            self.blocks.unpersist()

    def restricted_to(self, numeric: Sequence[str]) -> BinnedTrainer:
        """Return a trainer that shares the binned rows but uses only the given subset of numeric features."""
        trainer = copy.copy(self)
        trainer._usable = [self.numeric.index(name) for name in numeric]
        return trainer

    def fit(self, settings: BoostingParams) -> Ensemble:
        """Fit all `settings.rounds` trees."""
        return Ensemble(node for leg in self.legs(settings) for node in leg.nodes)

    def legs(self, settings: BoostingParams) -> Iterator[Ensemble]:
        """Lazily fit and yield the trees of each leg (a batch of boosting rounds)."""
        with closing(self._legs(settings)) as legs:
            for trees, _ in legs:
                yield self._named(trees)

    def watched_legs(
        self, settings: BoostingParams, metrics: Sequence[Metric]
    ) -> Iterator[tuple[Ensemble, DataFrame]]:
        """Yield each leg with its `Ensemble.curve` on the training rows. Every metric must have a `mean_form`.

        Thresholds are bin edges, so the cached bins follow the same path through a tree as the raw features would.
        """
        terms = [metric.mean_form.term for metric in metrics]
        names = [f"mean_{i}" for i in range(len(metrics))]
        schema = ", ".join(
            ["iteration bigint", "n_rows bigint", *(f"{name} double" for name in names)]
        )
        exprs = [
            metric.mean_form.finish(col(names[i])).alias(metric.name)
            for i, metric in enumerate(metrics)
        ]
        prior_trees = []
        with closing(self._legs(settings)) as legs:
            for trees, blocks in legs:
                means = (
                    _added_up(
                        blocks.map(
                            partial(_sum_metric_terms, prior_trees, trees, terms)
                        )
                    )
                    / self.n_rows
                )
                points = [
                    (i, self.n_rows, *row)
                    for i, row in enumerate(means.tolist(), len(prior_trees) + 1)
                ]
                curve = scratch.small_table(self._spark, points, schema).select(
                    "iteration", "n_rows", *exprs
                )
                yield self._named(trees), curve
                prior_trees = [*prior_trees, *trees]

    def _legs(self, settings: BoostingParams) -> Iterator[tuple[list[Tree], RDD]]:
        """Yield each leg's trees along with the currently cached blocks."""
        if settings.max_bins != self.max_bins:
            raise ValueError(
                f"the rows were cut into {self.max_bins} bins, not {settings.max_bins}"
            )
        if not self.n_rows:
            log.warning(
                "there are no labelled rows to learn from; the model will predict no sales"
            )
            return
        blocks = self.blocks
        pending = ()
        leg_trees = []
        estimate = None
        shared_blocks = blocks if blocks.is_cached else None
        blocks.persist(_STORAGE_LEVEL)
        try:
            for tree_id in range(1, settings.rounds + 1):
                if len(pending) == _TREES_PER_CACHE:
                    stale_blocks, blocks, pending = (
                        blocks,
                        _update_residuals(blocks, pending, tree_id - 1),
                        (),
                    )
                    if stale_blocks is not shared_blocks:
                        stale_blocks.unpersist()
                tree, root_hist = self._grow(
                    blocks, pending, tree_id, settings, estimate
                )
                pending, leg_trees, estimate = (
                    (*pending, tree),
                    [*leg_trees, tree],
                    self._root_after(tree, root_hist),
                )
                if len(leg_trees) == settings.leg_rounds or tree_id == settings.rounds:
                    yield leg_trees, blocks
                    leg_trees = []
        finally:
            if blocks is not shared_blocks:
                blocks.unpersist()

    def _grow(
        self,
        blocks: RDD,
        pending: Sequence[Tree],
        number: int,
        settings: BoostingParams,
        estimate: np.ndarray | None,
    ) -> tuple[Tree, np.ndarray]:
        """Grow one tree level by level and return it with its root histogram.

        Only the smaller sibling's histogram is aggregated; the other is derived by subtraction from the parent.
        The root pass also speculatively aggregates the child predicted by `estimate`, the estimated root histogram.
        If the actual histogram gives the same split, the second level needs no pass. A misprediction costs time but
        never changes the tree.
        """
        rate = settings.learning_rate if number > 1 else 1.0
        width = self.vocabulary.width

        def make_leaf(node: int, count: float, residual_sum: float) -> Node:
            return Node(
                number, node, None, None, None, float(rate * residual_sum / count)
            )

        def split_level(tree: Tree, level_hists: dict[int, np.ndarray]) -> list[int]:
            """Add the level's nodes and their children to the tree, and return the smaller child of each split."""
            smaller_children = []
            for node, hist in level_hists.items():
                total = hist[:, -1]
                tree[node] = make_leaf(node, *total)
                cell, gain, left = self._best_split(
                    hist, settings, [settings.seed % 2**64, number, node]
                )
                if gain > 1e-12 * total[0]:
                    tree[node] = tree[node]._replace(
                        feature=cell, gain=gain * rate * (2 - rate)
                    )
                    tree[2 * node], tree[2 * node + 1] = make_leaf(
                        2 * node, *left
                    ), make_leaf(2 * node + 1, *(total - left))
                    smaller_children.append(2 * node + int(2 * left[0] > total[0]))
            return smaller_children

        def aggregate(tree: Tree, nodes: list[int]) -> dict[int, np.ndarray]:
            build = partial(
                _build_residual_histograms,
                pending,
                tree,
                nodes,
                self._usable,
                width,
                estimate is None,
            )
            return dict(zip(nodes, _added_up(blocks.map(build)), strict=True))

        tree, predicted_tree = {}, {}
        predicted_ids = (
            split_level(predicted_tree, {1: estimate})
            if estimate is not None and settings.depth > 1
            else []
        )
        precomputed = aggregate(predicted_tree, [1, *predicted_ids])
        root_hist = precomputed.pop(1)
        if estimate is not None:
            # Root row counts are the same for every tree, so they are computed only once.
            root_hist[0] = estimate[0]
        parent_hists = {1: root_hist}
        next_ids = split_level(tree, parent_hists)
        for _ in range(1, settings.depth):
            if not next_ids:
                break
            hists = (
                precomputed
                if next_ids == predicted_ids
                and tree[1].feature == predicted_tree[1].feature
                else aggregate(tree, next_ids)
            )
            hists |= {
                node ^ 1: parent_hists[node // 2] - hist for node, hist in hists.items()
            }
            next_ids, parent_hists = split_level(tree, hists), hists
        return tree, root_hist

    def _root_after(self, tree: Tree, root_hist: np.ndarray) -> np.ndarray:
        """Estimate the next root histogram from the tree's predictions on the sample."""
        scored = self._sample._replace(errors=self._sample.scores(tree))
        (delta,) = _build_residual_histograms(
            (), {}, [1], self._usable, self.vocabulary.width, False, scored
        )
        return np.array(
            [
                root_hist[0],
                root_hist[1] - delta[1] * self.n_rows / max(len(scored.errors), 1),
            ]
        )

    def _best_split(
        self, hist: np.ndarray, settings: BoostingParams, seed: list[int]
    ) -> tuple[int, float, np.ndarray]:
        """Return the cell, squared-error gain and left-child totals of the best split in a random feature subset."""
        n_numeric = len(self.numeric)
        n_features = len(self._usable) + self.vocabulary.width
        cumulative = (
            hist[:, : N_BINS * n_numeric]
            .reshape(2, n_numeric, N_BINS)
            .cumsum(axis=2)
            .reshape(2, -1)
        )
        left = np.hstack([cumulative, hist[:, -1:] - hist[:, N_BINS * n_numeric : -2]])
        mask = np.random.default_rng(seed).permutation(n_features) < math.ceil(
            n_features * settings.feature_fraction
        )
        sampled = {
            column
            for column, is_sampled in zip(self._usable, mask, strict=False)
            if is_sampled
        }
        has_edge = [
            (column in sampled) & (np.arange(N_BINS) < len(edges))
            for column, edges in enumerate(self.edges)
        ]
        (n, residual_sum), (left_n, left_sum) = hist[:, -1], left
        is_valid = np.concatenate([*has_edge, mask[len(self._usable) :]])
        is_valid &= np.minimum(left_n, n - left_n) >= settings.min_leaf_rows
        centred_sum = left_sum - left_n / n * residual_sum
        gains = np.divide(
            centred_sum**2,
            left_n * (n - left_n) / n,
            out=np.zeros(len(left_n)),
            where=is_valid,
        )
        cell = int(np.argmax(gains >= gains.max() * TIE_FACTOR))
        return cell, float(gains[cell]), left[:, cell]

    def _named(self, trees: Sequence[Tree]) -> Ensemble:
        """Convert the trees to an ensemble, resolving cell indices to feature names and thresholds."""
        nodes = [node for tree in trees for node in tree.values()]
        offset = N_BINS * len(self.numeric)
        indicators = self.vocabulary.look_up(
            {node.feature - offset for node in nodes if node.feature is not None}
        )

        def resolve_feature(node: Node) -> Node:
            if node.feature is None:
                return node
            if node.feature >= offset:
                feature, level = indicators[node.feature - offset]
                return node._replace(feature=feature, threshold=0.5, level=level)
            column, split_bin = divmod(node.feature, N_BINS)
            return node._replace(
                feature=self.numeric[column],
                threshold=float(self.edges[column][split_bin]),
            )

        return Ensemble(map(resolve_feature, nodes))


def sample_size(max_bins: int) -> int:
    """Return the number of rows to sample for computing bin edges. Matches MLlib's sample size."""
    return max(max_bins**2, 10_000)


def _coalesce_evenly(rdd: RDD, n_rows: int) -> RDD:
    """Coalesce to the fewest bounded-size tasks that give equal tasks per core and equal partitions per task.

    This avoids stragglers: every level of every tree waits for the busiest core.
    """
    cores = rdd.context.defaultParallelism
    max_waves, min_waves = (
        max(math.ceil(n / cores), 1)
        for n in (rdd.getNumPartitions(), n_rows / _MOST_TASK_ROWS)
    )
    return rdd.coalesce(
        cores
        * next(
            (n for n in range(min_waves, max_waves) if max_waves % n == 0), max_waves
        )
    )


def _added_up(parts: RDD) -> np.ndarray:
    return parts.treeReduce(
        operator.add, 1 if parts.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
    )


def _update_residuals(blocks: RDD, trees: Sequence[Tree], done: int) -> RDD:
    """Subtract the trees' predictions from the residuals and cache the updated blocks."""
    updated_blocks = blocks.map(lambda block: block.after(trees)).persist(
        _STORAGE_LEVEL
    )
    if done % _TREES_PER_CHECKPOINT == 0:
        updated_blocks.checkpoint()
    updated_blocks.count()
    return updated_blocks


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges at midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    steps = np.arange(max_bins - 1)
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    nearest = np.searchsorted(midranks, (steps + 1) * len(values) / max_bins, "right")
    # A frequent value can produce duplicate edges, so shift those to the following values.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _make_binner(edges: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each value to its bin index: the number of edges below it, or 0 for NaN.

    The first edge is compared directly, and a lookup table counts the other edges below the value's grid step. Only
    values that share a step with one of those edges need a binary search.
    """
    real_edges = edges[np.abs(edges) < -_MISSING_SENTINEL / 4]
    low, high = (real_edges[0], real_edges[-1]) if len(real_edges) else (0.0, 0.0)
    first_edge = edges.min(initial=np.inf)
    step_size = max(high - low, 1e-9) / _GRID_STEPS
    low, high = low - 2 * step_size, high + 2 * step_size

    def to_grid_indices(values: np.ndarray) -> np.ndarray:
        scaled = np.fmax(values, low)
        np.fmin(scaled, high, out=scaled)
        scaled -= low
        scaled *= 1 / step_size
        return scaled.astype(np.intp)

    edge_counts = np.bincount(
        to_grid_indices(edges[1:]), minlength=to_grid_indices(np.array([high]))[0] + 1
    )
    bin_lookup = np.where(edge_counts, _UNSURE, 1 + edge_counts.cumsum()).astype(
        np.uint8
    )

    def assign_bins(values: np.ndarray) -> np.ndarray:
        bins = bin_lookup.take(to_grid_indices(values)) * (values > first_edge)
        ambiguous = np.flatnonzero(bins == _UNSURE)
        bins[ambiguous] = np.searchsorted(edges, values[ambiguous])
        return bins

    return assign_bins


def _to_block(
    binners: Sequence[Callable],
    names: Sequence[str],
    position_type: type,
    rows: pa.RecordBatch | pa.Table,
    values: Iterable[np.ndarray],
) -> _Block:
    bins = np.array(
        [binner(column) for binner, column in zip(binners, values, strict=True)],
        np.uint8,
    )
    positions = np.array([rows[name].to_numpy() for name in names], position_type)
    return _Block(
        *(arr.reshape(len(arr), len(rows)) for arr in (bins, positions)),
        rows["label"].to_numpy().copy(),
    )


def _bin_batches(
    edges: Sequence[np.ndarray],
    names: Sequence[str],
    position_type: type,
    reader: MatrixReader,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Block]:
    """Convert Arrow batches of features, `label` and the position columns in `names` to binned blocks."""

    def concat_blocks(parts: list[_Block]) -> _Block:
        return _Block(
            *(np.concatenate(field, axis=-1) for field in zip(*parts, strict=True))
        )

    parts, binners = [], [_make_binner(feature_edges) for feature_edges in edges]
    for batch, values in reader.read(batches):
        parts.append(_to_block(binners, names, position_type, batch, values))
        if sum(len(part.errors) for part in parts) >= _BLOCK_ROWS:
            yield concat_blocks(parts)
            parts = []
    if parts:
        yield concat_blocks(parts)


def _blocks_of_narrow_rows(rows: DataFrame, n_rows: int, binned: Callable) -> RDD:
    """Convert to an RDD, then bin. Used for rows smaller than their bins, as the conversion is expensive per byte."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for batch in batches:
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                writer.write(batch)
            yield pa.record_batch({"stream": [stream.getvalue().to_pybytes()]})

    def deserialise(record: Row) -> Iterable[pa.RecordBatch]:
        return pa.ipc.open_stream(
            pa.py_buffer(record.stream),
            options=pa.ipc.IpcReadOptions(use_threads=False),
        )

    return (
        _coalesce_evenly(rows.mapInArrow(serialise, "stream binary").rdd, n_rows)
        .flatMap(deserialise)
        .mapPartitions(binned)
    )


def _blocks_of_wide_rows(rows: DataFrame, n_rows: int, binned: Callable) -> RDD:
    """Bin, then convert to an RDD. Used for rows with precomputed features, which are larger than their bins."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"arrays": [pickle.dumps(tuple(block))]})
            for block in binned(batches)
        )

    records = _coalesce_evenly(rows.mapInArrow(serialise, "arrays binary").rdd, n_rows)
    return records.map(lambda record: _Block(*pickle.loads(record.arrays)))


def _sum_metric_terms(
    earlier: Sequence[Tree],
    trees: Sequence[Tree],
    terms: Sequence[Callable],
    block: _Block,
) -> np.ndarray:
    """Sum each metric term over the block, using the cumulative predictions after each tree."""
    predictions, sums = sum(map(block.scores, earlier), np.zeros(len(block.errors))), []
    for tree in trees:
        predictions = predictions + block.scores(tree)
        sums.append([term(predictions, block.labels).sum() for term in terms])
    return np.array(sums)


def _build_residual_histograms(
    finished: Sequence[Tree],
    growing: Tree,
    nodes: Sequence[int],
    usable: Sequence[int],
    width: int,
    counting_root: bool,
    block: _Block,
) -> np.ndarray:
    """Return each node's row counts and residual sums: per cell, then for out-of-vocabulary values, then in total."""
    masks = block.members(growing)
    indicator_offset = N_BINS * len(block.bins)
    hists = np.zeros((len(nodes), 2, indicator_offset + width + 2))
    if 1 in nodes:
        block, finished = block.after(finished), ()
    for (counts, residual_sums), node in zip(hists, nodes, strict=True):
        if not masks[node].any():
            continue
        node_block = (
            block
            if node == 1
            else block.take(np.flatnonzero(masks[node])).after(finished)
        )
        columns = [(node_block.bins[index], index * N_BINS, N_BINS) for index in usable]
        columns += [
            (values, indicator_offset, width + 1) for values in node_block.positions
        ]
        # With an imaginary part of 1, a single addition accumulates both the residual and the row count.
        packed_residuals = node_block.errors + 1j
        for values, start, size in columns:
            if node == 1 and not counting_root:
                residual_sums[start : start + size] += np.bincount(
                    values, node_block.errors, size
                )
                continue
            packed_sums = np.zeros(size, complex)
            np.add.at(packed_sums, values, packed_residuals)
            counts[start : start + size] += packed_sums.imag
            residual_sums[start : start + size] += packed_sums.real
        counts[-1], residual_sums[-1] = len(node_block.errors), node_block.errors.sum()
    return hists
