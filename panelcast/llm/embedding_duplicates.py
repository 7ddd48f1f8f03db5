"""Near-duplicate vector detection with random projection LSH and sorted sliding windows.

Follows Charikar (2002), "Similarity Estimation Techniques from Rounding Algorithms". Each pass sorts the vectors
by the sign bits of their random projections, which tends to place similar vectors close together, and compares
vectors within each window. Links from all passes are merged into connected components.

Each pass sorts only a few bytes per vector. A full vector is shuffled only to windows where a separate 128-bit
signature indicates a candidate match, so most vectors without a near-duplicate are never sent to a window.

Similar vectors share most sign bits, so in a dense cluster a matching pair can be many windows apart. When a run of
vectors with the same hash prefix does not fit in any window, all of its cross-component pairs are therefore compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.batches import to_list_array
from panelcast.llm.components import connected_components, label_components
from panelcast.llm.tables import materialise
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.ordering import add_global_row_number

# Vectors per block when counting links within a component.
COUNT_BLOCK = 1024
# Vectors per block when comparing members of an oversized run. Affects performance but not the result.
RUN_BLOCK = 2048
_KEY_BITS = 64
_SIGNATURE_KEYS = 2
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProjectionSearch:
    """LSH search settings. Vectors are linked if their cosine similarity is at least `threshold`.

    In each pass, windows of `stride` + `reach` consecutive vectors slide by `stride`, so a vector is compared with
    at least `reach` neighbours on each side, as well as all vectors that share its hash prefix. The number of passes
    is chosen so that a pair exactly at the threshold is missed with a probability of about `miss_probability`,
    regardless of dataset size or density.
    """

    threshold: float = 0.98
    stride: int = 384
    reach: int = 128
    miss_probability: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and 0 < self.reach <= self.stride
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and reach from 1 to stride"
            )

    def leading_signs(self, n_vectors: int) -> int:
        """Return the number of prefix bits that splits uniformly distributed vectors into runs of at most `reach`."""
        return math.ceil(math.log2(max(n_vectors / self.reach, 2)))

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed, given that a pair is compared if its prefixes collide in any pass."""
        collision_prob = (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.leading_signs(n_vectors)
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))

    def max_differing(self, n_bits: int) -> int:
        """Return the Hamming distance that a linked pair exceeds with probability at most `miss_probability` / 1000."""
        flip_prob = math.acos(self.threshold) / math.pi
        tail_prob = 0.0
        for distance in range(n_bits, 0, -1):
            tail_prob += (
                math.comb(n_bits, distance)
                * flip_prob**distance
                * (1 - flip_prob) ** (n_bits - distance)
            )
            if tail_prob > self.miss_probability / 1000:
                return distance
        return 0


def find_similar_vectors(
    df: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    *,
    count_links: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return each row's integer id, `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Vectors are compared in double precision, and only if their dimensions and, given `label_column`, labels match.
    A row has no links and is kept if its id, label or vector is null, or if the vector is zero or contains a null
    or non-finite element. Identical vectors, including duplicate rows, are searched once and linked to each other.
    A dense cluster of vectors that are similar but below the threshold takes quadratic time.

    Windows can't capture every link in a group larger than one window, so `n_links`, the number of directly linked
    rows, is counted exactly per component, in blocks and without emitting pairs. This is linear for a tight cluster
    but up to quadratic for a loose one. If `count_links` is false, the step is skipped and `n_links` is omitted.
    """
    vector = col(vector_column)
    label = col(label_column) if label_column else lit(0)
    is_valid = (
        col(id_column).isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    )
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        when(
            is_valid, array(xxhash64(label, vector), xxhash64(lit(1), label, vector))
        ).alias("fingerprint"),
        xxhash64(label, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    distinct = vectors.dropna(subset="fingerprint").groupBy("fingerprint", "scope")
    distinct = distinct.agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct = materialise(distinct, "vectors")

    components = _find_components(distinct, search)
    labelled = label_components(distinct, components, "node")
    columns = [col("id").alias(id_column)]
    if count_links:
        labelled = labelled.join(
            _count_links(labelled, components, search.threshold), "fingerprint", "left"
        )
        columns.append(
            coalesce(col("copies") - 1 + coalesce("n_others", lit(0)), lit(0)).alias(
                "n_links"
            )
        )
    component = coalesce("component_id", "id")
    return vectors.join(
        materialise(labelled.drop("vector"), "verdicts"), "fingerprint", "left"
    ).select(
        *columns,
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & exists(
        vector, lambda x: x != 0
    )


def _find_components(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    ordered = _sort_by_projection(vectors, search)
    components = connected_components(_window_links(ordered, vectors, search))
    runs = materialise(_find_oversized_runs(ordered, search), "long-runs")
    if runs.isEmpty():
        return components
    members = ordered.join(broadcast_if_small(runs), ["pass", "scope", "prefix"])
    members = label_components(
        members.join(vectors.select("fingerprint", "node"), "fingerprint"),
        components,
        "node",
    )
    members = materialise(
        members.select("scope", "run", "fingerprint", "component_id"), "run-members"
    )
    cross_links = materialise(
        _cross_component_links(_merge_runs(members), vectors, search.threshold),
        "bridges",
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(components.union(cross_links))
    )


def _sort_by_projection(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return each vector's `position`, hash `prefix` and `signature` for every pass, sorted by position."""
    n_vectors = vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    n_passes = search.passes(n_vectors)
    n_keys = n_passes + _SIGNATURE_KEYS

    def compute_sort_keys(batch: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        keys = np.empty((len(batch), n_keys), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _normalise_vectors(batch.filter(dims == dim))
            rng = np.random.default_rng(search.seed)
            for key_index in range(n_keys):
                signs = unit_vectors @ rng.standard_normal((dim, _KEY_BITS)) > 0
                keys[dims == dim, key_index] = (
                    np.packbits(signs, axis=1).view(">i8").ravel()
                )
        return to_list_array(keys.ravel(), np.full(len(batch), n_keys))

    keys = arrow_udf(compute_sort_keys, "array<long>")("vector").alias("keys")
    entries = materialise(
        vectors.select("fingerprint", "scope", keys), "sort-keys"
    ).select(
        "fingerprint",
        "scope",
        F.slice("keys", n_passes + 1, _SIGNATURE_KEYS).alias("signature"),
        posexplode(F.slice("keys", 1, n_passes)).alias("pass", "key"),
    )
    ordered = add_global_row_number(
        entries, ["pass", "scope", "key", "fingerprint"], "position", first=0
    )
    return ordered.withColumn(
        "prefix", shiftrightunsigned("key", _KEY_BITS - search.leading_signs(n_vectors))
    )


def _window_links(
    ordered: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Return a spanning forest of the verified links in each window of each pass."""

    def find_links(window: pa.Table) -> pa.Table:
        window = window.sort_by("node")
        unit_vectors = _normalise_vectors(window["vector"])
        scopes = window["scope"].to_numpy()
        nodes = window["node"].to_numpy()
        adjacency = (
            (unit_vectors @ unit_vectors.T >= search.threshold)
            & (scopes[:, None] == scopes)
            & (nodes[:, None] != nodes)
        )
        a, b = nodes[
            np.array(list(_spanning_forest(adjacency)), np.intp).reshape(-1, 2).T
        ]
        return pa.table({"a": a, "b": b})

    window_id = call_function("div", col("position"), lit(search.stride))
    windows = when(
        col("position") % search.stride < search.reach, array(window_id - 1, window_id)
    ).otherwise(array(window_id))
    window_members = ordered.select(
        "fingerprint", "signature", explode(windows).alias("window")
    )
    candidates = _filter_window_candidates(window_members, search).join(
        vectors, "fingerprint"
    )
    candidates = candidates.select(
        "window", F.size("vector").alias("length"), "node", "scope", "vector"
    )
    return candidates.groupBy("window", "length").applyInArrow(
        find_links, "a long, b long"
    )


def _filter_window_candidates(
    window_members: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Keep window members whose signature is within the Hamming distance limit of another member's.

    The input is sorted, so nearly every window fits in one batch. Windows that span batches are not filtered.
    """
    max_distance = search.max_differing(_SIGNATURE_KEYS * _KEY_BITS)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch["window"].to_numpy()
            is_candidate = np.ones(len(batch), bool)
            signatures = (
                batch["signature"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, _SIGNATURE_KEYS)
            )
            window_ids, sizes = np.unique(windows, return_counts=True)
            for window_id in window_ids[sizes == search.stride + search.reach]:
                members = np.flatnonzero(windows == window_id)
                distances = sum(
                    np.bitwise_count(key[:, None] ^ key)
                    for key in signatures[members].T
                )
                is_candidate[members] = (distances <= max_distance).sum(axis=1) > 1
            yield batch.select(["fingerprint", "window"]).filter(is_candidate)

    return window_members.mapInArrow(
        filter_batches, "fingerprint array<long>, window long"
    )


def _find_oversized_runs(ordered: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Find same-prefix runs that do not fit in a single window. Each run's id, `run`, is its first position."""
    runs = ordered.groupBy("pass", "scope", "prefix")
    runs = runs.agg(F.min("position").alias("run"), F.max("position").alias("last"))
    window_start = col("run") - col("run") % search.stride
    return runs.filter(col("last") >= window_start + search.stride + search.reach).drop(
        "last"
    )


def _run_sizes(members: DataFrame) -> DataFrame:
    """Return each multi-component run's largest component (`main`) and the member counts inside and outside it."""
    component_sizes = members.groupBy("scope", "run", "component_id").count()
    sizes = component_sizes.groupBy("scope", "run").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("main"),
        F.max("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    return sizes.filter(col("outside") > 0)


def _merge_runs(members: DataFrame) -> DataFrame:
    """Merge a scope's runs when that reduces comparisons, since a dense cluster recurs in every pass."""
    n_outside = col("outside").cast("double")
    separate_costs = (
        _run_sizes(members)
        .groupBy("scope")
        .agg(F.sum(n_outside * (n_outside / 2 + col("inside"))).alias("apart"))
    )
    merged_costs = members.groupBy("scope").agg(
        (count_distinct("fingerprint") ** 2 / 2).alias("together")
    )
    dense_scopes = separate_costs.join(merged_costs, "scope").filter(
        col("together") < col("apart")
    )
    dense_scopes = materialise(
        dense_scopes.select("scope", lit(-1).alias("merged")), "dense-scopes"
    )
    if dense_scopes.isEmpty():
        return members
    merged = members.join(broadcast_if_small(dense_scopes), "scope", "left").withColumn(
        "run", coalesce("merged", "run")
    )
    return materialise(merged.drop("merged").distinct(), "merged-runs")


def _cross_component_links(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return verified cross-component links with the same connectivity as an all-pairs comparison of each run.

    A run's largest component gets its own blocks, which need not be compared with each other. Each block of the
    remaining members is compared with itself and all later blocks.
    """

    def find_links(block_pair: pa.Table) -> pa.Table:
        unit_vectors = _normalise_vectors(block_pair["vector"])
        blocks = block_pair["block"].to_numpy()
        components, codes = np.unique(
            block_pair["component_id"].to_numpy(), return_inverse=True
        )
        left, right = (
            np.flatnonzero(blocks == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        a, b = np.nonzero(
            (unit_vectors[left] @ unit_vectors[right].T >= threshold)
            & (codes[left, None] != codes[right])
        )
        a = codes[left[a]]
        b = codes[right[b]]
        adjacency = np.zeros((len(components), len(components)), bool)
        adjacency[a, b] = adjacency[b, a] = True
        a, b = components[
            np.array(list(_spanning_forest(adjacency)), np.intp).reshape(-1, 2).T
        ]
        return pa.table({"a": a, "b": b})

    candidates = members.join(
        broadcast_if_small(materialise(_run_sizes(members), "open-runs")),
        ["scope", "run"],
    )
    candidates = broadcast_if_small(materialise(candidates, "open-members"))
    n_other, n_main = (ceil(col(size) / RUN_BLOCK) for size in ("outside", "inside"))
    is_main = col("component_id") == col("main")
    hash_key = col("fingerprint")[0]
    block = when(is_main, n_other + pmod(hash_key, n_main)).otherwise(
        pmod(hash_key, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    exploded = vectors.select("fingerprint", "vector").join(candidates, "fingerprint")
    exploded = exploded.withColumn("block", block).withColumn(
        "partner", explode(paired_blocks)
    )
    exploded = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    group_keys = ["scope", "run", "low", "high"]
    exploded = exploded.select(*group_keys, "block", "component_id", "vector")
    return exploded.groupBy(group_keys).applyInArrow(find_links, "a long, b long")


def _count_links(
    vectors: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """For each distinct vector in a component, count the linked rows that have a different vector as `n_others`.

    A component's core is the vectors within half the threshold angle of its first vector, the pivot. Core vectors
    are all linked to each other, so core blocks only need to be compared with non-core blocks.
    """

    def is_near_pivot(batch: pa.Array, pivots: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        is_near = np.zeros(len(batch), bool)
        for dim in np.unique(dims):
            unit_vectors, unit_pivots = (
                _normalise_vectors(side.filter(dims == dim)) for side in (batch, pivots)
            )
            is_near[dims == dim] = (unit_vectors * unit_pivots).sum(axis=1) > math.cos(
                math.acos(threshold) / 2
            ) + _ROUNDING_TOLERANCE
        return pa.array(is_near)

    def count_block_links(block_pair: pa.Table) -> pa.Table:
        unit_vectors = _normalise_vectors(block_pair["vector"])
        blocks = block_pair["block"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if block_pair["low"][0] == block_pair["high"][0]:
            adjacency = np.triu(adjacency, 1)
        counts = np.zeros(len(unit_vectors), np.int64)
        counts[left] += adjacency @ copies[right]
        counts[right] += copies[left] @ adjacency
        return pa.table({"fingerprint": block_pair["fingerprint"], "n": counts})

    group_keys = ["component_id", "scope"]
    is_core = col("is_core")
    linked_nodes = components.select(
        explode(array("node", "component_id")).alias("node")
    ).distinct()
    members = materialise(vectors.join(linked_nodes, "node"), "linked-vectors")
    pivots = members.groupBy(group_keys).agg(min_by("vector", "node").alias("first"))
    members = members.join(
        broadcast_if_small(materialise(pivots, "first-vectors")), group_keys
    )
    members = members.withColumn(
        "is_core", arrow_udf(is_near_pivot, "boolean")("vector", "first")
    )
    members = materialise(members.drop("first"), "cores")
    block_counts = members.groupBy(group_keys).agg(
        ceil(count_if(~is_core) / COUNT_BLOCK).alias("n_rest"),
        ceil(count_if(is_core) / COUNT_BLOCK).alias("n_core"),
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
    )
    members = members.join(
        broadcast_if_small(materialise(block_counts, "component-blocks")), group_keys
    )

    n_rest = col("n_rest")
    n_core = col("n_core")
    hash_key = col("fingerprint")[0]
    block = when(is_core, n_rest + pmod(hash_key, n_core)).otherwise(
        pmod(hash_key, n_rest)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, n_rest).otherwise(n_rest + n_core) - 1
    )
    exploded = (
        members.filter(n_rest > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
    )
    exploded = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    link_counts = exploded.groupBy(*group_keys, "low", "high").applyInArrow(
        count_block_links, "fingerprint array<long>, n long"
    )
    core_link_counts = members.filter(is_core).select(
        "fingerprint", col("core_rows") - col("copies")
    )
    return (
        link_counts.union(core_link_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n_others"))
    )


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return equal-dimension vectors as L2-normalised matrix rows. Scaling first prevents overflow when squaring."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a breadth-first spanning forest of a symmetric adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            edges = adjacency[frontier] & unvisited
            neighbours = np.flatnonzero(edges.any(axis=0))
            yield from zip(
                frontier[edges[:, neighbours].argmax(axis=0)], neighbours, strict=True
            )
            frontier = neighbours
