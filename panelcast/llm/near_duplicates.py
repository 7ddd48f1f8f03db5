"""Detect near-duplicate documents using MinHash LSH, signature filtering and connected components.

Two documents are connected if they share an LSH bucket and their full shingle sets meet the similarity threshold.
A cluster of n near-duplicates has O(n^2) such pairs but needs only O(n) edges, so the search runs in three steps:

1. Link documents with identical shingle sets to the smallest id, which represents them in later steps.
2. Link each document to its best matches within small blocks of its buckets. This connects most clusters.
3. In buckets that still span multiple components, check every cross-component pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelcast.llm.batches import map_texts, iter_slices
from panelcast.llm.components import connected_components, label_components
from panelcast.llm.shingles import SKETCH_SCHEMA, MinHash, jaccard_upper_bound
from panelcast.llm.tables import materialise, unique_column_name
from panelcast.operators.joins import broadcast_if_small

# Target number of bucket members per block in steps 2 and 3, respectively. These affect performance, not results.
SMALL_BLOCK, LARGE_BLOCK = 48, 1024
_PAIR_BATCH_SIZE = 1 << 14


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Texts that are null or have no words never match. Rows with the same id are treated as one node. Rows with a
    null id never match, have no component, and are kept.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    with_sketch = texts.select(
        "id", map_texts(col("text"), minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    )
    sketches = materialise(with_sketch.select("id", "sketch.*"), "sketches")
    components = _find_components(
        sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0)), texts, minhash
    )
    return label_components(sketches, components, "id").select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, returning the row with the smallest id in each cluster unchanged.

    If several rows share that id, the one whose JSON representation sorts first is kept, for determinism.
    """
    results = find_near_duplicates(
        documents, minhash, id_column=id_column, text_column=text_column
    )
    join_key = unique_column_name(documents, "_id")
    id_counts = results.groupBy(col(id_column).alias(join_key), "kept").count()
    duplicate_ids = materialise(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
    )
    same_id = col(id_column) == col(join_key)
    unique_rows = documents.join(
        broadcast_if_small(duplicate_ids.select(join_key)), same_id, "left_anti"
    )
    tied_rows = documents.join(
        broadcast_if_small(duplicate_ids.filter("kept").select(join_key)),
        same_id,
        "left_semi",
    )
    rows = tied_rows.select(col(id_column).alias("id"), struct("*").alias("row"))
    return unique_rows.union(
        rows.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    unique_sketches, exact_edges = _deduplicate_sketches(sketches)
    members = _find_bucket_collisions(unique_sketches)
    candidate_ids = broadcast_if_small(
        materialise(members.select("id").distinct(), "suspect-ids")
    )
    candidate_texts = materialise(
        texts.join(candidate_ids, "id", "left_semi").distinct(), "suspects"
    )
    signatures = unique_sketches.join(candidate_ids, "id", "left_semi").select(
        "id", "n_shingles", "signature"
    )

    verified_edges = _verify_pairs(
        _best_candidate_pairs(members, signatures, minhash), candidate_texts, minhash
    )
    components = connected_components(verified_edges.union(exact_edges))
    cross_pairs = _cross_component_pairs(
        label_components(members, components, "id"), signatures, minhash
    )
    cross_edges = materialise(
        _verify_pairs(cross_pairs, candidate_texts, minhash), "bridges"
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per fingerprint, keeping the smallest id, and the edges linking its duplicates to that id."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("original"), count("*").alias("n")
    )
    dup_keys = broadcast_if_small(
        materialise(groups.filter(col("n") > 1).drop("n"), "repeated-sets")
    )
    duplicates = sketches.join(dup_keys, "fingerprint")
    singletons = sketches.join(dup_keys, "fingerprint", "left_anti")
    canonical = (
        duplicates.filter(col("id") == col("original"))
        .drop("original")
        .dropDuplicates(["fingerprint"])
    )
    return singletons.unionByName(
        materialise(canonical, "originals")
    ), duplicates.select("id", "original")


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket with more than one member, along with the bucket's `size`."""
    entries = sketches.select("id", explode("buckets").alias("bucket"))
    sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialise(
        entries.join(broadcast_if_small(materialise(sizes, "buckets")), "bucket"),
        "members",
    )


def _best_candidate_pairs(
    members: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each document with its best lower-id and best higher-id candidate, ranked by Jaccard upper bound."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, bound in _filter_pairs_by_signature(
                batch["members"], batch["members"], np.ones(len(batch), bool), minhash
            ):
                order = np.argsort(-bound, kind="stable")
                for src, dst in ((a, b), (b, a)):
                    best = order[np.unique(src[order], return_index=True)[1]]
                    yield pa.record_batch(
                        {"a": src[best], "b": dst[best], "bound": bound[best]}
                    )

    with_block = members.withColumns(
        {
            "block": _assign_block(ceil(col("size") / SMALL_BLOCK)),
            "component_id": col("id"),
        }
    )
    candidates = (
        _group_into_blocks(with_block, signatures)
        .select("members")
        .mapInArrow(generate_pairs, "a long, b long, bound double")
    )
    return _deduplicate_pairs(
        candidates.groupBy("a", col("b") < col("a")).agg(
            max_by("b", "bound").alias("b")
        )
    )


def _cross_component_pairs(
    members: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return all candidate pairs that share a bucket but belong to different components.

    Each bucket's largest component gets dedicated blocks, which don't need to be compared with each other. Every
    other block is compared with itself and all later blocks, with one row per block pair.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_same_block = batch["alone"].to_numpy(zero_copy_only=False)
            for a, b, _ in _filter_pairs_by_signature(
                batch["left"], batch["right"], is_same_block, minhash
            ):
                yield pa.record_batch({"a": a, "b": b})

    component_sizes = (
        members.groupBy("bucket", "size", "component_id")
        .count()
        .filter(col("count") < col("size"))
    )
    largest = component_sizes.groupBy("bucket", "size").agg(
        F.max(struct("count", "component_id")).alias("largest")
    )
    layout = largest.select(
        "bucket",
        col("largest.component_id").alias("main"),
        ceil((col("size") - col("largest.count")) / LARGE_BLOCK).alias("n_other"),
        ceil(col("largest.count") / LARGE_BLOCK).alias("n_main"),
    )
    n_other, n_main, block, paired_block = map(
        col, ("n_other", "n_main", "block", "partner")
    )
    block_id = when(
        col("component_id") == col("main"), n_other + _assign_block(n_main)
    ).otherwise(_assign_block(n_other))
    with_block = members.join(
        broadcast_if_small(materialise(layout, "open-buckets")), "bucket"
    ).withColumn("block", block_id)

    max_paired_block = when(block < n_other, n_other + n_main).otherwise(n_other) - 1
    blocks = _group_into_blocks(with_block, signatures, "n_other", "n_main")
    replicated = blocks.withColumn(
        "partner", explode(sequence(lit(0), max_paired_block))
    )
    block_pairs = replicated.groupBy(
        "bucket", least(block, paired_block), greatest(block, paired_block)
    ).agg(
        first(when(block <= paired_block, col("members")), ignorenulls=True).alias(
            "left"
        ),
        first(when(block >= paired_block, col("members")), ignorenulls=True).alias(
            "right"
        ),
        F.max(block == paired_block).alias("alone"),
    )
    return _deduplicate_pairs(
        block_pairs.select("left", "right", "alone")
        .dropna()
        .mapInArrow(generate_pairs, "a long, b long")
    )


def _assign_block(n_blocks: Column) -> Column:
    """Hash a member to a block. The hash includes the bucket so that large clusters split differently in each one."""
    return pmod(xxhash64("bucket", "id"), n_blocks)


def _group_into_blocks(
    df: DataFrame, signatures: DataFrame, *extra_keys: str
) -> DataFrame:
    """Collect members and their signatures into one row per (bucket, block)."""
    members = collect_list(struct("id", "component_id", "n_shingles", "signature"))
    return (
        df.join(signatures, "id")
        .groupBy("bucket", "block", *extra_keys)
        .agg(members.alias("members"))
    )


def _filter_pairs_by_signature(
    left: pa.ListArray, right: pa.ListArray, is_same_block: np.ndarray, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare signatures across each row's two blocks, yielding the passing id pairs and their Jaccard upper bounds.

    Pairs within one component are skipped. When a block is compared with itself (`is_same_block`), each pair is
    yielded only once.
    """
    ids_a, components_a, sizes_a, bitmaps_a, minhashes_a = _unpack_blocks(left, minhash)
    ids_b, components_b, sizes_b, bitmaps_b, minhashes_b = _unpack_blocks(
        right, minhash
    )
    n_a, n_b = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    )
    offsets_a, offsets_b, pair_offsets = (
        np.cumulative_sum(n, include_initial=True) for n in (n_a, n_b, n_a * n_b)
    )
    for start in range(0, pair_offsets[-1], _PAIR_BATCH_SIZE):
        pair_indices = np.arange(start, min(start + _PAIR_BATCH_SIZE, pair_offsets[-1]))
        rows = np.searchsorted(pair_offsets, pair_indices, side="right") - 1
        a, b = np.divmod(pair_indices - pair_offsets[rows], n_b[rows])
        a, b = a + offsets_a[rows], b + offsets_b[rows]
        mask = (components_a[a] != components_b[b]) & (
            (ids_a[a] < ids_b[b]) | ~is_same_block[rows]
        )
        a, b = a[mask], b[mask]
        bound = jaccard_upper_bound(bitmaps_a[a], bitmaps_b[b], sizes_a[a], sizes_b[b])
        passed = np.flatnonzero(bound >= minhash.threshold)
        passed = passed[
            (minhashes_a[a[passed]] == minhashes_b[b[passed]]).sum(axis=1)
            >= minhash.min_agreement
        ]
        yield ids_a[a[passed]], ids_b[b[passed]], bound[passed]


def _unpack_blocks(blocks: pa.ListArray, minhash: MinHash) -> tuple[np.ndarray, ...]:
    *numeric_columns, signatures = blocks.flatten().flatten()
    return *(column.to_numpy() for column in numeric_columns), *minhash.unpack(
        signatures
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the pairs whose Jaccard similarity over their full shingle sets meets the threshold."""

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text_a"]):
                similarities = minhash.similarities(
                    batch["text_a"][row_slice], batch["text_b"][row_slice]
                )
                yield batch[row_slice].select(["a", "b"]).filter(
                    similarities >= minhash.threshold
                )

    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return with_texts.mapInArrow(filter_by_similarity, "a long, b long")
