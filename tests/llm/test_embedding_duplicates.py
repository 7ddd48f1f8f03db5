import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm import embedding_duplicates
from panelcast.llm.embedding_duplicates import ProjectionSearch, find_similar_vectors
from panelcast.llm.queries import near_duplicate_embeddings
from panelcast.sources.scratch import small_table
from tests.llm.samples import smallest_reachable, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(vectors, labels):
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = smallest_reachable(range(len(labels)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), component, node == component)
        for node, component in components.items()
    ]


def test_matches_brute_force_when_cluster_exceeds_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "COUNT_BLOCK", 70)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 32))
    borderline = base_vectors[:150] + rng.normal(0, 0.2, (150, 32))
    cluster = base_vectors[299] + rng.normal(0, 1, (250, 32)) * rng.uniform(
        0, 0.2, (250, 1)
    )
    vectors = np.concatenate(
        [base_vectors, borderline, cluster, cluster[:20], base_vectors[:10]]
    )
    labels = np.array([0] * 720 + [1] * 10)
    df = small_table(
        spark,
        zip(range(730), vectors.tolist(), labels.tolist(), strict=True),
        VECTORS_SCHEMA,
    )
    result_df = find_similar_vectors(
        df, ProjectionSearch(stride=48, reach=16), label_column="label"
    )
    assert sorted(result_df.collect()) == brute_force_duplicates(vectors, labels)


def test_pairs_just_above_threshold_pass_prefilter_when_windows_span_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    rng = np.random.default_rng(1)
    base_vectors, normals = np.linalg.qr(rng.normal(size=(200, 48, 2))).Q.transpose(
        2, 0, 1
    )
    vectors = np.concatenate(
        [base_vectors, 0.9801 * base_vectors + math.sqrt(1 - 0.9801**2) * normals]
    )
    df = small_table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_similar_vectors(
        df, ProjectionSearch(stride=48, reach=16), count_links=False
    )
    assert sorted(result_df.collect()) == [
        (vec_id, vec_id % 200, vec_id < 200) for vec_id in range(400)
    ]


@pytest.mark.parametrize(("n_crowds", "block", "by_chance"), [(1, 500, 0), (30, 40, 2)])
def test_finds_pairs_in_dense_clusters_spanning_many_windows(
    spark, monkeypatch, n_crowds, block, by_chance
):
    """Cluster members have cosine similarity near 0.95, and one match each at 0.9801, plus one tight subcluster.

    A single cluster is compared exhaustively. Multiple clusters are compared run by run, where a miss probability
    of 1e-4 loses more than 2 of the 1,200 pairs once in 3,800 trials.
    """
    monkeypatch.setattr(embedding_duplicates, "RUN_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_crowds, 64))
    base_vectors = centres[np.arange(1200) % n_crowds] + rng.normal(0, 0.23, (1200, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    normals = np.linalg.qr(
        np.stack([base_vectors, rng.normal(size=(1200, 64))], axis=2)
    ).Q[:, :, 1]
    subcluster = base_vectors[0] + rng.normal(0, 0.002, (100, 64))
    vectors = np.concatenate(
        [
            base_vectors,
            0.9801 * base_vectors + math.sqrt(1 - 0.9801**2) * normals,
            subcluster,
        ]
    )
    df = small_table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_similar_vectors(df, ProjectionSearch(stride=8, reach=2))
    mismatches = set(brute_force_duplicates(vectors, np.zeros(len(vectors)))) - set(
        result_df.collect()
    )
    assert len(mismatches) <= 2 * by_chance


def test_prefilter_accepts_similar_pairs_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(2)
    max_hamming_distance = ProjectionSearch().max_differing(128)
    assert (
        rng.binomial(128, math.acos(0.98) / math.pi, 100_000).max()
        <= max_hamming_distance
    )
    assert rng.binomial(128, 0.5, 100_000).min() > max_hamming_distance


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
    ]
    matched = [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (32, [1.0, 2.0], 1),
        (32, [1.0, 2.0], 1),
    ]
    df = with_conflicting_columns(
        small_table(
            spark, [*unmatched, *matched, (None, [1.0, 2.0], 1)], VECTORS_SCHEMA
        ),
        "id",
        "kept",
        "vector",
    )
    assert find_similar_vectors(df, label_column="label").sort("vec_id").collect() == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in matched),
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_rows(spark, count_links):
    result_df = find_similar_vectors(
        small_table(spark, [], VECTORS_SCHEMA), count_links=count_links
    )
    assert result_df.isEmpty() and ("n_links" in result_df.columns) == count_links


def test_pass_count_grows_with_vector_count():
    assert (
        ProjectionSearch().passes(10)
        < ProjectionSearch().passes(10**5)
        < ProjectionSearch().passes(10**9)
        < 50
    )


def test_sample_embedding_clusters_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_duplicates(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert sorted(near_duplicate_embeddings(spark, sample_dir).collect()) == expected
