import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map

from panelcast.llm import near_duplicates
from panelcast.llm.components import connected_components
from panelcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from panelcast.llm.queries import near_duplicate_documents
from panelcast.llm.shingles import MinHash, jaccard_upper_bound
from panelcast.sources.scratch import small_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    prose,
    smallest_reachable,
    with_conflicting_columns,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicates(texts, threshold_pct):
    sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return [
        (node, len(sets[node]), label, node == label)
        for node, label in smallest_reachable(sets, edges).items()
    ]


def make_near_duplicates(count, seed=0):
    """Generate randomly edited copies of a few texts, with similarities on both sides of the threshold."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = prose(max(i % 6 - 3, 0), 150)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(0, 150, 10)] = rng.choice("xy")
        texts.append(" ".join(words))
    return texts


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((299, node) for node in range(200, 300)),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)] * 2
    result = connected_components(
        small_table(spark, [*edges, (None, 5)], "a long, b long")
    ).collect()
    expected = smallest_reachable(range(-300, 300), edges)
    assert sorted(result) == [
        (node, label) for node, label in expected.items() if node != label
    ]


def test_minhash_estimates_jaccard_and_bitmaps_give_upper_bound():
    minhash = MinHash()
    texts = make_near_duplicates(60)
    sketches = minhash.sketch(pa.array(texts))
    (bitmaps, min_hashes), sizes = (
        minhash.unpack(sketches.field("signature")),
        sketches.field("n_shingles").to_numpy(),
    )
    a, b = np.triu_indices(len(texts), 1)
    sets = list(map(shingles, texts))
    exact = np.array(
        [
            len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            for i, j in zip(a, b, strict=True)
        ]
    )
    assert (
        jaccard_upper_bound(bitmaps[a], bitmaps[b], sizes[a], sizes[b]) >= exact
    ).all()
    assert np.abs((min_hashes[a] == min_hashes[b]).mean(axis=1) - exact).max() < 0.15


@pytest.mark.parametrize(
    "blocks", [(48, 1024), (1, 4)], ids=["whole buckets", "split buckets"]
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK", blocks[0])
    monkeypatch.setattr(near_duplicates, "LARGE_BLOCK", blocks[1])
    # Cover a pair exactly at the threshold, a pair just below it, and two dense clusters joined only by a weaker edge.
    boundary_cases = [
        " ".join(prose(seed, size))
        for seed, size in ((7, 24), (7, 21), (8, 23), (8, 20))
    ]
    bridged = [
        " ".join(prose(9, size)) for size in (300, 236, 273, 238, 299, 237, 298, 235)
    ]
    texts = [
        *make_near_duplicates(90),
        *boundary_cases,
        *bridged,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a b c",
        "a  B",
    ]
    result = find_near_duplicates(make_documents(spark, texts), MinHash(threshold=0.85))
    assert sorted(result.collect()) == brute_force_duplicates(texts, 85)


def test_keeps_one_unchanged_row_per_group(spark):
    text = " ".join(prose(0, 60))
    rows = [
        (4, text + " more"),
        (2, text),
        (2, text),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    documents = small_table(
        spark, rows + [(2, text)] * 5000, "doc_id long, text string"
    )
    documents = with_conflicting_columns(documents, "id", "_id", "kept", "count")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [row[:3] for row in deduplicated.sort("doc_id").collect()] == [
        (*rows[i], "clash") for i in (3, 1, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_document_groups_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_duplicates([row["text"] for row in sample_documents], 85)
    assert sorted(near_duplicate_documents(spark, sample_dir).collect()) == expected


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, "red", "b"),
        (1, "red", "a"),
        (2, "blue", "a"),
        (2, "blue", "b"),
        (3, "teal", "a"),
        (3, "green", "b"),
    ]
    documents = small_table(spark, rows, "doc_id long, text string, row string")
    deduplicated = drop_near_duplicates(
        documents.withColumn("id", create_map("row", "text"))
    )
    assert sorted(deduplicated.drop("id").collect()) == [
        (1, "red", "a"),
        (2, "blue", "a"),
        (3, "green", "b"),
    ]
