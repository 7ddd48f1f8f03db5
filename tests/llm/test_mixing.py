from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.llm.expressions import word_count
from panelcast.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    compute_source_targets,
)
from panelcast.llm.queries import source_mix
from panelcast.sources.scratch import small_table
from tests.comparing import assert_close, assert_same_rows, to_pandas
from tests.llm.samples import with_conflicting_columns, split_words


def make_document_sizes(spark, rows):
    return small_table(spark, rows, "doc_id long, source string, size long")


def make_source_weights(spark, weights):
    return small_table(spark, weights.items(), "source string, weight double")


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    documents = make_document_sizes(
        spark, [(0, source, 1) for source in (None, "b", "😀", "Z", "￿", "b")]
    )
    assert dict(assign_round_robin_weights(documents, (5, 2, 1)).collect()) == {
        "Z": 5,
        "b": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"tiny": 10, "small": 90, None: 300, "empty": None, "unwanted": 100}
    documents = make_document_sizes(
        spark, [(0, source, size) for source, size in sizes.items()]
    )
    weights = make_source_weights(
        spark, {"tiny": 6, "small": 2, None: 2, "empty": 9, "absent": 9}
    )

    def collect_targets(volume):
        targets = compute_source_targets(
            documents, col("size"), weights, MixConfig(volume, 2)
        )
        return {row.source: row.target for row in targets.collect()}

    zero_targets = {"empty": 0, "unwanted": 0, "absent": 0}
    assert collect_targets(1.5) == pytest.approx(
        {"tiny": 20, "small": 180, None: 550, **zero_targets}
    )
    assert collect_targets(9) == pytest.approx(
        {"tiny": 20, "small": 180, None: 600, **zero_targets}
    )


def test_copies_match_sampling_rate_regardless_of_partitioning(spark):
    documents = make_document_sizes(
        spark,
        [(doc_id, "hot" if doc_id < 4000 else "rare", 10) for doc_id in range(5000)],
    )
    weights = make_source_weights(spark, {"hot": 1, "rare": 1})
    config = MixConfig(copy_column="copy")
    mixed = mix_sources(documents, col("size"), weights, config)
    rows = to_pandas(mixed)
    assert rows.groupby("source")["size"].sum().to_dict() == pytest.approx(
        {"hot": 25_000, "rare": 25_000}, rel=0.04
    )
    assert set(rows[rows.source == "rare"].doc_id.value_counts()) == {2, 3}
    assert (
        not rows.duplicated(["doc_id", "copy"]).any()
        and rows[rows.source == "hot"].doc_id.is_unique
    )
    assert_same_rows(
        mix_sources(documents.repartition(5), col("size"), weights, config), mixed
    )


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    documents = make_document_sizes(
        spark,
        [(doc_id, f"s{doc_id % 12}", (doc_id * 7 % 31) ** 2) for doc_id in range(480)],
    )
    weights = assign_round_robin_weights(documents, [1])
    target = 1.5 * documents.agg(F.sum("size")).first()[0] / 12

    def run_mix(**settings):
        return to_pandas(
            mix_sources(documents, col("size"), weights, MixConfig(1.5, **settings))
        )

    def max_relative_error(rows):
        return (rows.groupby("source")["size"].sum() / target - 1).abs().max()

    mixed, reseeded = run_mix(), run_mix(seed=1)
    assert (
        max(max_relative_error(mixed), max_relative_error(reseeded))
        < 0.01
        < max_relative_error(run_mix(n_seeds=1))
    )
    assert set(mixed.doc_id.value_counts()) == {1, 2} and len(mixed) == pytest.approx(
        720, rel=0.05
    )
    assert Counter(mixed.doc_id) != Counter(reseeded.doc_id)


def test_edge_case_rows_pass_through_unchanged(spark, odd_documents):
    extra = small_table(spark, [(None, "no id"), (3, "one")], odd_documents.schema)
    documents = with_conflicting_columns(
        odd_documents.union(extra), "rate", "size", "weight", "copy", "_target"
    )
    documents = documents.withColumn("source", lit(None).cast("string"))
    size = word_count(col("text"))
    weights = assign_round_robin_weights(documents, [1])
    mixed = mix_sources(documents, size, weights, MixConfig(volume=2))
    assert mixed.columns == documents.columns and Counter(mixed.collect()) == Counter(
        documents.collect() * 2
    )
    assert mix_sources(
        documents.limit(0), size, assign_round_robin_weights(documents.limit(0), [1])
    ).isEmpty()


def test_report_covers_every_document(spark, sample_dir, sample_documents):
    report = to_pandas(source_mix(spark, sample_dir), "doc_id").assign(
        source=[d["source"] for d in sample_documents]
    )
    assert report["size"].tolist() == [
        len(split_words(row["text"])) for row in sample_documents
    ]
    assert report.source_size.equals(report.groupby("source")["size"].transform("sum"))
    assert_close(
        report.groupby("source").target.first().sum(), 1.5 * report["size"].sum()
    )
    assert (
        set(report.taken / report["size"]) == {0, 1, 2}
        and (report.target <= 2 * report.source_size).all()
    )
