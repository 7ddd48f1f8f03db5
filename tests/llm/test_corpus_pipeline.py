"""Tests for the corpus pipeline. The injected duplicates and email address are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panelcast.llm.tables import materialise
from panelcast.sources.scratch import small_table
from panelcast.sources.tables import read_table
from tests.comparing import to_pandas
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns, split_words


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample_documents
):
    sample_df = read_table(spark, sample_dir, "documents")
    longest_text = max((row["text"] for row in sample_documents), key=len)
    texts = [
        longest_text,
        longest_text + " and the end",
        longest_text[:900] + " ask@example.org",
        *EDGE_CASE_TEXTS,
    ]
    injected_rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    injected_rows += [injected_rows[2], (None, longest_text[-900:], "en", "src0", 900)]
    docs_df = with_conflicting_columns(
        sample_df.union(small_table(spark, injected_rows, sample_df.schema)),
        "score",
        "kept",
        "spans",
        "length",
    )

    results = [to_pandas(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, sample_dir), name)
        results.append(to_pandas(docs_df))
    raw, language_filtered, deduplicated, sanitised, mixed, packed = results
    assert all(result.columns.equals(raw.columns) for result in results[:-1])

    rejected_ids = set(raw.doc_id.dropna()) - set(language_filtered.doc_id)
    assert {1003, 1004, 1005} <= rejected_ids and min(rejected_ids) > 1002
    assert deduplicated.text.is_unique and {1000, 1001, 1002} & set(
        deduplicated.doc_id
    ) == {1002}
    assert (
        len(sanitised) == len(deduplicated)
        and not sanitised.text.str.contains("@").any()
    )
    assert (
        sanitised.n_chars.equals(sanitised.text.str.len())
        and sanitised.text.isin(deduplicated.text).mean() > 0.85
    )
    n_input_words, n_mixed_words = (
        sum(len(split_words(text)) for text in pdf.text) for pdf in (sanitised, mixed)
    )
    assert n_mixed_words / n_input_words == pytest.approx(1.5, rel=0.1) and len(
        mixed.merge(sanitised)
    ) == len(mixed)
    assert (
        packed[packed.piece == 0].doc_id.value_counts().to_dict()
        == mixed.doc_id.value_counts().to_dict()
    )


def test_drops_unknown_language_text_regardless_of_label(
    spark, sample_dir, sample_documents
):
    # The gibberish and the single rare-language document are synthetic.
    rng = random.Random(0)
    alphabets = (string.ascii_lowercase, "абвгдежзиклмнопрст")
    latin, cyrillic = (
        " ".join("".join(rng.choices(letters, k=6)) for _ in range(100))
        for letters in alphabets
    )
    gibberish_rows = [
        (latin, "en"),
        (latin, "en"),
        (latin, None),
        (cyrillic, "de"),
        (cyrillic, None),
    ]
    valid_rows = [
        *((row["text"], row["lang"]) for row in sample_documents),
        ("η γάτα κάθεται στο τραπέζι", "el"),
    ]
    docs_df = small_table(
        spark, [*valid_rows, *gibberish_rows], "text string, lang string"
    )
    assert sorted(
        corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
        .select("text")
        .collect()
    ) == sorted((text,) for text, _ in valid_rows)


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").where(lit(False)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
