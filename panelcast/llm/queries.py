"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and reads its input tables in full.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding, label). Tokenizer files are loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    monotonically_increasing_id,
    sha2,
    transform,
)

from panelcast.llm.embedding_duplicates import ProjectionSearch, find_similar_vectors
from panelcast.llm.expressions import assign_fold, word_count
from panelcast.llm.language_id import fit_language_model, identify_languages
from panelcast.llm.lattice import read_sentencepiece
from panelcast.llm.lm_scoring import score_log_likelihood
from panelcast.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    resample_documents,
    compute_source_targets,
)
from panelcast.llm.near_duplicates import find_near_duplicates
from panelcast.llm.packing import pack_pieces
from panelcast.llm.personal_data import PII_TYPES
from panelcast.llm.quality import evaluate_quality
from panelcast.llm.risk_control import RiskConfig
from panelcast.llm.sanitising import TERM_KIND, add_redaction_spans
from panelcast.llm.shingles import MinHash
from panelcast.llm.tables import look_up, materialise
from panelcast.llm.tokenising import tokenise_and_chunk
from panelcast.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_MIX = MixConfig(volume=1.5, max_repeats=2)


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword lattice model and a word-level baseline, both trained on an 80% split."""
    pieces = read_sentencepiece(_tokenizer_path(tokenizer_dir, PIECE_FILE))
    return score_log_likelihood(
        read_table(spark, data_dir, "documents"),
        pieces,
        held_out=assign_fold(col("doc_id"), 5) == 1,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count before and after resampling, with its source's size, target and rate."""
    size = word_count(col("text")).alias("size")
    row_id = monotonically_increasing_id().alias("row")
    sizes = materialise(
        read_table(spark, data_dir, "documents").select(
            row_id, "doc_id", "source", size
        ),
        "sizes",
    )
    targets = compute_source_targets(
        sizes,
        col("size"),
        assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        DEFAULT_MIX,
    )
    sampled_sizes = (
        resample_documents(sizes, targets, DEFAULT_MIX)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    report = (
        look_up(sizes, col("source"), targets, "own")
        .join(sampled_sizes, "row", "left")
        .fillna(0, "taken")
    )
    return report.select(
        "doc_id", "size", "own.source_size", "own.target", "taken", "own.rate"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality with rules calibrated to a false rejection rate of at most 5% per language."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    results = evaluate_quality(
        documents, labels, RiskConfig(max_false_rejection=0.05, pool_small_strata=True)
    )
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
        "risk_bound",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_similar_vectors(
        embeddings, ProjectionSearch(threshold=0.98), label_column="label"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's sequence id and offset."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack the documents, replacing each piece's token ids with their CRC32 checksum."""
    pieces = tokenise_and_chunk(
        documents, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(col("doc_id"), 4) == 2
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII mention counts by type, a SHA-256 digest of the mentions, and all redaction spans."""

    def count_mentions(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    mentions = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return add_redaction_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_mentions(pii_type.name) for pii_type in PII_TYPES),
        sha2(format_spans(mentions), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
