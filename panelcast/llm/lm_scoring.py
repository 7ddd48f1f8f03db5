"""Document log-likelihood scoring with a subword lattice model and a word unigram baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, struct

from panelcast.llm.lattice import PieceModel
from panelcast.llm.tables import materialise
from panelcast.llm.vocabulary import MAX_COMMON_WORDS, count_words, sum_over_words


def score_log_likelihood(
    documents: DataFrame,
    piece_model: PieceModel,
    held_out: Column,
    *,
    steps: int = 2,
    smoothing: float = 0.5,
    common_words: int = MAX_COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the log10 probability of each full text, training on the documents that are not `held_out`.

    Tokens are words, with A-Z lowercased, plus an end-of-text token. For each input row, including duplicates, return:

    - its id and `held_out`, with null treated as false;
    - `n_tokens`, of which `n_known` occur in the training set of `train_tokens` tokens;
    - `base_score`, from a unigram model with additive `smoothing`;
    - `score`, marginalised over all segmentations under `piece_model`. Its probabilities are first adapted to
      the training words for `steps` EM iterations; with 0 they are used unchanged.

    A null or empty text has only the end-of-text token. No piece spans two words, so a text's lattice is the
    concatenation of its word lattices, and the forward algorithm runs once per distinct word in the corpus.
    """
    text = col(text_column)
    held_out = held_out.eqNullSafe(True)
    counts = materialise(count_words(documents, text, ~held_out), "word-counts")
    train_counts = counts.filter(col("n_chosen") > 0).select("word", "n_chosen")
    n_train_docs = documents.filter(~held_out).count()
    n_distinct, n_words = train_counts.agg(count("*"), F.sum("n_chosen")).first()
    n_train_tokens = (n_words or 0) + n_train_docs
    end_is_known = int(n_train_docs > 0)
    smoothed_total = n_train_tokens + smoothing * (n_distinct + end_is_known + 1)
    model = piece_model.adapt(train_counts, n_train_docs, steps)

    score_columns = {
        "known": (col("n_chosen") > 0).cast("double"),
        "base": log10((col("n_chosen") + smoothing) / smoothed_total),
        "lattice": model.word_score(col("word")),
    }
    vocabulary = materialise(counts.withColumns(score_columns), "word-scores")
    key = struct(col(id_column), held_out.alias("held_out"))
    return sum_over_words(
        documents, key, text, vocabulary, list(score_columns), common_words
    ).select(
        "key.*",
        (col("n_words") + 1).alias("n_tokens"),
        (col("known").cast("long") + end_is_known).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base") + math.log10((n_train_docs + smoothing) / smoothed_total)).alias(
            "base_score"
        ),
        (col("lattice") + model.end_score).alias("score"),
    )
