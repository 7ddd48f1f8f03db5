import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm.lattice import PieceModel, read_sentencepiece
from panelcast.llm.lm_scoring import score_log_likelihood
from panelcast.llm.queries import PIECE_FILE, likelihood_scores
from panelcast.sources.scratch import small_table
from panelcast.sources.tables import read_table
from tests.comparing import assert_close, to_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    with_conflicting_columns,
)

SCORES = {
    " ": -2.0,
    " a": -1.0,
    "a": -1.5,
    "b": -2.5,
    "ab": -1.2,
    "bab": -3.0,
    " abab": -4.0,
    "é": -6.0,
    "z": -9.0,
}
TOY_MODEL = PieceModel.from_scores(SCORES)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return read_sentencepiece(f"{tokenizer_dir}/{PIECE_FILE}")


def probabilities(model):
    prefixes = [b""]
    for branch in model.branches:
        prefixes.append(prefixes[branch // 256] + bytes([branch % 256]))
    return dict(zip(prefixes, np.exp(model.log_probs), strict=True))


def segmentations(word, piece_probs):
    """Yield every segmentation of the word's bytes into pieces, with its probability."""
    if not word:
        yield [], 1.0
    for size in range(1, len(word) + 1):
        if piece_probs.get(word[:size]):
            for rest, probability in segmentations(word[size:], piece_probs):
                yield [word[:size], *rest], piece_probs[word[:size]] * probability


def baseline(texts, held_out):
    tokenized = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out, strict=True)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = {
        token: math.log10((counts[token] + 0.5) / smoothed_total)
        for tokens in tokenized
        for token in tokens
    }
    return [
        (
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
            sum(map(scores.get, tokens)),
        )
        for tokens in tokenized
    ]


def test_score_sums_over_all_segmentations(spark):
    texts = ["abab", "ABABAB b", "aéb 😀", "", None]
    piece_probs = probabilities(TOY_MODEL)
    scores = to_pandas(
        score_log_likelihood(
            make_documents(spark, texts), TOY_MODEL, lit(False), steps=0
        ),
        "doc_id",
    ).score
    marginals = [
        [
            sum(p for _, p in segmentations(f" {w}".encode(), piece_probs))
            for w in split_lowercase_words(t)
        ]
        for t in texts
    ]
    assert_close(
        scores,
        [np.log10([*word_probs, piece_probs[b""]]).sum() for word_probs in marginals],
    )
    assert_close(sum(piece_probs.values()), 1)


def test_adaptation_step_weights_piece_counts_by_posterior(spark):
    word_counts = {"abab": 30, "bé": 2}
    prior = probabilities(TOY_MODEL)
    expected = Counter(
        {piece: 10 * probability for piece, probability in prior.items()}
    )
    expected[b""] += 5
    for word, count in word_counts.items():
        candidates = list(segmentations(f" {word}".encode(), prior))
        for segmentation, probability in candidates:
            for piece in segmentation:
                expected[piece] += count * probability / sum(p for _, p in candidates)
    adapted = TOY_MODEL.adapt(
        small_table(spark, word_counts.items(), "word string, n long"),
        n_texts=5,
        steps=1,
        prior_weight=10,
    )
    assert_close(
        list(probabilities(adapted).values()),
        [count / expected.total() for count in expected.values()],
    )


@pytest.mark.parametrize("common_words", [0, 3000])
def test_scores_edge_case_rows_with_and_without_broadcast_words(
    spark, pieces, common_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "one more"),
        (20, "one more"),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string"),
        "score",
        "word",
        "key",
        "row",
    )
    scored = to_pandas(
        score_log_likelihood(
            documents, pieces, col("doc_id") == 4, common_words=common_words
        ),
        "doc_id",
    )
    held_out = [doc_id == 4 for doc_id, _ in rows]
    assert (
        scored.held_out.tolist() == held_out
        and np.isfinite(scored.score).all()
        and (scored.score < 0).all()
    )
    expected = baseline([text for _, text in rows], held_out)
    assert_close(
        scored[["n_tokens", "n_known", "train_tokens", "base_score"]], expected
    )


def test_handles_empty_training_set_and_empty_input(spark):
    documents = make_documents(spark, ["a b"])
    assert score_log_likelihood(documents, TOY_MODEL, lit(True)).first()[:6] == (
        0,
        True,
        3,
        0,
        0,
        0.0,
    )
    assert score_log_likelihood(documents.limit(0), TOY_MODEL, lit(False)).isEmpty()


def test_adaptation_improves_held_out_likelihood(
    spark, sample_dir, sample_documents, pieces
):
    adapted = to_pandas(likelihood_scores(spark, sample_dir), "doc_id")
    held_out = [
        zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in sample_documents
    ]
    assert adapted.held_out.tolist() == held_out
    assert_close(
        adapted.iloc[:, 2:6],
        baseline([row["text"] for row in sample_documents], held_out),
    )
    unadapted = score_log_likelihood(
        read_table(spark, sample_dir, "documents"), pieces, lit(False), steps=0
    )
    assert (adapted.score > to_pandas(unadapted, "doc_id").score)[
        held_out
    ].mean() > 0.95
