import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import language_id
from panelcast.llm.language_id import (
    CharacterNgrams,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from panelcast.llm.queries import predicted_languages
from panelcast.sources.scratch import small_table
from tests.comparing import assert_close, to_pandas
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TRAINING = [
    ("the cat, then the hat", "en"),
    ("This thing", "en"),
    ("die Katze, dann der Hut über", "de"),
]


def labelled(spark, rows):
    return small_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        labelled(spark, [*TRAINING, (None, "fr"), ("sans langue", None)]),
        "language",
        "count",
    )
    return fit_language_model(
        train_df, CharacterNgrams(max_order=3, bits=22), smoothing=1
    )


def ngrams(text):
    padded = "  " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip() + "   "
    return [
        padded[end - order : end]
        for end in range(3, len(padded) + 1)
        for order in (1, 2, 3)
    ]


def test_scores_match_naive_bayes_on_unhashed_ngrams(model):
    counts = [
        Counter(g for text, lang in TRAINING if lang == label for g in ngrams(text))
        for label in ("de", "en")
    ]
    vocab = counts[0] | counts[1]
    texts = ["hat", "Hut!", " 12 ÜBER the", "t"]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        known = [gram for gram in ngrams(text) if gram in vocab]
        joint = np.array([1, 2]) * [
            np.prod([(c[g] + 1) / (c.total() + len(vocab)) for g in known])
            for c in counts
        ]
        assert prediction["lang_pred"] == ("de", "en")[joint.argmax()]
        assert_close(
            prediction["score"],
            joint.max() / joint.sum() * len(known) / len(ngrams(text)),
            1e-4,
        )


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 ²", "the hat " * 500 + "der Hut " * 5000]
    documents = with_conflicting_columns(
        make_documents(spark, texts), "score", "_prediction", "lang"
    )
    result = to_pandas(identify_languages(documents, model), "doc_id")
    assert (
        result.doc_id[result.lang_pred == "und"].tolist()
        == result.doc_id[result.score == 0].tolist()
        == [0, 1, 2, 9]
    )
    assert (
        result.score.between(0, 1).all()
        and result.lang_pred.iloc[-1] == "de"
        and set(result._prediction) == {"clash"}
    )


def test_filter_drops_unknown_languages(spark, model):
    documents = make_documents(
        spark, ["the cat", "кошка и шляпа на столе", None, "der Hut", "der Hut"]
    )
    assert sorted(filter_by_language_score(documents, model).collect()) == [
        (0, "the cat"),
        (3, "der Hut"),
        (4, "der Hut"),
    ]
    assert filter_by_language_score(documents.limit(0), model).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied, untrained = (
        fit_language_model(labelled(spark, rows))
        for rows in ([("same", "b"), ("same", "a")], [])
    )
    documents = make_documents(spark, ["same"])
    assert [
        identify_languages(documents, classifier).first()[2:]
        for classifier in (tied, untrained)
    ] == [("a", 0.5), ("und", 0)]


def test_raises_if_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_CELLS", 1 << 18)
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(labelled(spark, TRAINING))


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    result = to_pandas(predicted_languages(spark, sample_dir), "doc_id")
    is_correct = result.lang_pred == [row["lang"] for row in sample_documents]
    assert (
        0.15 < result.held_out.mean() < 0.35
        and is_correct[result.held_out].mean() >= 0.97
    )
