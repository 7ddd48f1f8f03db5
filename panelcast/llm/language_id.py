"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.llm.batches import map_texts, iter_slices, to_struct
from panelcast.llm.tables import unique_column_name

UNDETERMINED = "und"
# Maximum model size in cells (languages times buckets). The model is broadcast at four bytes per cell.
MAX_CELLS = 1 << 26
_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Feature extractor that hashes all n-grams of 1 to `max_order` characters into 2 ** `bits` buckets.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    max_order: int = 4
    bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def extract(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the buckets by n-gram order and position, each text's start offset, and whether it contains a letter.

        Each text is padded with trailing spaces, so no n-gram spans two texts and every text has a position.
        """
        lowered = pc.utf8_lower(texts)
        padding = " " * self.max_order
        code_points = np.frombuffer(
            (padding.join(lowered.to_pylist()) + padding).encode("utf-32-le"), np.uint32
        )
        ends = np.cumsum(pc.utf8_length(lowered).to_numpy() + self.max_order)
        starts = np.concatenate([[0], ends[:-1]])

        is_letter = _letter_mask(code_points)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[ends[:, None] - np.arange(1, self.max_order + 1)] = True
        symbols = (code_points * is_letter + np.uint32(1))[keep_mask]
        buckets = np.empty((self.max_order, len(symbols)), np.intp)
        hashes = np.zeros_like(symbols)
        for order in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(symbols, order)
            ) * _HASH_MULTIPLIER
            buckets[order] = hashes >> (32 - self.bits)
        sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        return (
            buckets,
            np.cumsum(sizes) - sizes,
            np.logical_or.reduceat(is_letter, starts),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language.

    `seen` marks the buckets observed in training. Unseen buckets are set to 0 so that they favour no language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray
    seen: np.ndarray
    ngrams: CharacterNgrams

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most probable language by multiplying its sparse n-gram counts by `log_probs`."""
        if not self.languages:
            return to_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        buckets, starts, has_letter = self.ngrams.extract(texts)
        log_joint = self.log_priors + np.stack(
            [_sum_bucket_weights(row, buckets, starts) for row in self.log_probs],
            axis=1,
        )
        coverage = _sum_bucket_weights(self.seen, buckets, starts) / _n_ngrams(
            buckets, starts
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        best = np.where(has_letter, log_joint.argmax(axis=1), len(self.languages))
        return to_struct(
            lang_pred=labels.take(best),
            score=has_letter * _posterior(log_joint) * coverage,
        )


def fit_language_model(
    documents: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    *,
    smoothing: float = 0.1,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the n-gram counts of all rows with a non-null text and language, including duplicates.

    Only the aggregated counts are collected to the driver, and their size is bounded by `MAX_CELLS`.
    """
    languages, log_priors, (counts,) = _count_ngrams(
        documents, ngrams, 1, text_column, language_column
    )
    seen = counts.any(axis=0)
    log_probs = np.log(
        (counts + smoothing)
        / (counts.sum(axis=1, keepdims=True) + smoothing * seen.sum())
    )
    return LanguageModel(
        languages, log_priors, (log_probs * seen).astype(np.float32), seen, ngrams
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, predicted solely from each document's full text.

    The score, from 0 to 1, is the language's posterior times the fraction of the text's n-grams seen in training, so
    an unseen script scores low. Ties are broken by language name, ascending. Texts that are null or contain no
    letters get `und` and 0, as do all texts if the model is empty.
    """
    temp_column = unique_column_name(documents, "_prediction")
    predicted = _add_prediction(documents, model, text_column, temp_column)
    return predicted.withColumns(
        {field: col(temp_column)[field] for field in ("lang_pred", "score")}
    ).drop(temp_column)


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`.

    Prefer `filter_language_outliers` for the model's own training rows, since it has seen all of their n-grams.
    """
    temp_column = unique_column_name(documents, "_prediction")
    accepted = (col(temp_column)["lang_pred"] != UNDETERMINED) & (
        col(temp_column)["score"] >= min_score
    )
    return (
        _add_prediction(documents, model, text_column, temp_column)
        .filter(accepted)
        .drop(temp_column)
    )


def filter_language_outliers(
    documents: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    *,
    min_fit: float = 0.6,
    min_posterior: float = 0.5,
    smoothing: float = 0.1,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows, unchanged, whose text fits one of the languages learned from the dataset's own labels.

    Texts are hashed into two folds, each scored with the other's counts, to prevent leakage from a text or its
    duplicates. The most probable language must meet `min_posterior` and `min_fit`. The fit is the mean
    log-likelihood per n-gram, scaled so that random buckets score 0 and that language's held-out texts score 1.
    If all of a language's texts fall into one fold, that fold's counts are used for both. Texts that are null or
    contain no letters are dropped, as are all texts if none is labelled.
    """
    languages, log_priors, counts = _count_ngrams(
        documents, ngrams, 2, text_column, language_column
    )
    if not languages:
        return documents.limit(0)
    log_probs = np.empty(counts.shape, np.float32)
    thresholds = np.empty(counts.shape[:2])
    for fold, language in np.ndindex(thresholds.shape):
        in_fold = counts[fold, language]
        out_of_fold = counts[1 - fold, language]
        train_counts = (out_of_fold if out_of_fold.any() else in_fold) + smoothing
        log_probs[fold, language] = row = np.log(train_counts / train_counts.sum())
        baseline = row.mean()
        held_out_mean = np.average(
            row, weights=in_fold if in_fold.any() else out_of_fold
        )
        thresholds[fold, language] = baseline + min_fit * (held_out_mean - baseline)
    log_probs_bc = documents.sparkSession.sparkContext.broadcast(log_probs)

    def is_inlier(texts: pa.Array) -> pa.Array:
        folds = _assign_folds(texts, 2)
        accepted = np.zeros(len(texts), bool)
        for fold in np.unique(folds):
            buckets, starts, has_letter = ngrams.extract(texts.filter(folds == fold))
            log_joint = log_priors + np.stack(
                [
                    _sum_bucket_weights(row, buckets, starts)
                    for row in log_probs_bc.value[fold]
                ],
                axis=1,
            )
            best = log_joint.argmax(axis=1)
            meets_min_fit = (log_joint.max(axis=1) - log_priors[best]) / _n_ngrams(
                buckets, starts
            ) >= thresholds[fold, best]
            accepted[folds == fold] = (
                has_letter & meets_min_fit & (_posterior(log_joint) >= min_posterior)
            )
        return pa.array(accepted)

    temp_column = unique_column_name(documents, "_accepted")
    flagged = documents.withColumn(
        temp_column, map_texts(col(text_column), is_inlier, "boolean", _SLICE_BYTES)
    )
    return flagged.filter(col(temp_column)).drop(temp_column)


def _count_ngrams(
    documents: DataFrame,
    ngrams: CharacterNgrams,
    n_folds: int,
    text_column: str,
    language_column: str,
) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    """Return the languages, their log priors, and the labelled texts' n-gram counts by fold, language and bucket."""
    labelled = (
        documents.select(col(language_column).cast("string"), text_column)
        .toDF("language", "text")
        .dropna()
    )
    max_languages = MAX_CELLS // ngrams.n_buckets
    document_counts = dict(
        sorted(labelled.groupBy("language").count().limit(max_languages + 1).collect())
    )
    if len(document_counts) > max_languages:
        raise ValueError(
            f"{ngrams.bits} bits allow {max_languages} languages; use fewer bits"
        )
    languages = tuple(document_counts)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = pc.index_in(
                batch["language"], pa.array(languages, batch["language"].type)
            ).to_numpy()
            row_indices = (
                _assign_folds(batch["text"], n_folds) * len(languages) + language_ids
            )
            for row_index in np.unique(row_indices):
                texts = batch["text"].filter(row_indices == row_index)
                counts = np.zeros(ngrams.n_buckets, np.int64)
                for chunk in iter_slices(texts, _SLICE_BYTES):
                    counts += np.bincount(
                        ngrams.extract(texts[chunk])[0].ravel(), minlength=len(counts)
                    )
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": row_index * ngrams.n_buckets + nonzero,
                        "n": counts[nonzero],
                    }
                )

    cells = (
        labelled.mapInArrow(count_buckets, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_folds, len(languages), ngrams.n_buckets))
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    priors = np.array(list(document_counts.values()), float)
    return languages, np.log(priors / priors.sum()), counts


def _assign_folds(texts: pa.Array, n_folds: int) -> np.ndarray:
    if n_folds == 1:
        return np.zeros(len(texts), np.int64)
    return np.fromiter(
        (zlib.crc32(text.as_buffer()) % n_folds for text in texts), np.int64, len(texts)
    )


def _sum_bucket_weights(
    weights: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        weights.take(buckets).sum(axis=0, dtype=np.float32), starts, dtype=np.float64
    )


def _n_ngrams(buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(starts, append=buckets.shape[1]) * len(buckets)


def _posterior(log_joint: np.ndarray) -> np.ndarray:
    return 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)


def _add_prediction(
    documents: DataFrame, model: LanguageModel, text_column: str, output_column: str
) -> DataFrame:
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.log_probs, model.seen)
    )
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(languages, log_priors, *model_bc.value, ngrams).predict(
            texts
        )

    prediction = map_texts(
        col(text_column), predict, "lang_pred string, score double", _SLICE_BYTES
    )
    return documents.withColumn(output_column, prediction)


def _letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters, checking each distinct code point only once."""
    lookup = np.bincount(code_points) > 0
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [chr(code_point).isalpha() for code_point in distinct]
    return lookup.take(code_points)
