"""Build a vocabulary table from a corpus and sum its per-word values over each document.

Words are ASCII-lowercased before comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from panelcast.llm.batches import (
    EncodedWords,
    map_texts,
    iter_slices,
    to_list_array,
    to_struct,
)
from panelcast.llm.tables import materialise

# The word count and word length limits together bound the size of the broadcast vocabulary.
MAX_COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64
_SLICE_BYTES = 8 << 20


def count_words(documents: DataFrame, text: Column, is_selected: Column) -> DataFrame:
    """Count occurrences of each `word` in all documents (`n_all`) and in those matching `is_selected` (`n_chosen`)."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                words = EncodedWords.of(pc.ascii_lower(batch["text"][row_slice]))
                selected_codes = words.codes[
                    batch["chosen"][row_slice].to_numpy(zero_copy_only=False)[
                        words.rows
                    ]
                ]
                counts = [
                    np.bincount(codes, minlength=len(words.distinct))
                    for codes in (words.codes, selected_codes)
                ]
                yield pa.record_batch(
                    [words.distinct, *counts], ["word", "n_all", "n_chosen"]
                )

    texts = documents.select(
        text.alias("text"), is_selected.eqNullSafe(True).alias("chosen")
    )
    partial_counts = texts.mapInArrow(
        count_partition_words, "word string, n_all long, n_chosen long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_chosen").alias("n_chosen")
    )


def sum_over_words(
    documents: DataFrame,
    key: Column,
    text: Column,
    vocabulary: DataFrame,
    value_columns: Sequence[str],
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return each row's `key`, `n_words` and the vocabulary's `value_columns` summed over its words.

    The vocabulary must also have `word` and `n_all` columns. Out-of-vocabulary words contribute zero. Up to
    `max_common_words` of the most frequent words are broadcast and summed map-side. Only the rest are joined, so hot
    keys are not shuffled.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(vocabulary, value_columns, max_common_words)
    )

    def sum_common_words(texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(pc.ascii_lower(texts))
        table = broadcast_vocabulary.value
        indices = pc.index_in(words.distinct, table["word"])
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
        return to_struct(
            n_words=words.counts(),
            rare=to_list_array(
                words.distinct.take(words.codes[is_rare]), words.counts(is_rare)
            ),
            **{
                name: words.sums(table[name].take(indices).fill_null(0))
                for name in value_columns
            },
        )

    schema = ", ".join(
        [
            "n_words long",
            "rare array<string>",
            *(f"{name} double" for name in value_columns),
        ]
    )
    summed = documents.select(
        key.alias("key"),
        map_texts(text, sum_common_words, schema, _SLICE_BYTES).alias("sums"),
    )
    common_sums = materialise(
        summed.select(monotonically_increasing_id().alias("row"), "key", "sums.*"),
        "common-words",
    )
    rare_words = common_sums.select("row", explode("rare").alias("word")).join(
        vocabulary, "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in value_columns)).alias("rest")
    )
    totals = [
        (col(name) + coalesce(col("rest")[name], lit(0))).alias(name)
        for name in value_columns
    ]
    return common_sums.join(rare_sums, "row", "left").select("key", "n_words", *totals)


def _collect_frequent_words(
    vocabulary: DataFrame, value_columns: Sequence[str], limit: int
) -> pa.Table:
    """Collect up to `limit` frequent words, choosing the cutoff from a histogram of log counts to avoid ranking them."""
    short_words = vocabulary.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    frequency_bin = floor(8 * log2("n_all"))
    histogram = sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return (
        short_words.filter(frequency_bin.isin(selected_bins))
        .select("word", *value_columns)
        .toArrow()
        .combine_chunks()
    )
