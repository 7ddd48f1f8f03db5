"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from panelcast.llm.batches import EncodedWords, map_texts, to_struct

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_letterless",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
_SLICE_BYTES = 1 << 20


def text_signals(text: Column) -> Column:
    """Return a struct of the following counts, all 0 for null or empty text:

    - `n_words`: words.
    - `word_chars`: code points in those words.
    - `n_symbols`: characters matching `SYMBOL_PATTERN`.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    - `n_upper`: words whose letters are all uppercase.
    - `n_letterless`: words with no letters.
    """
    return map_texts(
        text, _count, ", ".join(f"{name} long" for name in SIGNALS), _SLICE_BYTES
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = EncodedWords.of(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts(),
        "word_chars": words.sums(pc.utf8_length(words.distinct)),
        "n_symbols": words.sums(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.counts(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_upper": words.sums(pc.utf8_is_upper(words.distinct)),
        "n_letterless": words.sums(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
    }
    return to_struct(**{name: counts[name].astype(np.int64) for name in SIGNALS})


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = (
        lines.flatten()
        .filter(has_word)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    distinct_rows = pd.unique(codes * len(texts) + rows) % len(texts)
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_rows, minlength=len(texts)
    )


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    N-gram ids are factorised one word at a time to avoid hash collisions. Unique prefixes are pruned at each step.
    """
    end_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.rows[:-end_offset] == words.rows[end_offset:])
    ngram_ids = words.rows[starts].astype(np.int64)
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
