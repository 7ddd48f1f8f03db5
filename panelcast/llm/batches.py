"""Helpers for processing Arrow text batches within a task, with working memory independent of batch size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `max_bytes` excluding its first text.

    Freed memory is released to the OS after the last slice is processed.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, end)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release freed memory to the OS, since allocators retain it and Python workers are reused across stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF, treating nulls as empty strings."""

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice].fill_null(""))
                for row_slice in iter_slices(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it twice.
    return arrow_udf(compute_in_slices, return_type).asNondeterministic()(text)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch, in order. `codes` indexes `distinct`, and `rows` indexes the texts."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        row_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_indices.to_numpy(),
            len(texts),
        )

    def counts(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to `selection`."""
        return np.bincount(self.rows[selection], minlength=self.n_texts)

    def sums(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the word values in each text, given one value per distinct word."""
        weights = np.asarray(values, dtype=np.float64)[self.codes]
        return np.bincount(self.rows, weights, self.n_texts).astype(np.float64)
