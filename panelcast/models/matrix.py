"""Readers that load numeric feature matrices from Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TRANSPOSE_CHUNK_ROWS = 2000


class MatrixReader(NamedTuple):
    """Reads numeric features from a partition's batches, which must contain `columns`.

    `read` yields chunks of rows, each paired with one array per feature, using NaN for missing values.
    `widens` is true if the reader derives the features from a small number of input columns.
    """

    columns: Sequence[str]
    read: Callable[
        [Iterator[pa.RecordBatch]],
        Iterator[tuple[pa.RecordBatch | pa.Table, Iterable[np.ndarray]]],
    ]
    widens: bool = False

    @classmethod
    def of_arrays(cls, n_numeric: int) -> MatrixReader:
        """Create a reader for features stored in the array column `numeric`."""
        return cls(
            ["numeric"],
            lambda batches: (
                (batch, to_feature_major(batch["numeric"], n_numeric))
                for batch in batches
            ),
        )


def to_feature_major(numeric: pa.Array | pa.ChunkedArray, n_numeric: int) -> np.ndarray:
    """Transpose per-row arrays into a (features, rows) matrix, in chunks so that only one copy is made."""
    matrix = np.empty((n_numeric, len(numeric)))
    for start in range(0, len(numeric), _TRANSPOSE_CHUNK_ROWS):
        chunk = numeric.slice(start, _TRANSPOSE_CHUNK_ROWS)
        values = pc.list_flatten(chunk).to_numpy(zero_copy_only=False)
        matrix[:, start : start + len(chunk)] = values.reshape(len(chunk), n_numeric).T
    return matrix
