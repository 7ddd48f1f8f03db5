"""Tokenise documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import gc
import os
import string
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from panelcast.llm.batches import EncodedWords, iter_slices, to_list_array

ID_BYTES = 4
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_BYTES = 20 << 20
# Limit the input per call, as the tokenizer's output takes over 100 bytes per token.
_BYTES_PER_CALL = 1 << 16
# Synthetic text for detecting tokenizers whose output depends on context across whitespace.
_PROBE_TEXT = "It's  an odd\tMIX , of 12 345\n\nwords; e ́ ΑΣ Σ ' s . . 漢 字 "
# Synthetic words covering every ASCII letter, and every other visible ASCII character after and between letters.
_STEM_PROBES = [
    *string.ascii_letters,
    string.ascii_letters * 5,
    *(
        f"{stem}{char}{suffix}"
        for char in string.printable[:94]
        for stem, suffix in [("camelCase", "s"), ("WE", "LL.")]
    ),
    *(f"end{char}{char}" for char in string.printable[:94]),
]
_STEMS_PER_TEXT = 100


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, append `end_id` and split the ids into chunks of `max_length`; the last may be shorter.

    Each chunk has the row's id, a zero-based index `piece`, a token offset `start`, its `length`, and `ids` packed as
    little-endian uint32. A null or empty text yields only `end_id`, and duplicate rows yield duplicate chunks.
    `tokenizer_file` is a `tokenizers` JSON file that only needs to exist on the driver.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            # Free any encoder from an earlier job that a reference cycle is keeping alive.
            gc.collect()
            state["encoder"] = Encoder(state["definition"])
        for batch in batches:
            doc_ids, texts = batch.columns
            for row_slice in iter_slices(texts):
                ids, lengths = state["encoder"].encode(texts[row_slice].fill_null(""))
                row_indices, chunks = _chunk_token_ids(
                    np.insert(ids, np.cumsum(lengths), end_id), lengths + 1, max_length
                )
                yield pa.record_batch(
                    {id_column: doc_ids[row_slice].take(row_indices), **chunks}
                )

    texts = documents.select(id_column, text_column)
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenise_partition, StructType([texts.schema[0], *chunk_fields])
    )


class Encoder:
    """Caching wrapper that produces the same token ids as the underlying tokenizer.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Only words missing from
    a bounded cache are then tokenised, which is several times faster. Other tokenizers receive the full texts.

    Some tokenizers also split off and lowercase a word's stem (its leading ASCII letters) before applying the model.
    In that case `Word,` and `word` share a cache entry, and uncached stems are sent directly to the model in batches.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        full_text_ids, per_word_ids = (
            self._call(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = full_text_ids.equals(per_word_ids) and all(
            token.split() == [token] for token in added_tokens
        )
        self.by_stem = (
            self.by_word
            and not any(token[:1].isalpha() for token in added_tokens)
            and self._prepare_stems()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        if not self.by_word:
            ids = self._call(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words = EncodedWords.of(texts)
        distinct_words = words.distinct.cast(pa.string())
        ids = (
            _encode_stem_and_suffix(distinct_words, self._look_up)
            if self.by_stem
            else self._look_up(distinct_words)
        )
        return ids.take(words.codes).flatten().to_numpy(), words.sums(
            ids.value_lengths()
        ).astype(np.int64)

    def _prepare_stems(self) -> bool:
        """Set up stem encoding. Return whether the model marks word ends and matches the full tokenizer on the probes."""
        model = self._tokenizer.model
        if not (suffix := getattr(model, "end_of_word_suffix", None)):
            return False
        if any(
            model.token_to_id(letter + suffix) is None
            for letter in string.ascii_lowercase
        ):
            return False
        self._bare = Tokenizer(model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in self._bare.get_vocab().items()
                if token.endswith(suffix)
            ]
        )
        probes = pa.array([*_STEM_PROBES, *_PROBE_TEXT.split()])
        return _encode_stem_and_suffix(probes, self._call_parts).equals(
            self._call(probes)
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, as frequent words tend to be seen early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # The cache is larger, so use it as the probe side of the hash lookup.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = (
            self._call_parts(cache_misses) if self.by_stem else self._call(cache_misses)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)

    def _call_parts(self, parts: pa.Array) -> pa.ListArray:
        is_stem = pc.and_(pc.ascii_is_alpha(parts), pc.ascii_is_lower(parts)).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._call(parts.filter(~is_stem)),
                self._call_stems(parts.filter(is_stem)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_stem, kind="stable")))

    def _call_stems(self, stems: pa.Array) -> pa.ListArray:
        id_arrays = [np.empty(0, np.uint32)]
        for row_slice in iter_slices(stems, _BYTES_PER_CALL):
            texts = list(
                map(
                    " ".join,
                    batched(
                        stems[row_slice].to_numpy(zero_copy_only=False), _STEMS_PER_TEXT
                    ),
                )
            )
            encodings = self._bare.encode_batch_fast(texts, add_special_tokens=False)
            id_arrays += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        ids = np.concatenate(id_arrays)
        return to_list_array(
            ids, np.diff(np.flatnonzero(np.isin(ids, self._last_ids)), prepend=-1)
        )

    def _call(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = []
        for row_slice in iter_slices(texts, _BYTES_PER_CALL):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)


def _encode_stem_and_suffix(
    words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each word's lowercased stem and its suffix separately, and concatenate their token ids."""
    if not len(words):
        return pa.array([], _TOKEN_IDS_TYPE)
    _, offsets_buffer, data = words.buffers()
    word_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(words) + 1, 4 * words.offset
    )
    stem_ends = (
        word_offsets[1:]
        - pc.binary_length(pc.ascii_ltrim(words, string.ascii_letters)).to_numpy()
    )
    # Don't split a word whose stem is followed by a non-ASCII character, which may be a letter or an accent.
    skip_split = (stem_ends < word_offsets[1:]) & (
        np.frombuffer(data, np.uint8).take(stem_ends, mode="clip") > 127
    )
    part_offsets = np.repeat(word_offsets, 2)[:-1]
    part_offsets[1::2] = np.where(skip_split, word_offsets[:-1], stem_ends)
    parts = pa.Array.from_buffers(
        pa.string(), 2 * len(words), [None, pa.py_buffer(part_offsets), data]
    )
    dict_encoded = pc.if_else(
        np.arange(len(parts)) % 2 == 0, pc.ascii_lower(parts), parts
    ).dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(ids.flatten(), np.diff(ids.offsets.to_numpy()[::2]))


def _chunk_token_ids(
    ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Split token ids into chunks, returning each chunk's document index and the chunk columns."""
    n_chunks = -(-lengths // max_length)
    row_indices = np.repeat(np.arange(len(lengths)), n_chunks)
    chunk_indices = (
        np.arange(len(row_indices)) - (np.cumsum(n_chunks) - n_chunks)[row_indices]
    )
    chunk_starts = chunk_indices * max_length
    chunk_lengths = np.minimum(lengths[row_indices] - chunk_starts, max_length)
    offsets = np.cumulative_sum(
        chunk_lengths * ID_BYTES, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(row_indices), buffers)
    return row_indices, {
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_starts,
        "length": chunk_lengths,
        "ids": packed_ids,
    }
