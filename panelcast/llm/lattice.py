"""A unigram model over subword pieces, in which a word's probability is summed over all its segmentations.

Follows Kudo (2018), "Subword Regularization". Words are scored with a leading space to match the piece vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.batches import map_texts, iter_slices

# A lattice uses about 200 bytes of memory per input byte.
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """Subword vocabulary stored as a trie over UTF-8 bytes, with a natural log probability for each piece.

    `branches[i]` encodes the edge into node i + 1 as 256 * parent + byte. Nodes that are not complete pieces have
    probability 0. The root, node 0, represents the end-of-text token.
    """

    branches: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_scores(
        cls, scores: Mapping[str, float], end_probability: float = 1e-3
    ) -> PieceModel:
        """Build a model by normalising log scores. Missing bytes get the lowest score, so any word can be segmented."""
        pieces = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values(), default=0.0)
        )
        pieces |= {
            piece.encode(): score
            for piece, score in scores.items()
            if piece and " " not in piece[1:]
        }
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        log_probs = np.full(len(nodes) + 1, -np.inf)
        log_probs[terminal_nodes] = list(pieces.values())
        log_probs += np.log1p(-end_probability) - np.logaddexp.reduce(log_probs)
        log_probs[0] = np.log(end_probability)
        return cls(np.array(list(nodes)), log_probs)

    @property
    def end_score(self) -> float:
        """The log10 probability of the end-of-text token."""
        return float(self.log_probs[0] / np.log(10))

    def word_score(self, word: Column) -> Column:
        """Return the word's log10 probability, marginalised over all segmentations."""

        def score_words(words: pa.Array) -> pa.Array:
            lattice = _Lattice(self, words)
            return pa.array(lattice.forward()[lattice.last] / np.log(10))

        return map_texts(word, score_words, "double", _LATTICE_BYTES)

    def adapt(
        self,
        word_counts: DataFrame,
        n_texts: int,
        steps: int,
        prior_weight: float = 1000.0,
    ) -> PieceModel:
        """Re-estimate the piece probabilities from a (word, count) table using expectation maximisation.

        This model is both the initial estimate and a prior of `prior_weight` pseudo-counts. Each step collects at
        most one value per piece to the driver.
        """
        model = self
        for _ in range(steps):
            expected_counts = word_counts.mapInArrow(
                model._count_uses, "node long, uses double"
            )
            totals = (
                expected_counts.groupBy("node")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            counts = prior_weight * np.exp(self.log_probs)
            counts[totals["node"].to_numpy()] += totals["uses"].to_numpy()
            counts[0] += n_texts
            with np.errstate(divide="ignore"):
                model = replace(self, log_probs=np.log(counts / counts.sum()))
        return model

    def _count_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(self.log_probs))
        for batch in batches:
            words, counts = batch.columns
            for chunk in iter_slices(words, _LATTICE_BYTES):
                lattice = _Lattice(self, words[chunk])
                expected_counts += np.bincount(
                    lattice.piece,
                    lattice.expected_uses(counts[chunk].to_numpy()),
                    len(expected_counts),
                )
        nonzero = np.flatnonzero(expected_counts)
        yield pa.record_batch({"node": nonzero, "uses": expected_counts[nonzero]})


def read_sentencepiece(path: str) -> PieceModel:
    """Load the vocabulary and scores from a SentencePiece model file.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law.
    """
    sp = SentencePieceProcessor(model_file=path)
    regular_ids = [
        i
        for i in range(len(sp))
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
    ]
    scores = {sp.id_to_piece(i).replace("▁", " "): sp.get_score(i) for i in regular_ids}
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        scores = dict(zip(ranked, -np.log(np.arange(1, len(ranked) + 1)), strict=True))
    return PieceModel.from_scores(scores)


class _Lattice:
    """Segmentation lattice for a batch of words, with each piece occurrence as an edge between byte boundaries.

    Edges are sorted by start offset within their word, so each dynamic programming step is vectorised across words.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data = np.frombuffer(
            " ".join(["", *words.to_numpy(zero_copy_only=False), ""]).encode(), np.uint8
        )
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        self.n_states = int((lengths + 1).sum())
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths

        starts, sizes, pieces = _find_pieces(model, data)
        word_indices = np.repeat(np.arange(len(words)), lengths)[starts]
        offsets = starts + word_indices - self.first[word_indices]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self.word = word_indices[order]
        self.piece = pieces[order]
        self.source = starts[order] + self.word
        self.target = self.source + sizes[order]
        self.weight = model.log_probs[self.piece]
        self.bounds = np.cumulative_sum(
            np.bincount(offsets), include_initial=True
        ).tolist()

    def forward(self) -> np.ndarray:
        """Return the forward log probability of the word prefix ending at each boundary."""
        return self._sweep(self.first, self.source, self.target, pairwise(self.bounds))

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return each edge's expected count: its posterior probability times its word's count."""
        log_alpha = self.forward()
        log_beta = self._sweep(
            self.last, self.target, self.source, reversed(list(pairwise(self.bounds)))
        )
        posterior = np.exp(
            log_alpha[self.source]
            + self.weight
            + log_beta[self.target]
            - log_alpha[self.last][self.word]
        )
        return posterior * counts[self.word]

    def _sweep(
        self,
        initial_states: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        steps: Iterator[tuple[int, int]],
    ) -> np.ndarray:
        log_probs = np.full(self.n_states, -np.inf)
        log_probs[initial_states] = 0.0
        for start, end in steps:
            np.logaddexp.at(
                log_probs,
                target[start:end],
                log_probs[source[start:end]] + self.weight[start:end],
            )
        return log_probs


def _find_pieces(model: PieceModel, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, size and node of every piece in `data` by traversing the trie from all offsets at once.

    A space can only be the first byte of a piece, so the trailing space in `data` terminates every traversal.
    """
    branches = pd.Index(model.branches)
    is_piece = np.isfinite(model.log_probs)
    starts = np.arange(len(data) - 1)
    nodes = np.zeros_like(starts)
    matches = []
    while len(starts):
        size = len(matches) + 1
        nodes = branches.get_indexer(256 * nodes + data[starts + size - 1]) + 1
        starts = starts[nodes > 0]
        nodes = nodes[nodes > 0]
        is_match = is_piece[nodes]
        matches.append(
            (starts[is_match], np.full(is_match.sum(), size), nodes[is_match])
        )
    return tuple(np.concatenate(column) for column in zip(*matches, strict=True))
