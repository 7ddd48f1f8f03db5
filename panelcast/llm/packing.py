"""Bin-pack document pieces into fixed-capacity sequences without splitting any piece."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from panelcast.llm.packing_plan import PackingPattern, plan_sequences
from panelcast.llm.tables import materialise
from panelcast.operators.ordering import add_global_row_number
from panelcast.sources.scratch import small_table

_SLOT_SCHEMA = "slot_length long, first long, last long, each long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`. Sequences are filled contiguously from offset 0.

    Packing is global: the plan is built from the `length` histogram, which has at most `capacity` rows, and pieces
    of equal length are sorted by `order_by` and assigned to its slots. Duplicate rows each get their own slot.
    Pieces whose length is null or outside [1, `capacity`] can't be packed and get nulls in both columns.
    """
    length = when(col("length").between(1, capacity), col("length")).cast("long")
    staged = materialise(
        pieces.select(length.alias("length"), struct("*").alias("piece")), "pieces"
    )
    counts = dict(staged.dropna(subset="length").groupBy("length").count().collect())
    slots = small_table(
        pieces.sparkSession,
        _iter_slots(plan_sequences(counts, capacity), counts),
        _SLOT_SCHEMA,
    )

    sort_keys = [asc_nulls_last("length"), *(col("piece")[name] for name in order_by)]
    ranked = add_global_row_number(staged, sort_keys, "rank", first=0)
    in_slot = (col("length") == col("slot_length")) & col("rank").between(
        col("first"), col("last")
    )
    relative_rank = col("rank") - col("first")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("each")
    )
    offset = col("first_offset") + relative_rank % col("each") * col("length")
    packed_piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(broadcast(slots), in_slot, "left")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with binary `ids` concatenated in order and piece `lengths` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    grouped = (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _iter_slots(
    patterns: Sequence[PackingPattern], counts: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row per pattern and length, mapping a rank range to sequences of `each` such pieces."""
    lengths = sorted(counts)
    next_rank = dict(
        zip(
            lengths,
            accumulate((counts[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.repeats
            yield length, first_rank, next_rank[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.repeats
