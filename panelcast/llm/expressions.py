"""Column expressions for strings and arrays, all evaluated in the JVM."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    crc32,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK_SIZE = 64


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_fold(key: Column, n_folds: int) -> Column:
    """Assign a deterministic fold from 0 to `n_folds` - 1 using the CRC-32 of the key cast to a string."""
    return crc32(key.cast("string").cast("binary")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element inside a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return prefix sums, or other running aggregates, of an array of counts: a leading 0, then one per value.

    Appending copies the array, so long arrays are scanned in blocks, each seeded with the preceding total.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, zero, lambda acc, item: combine(acc, item)),
        )
        offsets = F.slice(scan(totals, zero), 1, size(blocks))
        scanned = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
        )
        return concat(array(zero), flatten(scanned))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (start, end, value) structs.

    The pattern must not match the empty string. Offsets are zero-based code point indices, and the end is exclusive.
    """

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            values, F.slice(prefix_scan(segment_lengths), 2, size(values)), build_match
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices the text between two offsets, at a cost independent of their position.

    `substring` scans from the start of the string, which is quadratic for a long text with many spans.
    """

    def slice_text(characters: Column, start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        return array_join(
            F.slice(characters, (start + 1).cast("int"), length.cast("int")), ""
        )

    return let(
        split(text, ""),
        lambda characters: body(lambda start, end: slice_text(characters, start, end)),
    )
