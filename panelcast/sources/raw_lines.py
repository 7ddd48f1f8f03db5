"""Parse untrusted CSV files line by line, quarantining malformed lines instead of failing or dropping them.

The input has one row per line: `line_id`, `file_name`, `kind`, `line_no` (1 is the header) and `line`.
The transformations also support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    posexplode,
    size,
    split,
    when,
)

from panelcast.functions import fields
from panelcast.panel import SPLIT
from panelcast.sources.scratch import cached, store

# Field order for each file kind.
LAYOUTS = {
    "train": ("date", "store", "item", "sales"),
    "test": ("id", "date", "store", "item"),
}
FIELD_COUNT = 4
PARSERS = {
    "date": fields.parse_date,
    "store": fields.parse_identifier,
    "item": fields.parse_identifier,
    "sales": fields.parse_decimal,
    "id": fields.parse_identifier,
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields and an `outcome` column: `skipped`, `good`, or the first validation failure."""
    split_df = lines_df.withColumn("_parts", _split_fields("line"))
    unquoted_df = split_df.withColumns(
        {f"_{name}": fields.unquote(_field(name)) for name in PARSERS}
    )
    typed_df = unquoted_df.withColumns(
        {name: parse(col(f"_{name}")) for name, parse in PARSERS.items()}
    )

    def is_unparseable(name: str) -> Column:
        return col(f"_{name}").isNotNull() & col(name).isNull()

    is_blank = col("line").isNull() | (fields.strip(col("line")) == "")
    outcome = (
        when((col("line_no") == 1) | is_blank, "skipped")
        .when(col("kind").isNull() | ~col("kind").isin(*LAYOUTS), "bad_kind")
        .when(size("_parts") != FIELD_COUNT, "field_count")
        .when(is_unparseable("date"), "bad_date")
        .when(
            is_unparseable("store") | is_unparseable("item") | is_unparseable("id"),
            "bad_key",
        )
        .when(is_unparseable("sales") & ~fields.is_missing(col("_sales")), "bad_sales")
        .otherwise("good")
    )
    # The explode blocks predicate pushdown on `outcome`, which would repeat the parsing in every condition.
    return typed_df.select(
        *lines_df.columns, *PARSERS, explode(array(outcome)).alias("outcome")
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows for lines that passed validation."""
    valid_df = parsed_df.filter(col("outcome") == "good")
    return valid_df.select(
        "line_id", "date", "store", "item", "sales", col("kind").alias(SPLIT), "id"
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its rejection reason."""
    invalid_df = parsed_df.filter(_is_invalid())
    return invalid_df.select(
        "line_id", "file_name", "line_no", "line", col("outcome").alias("reason")
    )


def summarise_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's skipped, valid and invalid line counts and the date range of its valid lines."""
    is_valid = col("outcome") == "good"
    return parsed_df.groupBy("file_name").agg(
        count_if(col("outcome") == "skipped").alias("n_skipped"),
        count_if(is_valid).alias("n_good"),
        count_if(_is_invalid()).alias("n_bad"),
        F.min(when(is_valid, col("date"))).alias("first_date"),
        F.max(when(is_valid, col("date"))).alias("last_date"),
    )


def load_lines(
    lines_df: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once, write the valid rows and the quarantined lines, and return both tables."""
    with cached(parse_lines(lines_df)) as parsed_df:
        return store(select_valid_rows(parsed_df), table_path), store(
            select_invalid_lines(parsed_df), quarantine_path
        )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and field, and count the values that only fit a string."""
    split_df = lines_df.filter(col("line_no") != 1).select(
        "file_name", _split_fields("line").alias("parts")
    )
    cells_df = split_df.filter(size("parts") == FIELD_COUNT).select(
        "file_name", posexplode("parts")
    )
    value = col("value")
    narrowest_type = (
        when(fields.is_missing(value), "missing")
        .when(fields.parse_integer(value).isNotNull(), "bigint")
        .when(fields.parse_date(value).isNotNull(), "date")
        .when(fields.parse_decimal(value).isNotNull(), "double")
        .otherwise("string")
    )
    typed_df = cells_df.withColumn("value", fields.unquote(col("col"))).withColumn(
        "type", narrowest_type
    )

    def count_of_type(*types: str) -> Column:
        return count_if(col("type").isin(*types))

    n_values = count("*") - count_of_type("missing")
    inferred_type = (
        when(count_of_type("bigint") == n_values, "bigint")
        .when(count_of_type("bigint", "double") == n_values, "double")
        .when(count_of_type("date") == n_values, "date")
        .otherwise("string")
    )
    return typed_df.groupBy("file_name", (col("pos") + 1).alias("field_no")).agg(
        count_of_type("missing").alias("n_missing"),
        n_values.alias("n_values"),
        when(n_values > 0, inferred_type).alias("inferred"),
        count_of_type("string").alias("n_text"),
    )


def _split_fields(line_col: str) -> Column:
    """Split a line on commas. Fields beyond `FIELD_COUNT` stay together in one trailing element."""
    return split(line_col, ",", FIELD_COUNT + 1)


def _field(name: str) -> Column:
    """Return a field's raw text using the layout for the line's kind, or null if that layout lacks the field."""
    positions = [
        when(col("kind") == kind, layout.index(name))
        for kind, layout in LAYOUTS.items()
        if name in layout
    ]
    return get("_parts", coalesce(*positions))


def _is_invalid() -> Column:
    return ~col("outcome").isin("good", "skipped")
