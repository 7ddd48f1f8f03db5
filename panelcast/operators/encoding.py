"""One-hot encoding with a vocabulary that is fitted once, so that new data gets the same feature layout."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    when,
)
from pyspark.sql.types import IntegralType

from panelcast.operators.ordering import add_global_row_number
from panelcast.sources import files

# Columns to encode by default.
DEFAULT_COLUMNS = ("store", "item", "dayofmonth", "dayofweek", "month", "weekofyear")

MAX_BROADCAST_LEVELS = 1_000_000
# Maximum number of indicator columns per wide table.
GROUP_WIDTH = 500

_LAYOUT_FILE = "layout.json"
_WORD_BITS = 31


@dataclass(frozen=True)
class Vocabulary:
    """A one-hot vocabulary with one indicator per distinct non-null value of each column. No level is dropped.

    `levels` has one row per indicator: `column_name`, `level`, `feature` (its name), a zero-based `position`
    and `n_rows`. It grows with the number of stores and items, so it is kept as a DataFrame.
    """

    columns: tuple[str, ...]
    levels: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS) -> Vocabulary:
        """Fit a vocabulary, indexing the indicators by column order and then by ascending value.

        Levels are stored as bigint if all the columns are integral, and as strings otherwise.
        """
        dtypes = [df.schema[name].dataType for name in columns]
        level_type = (
            "bigint"
            if all(isinstance(dtype, IntegralType) for dtype in dtypes)
            else "string"
        )
        counts = df.groupingSets([[name] for name in columns], *columns).agg(
            count("*").alias("n_rows")
        )
        # Each grouping set populates only one column, so sorting nulls last also sorts by column.
        non_null = counts.dropna(how="all", subset=list(columns))
        indexed = add_global_row_number(
            non_null, [asc_nulls_last(name) for name in columns], "position", first=0
        )
        column_name = coalesce(*[when(col(name).isNotNull(), name) for name in columns])
        level = coalesce(*[col(name).cast(level_type) for name in columns])
        levels = indexed.select(
            column_name.alias("column_name"),
            level.alias("level"),
            concat_ws("_", column_name, level).alias("feature"),
            "position",
            "n_rows",
        )
        return cls(tuple(columns), levels, levels.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        return cls(
            tuple(layout["columns"]),
            spark.read.parquet(f"{path}/levels"),
            layout["width"],
        )

    def save(self, path: str) -> None:
        self.levels.write.parquet(f"{path}/levels")
        layout = json.dumps({"columns": self.columns, "width": self.width})
        files.create_text(self.levels.sparkSession, f"{path}/{_LAYOUT_FILE}", layout)

    def spans(self) -> dict[str, range]:
        """Return the position range of each column that has indicators, in ascending order."""
        bounds = (
            self.levels.groupBy("column_name")
            .agg(F.min("position"), F.max("position"))
            .collect()
        )
        return {
            name: range(first, last + 1)
            for name, first, last in sorted(bounds, key=lambda row: row[1])
        }

    def look_up(self, positions: Collection[int]) -> dict[int, tuple[str, str]]:
        """Map each of the given indicator positions to its column name and its level as a string."""
        matched = self.levels.filter(col("position").isin(list(positions)))
        return {
            row.position: (row.column_name, str(row.level)) for row in matched.collect()
        }

    def encode_sparse(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add `active`, the ascending positions of the indicators that are 1. Unseen values are ignored."""
        input_columns = [
            name for name in self.columns if columns is None or name in columns
        ]
        active = array_compact(
            array(*[f"_{name}_position" for name in input_columns]).cast("array<int>")
        )
        return self.with_positions(df, input_columns).select(
            *df.columns, active.alias("active")
        )

    def encode_wide(
        self, df: DataFrame, group_width: int = GROUP_WIDTH
    ) -> Iterator[DataFrame]:
        """Replace the encoded columns with named 0/1 indicator columns, yielding up to `group_width` per table.

        Each table keeps all rows and unencoded columns, so no single query plan or file grows with the vocabulary.
        """
        passthrough_columns = [name for name in df.columns if name not in self.columns]
        for start in range(0, max(self.width, 1), group_width):
            group = self.levels.filter(
                col("position").between(start, start + group_width - 1)
            )
            levels = sorted(group.collect(), key=lambda level: level.position)
            indicators = [
                f"int(`_{level.column_name}_position` <=> {level.position}) AS {_quote_identifier(level.feature)}"
                for level in levels
            ]
            indexed = self.with_positions(
                df, sorted({level.column_name for level in levels})
            )
            yield indexed.selectExpr(
                *(f"`{name}`" for name in passthrough_columns), *indicators
            )

    def with_positions(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `_{column}_position` for each column: the indicator position of the row's value, or null if unseen."""
        level_type = self.levels.schema["level"].dataType
        for name in columns:
            lookup = self.levels.filter(col("column_name") == name).select(
                col("level").alias("_level"),
                col("position").cast("int").alias(f"_{name}_position"),
            )
            if self.width <= MAX_BROADCAST_LEVELS:
                lookup = broadcast(lookup)
            df = df.join(
                lookup, col(name).cast(level_type) == col("_level"), "left"
            ).drop("_level")
        return df


def join_encoded_tables(
    tables: Sequence[DataFrame], key: str, shared_columns: Sequence[str]
) -> DataFrame:
    """Join the `encode_wide` tables on the unique `key`. Columns other than `key` and `shared_columns` are indicators.

    A shuffled row takes eight bytes per column, so the indicators are bit-packed for the join.
    """
    if len(tables) == 1:
        return tables[0]
    packed, indicators = [], []
    for index, table in enumerate(tables):
        word_exprs = []
        for names in batched(
            (name for name in table.columns if name not in (key, *shared_columns)),
            _WORD_BITS,
        ):
            word = f"_bits_{index}_{len(word_exprs)}"
            bitmask = " | ".join(
                f"shiftleft({_quote_identifier(name)}, {bit})"
                for bit, name in enumerate(names)
            )
            word_exprs.append(f"{bitmask} AS {word}")
            indicators += [
                f"shiftright({word}, {bit}) & 1 AS {_quote_identifier(name)}"
                for bit, name in enumerate(names)
            ]
        packed.append(
            table.selectExpr(
                *map(_quote_identifier, [key] if index else [key, *shared_columns]),
                *word_exprs,
            )
        )
    # Force a sort-merge join: sparse columns compress so well that Spark would otherwise broadcast a large table.
    joined = reduce(lambda left, right: left.join(right.hint("merge"), key), packed)
    return joined.selectExpr(
        *map(_quote_identifier, [key, *shared_columns]), *indicators
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
