"""Mix sources to target weights by upsampling and downsampling their documents. Uses no Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.tables import look_up, materialise, unique_column_name
from panelcast.operators.ordering import nulls_last, add_global_row_number


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The token budget is `volume` times the corpus size. Each source's target is capped at `max_repeats` times its size.

    A single seed can miss the target badly when a source has few documents, or a few very long ones, so each source
    uses the best of `n_seeds` seeds derived from `seed`. This only biases the sampling probability of documents that
    make up a large share of their source. With `n_seeds=1`, all documents are sampled independently.

    If `copy_column` is set, that column holds the zero-based index of each copy of a document.
    """

    volume: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    copy_column: str | None = None
    n_seeds: int = 64

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_repeats <= 0 or self.n_seeds < 1:
            raise ValueError(
                "volume must not be negative, and max_repeats and n_seeds must be positive"
            )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to the sorted sources (nulls last)."""
    sources = add_global_row_number(
        documents.select(source_column).distinct(),
        nulls_last(source_column),
        "_place",
        first=0,
    )
    weight = lit([float(weight) for weight in weights])[
        (col("_place") % len(weights)).cast("int")
    ]
    return sources.select(source_column, weight.alias("weight"))


def compute_source_targets(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Compute each source's token count (`source_size`), token `target`, sampling `rate` (target / size) and `seed`.

    `size` is the token count per document, with null treated as 0. `weights` has the source column and `weight`.
    Null is treated as a regular source, and multiple weights for a source are summed. A source with no tokens or no
    positive weight gets a target of 0. When a source hits its cap, the excess is redistributed to the others by
    weight. If all of them are capped, the mix falls short of the token budget.
    """
    source = col(config.source_column).alias("source")
    sizes = documents.select(
        source, col(config.id_column).alias("id"), size.cast("long").alias("size")
    )
    sizes = materialise(sizes, "sizes")
    combined = sizes.unionByName(
        weights.select(source, col("weight").cast("double")), allowMissingColumns=True
    )
    totals = [greatest(F.sum(name), lit(0)).alias(name) for name in ("size", "weight")]
    sources = materialise(combined.groupBy("source").agg(*totals), "sources")

    token_cap = col("size") * float(config.max_repeats)
    target = least(
        col("weight") * _solve_tokens_per_weight(sources, token_cap, config.volume),
        token_cap,
    )
    targets = sources.select(
        "source",
        col("size").alias("source_size"),
        target.alias("target"),
        coalesce(try_divide(target, "size"), lit(0.0)).alias("rate"),
    )
    with_seeds = look_up(
        targets, col("source"), _select_best_seeds(sizes, targets, config), "best"
    )
    return with_seeds.select(
        col("source").alias(config.source_column),
        "source_size",
        "target",
        "rate",
        "best.seed",
    )


def resample_documents(
    documents: DataFrame, targets: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one more with probability rate - floor(rate).

    Sampling hashes the source's seed and the document id, so it is deterministic across runs. Within a source, rows
    with the same id (including null) get the same number of copies.
    """
    target_column = unique_column_name(documents, "_target")
    with_rates = look_up(
        documents,
        col(config.source_column),
        targets.select(config.source_column, "rate", "seed"),
        target_column,
    )
    n_copies = _sample_copy_count(
        col(target_column)["rate"], col(target_column)["seed"], col(config.id_column)
    )
    copy_index = explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    return with_rates.withColumn(config.copy_column or target_column, copy_index).drop(
        target_column
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Resample each source to approximate its token target. See `compute_source_targets` and `resample_documents`."""
    return resample_documents(
        documents, compute_source_targets(documents, size, weights, config), config
    )


def _sample_copy_count(rate: Column, seed: Column, key: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed, key), 11) / float(1 << 53)
    return (floor(rate) + (uniform < rate - floor(rate)).cast("long")).cast("int")


def _select_best_seeds(
    sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """For each non-empty source, select the seed whose sampled token count is closest to the target.

    Ties go to the smallest seed. Partial aggregation means each task shuffles only one integer per source and seed.
    """
    trials = look_up(
        sizes, col("source"), targets.select("source", "rate", "target"), "own"
    )
    trials = trials.withColumn("trial", explode(sequence(lit(1), lit(config.n_seeds))))
    trials = trials.withColumn("seed", xxhash64(lit(config.seed), "trial"))
    sampled_tokens = F.sum(
        col("size") * _sample_copy_count(col("own.rate"), col("seed"), col("id"))
    )
    errors = trials.groupBy("source", "seed").agg(
        F.abs(sampled_tokens - F.max("own.target")).alias("miss")
    )
    return materialise(
        errors.groupBy("source").agg(
            F.min(struct("miss", "seed"))["seed"].alias("seed")
        ),
        "seeds",
    )


def _solve_tokens_per_weight(
    sources: DataFrame, token_cap: Column, volume: float
) -> float:
    """Use water-filling to find the tokens per unit weight at which the capped source targets sum to the budget.

    Every iteration except the last caps at least one more source. Each collects only four scalars to the driver.
    """
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("size"),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = (
            volume * total_tokens - (capped_tokens or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped
