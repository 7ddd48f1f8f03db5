"""Calibrate a rejection cutoff per stratum, with a statistical guarantee on the false rejection rate.

Follows Angelopoulos et al. (2021), "Learn then Test". Each candidate cutoff gets an exact binomial test of the null
hypothesis that its false rejection rate is too high. Candidates within a stratum are nested, so fixed-sequence
testing from the most lenient needs no multiple-testing correction. A Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    lit,
    size,
    struct,
    when,
)

from panelcast.llm.tables import materialise


@dataclass(frozen=True)
class RiskConfig:
    """Configuration for cutoff calibration.

    With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`, assuming the
    labelled rows are an independent sample of their stratum. A stratum with too few good labels to pass any test
    rejects nothing. With `pool_small_strata`, such strata are pooled instead, and the guarantee applies to the pool
    as a whole. `candidates` are the cutoffs to test, in ascending order.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    pool_small_strata: bool = False
    candidates: tuple[float, ...] = tuple(2 ** (step / 8) for step in range(-8, 49))

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )
        if list(self.candidates) != sorted(self.candidates):
            raise ValueError("candidates must be in ascending order")


def calibrate_cutoffs(
    labelled: DataFrame, config: RiskConfig = RiskConfig()
) -> DataFrame:
    """Compute each stratum's `cutoff`, above which scores are rejected, from (`stratum`, `score`, `good`) rows.

    Among the cutoffs that pass the test, selects the one with the fewest misclassifications, taking the middle one
    on ties. An infinite cutoff rejects nothing and always passes. The output also includes `n_good`, `n_rejected`
    (good rows rejected) and `risk_bound`, the upper confidence bound on the false rejection rate.

    Null is treated as a regular stratum, and rows with no score or label are ignored. Only a histogram over the
    candidates is passed to the UDF that selects the cutoff.
    """
    level = size(
        F.filter(lit(list(config.candidates)), lambda cutoff: cutoff < col("score"))
    )
    valid_rows = labelled.dropna(subset=["score", "good"])
    counts = [count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad")]
    # Wrap the stratum in a struct to make the join key null-safe.
    histogram = valid_rows.groupBy(
        struct("stratum").alias("key"), level.alias("level")
    ).agg(*counts)
    histogram = materialise(histogram, "label-histogram")

    strata = histogram.groupBy("key").agg(F.sum("n_good").alias("size"))
    alpha = (1 - config.confidence) / max(strata.count(), 1)
    min_samples = (
        math.log(alpha) / math.log1p(-config.max_false_rejection)
        if config.pool_small_strata
        else 0
    )
    groups = strata.select(
        "key", struct(when(col("size") >= min_samples, col("key"))).alias("group")
    )
    bin_expr = array("level", F.sum("n_good"), F.sum("n_bad"))
    group_bins = (
        histogram.join(groups, "key")
        .groupBy("group", "level")
        .agg(bin_expr.alias("cell"))
    )

    def select_cutoffs(histograms: pa.Array) -> pa.Array:
        return pa.array(
            [
                _select_cutoff(np.array(bins), config, alpha)
                for bins in histograms.to_pylist()
            ]
        )

    cutoff_udf = arrow_udf(
        select_cutoffs, "cutoff double, n_good long, n_rejected long, risk_bound double"
    )
    group_cutoffs = group_bins.groupBy("group").agg(
        cutoff_udf(collect_list("cell")).alias("choice")
    )
    return materialise(
        groups.join(group_cutoffs, "group").select("key.stratum", "choice.*"), "cutoffs"
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact P(X <= successes) for X ~ Binomial(trials, probability)."""
    k = np.arange(successes + 1)
    log_coefficients = np.cumulative_sum(
        np.log((trials - k[:-1]) / k[1:]), include_initial=True
    )
    log_pmf = (
        log_coefficients
        + k * math.log(probability)
        + (trials - k) * math.log1p(-probability)
    )
    return min(1.0, float(np.exp(log_pmf).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on a binomial proportion, at confidence 1 - `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high


def _select_cutoff(
    bins: np.ndarray, config: RiskConfig, alpha: float
) -> dict[str, float]:
    """Select a cutoff from (level, n_good, n_bad) bins, where level is the number of candidates rejecting the bin."""
    cutoffs = [*map(float, config.candidates), math.inf]
    good, bad = (
        np.bincount(bins[:, 0], bins[:, column], len(cutoffs)).astype(np.int64)
        for column in (1, 2)
    )
    n_good = int(good.sum())
    false_rejects = n_good - np.cumsum(good)
    false_accepts = np.cumsum(bad)

    strictest = len(cutoffs) - 1
    while (
        strictest
        and binomial_cdf(
            false_rejects[strictest - 1], n_good, config.max_false_rejection
        )
        <= alpha
    ):
        strictest -= 1
    errors = (false_rejects + false_accepts)[strictest:]
    tied = strictest + np.flatnonzero(errors == errors.min())
    best = tied[len(tied) // 2]
    bound = (
        clopper_pearson_upper_bound(false_rejects[best], n_good, alpha)
        if math.isfinite(cutoffs[best])
        else 0.0
    )
    return {
        "cutoff": cutoffs[best],
        "n_good": n_good,
        "n_rejected": int(false_rejects[best]),
        "risk_bound": bound,
    }
