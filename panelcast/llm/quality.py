"""Filter documents using quality rules with thresholds calibrated per stratum on labelled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
)

from panelcast.llm.quality_signals import SIGNALS, text_signals
from panelcast.llm.risk_control import RiskConfig, calibrate_cutoffs
from panelcast.llm.tables import look_up, materialise


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two `text_signals`, with a nominal limit above which it typically indicates low quality."""

    name: str
    count: str
    per: str
    nominal_limit: float

    def severity(self) -> Column:
        """Return the ratio as a multiple of the nominal limit, or 0 if the ratio's denominator is 0."""
        return coalesce(try_divide(self.count, self.per), lit(0.0)) / self.nominal_limit


# Nominal limits follow Rae et al. (2021), "Scaling Language Models", for the rules that appear in that paper.
RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("long_words", "word_chars", "n_words", 10.0),
    QualityRule("letterless_words", "n_letterless", "n_words", 0.2),
    QualityRule("capitals", "n_upper", "n_words", 0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.5),
)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    risk_config: RiskConfig = RiskConfig(),
    rules: Sequence[QualityRule] = RULES,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> DataFrame:
    """Return each row's id, `text_signals`, `base_failed` and `kept` flags, and columns explaining the decision.

    A text fails the base checks (`base_failed`) if it has fewer than `min_words` words or if more than
    `max_repeat_percent` of them are in repeated n-grams. This includes null and empty texts. Any other text is kept
    unless it exceeds a rule's threshold: the nominal limit times the stratum's `cutoff`. `worst_rule` and `severity`
    report the highest-severity rule, with ties going to the name that sorts last.

    The rules are fixed in advance, so all labelled documents that pass the base checks form the holdout set for
    calibrating cutoffs according to `risk_config`. `risk_bound` is the guaranteed upper bound on the stratum's false
    rejection rate across all rules combined.

    `labels` has the id and `label_column`, where 1 or true means good. Null labels are ignored, duplicates count
    once, and conflicts resolve to bad. A stratum with no labels has a null `risk_bound`. If `pool_small_strata` is
    enabled, it falls back to a global cutoff calibrated on all labels; otherwise it has no cutoff and only the base
    checks apply.
    """
    key = col(id_column).alias("id")
    with_signals = documents.select(
        key, col(stratum_column), text_signals(col(text_column))
    )
    signals = materialise(
        with_signals.toDF("id", "stratum", "signals").select(
            "id", "stratum", "signals.*"
        ),
        "signals",
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    severities = [
        struct(rule.severity().alias("severity"), lit(rule.name).alias("worst_rule"))
        for rule in rules
    ]
    signals = signals.withColumns(
        {"base_failed": base_failed, "worst": array_max(array(*severities))}
    )

    unique_labels = labels.groupBy(key).agg(
        F.min(col(label_column).cast("boolean")).alias("good")
    )
    scores = signals.filter(~col("base_failed")).select(
        "id", "stratum", col("worst.severity").alias("score")
    )
    labelled = materialise(
        scores.join(unique_labels, "id").distinct(), "labelled-scores"
    )
    cutoffs = calibrate_cutoffs(labelled, risk_config)
    cutoff = col("own.cutoff")
    if risk_config.pool_small_strata:
        fallback = calibrate_cutoffs(
            labelled.withColumn("stratum", lit(0)).distinct(), risk_config
        ).first()
        cutoff = coalesce(cutoff, lit(fallback.cutoff if fallback else None))

    is_rejected = col("base_failed") | (col("worst.severity") > cutoff).eqNullSafe(True)
    return look_up(signals, col("stratum"), cutoffs, "own").select(
        col("id").alias(id_column),
        *SIGNALS,
        "base_failed",
        (~is_rejected).alias("kept"),
        "worst.worst_rule",
        "worst.severity",
        cutoff.alias("cutoff"),
        "own.risk_bound",
    )
