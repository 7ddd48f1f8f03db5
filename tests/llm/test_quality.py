import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelcast.llm.quality import evaluate_quality
from panelcast.llm.quality_signals import text_signals
from panelcast.llm.queries import quality_verdicts
from panelcast.llm.risk_control import (
    RiskConfig,
    binomial_cdf,
    calibrate_cutoffs,
    clopper_pearson_upper_bound,
)
from panelcast.sources.scratch import small_table
from tests.comparing import assert_close, to_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

LABELLED_SCHEMA = "stratum string, score double, good boolean"


def base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_reference_implementation(spark, sample_documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "x\r\nx\nx",
        *(row["text"] for row in sample_documents),
    ]
    result = (
        make_documents(spark, [*texts, "ÉCHO!! 12 | Low"])
        .select(text_signals(col("text")))
        .collect()
    )
    assert [signals[:5] for (signals,) in result[:-1]] == list(map(base_signals, texts))
    assert result[-1][0][5:] == (1, 1, 2)


def test_binomial_bounds_are_exact():
    expected_cdf = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert_close([binomial_cdf(3, 40, 0.1), binomial_cdf(0, 0, 0.1)], [expected_cdf, 1])
    assert_close(
        [
            clopper_pearson_upper_bound(0, 59, 0.05),
            clopper_pearson_upper_bound(3, 40, expected_cdf),
        ],
        [1 - 0.05 ** (1 / 59), 0.1],
    )


def test_false_rejection_bound_holds_at_configured_confidence(spark):
    """Good scores are uniform, so cutoff c has a true false rejection rate of 1 - c. Bad rows favour a far lower c."""
    uniform_score = pmod(xxhash64("id"), lit(1 << 30)) / (1 << 30)
    labelled = spark.range(400 * 1200).select(
        col("id") % 400, uniform_score, col("id") < 400 * 300
    )
    risk = RiskConfig(
        max_false_rejection=0.1,
        confidence=0.2,
        candidates=tuple(np.linspace(0, 1, 101).tolist()),
    )
    cutoffs = to_pandas(
        calibrate_cutoffs(labelled.toDF("stratum", "score", "good"), risk)
    )
    # Without the correction, most of the 400 strata would exceed the bound. With it, fewer than one is expected to.
    assert len(cutoffs) == 400 and (cutoffs.cutoff < 0.9 - 1e-9).sum() <= 3
    max_rejections = max(
        k for k in range(300) if binomial_cdf(k, 300, 0.1) <= 0.8 / 400
    )
    assert (
        cutoffs.n_rejected.max() == max_rejections and cutoffs.risk_bound.max() <= 0.1
    )


@pytest.mark.parametrize(("pool", "small_cutoff"), [(False, math.inf), (True, 2)])
def test_small_strata_reject_nothing_unless_pooled(spark, pool, small_cutoff):
    # 70 good labels are enough for a single stratum, but not after Bonferroni correction across three.
    sizes = {"large": 200, "small": 70, None: 70}
    rows = [
        row
        for stratum, size in sizes.items()
        for row in [(stratum, 0.5, True)] * size + [(stratum, 3.5, False)]
    ]
    risk = RiskConfig(pool_small_strata=pool, candidates=(1.0, 2.0, 3.0, 4.0))
    cutoffs = calibrate_cutoffs(
        small_table(
            spark, [*rows, ("large", None, True), ("x", 1.0, None)], LABELLED_SCHEMA
        ),
        risk,
    )
    assert dict(row[:2] for row in cutoffs.collect()) == {
        "large": 2,
        "small": small_cutoff,
        None: small_cutoff,
    }


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_text(seed, n_symbols):
        return " ".join(prose(seed, 60)) + "#" * n_symbols

    good = [
        (n, make_text(n, 0 if n < 100 else 20), "prose" if n < 100 else "code")
        for n in range(200)
    ]
    bad = [(200, make_text(200, 18), "prose"), (201, make_text(201, 90), "code")]
    unlabelled = [
        (300, make_text(300, 20), "prose"),
        (301, make_text(301, 20), "code"),
        (302, make_text(302, 90), None),
    ]
    edge_cases = [(400 + i, text, "prose") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *good,
        *bad,
        *unlabelled,
        *edge_cases,
        good[0],
        (None, make_text(0, 0), "prose"),
    ]
    documents = with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string, lang string"),
        "quality",
        "kept",
        "id",
    )
    label_rows = [
        *((n, 1) for n in range(201)),
        (200, 0),
        (201, 0),
        (300, None),
        (None, 0),
    ]
    labels = small_table(spark, label_rows, "doc_id long, quality int")
    results = evaluate_quality(documents, labels).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.base_failed} == {
        row[0] for row in edge_cases
    }
    assert {row.doc_id for row in results if not row.kept and not row.base_failed} == {
        200,
        201,
        300,
    }
    assert (
        evaluate_quality(documents, labels.limit(0))
        .where("kept = base_failed")
        .isEmpty()
    )
    assert evaluate_quality(documents.limit(0), labels).isEmpty()


def test_unlabelled_strata_use_pooled_cutoff(spark):
    cases = [
        *[(0, "en")] * 100,
        (90, "en"),
        (0, "fr"),
        (90, "fr"),
        (0, None),
        (90, None),
    ]
    rows = [
        (n, " ".join(prose(n, 60)) + "#" * n_symbols, lang)
        for n, (n_symbols, lang) in enumerate(cases)
    ]
    documents = small_table(spark, rows, "doc_id long, text string, lang string")
    labels = small_table(
        spark, [(n, int(n < 100)) for n in range(101)], "doc_id long, quality int"
    )
    risk = RiskConfig(pool_small_strata=True)
    results = evaluate_quality(documents, labels, risk).sort("doc_id").collect()
    assert [row.doc_id for row in results if not row.kept] == [100, 102, 104]
    assert {(row.cutoff, row.risk_bound) for row in results[101:]} == {
        (results[0].cutoff, None)
    }
    assert (
        evaluate_quality(documents, labels.limit(0), risk).where("NOT kept").isEmpty()
    )


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    results = to_pandas(quality_verdicts(spark, sample_dir))
    assert results.base_failed.equals(
        (results.n_words < 50) | (2 * results.n_repeat_words > results.n_words)
    )
    large_sample_dir = Path(sample_dir).with_name("sf0.1")
    documents, labels = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated = to_pandas(
        evaluate_quality(
            documents.where("doc_id < 5000"), labels.where("doc_id < 3500")
        )
    )
    held_out = evaluated[(evaluated.doc_id >= 3500) & ~evaluated.base_failed].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    assert (
        held_out.kept[held_out.quality == 1].mean() > 0.98
        and held_out.kept[held_out.quality == 0].mean() < 0.1
    )
