"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql.functions import col, when

from panelcast.llm.personal_data import PiiType, find_pii_mentions
from panelcast.llm.queries import personal_data_spans
from panelcast.llm.sanitising import RedactionPolicy, add_redaction_spans, sanitise
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

CLEAN_TEXTS = [f"note {i}: ask the zebra keeper at the gate" for i in range(60)]


def digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


def mentions(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sanitise_texts(spark, texts, policy=RedactionPolicy()):
    return [
        row.text
        for row in sanitise(make_documents(spark, texts), policy)
        .sort("doc_id")
        .collect()
    ]


def test_pii_mentions_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"a_@.- +0😀٣", "b.co", "255.", "256", "4111 1111 1111 1111", "(555) 010"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        None,
        "a@b.co_x@c.de",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0" * 30 + "1.0.0.1",
    ]
    result = (
        make_documents(spark, texts).select(find_pii_mentions(col("text"))).collect()
    )
    assert [[span[:3] for span in spans] for (spans,) in result] == list(
        map(mentions, texts)
    )
    assert {span.kind for (spans,) in result for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1",
        "1 " * 100_000,
        "x@" + "y." * 100_000,
        "10.0.0.1, " * 5000,
    ]
    assert sanitise_texts(spark, texts) == [*texts[:3], "[EMAIL].", "[IP], " * 5000]


def test_only_identifying_terms_are_generalised_or_removed(spark):
    texts = [
        "ask Zelda at the Quorvex gate: zelda@example.org" + " ." * 50 + " ZELDA",
        "the keeper Zelda (Quorvex), Zelda@example.org, the gate",
        "zelda@example.org" + " ." * 50 + " Quorvex",
        *["ask Yorick tomorrow at +1 (555) 010-0199"] * 3,
        "tomorrow",
        *CLEAN_TEXTS,
    ]
    assert sanitise_texts(spark, texts) == [
        "ask ze* at the [REMOVED] gate: [EMAIL]" + " ." * 50 + " ze*",
        "the keeper ze* ([REMOVED]), [EMAIL], the gate",
        "[EMAIL]" + " ." * 50 + " [REMOVED]",
        *["ask [REMOVED] tomorrow at [PHONE]"] * 3,
        "tomorrow",
        *CLEAN_TEXTS,
    ]


def test_terms_identifying_recurring_entity_are_redacted_at_any_distance(spark):
    body = " ask the zebra keeper at the gate." * 8

    def make_corpus(name, email, other_name, phone):
        # Each reference is unique, but is far from the mention and co-occurs with it only once, so it is not redacted.
        email_texts = [f"{name} ref{i}:{body} {email}" for i in range(50)]
        phone_texts = [f"{other_name} case{i}:{body} {phone}" for i in range(49)]
        return [
            *email_texts,
            *phone_texts,
            f"{body} {other_name} {phone}",
            *CLEAN_TEXTS * 5,
        ]

    texts = make_corpus("Zelda", "office@example.org", "Yorick", "+1 (555) 010-0199")
    policy = RedactionPolicy(generalise=lambda term: when(term.startswith("ze"), "ze*"))
    assert sanitise_texts(spark, texts, policy) == make_corpus(
        "ze*", "[EMAIL]", "[REMOVED]", "[PHONE]"
    )


def test_threshold_applies_to_pmi_normalised_by_entity_self_information(spark):
    # The entity is in 2 of 64 texts (5 bits). The term is in 8, leaving 2 bits of uncertainty, so disclosure is 0.6.
    texts = [
        "Ada Example tuba",
        "tuba, Ada Example",
        *["a tuba"] * 6,
        *CLEAN_TEXTS[:56],
    ]
    policy = RedactionPolicy(
        kinds=[PiiType("person", "Ada Example")],
        generalise=lambda term: when(term == "tuba", "brass"),
    )

    def collect_spans(threshold):
        annotated = add_redaction_spans(
            make_documents(spark, texts), replace(policy, max_disclosure=threshold)
        )
        return [
            span
            for row in annotated.filter("doc_id > 0").collect()
            for span in row.spans
        ]

    assert collect_spans(0.61) == [("person", 6, 17, "[PERSON]")]
    assert collect_spans(0.59) == [
        ("person", 6, 17, "[PERSON]"),
        ("term", 0, 4, "[REMOVED]"),
    ]


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    texts = [*EDGE_CASE_TEXTS, "😀 +4222222222222 😀 10.0.0.1@example.org!"]
    documents = with_conflicting_columns(
        make_documents(spark, texts),
        "spans",
        "_spans",
        "digest",
        "terms",
        "term",
        "found",
    )
    sanitised = sanitise(documents).sort("doc_id")
    assert sanitised.columns == documents.columns and {
        row[2:] for row in sanitised.collect()
    } == {("clash",) * 6}
    assert [row.text for row in sanitised.collect()] == [
        *EDGE_CASE_TEXTS,
        "😀 [PHONE] 😀 [EMAIL]!",
    ]
    assert sanitise(documents.limit(0)).isEmpty()


def test_sample_document_base_spans_match_reference(
    spark, sample_dir, sample_documents
):
    result = personal_data_spans(spark, sample_dir).sort("doc_id").collect()
    for row, document in zip(result, sample_documents, strict=True):
        expected = mentions(document["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(expected)
