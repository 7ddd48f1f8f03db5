"""Redact PII from text, along with the terms that could disclose it. Runs entirely in the JVM.

Follows Sánchez and Batet (2016), "C-sanitized: A Privacy Model for Document Redaction and Sanitization". A term's
disclosure of an entity is their pointwise mutual information divided by the entity's information content. It is
0 if the term is independent of the entity, and 1 if every document containing the term also mentions that entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    upper,
    when,
)

from panelcast.llm.expressions import find_matches, let, prefix_scan, with_text_slicer
from panelcast.llm.personal_data import PII_TYPES, PiiType, find_pii_mentions
from panelcast.llm.tables import look_up, materialise, unique_column_name
from panelcast.operators.joins import broadcast_if_small, aggregate_for_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string>>"


def stem(term: Column) -> Column:
    """Generalise a term to its first two characters followed by a wildcard."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Redaction settings: the PII `kinds` to protect and the `max_disclosure` allowed for any term and entity.

    A term co-occurs with an entity if both appear in the same text, at any distance. Rare terms produce spurious
    associations, so with fewer than `min_texts` distinct supporting texts, a term is disclosive only if every text
    containing it has it within `context` characters of a mention. `generalise` maps a lowercase term to a
    broader one.
    """

    kinds: Sequence[PiiType] = PII_TYPES
    max_disclosure: float = 0.8
    context: int = 60
    min_texts: int = 2
    generalise: Callable[[Column], Column] = stem


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Redact the spans found by `add_redaction_spans` from `text_column`. Null texts stay null."""
    spans_column = unique_column_name(documents, "_spans")
    with_spans = add_redaction_spans(documents, policy, text_column, spans_column)
    return with_spans.withColumn(
        text_column, replace_spans(col(text_column), col(spans_column))
    ).drop(spans_column)


def add_redaction_spans(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add an array of (kind, start, end, replacement) spans: PII mentions by kind, followed by disclosive terms.

    A mention is replaced by its kind in brackets. A term is marked throughout each text that mentions an entity it
    discloses, so null, empty and PII-free texts have no spans. The term is replaced by its generalisation if that is
    within the disclosure limit, and removed otherwise. Duplicate texts get identical spans. Each duplicate counts in
    the probabilities, but together they count once towards `min_texts`. No id column is required.
    """
    text = col(text_column)
    texts = materialise(
        _texts_with_mentions(documents, text, policy), "texts-with-mentions"
    )
    contexts = texts.select("digest", "copies", inline("contexts"))
    co_occurrences = materialise(
        _count_co_occurrences(texts, contexts, policy), "co-occurrences"
    )
    disclosive_terms = materialise(
        _find_disclosive_terms(documents, text, co_occurrences, policy),
        "revealing-terms",
    )
    # A common entity has many texts and many terms, so join on term before matching on entity to limit fan-out.
    candidates = texts.select("digest", explode("terms").alias("term")).join(
        broadcast_if_small(disclosive_terms), "term"
    )
    terms_to_redact = candidates.join(contexts, ["digest", "entity"], "left_semi")
    by_term = terms_to_redact.groupBy("digest", "term").agg(
        F.min("can_generalise").alias("can_generalise")
    )
    replacement = when(col("can_generalise"), policy.generalise(col("term"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    replacement_map = map_from_entries(collect_list(struct("term", replacement)))
    by_text = materialise(
        by_term.groupBy("digest").agg(replacement_map.alias("terms")), "replacements"
    )

    lookup_column = unique_column_name(documents, f"{output_column}_terms")
    spans = let(
        find_pii_mentions(text, policy.kinds),
        lambda mentions: _build_redaction_spans(
            text, mentions, col(lookup_column)["terms"]
        ),
    )
    return (
        look_up(documents, _digest(text), by_text, lookup_column)
        .withColumn(output_column, spans)
        .drop(lookup_column)
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        slice_text: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_replacements(sorted_spans: Column, max_ends: Column) -> Column:
        replaced = with_text_slicer(
            text, lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text)
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    return _sweep(
        transform(spans, lambda span: _replacement_struct(span, span["replacement"])),
        apply_replacements,
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _terms(text: Column, policy: RedactionPolicy) -> Column:
    """Extract the distinct lowercase terms of a text, together with their generalisations."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))
    return let(
        terms,
        lambda terms: array_union(
            terms, transform(terms, lambda term: policy.generalise(term))
        ),
    )


def _texts_with_mentions(
    documents: DataFrame, text: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return `digest`, `copies`, `terms` and `contexts` (the terms around each mention) per distinct text with PII."""
    width = policy.context + 1

    def wrap_if_has_mentions(mentions: Column) -> Column:
        return when(
            size(mentions) > 0,
            array(struct(text.alias("text"), mentions.alias("mentions"))),
        )

    def extract_context(
        mention: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        start = mention["start"] + width
        end = mention["end"] + width
        context = concat_ws(
            " ", slice_text(start - width, start), slice_text(end, end + width)
        )
        # Drop terms that include the outermost character on either side, as they extend beyond the context window.
        trimmed = regexp_replace(context, rf"\A{TERM_PATTERN}|{TERM_PATTERN}\z", "")
        return struct(
            mention["entity"].alias("entity"), _terms(trimmed, policy).alias("terms")
        )

    pii_texts = documents.select(
        explode(let(find_pii_mentions(text, policy.kinds), wrap_if_has_mentions)).alias(
            "found"
        )
    )
    deduplicated = pii_texts.groupBy(_digest(col("found.text")).alias("digest"))
    deduplicated = deduplicated.agg(
        count("*").alias("copies"), first("found").alias("found")
    )
    padded = concat(lit(" " * width), "found.text", lit(" " * width))
    contexts = with_text_slicer(
        padded,
        lambda slice_text: transform(
            "found.mentions", lambda mention: extract_context(mention, slice_text)
        ),
    )
    return deduplicated.withColumns(
        {"terms": _terms(col("found.text"), policy), "contexts": contexts}
    ).drop("found")


def _count_co_occurrences(
    texts: DataFrame, contexts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Count the documents (`n_both`) and distinct texts (`n_texts`) containing each entity-term pair.

    `n_entity` is the entity's document frequency. Pairs found in at least `min_texts` distinct texts are counted over
    whole texts. Rarer pairs are counted over the context windows only.
    """

    def count_pairs(occurrences: DataFrame) -> DataFrame:
        pairs = occurrences.groupBy("entity", "n_entity", "term")
        return pairs.agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))

    term = explode("terms").alias("term")
    has_min_support = col("n_texts") >= policy.min_texts
    text_entities = contexts.select("digest", "entity", "copies").distinct()
    entity_counts = F.sum("copies").alias("n_entity"), count("*").alias("n_texts")
    text_entities = materialise(
        text_entities.join(
            aggregate_for_join(text_entities, "entity", *entity_counts), "entity"
        ),
        "entities",
    )
    frequent_entity_texts = texts.select("digest", "terms").join(
        broadcast_if_small(text_entities.filter(has_min_support)), "digest"
    )
    text_pairs = frequent_entity_texts.select("entity", "n_entity", "copies", term)
    context_pairs = (
        contexts.select("digest", "entity", term)
        .distinct()
        .join(text_entities, ["digest", "entity"])
    )
    return (
        count_pairs(text_pairs)
        .filter(has_min_support)
        .union(count_pairs(context_pairs).filter(~has_min_support))
    )


def _find_disclosive_terms(
    documents: DataFrame,
    text: Column,
    co_occurrences: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Find entity-term pairs above the disclosure limit, and flag whether the generalised term is within it."""
    candidate_terms = broadcast_if_small(
        materialise(co_occurrences.select("term").distinct(), "terms")
    )
    # Aggregate before joining so that frequent terms are partially aggregated within each task. If the candidate
    # terms are small enough to broadcast, Spark pushes the semi join below the aggregation.
    counts = (
        documents.select(explode(_terms(text, policy)).alias("term"))
        .groupBy("term")
        .count()
    )
    frequencies = materialise(
        counts.join(candidate_terms, "term", "left_semi").toDF("term", "n_term"),
        "frequencies",
    )

    information_content = log(documents.count() / col("n_entity"))
    disclosure = try_divide(
        log(col("n_both") / col("n_term")) + information_content, information_content
    )
    has_evidence = (col("n_texts") >= policy.min_texts) | (
        col("n_both") >= col("n_term")
    )
    pair_stats = co_occurrences.join(broadcast_if_small(frequencies), "term")
    disclosive_pairs = pair_stats.filter(
        has_evidence & (disclosure > policy.max_disclosure)
    )
    disclosive_pairs = materialise(
        disclosive_pairs.select("entity", "term"), "disclosures"
    )
    unsafe_terms = disclosive_pairs.select(
        "entity", col("term").alias("broader"), lit(True).alias("is_unsafe")
    )
    generalised = disclosive_pairs.withColumn("broader", policy.generalise(col("term")))
    can_generalise = (col("broader").isNotNull() & col("is_unsafe").isNull()).alias(
        "can_generalise"
    )
    return generalised.join(unsafe_terms, ["entity", "broader"], "left").select(
        "entity", "term", can_generalise
    )


def _build_redaction_spans(
    text: Column, mentions: Column, replacements: Column
) -> Column:
    """Build spans for the mentions, then for the terms that have a replacement and are not contained in a mention."""

    def build_mention_span(mention: Column) -> Column:
        label = concat(lit("["), upper(mention["kind"]), lit("]"))
        return struct(mention["kind"], mention["start"], mention["end"], label)

    def select_uncovered_terms(sorted_spans: Column, max_ends: Column) -> Column:
        terms = F.filter(
            sorted_spans,
            lambda span, i: span["replacement"].isNotNull()
            & (span["end"] > max_ends[i]),
        )
        return transform(
            terms,
            lambda t: struct(lit(TERM_KIND), t["start"], t["end"], t["replacement"]),
        )

    # Mentions get a null replacement here, so they sort before terms with the same start offset.
    mention_ranges = transform(
        mentions, lambda mention: _replacement_struct(mention, lit(None).cast("string"))
    )
    terms = transform(
        find_matches(text, TERM_PATTERN),
        lambda term: _replacement_struct(term, replacements[lower(term["value"])]),
    )
    term_spans = _sweep(
        concat(
            mention_ranges,
            F.filter(terms, lambda term: term["replacement"].isNotNull()),
        ),
        select_uncovered_terms,
    )
    mention_spans = transform(mentions, build_mention_span).cast(_SPANS_TYPE)
    return when(replacements.isNull(), mention_spans).otherwise(
        concat(mention_spans, term_spans.cast(_SPANS_TYPE))
    )


def _replacement_struct(span: Column, replacement: Column) -> Column:
    return struct(
        span["start"].alias("start"),
        replacement.alias("replacement"),
        span["end"].alias("end"),
    )


def _sweep(spans: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Call `body` with the spans sorted by start and, for each span, the maximum end offset of those before it."""
    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: body(sorted_spans, max_ends),
        ),
    )
