"""Format conversations as training windows within a token budget. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.chat_template import ChatTemplate
from panelcast.llm.expressions import let, prefix_scan, word_count
from panelcast.llm.tables import look_up, materialise
from panelcast.operators.joins import aggregate_for_join
from panelcast.operators.ordering import add_global_row_number

SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class TokenBudget:
    """Limits for windows of at most `max_tokens`. Each turn counts as `count_tokens(text)` plus `marker_tokens`.

    Subsequent windows repeat the system turn and as much history as `history_turns` and `history_tokens` allow.
    A new window starts at least every `block_turns` turns, so very long conversations can be split across tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    marker_tokens: int = 4
    block_turns: int = 256
    count_tokens: Callable[[Column], Column] = word_count

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.block_turns:
            raise ValueError(
                "max_tokens must be positive, and history_turns from 0 to below block_turns"
            )


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: TokenBudget = TokenBudget(),
) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into windows of whole turns, each new in exactly one window.

    Output columns are `conv_id`, `first_turn` (zero-based index of the first new turn), `n_repeated` (number of context
    turns before it), `is_last`, `n_tokens`, the formatted `text` and `loss_spans`. Loss spans are the (start, end) code
    point offsets of new assistant texts; repeated turns are masked. Only a conversation's first turn can be its system
    turn, and only if it has that role.

    A null role or text is treated as empty. Rows with a null `conv_id` form one conversation, and null turn numbers
    sort last. Rows sharing a turn number are not deduplicated; ties are broken by role, text prefix and text hash. A
    turn that doesn't fit even without history is not truncated: it gets its own window, flagged `over_budget`.
    """
    turns_df = df.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    long_convs_df = (
        turns_df.groupBy("conv_id")
        .agg(count("*").alias("n_turns"))
        .filter(col("n_turns") > budget.block_turns)
    )
    turns_df = look_up(
        turns_df,
        col("conv_id"),
        materialise(long_convs_df, "long-conversations"),
        "long",
    )
    turn = struct(
        template.header(col("role")).alias("header"),
        template.escape(col("text")).alias("body"),
        (budget.count_tokens(col("text")) + budget.marker_tokens)
        .cast("long")
        .alias("tokens"),
        (col("role") == ASSISTANT).alias("is_target"),
    )
    is_long = col("long").isNotNull()
    blocks_df = _group_single_block(turns_df.filter(~is_long), turn).unionByName(
        _group_into_blocks(turns_df.filter(is_long), turn, budget)
    )
    windows = let(
        _token_prefix_sums(col("turns")),
        lambda prefix_sums: _build_windows(prefix_sums, template, budget),
    )
    return blocks_df.select("conv_id", inline(windows))


def audit_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its windows to check for missing turns and double-counted targets.

    Returns `n_turns`, `turns_sha256` (digest of each turn's role and text, both newline-terminated), `loss_chars` and
    `loss_sha256` (length and digest of all unescaped text in the loss spans), and `formatted_chars`. SHA-256 doesn't
    support partial aggregation, so unlike formatting, the audit requires each conversation to fit in a single row.
    """
    text = col("text")
    new_turns = F.filter(template.read_turns(text), lambda _, i: i >= col("n_repeated"))
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    targets = transform(
        "loss_spans",
        lambda span: template.unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    part = struct(
        "first_turn", lines.alias("lines"), array_join(targets, "").alias("loss")
    )
    # Hash single-window conversations map-side to avoid shuffling their text again.
    is_single_window = col("is_last") & (col("first_turn") == 0)
    conversations_df = windows_df.groupBy("conv_id").agg(
        F.max(when(is_single_window, let(array(part), _audit_digests))).alias("whole"),
        sort_array(collect_list(when(~is_single_window, part))).alias("parts"),
        F.sum(length(text)).alias("formatted_chars"),
    )
    digests_df = conversations_df.withColumn(
        "digests", coalesce("whole", _audit_digests(col("parts")))
    )
    return digests_df.select("conv_id", "digests.*", "formatted_chars")


def _audit_digests(parts: Column) -> Column:
    lines = flatten(parts["lines"])
    loss_text = array_join(parts["loss"], "")
    return struct(
        size(lines).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )


def _turn_sort_keys() -> list[Column]:
    """Return the turn sort keys. Full text is excluded because a global sort collects sampled keys on the driver."""
    return [
        isnull("turn"),
        col("turn"),
        col("role"),
        substring("text", 1, 32),
        xxhash64("text"),
    ]


def _group_single_block(turns_df: DataFrame, turn: Column) -> DataFrame:
    """Group conversations known to fit in one block. This is a single-shuffle fast path for `_group_into_blocks`."""
    sorted_turns = sort_array(
        collect_list(struct(*_turn_sort_keys(), turn.alias("own")))
    )
    first_turn = col("ordered")[0]
    return (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("ordered"), count("*").alias("n_turns"))
        .select(
            "conv_id",
            "n_turns",
            lit(0).alias("block"),
            transform(
                "ordered.own", lambda t, i: struct(i.alias("place"), t.alias("turn"))
            ).alias("turns"),
            when(first_turn["role"] == SYSTEM, first_turn["own"]).alias("system"),
        )
    )


def _group_into_blocks(
    turns_df: DataFrame, turn: Column, budget: TokenBudget
) -> DataFrame:
    """Return one row per conversation `block`, with its `turns` (preceded by history) and the `system` turn."""
    numbered_df = add_global_row_number(
        materialise(turns_df, "long-turns"), ["conv_id", *_turn_sort_keys()], "position"
    )
    first_turn = F.min(
        struct("position", when(col("role") == SYSTEM, turn).alias("system"))
    )
    first_turns_df = aggregate_for_join(numbered_df, "conv_id", first_turn).toDF(
        "owner", "opening"
    )
    joined_df = numbered_df.join(
        first_turns_df, col("conv_id").eqNullSafe(col("owner"))
    )

    turn_index = col("position") - col("opening.position")
    block = call_function("div", turn_index, lit(budget.block_turns))
    offset = turn_index % budget.block_turns
    is_history = offset >= budget.block_turns - budget.history_turns
    exploded_df = joined_df.select(
        "conv_id",
        "long.n_turns",
        explode(
            when(is_history, array(block, block + 1)).otherwise(array(block))
        ).alias("block"),
        struct(turn_index.alias("place"), turn.alias("turn")).alias("entry"),
        when(offset == 0, col("opening.system")).alias("system"),
    )
    blocks_df = exploded_df.groupBy("conv_id", "n_turns", "block").agg(
        sort_array(collect_list("entry")).alias("turns"),
        first("system", ignorenulls=True).alias("system"),
    )
    return blocks_df.filter(
        element_at("turns", -1)["place"] >= col("block") * budget.block_turns
    )


def _token_prefix_sums(turns: Column) -> Column:
    """Return prefix sums of turn token counts, excluding the system turn, which is counted once per window."""

    def turn_tokens(entry: Column) -> Column:
        return when((entry["place"] == 0) & col("system").isNotNull(), 0).otherwise(
            entry["turn"]["tokens"]
        )

    return prefix_scan(transform(turns, turn_tokens))


def _build_windows(
    prefix_sums: Column, template: ChatTemplate, budget: TokenBudget
) -> Column:
    """Greedily pack a block's turns into windows, starting a new window when the next turn doesn't fit."""
    turns, system = col("turns"), col("system")
    system_tokens = coalesce(system["tokens"], lit(0))

    def window_tokens(start: Column, end: Column) -> Column:
        return system_tokens + prefix_sums[end] - prefix_sums[start]

    def find_history_start(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = (
                prefix_sums[first_new] - prefix_sums[start] <= budget.history_tokens
            )
            return history_fits & (
                window_tokens(start, first_new + 1) <= budget.max_tokens
            )

        candidate_starts = sequence(
            greatest(first_new - budget.history_turns, lit(0)), first_new
        )
        return coalesce(array_min(F.filter(candidate_starts, fits_budget)), first_new)

    def add_turn(spans: Column, i: Column) -> Column:
        fits_window = (
            window_tokens(try_element_at(spans, lit(-1))["start"], i + 1)
            <= budget.max_tokens
        )
        new_span = struct(find_history_start(i).alias("start"), i.alias("first"))
        return when(fits_window, spans).otherwise(concat(spans, array(new_span)))

    def render_window(span: Column, end: Column) -> Column:
        start, first_new = span["start"], span["first"]
        repeats_system = system.isNotNull() & (turns[start]["place"] > 0)
        span_turns = F.slice(turns, start + 1, end - start)["turn"]
        n_repeated = first_new - start + repeats_system.cast("int")
        return let(
            when(repeats_system, concat(array(system), span_turns)).otherwise(
                span_turns
            ),
            lambda window_turns: struct(
                turns[first_new]["place"].alias("first_turn"),
                n_repeated.alias("n_repeated"),
                (turns[end - 1]["place"] == col("n_turns") - 1).alias("is_last"),
                window_tokens(start, end).alias("n_tokens"),
                (window_tokens(start, end) > budget.max_tokens).alias("over_budget"),
                _render_turns(window_turns, template).alias("text"),
                _loss_spans(window_turns, n_repeated, template).alias("loss_spans"),
            ),
        )

    def render_windows(spans: Column) -> Column:
        return transform(
            spans,
            lambda span, i: render_window(
                span, coalesce(get(spans, i + 1)["first"], size(turns))
            ),
        )

    new_turn_indices = sequence(
        when(col("block") > 0, budget.history_turns).otherwise(0), size(turns) - 1
    )
    return aggregate(
        new_turn_indices,
        array().cast("array<struct<start: int, first: int>>"),
        add_turn,
        render_windows,
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(
        transform(
            turns, lambda t: concat(t["header"], t["body"], lit(template.closing))
        ),
        "",
    )


def _loss_spans(turns: Column, n_repeated: Column, template: ChatTemplate) -> Column:
    def target_span(turn: Column, offset: Column) -> Column:
        start = offset + length(turn["header"])
        return when(
            turn["is_target"],
            struct(start.alias("start"), (start + length(turn["body"])).alias("end")),
        )

    lengths = transform(
        turns, lambda t: length(t["header"]) + length(t["body"]) + len(template.closing)
    )
    return F.filter(
        zip_with(turns, prefix_scan(lengths), target_span),
        lambda span, i: span.isNotNull() & (i >= n_repeated),
    )
