"""Tests for chat formatting and windowing. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from panelcast.llm.chat import TokenBudget, audit_windows, format_conversations
from panelcast.llm.chat_template import ChatTemplate
from panelcast.sources.scratch import small_table
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(turns):
    """Return the expected audit counts and hashes for a list of (role, text) turns."""
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), sha256(full_text), len(loss_text), sha256(loss_text)


def greedy_windows(turns, budget):
    """Pack turns greedily into windows and return each window's repeated and new turn indices."""
    token_counts = [len(text.split()) + budget.marker_tokens for _, text in turns]
    system = {0} if turns[0][0] == "system" else set()
    windows = []

    def count_tokens(indices):
        return sum(token_counts[i] for i in indices)

    for i in range(len(turns)):
        if (
            i % budget.block_turns
            and count_tokens({*windows[-1][0], *windows[-1][1], i}) <= budget.max_tokens
        ):
            windows[-1][1].append(i)
            continue
        history = set(range(max(i - budget.history_turns, 0), i)) - system
        while history and count_tokens(history) > min(
            budget.history_tokens, budget.max_tokens - count_tokens({*system, i})
        ):
            history.remove(min(history))
        windows.append((sorted((system | history) - {i}), [i]))
    return windows


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    parts = [*TEMPLATE.controls, "<", "[", "\\", "/s>", "INST]", "$1", "é\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(500)] + [
        "a < b[0] \\ </p>"
    ]
    escaped_col = TEMPLATE.escape(col("text"))
    rows = (
        make_documents(spark, texts)
        .select(escaped_col, TEMPLATE.unescape(escaped_col))
        .collect()
    )
    assert [unescaped for _, unescaped in rows] == texts and rows[-1][0] == texts[-1]
    assert not any(
        control in escaped for escaped, _ in rows for control in TEMPLATE.controls
    )


@pytest.mark.parametrize("reserved", ["<<SYS>>", "x", "</s>>", "<\\s>"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_later_window_keeps_system_turn_and_masks_history(spark):
    turns = [
        ("system", "be brief"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2 </s>"),
    ]
    turns_df = small_table(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    budget = TokenBudget(max_tokens=6, history_turns=2, marker_tokens=0)
    first, second = (
        format_conversations(turns_df, budget=budget).sort("first_turn").collect()
    )
    assert second.text == (
        "<|role|>system<|text|>be brief</s><|role|>assistant<|text|>a1</s>"
        "<|role|>user<|text|>q2</s><|role|>assistant<|text|>a2 <\\/s></s>"
    )
    assert [
        [w.text[start:end] for start, end in w.loss_spans] for w in (first, second)
    ] == [["a1"], ["a2 <\\/s>"]]
    assert (first.n_tokens, second.n_tokens, second.first_turn, second.n_repeated) == (
        5,
        6,
        4,
        3,
    )


@pytest.mark.parametrize(
    "budget",
    [TokenBudget(30, 3, 14, 1, block_turns=8), TokenBudget(20, 0, 0, 2)],
    ids=["history", "none"],
)
def test_windows_match_reference_implementation(spark, budget):
    rng, conversations = random.Random(1), {}
    for conv_id in range(40):
        roles = [
            rng.choice(["system", "user", "assistant"])
            for _ in range(rng.choice([1, 2, 8, 9, 30]))
        ]
        conversations[conv_id] = [
            (role, f"t{i} " * rng.choice([0, 2, 5, 9, 33]))
            for i, role in enumerate(roles)
        ]
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    windows_df = format_conversations(
        small_table(spark, reversed(rows), TURNS_SCHEMA), budget=budget
    )
    actual = (
        windows_df.withColumn("turns", TEMPLATE.read_turns(col("text")))
        .sort("conv_id", "first_turn")
        .collect()
    )
    assert [
        (w.conv_id, w.first_turn, w.n_repeated, w.is_last, w.turns) for w in actual
    ] == [
        (
            conv_id,
            new[0],
            len(repeated),
            new[-1] == len(turns) - 1,
            [turns[i] for i in repeated + new],
        )
        for conv_id, turns in conversations.items()
        for repeated, new in greedy_windows(turns, budget)
    ]
    for window in actual:
        assert window.n_tokens == sum(
            len(text.split()) + budget.marker_tokens for _, text in window.turns
        )
        assert window.over_budget == (window.n_tokens > budget.max_tokens)
    audits = {row.conv_id: row[1:5] for row in audit_windows(windows_df).collect()}
    assert audits == {
        conv_id: digests(turns) for conv_id, turns in conversations.items()
    }


def test_edge_case_turns_round_trip(spark):
    long_turns = [
        ("assistant" if i % 2 else "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "<"])
    ]
    tied_turns = [
        (-5, "</s><|text|>", "x"),
        (1, None, "y"),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (None, "user", ""),
    ]
    rows = [(7, i, *turn) for i, turn in enumerate(long_turns)] + [
        (None, *turn) for turn in reversed(tied_turns)
    ]
    turns_df = with_conflicting_columns(
        small_table(spark, rows, TURNS_SCHEMA), "position", "system", "turns", "block"
    )
    audits = {
        row.conv_id: row[1:5]
        for row in audit_windows(format_conversations(turns_df)).collect()
    }
    assert audits == {
        7: digests(long_turns),
        None: digests([turn[1:] for turn in tied_turns]),
    }
    assert audit_windows(format_conversations(turns_df.limit(0))).isEmpty()
