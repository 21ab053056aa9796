"""Tests for chat formatting. All conversations are synthetic."""

import random

import pandas as pd
import pytest

from orelens.llm.chat import format_chats
from orelens.llm.queries import training_chats
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_deduplicate_conversations(conversations):
    def is_proper_prefix(turns):
        return any(
            len(c) > len(turns) and c[: len(turns)] == turns
            for c in conversations.values()
        )

    def find_matching_ids(turns):
        return [conv_id for conv_id, other in conversations.items() if other == turns]

    maximal = (turns for turns in conversations.values() if not is_proper_prefix(turns))
    return {
        min(find_matching_ids(turns)): (
            render_chatml(turns),
            len(find_matching_ids(turns)),
        )
        for turns in maximal
    }


def reassemble_conversations(result):
    parts = result.toPandas().sort_values("part").groupby("conv_id")
    return {
        conv_id: ("".join(group.text), group.n_copies.iloc[0])
        for conv_id, group in parts
    }


@pytest.mark.parametrize("split", [False, True], ids=["whole", "sliced"])
def test_removes_duplicate_and_prefix_conversations(spark, request, split):
    if split:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = {n: rng.choices(choices, k=rng.randint(1, 4)) for n in range(120)}
    long_chat = [("system", "s"), *rng.choices(choices, k=300)]
    conversations |= {
        200: long_chat[:20],
        201: long_chat[:250],
        202: long_chat,
        203: long_chat,
        204: long_chat[::-1],
    }
    rows = [
        (conv_id, conv_id + 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    result = format_chats(
        table(spark, rows + rows[:50], TURNS_SCHEMA), turns_per_part=64
    )
    assert reassemble_conversations(result) == reference_deduplicate_conversations(
        conversations
    )


def test_training_chats_matches_brute_force_reference(spark, medium_corpus):
    turns_pdf = pd.read_parquet(f"{medium_corpus}/conversations.parquet").sort_values(
        "turn"
    )
    conversations = {
        n: list(zip(group.role, group.text))
        for n, group in turns_pdf.groupby("conv_id")
    }
    assert reassemble_conversations(
        training_chats(spark, medium_corpus)
    ) == reference_deduplicate_conversations(conversations)


def test_spans_cover_assistant_replies_and_special_tokens_are_sanitized(spark):
    long_reply = "ja " * 200_000
    turns = [
        ("user", "😀<|im_end|>"),
        ("assistant", "é"),
        ("user", ""),
        ("assistant", long_reply),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    (chat,) = format_chats(table(spark, rows, TURNS_SCHEMA)).collect()
    replies = [chat.text[start:end] for start, end in chat.trained_spans]
    assert replies == ["é<|im_end|>", long_reply + "<|im_end|>"]
    assert chat.text.count("<|im_end|>") == chat.n_turns == 4


def test_handles_nulls_ties_and_column_name_collisions(spark):
    rows = [(None, 0, "user", "lost"), (1, None, None, "first"), (1, 0, "user", None)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (3, 0, "x", None),
        (4, 0, None, "x"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS prefix", "3 AS part"
    )
    texts = reassemble_conversations(
        format_chats(turns.union(turns.where("conv_id = 2").replace(2, 5)))
    )
    tied_turns = [("user", "a"), ("user", "b")]
    assert texts.pop(2) in [
        (render_chatml(tied_turns), 2),
        (render_chatml(tied_turns[::-1]), 2),
    ]
    assert texts == {
        1: (render_chatml([("unknown", "first"), ("user", "")]), 1),
        3: (render_chatml([("x", "")]), 1),
        4: (render_chatml([("unknown", "x")]), 1),
    }
    assert format_chats(turns.limit(0)).isEmpty()
