"""Tests for conversation prefix deduplication and chat formatting. All conversations are synthetic."""

import random

import pytest

from staylens.llm.chats import ChatTemplate, drop_prefix_conversations, format_chats
from staylens.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import override_hot_key_threshold, collect_sorted_tuples


def make_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df.coalesce(2))


@pytest.mark.parametrize("piece_rows", [100_000, 60])
def test_drops_only_prefix_and_duplicate_conversations(spark, piece_rows):
    rng = random.Random(0)
    choices = [(role, text) for role in ("user", "assistant") for text in ("yes", "no")]
    chats = {
        conv_id: rng.choices(choices, k=rng.randint(1, 4)) for conv_id in range(150)
    }
    chats[200] = rng.choices(choices, k=400)
    chats[199], chats[201], chats[202] = chats[200][:399], chats[200], chats[200][::-1]
    rows = [
        (conv_id, 3 * turn + conv_id, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)

    def is_superseded(conv_id: int) -> bool:
        prefix = chats[conv_id]
        return any(
            chat[: len(prefix)] == prefix
            and (len(chat) > len(prefix) or other_id < conv_id)
            for other_id, chat in chats.items()
        )

    with override_hot_key_threshold(spark, piece_rows):
        assert collect_sorted_tuples(
            drop_prefix_conversations(make_turns_df(spark, rows))
        ) == sorted(
            (conv_id, position, *message)
            for conv_id in chats
            if not is_superseded(conv_id)
            for position, message in enumerate(chats[conv_id], 1)
        )


def test_formats_edge_case_turns_with_loss_spans_on_assistant_messages(spark):
    answer = "é😀" * 50_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", answer),
        (1, None, "system", None),
    ]
    rows += [
        (1, 2, None, "who"),
        (1, 2, "assistant", "me"),
        (None, 0, "user", "lost"),
        (2, 5, "system", ""),
    ]
    (chat,) = format_chats(make_turns_df(spark, rows)).collect()
    expected_messages = [
        ("system", ""),
        ("user", "hi"),
        ("assistant", answer),
        ("assistant", "me"),
        ("unknown", "who"),
    ]
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in expected_messages
    )
    assert (chat.conv_id, chat.part, chat.n_turns) == (1, 0, 5)
    assert [chat.text[start:stop] for start, stop in chat.loss_spans] == [
        f"{answer}<|im_end|>\n",
        "me<|im_end|>\n",
    ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_turns_df(spark, [(1, turn, "user", str(turn)) for turn in range(3)])
    parts_df = format_chats(turns_df, ChatTemplate("[", "] ", ";"), turns_per_part=2)
    assert collect_sorted_tuples(parts_df) == [
        (1, 0, 2, "[user] 0;[user] 1;", []),
        (1, 1, 1, "[user] 2;", []),
    ]
