"""Tests for reply tree traversal and chat formatting. All messages are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tripwright.llm import chat
from tripwright.scratch import create_small_dataframe

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def read(formatted_df) -> list:
    parsed = chat.parse_conversation(F.col("formatted"), F.col("loss_spans"))
    return formatted_df.withColumn("back", parsed).select("*", "back.*").collect()


def test_paths_and_ranks_match_reference_traversal(spark):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            n,
            rng.randrange(max(n - max_parent_gap, 0), n) if n else None,
            "user",
            f"{n}",
            score,
        )
        for conv_id, size, max_parent_gap in (
            (1, 40, 40),
            (2, 70, 2),
            (None, 9, 3),
            (4, 1, 1),
        )
        for n in range(size)
        for score in [rng.choice([None, 0.0, 1.0, 2.0])]
    ]
    rows_by_key = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    paths = {}
    for conv_id, leaf_id in set(rows_by_key) - parent_keys:
        path = [rows_by_key[conv_id, leaf_id]]
        while path[0][2] is not None:
            path.insert(0, rows_by_key[conv_id, path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        mean = sum(scores) / len(scores) if scores else -1
        paths.setdefault(conv_id, []).append((-mean, leaf_id, [row[4] for row in path]))
    expected = {
        (conv_id, rank): (leaf_id, texts)
        for conv_id, conv_paths in paths.items()
        for rank, (_, leaf_id, texts) in enumerate(sorted(conv_paths), 1)
    }
    messages_df = create_small_dataframe(spark, rows, MESSAGES_SCHEMA)
    for max_branches in (None, 2):
        actual = {
            (row.conv_id, row.branch_rank): (
                row.leaf_id,
                [turn.text for turn in row.turns],
            )
            for row in read(chat.format_reply_trees(messages_df, max_branches))
        }
        assert actual == {
            key: path
            for key, path in expected.items()
            if key[1] <= (max_branches or 99)
        }


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    edges = [(1, 99), (2, 1), (2, 1), (3, 4), (4, 3), (5, 4), (6, 6), (None, 2)]
    rows = [(1, node, parent, None, f"{node}", float("nan")) for node, parent in edges]
    messages_df = create_small_dataframe(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "'mine' AS tree", "0 AS leaf"
    )
    (row,) = read(chat.format_reply_trees(messages_df, None))
    assert [tuple(turn) for turn in row.turns] == [("", "1"), ("", "2")]
    assert (row.branch_score, row.loss_spans) == (None, [])
    assert chat.format_reply_trees(messages_df.limit(0)).count() == 0


def test_text_round_trips_and_loss_mask_covers_assistant_turns(spark):
    rng = random.Random(2)
    fragments = [*chat.RESERVED_TOKENS, "<|turn|>", "<|text|>", "</s>"]
    fragments += ["<", "[", "\\", "/s>", "INST]", "😀", "$0"]
    texts = [*EDGE_CASE_TEXTS, "<" + "\\" * 50_000, "long " * 200_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(400)]
    roles = [
        rng.choice(["user", "assistant", "assistant", "<|text|>", None]) for _ in texts
    ]
    rows = [(7, turn_no, *turn) for turn_no, turn in enumerate(zip(roles, texts))]
    null_turn_rows = [(8, None, "user", "b"), (8, 5, "user", "a")]
    turns_df = create_small_dataframe(
        spark, [rows[0], *reversed(rows), *null_turn_rows], TURNS_SCHEMA
    )
    long_conv, short_conv = sorted(
        read(chat.format_reply_trees(chat.turns_to_message_trees(turns_df)))
    )
    expected = [(role or "", text or "") for _, _, role, text in [rows[0], *rows]]
    assert [tuple(turn) for turn in long_conv.turns] == expected
    assert long_conv.loss_text == "".join(
        text for role, text in expected if role == "assistant"
    )
    assert long_conv.formatted.count("</s>") == len(expected)
    assert not any(token in long_conv.formatted for token in chat.RESERVED_TOKENS)
    assert short_conv.formatted == "<|turn|>user<|text|>a</s><|turn|>user<|text|>b</s>"


@pytest.mark.parametrize("markers", ["<a> <a> <b>", "# <a> <b>", "<<a <b> <c>"])
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers.split())
