"""Tests for chat templates and reply trees. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col

from cinetally.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_masked_text,
    parse_turns,
    unescape,
)
from cinetally.llm.reply_trees import to_reply_chains, format_best_paths
from tests.support import assert_rows, table

MESSAGE_COLUMNS = "conv_id bigint, message_id int, parent_id int, role string, text string, score double, depth string"
TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string, score string, message_id string"


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    parts = [*CONTROL_STRINGS, "<", "[", "\\", "/s>", "INST]", "\n", "😀", "a", "$1"]
    return ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(count)]


def test_escape_removes_control_strings_and_round_trips(spark):
    texts = table(
        spark, [(text,) for text in make_edge_case_texts(3000)], "text string"
    )
    result = texts.select("text", escape(col("text")), unescape(escape(col("text"))))
    for text, escaped, restored in result.collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_branches_are_ranked_by_mean_score_and_formatted(spark, as_if_large):
    messages = [
        (1, 1, None, "user", "Q", 0.0),
        (1, 2, 1, "assistant", "poor", 1.0),
        (1, 3, 1, "assistant", "good</s>", 4.0),
        (1, 3, 1, "assistant", "a worse row with the same id", 3.0),
        (1, 4, 3, "tool", "é", None),
        (1, 5, 4, "assistant", None, 8.0),
        (1, 6, 1, "assistant", "tied but shorter", 6.0),
        (2, 7, 99, "system", "orphan", 0.0),
        (3, 1, 2, "user", "circle", 0.0),
        (3, 2, 1, "user", "circle", 0.0),
        (3, 3, 2, "user", "below a circle", 0.0),
        (None, 1, None, "user", "no conversation", 0.0),
    ]
    best_path_text = (
        r"<s>[INST]Q[/INST][ANSWER]good<\/s></s>[ROLE]tool[TURN]é[/TURN][ANSWER]</s>"
    )
    assert_rows(
        format_best_paths(table(spark, messages, MESSAGE_COLUMNS), branches=2),
        [
            (1, 1, 5, 3.0, best_path_text, [(25, 9), (70, 0)]),
            (1, 2, 6, 3.0, "<s>[INST]Q[/INST][ANSWER]tied but shorter</s>", [(25, 16)]),
            (2, 1, 7, 0.0, "<s>[SYS]orphan[/SYS]", []),
        ],
    )


def test_long_and_edge_case_conversations_round_trip(spark):
    roles = ["user", "assistant", "system", "[TURN]", "assistant"]
    long_chat = [
        (roles[i % 5], text)
        for i, text in enumerate([*make_edge_case_texts(36), "long " * 50_000])
    ]
    edge_cases = [
        (2, 5, "user", "b"),
        *[(2, 5, "user", "a")] * 2,
        (2, None, None, None),
        (2, -1, "assistant", "c"),
    ]
    turns = table(
        spark,
        [*((1, i, *turn) for i, turn in enumerate(long_chat)), *edge_cases],
        TURN_COLUMNS,
    )
    formatted = format_best_paths(to_reply_chains(turns))
    text = col("text")
    assert_rows(
        formatted.select(
            "conv_id", parse_turns(text), extract_masked_text(text, col("loss_spans"))
        ),
        [
            (
                1,
                long_chat,
                "".join(content for role, content in long_chat if role == "assistant"),
            ),
            (
                2,
                [
                    ("assistant", "c"),
                    ("user", "a"),
                    ("user", "a"),
                    ("user", "b"),
                    ("", ""),
                ],
                "c",
            ),
        ],
    )


def test_empty_input(spark):
    assert format_best_paths(to_reply_chains(table(spark, [], TURN_COLUMNS))).isEmpty()
