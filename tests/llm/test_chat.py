"""Tests for chat log compaction and formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, col

from platewise.llm.chat import (
    ChatTemplate,
    get_final_messages,
    format_logs,
    format_messages,
)
from tests.llm.corpus import get_query_plan, table, with_clashing_columns

TEMPLATE = ChatTemplate()
EVENT_KINDS = [
    "message",
    "delta",
    "delta",
    "delta",
    "delta",
    "edit",
    "regenerate",
    "delete",
]


def make_event_log_df(spark, events):
    schema = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
    return with_clashing_columns(table(spark, events, schema))


def make_messages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def decode_conversations(parts_df, template=TEMPLATE):
    """Return the parsed turns, texts in the loss spans and full formatted text for each conversation."""
    formatted, conversations = col("formatted"), {}
    parts_df = parts_df.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.masked(formatted, col("loss_spans")),
        }
    )
    for part in parts_df.orderBy(asc_nulls_last("part")).collect():
        turns, loss_texts, text = conversations.get(part.conv_id, ([], [], ""))
        conversations[part.conv_id] = (
            turns + part.turns,
            loss_texts + part.trained,
            text + part.formatted,
        )
    return conversations


def test_compacts_and_formats_event_log(spark):
    events = [
        (1, 0, "q", 1, "message", "user", "Capital of Perú?"),
        (1, 1, "a", 2, "message", "assistant", None),
        (1, 1, "a", 3, "delta", None, "Cus"),
        (1, 1, "a", 4, "delta", None, "co"),
        (1, 0, "q", 5, "edit", None, "Capital of Perú today?"),
        (1, 1, "a", 6, "regenerate", None, None),
        (1, 1, "a", 7, "delta", None, "Li"),
        (1, 1, "a", 8, "delta", None, "ma</s>"),
        (1, 2, "x", 9, "message", "user", "oops"),
        (1, 2, "x", 10, "delete", None, None),
    ]
    expected = "<|im_start|>user\nCapital of Perú today?<|im_end|>\n<|im_start|>assistant\nLima&#60;/s><|im_end|>\n"
    assert format_logs(make_event_log_df(spark, events[::-1])).collect() == [
        (1, 0, expected, [(expected.index("Lima"), 12)])
    ]


def test_final_messages_match_sequential_replay(spark):
    rng = random.Random(1)
    latest_texts = {}
    deleted_keys = set()
    message_keys = [
        (conv_id, turn, message_id)
        for conv_id in range(9)
        for turn in range(-3, 9)
        for message_id in "ab"
    ]
    events = [
        (*rng.choice(message_keys), seq, rng.choice(EVENT_KINDS), "user", f"{seq},")
        for seq in range(1500)
    ]
    for *key, _, kind, _, text in events:
        key = tuple(key)
        if kind == "delete":
            deleted_keys.add(key)
        elif kind != "delta":
            deleted_keys.discard(key)
        latest_texts[key] = (
            latest_texts.get(key, "") if kind == "delta" else ""
        ) + text
    shuffled_events = rng.sample(events + events[:200], 1700)
    expected = [
        (*key, "user", text)
        for key, text in latest_texts.items()
        if key not in deleted_keys
    ]
    assert sorted(
        get_final_messages(
            make_event_log_df(spark, shuffled_events), turns_per_part=4
        ).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "template",
    [
        TEMPLATE,
        ChatTemplate("[TURN]", "[/TURN]", ("<<", "$1\\E"), ("assistant", "tool")),
    ],
)
def test_text_round_trips_and_special_tokens_are_escaped(spark, template):
    rng = random.Random(2)
    special_tokens = [template.opening, template.closing, *template.reserved]
    fragments = [
        *special_tokens,
        *"&#;<[|\n é😀",
        "&#60;",
        "&#38;",
        "&#10;",
        "60;",
        "im_end|>",
        "/TURN]",
        "assistant",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n % 7,
            n,
            rng.choice(["user", "assistant", "tool", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for n in range(1500)
    ]
    conversations = decode_conversations(
        format_messages(make_messages_df(spark, rows), template, turns_per_part=100),
        template,
    )
    for conv_id in range(7):
        turns, loss_texts, text = conversations[conv_id]
        expected = [row[2:] for row in rows if row[0] == conv_id]
        assert turns == expected and loss_texts == [
            content for role, content in expected if role in template.trained_roles
        ]
        assert (
            text.count(template.opening)
            == text.count(template.closing)
            == len(expected)
        )
        stripped_text = text.replace(template.opening, "\n").replace(
            template.closing, "\n"
        )
        assert not any(token in stripped_text for token in special_tokens)


def test_handles_nulls_sequence_ties_and_unknown_event_kinds(spark):
    events = [
        (None, None, None, None, "delta", None, "only a delta"),
        (1, 0, "tie", 1, "delta", None, "b"),
        (1, 0, "tie", 1, "delta", None, "a"),
        (1, 0, "tie", 1, "message", "user", ">"),
        (1, 0, "tie", None, "delta", "early", "before the start"),
        (1, 0, "tie", 2, None, "system", "no kind"),
        (1, 0, "tie", 3, "typing", "system", "unknown kind"),
        (1, 1, "mute", 4, "message", "assistant", None),
    ]
    expected = [
        (1, 0, "tie", "user", ">ab"),
        (1, 1, "mute", "assistant", ""),
        (None, None, None, None, "only a delta"),
    ]
    assert (
        sorted(get_final_messages(make_event_log_df(spark, events)).collect(), key=str)
        == expected
    )
    assert not format_logs(make_event_log_df(spark, [])).collect()


def test_handles_null_duplicate_and_long_messages(spark):
    long_text = "<s>é" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *((1, 0, "user", text) for text in "bba"),
    ]
    conversations = decode_conversations(
        format_messages(
            make_messages_df(spark, [*rows, (None, 5, "assistant", long_text)])
        )
    )
    assert conversations[1][0] == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert conversations[None][1] == [long_text]


def test_splits_large_conversation_with_one_shuffle_and_no_python_udfs(spark):
    columns = (
        "id DIV 99999 AS conv_id",
        "id AS turn",
        "id AS message_id",
        "id AS seq",
        "'message' AS kind",
    )
    parts_df = format_logs(
        spark.range(25_600).selectExpr(*columns, "'user' AS role", "'hi' AS text")
    )
    assert get_query_plan(parts_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_query_plan(parts_df)
    )
    assert parts_df.count() == 100


@pytest.mark.parametrize(
    "changes", [{"reserved": ("R&D",)}, {"opening": "### "}, {"closing": "<<end>>"}]
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError, match="could"):
        ChatTemplate(**changes)
