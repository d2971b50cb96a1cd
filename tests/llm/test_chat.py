"""Tests for chat templating. All chat turns are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import groupby, product

import pytest

from matchdesk.llm import chat
from matchdesk.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    Role,
    digest_conversations,
    format_turns,
    parse_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_text_round_trips_and_markers_are_escaped(spark):
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>\n",
        "</tu",
        "rn>",
        "1",
        "0",
        "### Assistant: ",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + EDGE_CASE_TEXTS
    turns_df = spark.createDataFrame(
        [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)], SCHEMA
    )
    parsed = collect_by_id(
        parse_turns(format_turns(with_conflicting_columns(turns_df))), "conv_id"
    )
    for conv_id, text in enumerate(texts):
        assert parsed[conv_id]["text"] == parsed[conv_id]["loss_text"] == (text or "")
        assert (
            parsed[conv_id]["written"].count("###")
            == parsed[conv_id]["written"].count("</turn>")
            == 1
        )


def test_state_machine_accepts_only_valid_role_sequences(spark):
    expected = {
        "user assistant": (0, True),
        "system user assistant tool tool assistant": (0, True),
        "system user": (0, False),
        "assistant user assistant": (1, False),
        "user user assistant": (1, False),
        "user system user assistant": (1, False),
        "user narrator assistant": (2, False),
    }
    rows = [
        (conv_id, i, role, "x")
        for conv_id, roles in enumerate(expected)
        for i, role in enumerate(roles.split())
    ]
    actual = collect_by_id(
        digest_conversations(format_turns(spark.createDataFrame(rows, SCHEMA))),
        "conv_id",
    )
    assert [
        (actual[k]["n_out_of_order"], actual[k]["accepted"]) for k in sorted(actual)
    ] == list(expected.values())


def test_digests_of_multi_block_and_malformed_conversations(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 4)
    sorted_rows = [
        *(
            (1, turn, ["user", "assistant"][turn % 2], f"turn {turn} 🙂")
            for turn in range(-10, 50)
        ),
        (2, 0, None, None),
        (2, 0, "odd: role\n### %", "a"),
        (2, 5, "assistant", "a"),
        (2, 5, "assistant", "b"),
        (2, 5, "assistant", "b"),
        (2, None, "assistant", "last"),
        (None, None, "user", "no id"),
    ]
    actual = collect_by_id(
        digest_conversations(
            format_turns(spark.createDataFrame(sorted_rows[::-1], SCHEMA))
        ),
        "conv_id",
    )
    assert len(actual) == 3 and actual[1]["accepted"]
    for conv_id, rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert actual[conv_id]["n_turns"] == len(turns)
        assert (
            actual[conv_id]["turns_sha256"]
            == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        )
        assert actual[conv_id]["loss_chars"] == len(loss_text)
        assert actual[conv_id]["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_custom_template_produces_expected_segments(spark):
    roles = {"bot": Role("model", may_open=True, may_close=True, loss=True)}
    template = ChatTemplate(
        roles, "<s>", "\n", "</s>", ("<s>", "</s>"), "~", loss_on_closing=True
    )
    turn = format_turns(
        spark.createDataFrame([(1, 0, "bot", "a</s>~")], SCHEMA), template
    ).first()
    assert (
        turn.segments == [("<s>model\n", False), ("a~2~0", True), ("</s>", True)]
        and turn.in_order
    )


@pytest.mark.parametrize(
    "change", [{"escape": "#"}, {"escape": "7"}, {"closing": "\n"}, {"separator": "s"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)


def test_handles_empty_input(spark):
    assert (
        digest_conversations(format_turns(spark.createDataFrame([], SCHEMA))).count()
        == 0
    )
