"""Tests for chat formatting: exact output, round trips and turn order. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from railwatch.llm import chat
from railwatch.llm.chat import ROLE, TEXT, ChatTemplate, Segment
from railwatch.session import session_settings
from tests.llm.made_up import table, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKETED_TEMPLATE = ChatTemplate(
    segments=(
        Segment("[TURN]"),
        Segment(ROLE),
        Segment(": "),
        Segment(TEXT, ("assistant",)),
        Segment("[END]", ("assistant",)),
    ),
    controls=("[TURN]", "[END]"),
)


def formatted(spark, rows, template=ChatTemplate()):
    parts_df = chat.format_chats(
        with_clashing_columns(
            table(spark, rows, TURN_SCHEMA), "part", "segments", "status"
        ),
        template,
    )
    parsed_columns = {
        "turns": chat.parse_turns(F.col("formatted"), template),
        "masked": chat.extract_loss_text(F.col("segments"), template),
    }
    return parts_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_delimits_turns_and_applies_loss_only_to_assistant_text(spark):
    (part,) = formatted(
        spark, [(1, 1, "assistant", "a\\b <|im_end|>"), (1, 0, "user", "Hi")]
    )
    assert (
        part.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na\\b <\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in part.segments if segment.loss] == [
        "a\\b <\\|im_end|>"
    ]
    assert part.masked == "a\\b <|im_end|>" and part.status == "complete"


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKETED_TEMPLATE])
def test_round_trip_preserves_adversarial_texts_and_roles(spark, template):
    rng = random.Random(14)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "|im_end|>",
        "END]",
        "\n",
        "$1",
        "é😀",
        " ",
        "%",
        "assistant",
    ]
    rows = [
        (
            1,
            turn,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, size)))
                for size in (2, 7)
            ),
        )
        for turn in range(600)
    ]
    rows.append((1, 600, "user", "long <|im_end|> " * 100_000))
    parts = formatted(spark, rows, template)
    assert len(parts) == 3 and [
        tuple(turn) for part in parts for turn in part.turns
    ] == [row[2:] for row in rows]
    assert sum(part.formatted.count(template.controls[0]) for part in parts) == len(
        rows
    )


def test_validates_turn_order_across_conversation_parts(spark):
    cases = {
        1: (["system", "user", "assistant", "tool", "tool", "assistant"], "complete"),
        2: (["user", "assistant", "user"], "unfinished"),
        3: (["assistant"], "misordered"),
        4: (["user", "user", "assistant"], "misordered"),
        5: (["system"] + ["user", "assistant"] * 300, "complete"),
        6: (
            ["user", "assistant"] * 128 + ["assistant", "user", "assistant"],
            "misordered",
        ),
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, (roles, _) in cases.items()
        for turn, role in enumerate(roles)
    ]
    assert {(part.conv_id, part.status) for part in formatted(spark, rows)} == {
        (conv_id, case[1]) for conv_id, case in cases.items()
    }


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    parts = formatted(spark, [*rows, (None, -1, None, None)])
    turns = [tuple(turn) for part in parts for turn in part.turns]
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert formatted(spark, []) == []


def test_texts_are_shuffled_once(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        parts_df = chat.format_chats(
            table(
                spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Ho")], TURN_SCHEMA
            ).repartition(2)
        )
        plan = parts_df._jdf.queryExecution().executedPlan().toString()
    # One shuffle groups the texts. The other three carry only roles, summaries and statuses.
    assert plan.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize(
    "changes",
    [
        {"segments": (Segment(ROLE), Segment(TEXT))},
        {"controls": ("<|im_end|>", "<<S>>")},
    ],
)
def test_rejects_templates_with_unparseable_output(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_statuses_match_reference_state_machine(spark):
    rng = random.Random(16)
    template = ChatTemplate()
    rows = []
    expected = {}
    for conv_id in range(200):
        state = chat.START
        for turn in range(rng.randint(1, 8)):
            valid_transitions = template.transitions.get(state, {})
            role = rng.choice(
                [*valid_transitions] * 20
                + ["system", "user", "assistant", "tool", None]
            )
            state = valid_transitions.get(role, chat.REJECTED)
            rows.append((conv_id, 100 * turn, role, "text"))
        expected[conv_id] = {"answered": "complete", chat.REJECTED: "misordered"}.get(
            state, "unfinished"
        )
    assert {
        (part.conv_id, part.status) for part in formatted(spark, rows)
    } == expected.items()
    assert len(set(expected.values())) == 3
