"""Format conversations for fine-tuning and build their loss masks.

A finite-state machine validates the role order, and a declarative template renders each turn as segments with loss
flags. Conversations are split into parts with a bounded number of turns. Each part is reduced to a mapping from entry
state to exit state, so only these mappings need to be composed per conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.llm.expressions import nested_literal, let

START, REJECTED = "start", "rejected"
ROLE, TEXT = "{role}", "{text}"

# Each part covers a range of 2 ** PART_BITS turn numbers.
PART_BITS = 8


@dataclass(frozen=True)
class Segment:
    """A template segment: ``ROLE``, ``TEXT`` or literal ``content``, included in the loss for ``loss_roles``."""

    content: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn and the allowed role transitions.

    ``controls`` are the control strings that delimit turns. In message text, they are escaped by inserting a backslash
    after the first character. Those that already look escaped get another backslash, and all other text is unchanged.
    Roles are percent-encoded. ``transitions`` maps each state and role to the next state; any unlisted role leads to
    the terminal ``REJECTED`` state.
    """

    segments: tuple[Segment, ...] = (
        Segment("<|im_start|>"),
        Segment(ROLE),
        Segment("\n"),
        Segment(TEXT, loss_roles=("assistant",)),
        Segment("<|im_end|>"),
        Segment("\n"),
    )
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START: {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "tool_ran"},
            "tool_ran": {"tool": "tool_ran", "assistant": "answered"},
        }
    )
    accepting: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        contents = [segment.content for segment in self.segments]
        if contents.count(ROLE) != 1 or contents.count(TEXT) != 1:
            raise ValueError("a turn must hold its role and its text once each")
        if (
            "".join(contents[contents.index(TEXT) + 1 : contents.index(TEXT) + 2])
            not in self.controls
        ):
            raise ValueError(
                "a control string must follow the text, or its end cannot be found again"
            )
        reserved = {"\\", *(control[0] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings must not hold a backslash, nor the first character of any further on"
            )

    @property
    def states(self) -> list[str]:
        """All states, beginning with ``START`` and ``REJECTED``."""
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        return [
            START,
            REJECTED,
            *sorted((targets | set(self.transitions)) - {START, REJECTED}),
        ]


def _escape_pattern(template: ChatTemplate, backslash: str) -> str:
    return "|".join(
        rf"(?<={re.escape(control[0])}){backslash}(?=\\*+{re.escape(control[1:])})"
        for control in template.controls
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Reversibly escape the control strings in ``text``."""
    return F.regexp_replace(text, _escape_pattern(template, ""), r"\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _escape_pattern(template, r"\\"), "")


def _run_state_machine(roles: Column, state: Column, template: ChatTemplate) -> Column:
    """Return the index of the state reached by consuming ``roles``, starting from ``state``."""
    states = template.states
    table = [
        {
            role: states.index(dst)
            for role, dst in template.transitions.get(src, {}).items()
        }
        for src in states
    ]
    transitions = nested_literal(table, "array<map<string, int>>")
    rejected = F.lit(states.index(REJECTED))
    return F.aggregate(
        roles,
        state,
        lambda acc, role: F.coalesce(
            F.try_element_at(transitions[acc], role), rejected
        ),
    )


def _render_segments(turn: Column, template: ChatTemplate) -> Column:
    substitutions = {
        ROLE: F.url_encode(turn["role"]),
        TEXT: escape(turn["text"], template),
    }
    return F.array(
        *(
            F.struct(
                substitutions.get(segment.content, F.lit(segment.content)).alias(
                    "text"
                ),
                turn["role"].isin(*segment.loss_roles).alias("loss"),
            )
            for segment in template.segments
        )
    )


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    ``segments`` lists the part's ``text`` values and ``loss`` flags in order, and ``formatted`` is the concatenated
    text. Concatenating the parts in order gives the full conversation; most have only one part. ``status`` applies to
    the whole conversation: ``complete``, ``unfinished`` if it ends in a non-accepting state, or ``misordered``. All
    turns are formatted regardless of status.

    Null texts and roles become empty strings, and null IDs form one conversation. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored. Long texts
    are not truncated, and empty input returns no rows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    # Null struct fields compare equal, so a struct key avoids a null-safe join and its extra shuffle of the texts.
    keyed_turns = conversations.select(
        F.struct("conv_id", F.shiftright(turn_number, PART_BITS).alias("part")).alias(
            "key"
        ),
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = F.flatten(
        F.transform(sorted_turns, lambda turn: _render_segments(turn, template))
    )
    parts = keyed_turns.groupBy("key").agg(segments.alias("segments"))
    with_status = parts.join(_with_status(keyed_turns.drop("text"), template), "key")
    return with_status.select(
        "key.*",
        "status",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
    )


def _with_status(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's conversation ``status``. Only a few integers per part are collected for a conversation."""
    states = template.states
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]
    state_ids = F.sequence(F.lit(0), F.lit(len(states) - 1))
    exit_states = let(
        roles,
        lambda arr: F.transform(
            state_ids, lambda state: _run_state_machine(arr, state, template)
        ),
    )
    summaries = (
        turns.groupBy("key").agg(exit_states.alias("exits")).select("key.*", "exits")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "exits")))
    chats = summaries.groupBy("conv_id").agg(sorted_parts.alias("chain"))
    final_state = F.aggregate(
        "chain", F.lit(0), lambda state, part: part["exits"][state]
    )
    status_by_state = dict.fromkeys(template.accepting, "complete") | {
        REJECTED: "misordered"
    }
    labels = [status_by_state.get(state, "unfinished") for state in states]
    statuses = chats.select(
        "conv_id",
        F.lit(labels)[final_state].alias("status"),
        F.col("chain.part").alias("parts"),
    )
    part_statuses = statuses.select(
        "conv_id", "status", F.explode("parts").alias("part")
    )
    return part_statuses.select(F.struct("conv_id", "part").alias("key"), "status")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""
    captures = {ROLE: r"([\w.*%+-]*?)", TEXT: "(.*?)"}
    contents = [segment.content for segment in template.segments]
    pattern = F.lit(
        "(?s)"
        + "".join(captures.get(content, re.escape(content)) for content in contents)
    )
    role_group = 1 if contents.index(ROLE) < contents.index(TEXT) else 2
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, F.lit(role_group)),
        F.regexp_extract_all(formatted, pattern, F.lit(3 - role_group)),
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text, template).alias("text")
        ),
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape and concatenate the segments included in the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment["text"], template)),
        "",
    )
