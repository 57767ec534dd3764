"""Round-trip tests for chat template formatting. All conversations here are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from plotlex.llm import chat
from plotlex.llm.chat import INSTRUCTION_TEMPLATE as TEMPLATE
from plotlex.llm.queries import chat_audit, read_table
from tests.compare import collect_rows, read_table_rows
from tests.test_plans import get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_audit(rows) -> dict:
    conversations, audits = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        initials = "".join(
            role[0] if role in TEMPLATE.roles else "?" for role, _ in messages
        )
        in_order = bool(re.fullmatch("s|s?u(a(u|t+))*a?", initials))
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        complete = in_order and initials.endswith("a")
        audits[conv_id] = (
            len(messages),
            digests[0],
            len(loss_text),
            digests[1],
            in_order,
            complete,
        )
    return audits


def collect_by_conversation(audit_df) -> dict:
    return {row[0]: row[1:] for row in collect_rows(audit_df.drop("formatted_chars"))}


def test_renders_expected_text_and_loss_spans(frame):
    rows = [
        (1, 2, "assistant", "ok\\"),
        (1, 0, "system", "Hé"),
        (1, 1, "user", "</s>[INST]"),
    ]
    assistant_role = replace(TEMPLATE.roles["assistant"], loss_on_closing=True)
    template = replace(TEMPLATE, roles={**TEMPLATE.roles, "assistant": assistant_role})
    [row] = chat.render_segments(
        chat.build_segments(frame(rows, TURNS_SCHEMA), template)
    ).collect()
    assert row.text == r"<s><<SYS>>Hé<</SYS>>[INST]<\/s>[\INST][/INST][ANSWER]ok\\</s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["ok\\\\", "</s>"]
    assert row.in_order and row.may_end


def test_edge_case_conversations_round_trip_across_blocks(cluttered, large_scale):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        *"<[/\\\n$😀",
        "INST]",
        "<</",
        "s>",
        "\\E",
        "\r\n",
        "word ",
    ]

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    role_by_initial = dict(
        zip("suatxy", ["system", "user", "assistant", "tool", None, "[TEXT]\\"])
    )
    role_sequences = [
        "s",
        "u",
        "a",
        "ua",
        "sua",
        "uau",
        "uua",
        "usa",
        "uaa",
        "uatta",
        "uxa",
        "y",
        "ua" * 150,
    ]
    rows = [
        (conv_id, 2 * turn - 5, role_by_initial[initial], make_text())
        for conv_id, role_sequence in enumerate(role_sequences)
        for turn, initial in enumerate(role_sequence)
    ]
    rows += [
        (50, rng.choice([None, 1, 2]), role_by_initial[rng.choice("uax")], make_text())
        for _ in range(30)
    ]
    rows += [
        *rows[-5:],
        (None, 0, "user", "no id"),
        (None, 9, "assistant", "long </s> " * 100_000),
    ]
    rng.shuffle(rows)
    segments_df = chat.build_segments(
        cluttered(rows, TURNS_SCHEMA, large_scale), TEMPLATE, block_turns=4
    )
    assert collect_by_conversation(
        chat.audit_round_trip(chat.render_segments(segments_df), TEMPLATE)
    ) == expected_audit(rows)


def test_sample_conversations_round_trip_without_python_udfs(spark, sample):
    audit_df = chat_audit(read_table(spark, sample.folder, "conversations"))
    assert collect_by_conversation(audit_df) == expected_audit(
        read_table_rows(sample.folder, "conversations")
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", get_executed_plan(audit_df)
    )


def test_empty_input_returns_empty_audit(frame):
    assert collect_rows(chat_audit(frame([], TURNS_SCHEMA))) == []


@pytest.mark.parametrize("begin", ["#", "INST", "]]>", "<\\s>", "aa"])
def test_rejects_markers_vulnerable_to_injection(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(TEMPLATE, begin=begin)
