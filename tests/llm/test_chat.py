"""Test that formatted conversations parse back into the original turns. All turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from eventimpact.llm.chat import ChatTemplate, format_chats, parse_chats
from eventimpact.llm.chat_digests import compute_chat_digests
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts


@pytest.fixture
def turns_of(spark):
    return lambda rows: spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(2)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_formats_expected_text_and_loss_spans_for_any_part_size(
    turns_of, turns_per_part
):
    rows = [(7, 3, "assistant", "🙂"), (7, 0, "user", "hi </s>"), (7, 1, "user", None)]
    rows.append((7, 2, "assistant", r"[\INST]"))
    turns_df = turns_of(rows).selectExpr("*", "1 AS part", "2 AS place", "3 AS turns")
    parts = (
        format_chats(turns_df, turns_per_part=turns_per_part).orderBy("part").collect()
    )
    expected = (
        r"<s>user[INST]hi <\/s>[/INST]</s><s>assistant[INST][\\INST][/INST]🙂</s>"
    )
    assert "".join(part.text for part in parts) == expected
    assert [
        part.text[span.start : span.end] for part in parts for span in part.loss_spans
    ] == [r"[\\INST]", "🙂"]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"),
    ],
)
def test_adversarial_and_edge_case_turns_round_trip(turns_of, template):
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "</s>",
        "[/INST]",
        "<|im_end|>",
        "|im_sep|>",
        "$1",
        "\n",
        "é",
    ]
    texts = [
        *generate_random_texts(400, fragments, 7),
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
    ]
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "<s>[INST]"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]

    digests = collect_by_id(
        compute_chat_digests(
            format_chats(turns_of(rows), template, turns_per_part=10), template
        ),
        "conv_id",
    )
    assert digests.keys() == {row[0] for row in rows}
    for conv_id, digest in digests.items():
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assert tuple(digest)[1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_skewed_turn_numbers_are_split_into_bounded_parts(turns_of):
    rows = (
        [(1, 0, "user", "same")] * 300
        + [(1, 1, "assistant", str(n)) for n in range(300)]
        + [(1, 50, "user", "end")]
    )
    parts = (
        parse_chats(format_chats(turns_of(rows), turns_per_part=10))
        .orderBy("part")
        .collect()
    )
    turns = [turn for part in parts for turn in part.turns]
    assert max(len(part.turns) for part in parts) <= 40
    assert [turn.role for turn in turns] == [row[2] for row in rows]
    assert Counter(turn.text for turn in turns) == Counter(row[3] for row in rows)


def test_breaks_ties_by_role_and_text_under_skew(turns_of):
    # The turns are synthetic.
    roles = ("user", "assistant")
    rows = [
        (row_conv_id, turn, roles[n % 2], str(n))
        for row_conv_id in (1, None)
        for turn in (0, 1, None)
        for n in range(50)
    ]
    rows += [(1, 1, "user", "25")] * 45 + [(1, 30, "user", "calm")]
    parts = (
        parse_chats(format_chats(turns_of(rows), turns_per_part=10))
        .orderBy("part")
        .collect()
    )
    baseline_parts = format_chats(turns_of(rows)).orderBy("part").collect()
    assert max(len(part.turns) for part in parts) <= 10
    for conv_id in (1, None):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected = sorted(
            (n is None, n or 0, role, text)
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            row[2:] for row in expected
        ]
        assert "".join(part.text for part in conv_parts) == "".join(
            part.text for part in baseline_parts if part.conv_id == conv_id
        )


def test_empty_input_returns_no_rows(turns_of):
    assert compute_chat_digests(format_chats(turns_of([]))).collect() == []


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opening="<<SYS>>")
