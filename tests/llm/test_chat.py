"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import astuple

import pytest
from pyspark.sql.functions import size

from gaugehouse.llm import chat
from gaugehouse.llm.texts import small_batches
from gaugehouse.sources.tables import create_inline_table
from gaugehouse.workspace import stage
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def digests(formatted, template=chat.INSTRUCT):
    return [
        row[:5]
        for row in collect_sorted_rows(
            chat.compute_transcript_digests(formatted, template)
        )
    ]


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "a</s>"),
        (1, 0, "user", "📦&"),
        (1, 1, "assistant", "Yes"),
    ]
    formatted = chat.format_conversations(
        create_inline_table(spark, rows, TURNS_SCHEMA)
    )
    [row] = formatted.collect()
    assert (
        row.transcript
        == "[INST]user[/INST]📦&amp;</s>[INST]assistant[/INST]Yes<sep>a&#60;/s></s>"
    )
    assert [
        row.transcript[start : start + length] for start, length in row.loss_spans
    ] == ["Yes", "a&#60;/s>"]
    assert row.n_messages == 2
    assert not any(
        operator in get_physical_plan(formatted)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("template", [chat.INSTRUCT, chat.CHATML])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    control_tokens = astuple(template)
    fragments = [
        *control_tokens,
        *(c[:2] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"&<[\n📦 ",
        "&amp;",
        "&#60;",
        "&#91;",
    ]

    def generate_turn():
        role = rng.choice(["user", "assistant", "assistant", "", template.closing])
        return role, "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [generate_turn() for _ in range(rng.randint(1, 9))] for _ in range(200)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted = chat.format_conversations(
        create_inline_table(spark, rows, TURNS_SCHEMA), template, turns_per_segment=6
    )
    assert digests(formatted, template) == [
        (n, *reference_digests(turns)) for n, turns in enumerate(conversations)
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "é" * 500_000
    rows = [
        (7, None, "user", "unnumbered"),
        (7, 1, "user", "b"),
        (7, 1, "user", "a"),
        (7, -3, None, None),
        *[(7, 2, "assistant", long_text)] * 2,
        (None, 0, "assistant", None),
    ]
    turns = with_conflicting_columns(
        create_inline_table(spark, rows, TURNS_SCHEMA),
        "segment turns messages transcript",
    )
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
        ("user", "unnumbered"),
    ]
    expected = [
        (None, *reference_digests([("assistant", "")])),
        (7, *reference_digests(ordered_turns)),
    ]
    assert digests(chat.format_conversations(turns)) == expected
    assert digests(chat.format_conversations(turns.limit(0))) == []


@pytest.mark.parametrize("turn", ["id", "if(id % 2 = 0, 7, NULL)"])
def test_long_conversation_is_split_into_segments(spark, turn):
    turns = spark.range(5_000).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'assistant' AS role", "'x' AS text"
    )
    segment_sizes = collect_sorted_rows(
        chat.format_conversations(turns).select("segment", size("loss_spans"))
    )
    assert segment_sizes == [*enumerate([1_024] * 4 + [904])]


@pytest.mark.usefixtures("like_a_cluster")
def test_merges_same_role_turns_across_segments_and_turn_number_gaps(spark):
    roles = ["user", *["assistant"] * 5, "user", "user", "user"]
    rows = [
        (conv_id, 10**6 * index, role, str(index))
        for conv_id in (None, 1)
        for index, role in enumerate(roles)
    ]
    expected_transcript = "[INST]user[/INST]0</s>[INST]assistant[/INST]1<sep>2<sep>3<sep>4<sep>5</s>[INST]user[/INST]6<sep>7<sep>8</s>"
    for segment_size, num_segments in ((2, 5), (9, 1)):
        formatted = chat.format_conversations(
            create_inline_table(spark, rows, TURNS_SCHEMA),
            turns_per_segment=segment_size,
        )
        actual = formatted.orderBy("conv_id", "segment").collect()
        assert [row.segment for row in actual] == [*range(num_segments)] * 2
        assert "".join(row.transcript for row in actual) == expected_transcript * 2
        assert [
            row.transcript[start:][:length]
            for row in actual
            for start, length in row.loss_spans
        ] == [*"12345"] * 2
        assert sum(row.n_messages for row in actual) == 6


def test_computes_digests_of_segmented_conversation_without_collect_list(spark):
    turns = [
        ("assistant" if index % 3 else "user", f"📦 {index}") for index in range(50)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id in (None, 1)
        for index, turn in enumerate(turns)
    ]
    formatted = stage(
        chat.format_conversations(
            create_inline_table(spark, rows, TURNS_SCHEMA), turns_per_segment=4
        ),
        "segments",
    )
    assert "collect_list" not in get_physical_plan(
        chat.compute_transcript_digests(formatted)
    )
    with small_batches(spark, 100):
        assert digests(formatted) == [
            (conv_id, *reference_digests(turns)) for conv_id in (None, 1)
        ]


@pytest.mark.parametrize("controls", ["<a>,<a>b,<c>,<d>", "<<a>,<b>,<c>,<d>", ",[,{,("])
def test_rejects_ambiguous_template(controls):
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(*controls.split(","))
