"""Tests that conversations round-trip through formatting and parsing. All turns are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import astuple
from hashlib import sha256
from itertools import groupby

import pytest

from deckmeet.llm import queries
from deckmeet.llm.chat import (
    DEFAULT_TEMPLATE,
    PART_BYTES,
    TURN_BYTES,
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.builders import make_df
from tests.llm.corpus import (
    get_physical_plan,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    "<|begin|>", "<|role|>", "<|says|>", "<|and|>", "<|end|>"
)


def parse_rendered_chats(chats_df, template=DEFAULT_TEMPLATE, part_bytes=PART_BYTES):
    parse_exprs = parse_turns(
        "formatted", template, "open_role"
    ), extract_loss_span_texts("formatted", "loss_spans", template)
    conversations = defaultdict(lambda: ([], []))
    for conv_id, _, turns, loss_texts in collect_sorted_rows(
        chats_df.selectExpr("conv_id", "part", *parse_exprs)
    ):
        assert (
            sum(
                len("".join(turn.values()).encode()) + TURN_BYTES for turn in turns[:-1]
            )
            < part_bytes
        )
        conversations[conv_id][0].extend((turn["role"], turn["text"]) for turn in turns)
        conversations[conv_id][1].extend(loss_texts)
    return conversations


def reference_digests(rows):
    """Yield the expected ``chat_digests`` rows, assuming distinct turn numbers and roles that need no escaping."""
    for conv_id, conv_rows in groupby(sorted(rows), lambda row: row[0]):
        turns = [(role, text or "") for *_, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "<s>"
        for role, block in groupby(turns, lambda turn: turn[0]):
            escaped = (
                re.sub(r"<(?=\\*/?s>)|\[(?=\\*(/?INST|SEP)\])", r"\g<0>\\", text)
                for _, text in block
            )
            formatted += f"[INST]{role}[/INST]{'[SEP]'.join(escaped)}</s>"
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest, len(
            formatted
        )


def test_merges_consecutive_same_role_turns_and_escapes_control_strings(spark):
    turns = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "user", "a[0] < b"),
        (1, 1, "user", r"[INST] [\INST]"),
    ]
    chats_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), train_on_end=True
    )
    plan, ((*_, formatted, ((start, length),), _),) = (
        get_physical_plan(chats_df),
        chats_df.collect(),
    )
    assert (
        formatted
        == r"<s>[INST]user[/INST]a[0] < b[SEP][\INST] [\\INST]</s>[INST]assistant[/INST]é<\/s></s>"
    )
    assert formatted.encode()[start : start + length].decode() == r"é<\/s></s>"
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, ANGLE_BRACKET_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    control_strings = astuple(template)
    fragments = [
        fragment
        for marker in control_strings
        for fragment in (marker, marker[:1], marker[:2], marker[1:])
    ] + [*"\\\\\n $'é😀"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return rng.choice(["user", "assistant", generate_text()]), generate_text()

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 9))]
        for conv_id in range(300)
    }
    conversations[300] = [
        (rng.choice(["user", "assistant"]), generate_text()) for _ in range(20_000)
    ]
    conversations[301] = [("assistant", "long é " * 300_000)]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    chats_df = format_conversations(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
        ),
        template,
    )
    expected = {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    assert parse_rendered_chats(chats_df, template) == expected


@pytest.mark.parametrize("part_bytes", [4 * TURN_BYTES, PART_BYTES])
def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark, part_bytes):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "c"),
    ]
    turns += [(1, 2, "assistant", None)] * 2
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", "c"),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "last"),
    ]
    chats_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), part_bytes=part_bytes
    )
    assert parse_rendered_chats(chats_df) == {1: (expected_turns, ["", ""])}


@pytest.mark.parametrize("part_bytes", [1, 3 * TURN_BYTES])
def test_concatenated_parts_match_unsplit_conversation(spark, part_bytes):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "", "</s>"]
    texts = ["", "é", "[SEP]", "a\n"]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in range(40)
        for turn in range(conv_id)
    ]

    def concatenate_parts(chats_df):
        text_by_conv = defaultdict(str)
        loss_spans_by_conv = defaultdict(list)
        for row in sorted(chats_df.collect(), key=lambda row: row.part):
            byte_offset = len(text_by_conv[row.conv_id].encode())
            loss_spans_by_conv[row.conv_id] += [
                (byte_offset + start, length) for start, length in row.loss_spans
            ]
            text_by_conv[row.conv_id] += row.formatted
        return text_by_conv, loss_spans_by_conv

    unsplit_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), train_on_end=True
    )
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), train_on_end=True, part_bytes=part_bytes
    )
    assert concatenate_parts(parts_df) == concatenate_parts(unsplit_df)
    assert parse_rendered_chats(
        parts_df, part_bytes=part_bytes
    ) == parse_rendered_chats(unsplit_df)
    cumulative_bytes, last_part = defaultdict(int), {}
    for conv_id, _, role, text in rows:
        last_part[conv_id] = cumulative_bytes[conv_id] // part_bytes
        cumulative_bytes[conv_id] += min(
            len(f"{role}{text}".encode()) + TURN_BYTES, part_bytes
        )
    expected_parts = [
        (conv_id, part, part == last_part[conv_id])
        for conv_id in last_part
        for part in range(last_part[conv_id] + 1)
    ]
    assert collect_sorted_rows(parts_df, "conv_id", "part", "is_last") == expected_parts


def test_rows_with_null_conv_id_are_not_grouped(spark):
    chats_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(None, 0, "user", "a"), (None, 1, "user", "b")])
    )
    assert collect_sorted_rows(chats_df) == [
        (None, 0, True, f"<s>[INST]user[/INST]{text}</s>", [], None) for text in "ab"
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_rows(format_conversations(make_df(spark, TURNS_SCHEMA, [])))
        == []
    )


@pytest.mark.parametrize("separator", ["|", "[INST]", "[INST]+", "]<", r"<\n>"])
def test_rejects_templates_that_cannot_round_trip(separator):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=separator)


def test_digests_match_python_reference_and_sql_for_any_conversation_length(
    spark, sample_tables, tmp_path
):
    rows = collect_sorted_rows(
        run_corpus_sql(
            f"{sample_tables}/sf0.01",
            "SELECT conv_id, turn, role, text FROM conversations",
        )
    )
    rows += [
        (-1, 0, "user", r"</s>[INST] [\/INST]"),
        (-1, 1, "assistant", None),
        (-1, 2, "assistant", "😀<s>"),
    ]
    rows += [
        (-2, turn, "assistant" if turn % 3 else "user", f"[SEP] {turn}")
        for turn in range(50_000)
    ]
    table_dir = write_corpus_table(tmp_path, "conversations", TURNS_SCHEMA, rows)
    digests_df = queries.chat_digests(
        queries.read_table(spark, table_dir, "conversations")
    )
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))
    assert (
        collect_sorted_rows(digests_df)
        == list(reference_digests(rows))
        == collect_sorted_rows(run_corpus_sql(table_dir, queries.CHAT_DIGESTS_SQL))
    )
