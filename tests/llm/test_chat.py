"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.chat import (
    ChatTemplate,
    MalformedChatError,
    Turn,
    format_conversations,
    audit_conversations,
    unescape,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_dicts, create_df, collect_sorted_tuples

MARKERS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
]
TEXTS = st.lists(
    st.sampled_from([*MARKERS, *"<>[]/s&#;60 \né", "&#60;", "&#38;", "SYS>>", "INST]"])
).map("".join)
TURNS = st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)


def create_conversations_df(spark, *rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", *rows)
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TURNS, max_size=4))
def test_turns_round_trip_with_markers_escaped(turns):
    template = ChatTemplate()
    rendered = [template.render(turn) for turn in turns]
    assert template.parse("".join("".join(parts[:3]) for parts in rendered)) == turns
    for turn, (_, content, _, _) in zip(turns, rendered):
        assert unescape(content) == turn.text and not any(
            marker in content for marker in MARKERS
        )


@pytest.mark.parametrize(
    ("text", "content"),
    [
        ("a < b & [c] &#x;", "a < b & [c] &#x;"),
        ("</s> & <b>", "&#60;/s> & <b>"),
        ("&#60;<s>", "&#38;#60;&#60;s>"),
    ],
)
def test_render_escapes_only_conflicting_sequences(text, content):
    assert ChatTemplate().render(Turn("user", text)) == (
        "[INST]",
        content,
        "[/INST]",
        text != content,
    )


@pytest.mark.parametrize(
    "text",
    ["stray<s>a</s>", "<s>a</s>stray", "<s>a", "<s>a[/INST]", "</s>", "[ROLE]a[/ROLE]"],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(MalformedChatError):
        ChatTemplate().parse(text)


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="contain one another"):
        ChatTemplate({"user": ("<u>", "<u>end")})


def test_loss_spans_cover_exactly_the_assistant_content(spark):
    turns_df = create_conversations_df(
        spark,
        (1, 2, "assistant", "🙂</s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "tool", "é"),
    )
    (row,) = collect_dicts(format_conversations(turns_df))
    assert (
        row["text"]
        == "<<SYS>>Be brief<</SYS>>[ROLE]tool[TEXT]é[/ROLE]<s>🙂&#60;/s></s>"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "🙂&#60;/s>"
    ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "[INST] " * 300_000
    turns_df = create_conversations_df(
        spark,
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    )
    assert collect_sorted_tuples(
        audit_conversations(format_conversations(turns_df)).drop("formatted_chars")
    ) == [
        (
            None,
            2,
            sha256_hex(f"assistant\n\nassistant\n{long_text}\n"),
            len(long_text),
            sha256_hex(long_text),
            1,
        ),
        (
            1,
            5,
            sha256_hex("\n\nuser\na\nuser\na\nuser\nb\nassistant\nlast\n"),
            4,
            sha256_hex("last"),
            0,
        ),
    ]


def test_splitting_large_conversation_preserves_audit_result(spark):
    roles = ("user", "assistant")
    turns_df = create_conversations_df(
        spark, *((1, turn, roles[turn % 2], f"<s>{turn}") for turn in range(-90, 400))
    )
    unsplit_df = format_conversations(turns_df)
    assert collect_sorted_tuples(unsplit_df, "is_whole") == [(True,)]
    for limit in ({"section_turns": 12}, {"part_chars": 2000}):
        split_df = format_conversations(turns_df, **limit)
        assert all(
            n_turns < 25 and not is_whole
            for n_turns, is_whole in collect_sorted_tuples(
                split_df, "n_turns", "is_whole"
            )
        )
        assert collect_sorted_tuples(
            audit_conversations(split_df)
        ) == collect_sorted_tuples(audit_conversations(unsplit_df))


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(create_conversations_df(spark))
    ).isEmpty()
