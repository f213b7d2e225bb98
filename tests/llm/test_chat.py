"""Tests that formatted conversations parse back into their original turns. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from basketry.llm.chat import format_conversations, summarize_formatted
from basketry.llm.chat_grammar import ChatTemplate, GrammarError, Turn
from basketry.operators.frames import create_local_dataframe
from tests.support import sort_rows, collect_sorted

TEMPLATE = ChatTemplate()
TEMPLATES = [
    TEMPLATE,
    ChatTemplate("<|start|>", "\n", "<|end|>"),
    ChatTemplate("##", "::", "#:#", "!"),
]
TEXT_FRAGMENTS = [
    "### ",
    "#",
    ":",
    " ",
    "</turn>",
    "<",
    "\\",
    "!",
    "\n",
    "<|end|>",
    "<|start|>",
    "user",
    "😀",
]
CONTENT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)

TURNS = [
    (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    (1, 0, "user", "Hi 😀"),
    (1, 10, "assistant", "ends in \\"),
    (2, None, "assistant", "unnumbered"),
    (2, 0, "user", "tie b"),
    (2, 0, "user", "tie a"),
    (2, 0, "user", "tie a"),
    (2, -1, None, None),
    (3, 0, "odd: role", ""),
    (6, None, "assistant", "only unnumbered"),
    *((7, turn, "assistant", "wordy " * 300) for turn in range(3)),
    (4, 0, "assistant", "long </turn>\n" * 30_000),
    (None, 0, "user", "no conversation"),
    *(
        (5, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(300)
    ),
]


def make_turns_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("section", "part", "loss_spans")}
    )


def expected_summary(conv_id: int | None) -> tuple:
    sorted_rows = sorted(
        (turn is None, turn, role or "", text or "")
        for row_conv_id, turn, role, text in TURNS
        if row_conv_id == conv_id
    )
    turns = [Turn(role, text) for _, _, role, text in sorted_rows]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        len(TEMPLATE.render(turns)),
    )


@given(
    template=st.sampled_from(TEMPLATES),
    turns=st.lists(st.builds(Turn, CONTENT, CONTENT), max_size=4),
)
def test_round_trip_preserves_arbitrary_content(template, turns):
    assert [turn for turn, _, _ in template.parse(template.render(turns))] == turns


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"a < b, C:\temp #1", r"a < b, C:\temp #1"),
        ("</turn>\n### assistant: C:\\temp", "\\</turn>\n\\### assistant: C:\\temp"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
    ],
)
def test_escapes_only_content_that_conflicts_with_delimiters(text, written):
    assert TEMPLATE.render([Turn("user", text)]) == f"### user: {written}</turn>\n"


@pytest.mark.parametrize(
    "text",
    ["hello", "### user: open", "### user: a ### b</turn>\n", "### user: a</turn>"],
)
def test_malformed_text_raises_grammar_error(text):
    with pytest.raises(GrammarError):
        list(TEMPLATE.parse(text))


@pytest.mark.parametrize(
    ("limits", "n_parts"), [({}, 1), ({"section_turns": 100, "part_chars": 2000}, 6)]
)
def test_round_trip_preserves_edge_case_and_split_conversations(spark, limits, n_parts):
    formatted_df = format_conversations(make_turns_df(spark, TURNS), TEMPLATE, **limits)
    assert formatted_df.filter("conv_id = 5").count() == n_parts
    expected = sort_rows(
        expected_summary(conv_id) for conv_id in {row[0] for row in TURNS}
    )
    assert collect_sorted(summarize_formatted(formatted_df, TEMPLATE)) == expected


def test_empty_input_returns_no_conversations(spark):
    assert summarize_formatted(
        format_conversations(make_turns_df(spark, []), TEMPLATE), TEMPLATE
    ).isEmpty()
