"""Format conversations as training text with a loss mask, and parse the formatted text back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, isnotnull, lit

from basketry.llm.chat_grammar import ChatTemplate, Turn
from basketry.llm.rows import map_rows
from basketry.operators.frames import union_with_missing_columns

LOSS_ROLE = "assistant"
SECTION_TURNS = 1024
PART_CHARS = 1 << 22
MARKER_CHARS = 16

FORMATTED_SCHEMA = """conv_id bigint, section bigint, part bigint, is_whole boolean, text string,
    loss_spans array<struct<start: bigint, end: bigint>>"""
SUMMARY_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


def _chunk_turns(
    rows: Iterable[dict], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Yield (turns, is_last) for consecutive chunks of about `part_chars` characters."""
    turns, size = [], 0
    for row in rows:
        if size >= part_chars:
            yield turns, False
            turns, size = [], 0
        turns.append(Turn(row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + MARKER_CHARS
    if turns:
        yield turns, True


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as `text` that is verified to parse back into the same turns.

    `loss_spans` are the code point ranges of the assistant's messages. A typical conversation produces one row
    with `is_whole` set. A very long one is split across tasks into one `section` per `section_turns` turn numbers,
    and a section starts a new `part` after `part_chars` characters. Concatenating the rows by section and part,
    with the null section last, gives the full conversation.

    Null roles and texts are treated as empty, and null conversation ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows produce duplicate turns. Other columns are
    ignored, and empty input gives an empty result.
    """

    def format_sections(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), group in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first = next(group)
            is_sentinel = first["text"] is None
            for part, (chunk, is_last) in enumerate(
                _chunk_turns(
                    group if is_sentinel else chain([first], group), part_chars
                )
            ):
                text = template.render(chunk)
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "is_whole": section == part == 0 and is_last and not is_sentinel,
                    "text": text,
                    "loss_spans": [
                        tuple(span)
                        for turn, *span in template.parse(text)
                        if turn.role == LOSS_ROLE
                    ],
                }

    filled_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sectioned = turns.select(
        "conv_id",
        floor(col("turn") / section_turns).alias("section"),
        "turn",
        *filled_cols,
    )
    # A sentinel row with null text in section 0 signals that the conversation has other sections.
    sentinels = (
        sectioned.filter(~col("section").eqNullSafe(0))
        .select("conv_id")
        .distinct()
        .withColumn("section", lit(0))
    )
    ordered = (
        union_with_missing_columns(sectioned, sentinels)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id",
            "section",
            isnotnull("text"),
            asc_nulls_last("turn"),
            "role",
            "text",
        )
    )
    return map_rows(ordered, format_sections, FORMATTED_SCHEMA)


def summarize_formatted(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted conversations and summarize each with counts and SHA-256 digests.

    `turns_sha256` covers the role and text of every parsed turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Single-row conversations are summarized before the
    shuffle. SHA-256 is sequential, so the parts of any other conversation stream through one task, one at a time.
    """

    def summarize(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for turn, _, _ in template.parse(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = template.body.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
        return dict(
            counts,
            conv_id=conv_id,
            turns_sha256=turns_hash.hexdigest(),
            loss_sha256=loss_hash.hexdigest(),
        )

    def summarize_whole(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], "summary": summarize(row["conv_id"], [row])}
                if row["is_whole"]
                else row
            )

    def summarize_remaining(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            first = next(parts)
            yield first["summary"] or summarize(conv_id, chain([first], parts))

    shuffled = map_rows(
        formatted,
        summarize_whole,
        f"{FORMATTED_SCHEMA}, summary struct<{SUMMARY_SCHEMA}>",
    ).repartition("conv_id")
    return map_rows(
        shuffled.sortWithinPartitions("conv_id", asc_nulls_last("section"), "part"),
        summarize_remaining,
        SUMMARY_SCHEMA,
    )
