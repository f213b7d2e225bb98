"""Parallel detection of CSV record boundaries, with support for multiline quoted fields.

A record ends at an LF, CR LF or CR outside quotes, and a quote opens a field only as its first character.
A task that starts mid-file cannot know whether it is inside a quoted field, so it speculatively parses its lines
for both initial quote states. The driver then resolves the actual states from one row per input split, and only
the lines of multiline records are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketry.operators.frames import create_local_dataframe
from basketry.operators.joins import broadcast_if_small
from basketry.sources.csv_records import has_open_quote, split_fields
from basketry.sources.scratch import materialize

# Matches a whole field. Text after the closing quote makes the record malformed, but does not move its boundary.
FIELD_EXTENT_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,\r]*+|[^",\r][^,\r]*+|)'
QUOTE_STATES = ("if_outside", "if_inside")
BEFORE_SPLIT = -1


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def lines_are_records(spark: SparkSession, path: str) -> bool:
    """Return whether every line is a well-formed record, so Spark's faster CSV parser would match `read_records`.

    Spark's parser skips whitespace-only lines and treats NUL as a comment marker or as padding.
    """
    line = col("value")
    is_whitespace_only = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    lines = spark.read.text(literal_path(path), recursiveFileLookup=True)
    return not lines.filter(
        has_open_quote(line) | is_whitespace_only | line.contains("\0")
    ).count()


def _ends_inside_quotes(text: Column) -> Column:
    return ~text.rlike(rf"\A{FIELD_EXTENT_PATTERN}(?:[,\r]{FIELD_EXTENT_PATTERN})*+\z")


def _trace_record_boundaries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and annotate them with record boundaries for each possible initial quote state of their split.

    `starts` is the id of the record's first line, and `goes_on` is whether the record continues on the next line.
    """

    def trace_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
            ):
                chunk, indices = batch[start:stop], np.arange(stop - start)
                if is_new_split := split_ids[start] != current_split:
                    current_split = split_ids[start]
                    states = [(BEFORE_SPLIT, False), (BEFORE_SPLIT, True)]
                line_ids, opens, stays_open = (
                    np.asarray(chunk[name])
                    for name in ("line_id", "opens", "stays_open")
                )
                # Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
                toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
                last_reset = np.maximum.accumulate(
                    np.where(opens == stays_open, indices, -1)
                )
                annotated = chunk.append_column(
                    "is_first", pa.array((indices == 0) & is_new_split)
                )
                for i, (record_start, in_quotes) in enumerate(states):
                    continues = (
                        np.where(
                            last_reset < 0,
                            in_quotes,
                            (opens ^ toggle_parity)[last_reset],
                        )
                        ^ toggle_parity
                    )
                    record_starts = np.maximum.accumulate(
                        np.where(
                            np.append(in_quotes, continues[:-1]), record_start, line_ids
                        )
                    )
                    boundaries = pa.StructArray.from_arrays(
                        [record_starts, continues], ["starts", "goes_on"]
                    )
                    annotated, states[i] = annotated.append_column(
                        QUOTE_STATES[i], boundaries
                    ), (record_starts[-1], continues[-1])
                yield annotated

    line = col("value")
    file = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    lines = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    ).select(
        file.alias("file"),
        offset.alias("offset"),
        xxhash64(file, offset).alias("split"),
        monotonically_increasing_id().alias("line_id"),
        line,
        (line.contains('"') & _ends_inside_quotes(line)).alias("opens"),
        (~line.contains('"') | _ends_inside_quotes(concat(lit('"'), line))).alias(
            "stays_open"
        ),
    )
    boundaries_ddl = ", ".join(
        f"{state} struct<starts: bigint, goes_on: boolean>" for state in QUOTE_STATES
    )
    return lines.mapInArrow(
        trace_batches,
        f"{lines.schema.toNullable().toDDL()}, is_first boolean, {boundaries_ddl}",
    )


def _find_open_records(
    annotated_lines: DataFrame,
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return (split id, record id) for splits that start mid-record, and the ids of records still open at EOF."""
    last_line = max_by(struct(*QUOTE_STATES), "line_id").alias("last")
    splits = sorted(
        annotated_lines.groupBy("file", "offset", "split").agg(last_line).collect()
    )
    continuations, unclosed_ids = [], []
    for _, file_splits in groupby(splits, lambda split: split.file):
        open_record_id = None
        for split in file_splits:
            if open_record_id is not None:
                continuations.append((split.split, open_record_id))
            record_start, continues = split.last[open_record_id is not None]
            open_record_id = (
                None
                if not continues
                else open_record_id if record_start == BEFORE_SPLIT else record_start
            )
        if open_record_id is not None:
            unclosed_ids.append(open_record_id)
    return continuations, unclosed_ids


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the paths recursively, returning `file`, `body`, `fields` and `is_header` for each non-empty record.

    A malformed record has an empty `fields` array. If a quote is never closed, every line from there on is
    returned as a malformed record.
    """
    annotated_lines = materialize(_trace_record_boundaries(spark, paths))
    continuations, unclosed_ids = _find_open_records(annotated_lines)
    continuations_df = broadcast_if_small(
        create_local_dataframe(spark, continuations, "split bigint, carried bigint"),
        len(continuations),
    )
    boundary = when(col("carried").isNull(), col("if_outside")).otherwise(
        col("if_inside")
    )
    record_id = coalesce(nullif(boundary["starts"], lit(BEFORE_SPLIT)), "carried")
    text = col("value")
    lines = annotated_lines.join(continuations_df, "split", "left").withColumns(
        {
            "record": record_id,
            "is_torn": record_id.isin(unclosed_ids),
            "is_header": col("is_first") & (col("offset") == 0),
        }
    )
    is_multiline = (boundary["goes_on"] | (col("record") != col("line_id"))) & ~col(
        "is_torn"
    )
    sorted_lines = sort_array(collect_list(struct("offset", "line_id", text)))["value"]
    multiline_records = lines.filter(is_multiline).groupBy("file", "record", "is_torn")
    multiline_records = multiline_records.agg(
        bool_or("is_header").alias("is_header"),
        array_join(sorted_lines, "\n").alias("value"),
    )

    split_on_cr = regexp_extract_all(
        concat(text, lit("\r")),
        lit(rf"({FIELD_EXTENT_PATTERN}(?:,{FIELD_EXTENT_PATTERN})*+)\r"),
    )
    bodies = when(text.contains("\r") & ~col("is_torn"), split_on_cr).otherwise(
        array(text)
    )
    return (
        multiline_records.union(
            lines.filter(~is_multiline).select(multiline_records.columns)
        )
        .select("*", posexplode(bodies).alias("place", "body"))
        .filter(col("body") != "")
        .select(
            "file",
            "body",
            when(col("is_torn"), array())
            .otherwise(split_fields(col("body")))
            .alias("fields"),
            (col("is_header") & (col("place") == 0)).alias("is_header"),
        )
    )
