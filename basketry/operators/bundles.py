"""Repartition large numbers of narrow rows with a fraction of the usual shuffle size.

A shuffled row takes eight bytes per value plus twelve bytes of overhead, and compresses poorly. Rows with the same
target partition are therefore packed into a bundle: a single row with an array of small integer codes per column.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, get, inline, transform
from pyspark.sql.types import LongType, StructField, StructType

TASK_COLUMN = "_task"

# Approximate number of rows a map task buffers before flushing, and maximum number of rows per bundle.
HELD_ROWS = 1_000_000
BUNDLE_ROWS = 32_768

CODE_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}


def _bundle_field_type(field: StructField) -> str:
    """Return the DDL type of an encoded column.

    `base` plus a code is the value itself for a bigint, and an index into the `values` dictionary for other types.
    """
    code_fields = ", ".join(f"{name}_codes array<{name}>" for name in CODE_TYPES)
    return f"struct<values array<{field.dataType.simpleString()}>, base bigint, {code_fields}>"


def _pack_bundles(df: DataFrame) -> DataFrame:
    """Pack rows into bundles, each sorted by the first column. The last column must be `TASK_COLUMN`."""

    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)

    def encode_column(column: pa.Array) -> pa.Array:
        integers, dictionary = column, column[:0]
        if column.type != pa.int64():
            encoded = column.dictionary_encode()
            integers, dictionary = encoded.indices, encoded.dictionary
        low, high = (bound or 0 for bound in pc.min_max(integers).as_py().values())
        narrowest_type = next(
            dtype for dtype in CODE_TYPES.values() if high - low < 1 << dtype.bit_width
        )
        base = pa.array(np.array([(low + high + 1) // 2], np.int64))
        codes = wrap_in_list(pc.subtract(integers, base[0]).cast(narrowest_type))
        code_arrays = [
            codes if dtype == narrowest_type else pa.nulls(1, pa.list_(dtype))
            for dtype in CODE_TYPES.values()
        ]
        field_names = ["values", "base", *(f"{name}_codes" for name in CODE_TYPES)]
        return pa.StructArray.from_arrays(
            [wrap_in_list(dictionary), base, *code_arrays], field_names
        )

    def build_bundles(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *columns, task_ids = (
            pa.concat_batches(buffer)
            .sort_by(column_names[0])
            .sort_by(TASK_COLUMN)
            .columns
        )
        task_ends = np.flatnonzero(np.diff(task_ids.to_numpy(), append=-1)) + 1
        for task_start, task_end in pairwise([0, *task_ends.tolist()]):
            for start, stop in pairwise(
                [*range(task_start, task_end, BUNDLE_ROWS), task_end]
            ):
                encoded_columns = [
                    encode_column(column[start:stop]) for column in columns
                ]
                yield pa.record_batch(
                    [*encoded_columns, task_ids[start : start + 1]], column_names
                )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= HELD_ROWS:
                yield from build_bundles(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from build_bundles(buffer)

    column_names = df.columns
    fields_ddl = ", ".join(
        f"`{field.name}` {_bundle_field_type(field)}" for field in df.schema[:-1]
    )
    return df.mapInArrow(bundle_partition, f"{fields_ddl}, {TASK_COLUMN} int")


def _unpack_bundles(bundles: DataFrame, schema: StructType) -> DataFrame:
    """Decode bundles into rows. Bigint bases are added after exploding, where Spark can codegen the addition."""

    def to_array_column(field: StructField) -> Column:
        encoded = col(field.name)
        codes = coalesce(*(encoded[f"{name}_codes"] for name in CODE_TYPES))
        if field.name in base_columns:
            return codes
        return transform(
            codes,
            lambda code: get(encoded["values"], (code + encoded["base"]).cast("int")),
        )

    base_columns = {
        field.name: f"_base_{field.name}"
        for field in schema
        if field.dataType == LongType()
    }
    arrays_df = bundles.select(
        TASK_COLUMN,
        *(col(name)["base"].alias(base) for name, base in base_columns.items()),
        *(to_array_column(field).alias(field.name) for field in schema),
    )
    exploded_df = arrays_df.select(
        TASK_COLUMN, *base_columns.values(), inline(arrays_zip(*schema.names))
    )
    return exploded_df.withColumns(
        {name: col(name) + col(base) for name, base in base_columns.items()}
    )


def repartition_by_task(df: DataFrame, n_tasks: int, key: str) -> DataFrame:
    """Repartition rows of primitive values by the zero-based partition id in `TASK_COLUMN`.

    Bundles are sorted by `key` to improve compression. Downstream joins, aggregations and windows with `TASK_COLUMN`
    among their keys need no further shuffle. Later filters and projections are not pushed down to the scan, so apply
    them first.
    """
    input_df = df.select(
        key,
        *df.drop(key, TASK_COLUMN).columns,
        col(TASK_COLUMN).cast("int").alias(TASK_COLUMN),
    )
    return _unpack_bundles(
        _pack_bundles(input_df).repartitionById(n_tasks, TASK_COLUMN),
        input_df.schema[:-1],
    ).select(*df.columns)
