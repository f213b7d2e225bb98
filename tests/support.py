"""Helpers for writing input tables and comparing results."""

import csv
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from basketry.sources.schemas import RAW_TABLES, SCHEMAS


def write_parquet(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to a Parquet file. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_parquet(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_csv_folder(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the given raw tables as plain CSV files, without Spark."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for raw_table in RAW_TABLES:
        if raw_table.name in tables:
            with open(
                output_dir / raw_table.file_name, "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, lineterminator="\n").writerows(
                    [raw_table.schema.names, *tables[raw_table.name]]
                )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_table_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sort_rows(row.values() for row in table.select(sort_columns).to_pylist())
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
