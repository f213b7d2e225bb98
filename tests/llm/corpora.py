"""Small synthetic corpora and reference implementations of word tokenization."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry.operators.frames import create_local_dataframe

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "_work0",
    "_WORK1",
    "row_key",
    "row_no",
    "row",
    "salt",
    "node",
    "label",
    "kept",
    "count",
    "a.b",
]
CONFLICTING_COLUMN_NAMES += ["key", "text_hash", "is_hit", "_word", "_bits"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences. Different seeds produce almost no overlapping word n-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrstü", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )
    return " ".join(
        word + "." * (position % 9 == 8) for position, word in enumerate(words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "Word"),
    (905, generate_text(905, 60_000)),
    (906, "x" * 200_000),
    (907, "Ünïcode\N{NO-BREAK SPACE}İ \N{KELVIN SIGN} 😀\x00nul\x1fend"),
    (908, generate_text(908, 40)),
    (908, generate_text(908, 40)),
    (909, generate_text(909, 40)),
    (909, generate_text(910, 40)),
    (None, generate_text(911, 40)),
    (None, None),
    (-(2**63), generate_text(912, 40)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a string column for each conflicting column name."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def _lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _lowercase_ascii(text))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowercase_ascii(text))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty, and missing trailing columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))
