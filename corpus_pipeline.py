"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
The first four stages filter rows and preserve all input columns, regardless of name. Null text is treated as
empty, rows with null or duplicate IDs are evaluated by their text, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontamination import Decontaminator
from basketry.llm.exact_dedup import drop_exact_duplicates
from basketry.llm.near_dedup import drop_near_duplicates
from basketry.llm.packing import build_packed_pieces, build_packed_sequences
from basketry.llm.quality import drop_low_quality
from basketry.llm.queries import fit_on_training_labels, read_table
from basketry.llm.stages import run_stages, read_stage_result, count_stage_rows
from basketry.llm.tokens import Tokenizer
from basketry.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. Keep all if no labels are usable."""
    return drop_low_quality(docs, fit_on_training_labels(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest ID in each group."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per cluster (0.8 similarity threshold, five-word shingles). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 2,048 tokens with no repeated source. Return one row per piece."""
    return build_packed_pieces(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result as Parquet.

    Results are stored in `work_dir` so an interrupted run can resume. If omitted, the shared scratch directory is used.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def read_training_sequences(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the token IDs of each sequence in the packing plan of the completed run in `work_dir`."""
    docs, packing_plan = (
        read_stage_result(spark, work_dir, name) for name, _ in STAGES[-2:]
    )
    return build_packed_sequences(docs, packing_plan, Tokenizer(spark))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="folder that keeps each stage's result; a stopped run resumes",
    )
    parser.add_argument(
        "--sequences", help="new folder for the token ids of the packed sequences"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.work)
    for name, n_rows in count_stage_rows(spark, STAGES, args.work).items():
        print(f"{name:24}{n_rows:>16,} rows")
    if args.sequences:
        read_training_sequences(spark, args.work).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
