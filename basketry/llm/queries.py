"""Queries that apply the operators to the `documents`, `labels` and `benchmark` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from basketry.llm.boosting import BoostedTrees
from basketry.llm.bottom_k import SimilarityConfig
from basketry.llm.decontamination import Decontaminator
from basketry.llm.exact_dedup import DigestIndex
from basketry.llm.language_model import (
    fit_language_model,
    score_documents,
    count_block_words,
)
from basketry.llm.license_templates import LICENSE_NAME_TEMPLATES, NOTICE_TEMPLATES
from basketry.llm.licenses import scan_licenses
from basketry.llm.near_dedup import find_near_duplicates
from basketry.llm.packing import build_packed_pieces
from basketry.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_classifier,
    quality_score,
)
from basketry.llm.sharding import assign_shards, rendezvous_shard
from basketry.llm.tokens import Tokenizer

N_SHARDS = 8
NEAR_DUPLICATE_CONFIG = SimilarityConfig(width=3, threshold=0.85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluating a classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_on_training_labels(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the documents in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight equally weighted shards, and its shard with nine.

    `size` is the text's byte length plus a terminator. `law` records that the shard depends only on the key.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(
        read_table(spark, data_dir, "documents"), "doc_id", [1] * N_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(col("doc_id"), [1] * (N_SHARDS + 1)).alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages, a summary of matched items and a contamination flag."""
    annotated = Decontaminator(read_table(spark, data_dir, "benchmark")).mark(
        read_table(spark, data_dir, "documents")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    ).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(col("text"), fit_on_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and best match score. The base columns cover explicit license names only."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"),
        LICENSE_NAME_TEMPLATES + NOTICE_TEMPLATES,
    )
    matches = col("matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(LICENSE_NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        _join_distinct_labels(name_matches["label"]).alias("base_labels"),
        _join_distinct_labels(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add all documents to a digest index (a new one by default) and return the canonical document for each."""
    return (
        DigestIndex(spark, index_dir)
        .admit(read_table(spark, data_dir, "documents"))
        .drop("row_key")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's placement in packed 2,048-token sequences, none of which repeats a source or a text."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), Tokenizer(spark, rank_file)
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each document's words are predicted from context, using a model trained on all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_counts = count_block_words(docs)
    return score_documents(
        docs, fit_language_model(docs, tallies=word_counts), word_counts
    ).drop("text")
