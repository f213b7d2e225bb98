"""Document quality classifier: boosted trees over text statistics, trained on labelled documents and applied to all."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, xxhash64

from basketry.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from basketry.llm.model_files import load_arrays, save_arrays
from basketry.llm.rows import limit_arrow_batch_size
from basketry.llm.statistics import statistics_matrix, text_statistics
from basketry.operators.joins import broadcast_if_small
from basketry.sources.scratch import materialize_with_metrics

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.5
SAMPLE_HASH_RANGE = 1 << 62


def _bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows by hash. The rows and their order are independent of partitioning."""
    distinct_df, metrics = materialize_with_metrics(df.distinct(), n=count("*"))
    hash_fraction = (
        pmod(xxhash64(*df.columns), lit(SAMPLE_HASH_RANGE)) / SAMPLE_HASH_RANGE
    )
    return (
        distinct_df.filter(hash_fraction * metrics["n"] <= 2 * limit)
        .orderBy(hash_fraction)
        .limit(limit)
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams | None = None,
) -> BoostedTrees:
    """Train a binary classifier on (doc_id, quality) labels of 0 or 1, using at most `max_training_rows` documents.

    The only features are text statistics. Labels with a null id or quality, or with no matching document, are
    dropped. Duplicate rows count once, and conflicting labels both count. With no labels, every score is 0.5.
    """

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics_matrix(texts)), pa.list_(pa.float32()))

    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    sampled_labels = broadcast_if_small(
        _bounded_sample(valid_labels, max_training_rows), max_training_rows
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.select(
        "doc_id", "good", extract_features("text").alias("statistics")
    )
    sample = _bounded_sample(examples, max_training_rows).toArrow()
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(text_statistics([])))
    )
    return fit_boosted_trees(
        features, np.array(sample["good"], float), params or BoostingParams()
    )


def save_classifier(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save a fitted classifier to a new directory, so that later crawls can be scored with the same model."""
    save_arrays(spark, path, **asdict(model))


def load_classifier(spark: SparkSession, path: str) -> BoostedTrees:
    arrays = load_arrays(spark, path)
    return BoostedTrees(float(arrays.pop("prior")), **arrays)


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Return the probability that the full text is high quality. A null text is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics_matrix(texts)))

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. Each row is scored independently, regardless of id."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(col("text"), model) >= min_score)
