"""Model evaluation metrics and comparison against baselines."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, floor, posexplode

from basketry.operators.frames import create_local_dataframe
from basketry.sources.warehouse import Warehouse

SCORE_BINS = 10_000

log = logging.getLogger(__name__)


def compute_roc_aucs(
    df: DataFrame, label_column: str, *scores: Column, n_bins: int = SCORE_BINS
) -> list[float | None]:
    """Compute the ROC AUC of each score in one pass. Scores range from 0 to 1, and those in the same bin are ties."""
    bins = posexplode(array(*(floor(score * n_bins) for score in scores))).alias(
        "score", "bin"
    )
    histograms = (
        df.select(label_column, bins)
        .groupBy("score", "bin")
        .agg(F.sum(label_column), count("*"))
        .collect()
    )
    aucs = []
    for score_index in range(len(scores)):
        u_statistic = positives = negatives = 0
        for _, _, bin_positives, bin_count in sorted(
            row for row in histograms if row.score == score_index
        ):
            u_statistic += bin_positives * (negatives + (bin_count - bin_positives) / 2)
            positives = positives + bin_positives
            negatives = negatives + bin_count - bin_positives
        aucs.append(
            u_statistic / (positives * negatives) if positives and negatives else None
        )
    return aucs


def warn_if_max_iter_reached(algorithm: str, n_iter: int, max_iter: int) -> None:
    if n_iter >= max_iter:
        log.warning(
            "%s used all its %d passes and may not have converged", algorithm, max_iter
        )


def report_metrics(
    warehouse: Warehouse, job_name: str, metrics: Mapping[str, tuple]
) -> None:
    """Log each metric's (model, baseline) values, and write them to the `<job_name>_quality` table."""
    for metric, (model_value, baseline_value) in metrics.items():
        log.info(
            "%s: %s is %s against a baseline of %s",
            job_name,
            metric,
            model_value,
            baseline_value,
        )
    rows = [(metric, *values) for metric, values in metrics.items()]
    report = create_local_dataframe(
        warehouse.spark, rows, "measure string, model double, baseline double"
    )
    warehouse.store(f"{job_name}_quality", report)
