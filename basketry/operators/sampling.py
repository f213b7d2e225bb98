"""Deterministic hash-based sampling of keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from basketry.functions.keys import surrogate_key
from basketry.sources.scratch import materialize_with_metrics

HASH_SPACE_SIZE = 16**32


class KeySampler:
    """Seeded sampling without replacement from the distinct values of a column.

    Keys are ordered by the MD5 of '<seed>-<key>', so the sample is independent of row order and
    partitioning, and a larger sample contains every smaller one.
    """

    def __init__(self, df: DataFrame, key: str, seed: int):
        self.key = key
        keys = df.select(key).distinct()
        self.population = keys.count()
        self._tickets = keys.withColumn("ticket", surrogate_key(lit(seed), col(key)))

    def take(self, n: int) -> DataFrame:
        """Return exactly n keys. Raise ValueError if n is negative or exceeds the number of distinct keys.

        Hashes are uniformly distributed, so a filter keeps slightly more than the n lowest without a sort.
        Only the surplus, on the order of sqrt(n) rows, is then ranked to find the exact cutoff.
        """
        if not 0 <= n <= self.population:
            raise ValueError(
                f"cannot draw {n} of {self.population} distinct values of {self.key}"
            )
        key_hash = col("ticket")
        margin = 6 * math.isqrt(n) + 20
        while True:
            threshold = min(
                HASH_SPACE_SIZE - 1,
                HASH_SPACE_SIZE * (n + margin) // max(self.population, 1),
            )
            candidates, metrics = materialize_with_metrics(
                self._tickets.filter(key_hash <= f"{threshold:032x}"), size=count("*")
            )
            if metrics["size"] >= n:
                break
            margin *= 2
        if surplus := candidates.orderBy(key_hash.desc()).take(metrics["size"] - n):
            candidates = candidates.filter(key_hash < surplus[-1].ticket)
        return candidates.select(self.key)
