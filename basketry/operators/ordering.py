"""Skew-tolerant window functions: row numbers, running sums and lag values for groups of any size.

A Spark window sorts each group in one task, which stalls on skew such as a guest account with a third of all orders.
`plan_ordering` measures the group sizes first and picks slice boundaries for the oversized ones. Windows then run
per slice, and one summary row per slice propagates counts, sums and last values across the boundaries. The
boundaries only affect load balancing: the result is exact wherever they fall.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

# A group is sliced once it exceeds MIN_SLICES slices. Slices grow beyond SLICE_ROWS to stay within MAX_SLICES.
SLICE_ROWS = 5_000
MIN_SLICES = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class SlicePlan:
    """A predicate for rows in oversized groups, their numeric sort `position`, and the slice boundaries (`cuts`)."""

    is_oversized: Column
    position: Column
    cuts: list[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a `_slice` index that is non-decreasing in each group's sort order, and 0 for regular-sized groups."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits,
            inputCol="_position",
            outputCol="_bucket",
            handleInvalid="keep",
        )
        return bucketizer.transform(df.withColumn("_position", self.position)).select(
            *df.columns,
            when(self.is_oversized, col("_bucket").cast("int"))
            .otherwise(0)
            .alias("_slice"),
        )


@dataclass(frozen=True)
class OrderingPlan:
    """A window partitioned by `key` (a single group if it is None) and sorted by the `order` columns."""

    key: str | None
    order: tuple[str, ...]
    slicing: SlicePlan | None = None

    def scan(
        self,
        df: DataFrame,
        *,
        within: Sequence[str] = (),
        place: str = "place",
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        first: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window function columns, computed over each group in sort order.

        `place` names the 1-based row number column. The mappings define further columns: `running` for cumulative
        sums including the current row, `totals` for group sums, `previous` for lag values, and `first` for
        values from the group's first row. `within` lists additional partition columns. Keys, order columns
        and values must not be null, and the order columns must uniquely identify each row within its group.
        """
        running, totals, previous, first = (
            running or {},
            totals or {},
            previous or {},
            first or {},
        )
        group_columns = [self.key, *within] if self.key else list(within)

        def add_window_columns(
            input_df: DataFrame, partition_columns: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_columns).orderBy(*self.order)
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return input_df.select(
                "*",
                row_number().over(window).cast("bigint").alias(place),
                *(
                    F.sum(value).over(running_window).alias(name)
                    for name, value in running.items()
                ),
                *(
                    F.sum(value).over(full_window).alias(name)
                    for name, value in totals.items()
                ),
                *(
                    lag(value).over(window).alias(name)
                    for name, value in previous.items()
                ),
                *(
                    F.first(value).over(running_window).alias(name)
                    for name, value in first.items()
                ),
            )

        if self.slicing is None:
            return add_window_columns(df, group_columns)

        sliced_df = self.slicing.apply(df)
        slice_columns = [*group_columns, "_slice"]
        cumulative = {place: lit(1), **running}
        summaries_df = (
            sliced_df.filter(self.slicing.is_oversized)
            .groupBy(*slice_columns)
            .agg(
                *(
                    F.sum(value).alias(name)
                    for name, value in {**cumulative, **totals}.items()
                ),
                *(
                    max_by(value, struct(*self.order)).alias(name)
                    for name, value in previous.items()
                ),
                *(
                    min_by(value, struct(*self.order)).alias(name)
                    for name, value in first.items()
                ),
            )
        )
        slice_window = Window.partitionBy(*group_columns).orderBy("_slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carryover_expr = struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in cumulative),
            *(F.sum(name).over(all_slices).alias(name) for name in totals),
            *(lag(name).over(slice_window).alias(name) for name in previous),
            *(F.first(name).over(all_slices).alias(name) for name in first),
        )
        carryover = col("_carried")
        is_slice_start = col(place) == 1
        adjusted_columns = {
            **{
                name: coalesce(col(name) + carryover[name], name) for name in cumulative
            },
            **{name: coalesce(carryover[name], name) for name in (*totals, *first)},
            **{
                name: when(is_slice_start, carryover[name]).otherwise(col(name))
                for name in previous
            },
        }
        return (
            add_window_columns(sliced_df, slice_columns)
            .join(
                summaries_df.select(*slice_columns, carryover_expr.alias("_carried")),
                slice_columns,
                "left",
            )
            .withColumns(adjusted_columns)
            .select(*df.columns, *cumulative, *totals, *previous, *first)
        )


def plan_ordering(
    df: DataFrame, key: str | None, order_by: Sequence[str]
) -> OrderingPlan:
    """Measure the group sizes in `df` and choose slice boundaries for groups that are too large for one task.

    `order_by` is one numeric column, or an integer column and a numeric tie-breaker. This evaluates `df`,
    so it should be a table scan or already materialized. The data collected to the driver is bounded by
    MAX_SLICES times SAMPLES_PER_SLICE values, regardless of the input size.
    """
    plan = OrderingPlan(key, tuple(order_by))
    group_size = col("_rows")
    tie_breaker = col(order_by[-1]).cast("double")
    group_stats_df = df.groupBy(*([key] if key else [])).agg(
        count("*").alias("_rows"),
        F.min(tie_breaker).alias("_low"),
        F.max(tie_breaker).alias("_high"),
    )
    oversized_groups = (
        group_stats_df.filter(group_size > MIN_SLICES * SLICE_ROWS)
        .orderBy(group_size.desc())
        .take(MAX_SLICES)
    )
    if not oversized_groups:
        return plan

    is_oversized = (
        col(key).isin([group[key] for group in oversized_groups]) if key else lit(True)
    )
    position = col(order_by[0]).cast("double")
    if len(order_by) > 1:
        # The scaled tie-breaker adds at most 0.5, so it never moves a row past the next integer.
        low = min(group["_low"] for group in oversized_groups)
        high = max(group["_high"] for group in oversized_groups)
        position += (tie_breaker - low) / (2 * (high - low) + 1)
    slice_rows = max(
        SLICE_ROWS, sum(group["_rows"] for group in oversized_groups) / MAX_SLICES
    )
    sample_df = (
        df.filter(is_oversized)
        .select(position)
        .sample(min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0)
    )
    positions = sorted(
        value for (value,) in sample_df.collect() if math.isfinite(value)
    )
    bounds = sorted(set(positions[SAMPLES_PER_SLICE // 2 :: SAMPLES_PER_SLICE]))
    return (
        replace(plan, slicing=SlicePlan(is_oversized, position, bounds))
        if bounds
        else plan
    )


def histogram_median(
    histogram: DataFrame, key: str, value_column: str, weight_column: str
) -> DataFrame:
    """Compute the exact `median` per key from a materialized histogram with one row per key and value.

    The median of an even number of values is the mean of the middle two.
    """
    cumulative_df = plan_ordering(histogram, key, [value_column]).scan(
        histogram,
        running={"_through": col(weight_column)},
        totals={"_all": col(weight_column)},
    )
    cumulative_weight = col("_through")
    total_weight = col("_all")
    is_median_bin = (2 * cumulative_weight >= total_weight) & (
        2 * (cumulative_weight - col(weight_column)) <= total_weight
    )
    return (
        cumulative_df.filter(is_median_bin)
        .groupBy(key)
        .agg(avg(value_column).alias("median"))
    )
