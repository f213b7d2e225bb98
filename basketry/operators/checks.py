"""Declarative data quality checks. Each can list its violations, and checks run together share scans and shuffles."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, stack, when

from basketry.operators.frames import create_local_dataframe, union_all
from basketry.operators.grouping import (
    aggregate_by_key,
    find_duplicate_keys,
    estimate_task_count,
)
from basketry.operators.joins import lookup_join
from basketry.operators.steps import run_concurrently
from basketry.sources.scratch import materialize_with_metrics

Models = Mapping[str, DataFrame]


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"))


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for a column of a model. It passes if there are no violations."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure."""

    def offenders(self, models: Models) -> DataFrame:
        """Return each distinct failing key or value, followed by its failing row count in `n_records`."""
        return self.violations(models)


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.offends())

    def offenders(self, models: Models) -> DataFrame:
        """Count the failing rows by the model's first column, which serves as the row identifier."""
        return _count_by(self.violations(models), models[self.model].columns[0])


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Fails once per row in which the column is null."""

    name = "not_null"

    def offends(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Fails once per row whose value is out of range. Nulls pass."""

    name = "accepted_range"
    low: float
    high: float
    inclusive: bool = True

    def offends(self) -> Column:
        value = col(self.column)
        if self.inclusive:
            return (value < self.low) | (value > self.high)
        return (value <= self.low) | (value >= self.high)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Fails once per distinct value not in `values`, with its row count in `n_records`. Nulls pass."""

    name = "accepted_values"
    values: Sequence

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def violations(self, models: Models) -> DataFrame:
        return _count_by(super().violations(models), self.column)

    def offenders(self, models: Models) -> DataFrame:
        return self.violations(models)


@dataclass(frozen=True)
class KeyCheck(Check):
    """A check that compares rows by key, either within a model or against a parent model."""

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def owner(self) -> tuple[str, tuple[str, ...]]:
        """The model and columns that define the key."""
        return self.model, self.key_columns

    @abstractmethod
    def failures(
        self, key: Column, row_count: Column, owner_row_count: Column
    ) -> Column:
        """Return the failure count for a key, given its row counts in this model and in the owner model."""


@dataclass(frozen=True)
class UniqueCombination(KeyCheck):
    """Fails once per duplicate combination of the comma-separated columns, with its row count in `n_records`.

    Nulls compare as equal.
    """

    name = "unique_combination"

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(self.column.split(","))

    def violations(self, models: Models) -> DataFrame:
        return find_duplicate_keys(models[self.model].select(*self.key_columns))

    def failures(
        self, key: Column, row_count: Column, owner_row_count: Column
    ) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class Unique(UniqueCombination):
    """Fails once per duplicate value, with its row count in `n_records`. Nulls pass."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        return super().violations(models).filter(col(self.column).isNotNull())

    def failures(
        self, key: Column, row_count: Column, owner_row_count: Column
    ) -> Column:
        return (key.isNotNull() & (row_count > 1)).cast("bigint")


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Fails once per row whose foreign key is missing from the parent model. Nulls pass if `allow_null` is set."""

    name = "relationships"
    parent: str
    parent_column: str | None = None
    allow_null: bool = True

    @property
    def owner(self) -> tuple[str, tuple[str, ...]]:
        return self.parent, (self.parent_column or self.column,)

    def violations(self, models: Models) -> DataFrame:
        """Return orphaned rows by finding the distinct missing keys and joining them back to the child rows."""
        child_df = models[self.model]
        foreign_key = col(self.column)
        missing_keys = self.offenders(models).select(
            foreign_key, lit(True).alias("_missing")
        )
        flagged_df = lookup_join(
            child_df.filter(self._needs_parent(foreign_key)),
            missing_keys,
            [self.column],
        )
        return flagged_df.filter(col("_missing") | foreign_key.isNull()).select(
            *child_df.columns
        )

    def offenders(self, models: Models) -> DataFrame:
        key_counts = _count_by(
            models[self.model].filter(self._needs_parent(col(self.column))), self.column
        )
        parent_keys = (
            models[self.parent]
            .select(col(self.parent_column or self.column).alias("_parent"))
            .distinct()
        )
        return key_counts.join(
            parent_keys, col(self.column) == col("_parent"), "left_anti"
        )

    def failures(
        self, key: Column, row_count: Column, owner_row_count: Column
    ) -> Column:
        return when(
            self._needs_parent(key) & (key.isNull() | (owner_row_count == 0)), row_count
        ).otherwise(0)

    def _needs_parent(self, key: Column) -> Column:
        return key.isNotNull() if self.allow_null else lit(True)


class ChecksFailedError(ValueError):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class CheckReport:
    """The failure count of each check in a suite. `repeats` holds the duplicate keys materialized during the run."""

    results: list[tuple[Check, int]]
    repeats: Mapping[Check, DataFrame] = field(default_factory=dict, compare=False)

    @property
    def passed(self) -> bool:
        return not any(failures for _, failures in self.results)

    def raise_if_failed(self) -> None:
        failed = [
            f"{check.model}.{check.column} {check.name}: {n}"
            for check, n in self.results
            if n
        ]
        if failed:
            raise ChecksFailedError(
                f"{len(failed)} of {len(self.results)} checks failed: {'; '.join(failed)}"
            )

    def offenders(self, spark: SparkSession, models: Models) -> DataFrame:
        """Return the distinct failing keys or values of each failed check as strings, with their row counts."""

        def format_offenders(check: Check) -> DataFrame:
            offenders_df = (
                self.repeats[check]
                if check in self.repeats
                else check.offenders(models)
            )
            key_parts = [col(name).cast("string") for name in offenders_df.columns[:-1]]
            offender = (
                concat_ws(",", *key_parts) if len(key_parts) > 1 else key_parts[0]
            )
            labels = map(lit, (check.model, check.name, check.column))
            return offenders_df.select(*labels, offender, "n_records").toDF(
                *empty_df.columns
            )

        empty_df = create_local_dataframe(
            spark,
            [],
            "model string, check_name string, column_name string, offender string, n_records bigint",
        )
        return union_all(
            [
                empty_df,
                *(
                    format_offenders(check)
                    for check, failures in self.results
                    if failures
                ),
            ]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark,
            [
                (check.model, check.name, check.column, n, n == 0)
                for check, n in self.results
            ],
            "model string, check_name string, column_name string, failures bigint, passed boolean",
        )


def run_checks(models: Models, checks: Sequence[Check]) -> CheckReport:
    """Run the checks and report the failure count of each.

    A model's value checks share one scan. Its null checks share another, which Parquet statistics can
    mostly answer without reading rows. All checks on the same key share one shuffle of partial counts or bundled
    keys, which needs no join and is unaffected by skew. A key that is only checked for uniqueness has about as many
    values as its table has rows, so its duplicates are found separately and materialized for `CheckReport.offenders`.
    """
    row_check_groups = defaultdict(dict)
    key_check_groups = defaultdict(dict)
    for check_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_check_groups[check.model, isinstance(check, NotNull)][check_id] = check
        else:
            key_check_groups[check.owner][check_id] = check
    failure_dfs, uniqueness_checks = [], {}
    for owner, group in key_check_groups.items():
        if all(isinstance(check, UniqueCombination) for check in group.values()):
            uniqueness_checks |= group
        else:
            failure_dfs.append(_count_key_failures(models, owner, group))
    if row_check_groups:
        failure_dfs.append(
            _count_row_failures(
                union_all(
                    _find_row_violations(models[model], group)
                    for (model, _), group in row_check_groups.items()
                )
            )
        )
    failure_counts, duplicates = {}, {}

    def collect_failure_counts() -> None:
        failure_counts.update(
            union_all(failure_dfs).groupBy("number").sum("failures").collect()
            if failure_dfs
            else []
        )

    def find_duplicates(check_id: int, check: Check) -> None:
        duplicates[check], metrics = materialize_with_metrics(
            check.violations(models), n=count("*")
        )
        failure_counts[check_id] = metrics["n"]

    if checks:
        steps = [
            collect_failure_counts,
            *(partial(find_duplicates, *item) for item in uniqueness_checks.items()),
        ]
        run_concurrently(models[checks[0].model].sparkSession, steps)
    return CheckReport(
        [
            (check, failure_counts.get(check_id, 0))
            for check_id, check in enumerate(checks)
        ],
        duplicates,
    )


def _find_row_violations(df: DataFrame, checks: Mapping[int, RowCheck]) -> DataFrame:
    """Return a (number, value) row for each input row and check it violates. Only `AcceptedValues` sets a value."""
    null_value = lit(None).cast("string")
    conditions, stack_args = [], []
    for check_id, check in checks.items():
        conditions.append(check.offends())
        value = (
            col(check.column).cast("string")
            if isinstance(check, AcceptedValues)
            else null_value
        )
        stack_args += [when(conditions[-1], check_id), value]
    return df.filter(reduce(or_, conditions)).select(
        stack(lit(len(checks)), *stack_args).alias("number", "value")
    )


def _count_row_failures(violations: DataFrame) -> DataFrame:
    """Return (number, failures) rows. Violations with a value count once per distinct value, others once per row."""
    violation_counts = (
        violations.filter(col("number").isNotNull()).groupBy("number", "value").count()
    )
    failures = when(col("value").isNull(), col("count")).otherwise(1)
    return violation_counts.select("number", failures.alias("failures"))


def _count_key_failures(
    models: Models, owner: tuple, checks: Mapping[int, KeyCheck]
) -> DataFrame:
    """Return (number, failures) rows based on each key's row counts in the owner model and the referencing models."""
    sources = list(
        dict.fromkeys(
            [owner, *((check.model, check.key_columns) for check in checks.values())]
        )
    )
    key_columns = [f"key_{position}" for position in range(len(owner[1]))]
    keys_df = union_all(
        models[model].select(*columns, lit(index)).toDF(*key_columns, "holder")
        for index, (model, columns) in enumerate(sources)
    )

    def count_by_source(df: DataFrame, grain: Sequence[str]) -> DataFrame:
        return df.groupBy(*grain).agg(
            *(
                count_if(col("holder") == index).alias(f"rows_{index}")
                for index in range(len(sources))
            )
        )

    has_many_keys = estimate_task_count(models[owner[0]]) > 1
    counts_df = (
        aggregate_by_key(keys_df, key_columns, count_by_source)
        if has_many_keys
        else count_by_source(keys_df, key_columns)
    )
    row_counts = {source: col(f"rows_{index}") for index, source in enumerate(sources)}
    failures = {
        check_id: check.failures(
            col(key_columns[0]),
            row_counts[check.model, check.key_columns],
            row_counts[owner],
        )
        for check_id, check in checks.items()
    }
    stack_args = (arg for check_id, n in failures.items() for arg in (lit(check_id), n))
    failing_df = counts_df.filter(reduce(or_, (n > 0 for n in failures.values())))
    return failing_df.select(
        stack(lit(len(checks)), *stack_args).alias("number", "failures")
    )
