"""Declarative data-quality checks, evaluated in one pass per table.

A check names a kind and a column.  ``run_checks`` turns all checks of a
table into aggregate expressions and evaluates them in a single ``agg`` (one
scan, partial aggregation on the map side), then unpivots the one-row result
into one row per check.  Nothing is collected to the driver: the result is a
DataFrame that callers may show, store or inspect.

Semantics: only ``not_null`` fails on NULL.  ``positive`` fails values <= 0,
``non_negative`` values < 0, ``accepted_values`` non-NULL values outside the
list, ``unique`` counts non-NULL rows minus distinct non-NULL values.  A custom
check compares a scalar with an expected value; its ``violations`` is the
scalar itself when it counts failing rows, or 1/0 for a failed/passed test.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schema import CHECK_RESULT_SCHEMA


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``kind`` is not_null, unique, positive, non_negative, accepted_values or
    custom.  A custom check supplies either ``violations``, an aggregate
    expression giving the number of violations (0 means passed), or an
    additive pair: ``partial``, an aggregate whose values over parts of a
    table add up, and ``finish``, which turns the total into violations.

    Additive checks can be kept current per day of a day-partitioned table
    without rescanning the whole table (see ``quality.incremental``).
    """

    kind: str
    column: str | None = None
    values: tuple = ()
    name: str | None = None
    violations: Callable[[], Column] | None = field(default=None, compare=False)
    partial: Callable[[], Column] | None = field(default=None, compare=False)
    finish: Callable[[Column], Column] | None = field(default=None, compare=False)

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    @property
    def additive(self) -> bool:
        if self.kind == "unique":
            return False
        return self.kind != "custom" or self.partial is not None

    def partial_count(self) -> Column:
        """Aggregate over part of a table; parts add up to the whole."""
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "positive":
            return F.count_if(c <= 0)
        if self.kind == "non_negative":
            return F.count_if(c < 0)
        if self.kind == "accepted_values":
            return F.count_if(~c.isin(list(self.values)))
        if self.kind == "custom" and self.partial is not None:
            return self.partial()
        raise ValueError(f"check {self.check_name!r} is not additive")

    def from_total(self, total: Column) -> Column:
        """Violations from the summed partial counts."""
        return self.finish(total) if self.finish is not None else total

    def violation_count(self) -> Column:
        if self.kind == "unique":
            c = F.col(self.column)
            return F.count(c) - F.count_distinct(c)
        if self.kind == "custom" and self.partial is None:
            if self.violations is None:
                raise ValueError(f"custom check {self.name!r} needs a violations expression")
            return self.violations()
        return self.from_total(self.partial_count())


def not_null(column: str) -> Check:
    """Fails on every NULL."""
    return Check("not_null", column)


def unique(column: str) -> Check:
    """Fails on repeated non-NULL values (NULLs ignored)."""
    return Check("unique", column)


def positive(column: str) -> Check:
    """Fails on values <= 0; NULL passes."""
    return Check("positive", column)


def non_negative(column: str) -> Check:
    """Fails on values < 0; NULL passes."""
    return Check("non_negative", column)


def accepted_values(column: str, values) -> Check:
    """Fails on non-NULL values outside ``values`` (exact match)."""
    return Check("accepted_values", column, tuple(values))


def custom(name: str, violations: Callable[[], Column]) -> Check:
    """Custom check from an aggregate giving the number of violations."""
    return Check("custom", None, (), name, violations)


def custom_count(name: str, condition: Callable[[], Column]) -> Check:
    """Custom check whose violations are the rows meeting ``condition``."""
    return Check("custom", None, (), name, partial=lambda: F.count_if(condition()))


def row_count_above(name: str, minimum: int) -> Check:
    """Custom check: the table must have more than ``minimum`` rows
    (violations is 1 when it has not, else 0)."""
    return Check(
        "custom", None, (), name,
        partial=lambda: F.count(F.lit(1)),
        finish=lambda total: F.when(F.coalesce(total, F.lit(0)) > minimum, 0).otherwise(1),
    )


def run_checks(df: DataFrame, checks: list[Check], *, name_prefix: str = "") -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation.

    Returns ``check_name, column_name, violations, passed``, one row per check
    in declaration order.
    """
    if not checks:
        return df.sparkSession.createDataFrame([], CHECK_RESULT_SCHEMA)
    counts = df.agg(
        *[check.violation_count().cast("long").alias(f"v{i}") for i, check in enumerate(checks)]
    )
    return result_rows(counts, checks, [F.col(f"v{i}") for i in range(len(checks))], name_prefix)


def result_rows(one_row: DataFrame, checks: list[Check], violations: list[Column],
                name_prefix: str = "") -> DataFrame:
    """Unpivot a one-row frame into ``check_name, column_name, violations,
    passed``, one row per check in declaration order."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f"{name_prefix}{check.check_name}").alias("check_name"),
                F.lit(check.column).cast("string").alias("column_name"),
                F.coalesce(v, F.lit(0)).cast("long").alias("violations"),
            )
            for check, v in zip(checks, violations)
        ]
    )
    return one_row.select(F.inline(rows)).select(
        "check_name", "column_name", "violations", (F.col("violations") == 0).alias("passed")
    )


def with_table_name(results: DataFrame, table: str) -> DataFrame:
    """Prefix check results with the table they cover."""
    return results.select(F.lit(table).alias("table_name"), "*")


def failed(results: DataFrame) -> DataFrame:
    """Only the checks that did not pass."""
    return results.where(~F.col("passed"))
