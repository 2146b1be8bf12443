"""Declarative data-quality checks and the suites each table declares."""

from farebox.quality.checks import (
    Check,
    accepted_values,
    custom,
    failed,
    non_negative,
    not_null,
    positive,
    row_count_above,
    run_checks,
    unique,
    with_table_name,
)

__all__ = [
    "Check",
    "accepted_values",
    "custom",
    "failed",
    "non_negative",
    "not_null",
    "positive",
    "row_count_above",
    "run_checks",
    "unique",
    "with_table_name",
]
