"""Data quality checks that never drop rows: rules quarantine failures, expectations count them."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

REASON_COLUMN = "_dq_reason"
REJECTED_AT_COLUMN = "_rejected_at"
ACCEPTED = "accepted"

# Maps each failure reason to its failure condition, in evaluation order.
Rules = Mapping[str, Column]


class RoutedRows(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def first_failure_reason(rules: Rules) -> Column:
    """Return the reason for the first rule a row fails, or null if it passes them all."""
    (reason, condition), *remaining_rules = rules.items()
    case_expr = when(condition, reason)
    for reason, condition in remaining_rules:
        case_expr = case_expr.when(condition, reason)
    return case_expr


def with_failure_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Add each row's first failure reason as `_dq_reason`."""
    return df.withColumn(REASON_COLUMN, first_failure_reason(rules))


def accepted(labelled_df: DataFrame) -> DataFrame:
    """Return the rows with no failure reason, dropping the reason column."""
    return labelled_df.where(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def rejected(labelled_df: DataFrame) -> DataFrame:
    """Return the rows with a failure reason, adding the current timestamp as `_rejected_at`."""
    return labelled_df.where(col(REASON_COLUMN).isNotNull()).withColumn(
        REJECTED_AT_COLUMN, current_timestamp()
    )


def route_by_rules(df: DataFrame, rules: Rules) -> RoutedRows:
    """Split rows into accepted and rejected. To chain stages, route the accepted rows again."""
    labelled_df = with_failure_reason(df, rules)
    return RoutedRows(accepted(labelled_df), rejected(labelled_df))


def evaluate_expectations(
    df: DataFrame, expectations: Mapping[str, Column]
) -> DataFrame:
    """Return one row per expectation with its passed, failed and unknown (null) row counts."""
    return build_expectation_report(
        df, expectations, count("*"), expectation_counts(expectations)
    )


def expectation_counts(expectations: Mapping[str, Column]) -> dict[str, Column]:
    """Build the `<name>_passed` and `<name>_failed` measures, which are additive across groups."""
    return {
        f"{name}_{outcome}": count_if(condition)
        for name, predicate in expectations.items()
        for outcome, condition in (("passed", predicate), ("failed", ~predicate))
    }


def build_expectation_report(
    df: DataFrame, names: Iterable[str], total: Column, counts: Mapping[str, Column]
) -> DataFrame:
    """Build the `evaluate_expectations` report from `total` and `expectation_counts` aggregates."""
    reports = [
        struct(
            lit(name).alias("expectation"),
            counts[f"{name}_passed"].alias("passed_rows"),
            counts[f"{name}_failed"].alias("failed_rows"),
            (total - counts[f"{name}_passed"] - counts[f"{name}_failed"]).alias(
                "unknown_rows"
            ),
            total.alias("written_rows"),
        )
        for name in names
    ]
    return df.agg(array(*reports).alias("reports")).select(inline("reports"))
