"""Schema normalization and validation for contractor work order reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, trim

from sluiceway.functions.dates import parse_date
from sluiceway.functions.numbers import sole_amount, undecorated_number
from sluiceway.operators.joins import union_all
from sluiceway.operators.quality import with_failure_reason
from sluiceway.operators.shaping import with_columns_no_pushdown
from sluiceway.plans.finance.contractors import Contractor
from sluiceway.storage.warehouse import PROVENANCE_COLUMNS

# Required columns and their rejection reasons. The first null column determines the reason.
_REQUIRED_COLUMN_REASONS = {
    "work_order_id": "missing_work_order_id",
    "completion_date": "unparseable_completion_date",
    "cost_sgd": "unparseable_cost",
}


def reconcile(raw_tables: Mapping[Contractor, DataFrame]) -> DataFrame:
    """Union all contractor reports in a common schema and set `_dq_reason` on invalid rows.

    Keeps both the raw and parsed date and cost. Also supports streaming DataFrames.
    """
    reports = union_all(
        _to_common_schema(contractor, raw) for contractor, raw in raw_tables.items()
    )
    rules = {
        reason: isnull(column) for column, reason in _REQUIRED_COLUMN_REASONS.items()
    }
    return with_failure_reason(reports, rules)


def reparse_quarantined(
    quarantined: DataFrame, contractors: Sequence[Contractor]
) -> DataFrame:
    """Reparse quarantined reports with lenient rules and flag valid results with `is_recovered`.

    Dates may have surrounding spaces or use any given contractor's format; costs may include
    currency symbols and thousands separators.
    """
    date_formats = dict.fromkeys(contractor.date_format for contractor in contractors)
    reparsed = quarantined.withColumns(
        {
            "completion_date": parse_date(trim("raw_date"), *date_formats),
            "cost_sgd": coalesce("cost_sgd", undecorated_number(col("raw_cost"))),
        }
    )
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in _REQUIRED_COLUMN_REASONS
    )
    return reparsed.withColumn("is_recovered", expr(is_complete))


def find_misparsed_costs(reports: DataFrame) -> DataFrame:
    """Return reports whose booked cost differs from a strict parse of the raw cost."""
    reparsed = with_columns_no_pushdown(
        reports, careful_cost=sole_amount(col("raw_cost"))
    )
    comparison = reparsed.select(
        "work_order_id",
        col("raw_cost").alias("charge"),
        col("cost_sgd").alias("booked_cost"),
        "careful_cost",
        "_source_file",
    )
    return comparison.where("booked_cost IS DISTINCT FROM careful_cost")


def _to_common_schema(contractor: Contractor, raw: DataFrame) -> DataFrame:
    renamed_columns = [
        col(source).alias(target)
        for target, source in contractor.columns._asdict().items()
    ]
    return with_columns_no_pushdown(
        raw.select(*renamed_columns, "contractor_id", *PROVENANCE_COLUMNS),
        completion_date=parse_date(col("raw_date"), contractor.date_format),
        cost_sgd=contractor.read_cost(col("raw_cost")),
    )
