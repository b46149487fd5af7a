"""Read the landed finance datasets in a directory, pruned to the columns the caller needs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.finance.contractors import CONTRACTORS, Contractor
from sluiceway.plans.finance.invoices import flatten_pages
from sluiceway.plans.finance.tables import prune_page_schema
from sluiceway.plans.finance.workorders import reconcile
from sluiceway.sources.datasets import read_raw

# The fields needed to compute a line total.
AMOUNT_FIELDS = ("qty", "unit_cost")


def read_invoices(
    spark: SparkSession, data_dir: str, *fields: str, lines: Collection[str] = ()
) -> DataFrame:
    """Read all invoices with their id, `_dq_reason` and the requested header and line fields."""
    return flatten_pages(
        read_raw(spark, data_dir, prune_page_schema(*fields, lines=lines))
    )


def read_work_orders(
    spark: SparkSession, data_dir: str, contractors: Sequence[Contractor] = CONTRACTORS
) -> DataFrame:
    """Read all of the contractors' reports into a common schema, with `_dq_reason`."""
    return reconcile({c: read_raw(spark, data_dir, c.raw_table) for c in contractors})
