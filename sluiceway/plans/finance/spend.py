"""Spend aggregations over accepted invoices and work orders. No currency conversion is applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, rank, size, when

from sluiceway.operators.joins import full_outer_join, union_all
from sluiceway.operators.totals import TOTAL_KEY, expand_rollup_levels, summarize
from sluiceway.plans.finance.invoices import (
    VERSION_ORDER,
    get_latest_versions,
    with_totals,
)
from sluiceway.session import checkpoint

_PROJECT = ("zone", "project_code")


def build_spend_fact(
    headers: DataFrame, lines: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Aggregate spend by project and by contractor, then full outer join the totals on zone.

    Invoice id is the only join key between headers and lines, so an invoice ingested n times is
    counted n squared times; use `deduplicated_spend` or `additive_spend` to avoid this. Both sides
    are pre-aggregated by id and multiplied, so the join fan-out is never materialized.
    """
    header_counts = summarize(
        _rename_zone_column(headers), ["invoice_id", *_PROJECT], copies=count("*")
    )
    amounts = summarize(lines, ["invoice_id"], amount=F.sum("line_total"))
    return _combine_zone_totals(header_counts.join(amounts, "invoice_id"), work_orders)


def build_spend_fact_from_invoices(
    invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Compute `build_spend_fact` in one pass over nested invoices, without a header-line join.

    Each invoice id is pre-aggregated to one row per zone and project, so a window partition never
    has more rows than the result.
    """
    invoice_totals = summarize(
        _rename_zone_column(with_totals(invoices)),
        ["invoice_id", *_PROJECT],
        copies=count("*"),
        lines=F.sum("line_count"),
        amount=F.sum("invoice_total"),
    )
    id_window = Window.partitionBy("invoice_id")
    with_id_totals = invoice_totals.withColumns(
        {name: F.sum(name).over(id_window) for name in ("lines", "amount")}
    )
    return _combine_zone_totals(with_id_totals.where("lines > 0"), work_orders)


def additive_spend(invoices: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Sum spend per project or contractor in each zone, counting each line and work order once."""
    with_lines = _rename_zone_column(
        with_totals(invoices.where(size("line_items") > 0))
    )
    project_totals = summarize(with_lines, _PROJECT, spend=F.sum("invoice_total"))
    contractor_totals = summarize(
        work_orders, ["zone", "contractor_id"], spend=F.sum("cost_sgd")
    )
    sources = {"erp": project_totals, "contractor": contractor_totals}
    return union_all(df.withColumn("source", lit(name)) for name, df in sources.items())


def deduplicated_spend(invoices: DataFrame) -> DataFrame:
    """Sum spend per zone and project using only the latest version of each invoice."""
    versions = _rename_zone_column(with_totals(invoices)).select(
        "invoice_id", *VERSION_ORDER, *_PROJECT, "invoice_total"
    )
    return summarize(
        get_latest_versions(versions, count_as="versions"),
        _PROJECT,
        invoice_count=count("*"),
        superseded_count=F.sum(col("versions") - 1),
        erp_spend=F.sum("invoice_total"),
    )


def spend_per_currency(invoices: DataFrame) -> DataFrame:
    """Return spend per zone and currency, and the portion whose currency was defaulted."""
    is_inferred = col("currency_is_inferred")
    total = col("invoice_total")
    return summarize(
        _rename_zone_column(with_totals(invoices)),
        ["zone", "currency"],
        invoice_count=count("*"),
        inferred_invoices=count_if(is_inferred),
        spend=F.sum(total),
        inferred_spend=F.sum(when(is_inferred, total)),
    )


def spend_subtotals(invoices: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Roll up spend per zone, per project and overall. Project totals exclude work orders."""
    sources = [
        _rename_zone_column(with_totals(invoices)),
        work_orders.select("zone", "cost_sgd"),
    ]
    totals = summarize(
        expand_rollup_levels(sources, {"zone": "zone", "project": "project_code"}),
        TOTAL_KEY,
        erp_spend=coalesce(F.sum("invoice_total"), lit(0.0)),
        contractor_spend=coalesce(F.sum("cost_sgd"), lit(0.0)),
    )
    return totals.selectExpr("*", "erp_spend + contractor_spend AS total_spend")


def rank_contractors(work_orders: DataFrame) -> DataFrame:
    """Compute each contractor's share of work orders and rank per zone; ties share a rank.

    Work orders are pre-aggregated, so each window partition has one row per contractor.
    """
    zone_window = Window.partitionBy("zone")
    order_count = col("workorder_count")
    return _contractor_totals(work_orders).withColumns(
        {
            "work_share": order_count / F.sum(order_count).over(zone_window),
            "work_rank": rank().over(zone_window.orderBy(order_count.desc())),
        }
    )


def _combine_zone_totals(
    invoice_totals: DataFrame, work_orders: DataFrame
) -> DataFrame:
    project_totals = summarize(
        invoice_totals, _PROJECT, erp_spend=F.sum(col("copies") * col("amount"))
    )
    return full_outer_join(
        checkpoint(project_totals), checkpoint(_contractor_totals(work_orders)), "zone"
    )


def _contractor_totals(work_orders: DataFrame) -> DataFrame:
    return summarize(
        work_orders,
        ["zone", "contractor_id"],
        workorder_count=count("*"),
        contractor_spend=F.sum("cost_sgd"),
    )


def _rename_zone_column(invoices: DataFrame) -> DataFrame:
    return invoices.withColumnRenamed("site_zone", "zone")
