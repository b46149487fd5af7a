"""Vendor extraction, id/name conflict detection and entity resolution for accepted invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from sluiceway.operators.components import find_connected_groups
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize
from sluiceway.plans.finance.invoices import with_totals
from sluiceway.session import checkpoint

_VENDOR_COLUMNS = ("vendor_id", "vendor_name")


def distinct_vendors(invoices: DataFrame) -> DataFrame:
    """Return distinct (id, name) pairs, including nulls, without choosing a canonical name."""
    return invoices.select(*_VENDOR_COLUMNS).distinct()


def find_conflicts(invoices: DataFrame) -> DataFrame:
    """Return (id, name) pairs where the id has multiple names or the name has multiple ids."""
    pairs = checkpoint(_count_id_name_pairs(invoices))
    names_per_id = summarize(pairs, ["vendor_id"], names_of_id=count("*"))
    ids_per_name = summarize(pairs, ["vendor_name"], ids_of_name=count("*"))
    with_counts = join_null_safe(
        join_null_safe(pairs, names_per_id, ["vendor_id"]),
        ids_per_name,
        ["vendor_name"],
    )
    return with_counts.where("names_of_id > 1 OR ids_of_name > 1")


def resolve_vendor_groups(invoices: DataFrame) -> DataFrame:
    """Group vendor ids into connected components by shared names, trimmed and lowercased."""
    normalized_name = nullif(lower(trim("vendor_name")), lit(""))
    vendors = distinct_vendors(invoices).where("vendor_id IS NOT NULL")
    return find_connected_groups(
        checkpoint(vendors.withColumn("vendor_name", normalized_name)), *_VENDOR_COLUMNS
    )


def spend_per_vendor(invoices: DataFrame) -> DataFrame:
    """Sum spend per vendor id and currency, labelled with the id's most frequent name."""
    most_frequent_name = F.min(struct(-col("invoice_count"), "vendor_name"))[
        "vendor_name"
    ]
    canonical_names = summarize(
        _count_id_name_pairs(invoices), ["vendor_id"], vendor_name=most_frequent_name
    )
    totals = summarize(
        with_totals(invoices),
        ["vendor_id", "currency"],
        invoice_count=count("*"),
        project_count=count_distinct("project_code"),
        spend=F.sum("invoice_total"),
    )
    return join_null_safe(totals, canonical_names, ["vendor_id"], "left").select(
        "vendor_id",
        "currency",
        "vendor_name",
        "invoice_count",
        "project_count",
        "spend",
    )


def _count_id_name_pairs(invoices: DataFrame) -> DataFrame:
    return summarize(
        invoices.dropna(subset=_VENDOR_COLUMNS),
        _VENDOR_COLUMNS,
        invoice_count=count("*"),
    )
