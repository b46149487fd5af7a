"""Tests for data governance. All names and contact numbers are synthetic."""

from dataclasses import replace

import pytest
from sluiceway.operators.shaping import conform_to_schema
from sluiceway.plans.billing.tables import (
    BILLING_RAW,
    FCT_CONSUMPTION_BILLING,
    PII_CUSTOMER,
    REJECT_CUSTOMER_RAW,
)
from sluiceway.storage.catalog import register_table
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import Table, ddl
from tests.comparing import create_df, rows

TABLES = (BILLING_RAW, PII_CUSTOMER, REJECT_CUSTOMER_RAW, FCT_CONSUMPTION_BILLING)


def _write_contact(warehouse, table, contact_number):
    schema = "customer_name string, contact_number string"
    customer_df = create_df(warehouse.spark, [("Ada Vell", contact_number)], schema)
    conformed_df = conform_to_schema(customer_df, ddl(table.columns))
    if table is BILLING_RAW:
        RawTable(warehouse, table).append(conformed_df, conformed_df.schema, run_id="1")
    else:
        warehouse.replace(table, conformed_df)


def _read_contact_number(warehouse, audience):
    view_df = warehouse.spark.table(f"{warehouse.database(audience)}.pii_customer")
    return view_df.first().contact_number


def test_register_table_updates_existing_catalog_entry(spark, warehouse, tmp_path):
    old_table = Table(
        PII_CUSTOMER.name, PII_CUSTOMER.layer, "Names.", {"customer_name": "string"}
    )
    moved_warehouse = replace(warehouse, root=str(tmp_path / "moved"))
    for target_warehouse, table in (
        (warehouse, old_table),
        (moved_warehouse, PII_CUSTOMER),
    ):
        _write_contact(target_warehouse, table, "0000 1234")
        register_table(target_warehouse, table)

    table_name = f"{warehouse.database('silver')}.pii_customer"
    assert spark.table(table_name).first().contact_number == "0000 1234"
    assert spark.catalog.getTable(table_name).description == PII_CUSTOMER.description
    assert ("quality", "silver") in rows(spark.sql(f"SHOW TBLPROPERTIES {table_name}"))
