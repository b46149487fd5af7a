"""Standalone landing queries and delivery checks over the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluiceway.operators.joins import union_all
from sluiceway.operators.quality import REJECTED_AT_COLUMN
from sluiceway.operators.shaping import create_string_df
from sluiceway.plans.finance.contractors import CONTRACTORS
from sluiceway.plans.finance.tables import ERP_INVOICE_RAW
from sluiceway.plans.landing import inspection
from sluiceway.plans.landing.deliveries import CSV_DELIVERIES, ERP_FILES, delivery_inbox
from sluiceway.sources.datasets import read_deliveries
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import Warehouse


def erp_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the ERP page schema, save it to seed landing runs, and return its fields and types."""
    raw_table = RawTable(Warehouse.scratch(spark), ERP_INVOICE_RAW)
    raw_table.extend_schema(
        inspection.infer_page_schema(read_deliveries(spark, data_dir, ERP_FILES))
    )
    fields = inspection.describe_fields(raw_table.schema())
    return create_string_df(spark, fields.items(), ["field_path", "data_type"])


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns each CSV source has added, dropped or reordered, and when."""
    files_df = union_all(
        read_deliveries(spark, data_dir, name) for name in CSV_DELIVERIES
    )
    return inspection.detect_header_drift(files_df)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files that would otherwise cause silent data loss."""
    checks = dict.fromkeys(CSV_DELIVERIES, inspection.damaged_csv_files)
    checks[ERP_FILES] = inspection.damaged_pages
    rejected_df = union_all(
        check(read_deliveries(spark, data_dir, name)).withColumn(
            "source_table", lit(name)
        )
        for name, check in checks.items()
    )
    return (
        Warehouse.scratch(spark)
        .replace(inspection.REJECT_DELIVERY, rejected_df)
        .drop(REJECTED_AT_COLUMN)
    )
