"""Governance queries that run on tables built from the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.joins import union_all
from sluiceway.plans.billing.jobs import refresh_billing
from sluiceway.plans.billing.tables import PERSONAL_COLUMNS, PII_CUSTOMER
from sluiceway.storage.warehouse import Warehouse
